"""Export the star schema as a denormalized CSV dataset for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstar.functions.fields import month_start
from reelstar.operators.keys import greatest_per_key
from reelstar.plans.reports.rollups import with_dimensions
from reelstar.sources.csv_files import CsvDataSet
from reelstar.sources.warehouse import Readable
from reelstar.tables import DIRECTORS, FACTS, MOVIES, Table

FLAT_STAR = Table(
    "flat_star",
    f"{FACTS.ddl}, {MOVIES.values_ddl}, {DIRECTORS.values_ddl}, month_start date",
    key=FACTS.key,
    partition="month_start",
)


def flat_star(warehouse: Readable) -> DataFrame:
    """Return one row per fact key, joined to the movie and director dimensions."""
    facts = greatest_per_key(warehouse.read(FACTS), FACTS.key)
    return with_dimensions(facts, warehouse.read(MOVIES), warehouse.read(DIRECTORS))


def export_star(warehouse: Readable, root: str) -> CsvDataSet:
    """Write the denormalized facts under ``root``, partitioned by month, replacing any previous export."""
    dataset = CsvDataSet(warehouse.spark, root, FLAT_STAR)
    dataset.replace(flat_star(warehouse).withColumn("month_start", month_start()))
    return dataset
