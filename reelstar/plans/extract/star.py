"""Split enriched entries into the rows of the star schema's four tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelstar.functions.fields import date_parts, run_date
from reelstar.operators.keys import first_per_key, last_per_key, union_all
from reelstar.plans.extract.enrichment import ENTRY_KEY, get_enriched_entries
from reelstar.plans.extract.runs import get_loadable_runs
from reelstar.sources.landing import Feed
from reelstar.sources.warehouse import Readable
from reelstar.tables import DATES, FACTS, STAR, Table

# Deduplicated star schema columns, for results that union rows from several tables.
STAR_COLUMNS = tuple(
    dict.fromkeys([*FACTS.key, *(column for table in STAR for column in table.values)])
)


def offers(table: Table, enriched: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the candidate rows for ``table``. Every run produces a date row, even if it has no entries."""
    if table is not DATES:
        return enriched
    null_entry_columns = {
        "page": lit(None).cast("bigint"),
        "pos": lit(None).cast("int"),
    }
    return runs.withColumns(
        {"id_tiempo": run_date(), **null_entry_columns}
    ).withColumns(date_parts())


def get_staged_rows(table: Table, enriched: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's distinct rows for ``table``. Rows with the same key but different values are all kept."""
    return offers(table, enriched, runs).select("run_ts", *table.columns).distinct()


def get_first_row_per_key(
    table: Table,
    enriched: DataFrame,
    runs: DataFrame,
    order_by: Sequence[str] = ENTRY_KEY,
) -> DataFrame:
    """Return the first candidate row per key, sorted by ``order_by``. The sort columns are kept for lineage."""
    return first_per_key(
        offers(table, enriched, runs).select(*table.columns, *order_by),
        table.key,
        order_by,
    )


def build_table_from_feed(table: Table, feed: Feed) -> DataFrame:
    """Build a single star schema table with one row per key. Spark prunes the work for the other three."""
    return get_first_row_per_key(
        table, get_enriched_entries(feed), get_loadable_runs(feed)
    ).select(*table.columns)


def get_current_rows(
    table: Table, enriched: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each key's current values and ``run_ts``, taken from its first entry in the latest run that contains it."""
    candidates = enriched.select(*table.columns, *ENTRY_KEY)
    latest_rows = last_per_key(
        candidates, key_columns or table.key, ["run_ts", -col("page"), -col("pos")]
    )
    return latest_rows.drop("page", "pos")


def union_star_tables(
    rows_by_table: Mapping[Table, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union the four tables, adding ``table_name`` and filling missing columns with null."""
    tagged_dfs = (
        df.withColumn("table_name", lit(table.name))
        for table, df in rows_by_table.items()
    )
    return union_all(tagged_dfs).select("table_name", *STAR_COLUMNS, *extra_columns)


def select_table_rows(table: Table, df: DataFrame) -> DataFrame:
    """Filter ``df`` to the rows whose ``table_name`` matches ``table``."""
    return df.where(col("table_name") == table.name)


def read_star_rows(warehouse: Readable) -> DataFrame:
    """Read the warehouse's four star schema tables into one DataFrame."""
    return union_star_tables({table: warehouse.read(table) for table in STAR})
