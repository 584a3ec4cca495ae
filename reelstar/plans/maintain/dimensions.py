"""Update dimension rows from the feed, since regular loads are insert-only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from reelstar.functions.fields import too_long
from reelstar.functions.measures import latest_non_null
from reelstar.operators.joins import lookup_join
from reelstar.plans.extract.star import get_current_rows
from reelstar.scratch import stage
from reelstar.sources.warehouse import Rewritable
from reelstar.tables import DIRECTORS, MOVIES, NO_COUNTRY


def merge_movies(enriched: DataFrame, warehouse: Rewritable) -> DataFrame:
    """Upsert each movie's current row, replacing all existing rows with the same id.

    Returns the ``action`` taken for each incoming id: 'inserted', 'updated' or 'unchanged'.
    """
    existing = warehouse.read(MOVIES)
    values = struct(*MOVIES.values)
    existing_stats = existing.groupBy(*MOVIES.key).agg(
        F.min(values).alias("least"),
        F.max(values).alias("greatest"),
        count("*").alias("stored_rows"),
    )
    action = (
        when(isnull("least"), "inserted")
        .when((col("least") == values) & (col("greatest") == values), "unchanged")
        .otherwise("updated")
    )
    joined = get_current_rows(MOVIES, enriched).join(
        existing_stats, list(MOVIES.key), "left"
    )
    current = stage(
        joined.select(*MOVIES.columns, "stored_rows", action.alias("action")),
        "current_movies",
    )
    if not current.where("action != 'unchanged' OR stored_rows > 1").isEmpty():
        unmatched = existing.join(current, list(MOVIES.key), "left_anti")
        warehouse.replace(MOVIES, unmatched.unionByName(MOVIES.conform(current)))
    return current.select(*MOVIES.key, "action")


def fill_directors(people: DataFrame, warehouse: Rewritable) -> DataFrame:
    """Backfill missing birthdays and countries with the latest valid values. Known values are never overwritten.

    Returns the updated rows with their new values.
    """
    valid_country = when(
        _is_country("nacionalidad") & ~too_long("nacionalidad"), col("nacionalidad")
    )
    latest_values = (
        people.withColumn("country", valid_country)
        .groupBy("id_director")
        .agg(
            latest_non_null("fecha_nacimiento", "run_ts").alias("birthday"),
            latest_non_null("country", "run_ts").alias("country"),
        )
    )
    should_fill_birthday = isnull("fecha_nacimiento") & isnotnull("birthday")
    should_fill_country = ~_is_country("nacionalidad") & isnotnull("country")
    directors = lookup_join(
        warehouse.read(DIRECTORS), latest_values, DIRECTORS.key
    ).select(
        "id_director",
        "nombre",
        coalesce("fecha_nacimiento", "birthday").alias("fecha_nacimiento"),
        when(should_fill_country, col("country"))
        .otherwise(col("nacionalidad"))
        .alias("nacionalidad"),
        (should_fill_birthday | should_fill_country).alias("filled"),
    )
    directors = stage(directors, "completed_directors")
    updated = directors.where("filled").drop("filled")
    if not updated.isEmpty():
        warehouse.replace(DIRECTORS, directors)
    return updated


def _is_country(column: str) -> Column:
    return isnotnull(column) & ~col(column).isin("", NO_COUNTRY)
