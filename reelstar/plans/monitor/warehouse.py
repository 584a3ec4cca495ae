"""Data quality checks on the star schema: key integrity, column profiles, daily volumes and drift from the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from reelstar.operators.calendars import build_date_spine
from reelstar.operators.joins import lookup_join
from reelstar.operators.keys import greatest_per_key, union_all
from reelstar.plans.extract.star import get_current_rows
from reelstar.scratch import checkpoint
from reelstar.sources.warehouse import Readable
from reelstar.tables import (
    DIMENSIONS,
    FACTS,
    MOVIES,
    NO_COUNTRY,
    STAR,
    UNKNOWN,
    UNKNOWN_RUNTIME,
    Table,
)

PLACEHOLDER_TEXTS = ("", NO_COUNTRY, UNKNOWN, UNKNOWN_RUNTIME)


def repeated_keys(table: Table, df: DataFrame) -> DataFrame:
    """Find duplicate keys, labelled 'copied_key' if their rows are identical and 'conflicting_key' otherwise."""
    rows_identical = " AND ".join(
        f"min({column}) <=> max({column}) AND count({column}) IN (0, count(*))"
        for column in table.values
    )
    finding = when(expr(rows_identical), "copied_key").otherwise("conflicting_key")
    return (
        df.groupBy(*table.key)
        .agg(finding.alias("finding"), count("*").alias("n_rows"))
        .where("n_rows > 1")
    )


def find_unmatched_keys(
    dimension: Table, dimension_df: DataFrame, facts: DataFrame
) -> DataFrame:
    """Find keys present only in the dimension ('unused_key') or only in the fact table ('missing_key')."""
    dimension_keys = dimension_df.groupBy(*dimension.key).agg(
        count("*").alias("stored")
    )
    fact_keys = facts.groupBy(*dimension.key).agg(count("*").alias("used"))
    unmatched_keys = dimension_keys.join(fact_keys, list(dimension.key), "full").where(
        "stored IS NULL OR used IS NULL"
    )
    return unmatched_keys.select(
        *dimension.key,
        when(isnull("used"), "unused_key").otherwise("missing_key").alias("finding"),
        coalesce("stored", "used").alias("n_rows"),
    )


def find_integrity_violations(warehouse: Readable) -> DataFrame:
    """Find all duplicate keys and unmatched dimension keys in the star schema."""
    table_dfs = {table: warehouse.read(table) for table in STAR}
    checks = [(table, repeated_keys(table, table_dfs[table])) for table in STAR]
    checks += [
        (table, find_unmatched_keys(table, table_dfs[table], table_dfs[FACTS]))
        for table in DIMENSIONS
    ]
    findings = union_all(
        violations.withColumn("table_name", lit(table.name))
        for table, violations in checks
    )
    return findings.select("finding", "table_name", *FACTS.key, "n_rows")


def profile_columns(table: Table, df: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and placeholder counts for each column in a single scan."""
    profiles = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(column)).alias("n_null"),
            count_distinct(column).alias("n_distinct"),
            count_if(_is_placeholder(table, column)).alias("n_placeholder"),
        )
        for column in table.columns
    ]
    profile_df = df.agg(array(*profiles).alias("profiles"))
    return profile_df.select(lit(table.name).alias("table_name"), inline("profiles"))


def compute_daily_volumes(dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute row counts, new movie counts and load ``state`` for every day from the first load to the last."""
    movie_days = facts.groupBy("id_pelicula", "id_tiempo").agg(
        count("*").alias("fact_rows")
    )
    first_seen = facts.groupBy("id_pelicula").agg(F.min("id_tiempo").alias("id_tiempo"))
    partial_counts = [
        dates.selectExpr("id_tiempo", "1 AS date_rows"),
        movie_days.selectExpr("id_tiempo", "fact_rows", "1 AS movies"),
        first_seen.selectExpr("id_tiempo", "1 AS new_movies"),
    ]
    sum_exprs = [
        F.sum(column).alias(column)
        for column in ("date_rows", "fact_rows", "movies", "new_movies")
    ]
    daily_counts = checkpoint(
        union_all(partial_counts).groupBy("id_tiempo").agg(*sum_exprs)
    )
    state = (
        when(expr("date_rows > 0 AND fact_rows > 0"), "loaded")
        .when(expr("date_rows > 0"), "no_facts")
        .when(expr("fact_rows > 0"), "no_date")
        .otherwise("missed")
    )
    return (
        build_date_spine(daily_counts, "id_tiempo")
        .join(daily_counts, "id_tiempo", "left")
        .fillna(0)
        .withColumn("state", state)
    )


def find_stale_values(
    dimension: Table, stored: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Find the dimension ids and columns for which no stored row matches the feed's current value."""
    (key,) = dimension.key
    current = get_current_rows(dimension, enriched).select(
        key, "run_ts", struct(*dimension.values).alias("fed")
    )
    diff_exprs = [
        when(expr(f"bool_or({column} <=> fed.{column})"), None)
        .when(count(f"fed.{column}") == 0, "lost")
        .when(count(column) == 0, "gained")
        .otherwise("changed")
        .alias(column)
        for column in dimension.values
    ]
    compared = (
        lookup_join(stored, current, [key], "inner")
        .groupBy(col(key).alias("id"), "run_ts")
        .agg(*diff_exprs)
    )
    column_diffs = compared.unpivot(
        ["id", "run_ts"], dimension.values, "column_name", "difference"
    )
    return column_diffs.where("difference IS NOT NULL").select(
        lit(dimension.name).alias("table_name"),
        "id",
        "column_name",
        "run_ts",
        "difference",
    )


def find_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Find movies with different ids but the same year and title, after normalizing case and whitespace."""
    title_key = trim(regexp_replace(lower("titulo"), r"[ \t\n\r]+", " ")).alias(
        "title_key"
    )
    normalized = (
        greatest_per_key(movies, MOVIES.key)
        .select("id_pelicula", title_key, "anio")
        .where("anio IS NOT NULL AND title_key != ''")
    )
    groups = normalized.groupBy("title_key", "anio").agg(
        F.min("id_pelicula").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(
        normalized, groups.where("group_size > 1"), ["title_key", "anio"], "inner"
    )


def _is_placeholder(table: Table, column: str) -> Column:
    data_type = table.types[column]
    if column in table.key or data_type == "date":
        return lit(False)
    return (
        col(column).isin(*PLACEHOLDER_TEXTS)
        if data_type == "string"
        else col(column) == 0
    )
