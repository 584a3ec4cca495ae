"""Operators on a table's distinct days or runs, whose cardinality grows with time rather than row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    posexplode,
    sequence,
    sort_array,
)


def build_timeline(df: DataFrame, time_col: str) -> DataFrame:
    """Return each distinct day or run with its zero-based ``step`` and its ``previous`` and ``next`` values."""
    sorted_df = (
        df.select(time_col)
        .distinct()
        .agg(sort_array(collect_list(time_col)).alias("moments"))
    )
    return sorted_df.select(
        "moments", posexplode("moments").alias("step", time_col)
    ).selectExpr(
        time_col,
        "step",
        "get(moments, step - 1) AS previous",
        "get(moments, step + 1) AS next",
    )


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per calendar day from the minimum to the maximum of ``date_col``, inclusive."""
    days_df = df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return days_df.select(explode("days").alias(date_col))
