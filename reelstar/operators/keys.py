"""Deduplicate and filter rows by key.

All deduplication here uses aggregates, so map-side partial aggregation runs before the shuffle and
even a heavily skewed key reaches its reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by, struct

Order = Sequence[str | Column]


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _select_per_key(df, key_cols, order_by, min_by)


def last_per_key(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _select_per_key(df, key_cols, order_by, max_by)


def greatest_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge each key's rows by taking the maximum non-null value of every non-key column."""
    value_cols = [column for column in df.columns if column not in key_cols]
    return df.groupBy(*key_cols).agg(
        *(expr(f"max({column}) AS {column}") for column in value_cols)
    )


def anti_join(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, reading only its key columns."""
    return df.join(
        existing_df.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _select_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Order,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in key_cols]
    selected_df = df.groupBy(*key_cols).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("chosen")
    )
    return selected_df.select(*key_cols, "chosen.*")
