"""Exact ranks, running totals and medians for groups that are too large for one task.

A window function sorts an entire group in a single task. Here each group is range-partitioned into slices;
one window runs within each slice, and a second runs over the slice totals, one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, spark_partition_id

from reelstar.operators.joins import lookup_join
from reelstar.scratch import checkpoint


def slice_by_range(df: DataFrame, group_cols: Sequence[str], order: str) -> DataFrame:
    """Add ``slice``, a range partition id that increases with ``order`` and is balanced for any value distribution.

    Spark resamples the range boundaries on every evaluation, so the result is checkpointed.
    """
    return checkpoint(
        df.repartitionByRange(*group_cols, order).withColumn(
            "slice", spark_partition_id()
        )
    )


def with_running_total(
    sliced_df: DataFrame, group_cols: Sequence[str], order: str, weight: str
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows, and ``total``, the sum over the group.

    ``order`` must be unique within a group, and the ``slice`` column must be non-decreasing in ``order``.
    """
    group_window = Window.partitionBy(*group_cols)
    slice_weights_df = sliced_df.groupBy(*group_cols, "slice").agg(
        F.sum(weight).alias("weight")
    )
    offsets_df = slice_weights_df.select(
        *group_cols,
        "slice",
        (F.sum("weight").over(group_window.orderBy("slice")) - col("weight")).alias(
            "slice_offset"
        ),
        F.sum("weight").over(group_window).alias("total"),
    )
    slice_prefix_sum = F.sum(weight).over(
        Window.partitionBy(*group_cols, "slice").orderBy(order)
    ) - col(weight)
    return (
        lookup_join(
            sliced_df.withColumn("before", slice_prefix_sum),
            offsets_df,
            [*group_cols, "slice"],
        )
        .withColumn("before", expr("before + slice_offset"))
        .drop("slice", "slice_offset")
    )


def rank_and_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's descending ``rank`` by non-null ``value_col`` and its group's ``median``. Ties share a rank."""
    value_counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("ties"))
    cumulative_df = with_running_total(
        slice_by_range(value_counts_df, group_cols, value_col),
        group_cols,
        order=value_col,
        weight="ties",
    )
    # Either one value spans the midpoint, or it falls between two adjacent values.
    midpoint_df = cumulative_df.where(
        "total BETWEEN 2 * before AND 2 * (before + ties)"
    )
    medians_df = midpoint_df.groupBy(*group_cols).agg(avg(value_col).alias("median"))
    ranks_df = cumulative_df.select(
        *group_cols, value_col, expr("total - before - ties + 1 AS rank")
    )
    return lookup_join(
        lookup_join(df, ranks_df, [*group_cols, value_col]), medians_df, group_cols
    )
