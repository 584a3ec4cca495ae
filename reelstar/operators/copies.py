"""Operators for replicating and matching duplicate rows that avoid skew when a row has many copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit

from reelstar.operators.keys import union_all

COPIES_PER_BLOCK = 10_000


def task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_fanout(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition to the session's full shuffle parallelism ahead of an operation that multiplies rows.

    The partition count is explicit because AQE would otherwise coalesce partitions by their pre-fan-out size.
    """
    return df.repartition(task_count(df.sparkSession), *key_cols)


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a one-based ``index_col``, in blocks distributed across tasks."""
    block_starts = explode(expr(f"sequence(1, {count_col}, {COPIES_PER_BLOCK})"))
    copy_indices = explode(
        expr(
            f"sequence(block_start, least(block_start + {COPIES_PER_BLOCK - 1}, {count_col}))"
        )
    )
    blocks_df = df.where(f"{count_col} > 0").withColumn("block_start", block_starts)
    return (
        repartition_for_fanout(blocks_df)
        .withColumn(index_col, copy_indices)
        .drop("block_start")
    )


def mark_matches(df: DataFrame, other_df: DataFrame, output_col: str) -> DataFrame:
    """Add boolean ``output_col``, true for as many copies of each row as occur in ``other_df``.

    This combines ``intersectAll`` and ``exceptAll``, which both materialize all copies of a row in one task's memory.
    """
    columns = df.columns
    counts_df = (
        union_all(
            [
                df.withColumn("own", lit(True)),
                other_df.select(*columns, lit(True).alias("other")),
            ]
        )
        .groupBy(*columns)
        .agg(count("own").alias("own"), count("other").alias("other"))
    )
    return replicate_rows(counts_df, "own", "copy").select(
        *columns, expr("copy <= other").alias(output_col)
    )
