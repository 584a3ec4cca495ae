"""Estimate distinct counts, quantiles and frequent keys using fixed-size, mergeable sketches.

Each task builds its own sketches. These are merged in two stages, first within buckets of tasks, so
that no single reducer receives a sketch from every task of a very large scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from reelstar.functions.fields import month_start
from reelstar.tables import MEASURES, Table

DAILY_SKETCHES = Table(
    "daily_key_sketches",
    "id_tiempo date, movies binary, directors binary",
    key=("id_tiempo",),
)

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size takes about 25 KB and has a rank error below 0.3% at 99% confidence.
KLL_SIZE = 1024
# A frequent-items sketch with m counters over n rows overcounts by at most this factor times n / m.
FREQUENT_ITEMS_ERROR = 3.5
MERGE_BUCKETS = 128


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of movie ids and one of director ids for each day."""
    partial_sketches = facts.groupBy("id_tiempo", _merge_bucket()).agg(
        hll_sketch_agg("id_pelicula", HLL_LOG_REGISTERS).alias("movies"),
        hll_sketch_agg("id_director", HLL_LOG_REGISTERS).alias("directors"),
    )
    return partial_sketches.groupBy("id_tiempo").agg(
        *(hll_union_agg(column).alias(column) for column in DAILY_SKETCHES.values)
    )


def estimate_distinct_keys_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct movies and directors per day, per month and overall by merging daily sketches."""
    period_sketches = sketches.selectExpr(
        "movies",
        "directors",
        """stack(3,
            'day', date_format(id_tiempo, 'yyyy-MM-dd'),
            'month', date_format(id_tiempo, 'yyyy-MM'),
            'all', 'all'
        ) AS (grain, period)""",
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(column)).alias(column)
        for column in DAILY_SKETCHES.values
    ]
    return period_sketches.groupBy("grain", "period").agg(*estimates)


def estimate_monthly_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each measure per month. Estimates are observed values, never interpolated."""
    partial_sketches = facts.groupBy(
        month_start().alias("month_start"), _merge_bucket()
    ).agg(
        *(
            kll_sketch_agg_double(col(measure).cast("double"), KLL_SIZE).alias(measure)
            for measure in MEASURES
        )
    )
    monthly_sketches = (
        partial_sketches.unpivot("month_start", MEASURES, "measure", "sketch")
        .groupBy("month_start", "measure")
        .agg(kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .where("n_values > 0")
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    estimates = inline(arrays_zip(lit(list(percentiles)), quantiles)).alias(
        "pct", "estimate"
    )
    return monthly_sketches.select("*", estimates).select(
        "month_start", "measure", "pct", "n_values", "estimate"
    )


def find_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find heavy hitters: every key with at least ``share`` of the rows, and none with less than ``share / 2``.

    ``estimate`` is within ``share * total / 4`` of the key's true count, where ``total``
    is the exact row count.
    """
    num_counters = math.ceil(4 * FREQUENT_ITEMS_ERROR / share)
    partial_sketches = df.groupBy(_merge_bucket()).agg(
        expr(f"approx_top_k_accumulate({key}, {num_counters}) AS sketch"),
        count("*").alias("total"),
    )
    # Group by a constant to exclude empty tasks from the merge, which cannot handle a buffer without a sketch.
    top_k = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {math.ceil(2 / share)}) AS top"
        ),
        F.sum("total").alias("total"),
    )
    candidates = top_k.select(inline("top").alias(key, "estimate"), "total")
    return candidates.where(col("estimate") >= 0.75 * share * col("total"))


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")
