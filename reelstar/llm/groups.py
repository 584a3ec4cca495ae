"""Skew-resistant group aggregation, joins and deduplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, struct, xxhash64

from reelstar.operators.joins import prefilter_by_keys, prefilter_complement
from reelstar.operators.keys import anti_join
from reelstar.scratch import stage

NUM_SALTS = 256


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **aggs: tuple[Callable[[str], Column], str]
) -> DataFrame:
    """Add group-level aggregates to every row, each specified as ``name=(F.sum | F.min | F.max, column)``.

    ``key`` must not be null. Each group is salted into ``NUM_SALTS`` buckets by hashing ``salt_by``. Only its
    partial aggregates are merged in a single task, and the result is joined back on key and salt.
    """
    salted = _with_salt(df, salt_by)
    partials = salted.groupBy(key, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )
    group_window = Window.partitionBy(key)
    totals = partials.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(totals, [key, "salt"]).drop("salt")


def with_group_values(
    df: DataFrame, key: str, salt_by: str, group_values: DataFrame
) -> DataFrame:
    """Left join ``group_values`` (at most one row per key), salting each group into ``NUM_SALTS`` buckets."""
    salted = _with_salt(df, salt_by)
    salted_values = salted.select(key, "salt").distinct().join(group_values, key)
    return salted.join(salted_values, [key, "salt"], "left").drop("salt")


def deduplicate_by_key(
    docs: DataFrame, key: Column, duplicate_keys: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` per ``key`` (a struct with an ``id`` field), omitting keys marked for removal.

    ``duplicate_keys`` has a ``key`` column and a ``kept`` flag. It must include every key to remove and the id of
    every duplicated key. Rows with other ids skip the shuffle, except for a few false positives from the
    size-bounded bitmap prefilter.

    Key comparison is null-safe. Among rows with the same key, the one with the lowest hash is kept, and each task
    drops the others before the shuffle. ``docs`` may use any column names.
    """
    duplicate_keys = stage(duplicate_keys, "contested")
    duplicate_ids = duplicate_keys.select("key.id")
    packed = docs.select(
        key["id"].alias("id"), key.alias("key"), struct("*").alias("row")
    )
    hash_fields = [
        col("row")[name]
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed = prefilter_by_keys(packed, duplicate_ids, "id").withColumn(
        "tie_break", xxhash64(*hash_fields)
    )
    ranked = hashed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("tie_break"))
    )
    deduplicated = anti_join(
        ranked.where("place = 1"), duplicate_keys.where("NOT kept"), ["key"]
    )
    return (
        prefilter_complement(packed, duplicate_ids, "id")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)))
