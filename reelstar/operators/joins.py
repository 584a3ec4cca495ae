"""Skew-resistant joins, and prefilters that avoid shuffling wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from reelstar.operators.copies import repartition_for_fanout
from reelstar.operators.keys import union_all

PREFILTER_WORDS = 1 << 21
TILE_SIDE = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle.
    A lookup table has usually just been aggregated by the join key, so a plain join would reuse
    that partitioning and send every row of a hot key to one task. Null-safe equality hashes
    expressions other than the bare key, which forces a new shuffle on both sides. Spark can still
    broadcast the lookup table if it is small enough.
    """
    key_aliases = {column: f"lookup_{column}" for column in key_cols}
    join_condition = expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Use this before an exact join or expensive processing of wide rows. Key types must match on both sides. The keys
    are hashed into a bitmap of at most ``PREFILTER_WORDS`` words, which bounds the broadcast size. The false
    positive rate rises as the bitmap fills.
    """
    return df.join(*_build_prefilter(keys_df, key_cols), "left_semi")


def prefilter_complement(
    df: DataFrame, keys_df: DataFrame, *key_cols: str
) -> DataFrame:
    """Return exactly the rows that :func:`prefilter_by_keys` drops. None of their keys is in ``keys_df``."""
    return df.join(*_build_prefilter(keys_df, key_cols), "left_anti")


def _build_prefilter(
    keys_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, Column]:
    word_index = pmod(shiftright(xxhash64(*key_cols), 6), lit(PREFILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(xxhash64(*key_cols), lit(64)).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("screen_word")).agg(
        bit_or(bit_mask).alias("screen_bits")
    )
    is_bit_set = (word_index == col("screen_word")) & (
        bit_mask.bitwiseAND(col("screen_bits")) != 0
    )
    return broadcast(bitmap_df), is_bit_set


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting both sides to spread a hot key's output across tasks.

    AQE detects skew from a join's input size and does not account for its output size. Here, the rows on each
    side of a key are counted and split into blocks of about ``TILE_SIDE`` rows, and each pair of blocks (a tile)
    becomes a separate join key. A key with few rows fits in a single tile, so its rows are not replicated.
    """
    tagged_keys_df = union_all(
        [
            left_df.selectExpr(*key_cols, "true AS is_left"),
            right_df.selectExpr(*key_cols, "false AS is_left"),
        ]
    )
    block_counts_df = tagged_keys_df.groupBy(*key_cols).agg(
        ceil(count_if("is_left") / TILE_SIDE).alias("left_blocks"),
        ceil(count_if(~col("is_left")) / TILE_SIDE).alias("right_blocks"),
    )
    tile_cols = [*key_cols, "left_block", "right_block"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = lookup_join(
            df,
            block_counts_df.where("left_blocks > 0 AND right_blocks > 0"),
            key_cols,
            "inner",
        ).select(
            *df.columns,
            pmod(xxhash64(*df.columns), f"{side}_blocks").alias(f"{side}_block"),
            explode(expr(f"sequence(0, {other_side}_blocks - 1)")).alias(
                f"{other_side}_block"
            ),
        )
        return repartition_for_fanout(salted_df, *tile_cols)

    joined_df = assign_tiles(left_df, "left", "right").join(
        assign_tiles(right_df, "right", "left"), tile_cols
    )
    return joined_df.drop("left_block", "right_block")
