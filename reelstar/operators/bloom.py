"""A distributed Bloom filter, stored as a table so that it can exceed a single machine's memory.

This is a split-block filter (Putze, Sanders and Singler, 2007): each key hashes to one row and sets one bit
in each of that row's words. The filter is built with an aggregation and probed with a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

WORDS = range(8)
# With 512 bits per row, this gives 16 bits per key and a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32


def build_filter(df: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter over ``key_col``. Each row also stores the total number of ``blocks``."""
    num_blocks = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
    word_aggs = [
        expr(f"bit_or({_bit_mask_sql(key_col, word)}) AS word_{word}") for word in WORDS
    ]
    return df.groupBy(_block(key_col, num_blocks)).agg(
        lit(num_blocks).cast("bigint").alias("blocks"), *word_aggs
    )


def probe_filter(
    df: DataFrame, key_col: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add boolean ``output_col``, which is false only if the row's key is definitely not in the filter.

    The key must have the same data type as the column the filter was built from.
    """
    first_row = bloom_df.select("blocks").first()
    joined_df = df.select(
        "*", _block(key_col, first_row.blocks if first_row else 1)
    ).join(bloom_df, "block", "left")
    all_bits_set = " AND ".join(
        f"word_{word} & {_bit_mask_sql(key_col, word)} != 0" for word in WORDS
    )
    return joined_df.select(
        *df.columns, expr(f"({all_bits_set}) IS TRUE").alias(output_col)
    )


def _block(key_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(num_blocks)).alias("block")


def _bit_mask_sql(key_col: str, word: int) -> str:
    return (
        f"shiftleft(1L, int(shiftright(xxhash64({key_col}, 'bits'), {6 * word}) & 63))"
    )
