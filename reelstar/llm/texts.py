"""Helpers for passing text to Python tasks as non-null bytes in size-bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit

ARROW_BATCH_BYTES = 1 << 22
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 1 << 17


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``ARROW_BATCH_BYTES``, unless the session already configures a limit.

    Sessions from ``build_session`` already set one. Without it, texts would fill Spark's default 64 MB batch, of
    which a task holds several off-heap copies. Rows larger than the limit are not split. Spark reads the setting
    at execution time, so it must stay set after this call returns.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def with_leading_space(column: pa.Array) -> pa.Array:
    """Prepend a space to every non-empty value in a ``text_bytes`` column."""
    prefixed = pc.binary_replace_slice(column, 0, 0, b" ")
    return pc.if_else(pc.equal(pc.binary_length(column), 0), column, prefixed)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(column: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, decoded strings) pairs from a ``text_bytes`` column. Invalid UTF-8 becomes U+FFFD."""
    for rows in slice_by_size(pc.binary_length(column).to_numpy(), SLICE_BYTES):
        yield rows, [
            text.decode(errors="replace")
            for text in column[rows].to_numpy(zero_copy_only=False)
        ]


def iter_text_batches(columns: Iterable[pa.Array]) -> Iterator[list[str]]:
    """Iterate over a task's texts in order, in size-bounded batches."""
    return (texts for column in columns for _, texts in iter_text_slices(column))


def list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)
