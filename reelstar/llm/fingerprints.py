"""Fixed-size, locality-sensitive text fingerprints.

A five-byte window slides over the text. The six triplets that include its last byte are hashed into buckets and
counted. The digest encodes the quartile of each bucket's count, the quartile ratios, and the text length on a
logarithmic scale. The scheme follows Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but uses
its own hash and distance score and accepts texts of any length, so its digests are not compatible with TLSH.

    byte 0       length code: one step per 10% increase in UTF-8 byte length, 0 for empty text
    byte 1       quartile ratios Q1/Q3 and Q2/Q3, scaled to 0-15, four bits each
    bytes 2-65   two bits per bucket: the number of quartiles that its count exceeds
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, unhex

from reelstar.llm.texts import SLICE_BYTES, slice_by_size, text_bytes

BUCKETS = 256
DIGEST_BYTES = 2 + BUCKETS // 4
# Weights of the bucket, length and quartile ratio terms in the distance score.
BUCKET_WEIGHT = 0.85
LENGTH_WEIGHT = 0.10
RATIO_WEIGHT = 0.05
# The length term saturates when length codes differ by this much, about a factor of ten in length.
LENGTH_DIFF_SCALE = 24

_WINDOW = 5
_PADDING = bytes(_WINDOW - 1)
_TRIPLET_MASKS = [
    np.uint64(sum(0xFF << 8 * offset for offset in (*leading_offsets, _WINDOW - 1)))
    for leading_offsets in combinations(range(_WINDOW - 1), 2)
]
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_STEPS = np.array([11**step // 10**step for step in range(255)])
_CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
# Cost for each pair of bucket codes. The difference between the lowest and highest quartile counts double.
_CODE_COSTS = np.array([[0, 1, 2, 6], [1, 0, 1, 2], [2, 1, 0, 1], [6, 2, 1, 0]])
_WINDOWS_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 10


def with_fingerprint(
    docs: DataFrame, *, text_column: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add or replace the column ``output`` with the lower-case hex digest of the full text.

    Null is treated as empty text, whose digest is all zeros. Very long texts are processed in chunks. Identical
    texts get identical digests regardless of partitioning. There is no shuffle, and empty input returns an empty
    DataFrame.
    """

    @arrow_udf("string")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch).to_numpy() + BUCKETS, SLICE_BYTES
            ):
                yield pa.array(
                    [
                        digest.tobytes().hex()
                        for digest in compute_digests(batch[row_slice].to_pylist())
                    ]
                )

    return docs.withColumn(output, compute_fingerprints(text_bytes(text_column)))


def fingerprint_similarity(
    left_column: Column | str, right_column: Column | str
) -> Column:
    """Return 1 minus :func:`digest_distances`: 1 for identical fingerprints, or null if either is invalid."""

    @arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes = (
            pc.binary_length(side).fill_null(0).to_numpy() for side in (left, right)
        )
        is_valid = np.logical_and(*(size == DIGEST_BYTES for size in sizes))
        indices = np.flatnonzero(is_valid)
        scores = np.zeros(len(left))
        for chunk in (
            indices[start : start + _PAIRS_PER_BATCH]
            for start in range(0, len(indices), _PAIRS_PER_BATCH)
        ):
            buffers = (
                np.frombuffer(b"".join(side.take(chunk).to_pylist()), np.uint8)
                for side in (left, right)
            )
            scores[chunk] = 1 - digest_distances(
                *(buffer.reshape(-1, DIGEST_BYTES) for buffer in buffers)
            )
        return pa.array(scores, mask=~is_valid)

    return compute_similarity(unhex(left_column), unhex(right_column))


def compute_digests(texts: Sequence[bytes]) -> np.ndarray:
    """Return a matrix with one digest of ``DIGEST_BYTES`` bytes per text."""
    counts = _triplet_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4].T
    codes = sum(counts > quartile[:, None] for quartile in quartiles)
    q1_ratio, q2_ratio = 15 * quartiles[:2] // np.maximum(quartiles[2], 1)
    length_code = np.searchsorted(_LENGTH_STEPS, list(map(len, texts)), "right")
    body = (codes.reshape(len(texts), -1, 4) << _CODE_SHIFTS).sum(axis=2)
    return np.column_stack([length_code, q1_ratio << 4 | q2_ratio, body]).astype(
        np.uint8
    )


def digest_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a symmetric distance in [0, 1] for each pair of digests, as a weighted mean of three bounded terms.

    The bucket cost is normalised by the expected cost of pairing the same codes at random. This prevents two short
    texts from scoring as similar just because most of their buckets are empty.
    """
    left_codes, right_codes = (
        (side[:, 2:, None] >> _CODE_SHIFTS & 3).reshape(-1, BUCKETS)
        for side in (left, right)
    )
    cells = 16 * np.arange(len(left))[:, None] + 4 * left_codes + right_codes
    observed = np.bincount(cells.ravel(), minlength=16 * len(left)).reshape(-1, 4, 4)
    expected = observed.sum(axis=2)[:, :, None] * observed.sum(axis=1)[:, None, :]
    cost, expected_cost = (
        (table * _CODE_COSTS).sum(axis=(1, 2))
        for table in (BUCKETS * observed, expected)
    )
    headers = (
        np.stack([side[:, 0], side[:, 1] >> 4, side[:, 1] & 15]).astype(int)
        for side in (left, right)
    )
    length_diff, *ratio_diffs = np.abs(np.subtract(*headers))
    return (
        BUCKET_WEIGHT * np.minimum(cost / np.maximum(expected_cost, 1), 1)
        + LENGTH_WEIGHT * np.minimum(length_diff / LENGTH_DIFF_SCALE, 1)
        + RATIO_WEIGHT * sum(ratio_diffs) / 30
    ).clip(0, 1)


def _triplet_counts(texts: Sequence[bytes]) -> np.ndarray:
    """Count triplets per text and bucket over every window overlapping the text, zero-padded on both sides."""
    padded = [text and text + _PADDING for text in texts]
    text_offsets = np.cumsum([0, *map(len, padded)])
    # Read each window as the low bytes of a 64-bit word so that bit masks can extract the triplets.
    words = np.ndarray(
        text_offsets[-1], "<u8", b"".join([_PADDING, *padded, _PADDING]), strides=1
    )
    bucket_offsets = BUCKETS * np.arange(len(texts))
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    for start in range(0, len(words), _WINDOWS_PER_BATCH):
        windows = words[start : start + _WINDOWS_PER_BATCH].copy()
        row_offsets = np.repeat(
            bucket_offsets, np.diff(text_offsets.clip(start, start + len(windows)))
        )
        for mask in _TRIPLET_MASKS:
            buckets = (windows & mask) * _MULTIPLIER >> 56
            counts += np.bincount(
                row_offsets + buckets.view(np.int64), minlength=len(counts)
            )
    return counts.reshape(-1, BUCKETS)
