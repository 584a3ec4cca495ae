"""Compute hashed character n-grams for a batch of texts as a sparse matrix in coordinate (COO) format."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

WINDOW = 1 << 16
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of lower-cased text, padded with a space at both ends, into ``2**bits`` buckets."""

    sizes: tuple[int, ...]
    bits: int

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def occurrences(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and bucket of every n-gram in chunks of at most ``WINDOW``, regardless of text length."""
        padded = [f" {text.lower()} " for text in texts]
        joined = "".join(padded)
        offsets = np.cumsum([0, *map(len, padded)])
        max_size = max(self.sizes)
        for start in range(0, len(joined), WINDOW):
            stop = start + WINDOW + max_size - 1
            code_points = np.frombuffer(joined[start:stop].encode("utf-32-le"), "<u4")
            rows = np.repeat(
                np.arange(len(texts), dtype=np.int32),
                np.diff(offsets.clip(start, stop)),
            )
            hashes = np.ones(min(WINDOW, len(code_points)), np.uint32)
            for size in range(1, min(max_size, len(code_points)) + 1):
                ngram_ends = slice(size - 1, size - 1 + WINDOW)
                hashes = (
                    hashes[: len(code_points[ngram_ends])] + code_points[ngram_ends]
                ) * _MULTIPLIER
                if size in self.sizes:
                    in_same_row = rows[: len(hashes)] == rows[ngram_ends]
                    yield rows[ngram_ends][in_same_row], hashes[in_same_row] >> (
                        32 - self.bits
                    )

    def counts(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse matrices (rows, buckets, counts), each sorted by row, that sum to the total n-gram counts."""
        for rows, buckets in self.occurrences(texts):
            flat_indices = np.sort(self._cells(rows, buckets, len(texts)))
            starts = run_starts(flat_indices)
            yield *self._coordinates(flat_indices[starts]), np.diff(
                starts, append=len(flat_indices)
            )

    def presence(
        self, texts: Sequence[str], bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, bucket) pairs in ascending order, optionally filtered by ``bucket_mask``."""
        chunks = [np.empty(0, np.uint32)]
        for rows, buckets in self.occurrences(texts):
            if bucket_mask is not None:
                matches = np.flatnonzero(bucket_mask.take(buckets))
                rows, buckets = rows[matches], buckets[matches]
            chunks.append(self._cells(rows, buckets, len(texts)))
            if len(chunks) > 32:
                chunks = [_merge_distinct(chunks)]
        return self._coordinates(_merge_distinct(chunks))

    def _cells(self, rows: np.ndarray, buckets: np.ndarray, n_rows: int) -> np.ndarray:
        return (
            rows.astype(np.uint32 if n_rows * self.buckets <= 1 << 32 else np.int64)
            << self.bits
            | buckets
        )

    def _coordinates(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return flat_indices >> self.bits, flat_indices & (self.buckets - 1)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def _merge_distinct(parts: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(parts))
    return values[run_starts(values)]
