"""Word shingling, MinHash signatures and candidate pair filters for near-duplicate detection."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

from reelstar.llm.ngrams import run_starts
from reelstar.llm.perfect_hash import mix64

SIGNATURE_TYPE = np.dtype("<u2")
_SHINGLES_PER_BATCH = 256
_TEXT_BYTES_PER_BATCH = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words, with a Jaccard similarity threshold of ``percent``.

    With the defaults, a pair at exactly 75% shares no band with probability 2e-6, and one at 80% with 5e-9. The
    signature filter rejects a pair at the threshold with probability at most ``signature_risk``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_size: int = 5
    signature_risk: float = 1e-6
    seed: int = 0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the shingle set as sorted 64-bit hashes, after lowercasing A-Z and splitting on ASCII whitespace.

        A text with fewer than ``shingle_words`` words gives one shingle; a text with no words gives the empty set.
        """
        word_hashes = _hash_words(text)
        n_shingles = max(1, len(word_hashes) - self.shingle_words + 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = (hashes ^ hashes >> 29) * _MULTIPLIER + word_hashes[
                offset : offset + n_shingles
            ]
        hashes = np.sort(hashes)
        return hashes[run_starts(hashes)]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return a 16-bit fingerprint of the minimum of each hash function ``a * x + b`` modulo 2**64."""
        multipliers, addends = self._functions
        min_hashes = np.full(len(multipliers), 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            hashes = shingles[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            hashes += addends
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return mix64(min_hashes).astype(SIGNATURE_TYPE).tobytes()

    def may_be_alike(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows that match ``signature`` in enough positions to warrant an exact comparison."""
        return (other_signatures == signature).sum(
            axis=1, dtype=np.uint16
        ) >= self.least_agreement

    def sizes_allow(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the set sizes close enough to ``size`` for the Jaccard threshold to be reachable."""
        return 100 * np.minimum(size, other_sizes) >= self.percent * np.maximum(
            size, other_sizes
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching positions: the binomial ``signature_risk`` quantile at the threshold."""
        n_hashes = self.bands * self.band_size
        percent = self.percent
        probabilities = (
            math.comb(n_hashes, matches)
            * percent**matches
            * (100 - percent) ** (n_hashes - matches)
            / 100**n_hashes
            for matches in range(n_hashes)
        )
        return sum(cdf <= self.signature_risk for cdf in accumulate(probabilities))

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray]:
        random_bytes = hashlib.shake_128(f"minhash {self.seed}".encode()).digest(
            16 * self.bands * self.band_size
        )
        multipliers, addends = np.frombuffer(random_bytes, "<u8").reshape(2, -1)
        return multipliers | 1, addends


def _hash_words(text: bytes) -> np.ndarray:
    chunks, start = [np.empty(0, np.uint64)], 0
    while start < len(text):
        stop = text.find(b" ", start + _TEXT_BYTES_PER_BATCH) + 1 or len(text)
        words = text[start:stop].lower().split()
        chunks.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        start = stop
    return np.concatenate(chunks)
