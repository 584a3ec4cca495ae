"""A minimal perfect hash function that maps n keys to slots 0 to n - 1 using about 3.3 bits per key.

Keys are hashed into a bit array with two bits per key. A key with no collision sets its bit; colliding keys move to
the next level. A key's slot is the rank of its bit (the number of set bits before it). See Limasset et al., "Fast
and scalable minimal perfect hashing for massive key sets" (2017).
"""

from __future__ import annotations

import numpy as np

_MAX_LEVELS = 64


class PerfectHash:
    """Maps keys (rows of two 64-bit hashes) to slots. ``level_words`` holds each level's length within ``words``."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self.level_words, self.words = level_words, words
        popcounts = np.bitwise_count(words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys are not all different.")
            n_bits = 64 * (len(keys) // 32 + 1)
            positions = _positions(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot in 1.7 probes on average. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            positions = _positions(keys[pending], level, 64 * n_words)
            word_index = word_offset + (positions >> 6)
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self.words[word_index] & bit_mask != 0
            ranks = self._ones_before[word_index] + np.bitwise_count(
                self.words[word_index] & (bit_mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return slots


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit words in which each input bit affects all output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(n_bits)
    ).astype(np.int64)
