"""Tests for caching per-word token IDs across batches."""

import pyarrow as pa
import pytest

from reelstar.llm.words import TOKEN_IDS_TYPE, WordCache, encode_by_word

BATCHES = [
    ["one two two", ""],
    [""],
    ["one two"],
    ["three two " + "x" * 500],
    ["señor two one", "three"],
]


@pytest.mark.parametrize(
    ("limit", "twos", "threes"), [(0, 4, 2), (200, 1, 2), (1 << 20, 1, 1)]
)
def test_cache_limit_affects_cache_misses_but_not_token_ids(limit, twos, threes):
    cache, cache_misses = WordCache(limit), []

    def encode_as_bytes(words: list[str]) -> pa.ListArray:
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words], TOKEN_IDS_TYPE)

    for texts in BATCHES:
        actual = pa.chunked_array(
            encode_by_word(pa.array(texts, pa.binary()), encode_as_bytes, cache)
        )
        assert actual.to_pylist() == [list(text.encode()) for text in texts]
    assert (cache_misses.count(" two"), cache_misses.count("three")) == (twos, threes)
