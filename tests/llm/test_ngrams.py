from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstar.llm import ngrams
from reelstar.llm.ngrams import NgramHasher
from reelstar.llm.texts import slice_by_size
from tests.llm.plain import ngram_buckets, generate_text

HASHER = NgramHasher((1, 3, 4), 12)


def reference_bucket_counts(texts: list[str]) -> Counter:
    buckets_per_text = (
        ngram_buckets(text, HASHER.sizes, HASHER.bits) for text in texts
    )
    return Counter(
        (row, bucket)
        for row, buckets in enumerate(buckets_per_text)
        for bucket in buckets
    )


def assert_hasher_matches_reference(texts: list[str]) -> None:
    actual = Counter()
    expected = reference_bucket_counts(texts)
    for rows, buckets, counts in HASHER.counts(texts):
        actual.update(dict(zip(zip(rows.tolist(), buckets.tolist()), counts.tolist())))
    assert actual == expected
    assert list(zip(*HASHER.presence(texts))) == sorted(expected)


@settings(deadline=None)
@given(st.lists(st.text(max_size=12), max_size=5))
def test_no_ngram_spans_two_texts(texts):
    assert_hasher_matches_reference(texts)


def test_windowing_does_not_drop_or_duplicate_ngrams(monkeypatch):
    monkeypatch.setattr(ngrams, "WINDOW", 50)
    assert_hasher_matches_reference(
        [generate_text(1, 300), "", generate_text(2, 7), generate_text(3, 100)]
    )


def test_slices_cover_all_rows_within_size_limit():
    assert list(slice_by_size(np.array([4, 4, 4, 30, 0, 0, 10]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 7),
    ]
