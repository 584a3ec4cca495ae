import random
from itertools import pairwise

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from reelstar.llm import near_dedup
from reelstar.llm.components import find_connected_components
from reelstar.llm.minhash import SIGNATURE_TYPE, MinHash
from reelstar.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from reelstar.llm.overlaps import RankedSets
from reelstar.llm.queries import near_duplicates
from reelstar.scratch import Scratch
from tests.llm import plain
from tests.llm.plain import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_dataframe, rows


def mutate_words(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def test_matches_brute_force_on_skewed_buckets_chains_and_edge_cases(spark):
    words = generate_text(1, 400).split()
    passage = generate_text(2, 60)
    chain = [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    near_threshold = [
        mutate_words(generate_text(3, 80), 2 + n % 3, n) for n in range(150)
    ]
    shared_prefix = [
        f"{passage} {generate_text(100 + n // 2, 8 + n % 15)}" for n in range(120)
    ]
    below_threshold = [generate_text(4, 78), generate_text(4, 104)]
    long_texts = [
        generate_text(5, 250_000),
        mutate_words(generate_text(5, 250_000), 99, 0),
    ]
    short_texts = ["a b c d", "A\tB c  d", "a b c d e", "É", "é"]
    texts = [
        *chain,
        *near_threshold,
        *shared_prefix,
        *below_threshold,
        *long_texts,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    input_rows = [
        *enumerate(texts, -9),
        (None, "one"),
        (900, "x y"),
        (901, "x y"),
        (901, "x y"),
        (901, "z"),
        (902, "z"),
    ]
    assert rows(
        find_near_duplicates(documents(spark, input_rows), tile_side=16)
    ) == plain.near_duplicates(input_rows)


def test_skewed_id_is_linked_through_each_of_its_texts(spark):
    texts = [generate_text(n, 100) for n in range(300)]
    near_duplicate_rows = [
        (n, mutate_words(text, 1, n)) for n, text in enumerate(texts)
    ]
    unrelated_rows = [(n, generate_text(n, 100)) for n in range(1000, 1300)]
    input_rows = [
        *((500, text) for text in texts),
        (500, None),
        *near_duplicate_rows,
        *unrelated_rows,
    ]
    actual = rows(find_near_duplicates(documents(spark, input_rows), tile_side=16))
    assert actual == plain.near_duplicates(input_rows)
    assert {component_id for doc_id, _, component_id, _ in actual if doc_id <= 500} == {
        0
    }


def make_templated_texts(count: int) -> list[str]:
    """Generate texts with a long common prefix and a pairwise Jaccard similarity of 67%."""
    return [
        f"{generate_text(0, 204)} {generate_text(seed, 50)}"
        for seed in range(1, count + 1)
    ]


@hypothesis.settings(deadline=None, database=None, max_examples=300)
@hypothesis.given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2),
    st.sampled_from([1, 50, 75, 100]),
)
def test_prefix_and_position_filters_have_no_false_negatives(sets, threshold_percent):
    ranked_sets = RankedSets(
        [np.array(sorted(shingles)) for shingles in sets], threshold_percent
    )
    for index, shingles in enumerate(sets):
        candidates = np.delete(np.arange(len(sets)), index)
        expected = [
            n
            for n in candidates
            if 100 * len(shingles & sets[n])
            >= threshold_percent * len(shingles | sets[n])
        ]
        assert ranked_sets.alike(index, candidates).tolist() == expected


def test_templated_texts_in_a_tile_skip_full_set_comparison(monkeypatch):
    monkeypatch.delattr(RankedSets, "_shared")
    ranked_sets = RankedSets(
        [MinHash().shingles(text.encode()) for text in make_templated_texts(200)], 75
    )
    assert not any(
        len(ranked_sets.alike(index, np.arange(index))) for index in range(1, 200)
    )


def test_templated_texts_scale_near_linearly_without_missing_duplicates(
    spark, monkeypatch
):
    pair_count = spark.sparkContext.accumulator(0)
    original_confirmed = near_dedup._confirmed

    def count_and_confirm_pairs(tile, minhash):
        pair_count.add(len(tile["partners"].combine_chunks().flatten()))
        return original_confirmed(tile, minhash)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm_pairs)
    texts = make_templated_texts(2000)
    borderline_duplicates = [
        " ".join([*text.split()[:219], generate_text(-seed, 35, "vwxyz")])
        for seed, text in enumerate(texts[:8])
    ]
    actual = rows(
        find_near_duplicates(
            documents(spark, enumerate(texts + borderline_duplicates))
        ),
        "id",
        "component_id",
    )
    assert actual == [(doc_id, doc_id % 2000) for doc_id in range(2008)]
    assert 0 < pair_count.value < 30 * len(texts)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 100)
    expected = [(1, text), (3, None), (4, ""), (5, generate_text(2, 100)), (None, text)]
    docs_df = documents(spark, [*expected, (2, mutate_words(text, 1, 0)), (1, text)])
    assert rows(drop_near_duplicates(docs_df)) == rows(documents(spark, expected))


def test_connected_components_maps_long_chains_and_hubs_to_roots(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:]),
        (7000, 7000),
        (7001, 7002),
        (7002, 7001),
    ]
    with Scratch(spark, "test") as scratch:
        actual = rows(
            find_connected_components(
                make_dataframe(spark, "a long, b long", [*edges, (None, 1)]),
                scratch,
                "edges",
            )
        )
    assert actual == sorted(
        (node, root) for node, root in plain.components(edges).items() if node != root
    )


def test_signature_match_rate_and_independence_meet_lsh_assumptions():
    minhash = MinHash()
    signature_matches = []
    band_matches = []
    for seed in range(400):
        words = generate_text(seed, 84).split()
        left, right = (
            minhash.shingles(" ".join(part).encode())
            for part in (words[:74], words[10:])
        )
        ranked_sets = RankedSets(
            [left, right, np.append(right, np.uint64(2**64 - 1))], minhash.percent
        )
        assert ranked_sets.alike(0, np.array([1, 2])).tolist() == [1]
        match_mask = np.equal(
            *(
                np.frombuffer(minhash.signature(shingles), SIGNATURE_TYPE)
                for shingles in (left, right)
            )
        )
        signature_matches.append(match_mask.sum())
        band_matches.append(match_mask.reshape(minhash.bands, -1).all(axis=1).sum())
    assert np.mean(signature_matches) == pytest.approx(180, abs=1.5) and np.std(
        signature_matches
    ) == pytest.approx(6.7, abs=1)
    assert np.mean(band_matches) == pytest.approx(48 * 0.75**5, abs=0.6)
    assert min(band_matches) > 0 and min(signature_matches) >= minhash.least_agreement


def test_near_duplicates_matches_reference_on_sample_data(spark, sample_dir, sample):
    assert rows(near_duplicates(spark, sample_dir)) == plain.near_duplicates(
        sample("documents", "doc_id", "text")
    )
