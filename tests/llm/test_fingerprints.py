import random
from itertools import combinations, product

import numpy as np
import pytest

from reelstar.llm.fingerprints import (
    DIGEST_BYTES,
    digest_distances,
    compute_digests,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.plain import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_executed_plan, make_dataframe, rows


def plain_fingerprint(text: str | None) -> str:
    content, counts = (text or "").encode(), [0] * 256
    padded = bytes(4) + content + bytes(4)
    for start in range(len(content) + 4 if content else 0):
        for first, second in combinations(range(4), 2):
            triplet = sum(
                padded[start + offset] << 8 * offset for offset in (first, second, 4)
            )
            counts[triplet * 0x9E3779B97F4A7C15 % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    length_code = sum(
        11**exponent // 10**exponent <= len(content) for exponent in range(255)
    )
    ratios = "".join(
        f"{15 * quartile // (quartiles[2] or 1):x}" for quartile in quartiles[:2]
    )
    return f"{length_code:02x}{ratios}{body:0128x}"


def reference_similarity(left: str, right: str) -> float:
    def sum_costs(pairs) -> int:
        return sum((0, 1, 2, 6)[abs(x - y)] for x, y in pairs)

    def abs_diff(digits: slice) -> int:
        return abs(int(left[digits], 16) - int(right[digits], 16))

    codes = [
        [int(digest, 16) >> 2 * bucket & 3 for bucket in range(256)]
        for digest in (left, right)
    ]
    bucket_distance = min(
        1, 256 * sum_costs(zip(*codes)) / (sum_costs(product(*codes)) or 1)
    )
    return (
        1
        - 0.85 * bucket_distance
        - 0.1 * min(1, abs_diff(slice(2)) / 24)
        - 0.05 * (abs_diff(slice(2, 3)) + abs_diff(slice(3, 4))) / 30
    )


def alike(left: list[str], right: list[str]) -> np.ndarray:
    return 1 - digest_distances(
        *(compute_digests([text.encode() for text in texts]) for texts in (left, right))
    )


def test_edge_case_long_and_duplicate_texts_match_reference_at_any_position(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "ab",
        generate_text(1, 40_000),
        *reversed(EDGE_CASE_TEXTS),
    ]
    docs_df = documents(spark, enumerate(texts))
    result_df = with_fingerprint(docs_df, output="score")
    assert result_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        result_df
    )
    assert rows(result_df, "doc_id", "score") == list(
        enumerate(map(plain_fingerprint, texts))
    )
    assert plain_fingerprint(None) == "00" * DIGEST_BYTES


def test_empty_input_returns_no_rows(spark):
    result_df = with_fingerprint(documents(spark, []))
    assert (
        rows(result_df.select(fingerprint_similarity("fingerprint", "fingerprint")))
        == []
    )


def test_similarity_matches_reference_and_is_null_for_invalid_fingerprints(spark):
    fingerprints = list(
        map(
            plain_fingerprint,
            [
                "",
                "a",
                "b",
                "a" * 900,
                generate_text(1, 200),
                generate_text(1, 210),
                generate_text(2, 200),
            ],
        )
    )
    pairs = [
        *product(fingerprints, fingerprints),
        (None, fingerprints[0]),
        (fingerprints[0], "abcd"),
        ("not hex", fingerprints[0]),
    ]
    pairs_df = make_dataframe(
        spark,
        "n int, one string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    *valid_scores, a, b, c = [
        score
        for _, score in rows(
            pairs_df.select("n", fingerprint_similarity("one", "other"))
        )
    ]
    assert (
        valid_scores
        == pytest.approx([reference_similarity(*pair) for pair in pairs[:-3]])
        and a is b is c is None
    )
    scores = np.reshape(valid_scores, (len(fingerprints), -1))
    assert (
        (scores == scores.T).all()
        and (scores.diagonal() == 1).all()
        and scores.min() >= 0
    )
    assert scores[1, 2] < 0.5 and scores[4, 5] > 0.85 and scores[4, 6] < 0.4


def test_similarity_decreases_as_more_words_are_replaced():
    words = generate_text(1, 600).split()
    replacements = generate_text(2, 600).split()
    order = random.Random(3).sample(range(600), 600)
    variants = [
        " ".join(
            new_word if rank < num_replaced else word
            for word, new_word, rank in zip(words, replacements, order)
        )
        for num_replaced in (0, 6, 60, 200, 400, 600)
    ]
    scores = alike(variants, variants[:1] * len(variants))
    assert scores[0] == 1 and (np.diff(scores) < 0).all()


def test_suffix_of_long_text_affects_similarity():
    prefix = generate_text(1, 200_000)
    assert (
        alike(
            [prefix + generate_text(2, 50_000, "vwxyz")],
            [prefix + generate_text(3, 50_000, "01234")],
        )
        < 0.9
    )


def test_sample_document_is_more_similar_to_truncated_copy_than_to_another_document(
    sample,
):
    texts = list(dict.fromkeys(text for (text,) in sample("documents", "text") if text))
    is_more_similar = alike(
        texts, [text[: 3 * len(text) // 4] for text in texts]
    ) > alike(texts, [*texts[1:], texts[0]])
    assert is_more_similar.mean() > 0.98
