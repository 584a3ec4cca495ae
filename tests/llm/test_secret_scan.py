"""Tests for secret scanning. All credentials in this module are fake."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, signum

from reelstar.llm.queries import secret_spans
from reelstar.llm.randomness import (
    ALPHABET,
    KEY_ALPHABETS,
    samples_from_corpus,
    train_randomness,
)
from reelstar.llm.secret_scan import (
    KNOWN_SECRET_RULES,
    find_secrets,
    make_random_string_rule,
)
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    documents,
    known_secrets,
    generate_text,
    sha256,
)
from tests.support import get_executed_plan, make_dataframe, rows

IDENTIFIERS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByClassName",
    "internationalization",
    "MAXIMUM_CONNECTION_TIMEOUT",
    "spark_sql_shuffle_partitions",
    "com/articles/2024/how-to-bake-bread",
    "4111-1111-1111-1111-2024",
    "------------------------",
    "Donaudampfschifffahrtsgesellschaft",
]


def collect_secret_spans(spark, texts, rules) -> list[list[tuple]]:
    result_rows = rows(
        find_secrets(documents(spark, enumerate(texts)), rules), "doc_id", "secrets"
    )
    return [[tuple(span) for span in spans] for _, spans in result_rows]


def reference_random_spans(text: str, model) -> list[tuple]:
    def compute_log_likelihood_ratio(token: str) -> float:
        states = [0, *(1 + ALPHABET.index(char) for char in token)]
        return sum(
            round(model.log_ratios[prev_state * 67 + next_state], 3)
            for prev_state, next_state in pairwise(states)
        )

    matches = re.finditer("[A-Za-z0-9+/_-]{12,}", text)
    return [
        ("random", *match.span())
        for match in matches
        if re.search("[A-Za-z]", match[0])
        and compute_log_likelihood_ratio(match[0]) >= 10
    ]


def reference_log_likelihood(token: str, samples: list[str]) -> float:
    def get_char_class(char: str) -> str:
        char_classes = (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            "+/_-",
            "^",
        )
        return next(char_class for char_class in char_classes if char in char_class)

    def get_transitions(text: str) -> list[tuple[str, str]]:
        return list(pairwise("^" + re.sub("[^A-Za-z0-9+/_-]", "^", text)))

    transitions = [
        transition for sample in samples for transition in get_transitions(sample)
    ]
    log_likelihood = 0.0
    for prev_char, next_char in get_transitions(token):
        class_counts = Counter(
            get_char_class(dst)
            for src, dst in transitions
            if get_char_class(src) == get_char_class(prev_char)
        )
        char_counts = Counter(dst for src, dst in transitions if src == prev_char)
        backoff_prob = (
            class_counts[get_char_class(next_char)] / len(get_char_class(next_char)) + 1
        ) / (class_counts.total() + 67)
        log_likelihood += math.log(
            0.3 * backoff_prob
            + 0.7
            * (char_counts[next_char] + 67 * backoff_prob)
            / (char_counts.total() + 67)
        )
    return log_likelihood


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness(
        samples_from_corpus(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


def test_known_secret_rules_match_reference(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        " ",
        "\n",
        "🙂",
    ]
    fragments += ["ABCDEFG", "0123abcd", "0123456", "é", "token=", "x.y/z"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret : ABCDEFGHIJKLMN",
        "AKIA" + "A" * 13,
        "AKIA" + "0" * 16,
        "f" * 15,
    ]
    expected = list(map(known_secrets, texts))
    assert {kind for spans in expected[:400] for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_secret_spans(spark, texts, KNOWN_SECRET_RULES) == expected


def test_scans_long_text_with_many_secrets(spark):
    text = "é 0123456789abcdef " * 40_000 + "tail " * 200_000
    assert collect_secret_spans(spark, [text], KNOWN_SECRET_RULES) == [
        known_secrets(text)
    ]


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in KEY_ALPHABETS
        for _ in range(40)
    ]
    actual = collect_secret_spans(
        spark,
        [f"🙂 {token}." for token in IDENTIFIERS + keys],
        [make_random_string_rule(model)],
    )
    assert actual[: len(IDENTIFIERS)] == [[]] * len(IDENTIFIERS)
    assert actual.count([("random", 2, 42)]) >= 0.95 * len(keys)


def test_model_detects_keys_as_short_as_known_patterns(spark, model):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=12 + n % 8))
        for n in range(400)
    ]
    assert sum(
        map(len, collect_secret_spans(spark, keys, [make_random_string_rule(model)]))
    ) >= 0.95 * len(keys)


def test_score_matches_log_likelihood_ratio_of_reference_markov_models(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choices(ALPHABET, k=30)) for _ in range(40)]
    words = [*IDENTIFIERS, "naïve café"]
    samples = [*((key, True) for key in keys), *((word, False) for word in words)]
    score_col = train_randomness(
        make_dataframe(spark, "sample string, is_random boolean", samples)
    ).score(col("token"))
    tokens = sorted([keys[0], "getProxyName", "x", "Zq9+/-_é🙂 a"])
    actual = rows(
        make_dataframe(spark, "token string", zip(tokens)).select("token", score_col)
    )
    expected = [
        reference_log_likelihood(token, keys) - reference_log_likelihood(token, words)
        for token in tokens
    ]
    assert [score for _, score in actual] == pytest.approx(expected, abs=0.01)


def test_secret_spans_detects_unknown_key_format_in_each_duplicate_row(spark, tmp_path):
    secret_row = (1, "sign in with q7Zx2LmV9pKd4Rw please")
    input_rows = [
        secret_row,
        secret_row,
        (2, None),
        *((n, generate_text(n, 200)) for n in range(3, 30)),
    ]
    documents(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))
    flagged_df = secret_spans(spark, str(tmp_path)).where("spans <> ''")
    assert rows(flagged_df) == [(1, 0, 0, 0, sha256(""), "random:13:28")] * 2


def test_training_labels_determine_randomness_score_sign(spark):
    samples = [
        ("abababab" * 50, True),
        ("cdcdcdcd" * 50, False),
        (None, True),
        ("", False),
        ("cdcd" * 999, None),
    ]
    tokens_df = make_dataframe(
        spark, "token string", [("",), ("abab",), ("cdcd",), (None,)]
    )

    def get_score_signs(training_rows):
        score_col = train_randomness(
            make_dataframe(spark, "sample string, is_random boolean", training_rows)
        ).score(col("token"))
        return [sign for _, sign in rows(tokens_df.select("token", signum(score_col)))]

    assert get_score_signs(samples) == [0, 1, -1, None]
    assert get_score_signs([]) == [0, 0, 0, None]


def test_model_trained_on_empty_corpus_does_not_flag_identifiers(spark):
    rules = [
        *KNOWN_SECRET_RULES,
        make_random_string_rule(
            train_randomness(samples_from_corpus(documents(spark, [])))
        ),
    ]
    assert collect_secret_spans(spark, IDENTIFIERS, rules) == [[]] * len(IDENTIFIERS)
    assert collect_secret_spans(spark, [], rules) == []


def test_scans_sample_data_without_python_udfs_or_shuffle(
    spark, sample_dir, sample, model
):
    def format_spans(spans) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    result_df = secret_spans(spark, sample_dir)
    for (doc_id, text), (*summary, spans) in zip(
        sorted(sample("documents", "doc_id", "text")), rows(result_df), strict=True
    ):
        known_spans = known_secrets(text)
        kinds = [kind for kind, _, _ in known_spans]
        assert summary == [
            doc_id,
            *map(kinds.count, ("assign", "access", "hex")),
            sha256(format_spans(known_spans)),
        ]
        assert spans == format_spans(
            sorted(
                known_spans + reference_random_spans(text, model),
                key=lambda span: span[1],
            )
        )
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Exchange")
    )
