import math
import zlib
from collections import Counter

import pytest

from reelstar.llm import toxicity
from reelstar.llm.queries import toxicity_scores
from reelstar.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.plain import documents, ngram_buckets, generate_text
from tests.support import make_dataframe, rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic token used in place of a real insult.
TOXIC_TOKEN = "zyxwq"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            n,
            f"{generate_text(n, 20)} {TOXIC_TOKEN * (n % 5 == 0)} {generate_text(-n, n % 40)}",
        )
        for n in range(200)
    ]
    edge_case_docs = [(200, None), (None, TOXIC_TOKEN), docs[0]]
    edge_case_labels = [(200, 0), (None, 0), (1, None), (5, 0), (2, 7)]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    return train_toxicity(
        documents(spark, docs + edge_case_docs),
        make_dataframe(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_scores_full_text_without_truncation(spark, model):
    long_text = generate_text(1000, 60_000)
    input_rows = [
        (1, long_text),
        (2, f"{long_text} {TOXIC_TOKEN.upper()} ."),
        (3, None),
        (4, ""),
        (4, ""),
        (None, f"you {TOXIC_TOKEN} you"),
    ]
    scores = [
        score
        for _, score in rows(
            score_toxicity(documents(spark, input_rows), model), "doc_id", "toxicity"
        )
    ]
    assert [score >= 0.7 for score in scores] == [
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert 0 < scores[2] == scores[3] == scores[4]


def get_distinct_buckets(text: str | None) -> set[int]:
    return set(ngram_buckets(text, (3, 4, 5, 6), 22))


def test_scores_match_sigmoid_of_reference_margins(spark, model):
    texts = [
        None,
        "zyx",
        f"{TOXIC_TOKEN} {TOXIC_TOKEN}",
        f"x{TOXIC_TOKEN[1:]}",
        f"{generate_text(7, 50)} {TOXIC_TOKEN[:4]}",
        "É🙂",
    ]
    weights = dict(zip(model.buckets.tolist(), model.weights))
    margins = [
        model.intercept
        + sum(weights.get(bucket, 0) for bucket in get_distinct_buckets(text))
        for text in texts
    ]
    actual = rows(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "toxicity"
    )
    assert [score for _, score in actual] == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )
    assert len(set(margins)) > 3


def test_selected_ngrams_and_log_count_ratios_match_reference(spark):
    texts = [
        f"{generate_text(n, 8, 'abc')} {TOXIC_TOKEN if n % 8 in (0, 4, 5) else 'kind'}"
        for n in range(80)
    ]
    examples = [(int(n % 4 == 0), text) for n, text in enumerate(texts)]
    class_sizes = Counter(label for label, _ in examples)
    clean_counts, toxic_counts = (
        Counter(
            b
            for label, text in examples
            if label == target_label
            for b in get_distinct_buckets(text)
        )
        for target_label in (0, 1)
    )

    def compute_g_statistic(bucket: int) -> float:
        doc_fraction = (clean_counts[bucket] + toxic_counts[bucket]) / len(examples)
        present_cells = [
            (bucket_counts[bucket], class_sizes[label] * doc_fraction)
            for label, bucket_counts in enumerate((clean_counts, toxic_counts))
        ]
        absent_cells = [
            (class_sizes[label] - observed, class_sizes[label] - expected)
            for label, (observed, expected) in enumerate(present_cells)
        ]
        return 2 * sum(
            observed * math.log(observed / expected)
            for observed, expected in present_cells + absent_cells
            if observed
        )

    def compute_smoothed_frequency(bucket_counts: Counter, bucket: int) -> float:
        return bucket_counts[bucket] / bucket_counts.total() + 2 / min(
            clean_counts.total(), toxic_counts.total()
        )

    expected_buckets = sorted(
        bucket
        for bucket in clean_counts + toxic_counts
        if compute_g_statistic(bucket) >= 10.83
    )
    doc_counts = toxicity._document_counts(
        make_dataframe(spark, "label int, text binary", examples)
    )
    buckets, ratios = toxicity._log_count_ratios(
        doc_counts, class_sizes[1], class_sizes[0], limit=1000
    )
    assert buckets.tolist() == expected_buckets and ratios.min() < 0 < ratios.max()
    assert ratios == pytest.approx(
        [
            math.log(
                compute_smoothed_frequency(toxic_counts, b)
                / compute_smoothed_frequency(clean_counts, b)
            )
            for b in expected_buckets
        ]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(flip_held_out: bool) -> list[float]:
        data_dir = tmp_path / str(flip_held_out)
        doc_ids = range(90)
        docs_df = documents(
            spark,
            [
                (n, f"{generate_text(n, 5)} {TOXIC_TOKEN * (n % 4 == 0)}")
                for n in doc_ids
            ],
        )
        labels = [
            (n, int((n % 4 == 0) != (flip_held_out and zlib.crc32(b"%d" % n) % 3 == 1)))
            for n in doc_ids
        ]
        docs_df.coalesce(1).write.parquet(f"{data_dir}/documents.parquet")
        make_dataframe(spark, LABELS_SCHEMA, labels).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        return [
            score
            for _, score in rows(
                toxicity_scores(spark, str(data_dir)), "doc_id", "score"
            )
        ]

    baseline_scores = compute_scores(flip_held_out=False)
    assert (
        compute_scores(flip_held_out=True) == pytest.approx(baseline_scores)
        and max(baseline_scores) > 0.9
    )


def test_drop_toxic_keeps_clean_rows_unchanged(spark, model):
    docs_df = documents(
        spark, [(1, generate_text(1001, 30)), (2, f"a {TOXIC_TOKEN} b"), (3, None)]
    )
    assert rows(drop_toxic(docs_df, model)) == rows(docs_df.where("doc_id <> 2"))
    assert rows(drop_toxic(documents(spark, []), model)) == []


@pytest.mark.parametrize(("class_balance", "expected"), [(0, 1 / 2), (0.5, 3 / 4)])
def test_class_balance_upweights_minority_class(spark, class_balance, expected):
    # 10% of the texts are toxic. An equal number of clean texts also contain the toxic token, and no other feature separates them.
    docs_df = documents(
        spark,
        [
            (n, f"{TOXIC_TOKEN if n < 80 else 'hello'} {chr(0x4E00 + n)}")
            for n in range(400)
        ],
    )
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n < 40)) for n in range(400)]
    )
    scored_df = score_toxicity(
        docs_df.where("doc_id = 0"),
        train_toxicity(docs_df, labels_df, class_balance=class_balance),
    )
    assert rows(scored_df, "toxicity") == [(pytest.approx(expected, abs=0.02),)]


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_dataframe(spark, LABELS_SCHEMA, labels))
    )
    assert [score for (score,) in rows(scored_df, "toxicity")] == pytest.approx(
        [expected] * 2
    )


def test_predicts_held_out_labels(spark, sample_dir, sample):
    scores = rows(toxicity_scores(spark, sample_dir))
    labels = dict(sample("labels", "doc_id", "toxic"))
    assert [row[:2] for row in scores] == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for (n,) in sample("documents", "doc_id")
    ]
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in scores)
    labels_and_predictions = [
        (labels[n], predicted)
        for n, held_out, _, predicted in scores
        if held_out and n in labels
    ]
    assert labels_and_predictions.count((0, 1)) <= 0.02 * len(labels_and_predictions)
    assert labels_and_predictions.count((1, 1)) >= labels_and_predictions.count((1, 0))
