import math
import zlib
from collections import Counter

import pytest

from reelstar.llm import language
from reelstar.llm.language import identify_language, train_language_model
from reelstar.llm.queries import document_languages
from tests.llm.plain import documents, ngram_buckets, generate_text
from tests.support import rows

LETTERS = {"aa": "abcdefg", "bb": "efghijk", "el": "αβγδεζη"}


def make_training_documents(spark):
    records = [
        (n, generate_text(n, 40, alphabet), lang)
        for n in range(10)
        for lang, alphabet in LETTERS.items()
    ]
    return documents(spark, [*records, (90, None, "zz"), (91, "no label", None)])


def predict_languages(docs_df, model) -> list[tuple]:
    return [
        row[1:]
        for row in rows(
            identify_language(docs_df, model),
            "doc_id",
            "language.language",
            "language.score",
        )
    ]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    model = train_language_model(make_training_documents(spark))
    mostly_greek = generate_text(1, 20_000, LETTERS["aa"]) + generate_text(
        2, 60_000, LETTERS["el"]
    )
    texts = ["BAD CAB", "hij kij", mostly_greek, None, "", "12 + 3 🙂"]
    predictions = predict_languages(
        documents(spark, [*enumerate(texts), (None, "BAD CAB")]), model
    )
    assert model.languages == ("aa", "bb", "el")
    assert [lang for lang, _ in predictions] == [
        "aa",
        "bb",
        "el",
        "und",
        "und",
        "und",
        "aa",
    ]
    assert all(
        0.9 < score <= 1 if lang != "und" else score == 0 for lang, score in predictions
    )
    assert predict_languages(documents(spark, []), model) == []


def test_posteriors_match_reference_naive_bayes(spark):
    train_records = [
        (n, generate_text(n, 3, "abcd"), "xyz"[n % 5 % 3]) for n in range(30)
    ]
    texts = [
        "a",
        "bad",
        "Cab dab",
        "unseen qq",
        *(text for _, text, _ in train_records[:6]),
    ]
    counts_by_lang = {lang: Counter() for lang in "xyz"}
    for _, text, lang in train_records:
        counts_by_lang[lang].update(ngram_buckets(text, (1, 2, 3), 18))
    seen_buckets = set().union(*counts_by_lang.values())

    def reference_predict(text: str) -> tuple:
        buckets = [
            bucket
            for bucket in ngram_buckets(text, (1, 2, 3), 18)
            if bucket in seen_buckets
        ]
        joint = {
            lang: sum(row[2] == lang for row in train_records)
            * math.prod(
                (counts[bucket] + 0.01) / (counts.total() + 0.01 * len(seen_buckets))
                for bucket in buckets
            )
            for lang, counts in counts_by_lang.items()
        }
        return max(joint, key=joint.get), pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-4
        )

    predictions = predict_languages(
        documents(spark, enumerate(texts)),
        train_language_model(documents(spark, train_records)),
    )
    assert (
        predictions == list(map(reference_predict, texts))
        and min(score for _, score in predictions) < 0.8
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def predict_with_label(held_out_label: str) -> list[tuple]:
        assignments = [
            (n, list(LETTERS)[n % 3], zlib.crc32(b"%d" % n) % 4 == 2) for n in range(40)
        ]
        records = [
            (
                n,
                generate_text(n, 2, LETTERS[lang]),
                held_out_label if held_out else lang,
            )
            for n, lang, held_out in assignments
        ]
        documents(spark, records).write.parquet(
            f"{tmp_path}/{held_out_label}/documents.parquet"
        )
        return rows(document_languages(spark, f"{tmp_path}/{held_out_label}"))

    assert predict_with_label("aa") == predict_with_label("zz")


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs_df = documents(spark, [(1, "same", "yy"), (2, "same", "xx")])
    assert (
        predict_languages(docs_df, train_language_model(docs_df)) == [("xx", 0.5)] * 2
    )


def test_empty_model_predicts_undetermined(spark):
    assert predict_languages(
        documents(spark, [(1, "text")]), train_language_model(documents(spark, []))
    ) == [("und", 0)]


def test_training_enforces_broadcast_matrix_size_limits(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_CELLS", 4096)
    assert train_language_model(
        make_training_documents(spark), bits=10
    ).log_likelihoods.shape == (3, 1024)
    with pytest.raises(ValueError, match="bits <= 10"):
        train_language_model(make_training_documents(spark), bits=11)
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(make_training_documents(spark))


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample):
    predictions = rows(document_languages(spark, sample_dir))
    labels = dict(sample("documents", "doc_id", "lang"))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in sorted(labels)
    ]
    is_correct = [lang == labels[n] for n, held_out, lang, _ in predictions if held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
