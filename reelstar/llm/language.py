"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from reelstar.llm.ngrams import NgramHasher, run_starts
from reelstar.llm.texts import text_bytes, iter_text_batches, iter_text_slices

UNDETERMINED = "und"
# The matrix is broadcast, so a model with more cells than this is rejected.
MAX_CELLS = 1 << 24
MAX_LANGUAGES = 1 << 12
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihoods[language, bucket]`` and ``log_priors[language]``, with the languages in code point order."""

    languages: tuple[str, ...]
    ngrams: NgramHasher
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    sizes: tuple[int, ...] = (1, 2, 3),
    bits: int = 18,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model from per-language n-gram counts over the full texts.

    Counts are pre-aggregated per partition, so no text is shuffled. Rows with a null language or text are dropped,
    and duplicate rows count each time. If no rows remain, the model has no languages.

    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels, which cannot plausibly be
    languages, or if ``2**bits`` buckets per language exceed ``MAX_CELLS``. The latter error reports the largest
    valid ``bits``.
    """
    labelled = docs.select(
        col(language_column).cast("string").alias("language"),
        col(text_column).alias("text"),
    ).dropna()
    doc_counts = dict(
        labelled.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_column} has more than {MAX_LANGUAGES} different values."
        )
    languages = tuple(sorted(doc_counts))
    ngrams = NgramHasher(sizes, bits)
    if len(languages) * ngrams.buckets > MAX_CELLS:
        max_bits = (MAX_CELLS // len(languages)).bit_length() - 1
        raise ValueError(
            f"A model of {len(languages)} languages is too large to broadcast unless bits <= {max_bits}."
        )
    counts = _count_ngrams(labelled, languages, ngrams)
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + np.float32(smoothing)
    # Buckets unseen in training stay zero for every language, so unknown n-grams do not bias the prediction.
    log_likelihoods = np.zeros_like(counts)
    log_likelihoods[:, seen] = np.log(
        smoothed / smoothed.sum(axis=1, dtype=float, keepdims=True)
    )
    class_counts = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        languages, ngrams, np.log(class_counts / class_counts.sum()), log_likelihoods
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add or replace the struct column ``output`` with the predicted ``language`` of the full text and its ``score``.

    The score is the posterior probability; a tie goes to the language that sorts first. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages. Rows are scored independently
    without a shuffle, so duplicate rows get identical results and empty input gives empty output.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    languages = model.languages
    ngrams = model.ngrams
    log_priors = model.log_priors

    @arrow_udf("language string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*languages, UNDETERMINED])
        for texts in iter_text_batches(batches):
            predictions = np.full(len(texts), len(languages))
            scores = np.zeros(len(texts))
            if languages:
                has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
                log_joint = (
                    log_priors + _log_likelihoods(texts, ngrams, broadcast_matrix.value)
                )[has_letters]
                predictions[has_letters] = log_joint.argmax(axis=1)
                scores[has_letters] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            yield pa.StructArray.from_arrays(
                [labels.take(predictions), pa.array(scores)], ["language", "score"]
            )

    return docs.withColumn(output, predict_language(text_bytes(text_column)))


def _count_ngrams(
    labelled: DataFrame, languages: tuple[str, ...], ngrams: NgramHasher
) -> np.ndarray:
    language_ids = {language: index for index, language in enumerate(languages)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * ngrams.buckets, np.int64)
        for batch in batches:
            offsets = np.array(
                [
                    language_ids[language] * ngrams.buckets
                    for language in batch["language"].to_pylist()
                ]
            )
            for row_slice, texts in iter_text_slices(batch["text"]):
                for rows, buckets in ngrams.occurrences(texts):
                    np.add.at(counts, offsets[row_slice].take(rows) + buckets, 1)
        cells = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    partial_counts = labelled.withColumn("text", text_bytes("text")).mapInArrow(
        count_partition, "cell int, count long"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), ngrams.buckets), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _log_likelihoods(
    texts: list[str], ngrams: NgramHasher, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' sparse n-gram count matrix by the transpose of ``matrix``."""
    totals = np.zeros((len(texts), len(matrix)))
    batch_size = _CELLS_PER_BATCH // len(matrix)
    for sparse_counts in ngrams.counts(texts):
        for start in range(0, len(sparse_counts[0]), batch_size):
            rows, buckets, counts = (
                values[start : start + batch_size] for values in sparse_counts
            )
            row_starts = run_starts(rows)
            totals[rows[row_starts]] += np.add.reduceat(
                matrix.take(buckets, axis=1) * counts, row_starts, axis=1
            ).T
    return totals
