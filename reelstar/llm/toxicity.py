"""Score toxicity with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is a binary n-gram indicator multiplied
by the log-ratio of its counts in the two classes, so the logistic regression regularizes discriminative
n-grams weakly and the rest strongly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, desc, log, when, xxhash64
from pyspark.sql.types import StructType

from reelstar.llm.ngrams import NgramHasher
from reelstar.llm.texts import (
    list_array,
    text_bytes,
    iter_text_batches,
    iter_text_slices,
)
from reelstar.scratch import Scratch

NGRAMS = NgramHasher(sizes=(3, 4, 5, 6), bits=22)
# G-test critical value at p = 0.001.
MIN_EVIDENCE = 10.83
# Additive smoothing: the n-gram pseudocount for the smaller class, scaled proportionally for the larger class.
SMOOTHING = 2.0
# Elastic net L1 ratio. Zeroes out the many small weights that would otherwise accumulate in a long text.
L1_SHARE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the selected n-gram buckets, in ascending bucket order and premultiplied by their log-count ratios."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 50_000,
    max_features: int = 20_000,
    penalty: float = 1.0,
    class_balance: float = 0.5,
) -> ToxicityModel:
    """Train the classifier on the documents that ``labels`` marks as 1 (toxic) or 0 (clean).

    Training uses the full texts of up to ``max_examples`` labelled ids, sampled by lowest hash. This limit
    allows the labels to be broadcast, which avoids shuffling the corpus. Feature selection keeps the
    ``max_features`` n-grams whose counts differ most significantly between the classes.

    Toxic examples are weighted by ``(n_clean / n_toxic) ** class_balance`` relative to clean ones. At 0, recall
    on the minority class tends to be low; at 1 the classes have equal weight, at the cost of more false positives.

    Null ids and labels other than 0 and 1 are ignored, ids with conflicting labels are treated as toxic, and
    identical examples are deduplicated. If no n-gram is discriminative, for example when a class is empty, the
    model predicts the smoothed fraction of toxic examples for every text, or 0.5 if there are no examples.
    """
    valid_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        col(id_column).alias("id"), text_bytes(text_column).alias("text")
    )
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = valid_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
        examples = scratch.stage(
            texts.join(F.broadcast(sample), "id").select("label", "text").distinct(),
            "examples",
        )
        n_toxic, n_clean = examples.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        counts = scratch.stage(_document_counts(examples), "counts")
        buckets, ratios = _log_count_ratios(counts, n_toxic, n_clean, max_features)
        if not len(buckets):
            return ToxicityModel(
                buckets, ratios, math.log((n_toxic + 1) / (n_clean + 1))
            )
        estimator = LogisticRegression(
            regParam=penalty / (n_toxic + n_clean),
            elasticNetParam=L1_SHARE,
            standardization=False,
            maxIter=40,
        )
        vectors = _feature_vectors(examples, buckets, ratios, str(scratch / "features"))
        weighted_df = vectors.withColumn(
            "weight", _example_weight(n_toxic, n_clean, class_balance)
        )
        model = estimator.setWeightCol("weight").fit(weighted_df)
    return ToxicityModel(
        buckets, ratios * model.coefficients.toArray(), model.intercept
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add or replace the ``output`` column with a score from 0 to 1 for the full text; higher is more likely toxic.

    Null and empty texts are scored by the intercept alone. Rows are scored independently without a shuffle,
    so duplicate rows get the same score and empty input produces empty output.
    """
    return docs.withColumn(output, _predict_probability(docs, model, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.where(_predict_probability(docs, model, text_column) < threshold)


def _example_weight(n_toxic: int, n_clean: int, class_balance: float) -> Column:
    """Return class weights normalized to a mean of 1, so the regularization strength is unchanged."""
    toxic_weight = (n_clean / n_toxic) ** class_balance
    mean_weight = (toxic_weight * n_toxic + n_clean) / (n_toxic + n_clean)
    return when(col("label") == 1, toxic_weight / mean_weight).otherwise(
        1 / mean_weight
    )


def _document_counts(examples: DataFrame) -> DataFrame:
    """Compute each bucket's document frequency in the clean and toxic classes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NGRAMS.buckets), np.int32)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for row_slice, texts in iter_text_slices(batch["text"]):
                rows, buckets = NGRAMS.presence(texts)
                np.add.at(
                    counts.ravel(),
                    labels[row_slice][rows] * NGRAMS.buckets + buckets,
                    np.int32(1),
                )
        nonzero = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "clean": counts[0, nonzero],
                "toxic": counts[1, nonzero],
            }
        )

    partial_counts = examples.mapInArrow(
        count_partition, "bucket int, clean int, toxic int"
    )
    return partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _log_count_ratios(
    counts: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top buckets by G statistic and return them in ascending bucket order with their log-count ratios."""
    totals = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not all(totals):
        return np.empty(0, np.int32), np.empty(0)
    # Smooth both relative frequencies equally so that class imbalance does not bias rare n-grams.
    alpha = SMOOTHING / min(totals)
    ratio = log((col("toxic") / totals[0] + alpha) / (col("clean") / totals[1] + alpha))
    pooled_rate = (col("toxic") + col("clean")) / (n_toxic + n_clean)
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for doc_freq, n_docs in ((col("toxic"), n_toxic), (col("clean"), n_clean))
        for observed, expected in (
            (doc_freq, n_docs * pooled_rate),
            (n_docs - doc_freq, n_docs * (1 - pooled_rate)),
        )
    )
    scored_df = counts.select(
        "bucket", ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    selected_df = (
        scored_df.where(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "bucket")
        .limit(limit)
    )
    table = selected_df.toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _feature_vectors(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray, path: str
) -> DataFrame:
    """Build sparse feature vectors by writing Parquet in the ``VectorUDT`` layout and reading it back as vectors."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(buckets)
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                rows, feature_indices = extractor.of(texts)
                lengths = np.bincount(rows, minlength=len(texts))
                fields = {
                    "type": np.zeros(len(texts), np.int8),
                    "size": np.full(len(texts), len(buckets), np.int32),
                    "indices": list_array(feature_indices, lengths),
                    "values": list_array(ratios[feature_indices], lengths),
                }
                vectors = pa.record_batch(fields).to_struct_array()
                yield pa.record_batch(
                    {"label": batch["label"][row_slice], "features": vectors}
                )

    examples.mapInArrow(
        vectorize, f"label int, features {VectorUDT.sqlType().simpleString()}"
    ).write.parquet(path)
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.sparkSession.read.schema(schema).parquet(path)


def _predict_probability(
    docs: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    nonzero = model.weights != 0
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.buckets[nonzero], model.weights[nonzero], model.intercept)
    )

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets, weights, intercept = broadcast.value
        extractor = _FeatureExtractor(buckets)
        for texts in iter_text_batches(batches):
            rows, feature_indices = extractor.of(texts)
            margins = intercept + np.bincount(
                rows, weights[feature_indices], len(texts)
            )
            yield pa.array(np.exp(-np.logaddexp(0, -margins)))

    return toxicity(text_bytes(text_column))


class _FeatureExtractor:
    """Finds the selected n-gram buckets in texts and maps them to feature indices."""

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets.astype(np.uint32)
        self._chosen = np.zeros(NGRAMS.buckets, bool)
        self._chosen[buckets] = True

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows, buckets = NGRAMS.presence(texts, self._chosen)
        return rows, np.searchsorted(self._buckets, buckets).astype(np.int32)
