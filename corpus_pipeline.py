"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Each result is
materialized as Parquet, so losing an executor recomputes at most one stage. All stages except the last preserve
the input columns, whatever their names. Null text is treated as empty, long text is never truncated for scoring or
encoding, and empty input produces empty output. Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelstar.llm.exact_dedup import drop_exact_duplicates
from reelstar.llm.near_dedup import drop_near_duplicates
from reelstar.llm.queries import (
    TOXICITY_THRESHOLD,
    plan_corpus_mix,
    round_trip_tokens,
    table,
    build_toxicity_model,
)
from reelstar.llm.texts import use_small_batches
from reelstar.llm.toxicity import drop_toxic
from reelstar.scratch import Scratch
from reelstar.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled documents in ``sf_dir``."""
    use_small_batches(spark)
    return drop_toxic(
        docs, build_toxicity_model(spark, sf_dir), threshold=TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id even if that row is itself duplicated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to meet its source's target. Null is treated as a separate source."""
    return plan_corpus_mix(docs).apply(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and digests of the ids and decoded text for every input row, including duplicates."""
    use_small_batches(spark)
    return round_trip_tokens(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_transform) = STAGES
    output_scratch = Scratch(spark, final_name)
    with Scratch(spark, "corpus") as scratch, scratch.enclosing():
        for name, transform in intermediate_stages:
            with Scratch(spark, name) as stage_scratch, stage_scratch.enclosing():
                docs = scratch.stage(transform(spark, docs, sf_dir), name)
        return output_scratch.stage(final_transform(spark, docs, sf_dir), "rows")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
