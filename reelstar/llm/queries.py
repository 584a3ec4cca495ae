"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from reelstar.llm import bpe
from reelstar.llm.alignment import TokenizerPair, align_tokens, count_links, score_links
from reelstar.llm.clustering import cluster_vectors
from reelstar.llm.exact_dedup import find_exact_duplicates
from reelstar.llm.inner_products import quantize, top_inner_products
from reelstar.llm.language import identify_language, train_language_model
from reelstar.llm.mixing import MixPlan, plan_mix, assign_cyclic_weights
from reelstar.llm.near_dedup import find_near_duplicates
from reelstar.llm.randomness import samples_from_corpus, train_randomness
from reelstar.llm.secret_scan import (
    KNOWN_SECRET_RULES,
    find_secrets,
    make_random_string_rule,
)
from reelstar.llm.texts import use_small_batches
from reelstar.llm.token_store import write_token_store
from reelstar.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from reelstar.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from reelstar.scratch import Scratch

TOXICITY_THRESHOLD = 0.7


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third of the labels is held out for evaluation."""
    use_small_batches(spark)
    scored = score_toxicity(
        table(spark, data_dir, "documents"),
        build_toxicity_model(spark, data_dir),
        output="score",
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, after flooring to multiples of 1/256."""
    vectors = _quantized_embeddings(spark, data_dir)
    return top_inner_products(
        vectors.where("id % 50 = 0"), vectors, k=5
    ).withColumnRenamed("item_id", "vec_id")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return round_trip_tokens(table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and return each page's record metadata."""
    archive_dir = str(Scratch(spark, "archives"))
    write_archives(table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_records(read_index(spark, archive_dir))).select(
        col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to_page").cast("long").alias("refers_to"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then look up each one and return its offset, token count and checksum."""
    docs = table(spark, data_dir, "documents")
    tokenizer_path = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    fetched = write_token_store(
        docs, str(Scratch(spark, "tokens")), tokenizer_path, end_id=0
    ).fetch(docs)
    return fetched.select(
        col("key").alias("doc_id"), "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    report = plan_corpus_mix(table(spark, data_dir, "documents")).report()
    return report.select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans of likely credentials in each document. The counts and digest cover known patterns only."""
    docs = table(spark, data_dir, "documents")
    scanned = find_secrets(
        docs,
        [
            *KNOWN_SECRET_RULES,
            make_random_string_rule(train_randomness(samples_from_corpus(docs))),
        ],
    )
    known_kinds = [rule.kind for rule in KNOWN_SECRET_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 75% similarity threshold."""
    return find_near_duplicates(table(spark, data_dir, "documents")).withColumnRenamed(
        "id", "doc_id"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, choosing the largest id in each group as the one to keep."""
    return find_exact_duplicates(table(spark, data_dir, "documents")).withColumnRenamed(
        "id", "doc_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One quarter of the documents is held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    scored = identify_language(
        docs, train_language_model(docs.where(~held_out)), output="found"
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.language").alias("lang_pred"),
        "found.score",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 40 clusters in five iterations and return each embedding's cluster, distance and cluster inertia."""
    clustering = cluster_vectors(
        _quantized_embeddings(spark, data_dir), 40, width=64, iterations=5, seed=2
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    clusters = clustering.clusters().withColumn("centroid_sha256", digest)
    inertia_exprs = "inertia AS cluster_inertia", "total_inertia AS inertia"
    members = clustering.members.join(broadcast(clusters), "cluster")
    return members.selectExpr(
        "id AS vec_id", "cluster", "distance", *inertia_exprs, "centroid_sha256"
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    use_small_batches(spark)
    paths = (
        _tokenizer_file(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    tokenizers = TokenizerPair.read(*paths)
    aligned = align_tokens(table(spark, data_dir, "documents"), tokenizers).select(
        "doc_id", "alignment.*"
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with Scratch(spark, "alignment") as scratch:
        aligned = scratch.stage(
            aligned.withColumn("groups_sha256", digest).drop("groups"), "links"
        )
        scored = score_links(aligned, count_links(aligned, tokenizers), tokenizers)
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "links.*", "groups_sha256"
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = table(spark, data_dir, "labels").where(~_in_fold(1, of=3))
    return train_toxicity(table(spark, data_dir, "documents"), labels)


def plan_corpus_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the corpus word count as its budget, cyclic weights of 1, 2 and 3, and at most three epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), budget_share=1.0, max_epochs=3
    )


def round_trip_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document to ``token_ids`` with the multilingual vocabulary, adding digests for verification."""
    model = bpe.build_sentencepiece_model(
        bpe.read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    )
    tokenized = bpe.encode_and_decode(docs, model).select("doc_id", "bpe.*")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _quantized_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = table(spark, data_dir, "embeddings")
    return embeddings.select(
        col("vec_id").alias("id"), quantize(col("embedding"), 256).alias("vector")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership deterministically by hashing ``doc_id``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name
