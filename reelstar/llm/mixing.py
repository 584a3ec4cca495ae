"""Mix sources to target weights, capping the number of epochs per source. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelstar.operators.joins import lookup_join
from reelstar.scratch import Scratch, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Each source is split into 2**_RANGE_BITS hash ranges, so only the range containing its cutoff has to be sorted.
_RANGE_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """The result of ``plan_mix``. ``sources`` has each source's ``source_size``, ``weight`` and ``target``."""

    sources: DataFrame
    _sizes: DataFrame
    _source: Column
    _draw: Column

    def report(self) -> DataFrame:
        """Return one row per document describing how it is sampled.

        Columns: ``id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled).
        """
        allocations = self._with_copies(self._sizes).withColumn(
            "taken", col("copies") * col("size")
        )
        return allocations.select(
            "id", "source", "size", "source_size", "target", "copies", "taken"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each document, with all columns unchanged."""
        packed = docs.select(
            self._source.alias("source"),
            self._draw.alias("draw"),
            struct("*").alias("row"),
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(packed).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        in_last_pass = (_range_of("draw") < col("last_range")) | (
            col("draw") <= col("last_draw")
        )
        copies = coalesce("passes", lit(0)) + when(in_last_pass, 1).otherwise(0)
        return lookup_join(df, self.sources, ["source"]).withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Allocate ``budget_share`` times the corpus word count across sources by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_epochs`` times its source's word count. The excess is redistributed by weight
    until all targets fit or all sources are capped. Each source is repeated for as many full epochs as its target
    allows. For the remainder, documents are sampled in seeded hash order while that brings the total closer to the
    target, so the error is at most half a document. Documents are never truncated.

    The plan has one row per source, so applying it needs no sort of the documents, and it does not depend on their
    order or partitioning. Null is treated as a regular source. A null text has no words. A source with no positive
    weight or no words gets no budget. Rows with the same id and text are sampled or dropped together. Empty input
    gives an empty mix, and other columns are ignored.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative.")
    source = col(source_column)
    doc_hash = xxhash64(lit(seed), id_column, text_column)
    n_words = coalesce(regexp_count(text_column, lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    sizes = stage(
        docs.select(id_column, source, n_words, doc_hash).toDF(
            "id", "source", "size", "draw"
        ),
        "mix_sizes",
    )
    with Scratch(docs.sparkSession, "mixing") as scratch:
        range_sizes = sizes.groupBy("source", _range_of("draw").alias("range")).agg(
            F.sum("size").alias("size")
        )
        ranges = scratch.stage(range_sizes, "ranges")
        max_weights = weights.groupBy("source").agg(
            F.max(col("weight").cast("double")).alias("weight")
        )
        weighted = lookup_join(
            ranges.groupBy("source").agg(F.sum("size").alias("source_size")),
            max_weights,
            ["source"],
        )
        sources = scratch.stage(
            weighted.withColumn("weight", greatest("weight", lit(0.0))), "sources"
        )
        targets = _allocate_budget(sources, budget_share, max_epochs)
        return MixPlan(
            stage(_with_last_pass(targets, ranges, sizes), "mix_sources"),
            sizes,
            source,
            doc_hash,
        )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, in code point order with nulls last."""
    sources = docs.select(col(source_column).alias("source")).distinct()
    order = asc_nulls_last("source")
    partitioned = stage(
        sources.repartitionByRange(order).withColumn("part", spark_partition_id()),
        "source_names",
    )
    # Only the per-partition counts go through the single-partition window.
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = partitioned.groupBy("part").count().select("part", offset.alias("before"))
    index = (
        col("before") + row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    )
    weight = get(
        lit([float(value) for value in pattern]), (index % len(pattern)).cast("int")
    )
    return partitioned.join(offsets, "part").select("source", weight.alias("weight"))


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Set targets by capped water-filling: raise the words per unit of weight until no more sources hit their cap."""
    cap = max_epochs * col("source_size").cast("double")
    level = 0.0
    prev_n_capped = None
    while True:
        is_capped = col("weight") * level >= cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            budget_share * F.sum("source_size")
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _with_last_pass(
    targets: DataFrame, ranges: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Add each source's full epoch count (``passes``) and partial epoch cutoff (``last_range``, ``last_draw``)."""
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("passes", passes)
    remainders = targets.select(
        "source", (col("target") - col("passes") * col("source_size")).alias("wanted")
    )

    def words_before(order_column: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_column)
        ) - col("size")

    budgets = lookup_join(ranges, remainders, ["source"]).withColumn(
        "wanted", col("wanted") - words_before("range")
    )
    sampled_ranges = budgets.where("wanted > 0").groupBy("source")
    cutoff_ranges = sampled_ranges.agg(
        F.max("range").alias("range"), F.min("wanted").alias("wanted")
    )
    cutoff_docs = lookup_join(
        sizes.withColumn("range", _range_of("draw")),
        cutoff_ranges,
        ["source", "range"],
        "inner",
    )
    sizes_by_hash = cutoff_docs.groupBy("source", "range", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    flagged = sizes_by_hash.withColumn(
        "is_taken", words_before("draw") + col("size") / 2 < col("wanted")
    )
    cutoffs = flagged.groupBy("source").agg(
        F.max("range").alias("last_range"),
        F.max(when(col("is_taken"), col("draw"))).alias("last_draw"),
    )
    return lookup_join(targets, cutoffs, ["source"])


def _range_of(hash_column: str) -> Column:
    return shiftright(hash_column, 64 - _RANGE_BITS)
