"""Cluster near-duplicates with MinHash LSH, signature filtering, exact Jaccard verification and connected components.

1. Documents are deduplicated by shingle set. Each distinct set gets an id and one representative text.
2. Every member of an LSH bucket is compared with the bucket's pivot, the set with the smallest id. This takes linear
   work and already connects large clusters of near-duplicates.
3. Where a bucket still spans several components, all members outside its largest component are compared with all
   others. In an oversized bucket, such as one of pages generated from a template, only sets with few enough unique
   shingles to be the smaller set of a matching pair are used as probes. So every pair that shares a bucket is
   connected, compared or provably dissimilar, and no bucket is capped.
4. Documents inherit the components of their sets, so exact duplicates never go through the star steps of the
   connected components algorithm.

Comparisons run in tiles of bounded size, each of which returns no more edges than a spanning forest has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from reelstar.llm.components import find_connected_components
from reelstar.llm.groups import deduplicate_by_key, with_group_totals, with_group_values
from reelstar.llm.minhash import SIGNATURE_TYPE, MinHash
from reelstar.llm.overlaps import RankedSets
from reelstar.llm.texts import list_array, text_bytes
from reelstar.operators.joins import lookup_join, prefilter_by_keys
from reelstar.scratch import Scratch, stage

_SKETCH_TYPE = pa.struct(
    [("size", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())]
)
# Composite key that identifies a text, even when document ids are duplicated.
_TEXT_KEY = ("document", "text_hash")
# A text counts as one row of a tile per this many shingles, which bounds the tile's memory.
_SHINGLES_PER_ROW = 4096


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
    tile_side: int = 256,
) -> DataFrame:
    """Return each row's integer ``id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    A text that is null or has no words matches nothing. Rows that share an id are treated as one document, can match
    on any of their texts, and get the same component. A row with a null id matches nothing, has no component and is
    kept. A very long text is compared in full, and counts as several rows of a tile. Empty input gives empty output,
    and other columns are ignored. ``tile_side`` controls task size and does not affect the result.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("document"),
        text_bytes(text_column).alias("text"),
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    with Scratch(docs.sparkSession, "near_dedup") as scratch:
        sketches = scratch.stage(_compute_sketches(texts, minhash), "sketches")
        valid_sketches = sketches.where("size > 0 AND document IS NOT NULL")
        sets = scratch.stage(_assign_set_ids(valid_sketches), "sets")
        members = scratch.stage(_find_shared_buckets(sets, minhash), "members")
        matcher = _TiledMatcher(
            scratch.stage(_get_candidates(members, sets, texts), "candidates"),
            minhash,
            tile_side,
        )
        doc_sets = scratch.stage(_map_documents_to_sets(valid_sketches, sets), "owners")

        pivot_components = find_connected_components(
            matcher.links(_build_pivot_groups(members)), scratch, "first"
        )
        cross_edges = matcher.links(
            matcher.with_fewer_probes(
                _build_cross_component_groups(members, pivot_components, scratch),
                scratch,
            )
        )
        same_doc_edges = with_group_totals(
            doc_sets, "document", "id", least=(F.min, "id")
        ).select("id", "least")
        components = find_connected_components(
            pivot_components.union(cross_edges).union(same_doc_edges), scratch, "final"
        )

        labelled = lookup_join(
            sketches, _min_document_per_component(doc_sets, components), ["document"]
        ).selectExpr(
            "document AS id",
            "size AS n_shingles",
            "coalesce(smallest, document) AS component_id",
            "coalesce(smallest = document, true) AS kept",
        )
        return stage(labelled, "near_duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, with all columns unchanged.

    Rows with a null id are deduplicated by exact text.
    """
    labelled = find_near_duplicates(
        docs, id_column=id_column, text_column=text_column, minhash=minhash
    )
    doc_id = col(id_column).cast("long")
    key = struct(
        doc_id.alias("id"),
        when(doc_id.isNull(), sha2(text_bytes(text_column), 256)).alias("text"),
    )
    id_stats = labelled.groupBy("id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    duplicates = id_stats.where("rows > 1 OR NOT kept").withColumn(
        "text", lit(None).cast("string")
    )
    return deduplicate_by_key(
        docs, key, duplicates.select(struct("id", "text").alias("key"), "kept")
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the ``size``, ``digest`` and MinHash ``signature`` of each row's shingle set."""

    @arrow_udf("size long, digest binary, signature binary")
    def compute_sketch(column: pa.Array) -> pa.Array:
        sets = (minhash.shingles(text.as_py()) for text in column)
        return pa.array(
            [
                (len(hashes), xxh3_128_digest(hashes), minhash.signature(hashes))
                for hashes in sets
            ],
            _SKETCH_TYPE,
        )

    return texts.withColumn("sketch", compute_sketch("text")).select(
        *_TEXT_KEY, "sketch.*"
    )


def _assign_set_ids(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with the key of a representative text.

    The ``id`` is non-deterministic, so materialize the result before using it.
    """
    sets = sketches.groupBy("digest", "size", "signature").agg(
        F.min("document").alias("document"),
        min_by("text_hash", "document").alias("text_hash"),
    )
    return sets.withColumn("id", monotonically_increasing_id())


def _map_documents_to_sets(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``document`` and shingle set ``id``."""
    doc_digests = sketches.select("document", "digest").distinct()
    return with_group_values(
        doc_digests, "digest", "document", sets.select("digest", "id")
    ).drop("digest")


def _min_document_per_component(
    doc_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each ``document`` to the ``smallest`` document id in its component."""
    labelled = with_group_values(doc_sets, "id", "document", components)
    doc_components = labelled.select(
        "document", coalesce("component", "id").alias("component")
    ).distinct()
    return with_group_totals(
        doc_components, "component", "document", smallest=(F.min, "document")
    ).drop("component")


def _find_shared_buckets(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each LSH bucket with more than one set, with the bucket's smallest id as ``pivot``."""
    band_bytes = minhash.band_size * SIGNATURE_TYPE.itemsize
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    banded = sets.withColumn("band", explode(sequence(lit(0), lit(minhash.bands - 1))))
    members = banded.select(bucket.alias("bucket"), "band", "id", "size")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"), count("*").alias("members")
    )
    return lookup_join(
        members, bucket_stats.where("members > 1").drop("members"), ["bucket"], "inner"
    )


def _get_candidates(members: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the signature and one text of each set in a shared bucket, prefiltering to shuffle few other texts."""
    ids = members.select("id").distinct()
    candidate_sets = prefilter_by_keys(sets, ids, "id").join(ids, "id", "left_semi")
    candidate_texts = prefilter_by_keys(texts, candidate_sets, *_TEXT_KEY).distinct()
    return candidate_sets.join(candidate_texts, list(_TEXT_KEY)).select(
        "id", "signature", "text"
    )


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build one group per pivot from the members of all its buckets. Only the pivot is a probe."""
    return members.selectExpr(
        "pivot AS group",
        "0 AS band",
        "id",
        "size",
        "id AS component",
        "id = pivot AS is_probe",
    ).distinct()


def _build_cross_component_groups(
    members: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build one group per bucket that spans several components. Members outside the largest component are probes."""
    labelled = members.join(components, "id", "left").selectExpr(
        "bucket AS group", "band", "id", "size", "coalesce(component, id) AS component"
    )
    labelled = scratch.stage(labelled, "labelled")
    component_sizes = labelled.groupBy("group", "component").count().groupBy("group")
    summary = component_sizes.agg(
        F.max(struct("count", "component")).alias("largest"), count("*").alias("parts")
    )
    mixed = summary.where("parts > 1").select(
        "group", col("largest.component").alias("largest")
    )
    groups = lookup_join(labelled, mixed, ["group"], "inner").withColumn(
        "is_probe", expr("component <> largest")
    )
    return scratch.stage(groups.drop("largest"), "mixed")


@dataclass(frozen=True)
class _TiledMatcher:
    """Compares the probes of each group with all its members, a block of probes and a block of members at a time."""

    candidates: DataFrame
    minhash: MinHash
    side: int

    def links(self, groups: DataFrame) -> DataFrame:
        """Return verified edges between components. Texts are shuffled only to tiles where their signatures matched."""
        minhash = self.minhash
        with_signatures = self._dealt(groups).join(
            self.candidates.select("id", "signature"), "id"
        )
        candidate_pairs = with_signatures.groupBy("tile").applyInArrow(
            lambda tile: _find_candidate_pairs(tile, minhash),
            "tile long, id long, component long, partners array<long>",
        )
        with_texts = candidate_pairs.join(self.candidates.select("id", "text"), "id")
        return with_texts.groupBy("tile").applyInArrow(
            lambda tile: _confirmed(tile, minhash), "one long, other long"
        )

    def with_fewer_probes(self, groups: DataFrame, scratch: Scratch) -> DataFrame:
        """In groups with more probes than fit in a tile, use the anchors as probes if there are fewer of them.

        An anchor shares enough shingles with other members to be the smaller set of a matching pair. Every edge has
        an anchor at one end, so the same edges are found.
        """
        probe_counts = (
            groups.where("is_probe").groupBy("group").agg(count("*").alias("probes"))
        )
        large_groups = scratch.stage(
            probe_counts.where(col("probes") > self.side), "crowds"
        )
        if large_groups.isEmpty():
            return groups
        members = lookup_join(groups, large_groups, ["group"], "inner")
        anchors = scratch.stage(
            self._anchors(members.select("id", "size").distinct()), "anchors"
        )
        counts = (
            members.join(anchors, "id")
            .groupBy("group", "probes")
            .agg(count_if("is_anchor").alias("anchors"))
        )
        prunable_groups = counts.where("anchors < probes").selectExpr(
            "group", "true AS eased"
        )
        flagged = lookup_join(
            groups.join(anchors, "id", "left"), prunable_groups, ["group"]
        )
        updated = flagged.withColumn("is_probe", expr("if(eased, is_anchor, is_probe)"))
        return scratch.stage(updated.select(*groups.columns), "eased")

    def _anchors(self, sets: DataFrame) -> DataFrame:
        """Compute ``is_anchor`` for each set. Map-side aggregation keeps template shingles from becoming hot keys."""
        minhash = self.minhash

        @arrow_udf("array<long>")
        def compute_shingles(column: pa.Array) -> pa.Array:
            hashes = [minhash.shingles(text.as_py()) for text in column]
            return list_array(np.concatenate(hashes).view(np.int64), map(len, hashes))

        texts = (
            prefilter_by_keys(self.candidates, sets, "id")
            .select("id", "text")
            .join(sets, "id", "left_semi")
        )
        by_shingle = texts.select(
            "id", explode(compute_shingles("text")).alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("id").alias("id"), count("*").alias("holders")
        ).where("holders = 1")
        n_shared = col("size") - coalesce("count", lit(0))
        is_anchor = 100 * n_shared >= minhash.percent * (2 * col("size") - n_shared)
        return sets.join(unique_shingles.groupBy("id").count(), "id", "left").select(
            "id", is_anchor.alias("is_anchor")
        )

    def _dealt(self, groups: DataFrame) -> DataFrame:
        """Split each group into a grid of tiles, replicating members across one column and probes also across a row."""
        weight = least(
            greatest(col("size") / _SHINGLES_PER_ROW, lit(1)).cast("long"),
            lit(self.side),
        )
        grids = groups.groupBy("group").agg(
            ceil(F.sum(when(col("is_probe"), weight)) / self.side).alias("rows"),
            ceil(F.sum(weight) / self.side).alias("columns"),
        )
        replicated = lookup_join(groups, grids, ["group"]).selectExpr(
            "*",
            "if(is_probe, pmod(xxhash64(id), rows), -1) AS own_row",
            "pmod(hash(id), columns) AS own_column",
            "explode(sequence(0, rows - 1 + if(is_probe, columns - 1, 0))) AS step",
        )
        row = expr("if(step < rows, step, own_row)")
        column = expr(
            "if(step < rows, own_column, (own_column + step - rows + 1) % columns)"
        )
        return replicated.select(
            xxhash64("group", row, column).alias("tile"),
            (row == col("own_row")).alias("asks"),
            (column == col("own_column")).alias("answers"),
            *groups.drop("group").columns,
        )


def _find_candidate_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return the tile's rows in pairs that pass the signature filter, with each probe's matches as ``partners``."""
    ids, sizes, components, is_probe, is_tile_probe, is_tile_member = (
        tile[name].to_numpy()
        for name in ("id", "size", "component", "is_probe", "asks", "answers")
    )
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), SIGNATURE_TYPE
    ).reshape(len(tile), -1)
    earlier_bands = signatures.reshape(len(tile), minhash.bands, -1)[
        :, : tile["band"][0].as_py()
    ]
    candidate_ids = [ids[:0]] * len(tile)
    is_paired = np.zeros(len(tile), bool)
    for row in np.flatnonzero(is_tile_probe):
        should_compare = (
            is_tile_member
            & (components != components[row])
            & (~is_probe | (ids > ids[row]))
        )
        candidates = np.flatnonzero(
            should_compare & minhash.sizes_allow(sizes[row], sizes)
        )
        candidates = candidates[
            minhash.may_be_alike(signatures[row], signatures[candidates])
        ]
        if len(candidates):
            # A pair that also shares an earlier band is compared in that band's bucket.
            candidates = candidates[
                ~(earlier_bands[candidates] == earlier_bands[row])
                .all(axis=2)
                .any(axis=1)
            ]
            candidate_ids[row] = ids[candidates]
            is_paired[candidates] = True
            is_paired[row] |= len(candidates) > 0
    candidate_lists = list_array(np.concatenate(candidate_ids), map(len, candidate_ids))
    return (
        tile.select(["tile", "id", "component"])
        .append_column("partners", candidate_lists)
        .filter(is_paired)
    )


def _confirmed(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify a tile's candidate pairs on their full shingle sets, skipping pairs that are already connected."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    sets = RankedSets(
        [minhash.shingles(text.as_py()) for text in tile["text"]], minhash.percent
    )
    edges = []
    for row, candidate_ids in enumerate(tile["partners"].to_numpy()):
        candidates = ids.searchsorted(candidate_ids)
        candidates = candidates[components[candidates] != components[row]]
        if len(candidates):
            for component in set(components[sets.alike(row, candidates)].tolist()):
                edges.append((components[row], component))
                components[components == component] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])
