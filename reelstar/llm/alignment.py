"""Align the output of two tokenizers by byte span and count co-occurring token id pairs.

The counts can be used to transfer embeddings or logits between vocabularies. Tokenizer A is byte-level BPE and
receives the text with a leading space. Tokenizer B is a SentencePiece model, which adds that space itself. Shared
token boundaries split a text into *groups*, and each pair of tokens with overlapping byte spans is a *link*.

Texts are aligned within their input partitions. Only partial counts and the links of rare id pairs are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    struct,
)

from reelstar.llm.intervals import CoalescedIntervals, coalesce
from reelstar.llm.piece_models import lasting_piece_encoder, piece_bytes
from reelstar.llm.texts import (
    ARROW_BATCH_BYTES,
    SLICE_BYTES,
    list_array,
    slice_by_size,
    text_bytes,
    with_leading_space,
)
from reelstar.llm.tokenizer_files import lasting_encoder, token_bytes
from reelstar.llm.words import BATCH_BYTES
from reelstar.scratch import Scratch, stage

_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
)
_SEPARATORS = (",", "|", ";", "")
# A task flushes its partial counts once it has buffered this many rows.
_COUNTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenizerPair:
    """Two serialized tokenizers and their lookup tables from token id to bytes."""

    definition: str
    model: bytes
    a_bytes: pa.BinaryArray
    b_bytes: pa.BinaryArray

    @classmethod
    def read(
        cls, byte_level_file: str | Path, sentencepiece_file: str | Path
    ) -> TokenizerPair:
        definition = Path(byte_level_file).read_text(encoding="utf-8")
        model = Path(sentencepiece_file).read_bytes()
        return cls(definition, model, token_bytes(definition), piece_bytes(model))

    @property
    def id_bits(self) -> int:
        return 16 if max(len(self.a_bytes), len(self.b_bytes)) <= 1 << 16 else 32

    @property
    def link_type(self) -> np.dtype:
        """The unsigned integer dtype of a packed link, with A's id in the low half and B's in the high half."""
        return np.dtype(f"<u{self.id_bits // 4}")


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    *,
    text_column: str = "text",
    output: str = "alignment",
) -> DataFrame:
    """Add or replace the struct column ``output`` with the token alignment of the full, untruncated text.

    Its fields are the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the ``groups`` formatted as
    ``a1,a2|b1;a3|b2,b3``, and the ``links`` in text order, packed as binary ``tokenizers.link_type`` values.

    Special token strings are treated as plain text. A text yields zero counts and empty values if it is null or
    empty, or if either tokenizer fails to round-trip its bytes. Rows are aligned independently, so duplicate rows
    get identical results and empty input produces empty output.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(vars(tokenizers))

    @arrow_udf(_ALIGNMENT_SCHEMA)
    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        aligner = _Aligner(TokenizerPair(**tokenizers_bc.value))
        for batch in batches:
            for texts in _pieces(batch, BATCH_BYTES):
                yield from aligner.align(texts)

    return docs.withColumn(output, align_batches(text_bytes(text_column)))


def count_links(
    aligned: DataFrame, tokenizers: TokenizerPair, *, links_column: str = "links"
) -> DataFrame:
    """Return the total link ``count`` and an ``is_best`` flag for each linked (``a_id``, ``b_id``) pair.

    ``is_best`` marks the most frequent pairs per ``b_id``, including ties. Duplicate rows are counted each time,
    and null links are treated as empty. Counts are pre-aggregated per partition to avoid skew from frequent pairs.
    """
    link_type = tokenizers.link_type
    bits = tokenizers.id_bits

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("pair", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"pair": totals["pair"], "count": totals["count_sum"]})

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for links in (
            links
            for batch in batches
            for links in _pieces(batch["links"], ARROW_BATCH_BYTES)
        ):
            pairs, counts = np.unique(
                _unpack_links(links, link_type)[0], return_counts=True
            )
            partial_counts.append(
                pa.table({"pair": pairs.astype(np.int64), "count": counts})
            )
            if sum(map(len, partial_counts)) >= _COUNTS_PER_BATCH:
                yield from merge_counts(partial_counts).to_batches()
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts).to_batches()

    partials = aligned.select(_links_or_empty(links_column).alias("links")).mapInArrow(
        count_pairs, "pair long, count long"
    )
    totals = partials.groupBy("pair").agg(F.sum("count").alias("count"))
    pairs = totals.selectExpr(
        f"int(pair % {1 << bits}) AS a_id",
        f"int(shiftright(pair, {bits})) AS b_id",
        "count",
    )
    # Each window partition is bounded by the size of A's vocabulary.
    return pairs.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    tokenizers: TokenizerPair,
    *,
    links_column: str = "links",
    broadcast_pairs: int = 1 << 19,
) -> DataFrame:
    """Replace ``links_column`` with a struct of ``n_best`` (best-pair links) and ``count_sum`` (all links' counts).

    ``counts`` is the output of :func:`count_links` for this or another dataset. Missing pairs count as 0, and null
    links are treated as empty. Up to ``broadcast_pairs`` of the most frequent pairs are broadcast for local lookup.
    The remaining pairs are too rare to cause skew and are resolved with a join. The cutoff never affects the result.
    """
    link_type = tokenizers.link_type
    pair_key = shiftleft(col("b_id").cast("long"), tokenizers.id_bits) + col("a_id")
    with Scratch(aligned.sparkSession, "link_scores") as scratch:
        counts = scratch.stage(
            counts.select(pair_key.alias("pair"), "count", "is_best"), "counts"
        )
        top_pairs = _most_frequent_pairs(counts, broadcast_pairs).toArrow()
        top_pairs_bc = aligned.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in top_pairs.columns]
        )

        @arrow_udf("n_best long, count_sum long, rare array<long>")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pair_index = pd.Index(top_pairs_bc.value[0])
            # get_indexer returns -1 for missing pairs, which selects the appended 0.
            count, is_best = (np.append(values, 0) for values in top_pairs_bc.value[1:])
            for links in (
                links for batch in batches for links in _pieces(batch, SLICE_BYTES)
            ):
                pairs, bounds = _unpack_links(links, link_type)
                indices = pair_index.get_indexer(pairs.astype(np.int64))
                rare_pairs = list_array(
                    pairs[indices < 0].astype(np.int64),
                    _segment_sums(indices < 0, bounds),
                )
                fields = {
                    "n_best": _segment_sums(is_best[indices], bounds),
                    "count_sum": _segment_sums(count[indices], bounds),
                }
                yield pa.record_batch({**fields, "rare": rare_pairs}).to_struct_array()

        input_row = struct("*").withField(links_column, lit(0)).alias("own")
        partial_scores = aligned.select(
            input_row, score_batches(_links_or_empty(links_column)).alias("score")
        )
        scored = scratch.stage(
            partial_scores.withColumn("row", monotonically_increasing_id()), "scored"
        )
        rare_links = scored.select("row", explode("score.rare").alias("pair")).join(
            counts, "pair"
        )
        rare_scores = rare_links.groupBy("row").agg(
            count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum")
        )
        totals = struct(
            *(
                expr(f"score.{name} + coalesce({name}, 0) AS {name}")
                for name in ("n_best", "count_sum")
            )
        )
        result = scored.join(rare_scores, "row", "left").select(
            col("own").withField(links_column, totals).alias("own")
        )
        return stage(result.select("own.*"), "link_scores")


class _Aligner:
    """Per-task state for encoding and aligning texts."""

    def __init__(self, tokenizers: TokenizerPair):
        self._tokenizers = tokenizers
        self._encode_a = lasting_encoder(tokenizers.definition, special_tokens=False)
        self._encode_b = lasting_piece_encoder(tokenizers.model)
        ids = range(max(len(tokenizers.a_bytes), len(tokenizers.b_bytes)))
        self._numerals = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS]
        )

    def align(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        prefixed_texts = with_leading_space(texts)
        a = pa.concat_arrays(self._encode_a(prefixed_texts))
        b = pa.concat_arrays(self._encode_b(texts))
        for rows in slice_by_size(
            pc.binary_length(prefixed_texts).to_numpy(), SLICE_BYTES
        ):
            yield self._aligned(prefixed_texts[rows], a[rows], b[rows])

    def _aligned(
        self, texts: pa.Array, a: pa.ListArray, b: pa.ListArray
    ) -> pa.StructArray:
        """Align a batch as one byte sequence. Each text ends on a shared token boundary, so no group spans texts."""
        tokenizers = self._tokenizers
        token_batches = _TokenBatch.of(a, tokenizers.a_bytes), _TokenBatch.of(
            b, tokenizers.b_bytes
        )
        is_lossless = np.logical_and(*(batch.spell(texts) for batch in token_batches))
        a, b = (batch.of_texts(is_lossless) for batch in token_batches)
        intervals = coalesce(a.offsets, b.offsets)

        n_a, n_b = np.diff(a.bounds), np.diff(b.bounds)
        n_groups = _segment_sums(np.diff(intervals.a_groups, prepend=-1), a.bounds)
        link_bounds = np.searchsorted(intervals.a_linked, a.bounds)
        a_ids, b_ids = (
            ids.astype(tokenizers.link_type)
            for ids in (a.ids[intervals.a_linked], b.ids[intervals.b_linked])
        )
        links = _array_from_offsets(
            pa.binary(),
            pa.py_buffer(b_ids << tokenizers.id_bits | a_ids),
            link_bounds * a_ids.itemsize,
        )
        counts = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": np.diff(link_bounds),
        }
        return pa.record_batch(
            {**counts, "groups": self._written(a, b, intervals), "links": links}
        ).to_struct_array()

    def _written(
        self, a: _TokenBatch, b: _TokenBatch, intervals: CoalescedIntervals
    ) -> pa.StringArray:
        """Format each text's token ids as a delimited string, ordered by group and then by tokenizer."""
        order = np.argsort(
            np.concatenate([intervals.a_groups, intervals.b_groups]), kind="stable"
        )
        is_b = order >= len(a.ids)
        bounds = a.bounds + b.bounds
        separators = (is_b != np.roll(is_b, -1)) * (_SEPARATORS.index("|") + is_b)
        separators[bounds[bounds > 0] - 1] = _SEPARATORS.index("")
        ids = np.concatenate([a.ids, b.ids])[order]
        return _concat_segments(
            self._numerals.take(ids * len(_SEPARATORS) + separators), bounds
        )


@dataclass(frozen=True)
class _TokenBatch:
    """One tokenizer's flattened output for a batch: token ids, token bytes and each text's start index."""

    ids: np.ndarray
    pieces: pa.BinaryArray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: pa.ListArray, vocabulary: pa.BinaryArray) -> _TokenBatch:
        return cls(
            ids.flatten().to_numpy(),
            vocabulary.take(ids.flatten()),
            _lengths_to_offsets(ids.value_lengths()),
        )

    @property
    def offsets(self) -> np.ndarray:
        return _lengths_to_offsets(pc.binary_length(self.pieces))

    def spell(self, texts: pa.Array) -> np.ndarray:
        return pc.equal(_concat_segments(self.pieces, self.bounds), texts).to_numpy(
            zero_copy_only=False
        )

    def of_texts(self, text_mask: np.ndarray) -> _TokenBatch:
        """Return a batch in which the texts excluded by ``text_mask`` have no tokens."""
        if text_mask.all():
            return self
        token_mask = np.repeat(text_mask, np.diff(self.bounds))
        return _TokenBatch(
            self.ids[token_mask],
            self.pieces.filter(token_mask),
            _lengths_to_offsets(np.diff(self.bounds) * text_mask),
        )


def _most_frequent_pairs(counts: DataFrame, limit: int) -> DataFrame:
    """Filter pairs by the lowest power-of-two count threshold that keeps at most ``limit`` of them."""
    bucket = floor(log2("count"))
    histogram = sorted(counts.groupBy(bucket).agg(F.count("*")).collect(), reverse=True)
    top_buckets = [
        row[0]
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total <= limit
    ]
    return counts.where(bucket >= top_buckets[-1]) if top_buckets else counts.limit(0)


def _links_or_empty(column: str) -> Column:
    return F.coalesce(col(column), lit(b""))


def _pieces(values: pa.BinaryArray, chunk_bytes: int) -> Iterator[pa.BinaryArray]:
    return (
        values[rows]
        for rows in slice_by_size(pc.binary_length(values).to_numpy(), chunk_bytes)
    )


def _unpack_links(
    links: pa.BinaryArray, link_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened links of all rows and the row offsets into that array."""
    return (
        np.frombuffer(b"".join(links.to_pylist()), link_type),
        _lengths_to_offsets(pc.binary_length(links)) // link_type.itemsize,
    )


def _lengths_to_offsets(lengths: pa.Array | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(_lengths_to_offsets(values)[bounds])


def _array_from_offsets(
    data_type: pa.DataType, data: pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )


def _concat_segments(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate ``values`` between consecutive ``bounds``. The data is already contiguous, so it is not copied."""
    _, offsets, data = values.buffers()
    return _array_from_offsets(
        values.type, data, np.frombuffer(offsets, np.int32)[values.offset + bounds]
    )
