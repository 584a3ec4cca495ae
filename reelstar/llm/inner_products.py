"""Exact top-k inner product search over integer vectors, with pruning to skip most pairs.

Items are scanned in descending order of norm, so a query terminates early once its norm times the next item's
falls below its k-th score. Until then, pairs are pruned in the basis of the items' singular vectors: the partial
sum over the leading components, plus the Cauchy-Schwarz bound on the rest, must reach the k-th score. Only pairs
that pass are scored exactly, in integer arithmetic. See Li et al., "FEXIPRO" (2017).

The items are projected and written to shared storage once, in blocks. Each task holds a batch of queries and
streams the item blocks in descending order of norm, so items are never shuffled per query.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from reelstar.llm.files import (
    create_output_folder,
    open_file,
    published,
    list_published_files,
)
from reelstar.operators.copies import task_count
from reelstar.scratch import Scratch, stage

# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9
# No partial sum can overflow 64 bits while the product of the two norms is below this.
_SAFE_PRODUCT = 2.0**62
# Sentinel for scores below the 64-bit range. It only raises an error if such a score is in the top k.
_MIN_SCORE = -(2**63)
_OVERFLOW_MESSAGE = "One of the best scores does not fit 64 bits."
_TILE_SIZE = 1024
_COMPONENTS_PER_BATCH = 1 << 20
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, computed in double precision.

    Non-finite components become null. A result that overflows 64 bits fails the job.
    """

    def quantize_component(x: Column) -> Column:
        on_overflow = when(
            F.abs(x) < math.inf,
            raise_error("A quantized component does not fit 64 bits."),
        )
        return when(F.abs(scale * x) < 2.0**63, floor(scale * x)).otherwise(on_overflow)

    return transform(vector.cast("array<double>"), quantize_component)


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    id_column: str = "id",
    vector_column: str = "vector",
    exclude_same_id: bool = True,
    block_components: int = 1 << 20,
    leading_energy: float = 0.85,
) -> DataFrame:
    """Return up to ``k`` top items per query as ``query_id``, ``rank`` (1-based), ``item_id`` and ``score``.

    Both inputs are split into blocks of about ``block_components`` values, and a task holds one block of each at a
    time, so neither is broadcast. If there are fewer query blocks than tasks, the item blocks for each query block
    are divided among several tasks. The partial sums cover the leading singular vectors that account for
    ``leading_energy`` of the items' squared norm. These settings do not affect the result.

    Ties go to the smaller item id. Rows with a null id, vector or component are dropped. Vectors may have any norm,
    and the job fails only if a score that must be returned reaches 2**63 in magnitude. Vectors with fewer
    dimensions are zero-padded. Rows are deduplicated by id, keeping the greatest vector. If either input is empty,
    so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    with Scratch(items.sparkSession, "inner_products") as scratch:
        queries = scratch.stage(
            _select_valid_vectors(queries, id_column, vector_column), "queries"
        )
        # Among duplicate vectors only the smallest ids can rank. Keep k + 1, as one may be the query's own id.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        ranked_items = _select_valid_vectors(
            items, id_column, vector_column
        ).withColumn("place", duplicate_rank)
        items = scratch.stage(
            ranked_items.where(col("place") <= k + 1).drop("place"), "items"
        )

        (query_count, query_width), (item_count, item_width) = _count_and_width(
            queries
        ), _count_and_width(items)
        width = max(query_width, item_width, 1)
        search = _TopKSearch(
            _top_singular_vectors(items, width, leading_energy), k, exclude_same_id
        )
        n_batches, n_blocks = (
            max(1, math.ceil(count * width / block_components))
            for count in (query_count, item_count)
        )
        folder = str(create_output_folder(items.sparkSession, str(scratch / "blocks")))
        scratch.stage(search.write_blocks(items, n_blocks, folder), "block_sizes")

        n_stripes = min(n_blocks, math.ceil(task_count(items.sparkSession) / n_batches))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "item_id")
        )
        top_k = (
            search.run(queries, n_batches, n_stripes, folder)
            .withColumn("rank", rank)
            .where(col("rank") <= k)
        )
        score = when(col("score") > _MIN_SCORE, col("score")).otherwise(
            raise_error(_OVERFLOW_MESSAGE)
        )
        return stage(
            top_k.select("query_id", "rank", "item_id", score.alias("score")),
            "top_inner_products",
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid_vectors = vectors.where(col("id").isNotNull() & norm.isNotNull())
    return (
        valid_vectors.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _count_and_width(df: DataFrame) -> tuple[int, int]:
    count, width = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, width or 0


def _top_singular_vectors(items: DataFrame, width: int, energy: float) -> np.ndarray:
    """Return the items' leading right singular vectors as columns, by summing per-partition Gram matrices."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], width).astype(float)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = items.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((width, width))
    gram.ravel()[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    directions, energies, _ = np.linalg.svd(gram, hermitian=True)
    return directions[
        :, : 1 + np.searchsorted(np.cumsum(energies), energy * energies.sum())
    ]


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class _VectorBlock:
    """Vectors sorted by descending norm (``lengths``).

    ``outlines`` holds each vector's leading components, residual norm and tolerance term. The inner product of two
    of its rows is an upper bound on that of the corresponding vectors.
    """

    ids: np.ndarray
    lengths: np.ndarray
    vectors: np.ndarray
    outlines: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, directions: np.ndarray) -> _VectorBlock:
        table = table.sort_by([("length", "descending")])
        norms = table["length"].to_numpy()
        vectors = _to_matrix(table["vector"].combine_chunks(), len(directions))
        projections = vectors @ directions
        residual_norms = np.linalg.norm(vectors - projections @ directions.T, axis=1)
        bound_vectors = np.column_stack(
            [projections, residual_norms, math.sqrt(_TOLERANCE) * norms]
        )
        return cls(table["id"].to_numpy(), norms, vectors, bound_vectors)

    @classmethod
    def read(cls, uri: str) -> _VectorBlock:
        with open_file(uri) as file:
            return cls(**np.load(io.BytesIO(file.read())))

    def write(self, uri: str) -> None:
        with io.BytesIO() as buffer, published(uri) as file:
            np.savez(buffer, **vars(self))
            file.write(buffer.getvalue())


@dataclass(frozen=True)
class _TopKSearch:
    directions: np.ndarray
    k: int
    exclude_same_id: bool

    def write_blocks(self, items: DataFrame, n_blocks: int, folder: str) -> DataFrame:
        """Lazily write the items to block files numbered by descending norm, and return the block sizes."""

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if record_batches := list(batches):
                block = _VectorBlock.of(
                    pa.Table.from_batches(record_batches), self.directions
                )
                block.write(f"{folder}/{TaskContext.get().partitionId():09d}.npz")
                yield pa.record_batch({"items": [len(block.ids)]})

        return items.repartitionByRange(n_blocks, desc("length"), "id").mapInArrow(
            write_partition, "items long"
        )

    def run(
        self, queries: DataFrame, n_batches: int, n_stripes: int, folder: str
    ) -> DataFrame:
        """Return each query's top k items per stripe. Blocks in ``folder`` are assigned to stripes round-robin."""

        def scan_stripe(table: pa.Table) -> pa.Table:
            files = list_published_files(folder)[
                table["stripe"][0].as_py() :: n_stripes
            ]
            return self.scan(
                _VectorBlock.of(table, self.directions), map(_VectorBlock.read, files)
            )

        striped = queries.withColumn(
            "stripe", explode(sequence(lit(0), lit(n_stripes - 1)))
        )
        task = pmod(xxhash64("id"), lit(n_batches)) * n_stripes + col("stripe")
        tasks = (
            striped.withColumn("task", task.cast("int"))
            .repartitionById(n_batches * n_stripes, "task")
            .groupBy("task")
        )
        return tasks.applyInArrow(
            scan_stripe, "query_id long, item_id long, score long"
        )

    def scan(self, queries: _VectorBlock, blocks: Iterable[_VectorBlock]) -> pa.Table:
        """Return each query's top k items in ``blocks``, stopping early once no query's result can improve."""
        thresholds = np.full(len(queries.ids), -math.inf)
        top_k = np.empty((3, 0), np.int64)
        for items, tile in _iter_tiles(blocks, self.k + 1):
            active = np.flatnonzero(
                queries.lengths * items.lengths[tile.start] * (1 + _TOLERANCE)
                >= thresholds
            )
            if not len(active):
                break
            chunks = (
                active[start : start + _TILE_SIZE]
                for start in range(0, len(active), _TILE_SIZE)
            )
            hits = [
                self._hits(queries, query_rows, thresholds, items, tile)
                for query_rows in chunks
            ]
            top_k, ranks = self._top(np.hstack([top_k, *hits]))
            queries_with_k_hits, _, kth_scores = top_k[:, ranks == self.k - 1]
            thresholds[queries_with_k_hits] = kth_scores
        return pa.table(
            [queries.ids[top_k[0]], top_k[1], top_k[2]], schema=_HITS_SCHEMA
        )

    def _hits(
        self,
        queries: _VectorBlock,
        active: np.ndarray,
        thresholds: np.ndarray,
        items: _VectorBlock,
        tile: slice,
    ) -> np.ndarray:
        """Return a (query index, item id, score) column for each pair whose bound and score reach the threshold."""
        query_rows, item_rows = np.nonzero(
            queries.outlines[active] @ items.outlines[tile].T
            >= thresholds[active, None]
        )
        query_rows = active[query_rows]
        item_rows = tile.start + item_rows
        if self.exclude_same_id:
            ids_differ = queries.ids[query_rows] != items.ids[item_rows]
            query_rows = query_rows[ids_differ]
            item_rows = item_rows[ids_differ]
        scores = _exact_products(queries, query_rows, items, item_rows)
        return np.stack([query_rows, items.ids[item_rows], scores])[
            :, scores >= thresholds[query_rows]
        ]

    def _top(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k (query index, item id, score) columns per query, and their 0-based ranks."""
        sorted_hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        ranks = np.arange(sorted_hits.shape[1]) - np.searchsorted(
            sorted_hits[0], sorted_hits[0]
        )
        return sorted_hits[:, ranks < self.k], ranks[ranks < self.k]


def _iter_tiles(
    blocks: Iterable[_VectorBlock], size: int
) -> Iterator[tuple[_VectorBlock, slice]]:
    """Yield (block, tile) pairs. Tiles start small, since nothing can be pruned before a query has k scores."""
    for block in blocks:
        start = 0
        while start < len(block.ids):
            size = min(size, _TILE_SIZE)
            yield block, slice(start, start + size)
            start, size = start + size, 2 * size


def _exact_products(
    left: _VectorBlock,
    left_rows: np.ndarray,
    right: _VectorBlock,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Compute each pair's inner product, recomputing any that might overflow with arbitrary-precision integers."""
    scores = np.empty(len(left_rows), np.int64)
    batch_size = max(1, _COMPONENTS_PER_BATCH // left.vectors.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(scores), batch_size)
    ):
        left_vectors = left.vectors[left_rows[batch]]
        right_vectors = right.vectors[right_rows[batch]]
        scores[batch] = np.einsum("ij,ij->i", left_vectors, right_vectors)
        may_overflow = (
            left.lengths[left_rows[batch]] * right.lengths[right_rows[batch]]
            >= _SAFE_PRODUCT
        )
        exact_scores = (
            left_vectors[may_overflow].astype(object) * right_vectors[may_overflow]
        ).sum(axis=1)
        if (exact_scores >= 2**63).any():
            raise OverflowError(_OVERFLOW_MESSAGE)
        scores[batch][may_overflow] = np.maximum(exact_scores, _MIN_SCORE)
    return scores
