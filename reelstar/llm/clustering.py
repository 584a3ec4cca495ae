"""Exact-arithmetic k-means for integer vectors, using equal-average equal-variance nearest neighbour search.

A vector decomposes into its mean, along the diagonal, and a residual whose norm is its deviation. This gives

    distance(x, c) >= width * (mean(x) - mean(c))**2 + (deviation(x) - deviation(c))**2.

Centroids are sorted by mean and scanned outward from the vector's mean. The first term alone terminates the scan,
the full lower bound prunes individual centroids, and exact integer distances are computed only for the remaining
candidates. See Lee and Chen, "Fast Closest Codeword Search Algorithm for Vector Quantisation" (1994).

Vectors are never shuffled. Each iteration broadcasts the centroids and shuffles only per-task partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    count,
    exists,
    isnull,
    lit,
    sha2,
    when,
)

from reelstar.scratch import Scratch, stage

# Upper limit on k * width, because the centroid matrix is broadcast.
MAX_CENTROID_COMPONENTS = 1 << 24
# The search radius is widened by this fraction of the vector norms, well above any rounding error in a bound.
_TOLERANCE = 1e-9
_COMPONENTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ClusteringResult:
    """The fitted ``centroids`` (one per matrix row) and each vector's ``id``, ``cluster`` and ``distance``."""

    centroids: np.ndarray
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Return ``centroid``, ``size``, ``inertia`` and ``total_inertia`` per ``cluster``, including empty ones."""
        stats_rows = (
            self.members.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
        )
        stats = {cluster: (size, inertia) for cluster, size, inertia in stats_rows}
        total_inertia = sum(inertia for _, inertia in stats.values())
        rows = [
            (i, centroid, *stats.get(i, (0, 0)), total_inertia)
            for i, centroid in enumerate(self.centroids.tolist())
        ]
        schema = "cluster int, centroid array<long>, size long, inertia long, total_inertia long"
        return self.members.sparkSession.createDataFrame(rows, schema)


def cluster_vectors(
    df: DataFrame,
    k: int,
    *,
    width: int,
    iterations: int = 10,
    seed: int = 0,
    id_column: str = "id",
    vector_column: str = "vector",
) -> ClusteringResult:
    """Fit ``k`` centroids to all vectors of dimension ``width`` and assign each vector to its nearest centroid.

    Centroids are initialised, in order, from the vectors with the smallest SHA-256 of ``<seed>:<id>``. With fewer
    than ``k`` vectors there is one centroid per vector. Each iteration updates a centroid to the floored mean of its
    cluster; centroids of empty clusters are unchanged. Results do not depend on partitioning.

    Vectors that are null, have the wrong dimension or contain a null are skipped. All other rows count, including
    duplicates. During initialisation, rows with the same id are ordered by vector and null ids sort last. Empty
    input yields no centroids and no members. Other columns are ignored.
    """
    if k < 1 or width < 1 or k * width > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"k and width must be positive, and their product at most {MAX_CENTROID_COMPONENTS}."
        )
    input_df = df.select(
        col(id_column).alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    with Scratch(df.sparkSession, "clustering") as scratch:
        vectors = scratch.stage(
            input_df.where(_is_valid_vector(col("vector"), width)), "vectors"
        )
        sample_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
        sample = (
            vectors.withColumn("draw", sample_hash)
            .orderBy(asc_nulls_last("draw"), "vector")
            .limit(k)
            .collect()
        )
        centroids = np.array([row.vector for row in sample], np.int64).reshape(
            -1, width
        )
        for _ in range(iterations):
            previous_centroids, centroids = centroids, _update_centroids(
                vectors, centroids
            )
            if np.array_equal(previous_centroids, centroids):
                break
        return ClusteringResult(
            centroids,
            stage(
                assign_clusters(vectors, centroids).select("id", "nearest.*"), "members"
            ),
        )


def assign_clusters(
    df: DataFrame,
    centroids: np.ndarray,
    *,
    vector_column: str = "vector",
    output: str = "nearest",
) -> DataFrame:
    """Add or replace the struct column ``output`` with the nearest ``cluster`` and the squared ``distance`` to it.

    Ties go to the lowest cluster id. Both fields are null if there are no centroids, or if the vector is null, has
    the wrong dimension or contains a null. A distance that overflows 64 bits fails the job.
    """
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)
    width = centroids.shape[1]

    @arrow_udf("cluster int, distance long")
    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = CentroidSearch(broadcast_centroids.value)
        for chunk in (chunk for batch in batches for chunk in _parts(batch, width)):
            clusters, distances = search.nearest(_to_matrix(chunk, width))
            is_valid = chunk.is_valid().to_numpy(zero_copy_only=False)
            indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            fields = pa.array(clusters, pa.int32()).take(indices), pa.array(
                distances.astype(np.int64)
            ).take(indices)
            yield pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    vector = col(vector_column).cast("array<long>")
    return df.withColumn(
        output,
        find_nearest(
            when(_is_valid_vector(vector, width) & lit(len(centroids) > 0), vector)
        ),
    )


class CentroidSearch:
    """Nearest-centroid index, sorted by mean, with a sentinel at each end to bound the scan."""

    def __init__(self, centroids: np.ndarray):
        means, deviations = _mean_and_deviation(centroids)
        order = np.argsort(means, kind="stable")
        self._centroids = centroids
        self._longest = np.hypot(means, deviations).max(initial=0)
        self._numbers = np.pad(order, 1)
        self._means = np.concatenate([[-math.inf], means[order], [math.inf]])
        self._deviations = np.pad(deviations[order], 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid id and squared distance, using a vectorised outward scan."""
        means, deviations = _mean_and_deviation(vectors)
        upper_bounds = np.hypot(means, deviations) + self._longest
        # Fall back to arbitrary-precision Python integers if a squared distance could overflow 64 bits.
        dtype = np.int64 if upper_bounds.max(initial=0) < 2**31 else object
        clusters = np.full(len(vectors), -1)
        distances = np.zeros(len(vectors), dtype)
        radii = np.full(len(vectors), math.inf)
        right = np.searchsorted(self._means, means)
        active_rows = np.arange(len(vectors))
        left = right - 1
        for _ in self._centroids:
            step_left = (
                means[active_rows] - self._means[left]
                <= self._means[right] - means[active_rows]
            )
            positions = np.where(step_left, left, right)
            mean_gaps = np.abs(means[active_rows] - self._means[positions])
            in_radius = (
                np.hypot(
                    mean_gaps, deviations[active_rows] - self._deviations[positions]
                )
                <= radii[active_rows]
            )

            query_rows = active_rows[in_radius]
            candidates = self._numbers[positions[in_radius]]
            new_distances = _squared_distances(
                vectors[query_rows].astype(dtype, copy=False),
                self._centroids[candidates],
            )
            wins_tie = (new_distances == distances[query_rows]) & (
                candidates < clusters[query_rows]
            )
            is_better = (
                (clusters[query_rows] < 0)
                | (new_distances < distances[query_rows])
                | wins_tie
            )
            updated_rows = query_rows[is_better]
            clusters[updated_rows], distances[updated_rows] = (
                candidates[is_better],
                new_distances[is_better],
            )
            radii[updated_rows] = (
                np.sqrt(new_distances[is_better].astype(float))
                + _TOLERANCE * upper_bounds[updated_rows]
            )

            is_active = mean_gaps <= radii[active_rows]
            active_rows = active_rows[is_active]
            left = (left - step_left)[is_active]
            right = (right + ~step_left)[is_active]
            if not len(active_rows):
                break
        return clusters, distances


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one iteration. Tasks sum the high and low 32 bits separately to avoid overflow."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)
    width = centroids.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(broadcast_centroids.value)
        counts, high, low = np.zeros((3, broadcast_centroids.value.size), np.int64)
        for matrix in (
            _to_matrix(chunk, width)
            for batch in batches
            for chunk in _parts(batch["vector"], width)
        ):
            cells = (
                search.nearest(matrix)[0][:, None] * width + np.arange(width)
            ).ravel()
            np.add.at(counts, cells, 1)
            np.add.at(high, cells, matrix.ravel() >> 32)
            np.add.at(low, cells, matrix.ravel() & 0xFFFFFFFF)
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": cells,
                "members": counts[cells],
                "high": high[cells],
                "low": low[cells],
            }
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell long, members long, high long, low long"
    )
    total = F.sum(col("high").cast("decimal(20)") * 2**32 + col("low"))
    sums = partial_sums.groupBy("cell").agg(
        total.alias("total"), F.sum("members").alias("members")
    )
    means = sums.selectExpr(
        "cell", "(total - pmod(total, members)) DIV members AS mean"
    ).toArrow()
    broadcast_centroids.unpersist()
    updated_centroids = centroids.copy()
    updated_centroids.ravel()[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return updated_centroids


def _is_valid_vector(vector: Column, width: int) -> Column:
    return (array_size(vector) == width) & ~exists(vector, isnull)


def _parts(vectors: pa.ListArray, width: int) -> Iterator[pa.ListArray]:
    chunk_size = max(1, _COMPONENTS_PER_BATCH // width)
    return (
        vectors.slice(start, chunk_size) for start in range(0, len(vectors), chunk_size)
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one vector per row."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def _mean_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's scaled mean (its projection onto the diagonal) and deviation (the residual norm)."""
    means = vectors.mean(axis=1)
    return means * math.sqrt(vectors.shape[1]), np.linalg.norm(
        vectors - means[:, None], axis=1
    )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    differences = vectors - centroids
    return (differences * differences).sum(axis=1)
