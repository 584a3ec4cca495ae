"""Connected components, PageRank and shortest paths on an undirected graph.

A graph is a DataFrame of edges (``node``, ``neighbour``). Each algorithm periodically checkpoints its state to
shared storage, which truncates lineage and limits recomputation after executor loss to the steps since the last write.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_list, explode, expr

from reelstar.operators.joins import lookup_join
from reelstar.scratch import Scratch, stage

NEIGHBOURS_PER_SHARD = 10_000
STEPS_PER_WRITE = 4
# Enough iterations for any graph to converge to the limit of floating-point precision.
MAX_RANK_STEPS = 400


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count never increases,
    and the number of iterations grows with the logarithm of a component's size, not with its diameter.
    """
    with Scratch(links.sparkSession, "components") as scratch:
        oriented_edges_df = scratch.stage(
            symmetrize_edges(links).where("node > neighbour").distinct(), "pass_0"
        )
        for iteration in count(1):
            if _is_star_forest(oriented_edges_df):
                break
            oriented_edges_df = scratch.stage(
                _small_star(_large_star(oriented_edges_df)), f"pass_{iteration}"
            )
        roots_df = oriented_edges_df.selectExpr(
            "neighbour AS node", "neighbour"
        ).distinct()
        return stage(
            oriented_edges_df.unionByName(roots_df).withColumnRenamed(
                "neighbour", "component"
            ),
            "components",
        )


def _large_star(oriented_edges_df: DataFrame) -> DataFrame:
    """Reconnect each edge's larger endpoint to the minimum of the smaller endpoint and its neighbours."""
    min_neighbours_df = oriented_edges_df.groupBy(col("node").alias("neighbour")).agg(
        F.min("neighbour").alias("least")
    )
    joined_df = lookup_join(oriented_edges_df, min_neighbours_df, ["neighbour"])
    return joined_df.select(
        "node", coalesce("least", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(oriented_edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = oriented_edges_df.groupBy("node").agg(
        F.min("neighbour").alias("least")
    )
    joined_df = lookup_join(oriented_edges_df, min_neighbours_df, ["node"])
    return joined_df.selectExpr(
        "IF(neighbour = least, node, neighbour) AS node", "least AS neighbour"
    ).distinct()


def _is_star_forest(oriented_edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        symmetrize_edges(oriented_edges_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes_df.where("least < node AND degree > 1").isEmpty()


@dataclass(frozen=True)
class Graph:
    """A graph prepared for iterative algorithms, with adjacency lists that are shuffled once and cached.

    The adjacency list of a hub (a high-degree node) is sharded, so no single row or task holds all of it.
    """

    degrees: DataFrame
    hubs: DataFrame
    lists: DataFrame

    def with_neighbours(self, nodes_df: DataFrame) -> DataFrame:
        """Repeat each row for every zero-based ``shard`` of its node, adding that shard's ``neighbours``."""
        shard_ids = explode(expr("sequence(0L, coalesce(shards, 1) - 1)"))
        sharded_df = (
            lookup_join(nodes_df, self.hubs, ["node"])
            .withColumn("shard", shard_ids)
            .drop("shards")
        )
        return sharded_df.join(self.lists, ["node", "shard"])


@contextmanager
def prepared_graph(
    links: DataFrame, shard_size: int = NEIGHBOURS_PER_SHARD
) -> Iterator[Graph]:
    """Yield a graph with duplicate edges and self-loops removed, valid only inside the ``with`` block."""
    with Scratch(links.sparkSession, "graph") as scratch:
        edges_df = symmetrize_edges(
            scratch.stage(
                symmetrize_edges(links).where("node > neighbour").distinct(), "links"
            )
        )
        degrees_df = scratch.stage(
            edges_df.groupBy("node").agg(F.count("*").alias("degree")), "degrees"
        )
        shard_counts_df = degrees_df.select(
            "node", ceil(col("degree") / shard_size).alias("shards")
        )
        hubs_df = scratch.stage(shard_counts_df.where("shards > 1"), "hubs")
        shard_id = expr("pmod(xxhash64(neighbour), coalesce(shards, 1)) AS shard")
        adjacency_df = (
            lookup_join(edges_df, hubs_df, ["node"])
            .groupBy("node", shard_id)
            .agg(collect_list("neighbour").alias("neighbours"))
        )
        try:
            adjacency_df.persist().count()
            yield Graph(degrees_df, hubs_df, adjacency_df)
        finally:
            adjacency_df.unpersist()


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return each node's ``degree`` and PageRank ``score``. Scores average 1, with relative error within ``tolerance``.

    An undirected graph's transition matrix has real eigenvalues, so Chebyshev acceleration (Golub and Varga,
    1961) applies and needs under a third of the steps of plain power iteration.
    """
    # Use the tighter of two relative error bounds: the maximum residual, or one based on the residual per edge.
    # The second does not grow with hub degree.
    error_bound = expr(
        "least(max(abs(residual)), max(abs(residual) / degree) * max(try_divide(degree, abs(score))))"
    )
    with Scratch(graph.degrees.sparkSession, "page_rank") as scratch:
        state_df = graph.degrees.selectExpr(
            "*", "1D AS score", "1D AS proposal", "CAST(NULL AS DOUBLE) AS weight"
        )
        for batch_index in range(MAX_RANK_STEPS // STEPS_PER_WRITE):
            for _ in range(STEPS_PER_WRITE):
                state_df = _pagerank_step(graph, state_df, damping)
            state_df = scratch.stage(state_df, f"state_{batch_index}")
            if (state_df.agg(error_bound).first()[0] or 0) <= tolerance * (1 - damping):
                return stage(state_df.select("node", "degree", "score"), "scores")
    raise ArithmeticError(
        f"The scores did not come within {tolerance} in {MAX_RANK_STEPS} steps."
    )


def _pagerank_step(graph: Graph, state_df: DataFrame, damping: float) -> DataFrame:
    """Set each node's score to its ``proposal``, then compute its ``residual`` and next proposal.

    The extrapolation ``weight`` is a column, initially null, so the first iteration needs no special case.
    """
    # Carry each node's state in a message to itself. Joining it back would double the plan size every iteration.
    messages_df = graph.with_neighbours(state_df).selectExpr(
        "*",
        "explode(IF(shard = 0, concat(neighbours, array(node)), neighbours)) AS receiver",
    )
    state_aliases = {
        "degree": "degree",
        "weight": "weight",
        "score": "earlier",
        "proposal": "score",
    }
    aggregated_df = messages_df.groupBy("receiver").agg(
        *(
            expr(f"max({column}) FILTER (WHERE receiver = node) AS {alias}")
            for column, alias in state_aliases.items()
        ),
        expr(
            f"{1 - damping}D + {damping}D * sum(proposal / degree) FILTER (WHERE receiver != node) AS due"
        ),
    )
    return aggregated_df.selectExpr(
        "receiver AS node",
        "degree",
        "score",
        "due - score AS residual",
        "earlier + coalesce(weight, 1) * (due - earlier) AS proposal",
        f"1 / (1 - {damping**2 / 4}D * coalesce(weight, 2)) AS weight",
    )


def distances(graph: Graph, sources_df: DataFrame) -> DataFrame:
    """Return each node's shortest distance in ``hops`` from ``sources_df``, and its smallest predecessor ``via``.

    Both are null for unreachable nodes. An edge never skips a breadth-first search level, so each batch
    of steps starts from only the last two levels instead of the full visited set.
    """
    spark = graph.degrees.sparkSession
    with Scratch(spark, "distances") as scratch:
        # Hop counts are relative to the start of the current batch.
        batch_df = sources_df.selectExpr(
            "node", f"{STEPS_PER_WRITE} AS hops", "CAST(NULL AS BIGINT) AS via"
        )
        for start_depth in count(-STEPS_PER_WRITE, STEPS_PER_WRITE):
            batch_df = scratch.stage(batch_df, f"legs/start={start_depth}")
            batch_df = batch_df.selectExpr(
                "node", f"hops - {STEPS_PER_WRITE} AS hops", "via"
            ).where("hops >= -1")
            if batch_df.where("hops = 0").isEmpty():
                break
            for depth in range(STEPS_PER_WRITE):
                batch_df = _bfs_step(graph, batch_df, depth)
        visited_df = spark.read.parquet(f"{scratch}/legs").where("hops > 0")
        distances_df = graph.degrees.join(visited_df, "node", "left").selectExpr(
            "node", "int(start) + hops AS hops", "via"
        )
        return stage(distances_df, "distances")


def _bfs_step(graph: Graph, visited_df: DataFrame, depth: int) -> DataFrame:
    """Add the unvisited neighbours of the frontier nodes at ``depth``."""
    messages_df = graph.with_neighbours(visited_df).selectExpr(
        "*",
        f"explode(IF(hops = {depth}, concat(neighbours, array(node)), array(node))) AS receiver",
    )
    # A node that sends a message to itself was already visited and keeps its distance and predecessor.
    return messages_df.groupBy(col("receiver").alias("node")).agg(
        expr("min(hops + int(receiver != node)) AS hops"),
        expr(
            "IF(bool_or(receiver = node), min(via) FILTER (WHERE receiver = node), min(node)) AS via"
        ),
    )
