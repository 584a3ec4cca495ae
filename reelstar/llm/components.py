"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges always point from the larger id
(``node``) to the smaller id (``parent``). Neither step increases the edge count, and both need only each node's
minimum parent, which is aggregated map-side. Adjacency lists are never materialised.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from reelstar.operators.joins import lookup_join
from reelstar.scratch import Scratch


def find_connected_components(
    input_edges: DataFrame, scratch: Scratch, stage_prefix: str
) -> DataFrame:
    """Map each connected ``id`` to its ``component``, labelled by its minimum id. That id itself gets no row.

    ``input_edges`` has two id columns, in either order. Self-loops, duplicates and edges with a null endpoint are
    ignored. Edges are checkpointed to ``scratch`` after each large-star/small-star iteration, so losing an executor
    recomputes at most one iteration.
    """
    valid_edges = input_edges.toDF("one", "other").where("one <> other")
    edges = valid_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    for iteration in count():
        edges = scratch.stage(edges.distinct(), f"{stage_prefix}_{iteration}")
        if _is_star_forest(edges):
            return edges.toDF("id", "component")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    return lookup_join(edges, min_parents, ["parent"]).select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return lookup_join(edges, min_parents, ["node"]).select(
        child.alias("node"), col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one parent and that parent is a root."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("is_parent").alias("only_parent")
    )
    return node_stats.where("edges > 1 AND only_parent = 0").count() == 0
