"""Connected components, centrality and shortest paths in the crew collaboration graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from reelstar.operators.graphs import (
    connected_components,
    distances,
    page_rank,
    prepared_graph,
)
from reelstar.operators.joins import lookup_join
from reelstar.plans.crew.credits import build_collaboration_edges, build_spanning_edges


def find_networks(crews_df: DataFrame) -> DataFrame:
    """Return each collaborator's network (connected component), identified by its smallest person id, and its size."""
    components_df = connected_components(build_spanning_edges(crews_df)).toDF(
        "person_id", "network_id"
    )
    sizes_df = components_df.groupBy("network_id").agg(count("*").alias("network_size"))
    return lookup_join(components_df, sizes_df, ["network_id"])


def compute_influence(crews_df: DataFrame) -> DataFrame:
    """Return the collaborator count and PageRank score of each person in the graph."""
    with prepared_graph(build_collaboration_edges(crews_df)) as graph:
        return page_rank(graph).toDF("person_id", "links", "score")


def distance_from_best_connected(crews_df: DataFrame) -> DataFrame:
    """Return each collaborator's distance from the highest-degree person, breaking ties by smallest id."""
    with prepared_graph(build_collaboration_edges(crews_df)) as graph:
        source_df = graph.degrees.agg(
            min_by("node", struct(-col("degree"), "node")).alias("node")
        )
        return distances(graph, source_df).toDF("person_id", "hops", "via_id")
