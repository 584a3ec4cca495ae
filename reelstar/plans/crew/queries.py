"""Crew queries over the movie documents in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstar.plans.crew.credits import extract_directors, extract_crews
from reelstar.plans.crew.networks import (
    compute_influence,
    find_networks,
    distance_from_best_connected,
)
from reelstar.sources.landing import TableFolder
from reelstar.sources.payloads import DETAIL


def movie_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all directors of each movie, including the co-directors that the star schema drops."""
    return extract_directors(TableFolder(spark, data_dir).responses(DETAIL))


def crew_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks of directors and crew members connected through shared movies."""
    return find_networks(extract_crews(TableFolder(spark, data_dir).responses(DETAIL)))


def crew_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centrality of each director and crew member in the collaboration graph."""
    return compute_influence(
        extract_crews(TableFolder(spark, data_dir).responses(DETAIL))
    )


def crew_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hops from the person with the most collaborators to everyone else."""
    return distance_from_best_connected(
        extract_crews(TableFolder(spark, data_dir).responses(DETAIL))
    )
