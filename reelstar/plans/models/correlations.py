"""Pairwise correlations between numeric movie attributes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    covar_pop,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reelstar.functions.measures import closing, positive_or_null
from reelstar.operators.keys import greatest_per_key
from reelstar.tables import MEASURES, MOVIES

NUMERIC_COLUMNS = sorted([*MEASURES, "duracion", "presupuesto"])


def compute_pairwise_correlations(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns, over movies where both values are positive."""
    latest = facts.groupBy("id_pelicula").agg(*map(closing, MEASURES))
    movie_metrics = latest.join(
        greatest_per_key(movies, MOVIES.key), "id_pelicula", "left"
    )
    # A dummy row with null measures affects no statistic, but ensures every pair appears even if there are no facts.
    padded = movie_metrics.unionByName(
        facts.sparkSession.range(1).toDF("id_pelicula"), allowMissingColumns=True
    )
    pairs = padded.select(
        inline(
            array(*(_measure_pair(a, b) for a, b in combinations(NUMERIC_COLUMNS, 2)))
        )
    )
    both_have_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs.groupBy("measure_a", "measure_b").agg(
        count("x").alias("movies"),
        when(both_have_variance, pearson).alias("correlation"),
    )


def _measure_pair(col_a: str, col_b: str) -> Column:
    return struct(
        lit(col_a).alias("measure_a"),
        lit(col_b).alias("measure_b"),
        when(isnotnull(positive_or_null(col_b)), positive_or_null(col_a))
        .cast("double")
        .alias("x"),
        when(isnotnull(positive_or_null(col_a)), positive_or_null(col_b))
        .cast("double")
        .alias("y"),
    )
