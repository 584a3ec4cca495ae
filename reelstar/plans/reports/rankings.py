"""Movie rankings by day and by release year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from reelstar.functions.measures import closing
from reelstar.operators.joins import lookup_join
from reelstar.operators.keys import greatest_per_key
from reelstar.operators.ranking import rank_and_median
from reelstar.plans.reports.series import movie_day_window, movie_days
from reelstar.scratch import stage
from reelstar.tables import MOVIES

BUCKETS_PER_RANK = 8


def rank_daily_top_movies(
    facts: DataFrame, movies: DataFrame, size: int = 15
) -> DataFrame:
    """Return the ``size`` most popular movies per day, with their rank on the previous day.

    Even if all of a day's movies pass the candidate filter, Spark applies the limit within each task
    first, so it never sorts a full day's rows.
    """
    popularity_window = Window.partitionBy("id_tiempo").orderBy(
        desc("popularidad"), "id_pelicula"
    )
    top_movies = (
        movie_days(_filter_top_n_candidates(facts, size))
        .withColumn("place", row_number().over(popularity_window))
        .where(col("place") <= size)
        .join(greatest_per_key(movies, MOVIES.key), "id_pelicula", "left")
    )
    return top_movies.select(
        "id_tiempo",
        "place",
        "id_pelicula",
        "titulo",
        "popularidad",
        F.max("place")
        .over(movie_day_window().rangeBetween(-1, -1))
        .alias("previous_place"),
        row_number().over(movie_day_window()).alias("days_in_chart"),
    )


def _filter_top_n_candidates(facts: DataFrame, size: int) -> DataFrame:
    """Keep the facts that could rank in their day's top ``size``, without shuffling the rest.

    Movies are hashed into buckets. Each bucket's maximum belongs to a different movie, so the smallest
    of a day's ``size`` largest bucket maxima is a lower bound on the popularity needed to rank.
    """
    with_popularity = facts.where("popularidad IS NOT NULL")
    bucket = pmod(xxhash64("id_pelicula"), lit(BUCKETS_PER_RANK * size))
    bucket_maxima = with_popularity.groupBy("id_tiempo", bucket).agg(
        F.max("popularidad").alias("best")
    )
    threshold = get(sort_array(collect_list("best"), asc=False), size - 1).alias("cut")
    # Stage the thresholds (one row per day) so Spark knows their size when choosing a join strategy.
    daily_thresholds = stage(
        bucket_maxima.groupBy("id_tiempo").agg(threshold), "chart_cuts"
    )
    return lookup_join(with_popularity, daily_thresholds, ["id_tiempo"]).where(
        "cut IS NULL OR popularidad >= cut"
    )


def budget_multiples(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each movie's ratio of last known revenue to budget, with its rank and the median in its release year."""
    revenues = (
        facts.where("recaudacion > 0")
        .groupBy("id_pelicula")
        .agg(closing("recaudacion"))
    )
    budgets = greatest_per_key(
        movies.select("id_pelicula", "anio", "presupuesto"), MOVIES.key
    )
    multiples = (
        budgets.where("presupuesto > 0")
        .join(revenues, "id_pelicula")
        .selectExpr(
            "*",
            "recaudacion - presupuesto AS profit",
            "recaudacion / presupuesto AS multiple",
        )
    )
    ranked = rank_and_median(stage(multiples, "budget_multiples"), ["anio"], "multiple")
    return ranked.withColumnsRenamed({"rank": "year_rank", "median": "year_median"})
