"""Fact aggregations by calendar period, director, country and language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    floor,
    get,
    grouping_id,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    year,
)

from reelstar.functions.measures import closing, positive_or_null, rating_weight
from reelstar.operators.joins import lookup_join
from reelstar.operators.keys import greatest_per_key, union_all
from reelstar.plans.reports.series import movie_days
from reelstar.tables import (
    DATES,
    DIRECTORS,
    FACTS,
    MEASURES,
    MOVIES,
    NO_COUNTRY,
    UNKNOWN,
)

CREDIT_KEY = ("id_pelicula", "id_director")
UNKNOWN_AGE_BAND = -1


def with_dimensions(
    df: DataFrame, movies: DataFrame, directors: DataFrame
) -> DataFrame:
    """Join the deduplicated movie and director dimensions, preserving the input row count."""
    with_movie = lookup_join(df, greatest_per_key(movies, MOVIES.key), MOVIES.key)
    return lookup_join(
        with_movie, greatest_per_key(directors, DIRECTORS.key), DIRECTORS.key
    )


def compute_calendar_totals(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute snapshot and movie counts, mean popularity and vote-weighted rating by day, month, year and overall."""
    additive_measures = {
        "movie_days": lit(1),
        "popularity": col("popularidad"),
        "with_popularity": isnotnull("popularidad").cast("int"),
        "rating_points": col("prom_puntuacion") * rating_weight(),
        "votes": rating_weight(),
    }
    sums = [F.sum(measure).alias(measure) for measure in additive_measures]
    snapshots = lookup_join(
        movie_days(facts), dates.distinct(), DATES.key, "inner"
    ).withColumns(additive_measures)
    movie_count = count_distinct("id_pelicula").alias("movies")
    by_day = snapshots.groupBy("anio", "mes", "dia").agg(
        lit("day").alias("grain"), count("*").alias("movies"), *sums
    )
    # Pre-aggregate to one row per movie and month, because the rollup replicates each row per grouping set.
    movie_months = snapshots.groupBy("id_pelicula", "anio", "mes").agg(*sums)
    rolled_up = movie_months.rollup("anio", "mes").agg(
        _grain("month", "year", None, "all"), movie_count, *sums
    )
    return union_all([by_day, rolled_up]).select(
        "grain",
        *DATES.values,
        "movie_days",
        "movies",
        try_divide("popularity", "with_popularity").alias("mean_popularity"),
        try_divide("rating_points", "votes").alias("mean_rating"),
    )


def compute_director_totals(facts: DataFrame, directors: DataFrame) -> DataFrame:
    """Compute each director's movie count, days listed, revenue and rating.

    Measures are running totals, so only the latest value per movie and director is used.
    """
    credits = facts.groupBy(*CREDIT_KEY).agg(*map(closing, MEASURES))
    revenue_sort_key = when(
        col("recaudacion") > 0, struct(-col("recaudacion"), "id_pelicula")
    )
    totals = credits.groupBy("id_director").agg(
        count("*").alias("movies"),
        F.sum(positive_or_null("recaudacion")).alias("revenue"),
        min_by("id_pelicula", revenue_sort_key).alias("top_movie"),
        (
            F.sum(col("prom_puntuacion") * rating_weight()) / F.sum(rating_weight())
        ).alias("rating"),
    )
    days_listed = facts.groupBy("id_director").agg(
        count_distinct("id_tiempo").cast("int").alias("days_listed")
    )
    return (
        totals.join(days_listed, "id_director")
        .join(greatest_per_key(directors, DIRECTORS.key), "id_director", "left")
        .select(
            "id_director",
            "nombre",
            "nacionalidad",
            "movies",
            "days_listed",
            "revenue",
            "top_movie",
            "rating",
        )
    )


def compute_country_language_totals(
    facts: DataFrame, movies: DataFrame, directors: DataFrame
) -> DataFrame:
    """Aggregate facts by director country and movie language, including both subtotals and the grand total."""
    # Pre-aggregate across days so the joins and the cube process one row per movie and director.
    credits = (
        greatest_per_key(facts, FACTS.key)
        .groupBy(*CREDIT_KEY)
        .agg(
            count("*").alias("facts"),
            F.sum("popularidad").alias("popularity"),
            count("popularidad").alias("with_popularity"),
        )
    )
    enriched = with_dimensions(credits, movies, directors).fillna(
        {"nacionalidad": NO_COUNTRY, "idioma_original": UNKNOWN}
    )
    totals = enriched.cube("nacionalidad", "idioma_original").agg(
        _grain("both", "country", "language", "all"),
        F.sum("facts").alias("facts"),
        count_distinct("id_pelicula").alias("movies"),
        count_distinct("id_director").alias("directors"),
        try_divide(F.sum("popularity"), F.sum("with_popularity")).alias(
            "mean_popularity"
        ),
    )
    return totals.select(
        "grain", *(column for column in totals.columns if column != "grain")
    )


def compute_age_band_totals(
    facts: DataFrame, movies: DataFrame, directors: DataFrame
) -> DataFrame:
    """Compute credit count, mean rating and mean budget by 10-year band of director age in the release year."""
    credits = with_dimensions(facts.select(*CREDIT_KEY).distinct(), movies, directors)
    age = col("anio").cast("bigint") - year("fecha_nacimiento")
    age_band = (
        when(age >= 0, floor(age / 10) * 10).otherwise(UNKNOWN_AGE_BAND).cast("int")
    )
    return credits.groupBy(age_band.alias("age_band")).agg(
        count("*").alias("credits"),
        count_distinct("id_director").alias("directors"),
        avg(positive_or_null("puntuacion")).alias("mean_rating"),
        avg(positive_or_null("presupuesto")).alias("mean_budget"),
    )


def _grain(*labels: str | None) -> Column:
    """Return the label of a row's grouping set. ``labels`` are indexed by Spark's grouping id."""
    return get(array(*map(lit, labels)), grouping_id().cast("int")).alias("grain")
