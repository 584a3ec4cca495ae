"""Time series over each movie's daily snapshots.

Facts are first aggregated to one row per movie and day, so each window partition holds at most
one row per calendar day, regardless of how many fact rows a movie has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    unix_date,
)

from reelstar.functions.measures import positive_or_null
from reelstar.operators.calendars import build_timeline
from reelstar.operators.joins import lookup_join
from reelstar.operators.keys import greatest_per_key
from reelstar.scratch import stage
from reelstar.tables import FACTS, MEASURES, MOVIE_DAY_KEY, MOVIES

# Maps each measure to the output column for its delta between consecutive snapshots.
CHANGE_COLUMNS = {
    "prom_puntuacion": "rating_change",
    "cant_votos": "votes_change",
    "popularidad": "popularity_change",
    "recaudacion": "revenue_change",
}


def movie_days(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per movie and day, taking the maximum non-null value of each measure."""
    return greatest_per_key(facts.select(*MOVIE_DAY_KEY, *MEASURES), MOVIE_DAY_KEY)


def movie_day_window() -> WindowSpec:
    """Return a window partitioned by movie and ordered by date. ``rangeBetween`` offsets are in calendar days."""
    return Window.partitionBy("id_pelicula").orderBy(unix_date("id_tiempo"))


def get_latest_snapshots(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each movie's latest measures and its rating drift from the value in the dimension."""
    latest = (
        movie_days(facts)
        .groupBy("id_pelicula")
        .agg(
            F.min("id_tiempo").alias("first_day"),
            F.max("id_tiempo").alias("last_day"),
            count("*").cast("int").alias("days_listed"),
            *(max_by(measure, "id_tiempo").alias(measure) for measure in MEASURES),
        )
    )
    return latest.join(
        greatest_per_key(movies, MOVIES.key), "id_pelicula", "left"
    ).selectExpr(
        "id_pelicula",
        "titulo",
        "first_day",
        "last_day",
        "days_listed",
        *MEASURES,
        "puntuacion",
        "nullif(prom_puntuacion, 0) - nullif(puntuacion, 0) AS rating_drift",
    )


def compute_snapshot_changes(facts: DataFrame) -> DataFrame:
    """Compute each measure's delta from the movie's previous snapshot, flagging decreases in running totals."""
    snapshots = movie_days(facts).withColumn(
        "cant_votos", col("cant_votos").cast("bigint")
    )
    window = movie_day_window()
    changes = snapshots.select(
        *MOVIE_DAY_KEY,
        datediff("id_tiempo", lag("id_tiempo").over(window)).alias("gap_days"),
        *(
            (col(measure) - lag(measure).over(window)).alias(name)
            for measure, name in CHANGE_COLUMNS.items()
        ),
    )
    total_decreased = expr("(votes_change < 0 OR revenue_change < 0) IS TRUE")
    return changes.where("gap_days IS NOT NULL").withColumn(
        "total_fell", total_decreased
    )


def compute_popularity_lift(facts: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare daily popularity with the movie's rolling mean over the preceding ``baseline_days`` calendar days."""
    baseline_window = movie_day_window().rangeBetween(-baseline_days, -1)
    snapshots = movie_days(facts.where("popularidad IS NOT NULL"))
    return snapshots.select(
        *MOVIE_DAY_KEY,
        "popularidad",
        count("*").over(baseline_window).cast("int").alias("baseline_days"),
        avg("popularidad").over(baseline_window).alias("baseline_mean"),
        F.max("popularidad").over(baseline_window).alias("baseline_peak"),
    ).withColumn("lift", col("popularidad") / positive_or_null("baseline_mean"))


def find_streaks(facts: DataFrame) -> DataFrame:
    """Find each movie's streaks of consecutive listing appearances, ignoring days with no load."""
    snapshots = movie_days(facts).join(build_timeline(facts, "id_tiempo"), "id_tiempo")
    # Gaps and islands: a movie's cumulative count of missed loads is constant within a streak and unique to it.
    missed_loads = col("step") - row_number().over(movie_day_window())
    return (
        snapshots.withColumn("missed", missed_loads)
        .groupBy("id_pelicula", "missed")
        .agg(
            F.min("id_tiempo").alias("first_day"),
            F.max("id_tiempo").alias("last_day"),
            count("*").cast("int").alias("load_days"),
            F.max("popularidad").alias("peak_popularity"),
            bool_or(isnull("next")).alias("ongoing"),
        )
        .drop("missed")
    )


def forward_fill_daily_series(facts: DataFrame) -> DataFrame:
    """Return a row per day from a movie's first snapshot to its last, forward-filling each measure independently."""
    window = movie_day_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days_covered = coalesce(
        datediff(lead("id_tiempo").over(window), "id_tiempo"), lit(1)
    )
    filled = movie_days(facts).select(
        *MOVIE_DAY_KEY,
        *(
            last(measure, ignorenulls=True).over(cumulative_window).alias(measure)
            for measure in MEASURES
        ),
        days_covered.alias("days_covered"),
    )
    return filled.withColumn(
        "age_days", explode(expr("sequence(0, days_covered - 1)"))
    ).select(
        "id_pelicula",
        date_add("id_tiempo", "age_days").alias("id_tiempo"),
        *MEASURES,
        "age_days",
    )


def detect_director_changes(facts: DataFrame) -> DataFrame:
    """Detect directors 'added' to or 'removed' from a movie between consecutive snapshots.

    The number of directors per day is unbounded, so they are never collected into a set. Instead, the
    previous and next dates of each movie-director pair are compared with those of the movie, and only
    for the few movies that ever had more than one director.
    """
    movie_flags = facts.groupBy("id_pelicula").agg(
        (F.min("id_director") < F.max("id_director")).alias("several")
    )
    candidates = lookup_join(
        facts,
        stage(movie_flags.where("several"), "changing_movies"),
        MOVIES.key,
        "inner",
    )
    credits = stage(candidates.select(*FACTS.key).distinct(), "changing_credits")
    adjacent_dates = (
        credits.select(*MOVIE_DAY_KEY)
        .distinct()
        .select(
            *MOVIE_DAY_KEY,
            lag("id_tiempo").over(movie_day_window()).alias("day_before"),
            lead("id_tiempo").over(movie_day_window()).alias("day_after"),
        )
    )
    credit_window = Window.partitionBy("id_pelicula", "id_director").orderBy(
        "id_tiempo"
    )
    flagged_credits = lookup_join(credits, adjacent_dates, MOVIE_DAY_KEY).withColumns(
        {
            "starts": ~lag("id_tiempo")
            .over(credit_window)
            .eqNullSafe(col("day_before")),
            "ends": ~lead("id_tiempo").over(credit_window).eqNullSafe(col("day_after")),
        }
    )
    change_events = flagged_credits.selectExpr(
        "id_pelicula",
        "id_director",
        """stack(2,
            starts, id_tiempo, day_before, 'added',
            ends, day_after, id_tiempo, 'removed'
        ) AS (happened, id_tiempo, previous_day, movement)""",
    )
    return change_events.where("happened").select(
        *MOVIE_DAY_KEY, "id_director", "previous_day", "movement"
    )
