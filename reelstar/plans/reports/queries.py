"""Report queries on the warehouse in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstar.plans.reports import rankings, rollups, series
from reelstar.plans.reports.export import export_star
from reelstar.scratch import Scratch
from reelstar.sources.landing import TableFolder
from reelstar.tables import DATES, DIRECTORS, FACTS, MOVIES


def latest_movie_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's latest measures and its rating drift from the fixed value in the dimension."""
    folder = TableFolder(spark, data_dir)
    return series.get_latest_snapshots(folder.read(FACTS), folder.read(MOVIES))


def movie_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measure deltas between a movie's consecutive snapshots, flagging decreases in running totals."""
    return series.compute_snapshot_changes(TableFolder(spark, data_dir).read(FACTS))


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's daily popularity with its trailing 7-day baseline to detect upward trends and spikes."""
    return series.compute_popularity_lift(TableFolder(spark, data_dir).read(FACTS))


def listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's streaks of consecutive listing appearances. A missed load does not end a streak."""
    return series.find_streaks(TableFolder(spark, data_dir).read(FACTS))


def fill_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily series per movie, forward-filling measures over missing days and nulls."""
    return series.forward_fill_daily_series(TableFolder(spark, data_dir).read(FACTS))


def director_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a director was added to or removed from a movie's facts."""
    return series.detect_director_changes(TableFolder(spark, data_dir).read(FACTS))


def daily_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most popular movies per day, with their previous day's rank and days in the top 15."""
    folder = TableFolder(spark, data_dir)
    return rankings.rank_daily_top_movies(folder.read(FACTS), folder.read(MOVIES))


def return_on_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by revenue-to-budget ratio within their release year, and include that year's median."""
    folder = TableFolder(spark, data_dir)
    return rankings.budget_multiples(folder.read(FACTS), folder.read(MOVIES))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshots by day, month, year and overall using the date dimension."""
    folder = TableFolder(spark, data_dir)
    return rollups.compute_calendar_totals(folder.read(FACTS), folder.read(DATES))


def director_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's movie count, days listed, revenue, vote-weighted rating and top-grossing movie."""
    folder = TableFolder(spark, data_dir)
    return rollups.compute_director_totals(folder.read(FACTS), folder.read(DIRECTORS))


def nationality_language_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts by director country and movie language, including all subtotals."""
    folder = TableFolder(spark, data_dir)
    return rollups.compute_country_language_totals(
        folder.read(FACTS), folder.read(MOVIES), folder.read(DIRECTORS)
    )


def director_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and budgets by the director's age band at release."""
    folder = TableFolder(spark, data_dir)
    return rollups.compute_age_band_totals(
        folder.read(FACTS), folder.read(MOVIES), folder.read(DIRECTORS)
    )


def export_flat_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as denormalized CSV files and read them back."""
    dataset = export_star(
        TableFolder(spark, data_dir), str(Scratch(spark, "flat_star"))
    )
    return dataset.read().drop("month_start")
