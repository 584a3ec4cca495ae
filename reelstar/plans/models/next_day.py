"""Predict each movie's next-day popularity and whether it will still be listed in the next load.

Both models are trained only on days up to a cutoff, two weeks before the last stored day, and are
evaluated on the days after it. Features only use data up to and including each row's day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    exp,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    row_number,
    weekday,
    when,
)

from reelstar.functions.measures import positive_or_null
from reelstar.operators.calendars import build_timeline
from reelstar.operators.joins import lookup_join
from reelstar.plans.models.folder import ModelFolder
from reelstar.plans.reports.series import movie_day_window, movie_days
from reelstar.scratch import stage
from reelstar.tables import MOVIE_DAY_KEY

HELD_OUT_DAYS = 14
# Clip predicted log growth so a forecast differs from the day's popularity by a factor of at most e to this power.
MAX_LOG_GROWTH = 5.0
DEFAULT_RISK = 0.5


def forecast_popularity(facts: DataFrame, folder: ModelFolder) -> DataFrame:
    """Forecast the next calendar day's popularity for each movie and day after the cutoff.

    The model is a linear regression of the daily change in log popularity. Without training data,
    the forecast falls back to the current day's popularity.
    """
    log_popularity = log("popularidad")
    daily_facts = movie_days(facts.where("popularidad > 0"))
    features = _growth_features(log_popularity)
    examples = daily_facts.select(
        *MOVIE_DAY_KEY,
        "popularidad",
        F.max("popularidad")
        .over(movie_day_window().rangeBetween(1, 1))
        .alias("actual"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    examples = stage(examples, "popularity_examples").withColumn(
        "growth", log("actual") - log_popularity
    )

    cutoff = _cutoff(facts)
    training = examples.where((col("id_tiempo") < cutoff) & isnotnull("actual"))
    holdout = examples.where(col("id_tiempo") > cutoff)
    if training.isEmpty():
        scored = holdout.withColumn("prediction", lit(0.0))
    else:
        folder.train(
            training, list(features), LinearRegression(labelCol="growth", regParam=1e-4)
        )
        scored = folder.model().transform(holdout)
    growth = greatest(least("prediction", lit(MAX_LOG_GROWTH)), lit(-MAX_LOG_GROWTH))
    scored = scored.select(
        *MOVIE_DAY_KEY,
        "popularidad",
        "actual",
        exp(log_popularity + growth).alias("forecast"),
    )
    folder.write_report(
        scored.selectExpr(
            "count(actual) AS rows",
            "avg(pow(ln(forecast) - ln(actual), 2)) AS mean_squared_log_error",
            "avg(pow(ln(popularidad) - ln(actual), 2)) AS error_if_unchanged",
        )
    )
    return scored


def predict_dropout_risk(facts: DataFrame, folder: ModelFolder) -> DataFrame:
    """Predict the ``risk`` that a movie listed on a day after the cutoff is absent from the next load."""
    log_popularity = log(positive_or_null("popularidad"))
    daily_means = facts.groupBy("id_tiempo").agg(avg(log_popularity).alias("day_level"))
    load_days = stage(
        build_timeline(facts, "id_tiempo").join(daily_means, "id_tiempo"), "load_days"
    )
    movie_window = Window.partitionBy("id_pelicula").orderBy("step")
    trailing_window = movie_window.rangeBetween(-6, 0)
    # The listing only includes the most popular movies, so measure popularity relative to the daily mean.
    relative_popularity = log_popularity - col("day_level")
    last_relative_popularity = coalesce(
        last(relative_popularity, ignorenulls=True).over(movie_window), lit(0.0)
    )
    features = {
        "standing": last_relative_popularity,
        "shortfall": least(last_relative_popularity, lit(0.0)),
        "recent_standing": coalesce(
            avg(relative_popularity).over(trailing_window), lit(0.0)
        ),
        "no_popularity": isnull(log_popularity).cast("double"),
        "just_entered": (
            ~lag("id_tiempo").over(movie_window).eqNullSafe(col("previous"))
        ).cast("double"),
        "log_loads_listed": log(row_number().over(movie_window)),
    }
    dropped = when(
        isnotnull("next"), ~lead("id_tiempo").over(movie_window).eqNullSafe(col("next"))
    )
    examples = lookup_join(movie_days(facts), load_days, ["id_tiempo"]).select(
        *MOVIE_DAY_KEY,
        "next",
        dropped.alias("dropped"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    examples = stage(examples, "dropout_examples").withColumn(
        "label", col("dropped").cast("double")
    )

    cutoff = _cutoff(load_days)
    training = examples.where(col("next") <= cutoff)
    holdout = examples.where(col("id_tiempo") > cutoff)
    if training.isEmpty():
        scored = holdout.withColumn("risk", lit(DEFAULT_RISK))
    else:
        folder.train(
            training,
            list(features),
            LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4),
        )
        scored = (
            folder.model()
            .transform(holdout)
            .withColumn("risk", vector_to_array("probability")[1])
        )
    folder.write_report(
        scored.selectExpr(
            "count(dropped) AS rows",
            "avg(pow(risk - label, 2)) AS brier_score",
            "avg(label) AS share_dropped",
        )
    )
    return scored.select(*MOVIE_DAY_KEY, "dropped", "risk")


def _cutoff(df: DataFrame) -> Column:
    (last_day,) = df.agg(F.max("id_tiempo")).first()
    return date_sub(lit(last_day).cast("date"), HELD_OUT_DAYS)


def _growth_features(log_popularity: Column) -> dict[str, Column]:
    """Build features for weekly seasonality and for spikes above a movie's recent level, which decay within a day."""
    weekly_deviation = log_popularity - avg(log_popularity).over(
        movie_day_window().rangeBetween(-6, 0)
    )
    return {
        "level": log_popularity,
        "last_growth": coalesce(
            log_popularity - lag(log_popularity).over(movie_day_window()), lit(0.0)
        ),
        "above_week": weekly_deviation,
        "above_recent_low": log_popularity
        - F.min(log_popularity).over(movie_day_window().rangeBetween(-2, 0)),
        "spike": greatest(weekly_deviation - log(lit(1.5)), lit(0.0)),
        **{
            f"weekday_{day}": (weekday("id_tiempo") == day).cast("double")
            for day in range(1, 7)
        },
    }
