"""Estimate revenue from budget and audience metrics, since the API only reports it for some movies."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, log, when

from reelstar.functions.measures import positive_or_null, safe_log1p
from reelstar.operators.keys import greatest_per_key
from reelstar.plans.models.folder import ModelFolder
from reelstar.scratch import stage
from reelstar.tables import MEASURES, MOVIES

# Movies whose id is a multiple of this are held out as the test set.
HOLD_OUT_EVERY = 5


def estimate_revenue(
    facts: DataFrame, movies: DataFrame, folder: ModelFolder
) -> DataFrame:
    """Fit a log revenue regression on the 'train' split and return an ``estimate`` for every movie."""
    movie_metrics = greatest_per_key(
        facts.select("id_pelicula", *MEASURES), MOVIES.key
    ).join(greatest_per_key(movies, MOVIES.key), "id_pelicula", "left")
    log_revenue = log(positive_or_null("recaudacion"))
    split = (
        when(log_revenue.isNull(), "unknown")
        .when(col("id_pelicula") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    features = _features()
    examples = movie_metrics.withColumns(
        {"usage": split, "log_revenue": log_revenue, **features}
    )
    examples = stage(
        examples.select("id_pelicula", "usage", "log_revenue", *features),
        "revenue_examples",
    )

    training = examples.where("usage = 'train'")
    if training.isEmpty():
        scored = examples.withColumn("estimate", lit(None).cast("double"))
    else:
        regression = LinearRegression(
            labelCol="log_revenue", predictionCol="estimate", regParam=1e-4
        )
        folder.train(training, list(features), regression)
        scored = folder.model().transform(examples)
    folder.write_report(
        scored.where("usage = 'test'").selectExpr(
            "count(*) AS test_movies",
            "sqrt(avg(pow(estimate - log_revenue, 2))) AS rmse",
        )
    )
    return scored.select("id_pelicula", "usage", "log_revenue", "estimate")


def _features() -> dict[str, Column]:
    """Build the revenue features. A budget of 0 means missing, so it gets an indicator and interaction terms."""
    is_budget_missing = isnull(positive_or_null("presupuesto")).cast("double")
    return {
        "log_budget": safe_log1p("presupuesto"),
        "log_votes": safe_log1p("cant_votos"),
        "log_popularity": safe_log1p("popularidad"),
        "no_votes": isnull(positive_or_null("cant_votos")).cast("double"),
        "no_budget": is_budget_missing,
        "log_votes_without_budget": is_budget_missing * safe_log1p("cant_votos"),
        "log_popularity_without_budget": is_budget_missing * safe_log1p("popularidad"),
    }
