"""Statistics and models for the warehouse in ``data_dir``. Models are saved in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstar.plans.models.correlations import compute_pairwise_correlations
from reelstar.plans.models.folder import ModelFolder
from reelstar.plans.models.next_day import predict_dropout_risk, forecast_popularity
from reelstar.plans.models.revenue import estimate_revenue
from reelstar.plans.models.segments import segment_movies
from reelstar.scratch import Scratch
from reelstar.sources.landing import TableFolder
from reelstar.tables import FACTS, MOVIES


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of budget, runtime, rating, votes, popularity and revenue across movies."""
    folder = TableFolder(spark, data_dir)
    return compute_pairwise_correlations(folder.read(FACTS), folder.read(MOVIES))


def revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every movie's log revenue using a model trained on movies with known revenue."""
    folder = TableFolder(spark, data_dir)
    return estimate_revenue(
        folder.read(FACTS), folder.read(MOVIES), _new_model_folder(spark, "revenue")
    )


def popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's forecast and actual next-day popularity for the last two weeks."""
    return forecast_popularity(
        TableFolder(spark, data_dir).read(FACTS), _new_model_folder(spark, "popularity")
    )


def listing_dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed movie's probability of being absent from the next load, for the last two weeks."""
    return predict_dropout_risk(
        TableFolder(spark, data_dir).read(FACTS), _new_model_folder(spark, "dropout")
    )


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies into eight segments by audience metrics and days listed."""
    return segment_movies(
        TableFolder(spark, data_dir).read(FACTS), _new_model_folder(spark, "segments")
    )


def _new_model_folder(spark: SparkSession, model_name: str) -> ModelFolder:
    return ModelFolder(spark, str(Scratch(spark, f"{model_name}_model")))
