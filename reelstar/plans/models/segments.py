"""Cluster movies by audience metrics and days listed."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, greatest, lit, struct

from reelstar.functions.measures import safe_log1p
from reelstar.plans.models.folder import ModelFolder
from reelstar.scratch import stage
from reelstar.tables import MEASURES

log = logging.getLogger(__name__)


def segment_movies(
    facts: DataFrame,
    folder: ModelFolder,
    segments: int = 8,
    seed: int = 1,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign each movie a ``segment`` using k-means on standardised rating, votes, popularity and days listed.

    The saved model includes the scaler and the centroids, so new movies can be assigned consistently. If all
    movies have identical features, training is skipped and they all get segment 0. Logs a warning if k-means
    reaches ``max_iterations``.
    """
    movies = facts.groupBy("id_pelicula").agg(
        count_distinct("id_tiempo").cast("int").alias("days_listed"),
        *(F.max(measure).alias(measure) for measure in MEASURES),
    )
    features = {
        "rating": greatest("prom_puntuacion", lit(0.0)),
        "log_votes": safe_log1p("cant_votos"),
        "log_popularity": safe_log1p("popularidad"),
        "log_days": safe_log1p("days_listed"),
    }
    examples = stage(movies.withColumns(features).drop(*MEASURES), "segment_examples")
    (has_variance,) = examples.agg(
        F.min(struct(*features)) < F.max(struct(*features))
    ).first()
    if not has_variance:
        return examples.select("id_pelicula", "days_listed", lit(0).alias("segment"))
    model = folder.train(
        examples,
        list(features),
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True),
        KMeans(
            featuresCol="scaled",
            predictionCol="segment",
            k=segments,
            seed=seed,
            maxIter=max_iterations,
            tol=0.01,
        ),
    )
    if model.stages[-1].summary.numIter >= max_iterations:
        log.warning(
            "The segments in %s may not have converged within %d iterations.",
            folder.path,
            max_iterations,
        )
    return (
        folder.model()
        .transform(examples)
        .select("id_pelicula", "days_listed", "segment")
    )
