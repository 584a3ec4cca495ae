"""Storage for a trained model and its evaluation report."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession

log = logging.getLogger(__name__)


class ModelFolder:
    """Artifact directory for one training run: ``model`` is a Spark ML pipeline and ``report`` a single JSON record.

    Training fails if the directory already contains a model, so each training run needs a new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def train(
        self, df: DataFrame, feature_cols: Sequence[str], *stages: Estimator
    ) -> PipelineModel:
        """Assemble ``feature_cols`` into a ``features`` vector, fit ``stages``, then save and return the model."""
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        model = Pipeline(stages=[assembler, *stages]).fit(df)
        model.save(f"{self.path}/model")
        return model

    def model(self) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/model")

    def write_report(self, metrics: DataFrame) -> None:
        """Save and log a single row of evaluation metrics."""
        metrics.write.json(f"{self.path}/report", ignoreNullFields=False)
        if log.isEnabledFor(logging.INFO):
            log.info("Model in %s: %s", self.path, self.report().asDict())

    def report(self) -> Row:
        return self.spark.read.json(f"{self.path}/report").first()
