"""Model persistence and evaluation metric reporting."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from depotlens.sinks.snapshot import write_table
from depotlens.sinks.versions import VersionLog

log = logging.getLogger(__name__)

# Floating-point sums depend on task completion order. Scores are rounded to this many digits to
# remove that noise and keep the output deterministic.
SCORE_DIGITS = 6


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest committed model from ``<output>/model``."""
    return PipelineModel.load(VersionLog(spark, f"{output}/model").current().path)


def train_and_save(
    stages: list, train_df: DataFrame, output: str, untrained: str
) -> PipelineModel:
    """Fit the pipeline stages, save the model and return the reloaded copy.

    If the training set is empty, ``prediction`` falls back to the SQL literal ``untrained``.
    """
    spark = train_df.sparkSession
    if train_df.isEmpty():
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {untrained} AS prediction FROM __THIS__"
            )
        ]
    pending_version = VersionLog(spark, f"{output}/model").begin()
    Pipeline(stages=stages).fit(train_df).save(pending_version.path)
    pending_version.commit()
    return load_model(spark, output)


def report_metrics(title: str, metrics_df: DataFrame, output: str) -> None:
    """Write a single row of metrics to ``<output>/quality`` and log it."""
    log.info(
        "%s: %s", title, write_table(metrics_df, "quality", output).first().asDict()
    )
