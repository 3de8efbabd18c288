"""Predict at upload time which versions will have a high test failure rate."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.dates import epoch_seconds
from depotlens.functions.text import release_key
from depotlens.learning.models import SCORE_DIGITS, report_metrics, train_and_save
from depotlens.operators.sequences import with_window_columns, lag, sum_before
from depotlens.operators.skew import splittable
from depotlens.plans.archive import Archive, Data
from depotlens.plans.history.releases import well_tested_versions
from depotlens.runtime.scratch import materialize, output_folder

# A version is labelled failing if at least 1/N of its test reports are failures.
FAILURE_THRESHOLD_DENOMINATOR = 10

FEATURES = {
    "failing_before": "earlier_failing / (earlier_versions + 1)",
    "fail_rate_before": "earlier_rates / (earlier_versions + 1)",
    "last_fail_rate": "sqrt(greatest(last_rate, 0))",
    "inexperience": "1 / (earlier_versions + 1)",
    "requirement_volume": "ln(1 + coalesce(requirements, 0))",
}


def _aggregate_prior_results(
    versions_df: DataFrame, max_history_length: int
) -> DataFrame:
    """Aggregate the test results of strictly earlier versions, per distribution and timestamp.

    Versions with the same timestamp are grouped first to prevent label leakage between them.
    """
    totals_df = versions_df.groupBy("distribution", "time").agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(failing) AS failing_versions"),
        F.expr("sum(fail / reports) AS rates"),
    )
    return with_window_columns(
        totals_df,
        ["distribution"],
        ["time"],
        largest_group=max_history_length,
        earlier_versions=sum_before("versions"),
        earlier_failing=sum_before("failing_versions"),
        earlier_rates=sum_before("rates"),
        last_rate=lag("rates / versions"),
    ).drop("versions", "failing_versions", "rates")


def _count_requirements(archive: Archive) -> DataFrame:
    requirement_counts_df = archive["src_meta_dependency"].groupBy("release").count()
    return (
        archive["src_uploads"]
        .withColumn("release", release_key("author", "filename"))
        .selectExpr("dist AS distribution", "version", "release")
        .distinct()
        .join(splittable(requirement_counts_df, "release"), "release")
        .groupBy("distribution", "version")
        .agg(F.expr("max(count) AS requirements"))
    )


def _compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC from a histogram of risk scores with at most 10,001 bins."""
    return (
        scored_df.groupBy(F.expr("round(risk, 4) AS risk"))
        .agg(
            F.expr("count_if(failing) AS bad"), F.expr("count_if(NOT failing) AS good")
        )
        .selectExpr(
            "bad", "good", "sum(good) OVER (ORDER BY risk) - good / 2 AS outranked"
        )
        .selectExpr(
            "coalesce(sum(bad + good), 0) AS versions",
            "try_divide(sum(bad * outranked), double(sum(bad)) * sum(good)) AS area_under_roc",
        )
    )


def predict_failing_release(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    train_before: dt.date = dt.date(2023, 1, 1),
) -> DataFrame:
    """Train on versions uploaded before ``train_before`` and score the failure risk of the rest.

    Features are the distribution's prior test results and the version's requirement count. The
    model is linear, so it trains in one pass. A sigmoid that matches the linear prediction near
    0.5 maps it to a risk score between 0 and 1.
    """
    archive = Archive.open(spark, data)
    output = output_folder(spark, output, "failures")
    failing_expr = f"fail * {FAILURE_THRESHOLD_DENOMINATOR} >= reports AS failing"
    versions_df = materialize(
        well_tested_versions(archive).selectExpr("*", failing_expr)
    )
    prior_results_df = _aggregate_prior_results(versions_df, archive.longest_history)
    features_df = materialize(
        versions_df.join(prior_results_df, ["distribution", "time"])
        .join(_count_requirements(archive), ["distribution", "version"], "left")
        .selectExpr(
            "distribution",
            "version",
            "failing",
            f"time < {epoch_seconds(train_before)} AS training",
            *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
        )
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(solver="normal", regParam=0.001),
    ]
    train_df = features_df.filter("training").selectExpr(
        "*", "double(failing) AS label"
    )
    model = train_and_save(stages, train_df, output, untrained="0.5D")
    risk_expr = f"round(1 / (1 + exp(2 - 4 * prediction)), {SCORE_DIGITS}) AS risk"
    scored_df = model.transform(features_df.filter("NOT training"))
    scored_df = scored_df.selectExpr("distribution", "version", "failing", risk_expr)
    report_metrics("failure model", _compute_roc_auc(scored_df), output)
    return scored_df
