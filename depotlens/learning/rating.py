"""Predict user ratings, including for the many unrated distributions."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.versions import DECIMAL_VERSION
from depotlens.learning.models import SCORE_DIGITS, report_metrics, train_and_save
from depotlens.operators.keyed import latest_per_key
from depotlens.operators.staging import is_open_ticket
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.scratch import materialize, output_folder

LEAST_STARS, MOST_STARS = 1.0, 5.0
# Hold out one in N rated distributions, selected by id, for evaluation.
HOLDOUT_MODULUS = 5

FEATURES = {
    "fail_share": "sqrt(failures / (reports + 5))",
    "test_reports": "ln(1 + reports)",
    "ticket_volume": "ln(1 + tickets)",
    "backlog": "ln(1 + open_tickets)",
    "critical_share": "critical_tickets / (tickets + 1)",
    "upload_volume": "ln(1 + uploads)",
}


def _aggregate_activity(archive: Archive) -> DataFrame:
    """Aggregate test report, ticket and upload counts per distribution in a single shuffle."""
    tests_df = archive["src_testers"].selectExpr(
        "dist AS distribution",
        "greatest(fail, 0) AS failures",
        "greatest(pass, 0) + greatest(fail, 0) AS reports",
    )
    tickets_df = archive["src_tickets"].select(
        "distribution",
        F.expr("1 AS tickets"),
        is_open_ticket().cast("int").alias("open_tickets"),
        F.expr("int(lower(severity) = 'critical') AS critical_tickets"),
    )
    uploads_df = archive["src_uploads"].selectExpr(
        "dist AS distribution", "1 AS uploads"
    )
    events_df = tests_df.unionByName(tickets_df, True).unionByName(uploads_df, True)
    return events_df.groupBy("distribution").agg(
        *(F.sum(c).alias(c) for c in events_df.columns[1:])
    )


def predict_rating(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Predict each indexed distribution's rating using ridge regression on activity features."""
    archive = Archive.open(spark, data)
    output = output_folder(spark, output, "rating")
    rating = F.col("rating")
    actual = F.when(rating.rlike(DECIMAL_VERSION), rating.cast("double"))
    features_df = materialize(
        archive.indexed.join(_aggregate_activity(archive), "distribution", "left")
        .fillna(0)
        .join(
            latest_per_key(archive["src_ratings"], "distribution"),
            "distribution",
            "left",
        )
        .select(
            "distribution",
            actual.alias("actual"),
            (actual.isNotNull() & (F.col("id") % HOLDOUT_MODULUS == 0)).alias(
                "held_out"
            ),
            *(F.expr(f"{formula} AS {name}") for name, formula in FEATURES.items()),
        )
    )

    def clamp_rating(expr: str) -> str:
        return f"least(greatest({expr}, {LEAST_STARS}D), {MOST_STARS}D)"

    train_df = features_df.filter("actual IS NOT NULL AND NOT held_out")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(solver="normal", regParam=0.01),
    ]
    model = train_and_save(
        stages,
        train_df.withColumn("label", F.expr(clamp_rating("actual"))),
        output,
        untrained="3D",
    )
    predicted_expr = f"round({clamp_rating('prediction')}, {SCORE_DIGITS}) AS predicted"
    predictions_df = model.transform(features_df)
    predictions_df = predictions_df.selectExpr(
        "distribution", "actual", "held_out", predicted_expr
    )
    metrics_df = predictions_df.filter("held_out").selectExpr(
        "count(*) AS held_out", "sqrt(avg(pow(actual - predicted, 2))) AS rmse"
    )
    report_metrics("rating model", metrics_df, output)
    return predictions_df
