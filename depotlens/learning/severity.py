"""Predict a ticket's severity from its subject."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.dates import text_to_date
from depotlens.functions.text import DEFAULT_SEVERITY, ascii_lower, words
from depotlens.learning.models import report_metrics, train_and_save
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.scratch import materialize, output_folder, store

SEVERITIES = ["critical", "important", "normal", "unimportant", "wishlist"]
WORD_BUCKETS = 1 << 13


def predict_ticket_severity(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    train_before: dt.date = dt.date(2023, 1, 1),
) -> DataFrame:
    """Train on labelled tickets created before ``train_before`` and classify all others.

    Naive Bayes with feature hashing trains in one aggregation and has a fixed model size.
    """
    output = output_folder(spark, output, "severity")
    severity = ascii_lower("severity")
    label = F.when(severity.isin(SEVERITIES), severity)
    is_before_cutoff = F.coalesce(text_to_date("created") < train_before, F.lit(False))
    tickets = store(
        Archive.open(spark, data)["src_tickets"].select(
            "id",
            label.alias("label"),
            F.array_distinct(words(F.coalesce("subject", F.lit("")))).alias("words"),
            (label.isNotNull() & is_before_cutoff).alias("training"),
        ),
        classes="collect_set(IF(training, label, NULL))",
    )
    classes_expr = f"array({', '.join(map(repr, sorted(tickets['classes'])))})"
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(labelCol="class", predictionCol="best"),
        SQLTransformer(
            statement=f"SELECT *, {classes_expr}[int(best)] AS prediction FROM __THIS__"
        ),
    ]
    train_df = tickets.rows.filter("training")
    train_df = train_df.selectExpr(
        "words", f"array_position({classes_expr}, label) - 1 AS class"
    )
    model = train_and_save(stages, train_df, output, untrained=repr(DEFAULT_SEVERITY))
    scored_df = model.transform(tickets.rows.filter("NOT training"))
    predictions_df = materialize(
        scored_df.selectExpr("id", "label", "prediction AS predicted")
    )
    metrics_df = predictions_df.selectExpr(
        "count(label) AS labelled", "avg(double(label = predicted)) AS accuracy"
    )
    report_metrics("severity model", metrics_df, output)
    return predictions_df
