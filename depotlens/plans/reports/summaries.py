"""Summary reports by author, severity, namespace and license."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators import staging, tables
from depotlens.plans.archive import REPORT_DATE, Archive, Data


def author_portfolio(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize distributions, modules, open tickets, test results and last upload per author."""
    archive = Archive.open(spark, data)
    module_counts = (
        archive["src_mods"]
        .groupBy(F.expr("dist_id AS id"))
        .agg(F.expr("count(*) AS modules"))
    )
    sum_columns = ["modules", "open_tickets", "pass", "fail"]
    totals = (
        archive.indexed.join(module_counts, "id", "left")
        .transform(archive.with_open_tickets)
        .transform(archive.with_test_results)
        .transform(
            tables.enrich_uploaded, staging.stage_uploads(archive["src_uploads"])
        )
        .groupBy("author")
        .agg(
            F.expr("count(*) AS distributions"),
            *(F.sum(name).alias(name) for name in sum_columns),
            F.expr("max(uploaded) AS last_uploaded"),
        )
    )
    return (
        tables.build_author(archive["src_auths"])
        .join(totals, "author", "left")
        .fillna(0)
    )


def ticket_backlog(
    spark: SparkSession, data: Data, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Summarize open ticket count and age by distribution and severity.

    A ticket is idle if it was last updated more than a year before ``as_of``.
    """
    report_date = F.lit(as_of)
    return (
        Archive.open(spark, data)
        .tickets.groupBy("distribution", "severity")
        .agg(
            F.expr("count(*) AS tickets"),
            F.expr("min(created) AS oldest"),
            F.avg(F.datediff(report_date, "created")).alias("mean_age_days"),
            F.count_if(F.col("updated") < F.add_months(report_date, -12)).alias("idle"),
        )
    )


def namespace_license_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Count distributions, authors and parsed metadata by namespace and license, with subtotals."""
    namespace = F.substring_index("distribution", "-", 1)
    distributions = Archive.open(spark, data).licensed.withColumn(
        "namespace", namespace
    )
    measures = [
        F.expr("count(*) AS distributions"),
        F.expr("count(DISTINCT author) AS authors"),
        F.expr("count_if(meta = 1) AS with_meta"),
    ]
    grouping_sets = [["namespace", "license"], ["namespace"], ["license"]]
    subtotals = distributions.groupingSets(grouping_sets, "namespace", "license").agg(
        F.expr("array('both', 'namespace', 'license')[int(grouping_id())] AS level"),
        *measures,
    )
    # A global aggregation produces a grand total row even when the index is empty.
    labels = ["'all' AS level", "string(NULL) AS namespace", "string(NULL) AS license"]
    return distributions.agg(*map(F.expr, labels), *measures).unionByName(subtotals)
