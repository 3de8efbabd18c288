"""Single-pass approximate aggregations over the full history, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators.staging import clean_tickets
from depotlens.plans.archive import Archive, Data

LOG2_DISTINCT_SKETCH_SIZE = 12
QUANTILE_ACCURACY = 1000


def approx_module_users(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate how many distinct releases and authors have ever required each module.

    Counts up to 4096 are exact, and larger ones have a standard error of 1.6%. Values are hashed
    first because the sketch ignores empty strings.
    """

    def build_distinct_count_expr(column: str) -> str:
        sketch = f"theta_sketch_agg(xxhash64({column}), {LOG2_DISTINCT_SKETCH_SIZE})"
        return f"theta_sketch_estimate({sketch})"

    return (
        Archive.open(spark, data)["src_meta_dependency"]
        .filter("release IS NOT NULL AND module IS NOT NULL")
        .withColumn("author", F.substring_index("release", "/", 1))
        .groupBy("module")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"{build_distinct_count_expr('release')} AS releases"),
            F.expr(f"{build_distinct_count_expr('author')} AS authors"),
        )
    )


def approx_frequent_modules(
    spark: SparkSession, data: Data, share: float = 0.002
) -> DataFrame:
    """Find all modules with at least ``share`` of a phase's rows, and none below ``share / 2``.

    The frequent-items sketch is sized for an error below ``share / 5``, so a cutoff of
    ``0.75 * share`` satisfies both guarantees. Each task emits one sketch per phase.
    """
    top_k = round(2 / share)
    max_items_tracked = round(20 / share)
    return (
        Archive.open(spark, data)["src_meta_dependency"]
        .filter("module IS NOT NULL AND phase IS NOT NULL")
        .groupBy("phase")
        .agg(
            F.expr(f"approx_top_k(module, {top_k}, {max_items_tracked}) AS top"),
            F.expr("count(*) AS phase_rows"),
        )
        .selectExpr("phase", "inline(top) AS (module, estimate)", "phase_rows")
        .filter(F.col("estimate") >= 0.75 * share * F.col("phase_rows"))
    )


def approx_ticket_lifetimes(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate p50, p90 and p99 ticket resolution times in days, by severity and creation year."""
    resolved = Archive.open(spark, data)["src_tickets"].filter("status = 'resolved'")
    quantiles = f"percentile_approx(days, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        clean_tickets(resolved)
        .selectExpr(
            "severity", "year(created) AS year", "datediff(updated, created) AS days"
        )
        .withColumn("days", F.expr("IF(days >= 0, bigint(days), NULL)"))
        .groupBy("severity", "year")
        .agg(F.expr("count(days) AS tickets"), F.expr(f"{quantiles} AS q"))
        .filter("tickets > 0")
        .selectExpr(
            "severity", "year", "tickets", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
