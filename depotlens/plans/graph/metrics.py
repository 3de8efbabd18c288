"""Weight and volatility metrics, and the rankings derived from them.

Unless the transitive closure is small, rankings compute exact counts only for distributions whose
upper bound could place them in the top k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.dates import epoch_to_date
from depotlens.functions.text import has_prefix
from depotlens.operators.graph import metrics
from depotlens.operators.graph.leaders import compute_top_k_reach
from depotlens.operators.graph.pagerank import pagerank
from depotlens.operators.graph.propagation import estimate_reach, reverse_edges
from depotlens.operators.ranking import top_k
from depotlens.operators.skew import splittable
from depotlens.operators.staging import (
    UNWEIGHTED_PREFIXES,
    exclude_name_prefixes,
    stage_requires,
)
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import materialize


def weight(spark: SparkSession, data: Data) -> DataFrame:
    """Count each distribution's transitive dependencies, including the distribution itself."""
    archive = Archive.open(spark, data)
    weights = metrics.weight(
        archive.vertices, archive.links, count=archive.declared_count
    )
    return weights.select("distribution", "weight")


def volatility(spark: SparkSession, data: Data) -> DataFrame:
    """Count each distribution's direct and transitive dependents, excluding itself."""
    archive = Archive.open(spark, data)
    return metrics.volatility(archive.vertices, archive.edges).select(
        "distribution", "volatility"
    )


def heaviest_distributions(spark: SparkSession, data: Data, k: int = 100) -> DataFrame:
    """Return the top ``k`` distributions by number of transitive dependencies."""
    archive = Archive.open(spark, data)
    edges = metrics.dependency_edges(
        metrics.filter_links_for_weight(archive.links), archive.declared_count
    )
    candidates = compute_top_k_reach(exclude_name_prefixes(archive.vertices), edges, k)
    return top_k(
        candidates.selectExpr("distribution", "author", "reach AS weight"), "weight", k
    )


def most_volatile_distributions(
    spark: SparkSession, data: Data, k: int = 100
) -> DataFrame:
    """Return the top ``k`` distributions by number of transitive dependents."""
    archive = Archive.open(spark, data)
    edges = archive.stored_edges
    in_degrees = edges.groupBy(F.expr("dst AS id")).count()
    candidates = compute_top_k_reach(archive.vertices, edges, k, down=False).join(
        in_degrees, "id", "left"
    )
    metric_exprs = [
        "reach - 1 AS volatility",
        "coalesce(count, 0) AS direct_dependents",
    ]
    return top_k(
        candidates.selectExpr("distribution", "author", *metric_exprs), "volatility", k
    )


def failure_impact(spark: SparkSession, data: Data, k: int = 100) -> DataFrame:
    """Return the top ``k`` distributions by impact: test failures times transitive dependents."""
    archive = Archive.open(spark, data)
    test_results = archive.with_test_results(archive.vertices).select(
        "id", "distribution", "fail"
    )
    impact_expr = "IF(fail > 0, fail * (reach - 1), NULL)"
    impacts = (
        compute_top_k_reach(test_results, archive.edges, k, impact_expr, down=False)
        .selectExpr(
            "distribution",
            "fail",
            "reach - 1 AS volatility",
            f"{impact_expr} AS impact",
        )
        .filter("impact > 0")
    )
    return top_k(impacts, "impact", k)


def neglected_hubs(
    spark: SparkSession,
    data: Data,
    quiet_since: dt.date = dt.date(2022, 1, 1),
    min_volatility: int = 10,
) -> DataFrame:
    """Return distributions with many dependents whose last upload predates ``quiet_since``."""
    archive = Archive.open(spark, data)
    inactive = (
        archive["src_uploads"]
        .groupBy(F.expr("dist AS distribution"))
        .agg(epoch_to_date(F.max("released")).alias("last_upload"))
        .filter(F.col("last_upload") < quiet_since)
    )
    return (
        metrics.volatility(archive.vertices, archive.edges)
        .filter(F.col("volatility") >= min_volatility)
        .join(inactive, "distribution")
        .transform(archive.with_open_tickets)
        .select("distribution", "author", "volatility", "last_upload", "open_tickets")
    )


def dependency_rank(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each distribution's PageRank, with rank flowing from dependents to dependencies."""
    archive = Archive.open(spark, data)
    return pagerank(archive.vertices, archive.stored_edges).select(
        "distribution", "score"
    )


def graph_metrics_by_year(
    spark: SparkSession, data: Data, first_year: int = 2010, last_year: int = 2024
) -> DataFrame:
    """Compute weight and volatility from the releases that were current at the end of each year.

    The years in which a release is current are encoded as a bitmask. All years share one closure,
    so a path spanning several years is computed and stored once. A run covers up to 31 years.
    """
    archive = Archive.open(spark, data)
    num_years = last_year - first_year + 1
    year_end_releases = materialize(
        archive.dated_uploads.withColumn(
            "since", F.year(epoch_to_date("released")) - first_year
        )
        .filter(f"since < {num_years}")
        .groupBy("distribution", F.expr("greatest(since, 0) AS since"))
        .agg(F.expr("max(struct(released, release)).release AS release"))
        .join(archive.vertices.select("id", "distribution"), "distribution")
        .selectExpr(
            "*",
            f"lead(since, 1, {num_years}) OVER (PARTITION BY id ORDER BY since) AS until",
        )
    )
    first_seen = year_end_releases.groupBy(F.expr("id AS dst")).agg(
        F.expr("min(since) AS debut")
    )
    overlap_mask_expr = (
        "(shiftleft(1L, until) - 1) & shiftleft(-1L, greatest(since, debut))"
    )
    links = (
        stage_requires(year_end_releases, archive["src_meta_dependency"])
        .transform(metrics.link_requirements, archive["src_mods"], archive.vertices)
        .join(splittable(first_seen, "dst"), "dst")
        .transform(splittable, "dst")
        .withColumn("states", F.expr(overlap_mask_expr))
        .filter("states <> 0")
    )
    vertices = year_end_releases.selectExpr(
        "*", "explode(sequence(since, until - 1)) AS state"
    )
    yearly_metrics = metrics.compute_metrics_by_state(
        vertices, links, num_years, count=archive.declared_count
    )
    return yearly_metrics.selectExpr(
        f"state + {first_year} AS year",
        "distribution",
        "release",
        "weight",
        "volatility",
    )


def approx_graph_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate weight and volatility with sketches, for when the closure is too large to store.

    Counts up to 1024 are exact; larger ones have a standard error of about 3%.
    """
    archive = Archive.open(spark, data)
    links = materialize(
        archive.links.select("src", "dst", "distribution", "dependency").distinct()
    )

    def estimate_counts(edges: DataFrame, output_col: str) -> DataFrame:
        return estimate_reach(edges.select("src", "dst")).toDF("id", output_col)

    dependency_counts, dependent_counts = run_concurrently_ordered(
        spark,
        lambda: estimate_counts(metrics.filter_links_for_weight(links), "below"),
        lambda: estimate_counts(reverse_edges(links), "above"),
    )
    zero_if_unweighted = F.when(has_prefix("distribution", UNWEIGHTED_PREFIXES), 0)
    return (
        archive.vertices.join(dependency_counts, "id", "left")
        .join(dependent_counts, "id", "left")
        .select(
            "distribution",
            zero_if_unweighted.otherwise(F.expr("coalesce(below, 0) + 1")).alias(
                "weight_estimate"
            ),
            F.expr("coalesce(above, 0) AS volatility_estimate"),
        )
    )
