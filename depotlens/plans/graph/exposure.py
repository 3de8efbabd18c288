"""Jobs that measure a distribution's exposure through its transitive dependencies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.dates import epoch_seconds
from depotlens.operators.graph.nearest import find_nearest_target
from depotlens.operators.graph.owners import count_dependents_by_owner
from depotlens.operators.graph.propagation import propagate, reverse_edges
from depotlens.operators.graph.reach import Reachability
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import materialize


def runtime_footprint(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each distribution's runtime footprint and count its install-only dependencies."""
    archive = Archive.open(spark, data)
    install_mask, runtime_mask = 0b01, 0b11
    edges = archive.edges.selectExpr(
        "src", "dst", f"IF(runtime, {runtime_mask}, {install_mask}) AS graphs"
    )
    module_counts = archive["src_mods"].groupBy(F.expr("dist_id AS id")).count()
    sizes = archive.vertices.join(module_counts, "id", "left").selectExpr(
        "id", "1L AS runtime_distributions", "coalesce(count, 0) AS runtime_modules"
    )
    reachability, metrics = run_concurrently_ordered(
        spark, lambda: Reachability(edges, variants=2), lambda: materialize(sizes)
    )
    aggregations = dict.fromkeys(metrics.columns[1:], "sum")
    return (
        reachability.totals(metrics, aggregations, variant=1)
        .join(reachability.descendants(), "id", "left")
        .selectExpr(
            *metrics.columns, "coalesce(counts[0] - counts[1], 0) AS install_only"
        )
        .transform(archive.with_names, id="distribution")
    )


def install_risk(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate install risk from test pass rates and open tickets across the dependency closure."""
    archive = Archive.open(spark, data)
    health = (
        archive.with_open_tickets(archive.with_test_results(archive.vertices))
        .withColumn("rate", F.expr("IF(pass + fail > 0, pass / (pass + fail), NULL)"))
        .selectExpr(
            "id",
            "1L AS members",
            "bigint(rate IS NULL) AS untested",
            "rate AS pass_chance",
            "IF(rate IS NULL, NULL, struct(rate, distribution)) AS weakest",
            "open_tickets",
        )
    )
    reachability, metrics = run_concurrently_ordered(
        spark, lambda: Reachability.of(archive.edges), lambda: materialize(health)
    )
    aggregations = {
        "members": "sum",
        "untested": "sum",
        "pass_chance": "product",
        "weakest": "min",
        "open_tickets": "sum",
    }
    return (
        reachability.totals(metrics, aggregations)
        .withColumn("weakest", F.col("weakest.distribution"))
        .transform(archive.with_names, id="distribution")
    )


def _count_reached(targets: DataFrame, edges: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct ``targets`` reachable from each vertex (itself included) by ``group_cols``."""
    metrics = targets.selectExpr("id", *group_cols, "1L AS count")
    return Reachability.of(edges).totals(metrics, {"count": "sum"}, by=group_cols)


def license_exposure(spark: SparkSession, data: Data) -> DataFrame:
    """List each distribution's runtime dependency licenses and the nearest dependency with each."""
    archive = Archive.open(spark, data)
    edges = materialize(archive.edges.filter("runtime"))
    licenses = materialize(
        archive.licensed.selectExpr("id", "distribution AS name", "license")
    )
    counts, nearest = run_concurrently_ordered(
        spark,
        lambda: _count_reached(licenses, edges, "license").toDF(
            "root", "kind", "count"
        ),
        lambda: find_nearest_target(licenses, edges, itself=False),
    )
    return (
        nearest.join(counts, F.expr("id = root AND license <=> kind"))
        .join(licenses.toDF("id", "distribution", "own_license"), "id")
        .withColumn("dependencies", F.expr("count - int(license <=> own_license)"))
        .selectExpr(
            "distribution", "license", "dependencies", "name AS nearest", "distance"
        )
    )


def author_reach(spark: SparkSession, data: Data) -> DataFrame:
    """Count each author's third-party dependents to measure the impact of a compromised account."""
    archive = Archive.open(spark, data)
    counts = count_dependents_by_owner(
        archive.vertices.selectExpr("id", "author AS owner"), archive.edges
    )
    return counts.toDF("author", "distributions", "dependents", "dependent_authors")


def retest_set(
    spark: SparkSession, data: Data, since: dt.date | dt.datetime = dt.date(2024, 12, 1)
) -> DataFrame:
    """Find distributions to retest because they or a transitive dependency had a recent upload."""
    archive = Archive.open(spark, data)
    recent_uploads = archive["src_uploads"].filter(
        F.col("released") >= epoch_seconds(since)
    )
    names = archive.vertices.selectExpr("id", "distribution AS name")
    edges = archive.stored_edges
    changed = materialize(
        names.join(recent_uploads.selectExpr("dist AS name").distinct(), "name")
    )
    counts, nearest = run_concurrently_ordered(
        spark,
        lambda: _count_reached(changed, edges),
        lambda: find_nearest_target(changed, edges),
    )
    return (
        counts.join(nearest, "id")
        .selectExpr("id", "count AS changed_count", "name AS nearest", "distance")
        .transform(archive.with_names, id="distribution")
    )


def broken_installs(spark: SparkSession, data: Data) -> DataFrame:
    """Find uninstallable distributions that directly or transitively require a missing module."""
    archive = Archive.open(spark, data)
    archive.store_requirements()
    edges = archive.stored_edges.select("src", "dst")
    missing = materialize(
        archive.unmet_requirements.selectExpr("id", "module AS name").distinct()
    )
    # Model each missing module as a vertex, so it counts once however many distributions need it.
    missing_edges = missing.selectExpr("id AS src", "xxhash64('missing', name) AS id")
    counts, nearest = run_concurrently_ordered(
        spark,
        lambda: _count_reached(
            missing_edges.select("id").distinct(), edges.union(missing_edges)
        ),
        lambda: find_nearest_target(missing, edges),
    )
    return (
        counts.join(nearest, "id")
        .selectExpr("id", "count AS missing_count", "distance", "name AS first_missing")
        .transform(archive.with_names, id="distribution")
    )


def minimum_language_version(spark: SparkSession, data: Data) -> DataFrame:
    """Find the minimum language version that provides every built-in module an install needs.

    A built-in module ships only with the language, not with any distribution. ``own_minimum``
    covers a distribution's direct requirements, and ``minimum`` also covers transitive ones.
    ``forced_by`` is the nearest distribution requiring that version, and ``module`` is the cause.
    """
    archive = Archive.open(spark, data)
    archive.store_requirements()
    built_in = archive["core_modules"].join(archive.modules, "module", "left_anti")
    min_version_sql = (
        "min(struct(-core AS oldness, 0L AS distance, distribution, module)) AS value"
    )
    direct_reqs = archive.requirements.drop("core").join(built_in, "module")
    direct_reqs = materialize(direct_reqs.groupBy("id").agg(F.expr(min_version_sql)))
    next_hop_sql = "value.oldness, value.distance + 1 AS distance, value.distribution, value.module"
    reversed_edges = reverse_edges(archive.edges.select("src", "dst"))
    return (
        archive.vertices.join(
            direct_reqs.selectExpr("id", "-value.oldness AS own_minimum"), "id", "left"
        )
        .join(
            propagate(
                direct_reqs, reversed_edges, "min(value)", f"struct({next_hop_sql})"
            ),
            "id",
            "left",
        )
        .selectExpr(
            "distribution",
            "own_minimum",
            "-value.oldness AS minimum",
            "value.distribution AS forced_by",
            "value.module",
        )
    )
