"""Individual stages of the warehouse merge, for tracing rows and values through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators import constraints, staging, tables
from depotlens.plans.archive import Archive, Data
from depotlens.plans.warehouse.assembly import build_dependency_table
from depotlens.sinks import snapshot


def stage_distribution(spark: SparkSession, data: Data) -> DataFrame:
    """Return distributions that have a known author, with their release key."""
    return Archive.open(spark, data).indexed.drop("id")


def stage_uploads(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate the full upload history to one dated row per release."""
    return staging.stage_uploads(Archive.open(spark, data)["src_uploads"])


def stage_testers(spark: SparkSession, data: Data) -> DataFrame:
    """Return all test counts, keyed by distribution and version."""
    staged_df = staging.stage_testers(Archive.open(spark, data)["src_testers"])
    return staged_df.select("dist_version", "pass", "fail", "na", "unknown")


def stage_requires(spark: SparkSession, data: Data) -> DataFrame:
    """Return the requirements of indexed releases, before version cleaning."""
    requirements_df = Archive.open(spark, data).requirements
    return requirements_df.select("distribution", "module", "version", "phase", "core")


def resolve_requirements(spark: SparkSession, data: Data) -> DataFrame:
    """Join cleaned requirements to the distributions providing them, dropping unmatched rows."""
    archive = Archive.open(spark, data)
    resolved_df = staging.resolve_requirements(
        archive.cleaned_requirements, archive.modules
    )
    return resolved_df.select(
        "distribution", "module", "dependency", "version", "phase", "core"
    )


def filter_open_tickets(spark: SparkSession, data: Data) -> DataFrame:
    """Return raw tickets that are not closed, regardless of distribution."""
    return staging.filter_open_tickets(Archive.open(spark, data)["src_tickets"])


def tickets_of_known_distributions(spark: SparkSession, data: Data) -> DataFrame:
    """Return raw tickets that reference an indexed distribution, regardless of status."""
    archive = Archive.open(spark, data)
    return staging.tickets_of_known_distributions(
        archive["src_tickets"], archive.indexed
    )


def exclude_name_prefixes(spark: SparkSession, data: Data) -> DataFrame:
    """Return indexed distributions eligible for a weight, excluding bundles and joke packages."""
    return staging.exclude_name_prefixes(Archive.open(spark, data).indexed).drop("id")


def with_distribution_defaults(spark: SparkSession, data: Data) -> DataFrame:
    """Return the distribution table with default values, before enrichment from other sources."""
    return tables.with_distribution_defaults(Archive.open(spark, data).indexed).drop(
        "id"
    )


def enrich_uploaded(spark: SparkSession, data: Data) -> DataFrame:
    """Return each indexed release's upload date, or null if missing from the upload history."""
    archive = Archive.open(spark, data)
    df = tables.enrich_uploaded(
        archive.indexed, staging.stage_uploads(archive["src_uploads"])
    )
    return df.select("distribution", "release", "uploaded")


def enrich_testers(spark: SparkSession, data: Data) -> DataFrame:
    """Return the test counts for each indexed version, or null if it is untested."""
    archive = Archive.open(spark, data)
    df = tables.enrich_testers(
        archive.indexed, staging.stage_testers(archive["src_testers"])
    )
    return df.select("distribution", "version", "pass", "fail", "unknown", "na")


def apply_meta(spark: SparkSession, data: Data) -> DataFrame:
    """Return the metadata flag and license from the latest scan of each indexed release."""
    return Archive.open(spark, data).licensed.select(
        "distribution", "release", "meta", "license"
    )


def apply_graph_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Return the weight and volatility that the warehouse stores for each indexed distribution."""
    archive = Archive.open(spark, data)
    metrics = archive.graph_metrics
    df = tables.apply_graph_metrics(archive.vertices, metrics, archive.vertex_count)
    return df.select("distribution", "weight", "volatility")


def sort_table(spark: SparkSession, data: Data) -> DataFrame:
    """Return ``requires``, the largest table, range-partitioned and sorted as it is stored."""
    requires_df = tables.build_requires(Archive.open(spark, data).cleaned_requirements)
    return snapshot.sort_table(requires_df, tables.STORAGE_ORDER["requires"])


def table_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Return the row count a build would produce for each table. No count depends on the graph."""
    archive = Archive.open(spark, data)
    return constraints.table_counts(
        {
            "author": archive["src_auths"],
            "distribution": enrich_testers(spark, archive),
            "module": archive.modules,
            "requires": archive.requirements,
            "dependency": build_dependency_table(archive),
            "ticket": archive.tickets,
        }
    )
