"""Staging transformations that clean each source and add the join keys used to merge them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.functions.dates import epoch_to_date, text_to_date
from depotlens.functions.text import (
    default_severity,
    dist_version_key,
    has_prefix,
    release_key,
)
from depotlens.functions.versions import (
    clean_version,
    default_empty_version,
    default_null_version,
)
from depotlens.operators.skew import splittable

# Ticket statuses that count as closed, and the name prefixes of bundles and joke distributions,
# which are excluded from the weight metric.
CLOSED_STATUSES = ("resolved", "rejected")
UNWEIGHTED_PREFIXES = ("Task-", "Acme-")


def stage_distribution(dists: DataFrame, authors: DataFrame) -> DataFrame:
    """Return indexed distributions (those with a known author), keyed by ``id`` and ``release``."""
    return dists.join(authors, "auth_id").select(
        F.expr("dist_id AS id"),
        F.expr("dist_name AS distribution"),
        F.expr("dist_vers AS version"),
        F.expr("handle AS author"),
        release_key("handle", "dist_file").alias("release"),
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Keep one upload per release, preferring the shortest distribution name, then the earliest.

    Longer names come from misparsed file names. Nulls sort last in every ordering field.
    """
    sort_key_sql = """named_struct(
        'unnamed', dist IS NULL, 'length', length(dist),
        'undated', released IS NULL, 'released', released, 'dist', dist,
        'unversioned', version IS NULL, 'version', version, 'author', author)"""
    return (
        uploads.dropna(subset=["author", "filename"])
        .groupBy(release_key("author", "filename").alias("release"))
        .agg(F.expr(f"min({sort_key_sql}) AS kept"))
        .selectExpr(
            "release",
            "kept.dist AS distribution",
            "kept.version",
            "kept.author",
            "kept.released",
        )
    )


def stage_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per release with its upload date, so that joins on release cannot fan out."""
    return deduplicate_uploads(uploads).select(
        "release",
        dist_version_key("distribution", "version").alias("dist_version"),
        epoch_to_date("released").alias("uploaded"),
    )


def stage_testers(testers: DataFrame) -> DataFrame:
    """Add the warehouse join keys to test counts. Duplicates are kept for validation to detect."""
    return testers.withColumnRenamed("dist", "distribution").withColumn(
        "dist_version", dist_version_key("distribution", "version")
    )


def aggregate_test_results(testers: DataFrame) -> DataFrame:
    """Sum ``pass`` and ``fail`` per distribution and version, treating null counts as 0."""
    return (
        stage_testers(testers)
        .dropna(subset=["distribution", "version"])
        .groupBy("distribution", "version")
        .agg(
            F.expr("coalesce(sum(pass), 0) AS pass"),
            F.expr("coalesce(sum(fail), 0) AS fail"),
        )
    )


def stage_requires(indexed: DataFrame, meta_dependency: DataFrame) -> DataFrame:
    """Return the requirements of indexed releases, with their distribution's ``id`` and name."""
    return meta_dependency.join(indexed.drop("version"), "release")


def clean_requires(requirements: DataFrame) -> DataFrame:
    """Normalize ``version``. Step order matters: 'v' becomes empty, which resets ``core``."""
    version, core = default_empty_version(
        default_null_version(clean_version("version")), "core"
    )
    return requirements.withColumns({"version": version, "core": core})


def resolve_requirements(requirements: DataFrame, modules: DataFrame) -> DataFrame:
    """Add each required module's provider as ``dependency``, dropping rows without a provider."""
    return requirements.join(
        modules.selectExpr("module", "distribution AS dependency"), "module"
    )


def is_open_ticket(closed: Sequence[str] = CLOSED_STATUSES) -> Column:
    """Test whether a ticket's status is non-null and not in ``closed``. Never evaluates to null."""
    status = F.col("status")
    return status.isNotNull() & ~status.isin(list(closed))


def filter_open_tickets(
    tickets: DataFrame, closed: Sequence[str] = CLOSED_STATUSES
) -> DataFrame:
    """Drop tickets whose status is null or exactly matches one of ``closed``."""
    return tickets.filter(is_open_ticket(closed))


def tickets_of_known_distributions(tickets: DataFrame, indexed: DataFrame) -> DataFrame:
    """Keep tickets whose distribution name exactly matches an indexed distribution."""
    matched = tickets.join(indexed, "distribution", "left_semi").select(tickets.columns)
    return splittable(matched, "distribution")


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Apply the default severity and parse ``created`` and ``updated`` as UTC dates."""
    dates = {name: text_to_date(name) for name in ("created", "updated")}
    return tickets.withColumns({"severity": default_severity("severity"), **dates})


def exclude_name_prefixes(
    df: DataFrame,
    column: str = "distribution",
    prefixes: Sequence[str] = UNWEIGHTED_PREFIXES,
) -> DataFrame:
    """Drop rows where ``column`` starts with one of the prefixes, ignoring ASCII case."""
    return df.filter(~has_prefix(column, prefixes))
