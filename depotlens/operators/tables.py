"""Schemas of the six warehouse tables and the transformations that populate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators import staging
from depotlens.operators.constraints import TableSchema
from depotlens.operators.keyed import left_join_by_key, update_by_key

LAYOUTS = {
    "author": TableSchema(
        {"author": "string", "name": "string"}, primary_key=("author",)
    ),
    "distribution": TableSchema(
        {
            "distribution": "string",
            "version": "string",
            "author": "string",
            "meta": "bigint",
            "license": "string",
            "release": "string",
            "uploaded": "date",
            "pass": "bigint",
            "fail": "bigint",
            "unknown": "bigint",
            "na": "bigint",
            "rating": "string",
            "ratings": "bigint",
            "weight": "bigint",
            "volatility": "bigint",
        },
        primary_key=("distribution",),
        optional=(
            "version",
            "license",
            "uploaded",
            "pass",
            "fail",
            "unknown",
            "na",
            "rating",
        ),
        foreign_keys={"author": "author"},
    ),
    "module": TableSchema(
        {"module": "string", "version": "string", "distribution": "string"},
        primary_key=("module",),
        optional=("version",),
        foreign_keys={"distribution": "distribution"},
    ),
    "requires": TableSchema(
        {
            "distribution": "string",
            "module": "string",
            "version": "string",
            "phase": "string",
        },
        primary_key=("distribution", "phase", "module"),
        optional=("version",),
        foreign_keys={"distribution": "distribution", "module": "module"},
    ),
    "dependency": TableSchema(
        {
            "distribution": "string",
            "dependency": "string",
            "phase": "string",
            "core": "double",
        },
        primary_key=("distribution", "dependency", "phase"),
        optional=("core",),
        foreign_keys={"distribution": "distribution", "dependency": "distribution"},
    ),
    "ticket": TableSchema(
        {
            "id": "bigint",
            "distribution": "string",
            "subject": "string",
            "status": "string",
            "severity": "string",
            "created": "date",
            "updated": "date",
        },
        primary_key=("id",),
        foreign_keys={"distribution": "distribution"},
    ),
}

# Every table is stored sorted by its primary key.
STORAGE_ORDER = {name: schema.primary_key for name, schema in LAYOUTS.items()}


def build_author(authors: DataFrame) -> DataFrame:
    """Build the author table, keyed by handle and including authors with no distributions."""
    return authors.selectExpr("handle AS author", "fullname AS name")


def build_module(modules: DataFrame, dists: DataFrame) -> DataFrame:
    """Join each module to the distribution that provides it, which need not be indexed."""
    return modules.join(dists, "dist_id").selectExpr(
        "mod_name AS module", "mod_vers AS version", "dist_name AS distribution"
    )


def build_requires(cleaned_requirements: DataFrame) -> DataFrame:
    """Build the requires table, including requirements on modules with no provider."""
    return cleaned_requirements.select(*LAYOUTS["requires"].columns)


def build_dependency(resolved: DataFrame) -> DataFrame:
    """Aggregate resolved requirements to one row per (distribution, dependency, phase)."""
    return resolved.groupBy("distribution", "dependency", "phase").agg(
        F.expr("max(core) AS core")
    )


def build_ticket(
    tickets: DataFrame,
    indexed: DataFrame,
    closed: Sequence[str] = staging.CLOSED_STATUSES,
) -> DataFrame:
    """Build the ticket table from the cleaned open tickets of indexed distributions."""
    return (
        tickets.transform(staging.filter_open_tickets, closed)
        .transform(staging.tickets_of_known_distributions, indexed)
        .transform(staging.clean_tickets)
    )


def with_distribution_defaults(distributions: DataFrame) -> DataFrame:
    """Add the default column values that apply unless a source overrides them."""
    return distributions.selectExpr(
        "*",
        "0L AS meta",
        "string(NULL) AS license",
        "string(NULL) AS rating",
        "0L AS ratings",
        "0L AS weight",
        "0L AS volatility",
    )


def enrich_uploaded(distributions: DataFrame, staged_uploads: DataFrame) -> DataFrame:
    """Add each release's upload date, or null if it is missing from the upload history."""
    return distributions.join(
        staged_uploads.select("release", "uploaded"), "release", "left"
    )


def enrich_testers(distributions: DataFrame, staged_testers: DataFrame) -> DataFrame:
    """Add the indexed version's test counts: one row per match, or nulls if there is none.

    AQE cannot split skew on the right side of a left join, so this unions an inner and anti join.
    """
    keys = ["distribution", "version"]
    tested = distributions.join(staged_testers.drop("dist_version"), keys)
    untested = distributions.join(
        staged_testers.select(keys).distinct(), keys, "left_anti"
    )
    return tested.unionByName(untested, allowMissingColumns=True)


def apply_ratings(distributions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Update ``rating`` and ``ratings`` from the last ratings row of each distribution."""
    updates = ratings.withColumnRenamed("review_count", "ratings")
    return update_by_key(distributions, updates, "distribution")


def apply_meta(distributions: DataFrame, meta_distribution: DataFrame) -> DataFrame:
    """Update ``meta`` and ``license`` from the last metadata scan of each release."""
    updates = meta_distribution.withColumnRenamed("meta_license", "license")
    return update_by_key(distributions, updates, "release")


def apply_graph_metrics(
    distributions: DataFrame, metrics: DataFrame, estimated_rows: float = 0
) -> DataFrame:
    """Update ``weight`` and ``volatility`` by ``id``, defaulting to 0 where metrics are missing.

    If given, ``estimated_rows`` (the approximate size of ``metrics``) bounds the join's task size.
    """
    metric_cols = ["weight", "volatility"]
    base = distributions.drop(*metric_cols)
    updates = metrics.select("id", *metric_cols)
    return left_join_by_key(base, "id", estimated_rows, updates).fillna(0, metric_cols)


def coverage_report(distributions: DataFrame) -> DataFrame:
    """Count all merged rows and those with an upload date, readable metadata or a rating."""
    return distributions.selectExpr(
        "count(*) AS distributions",
        "count(uploaded) AS with_uploaded",
        "count_if(meta = 1) AS with_meta",
        "count(rating) AS with_rating",
    )
