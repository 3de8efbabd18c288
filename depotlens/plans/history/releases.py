"""Release history per distribution, and changes between consecutive releases."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.dates import SECONDS_PER_DAY, epoch_to_date, text_to_epoch
from depotlens.operators import staging
from depotlens.operators.sequences import (
    WindowFunction,
    as_of_join,
    lead,
    with_window_columns,
    ordinal,
    lag,
)
from depotlens.operators.skew import max_group_size, splittable
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.scratch import materialize
from depotlens.sinks.snapshot import write_table

MIN_TEST_REPORTS = 10


def _with_release_window_columns(
    archive: Archive, uploads: DataFrame, **columns: WindowFunction
) -> DataFrame:
    return with_window_columns(
        uploads.filter("distribution IS NOT NULL"),
        ["distribution"],
        ["released", "release"],
        largest_group=archive.longest_history,
        **columns,
    )


def release_history(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write each release's validity interval and whether its author differs from the previous one."""
    archive = Archive.open(spark, data)
    history = _with_release_window_columns(
        archive,
        archive.dated_uploads,
        ordinal=ordinal(),
        valid_to=lead("released"),
        previous_author=lag("author"),
    ).selectExpr(
        "release",
        "distribution",
        "version",
        "author",
        "ordinal",
        "released AS valid_from",
        "valid_to",
        "coalesce(author <> previous_author, false) AS handover",
    )
    return write_table(history, "release_history", output)


def release_cadence(spark: SparkSession, data: Data) -> DataFrame:
    """Compute release frequency statistics for each distribution.

    The exact median keeps a count per distinct gap. Gaps sum to the history's time span, so a
    century has fewer than 80,000 distinct gaps, regardless of the number of releases.
    """
    archive = Archive.open(spark, data)
    return (
        _with_release_window_columns(
            archive, archive.dated_uploads, before=lag("released")
        )
        .groupBy("distribution")
        .agg(
            F.expr("count(*) AS releases"),
            F.expr("count(DISTINCT author) AS authors"),
            epoch_to_date(F.min("released")).alias("first_upload"),
            epoch_to_date(F.max("released")).alias("last_upload"),
            F.expr(f"median(released - before) / {SECONDS_PER_DAY} AS median_gap_days"),
            F.expr(f"max(released - before) / {SECONDS_PER_DAY} AS longest_gap_days"),
        )
    )


def requirement_changes(spark: SparkSession, data: Data) -> DataFrame:
    """Return the requirements that each release added, removed or changed since the previous one."""
    archive = Archive.open(spark, data)
    keys = ["release", "module", "phase"]
    declared = staging.clean_requires(
        archive["src_meta_dependency"].dropna(subset=keys)
    )
    requirements = materialize(
        declared.groupBy(keys).agg(F.expr("max(version) AS version"))
    )
    releases = archive.dated_uploads.join(
        requirements.select("release").distinct(), "release"
    )
    release_pairs = materialize(
        _with_release_window_columns(archive, releases, previous_release=lag("release"))
        .filter("previous_release IS NOT NULL")
        .select("release", "distribution", "previous_release")
    )
    new = release_pairs.join(requirements.toDF(*keys, "new_version"), "release")
    old = release_pairs.join(
        requirements.toDF("previous_release", *keys[1:], "old_version"),
        "previous_release",
    )
    change_expr = """CASE WHEN old_version IS NULL THEN 'added'
                     WHEN new_version IS NULL THEN 'removed' ELSE 'changed' END AS change"""
    join_keys = [*keys, "distribution", "previous_release"]
    return (
        new.join(old, join_keys, "full")
        .filter("NOT old_version <=> new_version")
        .selectExpr(*join_keys, change_expr, "old_version", "new_version")
    )


def well_tested_versions(archive: Archive) -> DataFrame:
    """Return (distribution, version, time, fail, reports) for dated versions with enough reports."""
    first_uploads = (
        archive["src_uploads"]
        .filter("released IS NOT NULL")
        .groupBy(F.expr("dist AS distribution"), "version")
        .agg(F.expr("min(released) AS time"))
    )
    return (
        staging.aggregate_test_results(archive["src_testers"])
        .join(first_uploads, ["distribution", "version"])
        .selectExpr("distribution", "version", "time", "fail", "pass + fail AS reports")
        .filter(f"reports >= {MIN_TEST_REPORTS}")
    )


def failure_rate_jumps(
    spark: SparkSession, data: Data, min_jump: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find test regressions: versions whose failure rate increased by at least ``min_jump``.

    Rates are compared by integer cross-multiplication, since 0.3 - 0.1 < 0.2 in floating point.
    """
    archive = Archive.open(spark, data)
    versions = with_window_columns(
        well_tested_versions(archive),
        ["distribution"],
        ["time", "version"],
        largest_group=archive.longest_history,
        before=lag("struct(version, fail, reports)"),
    )

    def multiply_as_decimal(left: str, right: str) -> str:
        return f"CAST({left} AS decimal(19)) * {right}"

    delta_numerator = f"{multiply_as_decimal('fail', 'before.reports')} - {multiply_as_decimal('before.fail', 'reports')}"
    delta_denominator = multiply_as_decimal("reports", "before.reports")
    is_regression = f"({delta_numerator}) * {min_jump.denominator} >= {delta_denominator} * {min_jump.numerator}"
    return versions.filter(is_regression).selectExpr(
        "distribution",
        "version",
        "before.version AS previous_version",
        "fail / reports AS fail_rate",
        "before.fail / before.reports AS previous_fail_rate",
    )


def ticket_release_match(spark: SparkSession, data: Data) -> DataFrame:
    """Match each ticket to the release of its distribution that was current when it was filed."""
    archive = Archive.open(spark, data)
    filed_at = text_to_epoch("created").alias("filed")
    tickets = archive["src_tickets"].select("id", "distribution", filed_at)
    releases = archive.dated_uploads.select("distribution", "released", "release")
    max_group_rows = archive.longest_history + max_group_size(tickets, "distribution")
    matched = as_of_join(
        tickets,
        releases,
        "distribution",
        "filed",
        "released",
        largest_group=max_group_rows,
    )
    return matched.selectExpr(
        "id", "distribution", "match.release", "filed - match.released AS seconds_after"
    )


def index_lag(spark: SparkSession, data: Data) -> DataFrame:
    """Return distributions that have uploads newer than their indexed release."""
    archive = Archive.open(spark, data)
    uploads = materialize(
        archive.dated_uploads.select("distribution", "release", "released")
    )
    indexed_releases = archive.indexed.join(
        uploads.drop("distribution"), "release"
    ).selectExpr(
        "id", "distribution", "release AS indexed_release", "released AS indexed_at"
    )
    return (
        uploads.join(indexed_releases, "distribution")
        .filter("released > indexed_at")
        .transform(splittable, "distribution")
        .groupBy("id", "distribution", "indexed_release")
        .agg(
            F.expr("count(*) AS newer_releases"),
            F.expr("max(struct(released, release)).release AS latest_release"),
            F.expr("max(released - indexed_at) AS lag_seconds"),
        )
        .drop("id")
    )


def upload_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Compute monthly archive growth. Each window partition has at most one row per month."""
    month = F.trunc(epoch_to_date("released"), "month").alias("month")
    unpivot_expr = F.expr(
        "stack(2, true, author, false, distribution) AS (is_author, name)"
    )
    return (
        Archive.open(spark, data)
        .dated_uploads.select(month, unpivot_expr)
        .filter("name IS NOT NULL")
        .groupBy("month", "is_author", "name")
        .count()
        .selectExpr(
            "*", "month = min(month) OVER (PARTITION BY is_author, name) AS is_new"
        )
        .groupBy("month")
        .agg(
            F.expr("sum(IF(is_author, count, 0)) AS releases"),
            F.expr("count_if(NOT is_author) AS distributions"),
            F.expr("count_if(is_author) AS authors"),
            F.expr("count_if(is_new AND NOT is_author) AS new_distributions"),
            F.expr("count_if(is_new AND is_author) AS new_authors"),
        )
        .selectExpr("*", "sum(releases) OVER (ORDER BY month) AS total_releases")
    )
