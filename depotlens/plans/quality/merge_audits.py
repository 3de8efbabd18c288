"""Data quality audits for the source merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.text import release_key
from depotlens.functions.versions import decimal_order, dotted_order, is_dirty_version
from depotlens.operators import constraints, staging, tables
from depotlens.plans.archive import Archive, Data
from depotlens.plans.warehouse.assembly import assemble_tables, enrich_distributions


def coverage_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report upload date, parsable metadata and rating coverage for indexed distributions."""
    return tables.coverage_report(enrich_distributions(Archive.open(spark, data)))


def check_foreign_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Report foreign key violations in the warehouse. These do not fail a build."""
    archive = Archive.open(spark, data)
    warehouse = assemble_tables(archive, ["module", "requires", "dependency"]) | {
        "author": tables.build_author(archive["src_auths"]),
        # Only names and authors are checked, so graph metrics are not needed.
        "distribution": archive.vertices,
        "ticket": archive.tickets,
    }
    return constraints.check_foreign_keys(warehouse, tables.LAYOUTS)


def _count_merge_outcomes(
    source_df: DataFrame,
    reference_df: DataFrame,
    join_keys: list[str],
    one_per_key: bool = False,
) -> DataFrame:
    """Return (outcome, row_count) for a merge with ``reference_df``, aggregated before the join."""
    closed_expr = "count_if(closed)" if "closed" in source_df.columns else "0L"
    superseded_expr = "count(*) - 1" if one_per_key else "0L"
    keys_df = (
        reference_df.select(join_keys).distinct().withColumn("matched", F.lit(True))
    )
    outcomes_expr = """IF(matched,
        map('closed', closed, 'superseded', superseded, 'used', total - closed - superseded),
        map('unmatched', total))"""
    return (
        source_df.groupBy(join_keys)
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"{closed_expr} AS closed"),
            F.expr(f"{superseded_expr} AS superseded"),
        )
        .join(keys_df, join_keys, "left")
        .selectExpr(f"explode({outcomes_expr}) AS (outcome, row_count)")
    )


def merge_losses(spark: SparkSession, data: Data) -> DataFrame:
    """Count each source's rows by merge outcome: used, unmatched, closed or superseded."""
    archive = Archive.open(spark, data)
    indexed = archive.vertices
    uploads = archive["src_uploads"].select(
        release_key("author", "filename").alias("release")
    )
    testers = staging.stage_testers(archive["src_testers"])
    tickets = archive["src_tickets"].withColumn("closed", ~staging.is_open_ticket())
    metadata = archive["src_meta_distribution"]
    ratings = archive["src_ratings"]
    outcomes = {
        "src_auths": archive["src_auths"].selectExpr(
            "'used' AS outcome", "1L AS row_count"
        ),
        "src_dists": _count_merge_outcomes(
            archive["src_dists"], archive["src_auths"], ["auth_id"]
        ),
        "src_mods": _count_merge_outcomes(
            archive["src_mods"], archive["src_dists"], ["dist_id"]
        ),
        "src_uploads": _count_merge_outcomes(
            uploads, indexed, ["release"], one_per_key=True
        ),
        "src_testers": _count_merge_outcomes(
            testers, indexed, ["distribution", "version"]
        ),
        "src_tickets": _count_merge_outcomes(tickets, indexed, ["distribution"]),
        "src_meta_dependency": _count_merge_outcomes(
            archive["src_meta_dependency"], indexed, ["release"]
        ),
        "src_meta_distribution": _count_merge_outcomes(
            metadata, indexed, ["release"], one_per_key=True
        ),
        "src_ratings": _count_merge_outcomes(
            ratings, indexed, ["distribution"], one_per_key=True
        ),
    }
    return (
        constraints.union_reports(outcomes.items(), "source")
        .filter("row_count > 0")
        .groupBy("source", "outcome")
        .agg(F.expr("sum(row_count) AS row_count"))
    )


def dirty_versions(spark: SparkSession, data: Data) -> DataFrame:
    """List each declared version the build normalizes, with its cleaned value and frequency."""
    version = F.col("version")
    return (
        Archive.open(spark, data)
        .requirements.filter(
            version.isNull() | (version == "") | is_dirty_version(version)
        )
        .groupBy("version")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT id) AS distributions"),
        )
        .selectExpr("*", "version AS raw_version", "double(NULL) AS core")
        .transform(staging.clean_requires)
        .selectExpr(
            "raw_version",
            "version AS clean_version",
            "core IS NOT NULL AS resets_core",
            "row_count",
            "distributions",
        )
    )


def missing_modules(spark: SparkSession, data: Data) -> DataFrame:
    """List modules required by indexed releases that are neither indexed nor core modules."""
    return (
        Archive.open(spark, data)
        .unmet_requirements.groupBy("module", "id", "distribution", "author")
        .agg(F.expr("bool_or(phase <=> 'runtime') AS at_runtime"))
        .groupBy("module")
        .agg(
            F.expr("count(*) AS distributions"),
            F.expr("count_if(at_runtime) AS runtime_distributions"),
            F.expr("count(DISTINCT author) AS authors"),
            F.expr("min(distribution) AS example"),
        )
    )


def unsatisfied_requirements(spark: SparkSession, data: Data) -> DataFrame:
    """List requirements that need a newer module version than the index provides.

    Versions are compared exactly when both are decimal or both are dotted. Other pairs are skipped.
    """
    archive = Archive.open(spark, data)
    indexed_version = F.regexp_replace("offered", "^v", "")
    providers = archive.modules.toDF("module", "offered", "provider").withColumns(
        {
            "decimal_offer": decimal_order(indexed_version),
            "dotted_offer": dotted_order(indexed_version),
        }
    )
    requires_newer_version = F.coalesce(
        decimal_order("required") > F.col("decimal_offer"),
        dotted_order("required") > F.col("dotted_offer"),
    )
    return (
        tables.build_requires(archive.cleaned_requirements)
        .withColumnRenamed("version", "required")
        .filter("required <> '0'")
        .distinct()
        .join(providers, "module")
        .filter(requires_newer_version)
        .select("distribution", "module", "phase", "required", "offered", "provider")
    )
