"""Data quality checks that catch problems in the raw sources before they fail a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.dates import text_to_epoch
from depotlens.operators import constraints
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.scratch import materialize, output_folder
from depotlens.sinks.snapshot import write_snapshot

# Source columns the warehouse requires to be non-null, and the date columns among them.
REQUIRED_COLUMNS = {
    "src_auths": ["fullname"],
    "src_tickets": ["distribution", "subject", "status", "created", "updated"],
    "src_meta_dependency": ["release", "module", "phase"],
    "src_meta_distribution": ["meta"],
    "src_ratings": ["review_count"],
}
DATE_COLUMNS = ("created", "updated")

# Merge key columns for each source.
MERGE_KEYS = {
    "src_uploads": ["author", "filename"],
    "src_testers": ["dist", "version"],
    "src_meta_dependency": ["release", "module", "phase"],
    "src_meta_distribution": ["release"],
    "src_ratings": ["distribution"],
}


def check_not_null(spark: SparkSession, data: Data) -> DataFrame:
    """Count nulls and unparsable dates in each required source column."""
    archive = Archive.open(spark, data)
    parsers = dict.fromkeys(DATE_COLUMNS, text_to_epoch)
    return constraints.union_reports(
        (name, constraints.check_not_null(archive[name], columns, parsers))
        for name, columns in REQUIRED_COLUMNS.items()
    )


def check_primary_key(spark: SparkSession, data: Data) -> DataFrame:
    """List duplicate merge keys. ``variants > 1`` means conflicting rows, not exact duplicates."""
    archive = Archive.open(spark, data)
    max_key_columns = max(map(len, MERGE_KEYS.values()))

    def find_duplicate_keys(name: str, keys: list[str]) -> DataFrame:
        source_df = archive[name].drop("seq").dropna(subset=keys)
        padded_keys = keys + ["string(NULL)"] * (max_key_columns - len(keys))
        key_exprs = (f"{key} AS key_{i}" for i, key in enumerate(padded_keys, start=1))
        return constraints.check_primary_key(source_df, keys).selectExpr(
            *key_exprs, "row_count", "variants"
        )

    return constraints.union_reports(
        (name, find_duplicate_keys(name, keys)) for name, keys in MERGE_KEYS.items()
    )


def quarantine_requirements(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Split all requirements into accepted and quarantine tables, and return the quarantine.

    The rejection reason is ``null_key``, ``conflict`` (differing rows share a key) or ``copy``
    (a redundant exact duplicate). Rows with duplicate keys get unique IDs instead of being
    grouped and exploded, so a key's duplicates never have to be shuffled to a single task.
    """
    source_df = Archive.open(spark, data)["src_meta_dependency"]
    keys = MERGE_KEYS["src_meta_dependency"]
    non_null_df = source_df.dropna(subset=keys)
    duplicate_keys = materialize(constraints.check_primary_key(non_null_df, keys))
    duplicates = materialize(
        non_null_df.join(duplicate_keys, keys).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    retained_ids = (
        duplicates.filter("variants = 1").groupBy(keys).agg(F.expr("min(row) AS row"))
    )

    accepted = non_null_df.join(duplicate_keys, keys, "left_anti").select(
        source_df.columns
    )
    accepted = accepted.union(
        duplicates.join(retained_ids, "row", "left_semi").select(source_df.columns)
    )
    null_key_df = source_df.filter(" OR ".join(f"{key} IS NULL" for key in keys))
    rejected = (
        duplicates.join(retained_ids, "row", "left_anti")
        .selectExpr(
            *source_df.columns, "IF(variants = 1, 'copy', 'conflict') AS reason"
        )
        .union(null_key_df.selectExpr("*", "'null_key'"))
    )
    path = f"{output_folder(spark, output, 'requirements')}/checked_requirements"
    return write_snapshot({"accepted": accepted, "quarantine": rejected}, path, {})[
        "quarantine"
    ]
