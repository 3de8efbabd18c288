"""Audits of the column transformations that the build applies to the sources.

Each job lists the distinct inputs of one function with their ``row_count`` and output, so an
unexpected key, date or version can be traced without rerunning a build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from depotlens.functions import dates, text, versions
from depotlens.plans.archive import Archive, Data


def _audit(df: DataFrame, **output_columns: Column) -> DataFrame:
    value_counts = (
        df.groupBy(df.columns).count().withColumnRenamed("count", "row_count")
    )
    return value_counts.withColumns(output_columns)


def tested_version_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Return the key for each tested version, or null if a component is missing."""
    tested_versions = Archive.open(spark, data)["src_testers"].select("dist", "version")
    return _audit(
        tested_versions, dist_version=text.dist_version_key("dist", "version")
    )


def upload_release_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Return the release key for each uploaded file, or null if a component is missing."""
    uploads = Archive.open(spark, data)["src_uploads"].select("author", "filename")
    return _audit(uploads, release=text.release_key("author", "filename"))


def upload_dates(spark: SparkSession, data: Data) -> DataFrame:
    """Return the UTC date for each upload timestamp."""
    timestamps = Archive.open(spark, data)["src_uploads"].select("released")
    return _audit(timestamps, uploaded=dates.epoch_to_date("released"))


def ticket_dates(spark: SparkSession, data: Data) -> DataFrame:
    """Return the UTC date for each ticket date string, or null if it cannot be parsed."""
    tickets = Archive.open(spark, data)["src_tickets"]
    date_strings = tickets.selectExpr("explode(array(created, updated)) AS text")
    return _audit(date_strings, day=dates.text_to_date("text"))


def ticket_severities(spark: SparkSession, data: Data) -> DataFrame:
    """Return the stored value for each raw ticket severity."""
    raw_severities = Archive.open(spark, data)["src_tickets"].select("severity")
    return _audit(raw_severities, stored_severity=text.default_severity("severity"))


def stripped_versions(spark: SparkSession, data: Data) -> DataFrame:
    """List declared versions across all releases, with operators and the 'v' prefix stripped."""
    raw_versions = Archive.open(spark, data)["src_meta_dependency"].select("version")
    return _audit(raw_versions, new_version=versions.clean_version("version"))


def null_version_defaults(spark: SparkSession, data: Data) -> DataFrame:
    """List declared versions across all releases, with nulls replaced by the default."""
    raw_versions = Archive.open(spark, data)["src_meta_dependency"].select("version")
    return _audit(raw_versions, new_version=versions.default_null_version("version"))


def empty_version_defaults(spark: SparkSession, data: Data) -> DataFrame:
    """List (version, core) pairs across all releases, with defaults applied for empty versions."""
    raw_versions = Archive.open(spark, data)["src_meta_dependency"].select(
        "version", "core"
    )
    version, core = versions.default_empty_version("version", "core")
    return _audit(raw_versions, new_version=version, new_core=core)
