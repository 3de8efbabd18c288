"""Jobs that load the sources or parse a mirror's raw downloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from depotlens.functions.text import release_key
from depotlens.operators.constraints import count_populated, union_reports
from depotlens.plans.archive import REPORT_DATE, Archive, Data
from depotlens.runtime.scratch import output_folder
from depotlens.sinks.snapshot import write_snapshot, write_table
from depotlens.sources import documents, freshness, listings
from depotlens.sources.catalog import SourceSpec
from depotlens.sources.ratings import parse_ratings
from depotlens.sources.schemas import WAREHOUSE_SOURCES


def attach_sources(
    spark: SparkSession, data: Data, **overrides: SourceSpec
) -> DataFrame:
    """Validate the nine sources, register each as a temp view by name, and profile its columns.

    Keyword arguments override a source's path or format, for example
    ``src_tickets=SourceSpec("/feeds/tickets", "json")``.
    """
    sources = Archive.open(spark, data).sources.replace(**overrides)
    tables = {name: sources[name] for name in WAREHOUSE_SOURCES}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return union_reports(
        (name, count_populated(df, df.columns)) for name, df in tables.items()
    )


def source_age(
    spark: SparkSession, data: Data, as_of: dt.date | dt.datetime = REPORT_DATE
) -> DataFrame:
    """Report the age of each fetched source and whether it needs to be refreshed."""
    return freshness.source_age(Archive.open(spark, data).sources, as_of)


def read_ratings(spark: SparkSession, data: Data, strict: bool = False) -> DataFrame:
    """Parse downloaded ratings into typed rows. Flag malformed lines, or fail if ``strict``."""
    return parse_ratings(Archive.open(spark, data)["download_lines"], strict)


def build_package_index(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the three index tables from a mirror's listings and return them joined per module."""
    index = listings.build_package_index(Archive.open(spark, data)["download_lines"])
    snapshot = write_snapshot(
        index.as_sources(), f"{output_folder(spark, output, 'index')}/index", {}
    )
    return (
        snapshot["src_mods"]
        .join(
            index.dists.withColumn("release", release_key("handle", "dist_file")),
            "dist_id",
        )
        .join(snapshot["src_auths"].drop("handle"), "auth_id", "left")
        .selectExpr(
            "mod_name AS module",
            "mod_vers AS module_version",
            "dist_name AS distribution",
            "dist_vers AS version",
            "release",
            "handle AS author",
            "fullname AS author_name",
        )
    )


def extract_meta_distribution(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write each release's metadata parse status and declared licence."""
    parsed_docs = documents.scan_documents(Archive.open(spark, data)["meta_documents"])
    metadata = documents.extract_meta_distribution(parsed_docs)
    return write_table(metadata, "meta_distribution", output).drop("seq")


def extract_meta_dependency(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write every requirement declared in the metadata documents, flagging core modules."""
    archive = Archive.open(spark, data)
    parsed_docs = documents.scan_documents(archive["meta_documents"])
    requirements = documents.extract_meta_dependency(
        parsed_docs, archive["core_modules"]
    )
    return write_table(requirements, "meta_dependency", output)
