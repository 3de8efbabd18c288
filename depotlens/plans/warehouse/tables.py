"""Jobs that each build and write one warehouse table, sorted by key and without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators import tables
from depotlens.plans.archive import Archive, Data
from depotlens.plans.warehouse.assembly import (
    build_dependency_table,
    distribution_table,
)
from depotlens.runtime.scratch import scratch_scope
from depotlens.sinks.snapshot import write_table


def _stored(df: DataFrame, table_name: str, output: str | None) -> DataFrame:
    return write_table(df, table_name, output, tables.STORAGE_ORDER[table_name])


def build_author(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write all indexed authors, including those with no distributions."""
    return _stored(
        tables.build_author(Archive.open(spark, data)["src_auths"]), "author", output
    )


@scratch_scope()
def build_distribution(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write indexed distributions with upload date, tests, metadata, rating and graph metrics."""
    return _stored(
        distribution_table(Archive.open(spark, data)), "distribution", output
    )


def build_module(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write every module with the distribution that provides it."""
    return _stored(Archive.open(spark, data).modules, "module", output)


@scratch_scope()
def build_requires(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write each indexed release's required modules, resolved or not, with cleaned versions."""
    cleaned_df = Archive.open(spark, data).cleaned_requirements
    return _stored(tables.build_requires(cleaned_df), "requires", output)


@scratch_scope()
def build_dependency(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write dependencies between distributions per phase, resolved through module providers."""
    return _stored(
        build_dependency_table(Archive.open(spark, data)), "dependency", output
    )


def build_ticket(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write open tickets for indexed distributions, with a default severity and UTC dates."""
    return _stored(Archive.open(spark, data).tickets, "ticket", output)
