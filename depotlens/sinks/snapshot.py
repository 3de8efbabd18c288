"""Snapshots: sets of Parquet tables that are sorted by key and replaced atomically."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.runtime.files import Folder
from depotlens.runtime.parallel import run_concurrently
from depotlens.runtime.scratch import output_folder, scratch_scope, store_if_needed
from depotlens.sinks.versions import COMMIT_MARKER, Draft, VersionLog

Tables = Mapping[str, DataFrame]
SortKeys = Mapping[str, Sequence[str]]

# Tables up to this size on disk are sorted in a single partition, which avoids a shuffle.
SINGLE_RANGE_BYTES = 4 << 20


def get_spark_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def sort_table(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort a table so that key lookups skip most files and row groups.

    Spark re-executes the plan to sample range boundaries, so the table is materialized first.
    A heavily skewed key is split across several partitions.
    """
    if not keys:
        return table
    materialized = store_if_needed(table)
    if materialized.folder.size_in_bytes() <= SINGLE_RANGE_BYTES:
        return materialized.rows.coalesce(1).sortWithinPartitions(*keys)
    indexed_df = materialized.rows.withColumn("_row", F.col("_metadata.row_index"))
    return (
        indexed_df.repartitionByRange(*keys, "_row")
        .drop("_row")
        .sortWithinPartitions(*keys)
    )


def _read_back_tables(path: str, tables: Tables) -> dict[str, DataFrame]:
    return {
        name: table.sparkSession.read.schema(table.schema).parquet(f"{path}/{name}")
        for name, table in tables.items()
    }


@scratch_scope()
def write_tables(draft: Draft, tables: Tables, order: SortKeys) -> dict[str, DataFrame]:
    """Write tables to a draft concurrently and return DataFrames that are valid until the commit.

    Tables without sort keys are written as is.
    """

    def write(name: str) -> None:
        sort_table(tables[name], order.get(name, ())).write.parquet(
            f"{draft.path}/{name}"
        )

    run_concurrently(
        get_spark_session(tables), {name: partial(write, name) for name in tables}
    )
    return _read_back_tables(draft.path, tables)


def commit_tables(draft: Draft, tables: Tables) -> dict[str, DataFrame]:
    """Commit a draft of ``tables`` as the current snapshot and return the committed tables."""
    draft.commit()
    return _read_back_tables(draft.target.path, tables)


def write_snapshot(tables: Tables, path: str, order: SortKeys) -> dict[str, DataFrame]:
    """Replace the snapshot at ``path`` with ``tables`` and return the committed tables."""
    draft = VersionLog(get_spark_session(tables), path).begin()
    write_tables(draft, tables, order)
    return commit_tables(draft, tables)


def read_snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the current snapshot's tables. They stay readable while that version is retained."""
    current_path = VersionLog(spark, path).current().path
    names = sorted(set(Folder(spark, current_path).entries()) - {COMMIT_MARKER})
    return {name: spark.read.parquet(f"{current_path}/{name}") for name in names}


def write_table(
    table: DataFrame, name: str, output: str | None, order: Sequence[str] = ()
) -> DataFrame:
    """Replace the single-table snapshot ``<output>/<name>`` and return the committed table."""
    path = f"{output_folder(table.sparkSession, output, name)}/{name}"
    committed_df = write_snapshot({name: table}, path, {name: order})[name]
    VersionLog(table.sparkSession, path).expire()
    return committed_df
