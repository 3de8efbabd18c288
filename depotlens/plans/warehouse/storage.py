"""Audit the storage used by rebuilds, regardless of which process ran them.

The library only deletes data written by the running application, so each command-line rebuild
leaves the previous snapshot and copies behind. An audit only reads storage, leaves existing
builds unchanged, and writes a list of files that a site's own cleanup job can delete.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.plans.warehouse.build import list_publications, snapshot_path
from depotlens.runtime.files import Folder
from depotlens.runtime.scratch import materialize
from depotlens.sinks.manifests import read_data_files, count_rows_per_file
from depotlens.sinks.publish import BUILD_MARKER, CODEC_FORMATS
from depotlens.sinks.snapshot import write_table
from depotlens.sinks.versions import VERSION_NAME, VersionFolder, VersionLog

SNAPSHOT = "snapshot"
_COPY_SCHEMA = pa.schema(
    {
        "build": "int64",
        "copy": "string",
        "status": "string",
        "folder": "string",
        "freeable": "bool",
    }
)


class StorageAudit(NamedTuple):
    """One ``report`` row per build and copy, and one ``freeable`` row per deletable file."""

    report: DataFrame
    freeable: DataFrame


class _Copy(NamedTuple):
    build: str
    copy: str
    found: VersionFolder

    @property
    def path(self) -> str:
        return (
            self.found.path
            if self.copy == SNAPSHOT
            else f"{self.found.path}/{self.copy}"
        )


def _find_copies(spark: SparkSession, output: str, keep: int) -> list[_Copy]:
    """List all snapshots and compressed copies, oldest build first.

    A build is identified by its snapshot version name, which its publication records in a marker
    file. An aborted run shares its version number with the next run, so it is sorted before it.
    """
    snapshots = VersionLog(spark, snapshot_path(output)).inventory(keep)
    copies = [_Copy(entry.version, SNAPSHOT, entry) for entry in snapshots]
    for entry in (
        entry
        for log in list_publications(spark, output)
        for entry in log.inventory(keep)
    ):
        folder = Folder(spark, entry.path)
        match = VERSION_NAME.fullmatch(
            (folder.read(BUILD_MARKER) or b"").decode(errors="replace")
        )
        build = match[0] if match else entry.version
        copies += [
            _Copy(build, codec, entry)
            for codec in CODEC_FORMATS
            if folder.contains(codec)
        ]
    committed = {copy.build for copy in copies if copy.found.status != "unfinished"}

    def sort_key(copy: _Copy) -> tuple:
        return (
            VERSION_NAME.fullmatch(copy.build)["number"],
            copy.build in committed,
            copy.build,
        )

    return sorted(copies, key=sort_key)


def _with_copy_columns(files_df: DataFrame) -> DataFrame:
    """Add the version ``folder`` name and ``copy`` columns, parsed from the ``file`` path."""
    pattern = f".*/([^/]*v[0-9]+-full-[^/]*)/(?:({'|'.join(CODEC_FORMATS)})/)?"
    folder, codec = (F.regexp_extract("file", pattern, group) for group in (1, 2))
    copy = F.when(codec == "", SNAPSHOT).otherwise(codec)
    return files_df.withColumns({"folder": folder, "copy": copy})


def _row_counts(spark: SparkSession, copies: list[_Copy]) -> DataFrame:
    """Return row counts as (folder, copy, count), using one scan per file format."""
    formats = {SNAPSHOT: "parquet"} | CODEC_FORMATS

    def scan(file_format: str) -> DataFrame:
        paths = [copy.path for copy in copies if formats[copy.copy] == file_format]
        options = {"recursiveFileLookup": True, "pathGlobFilter": "part-*"}
        return count_rows_per_file(
            spark.read.load(paths, file_format, "unread int", **options)
        )

    files_df = _with_copy_columns(
        reduce(DataFrame.union, map(scan, sorted(set(formats.values()))))
    )
    return files_df.groupBy("folder", "copy").agg(F.sum("count").alias("count"))


def audit_storage(spark: SparkSession, output: str, keep: int = 1) -> StorageAudit:
    """Report storage use per build in ``output`` and list deletable files in ``<output>/freeable``.

    The report has one row per ``build`` (numbered from 1, oldest first) and ``copy`` (``snapshot``
    or a codec). ``status`` is ``current`` for the build visible to readers, ``kept`` for the other
    builds among the last ``keep``, ``obsolete`` for older ones and ``unfinished`` for uncommitted
    ones in ``output`` or the shared folder. ``row_count`` is the total read back across all tables,
    or null for unfinished builds. ``files`` and ``bytes`` cover data files only.

    The list has the ``path`` and ``bytes`` of each obsolete or unfinished data file. An in-progress
    rebuild also counts as unfinished, so only delete these files when no rebuild is running.
    """
    copies = _find_copies(spark, str(output), keep)
    ordinals = {
        build: n
        for n, build in enumerate(dict.fromkeys(c.build for c in copies), start=1)
    }
    rows = [
        (
            ordinals[build],
            copy,
            entry.status,
            entry.path.rpartition("/")[2],
            entry.freeable,
        )
        for build, copy, entry in copies
    ]
    inventory = [dict(zip(_COPY_SCHEMA.names, row)) for row in rows]
    inventory = spark.createDataFrame(pa.Table.from_pylist(inventory, _COPY_SCHEMA))

    files_df = read_data_files(spark, [copy.path for copy in copies])
    files_df = _with_copy_columns(
        files_df.withColumn("file", F.col("_metadata.file_path"))
    )
    files_df = materialize(
        files_df.selectExpr("folder", "copy", "path", "length AS bytes")
    )
    sizes_df = files_df.groupBy("folder", "copy").agg(
        F.count("*").alias("files"), F.sum("bytes")
    )
    counts_df = _row_counts(
        spark, [copy for copy in copies if copy.found.status != "unfinished"]
    )
    report_df = (
        inventory.join(counts_df, ["folder", "copy"], "left")
        .join(sizes_df, ["folder", "copy"], "left")
        .selectExpr(
            "build",
            "copy",
            "status",
            "IF(status = 'unfinished', NULL, nvl(count, 0)) AS row_count",
            "nvl(files, 0) AS files",
            "nvl(`sum(bytes)`, 0) AS bytes",
        )
    )
    freeable_df = files_df.join(inventory.filter("freeable"), ["folder", "copy"])
    freeable_df = freeable_df.select("build", "copy", "status", "path", "bytes")
    return StorageAudit(
        materialize(report_df), write_table(freeable_df, "freeable", output, ["path"])
    )
