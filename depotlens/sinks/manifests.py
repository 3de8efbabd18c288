"""File manifests shipped with each published copy so that consumers can verify its integrity."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from depotlens.runtime.files import Folder

MANIFEST = "_MANIFEST.json"


class CopyInspection(NamedTuple):
    """The result of validating a copy: its codec, file paths per table, and validation errors."""

    codec: str | None
    files: dict[str, list[str]]
    faults: list[str]


def read_data_files(
    spark: SparkSession, folders: str | list[str], strict: bool = True
) -> DataFrame:
    """Load data files recursively as (path, length, content). Only selected columns are read.

    Unless ``strict`` is set, files that the file system reports as corrupt are skipped.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "part-*"}
    return spark.read.load(
        folders, "binaryFile", ignoreCorruptFiles=not strict, **options
    )


def count_rows_per_file(scan_df: DataFrame) -> DataFrame:
    """Return (file, count) for a plain file scan, so paths can be parsed per file, not per row."""
    return scan_df.selectExpr("_metadata.file_path AS file").groupBy("file").count()


def _compute_file_checksums(
    spark: SparkSession, folder: str, strict: bool
) -> dict[str, dict]:
    """Compute each data file's size and SHA-256 on the executors, keyed by relative path."""
    files_df = read_data_files(spark, folder, strict)
    rows = files_df.selectExpr("path", "length", "sha2(content, 256)").collect()
    prefix = f"{Folder(spark, folder).full_path}/"
    return {
        path.removeprefix(prefix): {"bytes": size, "sha256": digest}
        for path, size, digest in rows
    }


def write_manifests(
    spark: SparkSession, folder: str, codecs: Sequence[str], table_names: Sequence[str]
) -> None:
    """Write one manifest per codec, listing the files in each ``<folder>/<codec>/<table>``."""
    tables_by_codec = {codec: {name: {} for name in table_names} for codec in codecs}
    for path, fingerprint in _compute_file_checksums(
        spark, folder, strict=True
    ).items():
        codec, name, file = path.split("/")
        tables_by_codec[codec][name][file] = fingerprint
    for codec, tables in tables_by_codec.items():
        manifest = json.dumps(
            {"codec": codec, "tables": tables}, indent=1, sort_keys=True
        )
        Folder(spark, f"{folder}/{codec}").write(MANIFEST, manifest.encode())


def inspect_copy(
    spark: SparkSession, folder: str, table_names: Sequence[str]
) -> CopyInspection:
    """Validate the given tables of a copy against its manifest, ignoring unlisted files."""
    try:
        manifest = json.loads(Folder(spark, folder).read(MANIFEST))
        codec = manifest["codec"]
        tables = {name: dict(manifest["tables"][name]) for name in table_names}
    except (ValueError, TypeError, KeyError, Py4JJavaError):
        return CopyInspection(
            None, {}, [f"{MANIFEST} is missing, damaged or lacks a table"]
        )
    checksums = _compute_file_checksums(spark, folder, strict=False)
    errors = []
    for name, files in tables.items():
        for file, expected in files.items():
            if (actual := checksums.get(f"{name}/{file}")) != expected:
                reason = (
                    "differs from the published file"
                    if actual
                    else "is missing or unreadable"
                )
                errors.append(f"{name}/{file} {reason}")
    paths = {
        name: [f"{folder}/{name}/{file}" for file in files]
        for name, files in tables.items()
    }
    return CopyInspection(codec, paths, errors)
