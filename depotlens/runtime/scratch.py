"""Intermediate tables in the cluster's shared folder.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. A materialized table
survives executor loss and gives the optimizer an actual size for choosing join strategies.
"""

from __future__ import annotations

import contextlib
import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotlens.runtime.files import Folder

# Disable dictionary encoding so that file size stays close to in-memory size, which is what
# the broadcast threshold is meant to limit.
WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="depotlens-"))
    return spark.sparkContext.getCheckpointDir()


class ScratchFolder(Folder):
    """A folder with a unique random name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


_run_folders: dict[str, ScratchFolder] = {}
_run_folders_lock = threading.Lock()


def scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a new scratch location in the shared folder, deleted when the application exits."""
    shared_path = shared_folder(spark)
    with _run_folders_lock:
        if shared_path not in _run_folders:
            _run_folders[shared_path] = ScratchFolder(spark, shared_path, "depotlens")
            _run_folders[shared_path].remove_at_exit()
        return ScratchFolder(spark, _run_folders[shared_path].path, label)


def find_scratch(spark: SparkSession, label: str) -> list[str]:
    """List the paths of scratch folders with the given label prefix, across all applications."""
    return Folder(spark, shared_folder(spark)).matching(f"depotlens-*/{label}-*")


def clear_scratch() -> None:
    """Delete this application's intermediate tables early, e.g. between jobs in a long session.

    DataFrames returned by earlier jobs become unreadable. Output folders are not affected.
    """
    with _run_folders_lock:
        while _run_folders:
            _run_folders.popitem()[1].remove()


def output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if given, otherwise a new path in the shared folder."""
    if output is not None:
        return str(output)
    return f"{shared_folder(spark)}/depotlens-output/{label}-{uuid.uuid4().hex}"


# Maps each DataFrame that directly scans one intermediate table to that table's folder.
_scan_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


@dataclass(frozen=True)
class Stored:
    """An intermediate table and the metrics observed while writing it."""

    spark: SparkSession
    schema: StructType
    folder: ScratchFolder
    figures: dict[str, Any]

    @functools.cached_property
    def rows(self) -> DataFrame:
        df = read_stored_tables([self])
        _scan_folders[df] = self.folder
        return df

    def __getitem__(self, name: str) -> Any:
        return self.figures[name]

    def discard(self) -> None:
        """Delete the table's files. ``rows`` must not be read afterwards."""
        self.folder.remove()


class ScratchScope:
    """Tracks the tables stored inside a ``scratch_scope`` block."""

    def __init__(self, outer: ScratchScope | None):
        self.outer = outer
        self.folders: list[ScratchFolder] = []

    def keep(self, table: Stored | DataFrame) -> DataFrame:
        """Exclude a stored table, or all tables a DataFrame reads, from this scope's cleanup."""
        df = table.rows if isinstance(table, Stored) else table
        input_dirs = {path.split("/")[-2] for path in df.inputFiles()}
        retained = [
            folder
            for folder in self.folders
            if folder.path.split("/")[-1] in input_dirs
        ]
        self.folders = [folder for folder in self.folders if folder not in retained]
        if self.outer:
            self.outer.folders += retained
        return df


current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextlib.contextmanager
def storing_in(scope: ScratchScope | None) -> Iterator[None]:
    """Assign tables stored inside the block to ``scope``, or to the application if it is None."""
    token = current_scope.set(scope)
    try:
        yield
    finally:
        current_scope.reset(token)


@contextlib.contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """On exit, delete all tables stored inside the block unless retained with ``keep``."""
    scope = ScratchScope(current_scope.get())
    try:
        with storing_in(scope):
            yield scope
    finally:
        for folder in scope.folders:
            folder.remove()


def table_folder(spark: SparkSession, label: str = "table") -> ScratchFolder:
    """Return a new location for an intermediate table, deleted when the current scope exits."""
    folder = scratch_folder(spark, label)
    if scope := current_scope.get():
        scope.folders.append(folder)
    return folder


def store(
    df: DataFrame, options: Mapping[str, str] | None = None, **metrics: str
) -> Stored:
    """Write ``df`` once and evaluate the named SQL aggregates in ``metrics`` in the same pass.

    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = table_folder(spark)
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(F.expr(f"{e} AS `{n}`") for n, e in metrics.items())
        )
    df.write.options(**{**WRITE_OPTIONS, **(options or {})}).parquet(folder.path)
    return Stored(spark, df.schema, folder, observation.get if metrics else {})


def store_if_needed(df: DataFrame) -> Stored:
    """Like ``store``, but skip the write if ``df`` is a direct scan of a stored table."""
    folder = _scan_folders.get(df)
    return Stored(df.sparkSession, df.schema, folder, {}) if folder else store(df)


def read_stored_tables(tables: Sequence[Stored]) -> DataFrame:
    """Read stored tables with the same schema in one scan, packing their files into few tasks."""
    first = tables[0]
    return first.spark.read.schema(first.schema).parquet(
        *(table.folder.path for table in tables)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage so downstream steps can reuse it without recomputation."""
    return store(df).rows
