"""Helpers for building small archives and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from depotlens.definitions import sql_definition
from depotlens.runtime import scratch
from depotlens.sources.schemas import SOURCE_COLUMNS

ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
}


def create_arrow_table(rows: Iterable[Sequence], columns: dict[str, str]) -> pa.Table:
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(
        create_arrow_table(rows, dict(map(str.split, schema.split(","))))
    )


def write_source(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SOURCE_COLUMNS[name]), path)


def write_archive(folder: Path, **sources: Iterable[Sequence]) -> Path:
    """Write every source table to ``folder``. Omitted sources are written as empty tables."""
    for name in SOURCE_COLUMNS:
        write_source(folder / f"{name}.parquet", name, sources.get(name, []))
    return folder


def read_archive(folder: Path) -> dict[str, list[tuple]]:
    return {
        name: [
            tuple(row.values())
            for row in pq.read_table(path, columns=list(columns)).to_pylist()
        ]
        for name, columns in SOURCE_COLUMNS.items()
        for path in [folder / f"{name}.parquet"]
    }


def run_sql(folder: Path, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on an archive and return its schema (with Spark type names) and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        dtypes = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def get_reference_rows(folder: Path, name: str) -> list[tuple]:
    return run_sql(folder, sql_definition(name))[1]


def rows_of(result: DataFrame) -> list[tuple]:
    return [tuple(row) for row in result.collect()]


def get_pre_aggregation_steps(result: DataFrame) -> str:
    """Return the optimized plan nodes between each file scan and the first aggregate above it."""

    def collect_nodes(node, ancestors: list[str]) -> list[str]:
        if node.nodeName() == "LogicalRelation":
            return ancestors
        ancestors = (
            []
            if node.nodeName() == "Aggregate"
            else [*ancestors, node.simpleString(100)]
        )
        children = node.children()
        return [
            text
            for n in range(children.size())
            for text in collect_nodes(children.apply(n), ancestors)
        ]

    return "\n".join(collect_nodes(result._jdf.queryExecution().optimizedPlan(), []))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with rel_tol=1e-9 for floats."""
    actual_rows = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql_definition(result: DataFrame, folder: Path, name: str) -> None:
    """Assert that a job's result matches the schema and rows of its SQL definition."""
    columns, rows = run_sql(folder, sql_definition(name))
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_rows_equal(result, rows)


class IntermediateRowCounter:
    """Records the row count of every intermediate table. Supports concurrent calls."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._rows, self._owners = {}, {}
        original_create = scratch.scratch_folder
        original_remove = scratch.ScratchFolder.remove

        def create_and_track_scope(*args):
            table = original_create(*args)
            scope = scratch.current_scope.get()
            while scope and scope.outer:
                scope = scope.outer
            self._owners[table.path] = scope
            return table

        def count_and_remove(table):
            row_count = sum(
                pq.read_metadata(file).num_rows
                for file in Path(table.path).glob("part-*")
            )
            self._rows.setdefault(table.path, row_count)
            original_remove(table)

        monkeypatch.setattr(scratch, "scratch_folder", create_and_track_scope)
        monkeypatch.setattr(scratch.ScratchFolder, "remove", count_and_remove)

    def during(self, func: Callable) -> tuple[object, list[int]]:
        """Call ``func`` and return its result and the row count of each table it materialized."""
        with scratch.scratch_scope() as scope:
            result = func()
        scope_by_path = self._owners.copy()
        return result, [
            self._rows[path] for path in scope_by_path if scope_by_path[path] is scope
        ]

    def largest_during(self, func: Callable) -> tuple[object, int]:
        result, row_counts = self.during(func)
        return result, max(row_counts)
