"""Integrity checks. Parquet does not enforce constraints, so each check queries for violations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.operators.skew import splittable
from depotlens.runtime.scratch import materialize


@dataclass(frozen=True)
class TableSchema:
    """A table's columns and constraints. ``foreign_keys`` maps a column to its parent table."""

    columns: Mapping[str, str]
    primary_key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def incomplete(self) -> str:
        """SQL predicate that is true if any required column is null."""
        return " OR ".join(f"`{name}` IS NULL" for name in self.required)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def union_reports(
    reports: Iterable[tuple[str, DataFrame]], label_column: str = "table_name"
) -> DataFrame:
    """Union reports that share a schema, adding each report's name as the first column."""
    labelled = (
        report.select(F.lit(name).alias(label_column), "*") for name, report in reports
    )
    return reduce(DataFrame.unionByName, labelled)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, row_count) for each table."""
    return union_reports(
        (n, t.selectExpr("count(*) AS row_count")) for n, t in tables.items()
    )


def count_populated(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, data_type, row_count, filled_count) per column in a single scan."""
    data_types = dict(table.dtypes)
    count_exprs = ", ".join(
        f"named_struct('column_name', '{name}', 'data_type', '{data_types[name]}',"
        f" 'row_count', count(*), 'filled_count', count(`{name}`))"
        for name in columns
    )
    return table.selectExpr(f"array({count_exprs}) AS counts").selectExpr(
        "inline(counts)"
    )


def check_not_null(
    table: DataFrame,
    columns: Sequence[str],
    parsers: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Return (column_name, null_count, unreadable_count, passed) per column in a single scan.

    A non-null value is unreadable if its column's function in ``parsers`` returns null for it.
    """
    parsers = parsers or {}
    count_exprs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count_if(`{name}` IS NULL) AS null_count"),
            (F.count(name) - F.count(parsers.get(name, F.col)(name))).alias(
                "unreadable_count"
            ),
        )
        for name in columns
    )
    return (
        table.agg(F.array(*count_exprs).alias("counts"))
        .selectExpr("inline(counts)")
        .selectExpr("*", "null_count + unreadable_count = 0 AS passed")
    )


def check_primary_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct rows (``variants``).

    Duplicates are rare, so key hashes are counted first and only candidate rows are compared.
    """
    hashed = table.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    return (
        hashed.join(splittable(duplicate_hashes, "_hash"), "_hash", "left_semi")
        .groupBy(*table.columns)
        .agg(F.expr("count(*) AS _copies"))
        .groupBy(*keys)
        .agg(F.expr("sum(_copies) AS row_count"), F.expr("count(*) AS variants"))
        .filter("row_count > 1")
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame], schemas: Mapping[str, TableSchema]
) -> DataFrame:
    """Return foreign key values missing from their parent table, with their ``row_count``."""

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        (parent_key,) = schemas[parent].primary_key
        parent_values = tables[parent].selectExpr(f"`{parent_key}` AS missing_value")
        return (
            tables[child]
            .selectExpr(f"`{column}` AS missing_value")
            .dropna()
            .groupBy("missing_value")
            .count()
            .join(parent_values, "missing_value", "left_anti")
            .selectExpr(
                f"'{column}' AS child_column", "missing_value", "count AS row_count"
            )
        )

    reports = (
        (child, find_orphans(child, column, parent))
        for child, schema in schemas.items()
        for column, parent in schema.foreign_keys.items()
    )
    return union_reports(reports, "child_table")


def validate(
    tables: Mapping[str, DataFrame], schemas: Mapping[str, TableSchema]
) -> DataFrame:
    """Return ``row_count``, ``null_rows`` and ``repeated_keys`` for each table.

    Duplicates are rare, so key hashes are counted first and only candidate keys are compared.
    """
    hashed = {
        name: table.withColumn(
            "_hash", F.xxhash64(F.lit(name), *schemas[name].primary_key)
        )
        for name, table in tables.items()
    }
    hashes = reduce(
        DataFrame.union, (table.select("_hash") for table in hashed.values())
    )
    duplicate_hashes = materialize(
        hashes.groupBy("_hash").count().filter("count > 1").select("_hash")
    )

    def build_report(table: DataFrame, schema: TableSchema) -> DataFrame:
        row_flags = table.selectExpr(
            f"{schema.incomplete} AS incomplete", "false AS repeated"
        )
        key_flags = (
            table.join(duplicate_hashes, "_hash", "left_semi")
            .groupBy(*schema.primary_key)
            .agg(F.expr("count(*) > 1 AS _repeated"))
        )
        return row_flags.union(key_flags.selectExpr("NULL", "_repeated")).selectExpr(
            "count(incomplete) AS row_count",
            "count_if(incomplete) AS null_rows",
            "count_if(repeated) AS repeated_keys",
        )

    return union_reports(
        (name, build_report(table, schemas[name])) for name, table in hashed.items()
    )
