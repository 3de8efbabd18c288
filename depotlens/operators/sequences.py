"""Ordered window functions for groups too large for one task.

A plain window sends each group to a single task. Here the rows are range-partitioned by
(keys, order), so a skewed group spans many ranges. The window runs within each range, and a second
window over one summary row per group and range carries values across range boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.runtime.scratch import store

# Groups up to this size are small enough for a single task.
SMALL_GROUP_ROWS = 5000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class WindowFunction(NamedTuple):
    """A window function over the SQL expression ``value``, defined by three SQL templates.

    ``window`` is the function itself, ``summary`` aggregates a range into one input value for it,
    and ``combine`` merges the result within the range (near) with that from other ranges (far).
    """

    value: str
    window: str
    summary: str
    combine: str

    def over(self, value: str, window_spec: str) -> str:
        return self.window.format(value=value, window=window_spec)


def lag(value: str) -> WindowFunction:
    """Return ``value`` from the previous row in the group, or null for the first row."""
    return WindowFunction(
        f"named_struct('value', {value})",
        "lag({value}) OVER ({window})",
        "max_by({value}, {order})",
        "coalesce({near}, {far}).value",
    )


def lead(value: str) -> WindowFunction:
    """Return ``value`` from the next row in the group, or null for the last row."""
    return lag(value)._replace(
        window="lead({value}) OVER ({window})", summary="min_by({value}, {order})"
    )


def sum_before(value: str) -> WindowFunction:
    """Return the sum of ``value`` over the preceding rows in the group, or 0 for the first row."""
    return WindowFunction(
        value,
        f"sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        "sum({value})",
        "coalesce({near}, 0) + coalesce({far}, 0)",
    )


def max_before(value: str) -> WindowFunction:
    """Return the maximum non-null ``value`` over the preceding rows in the group."""
    window_template = f"max({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})"
    return WindowFunction(
        value, window_template, "max({value})", "greatest({near}, {far})"
    )


def ordinal() -> WindowFunction:
    """Return the 1-based row number within the group."""
    preceding_count = sum_before("1L")
    return preceding_count._replace(combine=f"{preceding_count.combine} + 1")


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    largest_group: float = math.inf,
    ranges: int | None = None,
    **columns: WindowFunction,
) -> DataFrame:
    """Add window ``columns``, partitioned by ``keys`` and sorted ascending by ``order``.

    Keys must not be null. ``largest_group`` is an upper bound on group size; if it is small, a
    plain window is used. ``ranges`` sets the number of range partitions, which otherwise depends
    on the data size.
    """
    input_cols = [f"`{name}`" for name in df.columns]
    partition_cols, has_multiple_ranges = list(keys), False
    if largest_group > SMALL_GROUP_ROWS:
        partitioned = df.repartitionByRange(
            *([ranges] if ranges else []), *keys, *order
        )
        stored = store(
            partitioned.withColumn("_range", F.spark_partition_id()), last="max(_range)"
        )
        df, partition_cols, has_multiple_ranges = (
            stored.rows,
            [*keys, "_range"],
            bool(stored["last"]),
        )

    order_sql = ", ".join(order)
    window_spec = f"{_partition_by_clause(partition_cols)} ORDER BY {order_sql}"
    local_exprs = (
        f"{func.over(func.value, window_spec)} AS _near_{name}"
        for name, func in columns.items()
    )
    windowed = df.selectExpr("*", *local_exprs)
    if has_multiple_ranges:
        # Only a range's first and last groups can span ranges, so this is at most two rows per range.
        carryover = F.broadcast(_compute_range_carryover(df, keys, order_sql, columns))
        windowed = windowed.join(carryover, partition_cols, "left")

    def build_output_expr(name: str, func: WindowFunction) -> str:
        carryover_expr = f"_far_{name}" if has_multiple_ranges else "NULL"
        return (
            f"{func.combine.format(near=f'_near_{name}', far=carryover_expr)} AS {name}"
        )

    return windowed.selectExpr(
        *input_cols, *(build_output_expr(name, func) for name, func in columns.items())
    )


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _compute_range_carryover(
    df: DataFrame,
    keys: Sequence[str],
    order_sql: str,
    columns: dict[str, WindowFunction],
) -> DataFrame:
    partition_clause = _partition_by_clause(keys)
    summary_exprs, carryover_exprs = [], []
    for name, func in columns.items():
        summary = func.summary.format(value=func.value, order=f"struct({order_sql})")
        summary_exprs.append(F.expr(f"{summary} AS _all_{name}"))
        carryover_exprs.append(
            f"{func.over(f'_all_{name}', f'{partition_clause} ORDER BY _range')} AS _far_{name}"
        )
    return (
        df.groupBy(*keys, "_range")
        .agg(*summary_exprs)
        .selectExpr(
            *keys,
            "_range",
            *carryover_exprs,
            f"count(*) OVER ({partition_clause}) AS _spanned",
        )
        .filter("_spanned > 1")
        .drop("_spanned")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_on: str,
    right_on: str,
    **window_options: int,
) -> DataFrame:
    """Match each left row to the latest right row with the same key and ``right_on <= left_on``.

    The right row is returned as the struct ``match``, or null if there is none. Ties are broken by
    the greatest values in the other right columns. Both sides are unioned into one sequence, so the
    cost is linear even for a key that is hot on both. ``window_options`` is forwarded to
    ``with_window_columns``.
    """
    value_cols = [name for name in right.columns if name not in (key, right_on)]
    events = right.dropna(subset=[key, right_on]).select(
        key,
        F.col(right_on).alias("_time"),
        F.struct(right_on, *value_cols).alias("_right"),
    )
    # Right rows have a null `_probe` and sort first; the hash lets tied left rows span partitions.
    probes = left.withColumns(
        {"_time": F.col(left_on), "_probe": F.xxhash64(*left.columns)}
    )
    timeline = probes.unionByName(events, allowMissingColumns=True)
    order = ["_time", "_probe"]
    matched = with_window_columns(
        timeline, [key], order, match=max_before("_right"), **window_options
    )
    return matched.filter("_probe IS NOT NULL").select(*left.columns, "match")
