"""Aggregation of points over intervals without a full range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.operators.sequences import with_window_columns, sum_before
from depotlens.operators.skew import splittable
from depotlens.runtime.scratch import store

# Keys with at most this many intervals, or at most this many points, use a plain range join.
SMALL_GROUP_ROWS = 32


def aggregate_intervals(
    intervals: DataFrame, points: DataFrame, key: str, aggregates: list[Column]
) -> DataFrame:
    """For each interval, aggregate the ``points`` with the same ``key`` and ``low <= at < high``.

    Rows of ``intervals`` that match on all other columns must be disjoint. They produce a single
    result row, or none if they contain no points. The aggregates must support re-aggregating their
    own output.

    A range join is linear for keys with few rows on either side. Hot keys are pre-aggregated in
    blocks, so the cost is O(n log n) even if one key has all the rows. Both inputs are read several
    times, so they should be materialized.
    """
    group_cols = [name for name in intervals.columns if name not in ("low", "high")]
    large_groups = (
        df.groupBy(key).count().filter(f"count > {SMALL_GROUP_ROWS}")
        for df in (intervals, points)
    )
    hot_keys = store(DataFrame.join(*large_groups, key).select(key), keys="count(*)")

    def aggregate_by_range_join(intervals_df: DataFrame) -> DataFrame:
        matched = intervals_df.join(points, key).filter("low <= at AND at < high")
        return splittable(matched, key).groupBy(group_cols).agg(*aggregates)

    if not hot_keys["keys"]:
        return aggregate_by_range_join(intervals)
    hot_key_inputs = (
        df.join(hot_keys.rows, key, "left_semi") for df in (intervals, points)
    )
    small_group_results = aggregate_by_range_join(
        intervals.join(hot_keys.rows, key, "left_anti")
    )
    return small_group_results.union(
        _aggregate_by_blocks(*hot_key_inputs, key, group_cols, aggregates)
    )


def _aggregate_by_blocks(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    group_cols: list[str],
    aggregates: list[Column],
) -> DataFrame:
    """Aggregate using a segment tree: each key's ranked points in blocks of 1, 2, 4 and so on.

    Each interval decomposes into at most two blocks of each size.
    """
    coordinates = (
        intervals.selectExpr(key, "explode(array(low, high)) AS at", "0L AS filled")
        .union(points.selectExpr(key, "at", "1L"))
        .groupBy(key, "at")
        .agg(F.max("filled").alias("filled"))
    )
    ranks = store(
        with_window_columns(coordinates, [key], ["at"], rank=sum_before("filled")),
        most="max(rank)",
    )
    level_expr = f"explode(sequence(0, {(ranks['most'] or 0).bit_length()})) AS level"
    block_aggregates = (
        points.join(ranks.rows, [key, "at"])
        .selectExpr("*", level_expr)
        .groupBy(key, "level", F.expr("shiftright(rank, level) AS block"))
        .agg(*aggregates)
    )
    for bound in ("low", "high"):
        bound_ranks = ranks.rows.selectExpr(
            key, f"at AS {bound}", f"rank AS {bound}_rank"
        )
        intervals = intervals.join(bound_ranks, [key, bound])
    return (
        intervals.selectExpr("*", level_expr)
        .withColumn("first", F.expr("-shiftright(-low_rank, level)"))
        .withColumn("beyond", F.expr("shiftright(high_rank, level)"))
        .filter("first < beyond")
        .selectExpr(
            *group_cols,
            "level",
            "stack(2, first, first, beyond, beyond - 1) AS (edge, block)",
        )
        .filter("edge % 2 = 1")
        .join(block_aggregates, [key, "level", "block"])
        .groupBy(group_cols)
        .agg(*aggregates)
    )
