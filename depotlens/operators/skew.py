"""Hot key detection and skew mitigation for joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.runtime.parallel import in_bounded_tasks, num_tasks_for_rows
from depotlens.runtime.scratch import store

# Target number of rows from each join side in one cell of a hot key's salt grid.
GRID_SIDE = 1000
CELLS_PER_TASK = 10


def splittable(rows: DataFrame, key: str) -> DataFrame:
    """Return the same rows with their partitioning on ``key`` hidden from the optimizer.

    Adaptive query execution (AQE) splits a join's skewed partitions only if both sides come
    directly from a shuffle and no later step relies on the join's partitioning. An aggregation on
    the join key just before or after the join reuses its shuffle, pinning a hot key to one task.
    Apply this between the aggregation and the join. Broadcast joins are not affected.
    """
    return rows.withColumn(key, F.expr(f"greatest(`{key}`, `{key}`)"))


def max_group_size(rows: DataFrame, key: str) -> int:
    """Return the exact row count of the most frequent key, treating null as a key."""
    return rows.groupBy(key).count().selectExpr("coalesce(max(count), 0)").first()[0]


def approx_max_group_size_sql(key: str) -> str:
    """Return SQL estimating the largest group's size, reliable from about 0.2% of all rows."""
    return f"coalesce(get(approx_top_k({key}, 1, 1000), 0).count, 0)"


def join_size(left: DataFrame, right: DataFrame, key: str, *by: str) -> DataFrame:
    """Compute an inner join's size (``rows``) from key counts, per right-side ``by`` group."""
    left_counts = left.groupBy(key).agg(F.expr("double(count(*)) AS partners"))
    joined_counts = right.groupBy(key, *by).count().join(left_counts, key)
    return joined_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(partners * count), 0) AS rows")
    )


def grid_join(
    left: DataFrame, right: DataFrame, key: str, count: float = 0
) -> DataFrame:
    """Inner join on ``key``, salting keys that are hot on both sides to spread them across tasks.

    AQE detects skew by input bytes, so it misses keys with a few thousand rows per side that
    produce millions. Such keys are salted on a grid: each side is bucketed along one axis and
    replicated along the other. Both sides are read twice, so they should be materialized or cheap.

    ``count`` estimates the join's input and output rows. The number of tasks scales with it.
    """
    sides = {"_y": left, "_x": right}
    sizes = (
        side.groupBy(key).count().toDF(key, f"{axis}_rows")
        for axis, side in sides.items()
    )
    bucket_exprs = (
        f"int(ceil({axis}_rows / {GRID_SIDE})) AS {axis}_cuts" for axis in sides
    )
    hot_keys = DataFrame.join(*sizes, key).filter(
        f"double(_y_rows) * _x_rows > {GRID_SIDE**2}"
    )
    hot_keys = store(
        hot_keys.selectExpr(key, *bucket_exprs), cells="sum(bigint(_y_cuts) * _x_cuts)"
    )
    if not hot_keys["cells"]:
        if num_tasks_for_rows(count) > 1:
            left, right = (
                in_bounded_tasks(df, count, key).hint("merge") for df in (left, right)
            )
        return left.join(right, key)
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        shuffle_partitions,
        hot_keys["cells"] // CELLS_PER_TASK,
        num_tasks_for_rows(count),
    )

    def salt_side(salt_axis: str, replica_axis: str) -> DataFrame:
        rows = sides[salt_axis]
        salt = F.pmod(F.hash(*rows.columns), F.expr(f"nvl({salt_axis}_cuts, 1)")).alias(
            salt_axis
        )
        replicas = F.expr(
            f"explode(sequence(0, nvl({replica_axis}_cuts, 1) - 1))"
        ).alias(replica_axis)
        salted = rows.join(hot_keys.rows, key, "left").select(
            *rows.columns, salt, replicas
        )
        return salted.repartition(num_tasks, key, *sides).hint("merge")

    return salt_side("_y", "_x").join(salt_side("_x", "_y"), [key, *sides]).drop(*sides)
