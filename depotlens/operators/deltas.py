"""Key-based diffs between two snapshots of a table. Comparisons are null-safe, including on keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.skew import splittable


def changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose rows or duplicate counts differ, with ``old_rows`` and ``new_rows``."""
    count_aggs = [F.sum(name).alias(name) for name in ("old_rows", "new_rows")]
    return (
        old.selectExpr("*", "1L AS old_rows", "0L AS new_rows")
        .unionByName(new.selectExpr("*", "0L AS old_rows", "1L AS new_rows"))
        .groupBy(old.columns)
        .agg(*count_aggs)
        .groupBy(*keys)
        .agg(F.expr("any(old_rows <> new_rows) AS differs"), *count_aggs)
        .filter("differs")
        .drop("differs")
    )


def _join_on_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to the distinct keys of ``keys_df``, using a struct to make the join null-safe."""
    distinct_keys = splittable(
        keys_df.select(F.struct(*keys).alias("_key")).distinct(), "_key"
    )
    return (
        df.withColumn("_key", F.struct(*keys))
        .join(distinct_keys, "_key", how)
        .drop("_key")
    )


def describe_changes(
    old: DataFrame, new: DataFrame, changed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``action`` and, for updates, sorted ``changed_columns`` to the ``changed_keys`` output.

    A column counts as changed if its set of distinct values for the key differs.
    """
    updated_keys = changed.filter("old_rows > 0 AND new_rows > 0")
    combined = old.selectExpr("*", "1 AS _side").unionByName(
        new.selectExpr("*", "2 AS _side")
    )
    map_args = ", ".join(
        f"'{name}', string(`{name}`)" for name in old.columns if name not in keys
    )
    unmatched_values = (
        _join_on_keys(combined, updated_keys, keys, "left_semi")
        .selectExpr(*keys, "_side", f"explode(map({map_args})) AS (_column, _value)")
        .groupBy(*keys, "_column", "_value")
        .agg(F.expr("bit_or(_side) AS _sides"))
        .filter("_sides <> 3")
    )
    action_sql = "CASE 0 WHEN old_rows THEN 'insert' WHEN new_rows THEN 'delete' ELSE 'update' END"
    return (
        changed.unionByName(unmatched_values, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("max(old_rows) AS old_rows"),
            F.expr("max(new_rows) AS new_rows"),
            F.expr("sort_array(collect_set(_column)) AS changed_columns"),
        )
        .withColumn("action", F.expr(action_sql))
    )


def make_delta(new: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the new rows for each changed key, or a ``deleted`` tombstone if it has none."""
    upserts = _join_on_keys(new, changed, keys, "left_semi").withColumn(
        "deleted", F.lit(False)
    )
    tombstones = changed.filter("new_rows = 0").select(
        *keys, F.lit(True).alias("deleted")
    )
    return upserts.unionByName(tombstones, allowMissingColumns=True)


def apply_delta(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace or delete all rows for the keys in the delta. This operation is idempotent."""
    unchanged = _join_on_keys(target, delta, keys, "left_anti")
    return unchanged.unionByName(delta.filter("NOT deleted").drop("deleted"))
