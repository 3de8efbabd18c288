"""Key-based updates implemented as joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.runtime.parallel import in_bounded_tasks, num_tasks_for_rows


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest row per key by ``order``. Map-side aggregation keeps hot keys cheap."""
    values = F.struct(*(name for name in df.columns if name != key))
    latest = F.max_by(values, F.struct(*order)).alias("last")
    return df.dropna(subset=[key]).groupBy(key).agg(latest).select(key, "last.*")


def update_by_key(
    target: DataFrame, updates: DataFrame, key: str, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Overwrite the columns common to both inputs with the latest update for each key.

    The latest update is applied even where its values are null. Unmatched keys are never inserted.
    """
    update_cols = [
        name for name in updates.columns if name != key and name in target.columns
    ]
    latest_updates = latest_per_key(updates, key, order).select(
        key, F.struct(*update_cols).alias("_update")
    )
    update_template = "IF(_update IS NULL, `{0}`, _update.`{0}`) AS `{0}`"
    return target.join(latest_updates, key, "left").selectExpr(
        *(
            update_template.format(name) if name in update_cols else f"`{name}`"
            for name in target.columns
        )
    )


def left_join_by_key(
    df: DataFrame, key: str, num_lookup_rows: float, *lookups: DataFrame
) -> DataFrame:
    """Left-join ``lookups``, which have one row per key and about ``num_lookup_rows`` rows in total.

    Chained sort-merge joins hold a sorted copy of every input in one task. Large lookups therefore
    use shuffle hash joins: each task hashes a bounded partition of them and streams ``df``.
    """
    if num_tasks_for_rows(num_lookup_rows) > 1:
        df = in_bounded_tasks(df, num_lookup_rows, key)
        lookups = [
            in_bounded_tasks(lookup, num_lookup_rows, key).hint("shuffle_hash")
            for lookup in lookups
        ]
    for lookup in lookups:
        df = df.join(lookup, key, "left")
    return df
