"""Upsert a streaming aggregate into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from depotlens.sinks.incremental import KeyedTable
from depotlens.streaming.feeds import StreamingJob


def upsert_changes(
    changes: DataFrame,
    keys: Sequence[str],
    output: str,
    initial: DataFrame | None = None,
) -> StreamingJob:
    """Upsert each micro-batch's changed rows into ``<output>/table`` by key.

    Aggregation happens in Spark's state store, so a batch's cost scales with the rows it changes
    and it never reads the target table.
    """
    table = KeyedTable(changes.sparkSession, f"{output}/table", changes.schema, keys)
    if initial is not None:
        table.initialize(initial)
    return StreamingJob.of(
        changes,
        lambda batch_df, batch_id: table.merge(batch_df, batch=batch_id),
        table.read,
        output,
    )
