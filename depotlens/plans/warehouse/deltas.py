"""Publish the delta between two snapshots so consumers can update incrementally."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators import deltas
from depotlens.operators.constraints import union_reports
from depotlens.operators.tables import STORAGE_ORDER
from depotlens.plans.archive import Archive, Data
from depotlens.plans.warehouse.assembly import assemble_tables, with_mirror_sources
from depotlens.plans.warehouse.build import release, snapshot_path
from depotlens.runtime.parallel import run_concurrently, run_concurrently_ordered
from depotlens.runtime.scratch import materialize, output_folder, scratch_scope
from depotlens.sinks.publish import PublishError
from depotlens.sinks.snapshot import (
    Tables,
    read_snapshot,
    get_spark_session,
    write_snapshot,
)

# Primary key columns for each table, in the order used by the change report.
KEYS = STORAGE_ORDER | {"requires": ("distribution", "module", "phase")}
KEY_PARTS = max(map(len, KEYS.values()))


def write_delta(old: Tables, new: Tables, path: str) -> DataFrame:
    """Write each table's changed keys with their new rows, and return a change report."""

    def find_changed_keys(name: str) -> DataFrame:
        return materialize(deltas.changed_keys(old[name], new[name], KEYS[name]))

    def build_change_report(name: str) -> DataFrame:
        key_columns = [*map(F.col, KEYS[name]), *[F.lit(None)] * KEY_PARTS][:KEY_PARTS]
        return deltas.describe_changes(
            old[name], new[name], changed_keys[name], KEYS[name]
        ).select(
            *(
                col.cast("string").alias(f"key_{i}")
                for i, col in enumerate(key_columns, start=1)
            ),
            *("action", "old_rows", "new_rows", "changed_columns"),
        )

    changed_keys = run_concurrently(
        get_spark_session(new),
        {name: partial(find_changed_keys, name) for name in KEYS},
    )
    table_deltas = {
        name: deltas.make_delta(new[name], changed_keys[name], KEYS[name])
        for name in KEYS
    }
    write_snapshot(table_deltas, path, {})
    return union_reports((name, build_change_report(name)) for name in KEYS)


def catch_up(spark: SparkSession, output: str, delta_path: str) -> dict[str, DataFrame]:
    """Apply a published delta to the warehouse in ``output`` and return the committed tables."""
    current = read_snapshot(spark, snapshot_path(output))
    delta = read_snapshot(spark, delta_path)
    return release(
        {n: deltas.apply_delta(current[n], delta[n], KEYS[n]) for n in KEYS}, output
    )


def publish_warehouse_delta(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Publish and report the delta from the prebuilt-source warehouse to the mirror warehouse.

    The warehouses are written to ``<output>/old`` and ``<output>/new`` even if invalid, and the
    delta to ``<output>/delta``. The delta is verified by applying it to a copy of the old
    warehouse in ``<output>/replica``. Raises ``PublishError`` if the result differs from the new
    warehouse.
    """
    output = output_folder(spark, output, "delta")
    with scratch_scope() as scope:
        archive = Archive.open(spark, data)

        def build_from_mirror() -> dict[str, DataFrame]:
            mirror = with_mirror_sources(archive, own_index=True, own_metadata=True)
            return release(assemble_tables(mirror, ratings=False), f"{output}/new")

        old, new = run_concurrently_ordered(
            spark,
            lambda: release(assemble_tables(archive), f"{output}/old"),
            build_from_mirror,
        )
        changes, _ = run_concurrently_ordered(
            spark,
            lambda: materialize(write_delta(old, new, f"{output}/delta")),
            lambda: release(old, f"{output}/replica"),
        )
        replica = catch_up(spark, f"{output}/replica", f"{output}/delta")
        mismatches = union_reports(
            (
                name,
                deltas.changed_keys(replica[name], new[name], keys).select("new_rows"),
            )
            for name, keys in KEYS.items()
        )
        if mismatch := mismatches.first():
            raise PublishError(
                f"the delta does not bring {mismatch.table_name} up to date"
            )
        return scope.keep(changes)
