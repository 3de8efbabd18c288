"""Recovery drills that verify, on a site's storage, that a bad rebuild cannot corrupt the snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators.constraints import union_reports, table_counts
from depotlens.operators.staging import CLOSED_STATUSES
from depotlens.operators.tables import LAYOUTS, STORAGE_ORDER
from depotlens.plans.archive import Archive, Data
from depotlens.plans.warehouse.assembly import assemble_tables
from depotlens.plans.warehouse.build import (
    DEFAULT_PUBLICATION,
    build_warehouse,
    publication_path,
    release,
    snapshot_path,
    store_unchecked,
)
from depotlens.runtime.files import Folder
from depotlens.runtime.scratch import materialize, output_folder, scratch_scope
from depotlens.sinks.manifests import count_rows_per_file
from depotlens.sinks.publish import CODEC_FORMATS
from depotlens.sinks.snapshot import read_snapshot, write_tables
from depotlens.sinks.versions import VersionLog

# (closed statuses, number of builds to retain) for each run of the retention drill.
RETENTION_RUNS = (((), 2), (CLOSED_STATUSES, 2), (CLOSED_STATUSES, 1))
SENTINEL_FILE = "unrelated-file"
SENTINEL_CONTENT = b"This file is no part of any build.\n"


def write_sentinel_files(spark: SparkSession, output: str) -> list[Folder]:
    """Write an unmanaged sentinel file to the snapshot and publication folders."""
    folders = [
        Folder(spark, get_path(output))
        for get_path in (snapshot_path, publication_path)
    ]
    for folder in folders:
        folder.write(SENTINEL_FILE, SENTINEL_CONTENT)
    return folders


def _build_and_release(archive: Archive, output: str, ratings: bool = True) -> None:
    with scratch_scope():
        release(assemble_tables(archive, ratings=ratings), output)


def rebuild_after_stop(
    spark: SparkSession, data: Data, output: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Abort a rebuild after ``stop_after`` tables, restart it and report the final row counts.

    Only the rebuild includes ratings, so ``rated_rows`` shows whether readers see it or the
    previous snapshot. The aborted run loses its intermediate results and does no cleanup. The
    restart rebuilds from the sources and deletes the orphaned draft after committing its own.
    """
    archive = Archive.open(spark, data)
    output = output_folder(spark, output, "warehouse")
    path = snapshot_path(output)
    _build_and_release(archive, output, ratings=False)
    with scratch_scope():
        completed_tables = assemble_tables(archive, list(LAYOUTS)[:stop_after])
        write_tables(VersionLog(spark, path).begin(), completed_tables, STORAGE_ORDER)
    with scratch_scope():
        store_unchecked(assemble_tables(Archive(archive.sources)), output)

    def summarize(df: DataFrame) -> DataFrame:
        rated_rows_expr = "count(rating)" if "rating" in df.columns else "bigint(NULL)"
        return df.selectExpr(
            "count(*) AS row_count", f"{rated_rows_expr} AS rated_rows"
        )

    return union_reports(
        (name, summarize(df)) for name, df in read_snapshot(spark, path).items()
    )


def reject_invalid_build(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    closed_statuses: Sequence[str] = (),
) -> DataFrame:
    """Write the warehouse, attempt a rebuild with other closed statuses, and compare row counts.

    By default the candidate build includes closed tickets, whose dates and subjects were never
    validated. ``stored_rows`` is the row count visible to readers after the attempt.
    """
    archive = Archive.open(spark, data)
    output = output_folder(spark, output, "warehouse")
    _build_and_release(archive, output)
    candidate_report_df = build_warehouse(
        spark,
        archive,
        output,
        closed_statuses=closed_statuses,
        publish=None,
        quiet=True,
    ).withColumnsRenamed({"row_count": "candidate_rows", "written": "accepted"})
    counts_df = table_counts(read_snapshot(spark, snapshot_path(output)))
    return candidate_report_df.join(
        counts_df.withColumnRenamed("row_count", "stored_rows"), "table_name"
    )


def _count_stored_rows(spark: SparkSession, output: str) -> DataFrame:
    """Count rows per table and copy, both in the current version and across all stored files."""
    copies = {"snapshot": (snapshot_path(output), "", "parquet")} | {
        codec: (publication_path(output), f"{codec}/", file_format)
        for codec, file_format in CODEC_FORMATS.items()
    }

    def count_rows(root: str, subdir: str, file_format: str) -> DataFrame:
        current_version = VersionLog(spark, root).current().path.rpartition("/")[2]
        scan_df = spark.read.load(
            f"{root}/*/{subdir}*/part-*", file_format, "unread int"
        )
        file_counts_df = count_rows_per_file(scan_df).selectExpr(
            "element_at(split(file, '/'), -2) AS table_name",
            f"contains(file, '/{current_version}/') AS is_current",
            "count",
        )
        defaults_df = spark.range(1).select(
            F.explode(F.lit(list(LAYOUTS))), F.lit(False), F.lit(0)
        )
        return (
            file_counts_df.union(defaults_df)
            .groupBy("table_name")
            .agg(
                F.expr("sum(IF(is_current, count, 0)) AS current_rows"),
                F.expr("sum(count) AS stored_rows"),
            )
        )

    return union_reports(
        ((copy, count_rows(*source)) for copy, source in copies.items()), "copy"
    )


def expire_old_builds(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Build and publish three times to one new location, counting stored rows after each run.

    The first run includes closed tickets so its rows are distinguishable from later runs. Before
    the second run, sentinel files are written to the snapshot and publication folders;
    ``others_intact`` reports whether both are unchanged.
    """
    archive = Archive.open(spark, data)
    output = output_folder(spark, output, "warehouse")
    reports, sentinel_folders = [], []
    for run, (closed_statuses, builds_to_keep) in enumerate(RETENTION_RUNS, start=1):
        if run == 2:
            sentinel_folders = write_sentinel_files(spark, output)
        with scratch_scope():
            tables = assemble_tables(archive, closed_statuses=closed_statuses)
            release(tables, output, DEFAULT_PUBLICATION, keep=builds_to_keep)
        intact = all(
            folder.read(SENTINEL_FILE) == SENTINEL_CONTENT
            for folder in sentinel_folders
        )
        report_df = _count_stored_rows(spark, output).selectExpr(
            f"{run}L AS run",
            "table_name",
            "copy",
            "current_rows",
            "stored_rows",
            f"{intact} AS others_intact",
        )
        reports.append(materialize(report_df))
    return reduce(DataFrame.union, reports)
