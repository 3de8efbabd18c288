"""Full rebuild pipeline: merge, clean, compute metrics, validate, write, report and publish."""

from __future__ import annotations

import datetime as dt
import logging
import sys
import threading
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from depotlens.operators import constraints
from depotlens.operators.staging import CLOSED_STATUSES
from depotlens.operators.tables import LAYOUTS, STORAGE_ORDER, coverage_report
from depotlens.plans.archive import Archive, Data
from depotlens.plans.warehouse.assembly import (
    assemble_tables,
    with_graph_metrics,
    with_mirror_sources,
    with_ratings_file,
)
from depotlens.runtime.files import Folder
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import output_folder, scratch_scope, store_if_needed
from depotlens.sinks import publish as publishing
from depotlens.sinks import snapshot
from depotlens.sinks.versions import ReclaimableFolder, VersionLog
from depotlens.sources.freshness import source_age

# Rebuild reports are logged unless ``quiet`` is set, regardless of other loggers' levels.
log = logging.getLogger(__name__)
log.setLevel(logging.INFO)

DEFAULT_PUBLICATION = "archive"
HAS_VIOLATIONS = "null_rows + repeated_keys > 0"


class RebuildResult(NamedTuple):
    """The six built tables, their validation report, and whether they were written.

    ``figures`` maps each logged report's title to its rows. If the build was rejected before the
    graph step, ``measured`` is False and every weight and volatility is 0. ``obsolete`` lists
    reclaimable snapshots, published copies and drafts left by earlier applications.
    """

    tables: dict[str, DataFrame]
    report: DataFrame
    written: bool
    malformed_ratings: int
    figures: dict[str, list[Row]]
    measured: bool
    obsolete: list[ReclaimableFolder]


def snapshot_path(output: str) -> str:
    """Return the warehouse snapshot path, for use with ``read_snapshot``."""
    return f"{output}/warehouse"


def publication_path(output: str, name: str = DEFAULT_PUBLICATION) -> str:
    """Return the path of the published copies, for use with ``read_published``."""
    return f"{output}/published/{name}"


def log_report(title: str, report: DataFrame, level: int = logging.INFO) -> list[Row]:
    """Log a report with one row per source or table, using stderr if there is no log handler."""
    rows = report.collect()
    for row in rows:
        line = f"{title}: " + ", ".join(
            f"{name}={value}" for name, value in row.asDict().items()
        )
        if log.hasHandlers():
            log.log(level, "%s", line)
        else:
            print(line, file=sys.stderr)
    return rows


class Release:
    """An uncommitted snapshot and its compressed copies. Tables are staged as they become ready."""

    def __init__(self, spark: SparkSession, output: str, publish: str | None):
        self._spark = spark
        self._logs = _version_logs(spark, output, publish)
        self._draft = self._logs[0].begin()
        self._tables = {}
        self._copies = None
        if publish is not None:
            path = publication_path(output, publish)
            build_id = self._draft.target.name
            self._copies = publishing.Publication(spark, path, build=build_id)

    def add(self, tables: dict[str, DataFrame]) -> None:
        def write_table(name: str) -> None:
            sorted_tables = snapshot.write_tables(
                self._draft, {name: tables[name]}, STORAGE_ORDER
            )
            if self._copies:
                self._copies.add(sorted_tables)

        self._tables |= tables
        run_concurrently_ordered(
            self._spark, *(partial(write_table, name) for name in tables)
        )

    def commit(self, verify_copies: bool, keep: int | None) -> dict[str, DataFrame]:
        """Commit the tables, then expire all but ``keep`` builds. ``keep=None`` disables expiry."""
        if self._copies and verify_copies:
            self._copies.verify()
        committed_tables = snapshot.commit_tables(self._draft, self._tables)
        if self._copies:
            self._copies.commit()
        for version_log in self._logs if keep is not None else ():
            version_log.expire(keep)
        return committed_tables


def _version_logs(
    spark: SparkSession, output: str, publish: str | None
) -> list[VersionLog]:
    publication_paths = [] if publish is None else [publication_path(output, publish)]
    return [
        VersionLog(spark, path) for path in (snapshot_path(output), *publication_paths)
    ]


def release(
    tables: dict[str, DataFrame],
    output: str,
    publish: str | None = None,
    verify_copies: bool = False,
    keep: int | None = 1,
) -> dict[str, DataFrame]:
    """Write the tables, publish them under the name ``publish`` if set, and expire older builds."""
    pending = Release(snapshot.get_spark_session(tables), output, publish)
    pending.add(tables)
    return pending.commit(verify_copies, keep)


def list_publications(spark: SparkSession, output: str) -> list[VersionLog]:
    """Return the version log of every publication under ``output``."""
    names = sorted(Folder(spark, publication_path(output, "")).entries())
    return [VersionLog(spark, publication_path(output, name)) for name in names]


def find_reclaimable_folders(
    spark: SparkSession, output: str, keep: int = 1
) -> list[ReclaimableFolder]:
    """List reclaimable snapshots, copies and drafts under ``output``, from any application."""
    version_logs = [
        VersionLog(spark, snapshot_path(output)),
        *list_publications(spark, output),
    ]
    return [
        folder for version_log in version_logs for folder in version_log.leftovers(keep)
    ]


def rebuild(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    publish: str | None = DEFAULT_PUBLICATION,
    verify_copies: bool = False,
    keep: int = 1,
    ratings: bool = True,
    ratings_file: str | None = None,
    own_index: bool = False,
    own_metadata: bool = False,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
    check_first: bool = False,
    quiet: bool = False,
) -> RebuildResult:
    """Rebuild the warehouse and replace ``<output>/warehouse`` if validation passes.

    A null in a required column, a duplicate primary key or a malformed ratings file rejects the
    whole build and leaves the previous snapshot unchanged. Rows are never dropped to pass
    validation.

    Args:
        publish: Name of the compressed copies in ``<output>/published``, or None to skip them.
        verify_copies: Read the copies back and verify them before committing.
        keep: Number of builds to retain, including this one. See ``VersionLog.expire`` for what
            is deleted.
        ratings: Whether to merge user ratings.
        ratings_file: Path to a downloaded ratings CSV to merge instead of ``src_ratings``.
        own_index: Build the index from the mirror's listings.
        own_metadata: Extract the metadata from the mirror's documents.
        closed_statuses: Ticket statuses to exclude.
        check_first: Validate before the graph step instead of concurrently, so an invalid build
            skips the transitive closure. A malformed ratings file is always rejected before
            that step.
        quiet: Skip logging source ages, row counts and merge coverage.
    """
    if keep < 1:
        raise ValueError("at least the new build must be kept")
    output = output_folder(spark, output, "warehouse")
    logged_reports, graph_lock = {}, threading.Lock()

    def emit_report(title: str, build_report: Callable[[], DataFrame]) -> None:
        if not quiet:
            logged_reports[title] = log_report(title, build_report())

    def get_graph_metrics() -> DataFrame:
        """Compute graph metrics once. Concurrent callers block and reuse the cached result."""
        with graph_lock:
            return archive.graph_metrics

    def add_metrics(base_df: DataFrame) -> DataFrame:
        return with_graph_metrics(base_df, get_graph_metrics(), archive.vertex_count)

    def validate_and_stage() -> tuple[dict[str, DataFrame], DataFrame, Release | None]:
        """Build the tables and stage them if valid. Only distributions wait for graph metrics."""
        tables = assemble_tables(
            archive, ratings=ratings, closed_statuses=closed_statuses, measured=False
        )
        base_df = tables["distribution"]
        report_rows, _ = run_concurrently_ordered(
            spark,
            constraints.validate(tables, LAYOUTS).collect,
            lambda: emit_report("merge coverage", lambda: coverage_report(base_df)),
        )
        report = spark.createDataFrame(
            pa.Table.from_pylist([row.asDict() for row in report_rows])
        )
        if malformed_count or not report.filter(HAS_VIOLATIONS).isEmpty():
            return tables, report, None
        pending = Release(spark, output, publish)
        run_concurrently_ordered(
            spark,
            lambda: pending.add(
                {name: tables[name] for name in tables.keys() - {"distribution"}}
            ),
            lambda: pending.add({"distribution": add_metrics(base_df)}),
        )
        return tables, report, pending

    with scratch_scope() as scope:
        archive = with_mirror_sources(
            Archive.open(spark, data), own_index, own_metadata
        )
        archive, malformed_count = with_ratings_file(
            archive, ratings_file if ratings else None
        )
        archive.store_requirements()
        now = dt.datetime.now(dt.timezone.utc)
        eager_metrics = not (malformed_count or check_first)
        (tables, report, pending), *_ = run_concurrently_ordered(
            spark,
            validate_and_stage,
            lambda: get_graph_metrics() if eager_metrics else None,
            lambda: emit_report("source age", lambda: source_age(archive.sources, now)),
        )
        emit_report("table", lambda: report)
        written = pending is not None
        has_metrics = written or eager_metrics
        if written:
            tables |= pending.commit(verify_copies, keep)
        else:
            distributions = tables["distribution"]
            distributions = (
                add_metrics(distributions) if has_metrics else distributions.drop("id")
            )
            tables["distribution"] = distributions
            tables = {
                name: scope.keep(store_if_needed(table))
                for name, table in tables.items()
            }
            log_report("violations", report.filter(HAS_VIOLATIONS), logging.WARNING)
            log.warning(
                "refused, with %d malformed ratings; %s is unchanged",
                malformed_count,
                output,
            )

    report = report.withColumn("written", F.lit(written))
    reclaimable = find_reclaimable_folders(spark, output, keep)
    for folder in reclaimable:
        log.warning("%s, %d bytes: %s", folder.status, folder.bytes, folder.path)
    return RebuildResult(
        tables,
        report,
        written,
        malformed_count,
        logged_reports,
        has_metrics,
        reclaimable,
    )


def build_warehouse(
    spark: SparkSession, data: Data, output: str | None = None, **options
) -> DataFrame:
    """Run ``rebuild`` with the given options and return row and violation counts per table."""
    return rebuild(spark, data, output, **options).report


def build_warehouse_from_mirror(
    spark: SparkSession, data: Data, output: str | None = None, **options
) -> DataFrame:
    """Rebuild from a mirror's raw listings and documents, and return the distribution table.

    A mirror has no ratings, and nothing is published unless ``publish`` is set. The table is
    returned even if validation prevented it from being written.
    """
    defaults = {
        "ratings": False,
        "own_index": True,
        "own_metadata": True,
        "publish": None,
    }
    return rebuild(spark, data, output, **defaults | options).tables["distribution"]


def store_unchecked(tables: dict[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Replace the snapshot even if the tables are invalid, logging any constraint violations."""
    violations = constraints.validate(tables, LAYOUTS).filter(HAS_VIOLATIONS)
    committed_tables, _ = run_concurrently_ordered(
        snapshot.get_spark_session(tables),
        lambda: release(tables, output),
        lambda: log_report("stored despite violations", violations, logging.WARNING),
    )
    return committed_tables


def write_snapshot(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the six tables, even if invalid, then read them back and return their row counts."""
    with scratch_scope():
        tables = assemble_tables(Archive.open(spark, data))
        committed_tables = store_unchecked(
            tables, output_folder(spark, output, "warehouse")
        )
    return constraints.table_counts(committed_tables)


def publish_compressed(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    name: str = DEFAULT_PUBLICATION,
) -> DataFrame:
    """Publish the six tables in three codecs, then read each copy back and return its statistics.

    The tables are published even if invalid, replacing earlier copies with the same name.
    """
    path = publication_path(output_folder(spark, output, "warehouse"), name)
    with scratch_scope() as scope:
        stats_df = publishing.publish_compressed(
            assemble_tables(Archive.open(spark, data)), path
        )
        VersionLog(spark, path).expire()
        return scope.keep(stats_df)
