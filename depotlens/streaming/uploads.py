"""Streaming jobs for the upload feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.dates import SECONDS_PER_HOUR, epoch_to_date
from depotlens.functions.text import release_key
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.scratch import store
from depotlens.sinks.incremental import KeyedTable, SectionedTable
from depotlens.streaming.feeds import StreamingJob, backfill
from depotlens.streaming.upserts import upsert_changes

SESSION_SCHEMA = (
    "author string, first_released bigint, last_released bigint, releases bigint"
)
EXTENT_SCHEMA = (
    "author string, first_released bigint, last_released bigint, filed_in bigint"
)
# Number of consecutive time slots per log partition (section). Partitions are reused cyclically.
SECTION_SLOTS = 4096
SECTIONS = 256
MAX_LOG_VERSIONS = 64


def _dated_releases(uploads: DataFrame) -> DataFrame:
    valid_uploads = uploads.dropna(subset=["author", "filename", "released"])
    return valid_uploads.withColumn("release", release_key("author", "filename"))


def track_latest_release(uploads: DataFrame, output: str) -> StreamingJob:
    """Track each distribution's latest release; late rows with an older event time are ignored."""
    latest_releases = (
        _dated_releases(uploads)
        .filter("dist IS NOT NULL")
        .groupBy(F.expr("dist AS distribution"))
        .agg(F.expr("max(struct(released, seq, release, version)) AS newest"))
        .select("distribution", "newest.release", "newest.version", "newest.released")
    )
    return upsert_changes(latest_releases, ["distribution"], output)


def track_daily_uploads(uploads: DataFrame, output: str) -> StreamingJob:
    """Maintain exact counts of rows, distinct releases and distinct authors per UTC day.

    A release or author is counted on its first occurrence each day. The deduplication key
    includes the value, so a high-volume day is distributed across all tasks.
    """
    dated_uploads = _dated_releases(uploads).withColumn(
        "day", epoch_to_date("released")
    )
    unpivot_expr = "stack(2, 'release', release, 'author', author) AS (kind, value)"
    deduplicated = (
        dated_uploads.selectExpr("day", unpivot_expr).dropDuplicates().drop("value")
    )
    daily_counts = (
        deduplicated.union(dated_uploads.selectExpr("day", "'row'"))
        .groupBy("day")
        .agg(
            F.expr("count_if(kind = 'row') AS row_count"),
            F.expr("count_if(kind = 'release') AS releases"),
            F.expr("count_if(kind = 'author') AS authors"),
        )
    )
    return upsert_changes(daily_counts, ["day"], output)


def _sessionize_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Assign the same session ``start`` to an author's spans that are less than ``gap`` apart.

    Returns only the spans of sessions that contain a ``fresh`` span. Stored sessions are at least
    ``gap`` apart and each slot has at most one new span, so an author has at most two rows per
    ``gap`` interval.
    """
    window_prefix = "PARTITION BY author ORDER BY first_released, fresh ROWS BETWEEN UNBOUNDED PRECEDING"
    within_gap = f"first_released - max(last_released) OVER ({window_prefix} AND 1 PRECEDING) < {gap}"
    return (
        spans.withColumn("opens", F.expr(f"IF({within_gap}, NULL, first_released)"))
        .withColumn(
            "start", F.expr(f"max(opens) OVER ({window_prefix} AND CURRENT ROW)")
        )
        .withColumn("touched", F.expr("max(fresh) OVER (PARTITION BY author, start)"))
        .filter("touched")
        .drop("opens", "touched")
    )


def track_upload_bursts(
    uploads: DataFrame, output: str, gap: int = SECONDS_PER_HOUR
) -> StreamingJob:
    """Sessionize each author's uploads; the result contains sessions with at least two files.

    Uploads are bucketed into time slots of length ``gap``. An author's uploads in one slot always
    share a session, so they are pre-aggregated to one span before the shuffle by author. New spans
    are merged only with stored sessions in the same or adjacent slots, which are looked up in a
    log of session extents (time ranges). Affected sessions are rewritten, with their files
    recounted from the upload log. Both logs are partitioned by time, and a batch reads only the
    partitions it affects.
    """
    spark = uploads.sparkSession
    bucketed_uploads = _dated_releases(uploads).selectExpr(
        "author", f"floor(released / {gap}) AS slot", "filename", "released"
    )
    partition_expr = f"pmod(floor(slot / {SECTION_SLOTS}), {SECTIONS})"
    upload_log = SectionedTable(
        spark,
        f"{output}/uploads",
        bucketed_uploads.drop("released").schema,
        partition_expr,
    )
    extent_log = SectionedTable(spark, f"{output}/extents", EXTENT_SCHEMA, "filed_in")
    sessions = KeyedTable(
        spark, f"{output}/table", SESSION_SCHEMA, ["author", "first_released"]
    )

    def explode_slots(spans: DataFrame, margin: int = 0) -> DataFrame:
        first_slot, last_slot = (
            f"floor({bound}_released / {gap})" for bound in ("first", "last")
        )
        slots_expr = f"explode(sequence({first_slot} - {margin}, {last_slot} + {margin})) AS slot"
        return spans.selectExpr("*", slots_expr)

    def assign_partitions(spans: DataFrame) -> DataFrame:
        exploded = explode_slots(spans, margin=1).withColumn(
            "filed_in", F.expr(partition_expr)
        )
        return exploded.drop("slot").distinct()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sessions.is_replay(batch_id):
            return
        if sessions.exists() and not extent_log.exists():
            extent_log.append(assign_partitions(sessions.read()))
        upload_log.append(batch_df, batch_id)
        for table in (upload_log, extent_log):
            if len(table.log.live()) > MAX_LOG_VERSIONS:
                table.compact()
        new_spans = batch_df.groupBy("author", "slot").agg(
            F.expr("min(released) AS first_released"),
            F.expr("max(released) AS last_released"),
            F.expr("true AS fresh"),
        )
        new_spans = store(new_spans, sections=f"collect_set({partition_expr})")
        # A superseded extent is contained in its replacement, so it does not affect any session.
        extents = extent_log.read(new_spans["sections"]).groupBy(
            "author", "first_released"
        )
        extents = extents.agg(F.expr("max(last_released) AS last_released"))
        candidates = explode_slots(extents, margin=1).join(
            new_spans.rows, ["author", "slot"], "left_semi"
        )
        candidates = candidates.selectExpr(
            "author", "first_released", "last_released", "false AS fresh"
        )
        sessionized = _sessionize_spans(
            new_spans.rows.drop("slot").unionByName(candidates.distinct()), gap
        )
        affected_spans = store(
            explode_slots(sessionized), sections=f"collect_set({partition_expr})"
        )
        merged_sessions = store(
            affected_spans.rows.join(
                upload_log.read(affected_spans["sections"]), ["author", "slot"]
            )
            .groupBy("author", F.expr("start AS first_released"))
            .agg(
                F.expr("max(last_released) AS last_released"),
                F.expr("count(DISTINCT filename) AS releases"),
            )
        )
        extent_log.append(assign_partitions(merged_sessions.rows), batch_id)
        sessions.merge(
            merged_sessions.rows,
            deletes=affected_spans.rows.filter("NOT fresh"),
            batch=batch_id,
        )
        for table in (new_spans, affected_spans, merged_sessions):
            table.discard()

    return StreamingJob.of(
        bucketed_uploads,
        process_batch,
        lambda: sessions.read().filter("releases >= 2"),
        output,
    )


def stream_latest_release(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backfill the table of each distribution's latest release."""
    return backfill(
        track_latest_release, Archive.open(spark, data), ["src_uploads"], output
    )


def stream_daily_uploads(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backfill the table of releases and active authors per day."""
    return backfill(
        track_daily_uploads, Archive.open(spark, data), ["src_uploads"], output
    )


def stream_upload_bursts(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backfill the sessions in which an author uploaded several files in quick succession."""
    return backfill(
        track_upload_bursts, Archive.open(spark, data), ["src_uploads"], output
    )
