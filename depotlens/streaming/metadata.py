"""Streaming jobs for the metadata scan and metadata document feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.text import release_key
from depotlens.operators.tables import with_distribution_defaults
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.scratch import materialize
from depotlens.sinks.incremental import AppendTable
from depotlens.sources.documents import scan_documents
from depotlens.streaming.feeds import StreamingJob, backfill
from depotlens.streaming.upserts import upsert_changes

VALIDATION_SCHEMA = "release string, meta bigint, modules bigint, providers bigint, missing array<string>"


def track_applied_meta(
    scans: DataFrame, indexed: DataFrame, output: str
) -> StreamingJob:
    """Upsert each indexed release's metadata flag and licence from its latest scan by ``seq``."""
    keys = ["distribution", "release"]
    latest_scans = (
        scans.join(indexed.select(keys), "release")
        .groupBy(keys)
        .agg(
            F.expr(
                "max(struct(seq AS applied_seq, meta, meta_license AS license)) AS last"
            )
        )
        .select(*keys, "last.meta", "last.license", "last.applied_seq")
    )
    initial_df = with_distribution_defaults(indexed).selectExpr(
        "*", "bigint(NULL) AS applied_seq"
    )
    return upsert_changes(latest_scans, keys, output, initial=initial_df)


def track_unscanned_uploads(
    uploads: DataFrame, scans: DataFrame, output: str
) -> StreamingJob:
    """Track whether each release has been uploaded, scanned or both.

    A stream-stream outer join would require a watermark to bound late data. Aggregating the
    union of both feeds avoids that, and keeps one small row of state per release.
    """
    upload_events = uploads.select(
        release_key("author", "filename").alias("release"),
        "released",
        F.expr("true AS uploaded"),
    )
    scan_events = scans.selectExpr(
        "release", "struct(seq, meta) AS scan", "false AS uploaded"
    )
    state_expr = """CASE WHEN scan IS NULL THEN 'unscanned'
                    WHEN uploaded THEN 'matched' ELSE 'no_upload' END AS state"""
    releases = (
        upload_events.unionByName(scan_events, allowMissingColumns=True)
        .filter("release IS NOT NULL")
        .groupBy("release")
        .agg(
            F.expr("bool_or(uploaded) AS uploaded"),
            F.expr("min(released) AS first_released"),
            F.expr("max(scan) AS scan"),
        )
        .selectExpr("release", state_expr, "first_released", "scan.meta")
    )
    return upsert_changes(releases, ["release"], output)


def validate_documents(documents: DataFrame, available_modules: DataFrame) -> DataFrame:
    """Return one validation result per document.

    ``available_modules`` must have one (module, provider) row per available module.
    """
    return (
        scan_documents(documents)
        .selectExpr(
            "release",
            "meta",
            "explode_outer(array_distinct(requirements.module)) AS module",
        )
        .join(available_modules.withColumn("available", F.lit(True)), "module", "left")
        .groupBy("release", "meta")
        .agg(
            F.expr("count(module) AS modules"),
            F.expr("bigint(size(collect_set(provider))) AS providers"),
            F.expr("sort_array(collect_list(IF(available, NULL, module))) AS missing"),
        )
    )


def track_document_verdicts(
    documents: DataFrame, modules: DataFrame, core_modules: DataFrame, output: str
) -> StreamingJob:
    """Append each document's parse status and the required modules that are unavailable."""
    available_modules = materialize(
        modules.selectExpr("module", "distribution AS provider").join(
            core_modules.select("module"), "module", "full"
        )
    )
    results_table = AppendTable(
        documents.sparkSession, f"{output}/table", VALIDATION_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_table.append(validate_documents(batch_df, available_modules), batch_id)

    return StreamingJob.of(documents, process_batch, results_table.read, output)


def stream_apply_meta(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backfill the stored distributions' metadata flag and licence from the scans."""
    archive = Archive.open(spark, data)
    build_job = partial(track_applied_meta, indexed=archive.vertices)
    return backfill(build_job, archive, ["src_meta_distribution"], output)


def stream_unscanned_uploads(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backfill the table of unscanned releases and of scans without a matching upload."""
    feeds = ["src_uploads", "src_meta_distribution"]
    return backfill(track_unscanned_uploads, Archive.open(spark, data), feeds, output)


def stream_check_documents(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backfill the validation results for the mirror's metadata documents."""
    archive = Archive.open(spark, data)
    build_job = partial(
        track_document_verdicts,
        modules=archive.modules,
        core_modules=archive["core_modules"],
    )
    return backfill(build_job, archive, ["meta_documents"], output)
