"""Streaming ingestion of the ticket feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.dates import text_to_date
from depotlens.functions.text import default_severity
from depotlens.operators import staging
from depotlens.operators.tables import LAYOUTS
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import store
from depotlens.sinks.incremental import AppendTable, KeyedTable
from depotlens.streaming.feeds import StreamingJob, backfill

COUNTS_SCHEMA = (
    "distribution string, open_tickets bigint, critical bigint, quarantined bigint,"
    " last_updated date"
)


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}")
        for name in ("open_tickets", "critical", "quarantined")
    )
    return counts.groupBy("distribution").agg(
        *sum_exprs, F.expr("max(last_updated) AS last_updated")
    )


def track_open_tickets(
    tickets: DataFrame, indexed: DataFrame, output: str
) -> StreamingJob:
    """Append open tickets to ``<output>/ticket`` and maintain running counts per distribution.

    A ticket with a null subject or a missing or unparseable date would fail a warehouse build,
    so its raw values are written to ``<output>/quarantine`` regardless of status.
    """
    spark = tickets.sparkSession
    ticket_table = AppendTable(spark, f"{output}/ticket", LAYOUTS["ticket"].schema)
    quarantine_table = AppendTable(spark, f"{output}/quarantine", tickets.schema)
    counts_table = KeyedTable(spark, f"{output}/table", COUNTS_SCHEMA, ["distribution"])
    flagged_tickets = (
        staging.tickets_of_known_distributions(tickets, indexed)
        .withColumns(
            {f"{name}_on": text_to_date(name) for name in ("created", "updated")}
        )
        .withColumn(
            "faulty",
            F.expr("subject IS NULL OR created_on IS NULL OR updated_on IS NULL"),
        )
        .withColumn("wanted", staging.is_open_ticket() & ~F.col("faulty"))
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.filter("wanted OR faulty").selectExpr(
            "distribution",
            "bigint(wanted) AS open_tickets",
            "bigint(wanted AND severity <=> 'critical') AS critical",
            "bigint(faulty) AS quarantined",
            "IF(wanted, updated_on, NULL) AS last_updated",
        )
        existing = counts_table.read().join(
            deltas.select("distribution").distinct(), "distribution"
        )
        counts_table.merge(
            _aggregate_counts(deltas.unionByName(existing)), batch=batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized = store(batch_df)
        parsed_dates = {name: F.col(f"{name}_on") for name in ("created", "updated")}
        cleaned = materialized.rows.withColumns(
            {"severity": default_severity("severity"), **parsed_dates}
        )
        run_concurrently_ordered(
            spark,
            lambda: ticket_table.append(cleaned.filter("wanted"), batch_id),
            lambda: quarantine_table.append(
                materialized.rows.filter("faulty"), batch_id
            ),
            lambda: update_counts(materialized.rows, batch_id),
        )
        materialized.discard()

    return StreamingJob.of(flagged_tickets, process_batch, counts_table.read, output)


def stream_open_tickets(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backfill the ticket table and return the open-ticket counts per distribution."""
    archive = Archive.open(spark, data)
    build_job = partial(track_open_tickets, indexed=archive.vertices)
    return backfill(build_job, archive, ["src_tickets"], output)
