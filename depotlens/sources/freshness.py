"""Freshness checks for fetched sources."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.dates import SECONDS_PER_DAY, epoch_seconds, text_to_epoch
from depotlens.functions.text import release_key
from depotlens.operators import sieve
from depotlens.operators.skew import splittable
from depotlens.runtime.scratch import store

# Seconds after which each source is stale and must be fetched again.
MAX_AGE_SECONDS = {"uploads": 3600, "tickets": 3600, "testers": 3600, "metadata": 60}
# Sources that take their event time from the uploads they cover, as (table, join keys).
COVERAGE_SOURCES = {
    "testers": ("src_testers", ["dist", "version"]),
    "metadata": ("src_meta_distribution", ["release"]),
}
# For large histories, search this most recent fraction first for the latest covered upload.
RECENT_UPLOAD_FRACTION = 0.05


def _uploads_with_event_time(sources: Mapping[str, DataFrame]) -> DataFrame:
    return sources["src_uploads"].withColumns(
        {"time": F.col("released"), "release": release_key("author", "filename")}
    )


def _filter_covered_uploads(
    uploads: DataFrame, source_df: DataFrame, keys: list[str]
) -> DataFrame:
    return uploads.join(splittable(source_df.select(keys).distinct(), keys[0]), keys)


def event_times(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the events of each fetched source, with a Unix timestamp in ``time``.

    Test results and metadata scans have no timestamp, so they use that of the matching upload.
    """
    uploads = _uploads_with_event_time(sources)
    tickets = sources["src_tickets"].withColumn("time", text_to_epoch("updated"))
    return {"uploads": uploads, "tickets": tickets} | {
        name: _filter_covered_uploads(uploads, sources[table], keys)
        for name, (table, keys) in COVERAGE_SOURCES.items()
    }


def _latest_covered_times(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the latest ``time`` per source that covers a recent upload (large histories only)."""
    uploads = _uploads_with_event_time(sources)
    latest_by_source = {}
    cutoff_expr = f"approx_percentile(time, {1 - RECENT_UPLOAD_FRACTION})"
    cutoff, count = uploads.selectExpr(
        cutoff_expr, f"bigint(count(time) * {RECENT_UPLOAD_FRACTION})"
    ).first()
    if count < sieve.MIN_KEYS:
        return latest_by_source
    recent_df = uploads.filter(F.col("time") >= cutoff)
    for name, (table, keys) in COVERAGE_SOURCES.items():
        candidates = sieve.BloomFilter(recent_df.select(keys), count).sift(
            sources[table], *keys
        )
        latest = _filter_covered_uploads(recent_df, candidates, keys).selectExpr(
            "max(time) AS time"
        )
        latest = store(latest, known="count(time)")
        if latest["known"]:
            latest_by_source[name] = latest.rows
    return latest_by_source


def source_age(
    sources: Mapping[str, DataFrame],
    as_of: dt.date | dt.datetime,
    max_age: Mapping[str, int] = MAX_AGE_SECONDS,
) -> DataFrame:
    """Return the age in days and a stale flag for each source in ``max_age``; null if unknown."""
    times = event_times(sources) | _latest_covered_times(sources)
    latest_dfs = [
        times[name].agg(
            F.lit(name).alias("source"),
            F.max("time").alias("newest"),
            F.lit(seconds).cast("long").alias("max_age_seconds"),
        )
        for name, seconds in max_age.items()
    ]
    age_expr = f"({epoch_seconds(as_of)} - newest)"
    return reduce(DataFrame.unionByName, latest_dfs).selectExpr(
        "source",
        "newest",
        f"{age_expr} / {SECONDS_PER_DAY} AS age_days",
        "max_age_seconds",
        f"{age_expr} > max_age_seconds AS stale",
    )
