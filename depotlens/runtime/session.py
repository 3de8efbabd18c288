"""Spark session setup with the recommended settings for this library."""

from __future__ import annotations

import contextlib
import threading
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and memory usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Joins on widely used modules are skewed; splitting the partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Graph iterations repeat the same query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, so codegen can skip session-specific class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_overridden_values: dict[tuple[SparkSession, str], str | None] = {}
_overrides_lock = threading.Lock()


@contextlib.contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. If overrides overlap, the last thread to exit restores it."""
    key = (spark, name)
    with _overrides_lock:
        if not _override_counts[key]:
            _overridden_values[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _override_counts[key] += 1
    try:
        yield
    finally:
        with _overrides_lock:
            _override_counts[key] -= 1
            if not _override_counts[key]:
                del _override_counts[key]
                if (original_value := _overridden_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
