"""Parallelism helpers: concurrent job submission and repartitioning for CPU-heavy steps."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
# Target number of rows per task for large joins and aggregations.
ROWS_PER_TASK = 1_000_000


def run_concurrently(
    spark: SparkSession, jobs: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark jobs concurrently and return their results by key."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(copy_context().run, inherit_job_group(job))
            for key, job in jobs.items()
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently_ordered(
    spark: SparkSession, *jobs: Callable[[], Any]
) -> list[Any]:
    """Run ``jobs`` with ``run_concurrently`` and return their results in argument order."""
    return list(run_concurrently(spark, dict(enumerate(jobs))).values())


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a plain scan that has fewer partitions than the cluster has cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def num_tasks_for_rows(count: float) -> int:
    """Return the number of tasks needed for ``count`` rows at ``ROWS_PER_TASK`` rows each."""
    return math.ceil(count / ROWS_PER_TASK)


def in_bounded_tasks(rows: DataFrame, count: float, *keys: str) -> DataFrame:
    """Repartition an estimated ``count`` rows by ``keys`` to bound task size before aggregating.

    Otherwise Spark runs the partial aggregation in the upstream tasks. Those are sized by input
    bytes, so they can run out of memory after a join with high fan-out.
    """
    num_tasks = num_tasks_for_rows(count)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_tasks, num_cores), *keys) if num_tasks > 1 else rows
