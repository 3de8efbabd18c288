"""Shared SparkSession and archive fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from depotlens.plans.archive import Archive
from depotlens.runtime.session import build_session
from tests.archives import EDGE_CASE_ROWS, SMALL_ARCHIVE
from tests.support import read_archive, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession whose time zone is far from UTC, to expose any dependence on it."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        # Tests run thousands of tiny stages, so startup overhead dominates the runtime.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("depotlens-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def background(spark):
    """Yield a thread pool's ``submit`` method so that small Spark jobs can run concurrently."""
    pool = ThreadPoolExecutor(6)
    yield pool.submit
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_sources(data_dir) -> dict[str, list[tuple]]:
    """Return the rows of the smallest sample archive with hand-written edge cases appended."""
    sample = read_archive(data_dir / "sf0.001")
    return {name: rows + EDGE_CASE_ROWS.get(name, []) for name, rows in sample.items()}


@pytest.fixture(scope="session")
def awkward_folder(awkward_sources, tmp_path_factory) -> Path:
    return write_archive(tmp_path_factory.mktemp("awkward"), **awkward_sources)


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder) -> Archive:
    return Archive.open(spark, awkward_folder)


@pytest.fixture(scope="session")
def small_folder(tmp_path_factory) -> Path:
    return write_archive(tmp_path_factory.mktemp("small"), **SMALL_ARCHIVE)


@pytest.fixture(scope="session")
def small(spark, small_folder) -> Archive:
    return Archive.open(spark, small_folder)
