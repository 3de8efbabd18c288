"""Read streaming feeds and backfill streaming jobs from stored tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from depotlens.plans.archive import Archive
from depotlens.runtime.files import Folder
from depotlens.runtime.scratch import materialize, output_folder, scratch_scope
from depotlens.runtime.session import session_setting
from depotlens.sources.schemas import source_schema

BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 1000

# (unique key, arrival order expression) for each feed. Documents have no natural order.
FEED_KEYS = {
    "src_uploads": ("seq", "seq"),
    "src_tickets": ("id", "id"),
    "src_meta_distribution": ("seq", "seq"),
    "meta_documents": ("release", "hash(release)"),
}

# Any key can receive late data, so state is never evicted and must be stored on disk.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: f"{STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(NamedTuple):
    """A streaming job that has not been started, with a callable that reads its stored output."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    @classmethod
    def of(
        cls,
        changes: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        read_result: Callable[[], DataFrame],
        output: str,
    ) -> StreamingJob:
        """Create a job that calls ``process_batch`` on each micro-batch of ``changes``.

        The checkpoint is stored next to the tables because their versions follow its batch ids.
        """
        writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{output}/checkpoint")
        return cls(changes.sparkSession, writer, read_result)

    def start(self) -> StreamingQuery:
        """Start or resume the query, using RocksDB unless a custom state store is configured."""
        with ExitStack() as stack:
            if self.spark.conf.get(STATE_STORE_PROVIDER_KEY).startswith(
                STATE_STORE_PACKAGE
            ):
                for name, value in ROCKSDB_STATE_SETTINGS.items():
                    stack.enter_context(session_setting(self.spark, name, value))
            return self.writer.start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.writer.trigger(availableNow=True)
        self.start().awaitTermination()


def read_feed(
    spark: SparkSession,
    source: str,
    path: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the source's declared schema."""
    reader = spark.readStream.schema(source_schema(source))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _find_undelivered_rows(df: DataFrame, source: str, feed: Folder) -> DataFrame:
    """Return the rows not yet written to the feed.

    Progress is derived from the feed's own files, so it cannot get out of sync with them.
    """
    if not feed.entries():
        return df
    key, _ = FEED_KEYS[source]
    delivered_df = df.sparkSession.read.schema(df.schema).parquet(feed.path)
    return materialize(
        df.join(delivered_df, df[key].eqNullSafe(delivered_df[key]), "left_anti")
    )


def _split_into_batches(df: DataFrame, source: str) -> list[DataFrame]:
    """Split a table into contiguous ranges by arrival order. An empty table yields no batches."""
    arrival_order = F.expr(f"coalesce({FEED_KEYS[source][1]}, 0)")
    first, last = df.agg(F.min(arrival_order), F.max(arrival_order)).first()
    if first is None:
        return []
    bounds = sorted(
        {
            first + (last + 1 - first) * n // BACKFILL_BATCHES
            for n in range(BACKFILL_BATCHES + 1)
        }
    )
    return [
        df.filter(arrival_order.between(low, high - 1))
        for low, high in zip(bounds, bounds[1:])
    ]


def backfill(
    create_job: Callable[..., StreamingJob],
    archive: Archive,
    sources: list[str],
    output: str | None = None,
) -> DataFrame:
    """Replay full source tables through ``create_job(*streams, output=...)`` and return the result.

    Rows not yet in ``<output>/feeds`` are appended in batches, and the job resumes after each one.
    A backfill can therefore be interrupted and rerun at any point, even after its source tables
    have grown or been rewritten to different files. To stream files in place without copying them,
    pass the stream from ``read_feed`` directly to the ``track_*`` function.
    """
    spark = archive.spark
    output = output_folder(spark, output, "stream")
    feeds = {name: Folder(spark, f"{output}/feeds/{name}").create() for name in sources}
    streams = [read_feed(spark, name, feed.path) for name, feed in feeds.items()]
    job = create_job(*streams, output=output)
    with scratch_scope():
        batches = {
            name: _split_into_batches(
                _find_undelivered_rows(archive[name], name, feed), name
            )
            for name, feed in feeds.items()
        }
        for batch_index in range(max(1, *map(len, batches.values()))):
            for name, feed in feeds.items():
                if batch_index < len(batches[name]):
                    batches[name][batch_index].write.mode("append").parquet(feed.path)
            job.catch_up()
    return job.result()
