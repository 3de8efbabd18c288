"""Parquet tables that support incremental updates without a full rewrite.

Each write adds a version containing only the delta. Streaming writers pass their batch ID to make
writes idempotent: a batch replayed after a restart is detected and not applied twice.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from depotlens.runtime.files import Folder
from depotlens.sinks.versions import Version, VersionLog


class _IncrementalTable(ABC):
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.log = VersionLog(spark, path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Later writes do not affect the result."""

    def compact(self) -> None:
        """Compact the deltas into one full version that reuses the latest version number."""
        live_versions = self.log.live()
        if len(live_versions) > 1:
            self._commit(self.read(), live_versions[-1].number, full=True)

    def exists(self) -> bool:
        return self.log.next_number() > 0

    def has_batch(self, batch: int) -> bool:
        return self._number(batch) < self.log.next_number()

    def is_replay(self, batch: int | None) -> bool:
        """Return whether ``batch`` is a replay of the last committed batch.

        A stream only replays its last batch, so an older ID indicates a lost checkpoint and raises.
        """
        if batch is None or not self.has_batch(batch):
            return False
        if self.has_batch(batch + 1):
            raise RuntimeError(
                f"{self.log.root.path} is ahead of the stream's batch {batch}"
            )
        return True

    def _number(self, batch: int | None) -> int:
        """Return the version number for a write. Version 0 is reserved for the initial load."""
        return self.log.next_number() if batch is None else batch + 1

    def _commit(self, df: DataFrame, version_number: int, full: bool) -> None:
        draft = self.log.begin(version_number, full)
        self._write(df, draft.path)
        draft.commit()

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )


class AppendTable(_IncrementalTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        if not self.is_replay(batch):
            self._commit(df.select(self.schema.names), self._number(batch), full=False)

    def read(self) -> DataFrame:
        return self._scan(self.log.live(), self.schema)


class SectionedTable(AppendTable):
    """An ``AppendTable`` partitioned by ``section``, an integer SQL expression."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, section: str
    ):
        super().__init__(spark, path, schema)
        self.section = section

    def read(self, sections: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Others are pruned before file listing."""
        partitions = (
            None if sections is None else {f"section={section}" for section in sections}
        )
        paths = [
            f"{version.path}/{name}"
            for version in self.log.live()
            for name in Folder(self.spark, version.path).entries()
            if name.startswith("section=")
            and (partitions is None or name in partitions)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, path: str) -> None:
        rebalanced_df = df.withColumn("section", F.expr(self.section)).hint(
            "rebalance", "section"
        )
        rebalanced_df.write.partitionBy("section").parquet(path)


class KeyedTable(_IncrementalTable):
    """A merge-on-read table that supports upserts and deletes by key.

    A key may have multiple rows, which are replaced together. Changes with a null key are
    ignored, and existing rows with a null key are retained. Reads apply the deltas to the latest
    full version; a merge triggers compaction once there are more than ``max_deltas`` deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_deltas: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_deltas = max_deltas

    def replace(self, df: DataFrame) -> None:
        self._commit(df.select(self.schema.names), self._number(None), full=True)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial load, unless the table already exists."""
        if not self.exists():
            self.replace(df)

    def merge(
        self,
        upserts_df: DataFrame,
        deletes: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Delete rows whose key is in ``upserts_df`` or ``deletes``, then insert ``upserts_df``."""
        if self.is_replay(batch):
            # A stateful stream commits its state only when the batch's rows are consumed.
            upserts_df.write.format("noop").mode("append").save()
            return
        version_number = self._number(batch)
        changes_df = upserts_df.select(
            *self.schema.names, F.lit(False).alias("_deleted")
        )
        if deletes is not None:
            tombstones_df = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.dropna(subset=self.keys).selectExpr(
            "*", f"{version_number}L AS _version"
        )
        self._commit(changes_df, version_number, full=False)
        if sum(not version.full for version in self.log.live()) > self.max_deltas:
            self.compact()

    def read(self) -> DataFrame:
        live_versions = self.log.live()
        num_deltas = sum(not version.full for version in live_versions)
        if not num_deltas:
            return self._scan(live_versions, self.schema)
        changes_df = self._deltas(live_versions)
        return self._apply(
            changes_df if num_deltas == 1 else self._latest(changes_df), live_versions
        )

    def _deltas(self, versions: Sequence[Version]) -> DataFrame:
        schema = StructType(list(self.schema)).add("_deleted", BooleanType())
        return self._scan(
            [v for v in versions if not v.full], schema.add("_version", LongType())
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_versions_df = changes_df.groupBy(*self.keys).agg(
            F.max("_version").alias("_version")
        )
        return changes_df.join(
            latest_versions_df, [*self.keys, "_version"], "left_semi"
        )

    def _apply(self, changes_df: DataFrame, versions: Sequence[Version]) -> DataFrame:
        upserts_df = changes_df.filter("NOT _deleted").select(self.schema.names)
        if not versions or not versions[0].full:
            return upserts_df
        unchanged_df = self._scan(versions[:1], self.schema).join(
            changes_df, self.keys, "left_anti"
        )
        return upserts_df.unionByName(unchanged_df)
