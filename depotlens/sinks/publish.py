"""Atomic publishing of compressed copies of a set of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotlens.runtime.files import Folder
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import materialize
from depotlens.sinks import bzip2
from depotlens.sinks.manifests import write_manifests
from depotlens.sinks.snapshot import Tables, get_spark_session
from depotlens.sinks.versions import VersionLog

# Output file format for each compression codec, slowest codec first.
CODEC_FORMATS = {"bzip2": "json", "gzip": "json", "zstd": "parquet"}

TABLE_STATS = ("row_count", "null_values", "empty_values", "text_length")
# Marker file that records which snapshot version a publication was built from.
BUILD_MARKER = "_BUILD"
_ORIGINAL = "original"


class PublishError(RuntimeError):
    """Raised when a compressed copy does not match its source table."""


def compute_table_stats(df: DataFrame) -> DataFrame:
    """Return a single row of table statistics and an order-independent checksum."""
    all_columns = [f"`{name}`" for name in df.columns]
    string_columns = [f"`{name}`" for name, dtype in df.dtypes if dtype == "string"]

    def build_sum_expr(template: str, columns: Sequence[str]) -> str:
        return f"coalesce(sum({' + '.join(['0L', *map(template.format, columns)])}), 0)"

    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in all_columns)
    return df.selectExpr(
        "count(*) AS row_count",
        build_sum_expr("int({} IS NULL)", all_columns) + " AS null_values",
        build_sum_expr("int({} <=> '')", string_columns) + " AS empty_values",
        build_sum_expr("coalesce(length({}), 0)", string_columns) + " AS text_length",
        f"coalesce(sum(CAST(xxhash64({hash_args}) AS decimal(28))), 0) AS checksum",
    )


def read_copy(
    spark: SparkSession, paths: str | list[str], codec: str, schema: StructType | str
) -> DataFrame:
    return spark.read.load(paths, CODEC_FORMATS[codec], schema, mode="FAILFAST")


class Publication:
    """A pending set of copies at ``path``. ``build`` identifies the source snapshot version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        codecs: Sequence[str] = tuple(CODEC_FORMATS),
        build: str | None = None,
    ):
        self._spark = spark
        self._codecs = codecs
        self._tables = {}
        self._draft = VersionLog(spark, path).begin()
        if build:
            Folder(spark, self._draft.path).write(BUILD_MARKER, build.encode())

    def _place(self, name: str, codec: str) -> str:
        return f"{self._draft.path}/{codec}/{name}"

    def add(self, tables: Tables) -> None:
        """Write one copy of each table per codec.

        Each write re-evaluates its input, so pass materialized tables rather than expensive plans.
        """

        def write_copy(name: str, codec: str) -> None:
            df, path = tables[name], self._place(name, codec)
            if codec == "bzip2" and bzip2.is_large(df):
                bzip2.write_json_lines(df, path)
            else:
                df.write.save(path, CODEC_FORMATS[codec], compression=codec)

        self._tables |= tables
        copies = product(self._codecs, tables)
        run_concurrently_ordered(
            self._spark, *(partial(write_copy, name, codec) for codec, name in copies)
        )

    def verify(self) -> DataFrame:
        """Read back every copy and return its statistics. Raise if any differs from its source."""

        def compute_stats(
            df: DataFrame, name: str, codec: str, size: int | None
        ) -> DataFrame:
            labels = F.lit(name).alias("table_name"), F.lit(codec).alias("codec")
            return compute_table_stats(df).select(
                *labels, "*", F.lit(size).cast("long").alias("bytes")
            )

        def compute_copy_stats(name: str, codec: str) -> DataFrame:
            folder = Folder(self._spark, self._place(name, codec))
            copy_df = read_copy(
                self._spark, folder.path, codec, self._tables[name].schema
            )
            return compute_stats(copy_df, name, codec, folder.size_in_bytes())

        stats = [
            compute_copy_stats(name, codec)
            for codec, name in product(self._codecs, self._tables)
        ]
        stats += [
            compute_stats(df, name, _ORIGINAL, None)
            for name, df in self._tables.items()
        ]
        report = materialize(reduce(DataFrame.unionByName, stats))

        is_copy = F.col("codec") != _ORIGINAL
        copy_stats = report.filter(is_copy)
        join_keys = ["table_name", *TABLE_STATS, "checksum"]
        mismatch = copy_stats.join(
            report.filter(~is_copy), join_keys, "left_anti"
        ).first()
        if mismatch:
            raise PublishError(
                f"the {mismatch.codec} copy of {mismatch.table_name} differs from it"
            )
        return copy_stats.drop("checksum")

    def commit(self) -> None:
        """Write a manifest for each codec and commit, replacing the previous publication."""
        write_manifests(self._spark, self._draft.path, self._codecs, list(self._tables))
        self._draft.commit()


def publish_compressed(
    tables: Tables, path: str, codecs: Sequence[str] = tuple(CODEC_FORMATS)
) -> DataFrame:
    """Publish only if every copy passes round-trip validation, and return per-copy statistics."""
    publication = Publication(get_spark_session(tables), path, codecs)
    publication.add(tables)
    stats = publication.verify()
    publication.commit()
    return stats


def read_published(
    spark: SparkSession, path: str, codec: str, schemas: Mapping[str, StructType | str]
) -> dict[str, DataFrame]:
    """Read the tables in ``schemas`` from the current publication's copy for ``codec``."""
    current_path = VersionLog(spark, path).current().path
    return {
        name: read_copy(spark, f"{current_path}/{codec}/{name}", codec, schema)
        for name, schema in schemas.items()
    }
