"""Running array code over texts in pieces of bounded size, and storing what it makes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotlens.llm.kernels.ragged import slice_by_size
from depotlens.runtime.scratch import Stored, store, table_folder
from depotlens.runtime.session import session_setting

Columns = Sequence[np.ndarray | pa.Array | list]

# Array code needs some dozen bytes of memory for each byte of text that it holds at once.
TEXT_CHUNK_BYTES = 1 << 20
# Shards are a few megabytes each, and a task works through up to this many, one at a time.
SHARDS_PER_TASK = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_column(name: str = "text") -> Column:
    """The text as valid UTF-8, and empty where it is null."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        "text"
    )


def word_array(text: Column, word: str) -> Column:
    """The matches of a ``word`` pattern ``[^...]+``, found several times faster by their gaps."""
    return F.array_remove(F.split(text, word.replace("[^", "[")), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_column())


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def pieces(texts: pa.Array, limit: int = TEXT_CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of up to ``limit`` bytes; a longer text stands alone."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def compute_text_columns(
    compute: Callable[[pa.Array], Columns],
    columns: str,
    piece_bytes: int = TEXT_CHUNK_BYTES,
) -> dict[str, Column]:
    """The ``columns`` that ``compute`` gives for each text. Only the text goes to Python."""
    schema = arrow_schema(columns)

    def in_pieces(texts: pa.Array) -> pa.Array:
        parts = [
            record_batch(compute(texts[part]), schema)
            for part in pieces(texts, piece_bytes)
        ]
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    results = F.arrow_udf(in_pieces, columns)(text_column())
    return {name: results[name] for name in schema.names}


def with_text_columns(
    documents: DataFrame,
    compute: Callable[[pa.Array], Columns],
    columns: str,
    piece_bytes: int = TEXT_CHUNK_BYTES,
) -> DataFrame:
    return documents.withColumns(compute_text_columns(compute, columns, piece_bytes))


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    columns: str,
    piece_bytes: int = TEXT_CHUNK_BYTES,
) -> DataFrame:
    """Any number of rows of ``columns`` for each piece of ``rows``, whose text is never null."""
    schema = arrow_schema(columns)

    def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch["text"], piece_bytes):
                yield record_batch(compute(batch[part]), schema)

    in_pieces.__name__ = compute.__name__
    return rows.mapInArrow(in_pieces, columns)


def map_groups(
    groups: GroupedData, compute: Callable[[pa.Table], Columns], columns: str
) -> DataFrame:
    """Any number of rows of ``columns`` for each group. The caller keeps the groups bounded."""
    schema = arrow_schema(columns)

    def whole_group(group):
        return pa.Table.from_batches([record_batch(compute(group), schema)])

    whole_group.__name__ = compute.__name__
    return groups.applyInArrow(whole_group, columns)


def save(
    rows: DataFrame, options: Mapping[str, str] | None = None, **figures: str
) -> Stored:
    """Store a table compactly in the shared folder, and free the shuffle files that made it."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return store(rows, {"compression": "zstd", **(options or {})}, **figures)


def save_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Store a table in the shared folder so that later joins on ``key`` need not shuffle it.

    There is a bucket for each partition that the rows come in. Spark keeps such a layout only for
    tables of its catalog, so the table is listed there until the plan that reads it has been made.
    """
    spark = rows.sparkSession
    folder = table_folder(rows.sparkSession, "buckets")
    name = folder.name.replace("-", "_")
    most = spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    count = min(
        max(rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism),
        int(most),
    )
    writer = rows.repartition(count, key).write.bucketBy(count, key).sortBy(key)
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        writer.saveAsTable(name, "parquet", path=folder.full_path, compression="zstd")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def default_partition_count(rows: DataFrame) -> int:
    """The tasks of an ordinary shuffle, and at least one for each core."""
    spark = rows.sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, spark.sparkContext.defaultParallelism)


def in_shards(rows: DataFrame, count: int, *keys: str) -> GroupedData:
    """The rows in ``count`` groups by the hash of their keys, dealt evenly over tasks."""
    tasks = min(count, max(default_partition_count(rows), -(-count // SHARDS_PER_TASK)))
    shard = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
    return (
        rows.withColumn("shard", shard).repartitionById(tasks, "shard").groupBy("shard")
    )


def shard_count(table: Stored, figure: str, per_shard: int) -> int:
    """How many shards keep a measured total to about ``per_shard`` each, and all cores busy."""
    return max(
        -(-(table[figure] or 0) // per_shard),
        table.spark.sparkContext.defaultParallelism,
    )
