"""Write pages as WARC files and read arbitrary WARC files as complete captures.

A crawler stores one fetch as several records, which are linked by ``WARC-Concurrent-To`` and may be
in different files. ``read_records`` returns one row per record, ``assemble_captures`` joins them
into one nested row per fetch, and ``resolve_revisits`` looks up deduplicated payloads. All I/O uses
Spark's built-in readers and writers, so it works on any file system and task retries do not
produce duplicate output.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import string
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import TypeVar
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotlens.llm.batches import pieces, save, text_column
from depotlens.llm.kernels.records import (
    RECORD_END,
    Fields,
    Records,
    compress_record,
    parse_fields,
    parse_records,
    parse_stream,
    split_http_message,
)
from depotlens.operators.skew import splittable
from depotlens.runtime.files import Folder

T = TypeVar("T")

CAPTURE_TYPES = ("response", "revisit", "resource")
# The standard WARC profile for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
RECORD_COLUMNS = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, "
    "target_uri string, date string, archive string, position long, http_head string, "
    "fields array<struct<name: string, value: string>>, declared_digest string, "
    "payload_bytes long, payload_sha256 string, payload binary"
)
# Rows with the same payload are salted across this many join keys to limit skew.
SALT_BUCKETS = 1024
BATCH_BYTES = 4 << 20


def _salt(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SALT_BUCKETS))


def _batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the canonical page for each duplicated payload.

    Finding originals shuffles only digests, with at most ``SALT_BUCKETS`` rows per window.
    """
    original = F.min(F.struct(F.isnull("page_id"), "page_id", "key", "url")).alias(
        "original"
    )
    window = Window.partitionBy("digest")
    duplicates = (
        pages.where(F.octet_length("text") >= min_bytes)
        .groupBy("digest", "salt")
        .agg(original, F.count("*").alias("n"))
        .withColumns(
            {"original": F.min("original").over(window), "n": F.sum("n").over(window)}
        )
        .where("n > 1")
        .selectExpr("digest", "salt", "struct(original.key, original.url) AS original")
    )
    return pages.join(save(duplicates).rows, ["digest", "salt"], "left")


def _record_id(key: str, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type}:{key}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or UNKNOWN_URI, safe=string.punctuation)


def _build_capture_records(
    page: dict, date: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header, block) for a page's request, response or revisit, and metadata records."""
    uri = _encode_uri(page["url"])
    original = page["original"]
    ids = {
        record_type: _record_id(page["key"], record_type)
        for record_type in ("request", "response", "metadata")
    }

    def build_header(
        record_type: str, content_type: str, concurrent_to: str | None = None
    ) -> dict[str, str]:
        link = {"WARC-Concurrent-To": ids[concurrent_to]} if concurrent_to else {}
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": ids[record_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
            **link,
        }

    request = f"GET {uri.partition('#')[0]} HTTP/1.0\r\n\r\n"
    yield build_header("request", "application/http; msgtype=request"), request.encode()

    payload = page["text"].encode()
    http_head = "HTTP/1.0 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_head += f"Content-Length: {len(payload)}\r\n\r\n"
    fields = build_header(
        "response", "application/http; msgtype=response", concurrent_to="request"
    )
    fields["WARC-Payload-Digest"] = f"sha256:{page['digest']}"
    if original and original["key"] != page["key"]:
        payload = b""
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["key"], "response"),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    yield fields, http_head.encode() + payload

    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    yield build_header(
        "metadata", "application/warc-fields", concurrent_to="response"
    ), metadata.encode()


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
    level: int = 1,
) -> None:
    """Write (page_id, url, html) rows as ``.warc.gz`` files to the new directory ``path``.

    Each row produces a request, a response with the UTF-8 html, and a metadata record with its
    ``page-id``, all dated ``captured_at`` (default: now). Duplicate payloads of at least
    ``min_revisit_bytes`` are stored on the page with the lowest id; the others become revisits.
    Files roll over at ``archive_bytes``, and each record is compressed separately at ``level``.

    Null html is written as empty, and long html is never truncated. A null or empty url becomes
    ``about:blank``, and invalid URI characters are percent-encoded. Null ids sort last, and ties on
    id are broken by a hash. Duplicate rows produce duplicate records. Other columns are ignored,
    and empty input produces a directory with no records.
    """
    date = f"{(captured_at or dt.datetime.now()).astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    keyed_pages = (
        pages.select(F.col("page_id").cast("long"), "url", text_column("html"))
        .withColumn("url", F.make_valid_utf8(F.col("url").cast("string")))
        .withColumn("digest", F.sha2("text", 256))
        .withColumn("key", F.sha1(F.to_json(F.struct("page_id", "url", "digest"))))
        .withColumn("salt", _salt("key"))
    )

    def compress_page(page: dict) -> bytes:
        return b"".join(
            compress_record(*record, level)
            for record in _build_capture_records(page, date)
        )

    def pack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice] for batch in batches for row_slice in pieces(batch["text"])
        )
        compressed_pages = (
            compress_page(page) for chunk in chunks for page in chunk.to_pylist()
        )
        for archive in _batch_by_size(compressed_pages, len, archive_bytes):
            yield pa.record_batch(
                {"content": [b"".join([*archive[:-1], archive[-1][:-1]])]}
            )

    # The text writer preserves raw bytes; its line separator restores the zero byte stripped above.
    archives = _with_originals(keyed_pages, min_revisit_bytes).mapInArrow(
        pack_archives, "content binary"
    )
    writer = archives.selectExpr("string(content)").write.option("maxRecordsPerFile", 1)
    writer.text(path, compression="none", lineSep="\0")
    for name in Folder(pages.sparkSession, path).entries():
        if name.endswith(".txt"):
            destination = Folder(
                pages.sparkSession, f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )
            Folder(pages.sparkSession, f"{path}/{name}").move_to(destination)


def _record_row(header: Fields, block: bytes) -> dict:
    def get_field(name: str) -> str | None:
        return header.get(name, [None])[0]

    content_type = (get_field("content-type") or "").lower()
    http_head = None
    fields = None
    if content_type.startswith("application/http"):
        http_head, block = split_http_message(block)
    elif content_type.startswith("application/warc-fields"):
        fields = [
            (name, value)
            for name, values in parse_fields(block).items()
            for value in values
        ]
    return {
        "record_id": get_field("warc-record-id"),
        "record_type": (get_field("warc-type") or "").lower() or None,
        "concurrent_to": header.get("warc-concurrent-to", []),
        "refers_to": get_field("warc-refers-to"),
        "target_uri": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "http_head": http_head,
        "fields": fields,
        "declared_digest": get_field("warc-payload-digest"),
        "payload_bytes": len(block),
        "payload_sha256": hashlib.sha256(block).hexdigest(),
        "payload": block,
    }


def _parse_whole_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Records]]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield path.as_py(), parse_records(content.as_py())


def _parse_streamed_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Records]]:
    """Parse raw chunks from Spark's text reader, which reads each gzip file in order in one task.

    The reader splits at every possible record end; record lengths determine the actual boundaries.
    """
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["file_path"], batch["content"])
    )
    for uri, file_chunks in groupby(chunks, itemgetter(0)):
        yield unquote(uri.as_py()), parse_stream(
            RECORD_END + chunk.as_py() for _, chunk in file_chunks
        )


def read_records(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    without: Collection[str] = (),
    stream_above_bytes: int = 64 << 20,
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files as one ``RECORD_COLUMNS`` row per record.

    ``position`` is the zero-based index within the file. HTTP messages are split into ``http_head``
    and ``payload``; size and SHA-256 are computed on the payload as stored. ``fields`` holds the
    parsed metadata block. Columns in ``without`` are pruned in the parser, which is cheaper than
    dropping them later. A task holds one raw file in memory and decompresses it record by record.
    A ``.warc.gz`` file over ``stream_above_bytes`` is streamed instead, so it can be any size.

    A truncated or corrupt file raises an error. With ``strict=False``, the records before the error
    are returned, followed by a ``damaged`` record with the reason in ``fields``. That mode disables
    streaming, because Spark's reader cannot report corruption and continue.
    """
    spark_schema = StructType(
        [c for c in StructType.fromDDL(RECORD_COLUMNS) if c.name not in without]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(archive: str, records: Records) -> Iterator[dict]:
        location = {"archive": archive, "position": 0}
        try:
            for record in records:
                yield _record_row(*record) | location
                location["position"] += 1
        except ValueError as error:
            if strict:
                raise ValueError(
                    f"{archive}, record {location['position']}: {error}"
                ) from error
            yield {
                "record_type": "damaged",
                "fields": [("reason", str(error))],
                **location,
            }

    def parse_files(files: DataFrame, parser: Callable) -> DataFrame:
        def unpack_archives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for file in parser(batches) for row in iter_rows(*file))
            for row_batch in _batch_by_size(
                rows, lambda row: 1024 + row.get("payload_bytes", 0), BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

        return files.mapInArrow(unpack_archives, spark_schema)

    def scan(
        pattern: str, file_format: str = "binaryFile", **options: str
    ) -> DataFrame:
        return spark.read.load(
            path,
            file_format,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
            **options,
        )

    if not strict:
        return parse_files(
            scan("*.{warc,warc.gz}").select("path", "content"), _parse_whole_files
        )
    whole_files = scan("*.warc").union(
        scan("*.warc.gz").where(F.col("length") <= stream_above_bytes)
    )
    streamed_files = (
        scan("*.warc.gz", "text", lineSep=RECORD_END.decode())
        .where(F.col("_metadata.file_size") > stream_above_bytes)
        .selectExpr("_metadata.file_path", "binary(value) AS content")
    )
    whole_file_records = parse_files(
        whole_files.select("path", "content"), _parse_whole_files
    )
    return parse_files(streamed_files, _parse_streamed_files).union(whole_file_records)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with its ``response`` and lists of ``requests`` and ``metadata``.

    Each record becomes a struct of all columns in ``records``, so drop any that need not be
    shuffled, such as ``payload``. Response, revisit and resource records count as captures.
    Concurrent-to links are treated as bidirectional, and metadata linked to a request is also
    attached to that request's captures.

    A record linked to several captures appears in each; a record linked to none is dropped.
    Captures with no links or no id get empty lists. Duplicate captures each produce a row; other
    records are deduplicated by id, keeping the minimum struct. Lists are sorted.
    """
    materialized = save(records).rows
    record_struct = F.struct(*materialized.columns)
    is_capture = F.col("record_type").isin(*CAPTURE_TYPES)
    captures = materialized.where(is_capture).select(
        F.col("record_id").alias("capture"), record_struct
    )
    captures = captures.toDF("capture", "response")
    related = materialized.where(
        "record_type IN ('request', 'metadata') AND record_id IS NOT NULL"
    )
    related = related.groupBy(F.col("record_id").alias("other")).agg(
        F.min(record_struct)
    )
    related = splittable(related.toDF("other", "record"), "other")

    references = materialized.select(
        "record_id", F.explode("concurrent_to").alias("named")
    )
    links = references.selectExpr(
        "stack(2, record_id, named, named, record_id) AS (capture, other)"
    )
    linked = save(links.distinct().join(related, "other")).rows
    requests = linked.where("record.record_type = 'request'").select("capture", "other")
    metadata = linked.where("record.record_type = 'metadata'").selectExpr(
        "capture AS other", "record"
    )

    def collect_records(record_type: str) -> Column:
        matching_record = F.when(
            F.col("record.record_type") == record_type, F.col("record")
        )
        return F.sort_array(F.collect_list(matching_record))

    records_by_capture = (
        linked.unionByName(requests.join(metadata, "other"))
        .join(
            splittable(captures.select("capture").distinct(), "capture"),
            "capture",
            "left_semi",
        )
        .transform(splittable, "capture")
        .groupBy("capture")
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    list_exprs = (
        f"nvl(array_distinct({name}), array()) AS {name}"
        for name in ("requests", "metadata")
    )
    assembled = captures.join(
        splittable(records_by_capture, "capture"), "capture", "left"
    )
    return assembled.selectExpr("response", *list_exprs)


def metadata_field(name: str) -> Column:
    """Return the first value of the lowercase field ``name`` in a capture's metadata, or null."""
    fields = F.flatten(F.array_compact("metadata.fields"))
    return F.get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, a struct of all columns of the capture that stores each row's payload.

    Non-revisits resolve to themselves, and revisits with a missing original resolve to null. If
    several originals share a record id, the minimum struct is used. The join is salted to limit
    skew, since any fraction of the captures may revisit the same payload.
    """
    materialized = save(captures.drop("original")).rows
    rows = materialized.select(F.struct("*").alias("own"))
    is_revisit = F.col("own.response.record_type").eqNullSafe("revisit")
    revisits = rows.where(is_revisit).withColumns(
        {
            "wanted": F.col("own.response.refers_to"),
            "salt": _salt("own.response.record_id"),
        }
    )
    join_keys = revisits.select("wanted", "salt").distinct()
    originals = (
        join_keys.join(
            rows.where(~is_revisit), F.expr("wanted = own.response.record_id")
        )
        .groupBy("wanted", "salt")
        .agg(F.min("own").alias("original"))
    )
    resolved = revisits.join(originals, ["wanted", "salt"], "left").select(
        "own.*", "original"
    )
    return (
        rows.where(~is_revisit).selectExpr("own.*", "own AS original").union(resolved)
    )
