"""Tests for WARC round trips and for assembling captures from records in any layout."""

import datetime as dt
import gzip
import hashlib
import random
import zlib

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from depotlens.llm import queries, warc
from depotlens.llm.kernels import records
from depotlens.runtime.session import session_setting
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    create_arrow_table,
    assert_matches_sql_definition,
    assert_rows_equal,
    create_df,
    rows_of,
)

COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}
SCHEMA = ", ".join(map(" ".join, COLUMNS.items()))
RNG = random.Random(8)
COMMON_TEXT = generate_text(RNG)
# Synthetic test data: a page that looks like a WARC record, and a URL that attempts header injection.
EMBEDDED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
HTML = [
    *EDGE_CASE_TEXTS,
    EMBEDDED_WARC_RECORD,
    *["é" * 50] * 2,
    *["e" * 99] * 2,
    *[COMMON_TEXT] * 30,
]
HTML += [generate_text(RNG) for _ in range(40)]
PAGES = [(100 - n, f"http://example.org/{n}#top", html) for n, html in enumerate(HTML)]
PAGES += [
    (-1, None, COMMON_TEXT),
    (200, "", "x"),
    (201, "http://example.org/ä b\r\nWARC-Type: x", "y"),
]


def record(record_type, record_id, *concurrent_ids, block=b"", more=""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *([f"WARC-Record-ID: <{record_id}>"] if record_id else []),
    ]
    lines += [
        f"WARC-Concurrent-To:\r\n  <{concurrent_id}>"
        for concurrent_id in concurrent_ids
    ]
    header = "\r\n".join(lines) + f"\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_report_matches_sql_definition(spark, data_dir, tmp_path):
    pq.write_table(create_arrow_table(PAGES, COLUMNS), tmp_path / "pages.parquet")
    for folder in (tmp_path, data_dir / "sf0.01"):
        assert_matches_sql_definition(
            queries.archived_pages(spark, str(folder)), folder, "archived_pages"
        )


def test_payloads_round_trip_through_size_limited_files_with_one_member_per_record(
    spark, tmp_path
):
    rows = [*PAGES, PAGES[-3], PAGES[20], (None, "n", COMMON_TEXT), (None, None, None)]
    rows += [(300, "a", "tied " * 30), (300, "b", "tied " * 30)]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "text", "digest", "key", "original"
    )
    path = tmp_path / "crawl"
    crawl_time = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
    warc.write_archives(pages_df, str(path), crawl_time, archive_bytes=20_000)

    files = [list(members(file.read_bytes())) for file in path.glob("*.warc.gz")]
    assert len(files) > 4 and sum(map(len, files)) == 3 * len(rows)
    for member in (member for file in files for member in file):
        header, _, block = member.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T12:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))

    captures_df = warc.assemble_captures(warc.read_records(spark, str(path)))
    actual = warc.resolve_revisits(captures_df).select(
        warc.metadata_field("page-id").cast("long"),
        "original.response.payload",
        "response.record_type",
        "requests.record_type",
        "metadata.record_type",
    )
    actual = rows_of(actual)
    assert_rows_equal(
        [(r[0], bytes(r[1])) for r in actual],
        [(k, (h or "").encode()) for k, _, h in rows],
    )
    assert all(row[3:] == (["request"], ["metadata"]) for row in actual)
    assert [
        row[0] for row in actual if row[1:3] == (COMMON_TEXT.encode(), "response")
    ] == [-1, -1]
    assert sorted(row[2] for row in actual if row[0] == 300) == ["response", "revisit"]


def test_links_resolve_bidirectionally_across_files_and_through_requests(
    spark, tmp_path
):
    first_records = [
        record("warcinfo", "info"),
        record("request", "ask-a", "a"),
        record("response", "b", "ask-b", "gone"),
        record("metadata", "on-both", "a", "b", "ask-b"),
        record("metadata", "on-ask-b", "ask-b"),
        record("request", "unanswered"),
        record("revisit", "lost", more="WARC-Refers-To: <elsewhere>\r\n"),
    ]
    second_records = [
        record("response", "a", "ask-a", block=b"body"),
        record("request", "ask-b"),
        record("request", "ask-b"),
        record("resource", None),
        record("revisit", "again", more="WARC-Refers-To: <a>\r\n"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))
    (tmp_path / "index.txt").write_text("no archive")
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    fields = ("response", "requests", "metadata", "original.response")
    assert_rows_equal(
        warc.resolve_revisits(captures_df).select(
            [f"{field}.record_id" for field in fields]
        ),
        [
            ("<a>", ["<ask-a>"], ["<on-both>"], "<a>"),
            ("<b>", ["<ask-b>"], ["<on-ask-b>", "<on-both>"], "<b>"),
            ("<again>", [], [], "<a>"),
            ("<lost>", [], [], None),
            (None, [], [], None),
        ],
    )


VALID_RECORD = record("resource", "r", block=b"0123456789")
# Synthetic test data: archives whose second record is corrupt.
CORRUPT_ARCHIVES = [
    VALID_RECORD + VALID_RECORD[:-9],
    VALID_RECORD + VALID_RECORD[:20],
    VALID_RECORD + b"junk",
]
CORRUPT_ARCHIVES += [gzip.compress(VALID_RECORD) + gzip.compress(VALID_RECORD)[:30]]


def test_corrupt_records_raise_or_are_flagged(spark, tmp_path):
    for file_index, content in enumerate(CORRUPT_ARCHIVES):
        (tmp_path / f"{file_index}.warc").write_bytes(content)
    records_df = warc.read_records(spark, str(tmp_path), strict=False)
    digest = hashlib.sha256(b"0123456789").hexdigest()
    expected = [("resource", 0, digest), ("damaged", 1, None)] * len(CORRUPT_ARCHIVES)
    assert_rows_equal(
        records_df.select("record_type", "position", "payload_sha256"), expected
    )
    with pytest.raises(PythonException, match=r"\.warc, record 1"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(3)
    endings = [b"", b"\r", b"\r\n", b"\r\n\r", b"\r\n\r\n", b"\xef\xbb\xbf\xff\0"]
    endings.append(EMBEDDED_WARC_RECORD.encode())
    blocks = [
        bytes(rng.choices(b"\r\n\r\n\xc3a", k=rng.randrange(9000))) for _ in range(300)
    ]
    expected = []
    for file_index, ending in enumerate(endings):
        payloads = [*blocks[file_index::7], rng.randbytes(200_000), *endings, ending]
        serialized = [
            record("resource", f"{file_index}-{n}", block=block)
            for n, block in enumerate(payloads)
        ]
        compressed = map(
            gzip.compress, serialized if file_index % 2 else [b"".join(serialized)]
        )
        (tmp_path / f"crawl {file_index}.warc.gz").write_bytes(b"".join(compressed))
        expected += [
            (f"<{file_index}-{n}>", n, block) for n, block in enumerate(payloads)
        ]
    (tmp_path / "plain.warc").write_bytes(VALID_RECORD * 20)
    (tmp_path / "small.warc.gz").write_bytes(gzip.compress(VALID_RECORD))
    expected += [("<r>", position, b"0123456789") for position in (0, *range(20))]

    streamed_df = warc.read_records(spark, str(tmp_path), stream_above_bytes=1000)
    assert_rows_equal(streamed_df.select("record_id", "position", "payload"), expected)
    assert_rows_equal(streamed_df, rows_of(warc.read_records(spark, str(tmp_path))))


def test_payload_size_is_reported_when_payload_is_excluded(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(VALID_RECORD)
    pruned_df = warc.read_records(spark, str(tmp_path), without=("payload", "date"))
    expected_df = warc.read_records(spark, str(tmp_path)).drop("payload", "date")
    assert pruned_df.dtypes == expected_df.dtypes and rows_of(pruned_df) == rows_of(
        expected_df
    )
    assert pruned_df.first().payload_bytes == 10


def test_archive_exceeding_binary_file_limit_is_streamed(spark, tmp_path):
    (tmp_path / "large.warc.gz").write_bytes(gzip.compress(VALID_RECORD) * 500)
    with session_setting(spark, "spark.sql.sources.binaryFile.maxLength", "1000"):
        assert (
            warc.read_records(spark, str(tmp_path), stream_above_bytes=1000).count()
            == 500
        )


@pytest.mark.parametrize(
    "content",
    [*map(gzip.compress, CORRUPT_ARCHIVES[:-1]), CORRUPT_ARCHIVES[-1]],
    ids=len,
)
def test_streamed_read_detects_corruption(spark, tmp_path, content):
    (tmp_path / "damaged.warc.gz").write_bytes(content)
    with pytest.raises((PythonException, Py4JJavaError), match="damaged.warc.gz"):
        warc.read_records(spark, str(tmp_path), stream_above_bytes=0).collect()
    records_df = warc.read_records(
        spark, str(tmp_path), strict=False, stream_above_bytes=0
    )
    assert_rows_equal(
        records_df.select("record_type", "position"), [("resource", 0), ("damaged", 1)]
    )


def test_oversized_compressed_record_ends_with_zero_byte():
    block = b"x" * (records.MEMBER_BYTES + 1000)
    compressed = records.compress_record({"WARC-Type": "resource"}, block, 1)
    assert compressed[-1] == 0 and [
        parsed for _, parsed in records.parse_records(compressed)
    ] == [block]


def test_report_handles_empty_input(spark, tmp_path):
    pq.write_table(create_arrow_table([], COLUMNS), tmp_path / "pages.parquet")
    assert_matches_sql_definition(
        queries.archived_pages(spark, str(tmp_path)), tmp_path, "archived_pages"
    )
