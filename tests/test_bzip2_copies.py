"""Tests that large bzip2 exports use the native library and match the lines Spark would write."""

import bz2
import gzip

import pytest

from depotlens.runtime.scratch import materialize
from depotlens.sinks import bzip2, publish
from tests.support import assert_rows_equal, create_df, rows_of


def test_large_table_is_compressed_natively_and_splittable(spark, tmp_path):
    session, row_count = spark.newSession(), 80_000
    session.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    source_df = session.range(0, row_count, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 256) AS sum"
    )
    source_df.write.parquet(f"{tmp_path}/a table")
    df = session.read.parquet(f"{tmp_path}/a table")
    report_df = publish.publish_compressed({"t": df}, tmp_path / "copies", ["bzip2"])
    assert_rows_equal(
        report_df.drop("bytes"), [("t", "bzip2", row_count, 0, 0, 64 * row_count)]
    )

    files = sorted(
        tmp_path.glob("copies/*/bzip2/t/part-*"), key=lambda file: file.stat().st_size
    )
    assert all(file.name.endswith(".json.bz2") for file in files)
    compressed = files[-1].read_bytes()
    text = bz2.decompress(compressed)
    assert text.count(b"\n") == row_count
    assert compressed.startswith(bz2.compress(text))
    published_df = publish.read_copy(session, str(files[-1]), "bzip2", df.schema)
    assert published_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("kept", ["true", "false"])
def test_bzip2_and_gzip_exports_have_identical_lines(
    spark, tmp_path, monkeypatch, kept
):
    monkeypatch.setattr(bzip2, "NATIVE_ABOVE_BYTES", 0)
    rows = [
        ('"q"\r\n\t\\\0 \U0001f600', 2**63 - 1, 0.1 + 0.2),
        ("", 0, 5e-324),
        (None, None, None),
    ]
    df = create_df(spark, rows + rows[:1], "text string, whole bigint, real double")
    df = df.selectExpr("*", "IF(whole = 0, DATE '1500-03-01', NULL) AS day")
    df = materialize(df.filter(kept))
    publish.publish_compressed({"t": df}, tmp_path)

    def read_decompressed(codec, module):
        files = sorted(tmp_path.glob(f"*/{codec}/t/part-*"))
        return b"".join(module.decompress(file.read_bytes()) for file in files)

    assert read_decompressed("bzip2", bz2) == read_decompressed("gzip", gzip)
    published_df = publish.read_published(spark, tmp_path, "bzip2", {"t": df.schema})[
        "t"
    ]
    assert_rows_equal(published_df, rows_of(df))
