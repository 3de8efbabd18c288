"""Test loading sources and parsing downloaded files. The malformed inputs are synthetic."""

import gzip

import pytest

from depotlens.plans.ingest.loading import attach_sources
from depotlens.sources.catalog import SourceError, Sources, SourceSpec
from depotlens.sources.listings import read_listing
from depotlens.sources.markup import scan_document
from depotlens.sources.ratings import HEADER, parse_ratings, read_ratings_file
from depotlens.sources.schemas import WAREHOUSE_SOURCES
from tests.archives import DOCUMENTS, RATINGS_LINES, SMALL_ARCHIVE
from tests.support import assert_rows_equal, create_df, rows_of


def test_source_columns_are_resolved_by_name_in_any_format(
    spark, small_folder, tmp_path
):
    (tmp_path / "mods.json").write_text(
        '{"x": 1, "dist_id": 7, "mod_vers": 1.10, "mod_name": ""}'
    )
    (tmp_path / "ratings.csv").write_text("rating,review_count,distribution,seq\n")
    source_overrides = {
        "src_mods": SourceSpec(str(tmp_path / "mods.json"), "json"),
        "src_ratings": SourceSpec(str(tmp_path / "ratings.csv"), "csv"),
    }
    profile_df = attach_sources(spark, small_folder, **source_overrides)

    tables = SMALL_ARCHIVE | {"src_mods": [("", "1.10", 7)], "src_ratings": []}
    expected = [
        (
            name,
            column,
            dtype,
            len(tables[name]),
            sum(row[i] is not None for row in tables[name]),
        )
        for name, columns in WAREHOUSE_SOURCES.items()
        for i, (column, dtype) in enumerate(columns.items())
    ]
    assert_rows_equal(profile_df, expected)
    catalog_sources = Sources(spark, {"src_mods": SourceSpec("src_mods", "table")})
    assert rows_of(catalog_sources["src_mods"]) == tables["src_mods"]


def test_source_with_missing_column_is_rejected(spark):
    sources = Sources(
        spark,
        {"src_auths": create_df(spark, [(1, "A")], "auth_id bigint, handle string")},
    )
    with pytest.raises(SourceError, match="fullname"):
        sources["src_auths"]


def test_parse_ratings(spark):
    lines = [
        (n, "ratings", line) for n, line in enumerate([*RATINGS_LINES, "", HEADER])
    ]
    parsed_df = parse_ratings(
        create_df(spark, lines, "line_id bigint, listing string, line string")
    )
    expected = [
        (n, *(fields or (None, None, None)), fields is None)
        for n, fields in enumerate(RATINGS_LINES.values())
    ]
    assert_rows_equal(parsed_df, expected)


def test_strict_mode_rejects_file_with_one_malformed_line(spark, tmp_path):
    (tmp_path / "good.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nApp,4.50,3\n".encode())
    )
    (tmp_path / "bad.csv").write_text(f'{HEADER}\n"App,4.5,3\nLib,4.0,1\n')
    valid_df = read_ratings_file(spark, str(tmp_path / "good.csv.gz"))
    assert rows_of(valid_df.drop("line_id")) == [("App", "4.50", 3, False)]
    with pytest.raises(SourceError, match="1 malformed"):
        read_ratings_file(spark, str(tmp_path / "bad.csv"))


def test_line_ids_preserve_file_order_across_splits(spark, tmp_path):
    lines = ["x" * (i % 7) for i in range(300)]
    (tmp_path / "listing.txt").write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "250")
    listing_df = read_listing(session, str(tmp_path / "listing.txt"), "authors")
    rows = sorted(rows_of(listing_df))
    assert listing_df.rdd.getNumPartitions() > 3
    assert [row[2] for row in rows] == lines
    assert len({row[0] for row in rows}) == len(lines)


@pytest.mark.parametrize("case", DOCUMENTS, ids=range(len(DOCUMENTS)))
def test_scan_document(case):
    fmt, text, meta, meta_license, requirements = case
    expected = {
        "meta": meta,
        "meta_license": meta_license,
        "requirements": requirements,
    }
    assert scan_document(fmt, text) == expected
