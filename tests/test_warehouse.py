"""Test the warehouse rebuild end to end on a small archive with known expected rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from depotlens import cli
from depotlens.operators.constraints import validate
from depotlens.operators.tables import LAYOUTS
from depotlens.plans.warehouse import assembly, build, recovery
from depotlens.sinks.publish import read_published
from depotlens.sinks.snapshot import read_snapshot
from depotlens.sinks.versions import VersionLog
from tests.archives import SMALL_WAREHOUSE
from tests.support import assert_rows_equal, rows_of


def stored_rows(spark, output_dir, table_name):
    """Return a table's rows from the current snapshot, in part-file order."""
    table_dir = (
        Path(VersionLog(spark, build.snapshot_path(output_dir)).current().path)
        / table_name
    )
    part_files = sorted(table_dir.glob("part-*"))
    return [
        tuple(row.values())
        for file in part_files
        for row in pq.read_table(file).to_pylist()
    ]


@pytest.fixture(scope="module")
def runs(spark, background, small, tmp_path_factory):
    def run_job(job, output_dir, archive=small, **options):
        return output_dir, job(spark, archive, str(output_dir), **options).collect()

    def submit_job(job, **options):
        return background(run_job, job, tmp_path_factory.mktemp("output"), **options)

    null_names_df = small["src_auths"].selectExpr(
        "auth_id", "handle", "string(NULL) AS fullname"
    )
    duplicate_testers_df = small["src_testers"].union(small["src_testers"])
    invalid_archive = small.replace(
        src_auths=null_names_df, src_testers=duplicate_testers_df
    )
    return {
        "invalid": submit_job(build.build_warehouse, archive=invalid_archive),
        "accepted": submit_job(
            recovery.reject_invalid_build, closed_statuses=["rejected"]
        ),
        "published": submit_job(build.publish_compressed),
    }


def test_cli_rebuild_writes_publishes_and_logs(
    spark, runs, small_folder, tmp_path, caplog
):
    assert (
        cli.main(["rebuild", str(small_folder), str(tmp_path), "--publish", "nightly"])
        == 0
    )

    schemas = {name: layout.schema for name, layout in LAYOUTS.items()}
    published_tables = read_published(
        spark, build.publication_path(tmp_path, "nightly"), "bzip2", schemas
    )
    for name, expected in SMALL_WAREHOUSE.items():
        assert stored_rows(spark, tmp_path, name) == expected
        assert_rows_equal(published_tables[name], expected)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "published",
        "warehouse",
    ]
    assert "distributions=5, with_uploaded=2, with_meta=2, with_rating=1" in caplog.text
    assert "table_name=requires, row_count=9" in caplog.text
    assert "source=uploads, newest=259199" in caplog.text


def test_cli_lists_and_runs_jobs(spark, small_folder, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "check_foreign_keys" in capsys.readouterr().out
    assert (
        cli.main(["run", "check_foreign_keys", str(small_folder), str(tmp_path)]) == 0
    )
    expected_violations = [
        ("module", "distribution", "Orphan", 1),
        ("dependency", "dependency", "Orphan", 1),
        ("requires", "module", "Missing", 1),
    ]
    assert_rows_equal(
        read_snapshot(spark, tmp_path / "result")["result"], expected_violations
    )


def test_invalid_build_reports_violations_and_leaves_no_output(runs):
    output_dir, report = runs["invalid"].result()
    violations = {row.table_name: (row.null_rows, row.repeated_keys) for row in report}
    assert violations == dict.fromkeys(LAYOUTS, (0, 0)) | {
        "author": (3, 0),
        "distribution": (0, 1),
    }
    assert not any(row.written for row in report)
    assert list(output_dir.iterdir()) == []


def test_valid_build_replaces_previous_snapshot(spark, runs):
    output_dir, report = runs["accepted"].result()
    assert all(row.accepted and row.stored_rows == row.candidate_rows for row in report)
    assert [row[0] for row in stored_rows(spark, output_dir, "ticket")] == [1, 2, 4]


def test_publish_reports_metrics_for_each_export(runs):
    _, report = runs["published"].result()
    assert len(report) == 18
    for row in report:
        values = [
            value
            for expected_row in SMALL_WAREHOUSE[row.table_name]
            for value in expected_row
        ]
        assert row.row_count == len(SMALL_WAREHOUSE[row.table_name])
        assert (row.null_values, row.empty_values) == (
            values.count(None),
            values.count(""),
        )
        assert row.text_length == sum(
            len(value) for value in values if isinstance(value, str)
        )
        assert row.bytes > 0


def test_ratings_are_optional(small):
    unrated_df = assembly.enrich_distributions(small, ratings=False)
    assert set(rows_of(unrated_df.select("rating", "ratings"))) == {(None, 0)}


def test_uniqueness_check_treats_null_keys_as_equal(spark):
    values_sql = (
        "VALUES ('A', 'M', '0', NULL), ('A', 'M', '1', NULL), ('A', 'M', NULL, 'build')"
    )
    requires_df = spark.sql(values_sql).toDF(*LAYOUTS["requires"].columns)
    assert rows_of(validate({"requires": requires_df}, LAYOUTS)) == [
        ("requires", 3, 2, 1)
    ]
