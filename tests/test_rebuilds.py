"""Tests for warehouse rebuilds: logging, retention, restarts, ratings files and deltas."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from depotlens.operators import deltas
from depotlens.operators.tables import LAYOUTS
from depotlens.plans.archive import Archive
from depotlens.plans.warehouse import build, recovery
from depotlens.plans.warehouse.deltas import publish_warehouse_delta
from depotlens.runtime import files, scratch
from depotlens.sinks import versions
from depotlens.sinks.snapshot import read_snapshot, write_snapshot, write_tables
from depotlens.sinks.versions import VersionLog
from depotlens.sources.ratings import read_ratings_file
from tests.archives import SMALL_ARCHIVE, SMALL_WAREHOUSE
from tests.support import assert_rows_equal, create_df, rows_of, write_archive

# A synthetic ratings CSV whose last line is malformed.
RATINGS = [
    "distribution,rating,review_count",
    "Lib,1.0,1",
    "",
    '"Lib","2.5","7"',
    'Leaf,"3',
]


@pytest.fixture(scope="module")
def runs(spark, background, small, small_folder, tmp_path_factory):
    lines = [("ratings", line) for line in RATINGS]
    lines += [
        ("authors", "ANN Ann Other"),
        ("authors", "DEE Dee"),
        ("authors", "BOB Bob Roy"),
    ]
    mirror = write_archive(
        tmp_path_factory.mktemp("mirror"),
        **SMALL_ARCHIVE,
        download_lines=[(number, *line) for number, line in enumerate(lines)],
    )

    def submit_job(job, data):
        output = tmp_path_factory.mktemp("output")
        return background(lambda: (output, job(spark, data, str(output)).collect()))

    return {
        "delta": submit_job(publish_warehouse_delta, mirror),
        "retention": submit_job(recovery.expire_old_builds, small),
        "restart": submit_job(recovery.rebuild_after_stop, small_folder),
    }


def test_rebuild_logs_by_default_and_cleans_up_scratch(
    spark, runs, small_folder, tmp_path, caplog
):
    with scratch.scratch_scope() as scope:
        result = build.rebuild(spark, small_folder, str(tmp_path), publish=None)
        assert not scope.folders and result.report.count() == 6
    assert {title: len(rows) for title, rows in result.figures.items()} == {
        "source age": 4,
        "table": 6,
        "merge coverage": 1,
    }
    assert all(f"{title}: " in caplog.text for title in result.figures)
    assert_rows_equal(result.tables["ticket"], SMALL_WAREHOUSE["ticket"])


def test_rejected_build_writes_nothing_to_object_store(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "CHEAP_RENAME_SCHEMES", ())
    ratings_path = tmp_path / "ratings.csv"
    output = tmp_path / "output"
    ratings_path.write_text("\n".join(RATINGS))
    result = build.rebuild(
        spark, small, str(output), ratings_file=str(ratings_path), quiet=True
    )
    assert (result.written, result.malformed_ratings, result.figures) == (False, 1, {})
    assert result.report.count() == 6 and not output.exists()
    assert_rows_equal(result.tables["module"], SMALL_WAREHOUSE["module"])


@pytest.mark.parametrize("fault", ["ratings", "nameless authors", None])
def test_invalid_build_is_rejected_before_computing_graph_metrics(
    spark, small, tmp_path, fault
):
    class SpyArchive(Archive):
        graph_steps = 0

        def replace(self, **sources):
            return SpyArchive(self.sources.replace(**sources))

        @property
        def graph_metrics(self):
            SpyArchive.graph_steps += 1
            return small.graph_metrics

    archive = SpyArchive(small.sources)
    options = {"check_first": True}
    if fault == "ratings":
        (tmp_path / "ratings.csv").write_text("\n".join(RATINGS))
        options = {"ratings_file": str(tmp_path / "ratings.csv")}
    elif fault:
        archive = archive.replace(
            src_auths=small["src_auths"].withColumn("fullname", F.lit(None))
        )
    result = build.rebuild(
        spark, archive, f"{tmp_path}/out", publish=None, quiet=True, **options
    )
    is_valid = fault is None
    assert (result.written, result.measured, SpyArchive.graph_steps) == (
        is_valid,
        is_valid,
        int(is_valid),
    )
    assert result.report.count() == 6 and (tmp_path / "out").exists() == is_valid
    rows = SMALL_WAREHOUSE["distribution"]
    expected = [(row[0], *(row[-2:] if is_valid else (0, 0))) for row in rows]
    assert result.tables["distribution"].columns == list(
        LAYOUTS["distribution"].columns
    )
    assert_rows_equal(
        result.tables["distribution"]["distribution", "weight", "volatility"], expected
    )


def test_ratings_part_files_are_ordered_by_filename(spark, tmp_path):
    for name, count in (("a", 1), ("b", 300), ("c", 20)):
        (tmp_path / name).write_text("".join(f"{name},1,{n}\n" for n in range(count)))
    lines = [
        row[1:4] for row in sorted(rows_of(read_ratings_file(spark, str(tmp_path))))
    ]
    assert lines == sorted(lines) and len(lines) == 321


def test_storage_contains_only_retained_builds(runs):
    output, report = runs["retention"].result()
    assert len(report) == 72
    for row in report:
        base_count = len(SMALL_WAREHOUSE[row.table_name])
        first_count = base_count + 2 * (row.table_name == "ticket")
        expected = {
            1: (first_count, first_count),
            2: (base_count, first_count + base_count),
            3: (base_count, base_count),
        }[row.run]
        assert (row.current_rows, row.stored_rows, row.others_intact) == (
            *expected,
            True,
        )
    for directory in (build.snapshot_path(output), build.publication_path(output)):
        assert sorted(path.name[:9] for path in Path(directory).glob("[!.]*")) == [
            "unrelated",
            "v00000002",
        ]


def test_restart_leaves_one_complete_snapshot(runs):
    output, report = runs["restart"].result()
    assert {row[:2] for row in report} == {
        (n, len(rows)) for n, rows in SMALL_WAREHOUSE.items()
    }
    assert len(list(output.glob("warehouse/*"))) == 1


@pytest.mark.parametrize("cheap_rename", [True, False])
def test_expiry_deletes_only_own_versions_and_uncommitted_writes(
    spark, tmp_path, monkeypatch, cheap_rename
):
    if not cheap_rename:
        monkeypatch.setattr(files, "CHEAP_RENAME_SCHEMES", ())
    tables = {"t": create_df(spark, [(1,)], "n bigint")}
    log = VersionLog(spark, tmp_path)
    unmanaged_dir = tmp_path / "v00000000-full-0123abcd"
    unmanaged_dir.mkdir()
    (unmanaged_dir / versions.COMMIT_MARKER).touch()
    write_snapshot(tables, tmp_path, {})
    uncommitted = log.begin()
    write_tables(uncommitted, tables, {})
    write_snapshot(tables, tmp_path, {})

    log.expire()
    assert set(tmp_path.iterdir()) == {unmanaged_dir, Path(log.current().path)}
    assert (
        log.obsolete() == [str(unmanaged_dir)] and not Path(uncommitted.path).exists()
    )


def test_deltas_count_duplicates_and_match_null_keys(spark):
    schema = "k string, a bigint, b string"
    keys = ["k"]
    shared_rows = [("same", 1, None), ("twice", 1, "x")]
    before = [
        *shared_rows,
        (None, 1, "x"),
        ("gone", 1, "x"),
        ("swap", 1, "x"),
        ("swap", 2, "y"),
    ]
    after = [
        *shared_rows,
        shared_rows[1],
        (None, None, "x"),
        ("new", 1, "x"),
        ("swap", 2, "x"),
        ("swap", 1, "y"),
    ]
    old_df = create_df(spark, before, schema)
    new_df = create_df(spark, after, schema)
    changed_keys_df = deltas.changed_keys(old_df, new_df, keys)
    assert_rows_equal(
        deltas.describe_changes(old_df, new_df, changed_keys_df, keys),
        [
            (None, 1, 1, ["a"], "update"),
            ("twice", 1, 2, [], "update"),
            ("swap", 2, 2, [], "update"),
            ("gone", 1, 0, [], "delete"),
            ("new", 0, 1, [], "insert"),
        ],
    )
    delta_df = scratch.materialize(deltas.make_delta(new_df, changed_keys_df, keys))
    assert not delta_df.filter("k = 'same'").count()
    assert_rows_equal(
        deltas.apply_delta(deltas.apply_delta(old_df, delta_df, keys), delta_df, keys),
        after,
    )


def test_published_delta_contains_only_changed_rows(spark, runs):
    output, report = runs["delta"].result()
    assert_rows_equal(
        [row[1:] for row in report if row.table_name == "author"],
        [
            ("ANN", None, None, "update", 1, 1, ["name"]),
            ("CY", None, None, "delete", 1, 0, []),
            ("DEE", None, None, "insert", 0, 1, []),
        ],
    )
    assert ("requires", "App", "Lib", "runtime", "delete", 1, 0, []) in map(
        tuple, report
    )
    expected = [("ANN", "Ann Other", False), ("CY", None, True), ("DEE", "Dee", False)]
    assert_rows_equal(read_snapshot(spark, output / "delta")["author"], expected)
