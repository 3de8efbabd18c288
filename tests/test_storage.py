"""Test that obsolete and uncommitted outputs are found from storage alone, even across processes."""

import subprocess
import sys
from pathlib import Path

from depotlens import cli
from depotlens.plans.warehouse import build, storage
from depotlens.sinks.snapshot import read_snapshot
from tests.archives import SMALL_WAREHOUSE
from tests.support import assert_rows_equal, create_df, rows_of

ROWS = sum(map(len, SMALL_WAREHOUSE.values()))
OUTPUT_FORMATS = ("snapshot", "bzip2", "gzip", "zstd")
# The subprocess completes a rebuild, starts another, and kills its JVM after writing one table.
SUBPROCESS_SCRIPT = """
import os, sys
from depotlens.plans.warehouse import build
from depotlens.runtime.session import build_session

sources, output, shared = sys.argv[1:]
settings = {"spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "1"}
settings["spark.driver.extraJavaOptions"] = "-XX:TieredStopAtLevel=1"
spark = build_session("earlier", "local[2]", settings)
built = build.rebuild(spark, sources, output, quiet=True)
assert built.written and not built.obsolete
build.Release(spark, output, None).add({"author": built.tables["author"]})
os.kill(spark._jvm.ProcessHandle.current().pid(), 9)
os._exit(0)
"""


def read_file_contents(*directories):
    files = (
        file
        for directory in directories
        for file in Path(directory).rglob("*")
        if file.is_file()
    )
    return {file: file.read_bytes() for file in files}


def sizes(directory, pattern="part-*"):
    return {
        file: file.stat().st_size
        for file in Path(directory).rglob(pattern)
        if file.is_file()
    }


def get_listed_file_sizes(spark, output_dir):
    rows = read_snapshot(spark, output_dir / "freeable")["freeable"].collect()
    assert len(rows) == len({row.path for row in rows})
    return {Path(row.path.removeprefix("file:")): row.bytes for row in rows}


def test_rebuild_reports_stale_outputs_from_another_process(
    spark, small, small_folder, tmp_path_factory
):
    output_dir = tmp_path_factory.mktemp("an output")
    repo_root = Path(__file__).parents[1]
    args = [small_folder, output_dir, spark.conf.get("spark.checkpoint.dir")]
    subprocess.run(
        [sys.executable, "-c", SUBPROCESS_SCRIPT, *args], cwd=repo_root, check=True
    )
    result = build.rebuild(spark, small, str(output_dir), quiet=True)

    old_snapshot, uncommitted, old_exports = result.obsolete
    assert Path(old_snapshot.path) == min(output_dir.glob("warehouse/v*"))
    assert Path(old_exports.path) == min(output_dir.glob("published/archive/v*"))
    assert (
        Path(spark.conf.get("spark.checkpoint.dir")) in Path(uncommitted.path).parents
    )
    assert [(entry.status, list(entry.parts)) for entry in result.obsolete] == [
        ("obsolete", sorted(SMALL_WAREHOUSE)),
        ("unfinished", ["author"]),
        ("obsolete", list(OUTPUT_FORMATS[1:])),
    ]
    for entry in result.obsolete:
        assert (
            sum(sizes(entry.path).values()) <= sum(entry.parts.values()) <= entry.bytes
        )
        assert entry.bytes in [
            sum(sizes(entry.path, pattern).values()) for pattern in ("*", "[!.]*")
        ]

    audited_dirs = output_dir / "warehouse", output_dir / "published", uncommitted.path
    contents_before = read_file_contents(*audited_dirs)
    assert cli.main(["audit", str(output_dir)]) == 0
    assert read_file_contents(*audited_dirs) == contents_before
    reclaimable_sizes = {
        file: size
        for entry in result.obsolete
        for file, size in sizes(entry.path).items()
    }
    assert get_listed_file_sizes(spark, output_dir) == reclaimable_sizes

    report_df = storage.audit_storage(spark, output_dir, keep=2).report.drop(
        "files", "bytes"
    )
    statuses = {1: "kept", 3: "current"}
    expected_committed = [
        (version, fmt, statuses[version], ROWS)
        for version in statuses
        for fmt in OUTPUT_FORMATS
    ]
    assert_rows_equal(
        report_df, [*expected_committed, (2, "snapshot", "unfinished", None)]
    )
    assert get_listed_file_sizes(spark, output_dir) == sizes(uncommitted.path)


def test_audit_attributes_exports_to_their_build_when_other_builds_skip_publishing(
    spark, tmp_path
):
    assert rows_of(storage.audit_storage(spark, tmp_path).report) == []
    for row_count, publication in enumerate([None, "weekly", None], start=1):
        authors_df = create_df(
            spark, [("A", "")] * row_count, "author string, name string"
        )
        build.release({"author": authors_df}, str(tmp_path), publication, keep=None)
    expected_snapshots = [
        (n, "snapshot", "current" if n == 3 else "obsolete", n) for n in (1, 2, 3)
    ]
    assert_rows_equal(
        storage.audit_storage(spark, tmp_path).report.drop("files", "bytes"),
        expected_snapshots + [(2, codec, "current", 2) for codec in OUTPUT_FORMATS[1:]],
    )
