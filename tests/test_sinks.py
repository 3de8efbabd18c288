"""Test that sinks handle interrupted writes, replayed batches and edge-case values."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from depotlens.plans.warehouse import stages, tables
from depotlens.runtime import files, scratch
from depotlens.runtime.scratch import shared_folder
from depotlens.sinks import publish, snapshot
from depotlens.sinks.incremental import AppendTable, KeyedTable
from depotlens.sinks.snapshot import read_snapshot, write_snapshot, write_tables
from depotlens.sinks.versions import VersionLog
from tests.support import assert_rows_equal, create_df, rows_of

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_uses_shared_dir_and_cleanup_preserves_other_entries(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_run_folders", {})
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (shared_dir / "someone-elses").mkdir()
    entries_before = set(shared_dir.iterdir())
    materialized = scratch.store(
        create_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA), total="sum(value)"
    )
    assert materialized["total"] == 3
    assert (
        shared_dir in Path(materialized.folder.path).parents
        and set(shared_dir.iterdir()) > entries_before
    )
    scratch.clear_scratch()
    assert set(shared_dir.iterdir()) == entries_before


@pytest.mark.parametrize("cheap_rename", [True, False])
def test_uncommitted_snapshot_is_not_visible_to_readers(
    spark, tmp_path, monkeypatch, cheap_rename
):
    if not cheap_rename:
        monkeypatch.setattr(files, "CHEAP_RENAME_SCHEMES", ())
    (tmp_path / "notes.txt").write_text("not ours")
    old_df = create_df(spark, [("old", 1)], KEY_VALUE_SCHEMA)
    new_df = create_df(spark, [("new", 2)], KEY_VALUE_SCHEMA)
    log = VersionLog(spark, tmp_path)
    old_snapshot = write_snapshot({"a": old_df, "b": old_df}, tmp_path, {})

    write_tables(log.begin(), {"a": new_df}, {})
    assert rows_of(read_snapshot(spark, tmp_path)["a"]) == [("old", 1)]

    write_snapshot({"b": new_df}, tmp_path, {})
    assert {
        name: rows_of(df) for name, df in read_snapshot(spark, tmp_path).items()
    } == {"b": [("new", 2)]}
    assert rows_of(old_snapshot["b"]) == [("old", 1)]
    assert len(log.obsolete()) == (1 if cheap_rename else 2)
    expected_paths = {*log.obsolete(), log.current().path, str(tmp_path / "notes.txt")}
    assert set(map(str, tmp_path.iterdir())) == expected_paths


@pytest.mark.parametrize("job", [tables.build_requires, stages.sort_table])
def test_range_partition_sampling_does_not_recompute_joins(
    spark, small, monkeypatch, job
):
    monkeypatch.setattr(snapshot, "SINGLE_RANGE_BYTES", 0)
    source_df = small["src_meta_dependency"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # The larger input is the join's streamed side, so it runs in the stage sampled for range bounds.
    large_df = source_df.selectExpr("*", "explode(sequence(1, 3000)) AS copy").drop(
        "copy"
    )
    large_df = scratch.materialize(large_df)
    instrumented_archive = small.replace(
        src_meta_dependency=large_df.mapInArrow(count_rows, source_df.schema)
    )
    assert len(job(spark, instrumented_archive).collect()) == 9 * 3000
    assert rows_read.value == large_df.count()


def test_output_is_globally_sorted_and_splits_hot_key_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshot, "SINGLE_RANGE_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(8000).selectExpr(
        "IF(id % 2 = 0, 500, id * 7 % 1000) AS key"
    )
    write_snapshot({"t": skewed_df}, tmp_path, {"t": ["key"]})
    parts = [
        pq.read_table(file).to_pydict() for file in sorted(tmp_path.glob("*/t/part-*"))
    ]
    keys = [key for part in parts for key in part["key"]]
    assert keys == sorted(key for (key,) in rows_of(skewed_df)) and list(parts[0]) == [
        "key"
    ]
    assert max(len(part["key"]) for part in parts) < 2000


def test_merge_replaces_all_rows_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], max_deltas=2)
    expected = [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)]
    table.replace(create_df(spark, expected, KEY_VALUE_SCHEMA))
    batches = [
        ([("a", None), ("d", 5), ("d", 6)], ["a", "b"]),
        ([("b", 7), (None, 8)], ["d", "unknown"]),
        ([("d", 9)], ["c"]),
        ([], ["a"]),
    ]
    for upserts, deleted_keys in batches:
        table.merge(
            create_df(spark, upserts, KEY_VALUE_SCHEMA),
            create_df(spark, zip(deleted_keys), "key string"),
        )
        valid_upserts = [row for row in upserts if row[0] is not None]
        affected_keys = {*deleted_keys, *(key for key, _ in valid_upserts)}
        expected = [
            row for row in expected if row[0] not in affected_keys
        ] + valid_upserts
        assert_rows_equal(table.read(), expected)
    assert [version.full for version in table.log.live()] == [True, False]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert rows_of(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(create_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id)
    table.compact()
    table.append(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 1)
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        table.append(
            create_df(spark, [("from a new checkpoint", 0)], KEY_VALUE_SCHEMA), 0
        )
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


def test_published_exports_round_trip_all_values(spark, tmp_path):
    rows = [
        ('"q"\r\n\t\\ \U0001f600 ', 2**63 - 1, 0.1 + 0.2),
        ("", 0, 5e-324),
        (None, None, None),
    ]
    df = create_df(spark, rows + rows[:1], "text string, whole bigint, real double")
    df = df.selectExpr("*", "IF(whole = 0, DATE '1500-03-01', NULL) AS day")
    report_df = publish.publish_compressed({"t": df}, tmp_path)

    assert_rows_equal(
        report_df.drop("bytes"),
        [("t", codec, 4, 6, 1, 20) for codec in publish.CODEC_FORMATS],
    )
    expected = [
        (*row, date(1500, 3, 1) if row[1] == 0 else None) for row in rows + rows[:1]
    ]
    for codec in publish.CODEC_FORMATS:
        assert_rows_equal(
            publish.read_published(spark, tmp_path, codec, {"t": df.schema})["t"],
            expected,
        )
    suffixes = {"".join(path.suffixes[-2:]) for path in Path(tmp_path).rglob("part-*")}
    assert suffixes == {".json.gz", ".json.bz2", ".zstd.parquet"}


def test_lossy_export_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(publish.CODEC_FORMATS, "gzip", "csv")
    with pytest.raises(publish.PublishError):
        publish.publish_compressed(
            {"t": create_df(spark, [(" padded ", 1)], KEY_VALUE_SCHEMA)},
            tmp_path,
            ["gzip"],
        )
    assert list(tmp_path.iterdir()) == []
