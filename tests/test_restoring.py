"""Test restoring the warehouse from a published export alone, and rejecting corrupt exports."""

import gzip
import shutil

import pytest

from depotlens import cli
from depotlens.operators.tables import LAYOUTS
from depotlens.plans.warehouse import build
from depotlens.plans.warehouse.restoring import restore_snapshot
from depotlens.sinks.manifests import MANIFEST
from depotlens.sinks.publish import CODEC_FORMATS, publish_compressed
from depotlens.sinks.snapshot import read_snapshot
from tests.archives import SMALL_WAREHOUSE
from tests.support import rows_of

# Include duplicate rows and an empty table: an export does not have to be a valid warehouse.
TABLES = SMALL_WAREHOUSE | {
    "author": sorted(SMALL_WAREHOUSE["author"] * 2),
    "ticket": [],
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    publish_dir = tmp_path_factory.mktemp("published")
    tables = {
        name: spark.createDataFrame(rows[::-1], LAYOUTS[name].schema)
        for name, rows in TABLES.items()
    }
    publish_compressed(tables, publish_dir)
    return next(publish_dir.iterdir())


def copy_published_export(published, codec, target_dir, checksums=False):
    ignore = None if checksums else shutil.ignore_patterns(".*.crc")
    return shutil.copytree(published / codec, target_dir / "a parcel", ignore=ignore)


@pytest.mark.parametrize("codec", CODEC_FORMATS)
def test_each_codec_restores_rows_in_key_order(spark, published, tmp_path, codec):
    export_dir = copy_published_export(published, codec, tmp_path)
    (export_dir / "author" / "part-stray.json.gz").write_bytes(
        gzip.compress(b'{"author": "STRAY"}')
    )
    assert cli.main(["restore", str(export_dir), str(tmp_path / "site")]) == 0
    restored = read_snapshot(spark, build.snapshot_path(tmp_path / "site"))
    for name, layout in LAYOUTS.items():
        assert restored[name].dtypes == list(layout.columns.items())
        assert rows_of(restored[name]) == TABLES[name]


def flipped(content):
    return content[:20] + bytes([content[20] ^ 1]) + content[21:]


# Simulated transfer failures: (file pattern, corruption function or None to delete the file).
CORRUPTION_CASES = {
    "lost file": ("requires/part-*", None),
    "emptied file": ("module/part-*", lambda content: b""),
    "cut file": ("author/part-*", lambda content: content[:-1]),
    "one wrong bit": ("distribution/part-*", flipped),
    "lost manifest": (MANIFEST, None),
    "cut manifest": (MANIFEST, lambda content: content[: len(content) // 2]),
    "unlisted table": (
        MANIFEST,
        lambda content: content.replace(b'"module"', b'"modula"'),
    ),
    "unknown codec": (MANIFEST, lambda content: content.replace(b'"gzip"', b'"gzap"')),
}


@pytest.mark.parametrize("checksums", [False, True])
@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_corrupt_export_is_rejected_before_any_write(
    spark, published, tmp_path, damage, checksums
):
    export_dir, (pattern, corrupt) = (
        copy_published_export(published, "gzip", tmp_path, checksums),
        CORRUPTION_CASES[damage],
    )
    target_file = max(export_dir.glob(pattern), key=lambda file: file.stat().st_size)
    if corrupt:
        target_file.write_bytes(corrupt(target_file.read_bytes()))
    else:
        target_file.unlink()
    result = restore_snapshot(spark, export_dir, tmp_path / "site")
    assert not result.accepted and not (tmp_path / "site").exists()
    assert len(result.faults) == 1 and target_file.name in result.faults[0]
