"""Unreferenced modules add negligible cost to version range matching."""

from depotlens.operators import sieve
from depotlens.plans.history.modules import match_version_ranges
from tests.support import IntermediateRowCounter, rows_of, write_archive


def test_unreferenced_modules_are_not_materialized(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "MIN_KEYS", 0)
    folder = write_archive(
        tmp_path,
        src_uploads=[(1, "Bundle", "1", "BIG", "bundle.tgz", 1)],
        src_provides=[("BIG/bundle.tgz", f"Part{n}", "2") for n in range(5000)],
        src_meta_dependency=[("A/user.tgz", "Part7", ">= 1", "runtime", None)],
    )
    row_counter = IntermediateRowCounter(monkeypatch)
    rows, max_stored_rows = row_counter.largest_during(
        lambda: rows_of(match_version_ranges(spark, folder))
    )
    assert rows == [("Part7", ">= 1", True, 1, 1, 1, "BIG/bundle.tgz")]
    assert max_stored_rows < 250
