"""Test that modules no release requires add negligible cost to mirror planning."""

from depotlens.operators import sieve
from depotlens.plans.history.mirrors import plan_minimal_mirror
from tests.support import (
    IntermediateRowCounter,
    assert_rows_equal,
    get_reference_rows,
    rows_of,
    write_archive,
)


def test_unreferenced_modules_are_not_materialized(
    spark, awkward_sources, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "MIN_KEYS", 0)
    extra_rows = {
        "src_uploads": [(-(10**9), "Bundle", "1", "BIG", "bundle.tgz", 1)],
        "src_provides": [
            ("BIG/bundle.tgz", f"Unwanted{n}", "1") for n in range(40_000)
        ],
    }
    sources = {
        name: rows + extra_rows.get(name, []) for name, rows in awkward_sources.items()
    }
    archive_dir = write_archive(tmp_path, **sources)
    row_counter = IntermediateRowCounter(monkeypatch)
    rows, max_materialized_rows = row_counter.largest_during(
        lambda: rows_of(plan_minimal_mirror(spark, archive_dir))
    )
    assert_rows_equal(rows, get_reference_rows(archive_dir, "plan_minimal_mirror"))
    assert max_materialized_rows < 10_000
