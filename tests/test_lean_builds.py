"""Warehouse builds avoid shuffling unnecessary data."""

from depotlens.operators import sieve, staging
from depotlens.operators.constraints import validate
from depotlens.operators.tables import LAYOUTS
from depotlens.plans.archive import Archive
from depotlens.plans.warehouse import assembly
from tests.archives import SMALL_ARCHIVE, SMALL_WAREHOUSE
from tests.support import assert_rows_equal, create_df, write_archive


def record_calls(monkeypatch, func_name):
    original, calls = getattr(staging, func_name), []
    monkeypatch.setattr(
        staging, func_name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_superseded_version_results_are_filtered_before_joins(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "MIN_KEYS", 0)
    calls = record_calls(monkeypatch, "stage_testers")
    superseded = [("App", f"0.0.{number}", 1, 1, 1, 1) for number in range(1000)]
    sources = SMALL_ARCHIVE | {
        "src_testers": [*SMALL_ARCHIVE["src_testers"], *superseded]
    }
    archive = Archive.open(spark, write_archive(tmp_path, **sources))
    assert_rows_equal(
        assembly.unmeasured_distributions(archive).drop("id", "weight", "volatility"),
        [row[:-2] for row in SMALL_WAREHOUSE["distribution"]],
    )
    assert calls[0][0].count() < 100


def test_dependencies_are_resolved_against_materialized_modules(small, monkeypatch):
    calls = record_calls(monkeypatch, "resolve_requirements")
    tables = assembly.assemble_tables(small, ["module", "dependency"])
    for name, df in tables.items():
        assert_rows_equal(df, SMALL_WAREHOUSE[name])
    assert tables["module"].inputFiles() in [
        modules_df.inputFiles() for _, modules_df in calls
    ]


def test_hash_collisions_are_not_reported_as_duplicate_keys(spark):
    # Hashing skips nulls, so all three distinct keys collide.
    rows = [("A", None, "0", "x"), ("A", "x", "0", None), *[(None, "x", "0", "A")] * 3]
    requires_df = create_df(
        spark, rows, ", ".join(f"{c} string" for c in LAYOUTS["requires"].columns)
    )
    authors_df = create_df(spark, [], "author string, name string")
    assert_rows_equal(
        validate({"requires": requires_df, "author": authors_df}, LAYOUTS),
        [("requires", 5, 5, 1), ("author", 0, 0, 0)],
    )
