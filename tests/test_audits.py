"""Tests for audits and rankings on a synthetic archive, checked against hand-computed rows."""

from datetime import date
from functools import partial

import pytest

from depotlens.plans.archive import Archive
from depotlens.plans.graph import metrics, structure
from depotlens.plans.ingest.updates import module_changes, refresh_graph_metrics
from depotlens.plans.quality import merge_audits, source_checks
from depotlens.sinks.snapshot import read_snapshot
from tests.support import assert_rows_equal, create_df, rows_of, write_archive

START_OF_2022 = 1640995200
# A depends on B and C, B on C, and the bundle on A. An older release of B had no dependencies.
SOURCES = {
    "src_auths": [(1, "ANN", None), (2, "BOB", "")],
    "src_dists": [
        (1, "A", "1", "a", 1),
        (2, "B", "1", "b", 2),
        (3, "C", "1", "c", 2),
        (4, "task-T", None, "t", 1),
        (5, "Orphan", "1", "o", 9),
    ],
    "src_mods": [
        ("A", None, 1),
        ("B", "1.10", 2),
        ("C", "v1.2.3", 3),
        ("Lost", "1", 9),
    ],
    "src_uploads": [
        (1, "A", "1", "ANN", "a", 0),
        (2, "A", "1", "ANN", "a", 0),
        (3, "B", "0", "BOB", "b0", START_OF_2022 - 1),
        (4, "B", "1", "BOB", "b", START_OF_2022),
        (5, "C", "1", "BOB", "c", START_OF_2022 - 1),
    ],
    "src_testers": [
        ("B", "1", 0, 3, 0, 0),
        ("C", "1", 0, 1, 0, 0),
        ("C", "1", 5, 1, 0, 0),
        ("task-T", None, 0, 9, 0, 0),
    ],
    "src_tickets": [
        (1, "C", None, "open", None, "", "2020-01-01"),
        (2, "C", "", None, None, None, "2020-02-30"),
        (3, None, "s", "open", None, "2020-01-01", "2020-01-01"),
    ],
    "src_meta_dependency": [
        ("ANN/a", "B", ">= 1.9", "runtime", None),
        ("ANN/a", "B", ">= 1.9", "runtime", None),
        ("ANN/a", "B", "1.1", "build", None),
        ("ANN/a", "C", "9.9", "build", None),
        ("ANN/a", "Gone", None, "runtime", None),
        ("ANN/a", "Gone", None, "runtime", 5.0),
        ("BOB/b", "C", "1.10.0", None, None),
        ("BOB/b", "Gone", "v", "Runtime", None),
        ("BOB/c", "Core", None, "runtime", None),
        ("ANN/t", "A", "7", "runtime", None),
        (None, "Gone", "", "runtime", None),
    ],
    "src_ratings": [(1, "A", "1.0", None), (2, "A", "1.0", 2), (3, None, "1.0", 1)],
    "core_modules": [("Core", 5.0)],
    "download_lines": [
        (1, "authors", "ANN Ann"),
        (2, "packages", "A undef ANN/A-1.tar.gz"),
        (3, "packages", "B 1.1 ANN/B-1.tar.gz"),
        (4, "packages", "C 2 ANN/B-1.tar.gz"),
        (5, "packages", "Gone 1 ANN/A-1.tar.gz"),
    ],
}

EXPECTED = {
    metrics.heaviest_distributions: [
        (1, "A", "ANN", 3),
        (2, "B", "BOB", 2),
        (3, "C", "BOB", 1),
    ],
    partial(metrics.most_volatile_distributions, k=2): [
        (1, "C", "BOB", 3, 2),
        (2, "B", "BOB", 2, 1),
    ],
    metrics.failure_impact: [(1, "B", 3, 2, 6), (2, "C", 2, 3, 6)],
    partial(metrics.neglected_hubs, min_volatility=2): [
        ("C", "BOB", 3, date(2021, 12, 31), 1)
    ],
    partial(metrics.graph_metrics_by_year, first_year=2020, last_year=2022): [
        (2020, "A", "ANN/a", 1, 0),
        (2021, "A", "ANN/a", 3, 0),
        (2021, "B", "BOB/b0", 1, 1),
        (2021, "C", "BOB/c", 1, 1),
        (2022, "A", "ANN/a", 3, 0),
        (2022, "B", "BOB/b", 2, 1),
        (2022, "C", "BOB/c", 1, 2),
    ],
    module_changes: [
        ("B", "version", "B", "B", "1.10", "1.1", 1),
        ("C", "moved", "C", "B", "v1.2.3", "2", 2),
        ("Gone", "added", None, "A", None, "1", 2),
    ],
    source_checks.check_not_null: [
        ("src_auths", "fullname", 1, 0, False),
        ("src_tickets", "distribution", 1, 0, False),
        ("src_tickets", "subject", 1, 0, False),
        ("src_tickets", "status", 1, 0, False),
        ("src_tickets", "created", 1, 1, False),
        ("src_tickets", "updated", 0, 1, False),
        ("src_meta_dependency", "release", 1, 0, False),
        ("src_meta_dependency", "module", 0, 0, True),
        ("src_meta_dependency", "phase", 1, 0, False),
        ("src_meta_distribution", "meta", 0, 0, True),
        ("src_ratings", "review_count", 1, 0, False),
    ],
    source_checks.check_primary_key: [
        ("src_uploads", "ANN", "a", None, 2, 1),
        ("src_testers", "C", "1", None, 2, 2),
        ("src_meta_dependency", "ANN/a", "B", "runtime", 2, 1),
        ("src_meta_dependency", "ANN/a", "Gone", "runtime", 2, 2),
        ("src_ratings", "A", None, None, 2, 2),
    ],
    merge_audits.dirty_versions: [
        (">= 1.9", "1.9", False, 2, 1),
        (None, "0", False, 3, 2),
        ("v", "0", True, 1, 1),
    ],
    merge_audits.merge_losses: [
        ("src_auths", "used", 2),
        ("src_dists", "used", 4),
        ("src_dists", "unmatched", 1),
        ("src_mods", "used", 3),
        ("src_mods", "unmatched", 1),
        ("src_uploads", "used", 3),
        ("src_uploads", "superseded", 1),
        ("src_uploads", "unmatched", 1),
        ("src_testers", "used", 3),
        ("src_testers", "unmatched", 1),
        ("src_tickets", "used", 1),
        ("src_tickets", "closed", 1),
        ("src_tickets", "unmatched", 1),
        ("src_meta_dependency", "used", 10),
        ("src_meta_dependency", "unmatched", 1),
        ("src_ratings", "used", 1),
        ("src_ratings", "superseded", 1),
        ("src_ratings", "unmatched", 1),
    ],
    merge_audits.missing_modules: [("Gone", 2, 1, 2, "A")],
    merge_audits.unsatisfied_requirements: [
        ("A", "B", "runtime", "1.9", "1.10", "B"),
        ("B", "C", None, "1.10.0", "v1.2.3", "C"),
    ],
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return Archive.open(
        spark, write_archive(tmp_path_factory.mktemp("audited"), **SOURCES)
    )


@pytest.fixture(scope="module")
def results(spark, background, archive):
    jobs = [metrics.dependency_rank, structure.dependency_communities, *EXPECTED]
    return {
        job: background(lambda job=job: rows_of(job(spark, archive))) for job in jobs
    }


@pytest.mark.parametrize(
    "job", EXPECTED, ids=lambda job: getattr(job, "func", job).__name__
)
def test_job_returns_expected_rows(results, job):
    assert_rows_equal(results[job].result(), EXPECTED[job])


def test_accepted_and_quarantined_rows_reconcile_with_input(spark, archive, tmp_path):
    quarantined = rows_of(
        source_checks.quarantine_requirements(spark, archive, str(tmp_path))
    )
    rows = SOURCES["src_meta_dependency"]
    reasons = {1: "copy", 4: "conflict", 5: "conflict", 6: "null_key", 10: "null_key"}
    assert_rows_equal(
        quarantined, [(*rows[index], reason) for index, reason in reasons.items()]
    )
    accepted_df = read_snapshot(spark, tmp_path / "checked_requirements")["accepted"]
    assert_rows_equal(rows_of(accepted_df) + [row[:-1] for row in quarantined], rows)


def test_refresh_reports_changes_from_stored_metrics(spark, archive, tmp_path):
    assert_rows_equal(refresh_graph_metrics(spark, archive, str(tmp_path)), [])
    new_meta_df = create_df(
        spark, [("BOB/b", "json", "{}")], "release string, format string, text string"
    )
    changes_df = refresh_graph_metrics(
        spark, archive.replace(meta_documents=new_meta_df), str(tmp_path)
    )
    assert_rows_equal(changes_df, [("B", 2, 1, 2, 2), ("C", 1, 1, 3, 2)])


def test_most_depended_on_distribution_ranks_highest(results):
    scores = dict(results[metrics.dependency_rank].result())
    assert sorted(scores, key=scores.get) == ["task-T", "B", "A", "C"]
    assert sum(scores.values()) == pytest.approx(1)


def test_every_indexed_distribution_is_in_one_community(results):
    members = [row[0] for row in results[structure.dependency_communities].result()]
    assert sorted(members) == ["A", "B", "C", "task-T"]
