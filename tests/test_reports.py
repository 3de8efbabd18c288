"""Test reports on a synthetic release history against hand-computed expected rows."""

from datetime import date

import pytest

from depotlens.plans.archive import Archive
from depotlens.plans.history import releases
from depotlens.plans.reports import summaries
from tests.support import assert_rows_equal, rows_of, write_archive

DAY = 86400
SOURCES = {
    "src_auths": [(1, "ANN", "Ann"), (2, "BOB", None), (3, "CY", "")],
    "src_dists": [
        (1, "Web-App", "2", "a2", 1),
        (2, "Web", None, "w1", 2),
        (3, "web-x", "1", "x1", 2),
        (4, "Orphan", "1", "o1", 9),
    ],
    "src_mods": [
        ("App", "2", 1),
        ("App::Util", None, 1),
        ("Web", "1.5", 2),
        ("Orphan", "1", 4),
    ],
    "src_uploads": [
        (1, "Web-App", "1", "ANN", "a1", 0),
        (2, "Web-App", "2", "ANN", "a2", 2 * DAY),
        (3, "Web-App-longer", "2", "ANN", "a2", DAY),
        (4, "Web-App", "4", "BOB", "a4", 40 * DAY),
        (5, "Web-App", "3", "BOB", "a3", 40 * DAY),
        (6, "Web", None, "BOB", "w1", 31 * DAY - 1),
        (7, "web-x", "1", "BOB", "x1", None),
        (8, None, "1", "CY", "n", 31 * DAY),
    ],
    "src_testers": [
        ("Web-App", "1", 9, 1, 0, 0),
        ("Web-App", "2", 7, None, 0, 0),
        ("Web-App", "2", None, 3, 0, 0),
        ("Web-App", "3", 0, 9, 5, 5),
        ("Web-App", "4", 51, 49, 0, 0),
        ("Web", None, 0, 50, 0, 0),
    ],
    "src_tickets": [
        (1, "Web-App", "s", "open", None, "1970-01-03", "2023-12-31 23:59:59"),
        (2, "Web-App", "s", "new", "normal", "1970-01-02 23:59:59.9", "2024-01-01"),
        (3, "Web-App", "s", "open", "", "junk", None),
        (
            4,
            "Web-App",
            "s",
            "resolved",
            "critical",
            "1970-02-10 01:00+01:00",
            "1970-02-10",
        ),
        (5, "Web", "s", None, None, "1970-01-01", "1970-01-01"),
        (6, None, "s", "open", None, "1971-01-01", "1971-01-01"),
    ],
    "src_meta_dependency": [
        ("ANN/a1", "Web", "v1", "runtime", None),
        ("ANN/a1", "Old", None, "build", None),
        ("ANN/a2", "Web", ">= 1", "runtime", None),
        ("BOB/a3", "Web", "9", None, None),
        ("BOB/a4", "Web", "10", "runtime", None),
        ("BOB/a4", "Web", "2", "runtime", None),
        ("BOB/a4", "Web", "", "build", None),
    ],
    "src_meta_distribution": [
        (2, "ANN/a2", 1, "mit"),
        (1, "ANN/a2", 0, "gpl"),
        (3, "BOB/w1", 1, None),
    ],
}

EXPECTED = {
    releases.release_history: [
        ("ANN/a1", "Web-App", "1", "ANN", 1, 0, 2 * DAY, False),
        ("ANN/a2", "Web-App", "2", "ANN", 2, 2 * DAY, 40 * DAY, False),
        ("BOB/a3", "Web-App", "3", "BOB", 3, 40 * DAY, 40 * DAY, True),
        ("BOB/a4", "Web-App", "4", "BOB", 4, 40 * DAY, None, False),
        ("BOB/w1", "Web", None, "BOB", 1, 31 * DAY - 1, None, False),
    ],
    releases.release_cadence: [
        ("Web-App", 4, 2, date(1970, 1, 1), date(1970, 2, 10), 2.0, 38.0),
        ("Web", 1, 1, date(1970, 1, 31), date(1970, 1, 31), None, None),
    ],
    releases.requirement_changes: [
        ("ANN/a2", "Old", "build", "Web-App", "ANN/a1", "removed", "0", None),
        ("BOB/a4", "Web", "runtime", "Web-App", "ANN/a2", "changed", "1", "2"),
        ("BOB/a4", "Web", "build", "Web-App", "ANN/a2", "added", None, "0"),
    ],
    releases.failure_rate_jumps: [("Web-App", "2", "1", 0.3, 0.1)],
    releases.ticket_release_match: [
        (1, "Web-App", "ANN/a2", 0),
        (2, "Web-App", "ANN/a1", 2 * DAY - 1),
        (3, "Web-App", None, None),
        (4, "Web-App", "BOB/a4", 0),
        (5, "Web", None, None),
        (6, None, None, None),
    ],
    releases.index_lag: [("Web-App", "ANN/a2", 2, "BOB/a4", 38 * DAY)],
    releases.upload_activity: [
        (date(1970, 1, 1), 3, 2, 2, 2, 2, 3),
        (date(1970, 2, 1), 3, 1, 2, 0, 1, 6),
    ],
    summaries.author_portfolio: [
        ("ANN", "Ann", 1, 2, 3, 7, 3, date(1970, 1, 3)),
        ("BOB", None, 2, 1, 0, 0, 0, date(1970, 1, 31)),
        ("CY", "", 0, 0, 0, 0, 0, None),
    ],
    summaries.ticket_backlog: [
        ("Web-App", "normal", 2, date(1970, 1, 2), 20087.5, 1),
        ("Web-App", "", 1, None, None, 0),
    ],
    summaries.namespace_license_rollup: [
        ("both", "Web", "mit", 1, 1, 1),
        ("both", "Web", None, 1, 1, 1),
        ("both", "web", None, 1, 1, 0),
        ("namespace", "Web", None, 2, 2, 2),
        ("namespace", "web", None, 1, 1, 0),
        ("license", None, "mit", 1, 1, 1),
        ("license", None, None, 2, 1, 1),
        ("all", None, None, 3, 2, 2),
    ],
}


@pytest.fixture(scope="module")
def results(spark, background, tmp_path_factory):
    archive = Archive.open(
        spark, write_archive(tmp_path_factory.mktemp("history"), **SOURCES)
    )
    return {
        job: background(lambda job=job: rows_of(job(spark, archive)))
        for job in EXPECTED
    }


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(results, job):
    assert_rows_equal(results[job].result(), EXPECTED[job])
