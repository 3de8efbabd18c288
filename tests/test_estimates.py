"""Approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from depotlens.plans.graph.metrics import approx_graph_metrics
from depotlens.plans.reports import estimates
from tests.support import get_reference_rows, rows_of, write_archive


@pytest.fixture(scope="module")
def requirements(awkward_sources):
    """Return dependency rows with a hot key and a long tail that both exceed sketch capacity."""
    hot_key_rows = [
        (f"A{n % 9000}/{n}.tgz", "Hub", "0", "runtime", None) for n in range(30_000)
    ]
    long_tail_rows = [
        ("A/tail.tgz", f"Tail{n}", "0", "runtime", None) for n in range(15_000)
    ]
    borderline_rows = [
        ("A/x.tgz", f"Near{n}", "0", "runtime", None)
        for n in range(40, 130)
        for _ in range(n)
    ]
    return (
        awkward_sources["src_meta_dependency"]
        + hot_key_rows
        + long_tail_rows
        + borderline_rows
    )


@pytest.fixture(scope="module")
def folder(requirements, awkward_sources, tmp_path_factory):
    tickets = [
        (
            -n,
            None,
            "",
            "resolved",
            None,
            "2001-01-01",
            str(date(2001, 1, 1) + timedelta(n)),
        )
        for n in range(1, 5000)
    ]
    return write_archive(
        tmp_path_factory.mktemp("large"),
        src_meta_dependency=requirements,
        src_tickets=awkward_sources["src_tickets"] + tickets,
    )


@pytest.fixture(scope="module")
def results(spark, background, folder, awkward):
    inputs = {
        approx_graph_metrics: awkward,
        estimates.approx_module_users: folder,
        estimates.approx_frequent_modules: folder,
        estimates.approx_ticket_lifetimes: folder,
    }
    futures = {
        job: background(lambda job=job: rows_of(job(spark, inputs[job])))
        for job in inputs
    }
    return lambda job: futures[job].result()


def test_module_users(results, requirements):
    users = defaultdict(list)
    for release, module, *_ in requirements:
        if release is not None and module is not None:
            users[module].append(release)
    actual = results(estimates.approx_module_users)
    assert len(actual) == len(users)
    for module, num_rows, num_releases, num_authors in actual:
        assert num_rows == len(users[module])
        assert num_releases == pytest.approx(len(set(users[module])), rel=0.05)
        assert num_authors == pytest.approx(
            len({r.split("/")[0] for r in users[module]}), rel=0.05
        )


def test_frequent_modules(results, requirements):
    keys = [(row[3], row[1]) for row in requirements if None not in (row[3], row[1])]
    exact = Counter(keys)
    totals = Counter(phase for phase, _ in keys)
    actual = results(estimates.approx_frequent_modules)
    frequent = {key for key, count in exact.items() if count >= 0.002 * totals[key[0]]}
    assert frequent <= {row[:2] for row in actual}
    for phase, module, estimate, phase_rows in actual:
        assert phase_rows == totals[phase]
        assert (
            exact[phase, module]
            >= 0.001 * phase_rows
            >= abs(estimate - exact[phase, module])
        )


def test_ticket_lifetimes(results, folder):
    lifetimes = defaultdict(list)
    for *_, status, severity, _, _, created, updated in get_reference_rows(
        folder, "timed_tickets"
    ):
        if (
            status == "resolved"
            and created
            and updated
            and updated.date() >= created.date()
        ):
            group_key = "normal" if severity is None else severity, created.year
            lifetimes[group_key].append((updated.date() - created.date()).days)
    actual = results(estimates.approx_ticket_lifetimes)
    assert {row[:2] for row in actual} == set(lifetimes)
    for severity, year, count, *quantiles in actual:
        days = sorted(lifetimes[severity, year])
        assert (
            count == len(days)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(days)
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            rank_tolerance = 0.01 * count + 1
            assert bisect_left(days, value) + 1 - rank_tolerance <= probability * count
            assert probability * count <= bisect_right(days, value) + rank_tolerance
