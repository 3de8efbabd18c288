"""Test graph structure and similarity reports against hand-computed expected rows."""

from functools import partial

import pytest

from depotlens.plans.archive import Archive
from depotlens.plans.graph import structure
from depotlens.plans.reports import likeness
from tests.support import assert_rows_equal, rows_of, write_archive

# Each distribution provides a module of the same name; the other lowercase modules have no provider.
# Requirements are written as "module[:phase]", and the phase defaults to runtime.
REQUIRES = {
    "Web": "Net Net:build Log:test p q r s",
    "web": "Net p q r s",
    "Net": "Sock Log:configure Net p q",
    "Sock": "Net p q",
    "Log": "Fmt:build p q r",
    "Fmt": "Log",
    "Game": "Games p q r s core",
    "Games": "p q r s",
    "Lgo": "",
}
SUBJECTS = {
    1: ("Web", "Crash on start with v2"),
    2: ("Web", "with V2: crash, crash on start!"),
    3: ("Web", "crash on start with"),
    4: ("Web", "crash on start"),
    5: ("Net", "Crash on start with v2"),
    6: ("Web", "???"),
    7: ("Web", None),
}
DEPENDENTS = {"Net": ["Sock", "Web", "web"], "Log": ["Fmt", "Net", "Web"]}
DEPENDENTS |= {"Sock": ["Net"], "Fmt": ["Log"], "Games": ["Game"]}

EXPECTED = {
    structure.dependency_edges: [
        ("Web", "Net", True, True, False, False),
        ("Web", "Log", False, False, False, False),
        ("web", "Net", True, False, False, False),
        ("Net", "Sock", True, False, False, True),
        ("Net", "Log", False, False, True, False),
        ("Sock", "Net", True, False, False, True),
        ("Log", "Fmt", False, True, False, True),
        ("Fmt", "Log", True, False, False, True),
        ("Game", "Games", True, False, False, False),
    ],
    structure.reverse_dependencies: [
        (name, DEPENDENTS.get(name, []), len(DEPENDENTS.get(name, [])), out_degree)
        for name, out_degree in zip(REQUIRES, [2, 1, 2, 1, 1, 1, 1, 0, 0])
    ],
    partial(structure.reverse_dependency_pages, page_size=2): [
        ("Net", 1, ["Sock", "Web"]),
        ("Net", 2, ["web"]),
        ("Log", 1, ["Fmt", "Net"]),
        ("Log", 2, ["Web"]),
        ("Sock", 1, ["Net"]),
        ("Fmt", 1, ["Log"]),
        ("Games", 1, ["Game"]),
    ],
    structure.dependency_cycles: [
        ("Net", "Net", 2, True),
        ("Sock", "Net", 2, True),
        ("Log", "Fmt", 2, False),
        ("Fmt", "Fmt", 2, False),
    ],
    structure.build_order: [
        *[
            ("Fmt", "Fmt", 0),
            ("Log", "Fmt", 0),
            ("Games", "Games", 0),
            ("Lgo", "Lgo", 0),
        ],
        *[("Net", "Net", 1), ("Sock", "Net", 1), ("Game", "Game", 1)],
        *[("Web", "Web", 2), ("web", "web", 2)],
    ],
    structure.ecosystem_components: [
        *((name, "Fmt", 6) for name in ("Web", "web", "Net", "Sock", "Log", "Fmt")),
        *[("Game", "Game", 2), ("Games", "Game", 2), ("Lgo", "Lgo", 1)],
    ],
    likeness.co_required_modules: [
        ("p", "q", 7, 8 / 7),
        ("p", "r", 5, 8 / 7),
        ("q", "r", 5, 8 / 7),
    ],
    likeness.similar_distributions: [
        ("Web", "web", 5, 5 / 6),
        ("Game", "Games", 4, 0.8),
        ("Games", "web", 4, 0.8),
    ],
    likeness.duplicate_tickets: [
        (1, 2, "Web", 1.0),
        (1, 3, "Web", 0.8),
        (2, 3, "Web", 0.8),
    ],
    likeness.lookalike_names: [("Web", "web", 0, False), ("Game", "Games", 1, True)],
}


@pytest.fixture(scope="module")
def results(spark, background, tmp_path_factory):
    authors = {name: "B" if name == "web" else "A" for name in REQUIRES}
    archive_dir = write_archive(
        tmp_path_factory.mktemp("examples"),
        src_auths=[(ord(handle), handle, "") for handle in "AB"],
        src_dists=[
            (n, name, "1", name, ord(authors[name])) for n, name in enumerate(REQUIRES)
        ],
        src_mods=[(name, "1", n) for n, name in enumerate(REQUIRES)],
        src_meta_dependency=[
            (f"{authors[name]}/{name}", module, "0", phase or "runtime", None)
            for name, requirements in REQUIRES.items()
            for module, _, phase in (
                spec.partition(":") for spec in requirements.split()
            )
        ],
        src_tickets=[
            (n, *fields, "new", None, None, None) for n, fields in SUBJECTS.items()
        ],
        core_modules=[("core", 5.0)],
    )
    archive = Archive.open(spark, archive_dir)
    return {
        job: background(lambda job=job: rows_of(job(spark, archive)))
        for job in EXPECTED
    }


@pytest.mark.parametrize(
    "job", EXPECTED, ids=lambda job: getattr(job, "func", job).__name__
)
def test_report_matches_expected_rows(results, job):
    assert_rows_equal(results[job].result(), EXPECTED[job])
