"""Tests for dependency resolution under version constraints."""

import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from depotlens.operators.graph import backtracking
from depotlens.plans.graph.installs import resolve_install_versions
from tests.support import get_reference_rows, write_archive
from tests.versions import satisfies_range

# Maps distribution -> version -> required module -> version range.
HISTORY = {
    "Lib": {"1.0": {"Old": "0"}, "2.0": {"New": "any"}, "3.0_01": {}},
    "Old": {"0.9": {}, "0.10": {}},
    "New": {"v1.9.0": {}, "v1.10.0": {"Lib": ">1"}},
    "Capped": {"1": {"Lib": ">= 1.0, < 2.0"}},
    "Eager": {"1": {"Lib": "2"}},
    "Mixed": {"1": {"Lib": None, "Capped": ""}},
    "Torn": {"1": {"Capped": "1", "Eager": "== 1"}},
    "Hopeful": {"1": {"Unreleased": "0"}},
    "Unreleased": {},
    "Cautious": {"1": {"Old": "0.2"}, "2": {"Old": "1"}, "3": {"Hopeful": "0"}},
    "Doomed": {"1": {"Cautious": "2", "Old": "0"}},
    "Flex": {"1": {"Lib": "1.0"}, "2": {"Lib": "2.0"}},
    "App": {"1": {"Capped": "0", "Flex": "0", "Builtin": "7"}},
    "Picky": {"1": {"Lib": "!= 2.0"}},
    "Lacking": {"1": {"Nowhere": "0"}},
}


def generate_random_history(seed):
    """Generate four interdependent distributions with three releases each and narrow ranges."""
    rng = random.Random(seed)
    names = [f"R{seed}-{letter}" for letter in "abcd"]

    def generate_requirements(name):
        deps = rng.sample(
            [other for other in names if other != name], rng.randint(1, 3)
        )
        return {
            n: f"{rng.choice(['==', '!=', '<=', ''])}{rng.randint(1, 3)}" for n in deps
        }

    return {
        name: {version: generate_requirements(name) for version in "123"}
        for name in names
    }


def build_conflicting_history(prefix, num_conflicts, last_range):
    """Build a history of resolvable conflicts followed by Y and Z, which may conflict on L."""
    history = {
        "Y": {"1": {"L": "== 1"}},
        "Z": {"1": {"L": last_range}},
        "L": {"1": {}, "2": {}},
    }
    for n in range(num_conflicts):
        history[f"A{n}"] = {"1": {f"C{n}": "2" if n % 2 else "0"}}
        history[f"B{n}"] = {"1": {}, "2": {f"C{n}": "== 1"}}
        history[f"C{n}"] = {"1": {}, "2": {"Base": "0"}}
    history["App"] = {"1": {name: "0" for name in history if name[0] in "ABYZ"}}
    history["Base"] = {"1": {}, "2": {}}
    return {
        prefix
        + name: {
            v: {prefix + m: r for m, r in deps.items()} for v, deps in versions.items()
        }
        for name, versions in sorted(history.items())
    }


CONFLICTING_HISTORY = build_conflicting_history(
    "12-", 12, "== 2"
) | build_conflicting_history("40-", 40, "== 2")
CONFLICTING_HISTORY |= build_conflicting_history("ok-", 40, "1")
RANDOM_HISTORIES = [generate_random_history(seed) for seed in range(60)]


@pytest.fixture(scope="module")
def plans(spark, background, awkward, tmp_path_factory):
    histories = (HISTORY, CONFLICTING_HISTORY, *RANDOM_HISTORIES)
    history = {name: versions for part in histories for name, versions in part.items()}
    releases = [
        (name, version) for name, versions in history.items() for version in versions
    ]
    synthetic_archive = write_archive(
        tmp_path_factory.mktemp("history"),
        src_auths=[(1, "A", "")],
        src_dists=[(n, name, None, name, 1) for n, name in enumerate(history)],
        src_mods=[(name, None, n) for n, name in enumerate(history)],
        src_uploads=[
            (n, d, v, "A", f"{d}-{v}", n) for n, (d, v) in enumerate(releases * 2)
        ],
        src_meta_dependency=[
            (f"A/{name}-{version}", module, version_range, "runtime", None)
            for name, version in releases
            for module, version_range in history[name][version].items()
        ],
        core_modules=[("Builtin", 5.0)],
    )

    def resolve(archive):
        return resolve_install_versions(spark, archive).collect()

    return {
        "by hand": background(resolve, synthetic_archive),
        "sample": background(resolve, awkward),
    }


def test_installs_satisfy_all_ranges_or_report_conflict(plans):
    rows = [row for row in plans["by hand"].result() if row.distribution in HISTORY]

    def get_members(name):
        return sorted(
            (row.member, row.version) for row in rows if row.distribution == name
        )

    assert get_members("Old") == [("Old", "0.9")]
    assert get_members("Eager") == [("Eager", "1"), ("Lib", "2.0"), ("New", "v1.10.0")]
    assert get_members("Mixed") == [
        ("Capped", "1"),
        ("Lib", "1.0"),
        ("Mixed", "1"),
        ("Old", "0.9"),
    ]
    assert get_members("Cautious") == [("Cautious", "1"), ("Old", "0.9")]
    assert get_members("Doomed") == [("Doomed", "1")]
    assert get_members("Unreleased") == [("Unreleased", None)]
    assert {("Flex", "1"), ("Lib", "1.0")} < set(get_members("App"))
    assert get_members("Picky") == [("Lib", "1.0"), ("Old", "0.9"), ("Picky", "1")]
    assert {r.member: r.missing_module for r in rows if r.missing_module} == {
        "Lacking": "Nowhere"
    }
    assert {r.member: r.unreadable_range for r in rows if r.unreadable_range} == {
        "Lib": "any"
    }
    unresolved = {row.distribution for row in rows if not row.resolved}
    assert unresolved == {"Torn", "Hopeful", "Unreleased", "Doomed", "Lacking"}
    conflicts = {
        (*row[:2], row.conflict_with, row.conflict_range)
        for row in rows
        if row.conflict_with
    }
    assert conflicts == {
        ("Torn", "Eager", "Lib", "2"),
        ("Hopeful", "Hopeful", "Unreleased", "0"),
        ("Doomed", "Doomed", "Cautious", "2"),
    }


def works(history, selection):
    deps = (dep for name in selection for dep in history[name][selection[name]].items())
    return all(
        module in selection and satisfies_range(range_, selection[module])
        for module, range_ in deps
    )


def test_resolution_matches_brute_force(plans):
    outcomes = []
    for history in RANDOM_HISTORIES:
        options = itertools.product([None, *"123"], repeat=len(history))
        selections = [
            {n: v for n, v in zip(history, option) if v} for option in options
        ]
        resolvable = {
            name
            for selection in selections
            if works(history, selection)
            for name in selection
        }
        for name in history:
            rows = [
                row for row in plans["by hand"].result() if row.distribution == name
            ]
            assert {row.resolved for row in rows} == {name in resolvable}
            assert works(history, {row.member: row.version for row in rows}) == (
                name in resolvable
            )
            outcomes.append((name in resolvable, len(rows) > 1))
    assert {(True, True), (False, True)} <= set(outcomes)


def test_resolution_completes_despite_unrelated_conflicts(plans):
    def get_install_rows(name):
        return [row for row in plans["by hand"].result() if row.distribution == name]

    for prefix in ("12-", "40-"):
        assert {row.resolved for row in get_install_rows(f"{prefix}App")} == {False}
        assert f"{prefix}L" in {
            row.conflict_with for row in get_install_rows(f"{prefix}App")
        }
    selection = {
        row.member: row.version for row in get_install_rows("ok-App") if row.resolved
    }
    assert len(selection) == len(get_install_rows("ok-App")) == 125 and works(
        CONFLICTING_HISTORY, selection
    )
    assert (selection["ok-B1"], selection["ok-L"], selection["ok-Base"]) == (
        "1",
        "1",
        "2",
    )


def test_backtracking_matches_brute_force_under_tight_constraints():
    outcomes = set()
    for seed in range(300):
        rng, constraints, rows = random.Random(seed), {}, []
        for serial in range(15):
            dep_ids = rng.sample(
                [n for n in range(5) if n != serial // 3], rng.randint(1, 3)
            )
            constraints[serial] = {
                n: {3 * n + rng.randrange(3) for _ in range(2)} for n in dep_ids
            }
            deps = [
                {
                    "dst": n,
                    "intervals": [
                        {"low": release, "high": release + 1} for release in allowed
                    ],
                }
                for n, allowed in constraints[serial].items()
            ]
            rows.append(
                dict(install=0, id=serial // 3, serial=serial, rank=serial, needs=deps)
            )

        def is_valid(selection, constraints=constraints):
            return all(
                set(allowed) & set(selection)
                for release in selection
                for allowed in constraints[release].values()
            )

        options = itertools.product(
            range(3), *([None, n, n + 1, n + 2] for n in range(3, 15, 3))
        )
        resolvable = any(
            is_valid([release for release in option if release is not None])
            for option in options
        )
        solution = backtracking.search_install(pa.Table.from_pylist(rows)).to_pydict()
        assert (0 in solution["id"]) == resolvable and is_valid(solution["serial"])
        assert len(set(solution["id"])) == len(solution["id"])
        outcomes.add(resolvable)
    assert outcomes == {True, False}


def test_installs_have_only_required_members_and_correct_resolved_flag(
    plans, awkward_sources, awkward_folder
):
    names = {
        dist_id: name
        for dist_id, name, *_ in get_reference_rows(awkward_folder, "indexed")
    }
    providers = {
        module: names.get(dist_id) for module, _, dist_id in awkward_sources["src_mods"]
    }
    deps = defaultdict(list)
    core_modules = dict(awkward_sources["core_modules"])
    for release, module, version_range, *_ in awkward_sources["src_meta_dependency"]:
        if release and providers.get(module) is not None:
            deps[release].append((providers[module], version_range))
        elif release and module is not None and module not in core_modules:
            deps[release].append((None, version_range))
    installs = defaultdict(dict)
    for row in plans["sample"].result():
        assert installs[row.distribution].setdefault(row.member, row) is row
    assert set(installs) == set(names.values())

    for name, members in installs.items():
        required = [name]
        satisfied = members[name].release is not None
        for member in required:
            for dep, version_range in deps[members[member].release]:
                if dep != member:
                    satisfied &= dep in members and satisfies_range(
                        version_range, members[dep].version
                    )
                if dep in members and dep not in required:
                    required.append(dep)
        assert set(members) == set(required)
        assert {row.resolved for row in members.values()} == {satisfied}
