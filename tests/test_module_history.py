"""Check module history reports against a pure Python reference implementation."""

from collections import defaultdict

import pytest

from depotlens.plans.history import modules
from tests.support import assert_rows_equal, get_reference_rows, rows_of, write_archive
from tests.versions import satisfies_range, parse_range_clauses, order

# Synthetic versions of one module in upload order; some releases list the module twice.
VERSIONS = [["1.10"], ["1.9"], ["v1.100.0", "1.2.3"], [None], ["1.9_01", "undef"]]
VERSIONS += [["9" * 30], ["1."]]
RANGES = [
    None,
    "",
    " ",
    "1.1",
    "!= 1.9, > 1.1",
    "== 1.002003",
    "<1",
    "1,",
    "any",
    ">1.9,<=1.9_1",
]
JOBS = [
    modules.module_version_history,
    modules.match_version_ranges,
    modules.contested_modules,
]


@pytest.fixture(scope="module")
def sources(awkward_sources):
    uploads = [
        (-n, "Home", "1", "OWN", f"h{n}", n // 2) for n in range(1, len(VERSIONS) + 1)
    ]
    uploads += [(-20, "Split", "1", "OWN", "s", 0), (-21, "Copy", "1", "OTHER", "c", 2)]
    provides = [
        (f"OWN/h{n}", "Odd::M", v)
        for n, versions in enumerate(VERSIONS, 1)
        for v in versions
    ]
    provides += [provides[0], ("OWN/s", "Odd::M", "0.1"), ("OTHER/c", "Odd::M", "V1.1")]
    extra_rows = {
        "src_uploads": [(seq - 10_000, *rest) for seq, *rest in uploads],
        "src_provides": provides,
        "src_meta_dependency": [
            (r, "Odd::M", v, None, None) for v in RANGES for r in (None, v)
        ],
    }
    return {
        name: rows + extra_rows.get(name, []) for name, rows in awkward_sources.items()
    }


@pytest.fixture(scope="module")
def folder(sources, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("shipped"), **sources)


@pytest.fixture(scope="module")
def results(spark, background, folder):
    return {
        job: background(lambda job=job: rows_of(job(spark, folder))) for job in JOBS
    }


@pytest.fixture(scope="module")
def history(folder):
    """Map each release to its (time, release, distribution, author) tuple."""
    return {
        r[0]: (r[5], r[0], r[1], r[3])
        for r in get_reference_rows(folder, "release_history")
    }


@pytest.fixture(scope="module")
def shipped(sources, history):
    versions_by_module = defaultdict(set)
    for release, module, version in sources["src_provides"]:
        if module is not None and release in history:
            versions_by_module[module].add((history[release], version))
    return versions_by_module


def test_module_version_history(results, shipped):
    expected = []
    for module, rows in shipped.items():
        sorted_keys = sorted({order(version) for _, version in rows} - {None})
        for upload, version in rows:
            version_key = order(version)
            earlier_keys = [
                order(v)
                for other, v in rows
                if other < upload and other[2] == upload[2]
            ]
            is_downgrade = bool(version_key) and any(
                key and key > version_key for key in earlier_keys
            )
            rank = version_key and sorted_keys.index(version_key) + 1
            expected.append((module, upload[1], version, upload[2], rank, is_downgrade))
    assert_rows_equal(results[modules.module_version_history].result(), expected)


def test_match_version_ranges(results, sources, shipped):
    releases_by_requirement = defaultdict(set)
    expected = []
    for release, module, version_range, *_ in sources["src_meta_dependency"]:
        if module is not None:
            releases_by_requirement[module, version_range].add(release)
    for (module, version_range), releases in releases_by_requirement.items():
        candidates = shipped.get(module, ())
        matches = {
            upload
            for upload, version in candidates
            if satisfies_range(version_range, version)
        }
        counts = len(releases - {None}), len(dict(candidates)), len(matches)
        latest_match = max(matches)[1] if matches else None
        expected.append(
            (
                module,
                version_range,
                bool(parse_range_clauses(version_range)),
                *counts,
                latest_match,
            )
        )
    assert_rows_equal(results[modules.match_version_ranges].result(), expected)


def test_contested_modules(results, folder, history, shipped):
    indexed = {
        (module, name) for module, _, name in get_reference_rows(folder, "build_module")
    }
    uploads_by_dist, expected = defaultdict(list), []
    for upload in sorted(history.values()):
        uploads_by_dist[upload[2]].append(upload)
    for module, rows in shipped.items():
        uploads = sorted(dict(rows))
        dist_names = {upload[2] for upload in uploads}
        for name in dist_names if len(dist_names) > 1 else ():
            provider_uploads = [upload for upload in uploads if upload[2] == name]
            time, release, _, author = provider_uploads[0]
            is_known_author = any(
                u[3] == author and u[0] <= time for u in uploads_by_dist[uploads[0][2]]
            )
            flags = (
                provider_uploads[0] == uploads[0],
                not is_known_author,
                uploads_by_dist[name][-1] in provider_uploads,
            )
            expected.append(
                (
                    module,
                    name,
                    len(provider_uploads),
                    release,
                    *flags,
                    (module, name) in indexed,
                )
            )
    assert_rows_equal(results[modules.contested_modules].result(), expected)
