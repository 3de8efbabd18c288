"""Jobs that read metadata documents, against the same work done row by row in Python."""

import pytest

from depotlens.plans.ingest import loading, updates
from depotlens.plans.warehouse.build import build_warehouse_from_mirror
from depotlens.sinks.incremental import KeyedTable
from depotlens.sinks.snapshot import read_snapshot
from depotlens.sources.markup import scan_document
from depotlens.sources.schemas import SOURCE_COLUMNS
from depotlens.streaming.metadata import stream_check_documents
from tests.support import assert_rows_equal, get_reference_rows, rows_of


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("output")


@pytest.fixture(scope="module")
def results(spark, background, awkward, output):
    def run(job, times=1):
        return [
            rows_of(job(spark, awkward, str(output / job.__name__)))
            for _ in range(times)
        ]

    once = [
        build_warehouse_from_mirror,
        updates.refresh_graph_metrics,
        stream_check_documents,
        loading.build_package_index,
        loading.extract_meta_distribution,
        loading.extract_meta_dependency,
    ]
    twice = [
        updates.merge_metadata_delta,
        updates.merge_index_update,
        updates.apply_ratings,
    ]
    started = {
        job: background(run, job, 2 if job in twice else 1) for job in twice + once
    }
    return lambda job: started[job].result()


@pytest.fixture(scope="module")
def scans(awkward_sources):
    return {
        release: scan_document(*text)
        for release, *text in awkward_sources["meta_documents"]
    }


@pytest.fixture(scope="module")
def declared(scans, awkward_sources):
    core = dict(awkward_sources["core_modules"])
    return [
        (release, *requirement, core.get(requirement[0]))
        for release, scan in scans.items()
        for requirement in scan["requirements"]
    ]


@pytest.fixture(scope="module")
def untouched(scans, awkward_sources):
    readable = {release for release, scan in scans.items() if scan["meta"]}
    return [
        row for row in awkward_sources["src_meta_dependency"] if row[0] not in readable
    ]


def test_extracted_flags_and_licences(results, scans):
    expected = [
        (release, scan["meta"], scan["meta_license"]) for release, scan in scans.items()
    ]
    assert_rows_equal(results(loading.extract_meta_distribution)[0], expected)


def test_extracted_requirements(results, declared):
    assert_rows_equal(results(loading.extract_meta_dependency)[0], declared)


def test_merging_documents_replaces_whole_releases_and_can_be_repeated(
    results, declared, untouched
):
    expected = [(*row, "document") for row in declared] + [
        (*row, "prebuilt") for row in untouched
    ]
    for merged in results(updates.merge_metadata_delta):
        assert_rows_equal(merged, expected)


def test_ratings_can_be_applied_again(results):
    assert_rows_equal(*results(updates.apply_ratings))


def test_the_stored_index_ends_up_as_the_listing(spark, results, output):
    first, second = results(updates.merge_index_update)
    listed = [(row[0], row[4], row[5]) for row in first if row[1] != "delete"]
    assert {row[1] for row in first} == {"insert", "update", "delete", "keep"}
    assert {row[1] for row in second} == {"keep"}
    schema = "distribution string, version string, release string"
    stored = KeyedTable(
        spark, output / "merge_index_update/releases", schema, ["distribution"]
    )
    assert_rows_equal(stored.read(), listed)


def test_the_built_index_can_stand_in_for_the_prebuilt_one(spark, results, output):
    results(loading.build_package_index)
    index = read_snapshot(spark, output / "build_package_index/index")
    assert sorted(index) == ["src_auths", "src_dists", "src_mods"]
    for name, table in index.items():
        keys = [row[0] for row in rows_of(table)]
        assert table.dtypes == list(SOURCE_COLUMNS[name].items())
        assert len(keys) == len(set(keys))
    assert index["src_auths"].filter("handle = 'IDLE-9'").count() == 1


def test_verdicts_on_the_document_feed(results, scans, awkward_sources, awkward_folder):
    providers = {
        module: name
        for module, _, name in get_reference_rows(awkward_folder, "build_module")
    }
    core = dict(awkward_sources["core_modules"])
    expected = []
    for release, scan in scans.items():
        modules = {module for module, _, _ in scan["requirements"]}
        offered = {providers[module] for module in modules & providers.keys()}
        missing = sorted(modules - providers.keys() - core.keys())
        expected.append((release, scan["meta"], len(modules), len(offered), missing))
    assert_rows_equal(results(stream_check_documents)[0], expected)
