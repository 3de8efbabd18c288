"""Tests for reuse and invalidation of cached tables when an archive's sources are replaced."""

from depotlens.plans.archive import Archive
from depotlens.runtime.scratch import scratch_scope
from tests.support import IntermediateRowCounter, assert_rows_equal, rows_of


def test_replacing_ratings_reuses_closure(small, monkeypatch):
    expected = rows_of(small.graph_metrics)
    empty_ratings_df = small["src_ratings"].limit(0)

    def collect_metrics():
        return rows_of(small.replace(src_ratings=empty_ratings_df).graph_metrics)

    rows, intermediate_counts = IntermediateRowCounter(monkeypatch).during(
        collect_metrics
    )
    assert_rows_equal(rows, expected)
    assert intermediate_counts == []


def test_replacing_dependencies_rebuilds_graph(small):
    assert not small.stored_edges.isEmpty()
    updated_archive = small.replace(
        src_meta_dependency=small["src_meta_dependency"].limit(0)
    )
    assert updated_archive.stored_edges.isEmpty()


def test_released_scratch_tables_are_not_reused(small):
    with scratch_scope():
        archive = Archive(small.sources)
        expected = rows_of(archive.vertices)
    assert_rows_equal(
        archive.replace(src_ratings=small["src_ratings"]).vertices, expected
    )
