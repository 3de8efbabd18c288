"""Test incremental graph metric refreshes against a reference BFS on a changing synthetic graph."""

import random

import pytest

from depotlens.operators.graph import refresh
from depotlens.plans.ingest import updates
from depotlens.sinks.incremental import KeyedTable
from tests.support import assert_rows_equal, create_df, rows_of, write_archive

NAMES = {n: f"Task-{n}" if n % 9 == 4 else f"D{n}" for n in range(40)}


def find_reachable(root, edges):
    visited = [root]
    for vertex in visited:
        visited += [dst for src, dst in edges if src == vertex and dst not in visited]
    return visited


def figures(edges):
    eligible_ids = {n for n, name in NAMES.items() if name.startswith("D")}
    eligible_edges = {edge for edge in edges if eligible_ids.issuperset(edge)}
    reversed_edges = {(dst, src) for src, dst in edges}
    return {
        n: (
            len(find_reachable(n, eligible_edges)) if n in eligible_ids else 0,
            len(find_reachable(n, reversed_edges)) - 1,
        )
        for n in NAMES
    }


def moves(old_edges, new_edges):
    old, new = figures(old_edges), figures(new_edges)
    return [
        (NAMES[n], old[n][0], new[n][0], old[n][1], new[n][1])
        for n in old
        if old[n] != new[n]
    ]


@pytest.fixture
def refreshed(spark, tmp_path, tmp_path_factory):
    def run_refresh(edges):
        archive_dir = write_archive(
            tmp_path_factory.mktemp("graph"),
            src_auths=[(1, "ANN", "")],
            src_dists=[(n, name, "1", name, 1) for n, name in NAMES.items()],
            src_mods=[(name, None, n) for n, name in NAMES.items()],
            src_meta_dependency=[
                (f"ANN/{NAMES[src]}", NAMES[dst], "0", "build", None)
                for src, dst in edges
            ],
        )
        return rows_of(updates.refresh_graph_metrics(spark, archive_dir, str(tmp_path)))

    return run_refresh


def test_incremental_refresh_matches_full_recompute(spark, refreshed, tmp_path):
    rng = random.Random(1)
    edges = {tuple(rng.sample(range(40), 2)) for _ in range(45)}
    assert refreshed(edges) == []
    for _ in range(2):
        added_edges = {tuple(rng.sample(range(40), 2)) for _ in range(3)}
        old_edges, edges = (
            edges,
            edges - set(rng.sample(sorted(edges), 3)) | added_edges,
        )
        assert moves(old_edges, edges)
        assert_rows_equal(refreshed(edges), moves(old_edges, edges))
    assert refreshed(edges) == []
    metrics_table = KeyedTable(
        spark, f"{tmp_path}/graph_metrics", updates.METRICS_SCHEMA, ["id"]
    )
    assert_rows_equal(
        metrics_table.read(),
        [(n, NAMES[n], *metrics) for n, metrics in figures(edges).items()],
    )


def test_refresh_detects_reverted_change_after_interrupted_run(refreshed, monkeypatch):
    old_edges = {(0, 1), (1, 2)}
    new_edges = {(0, 1), (3, 0)}
    original_merge = updates._merge_figures

    def merge_and_interrupt(*args):
        original_merge(*args)
        raise InterruptedError

    refreshed(old_edges)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(updates, "_merge_figures", merge_and_interrupt)
        refreshed(new_edges)
    assert_rows_equal(refreshed(old_edges), moves(new_edges, old_edges))


def test_closure_excludes_edges_irrelevant_to_affected_metrics(spark, monkeypatch):
    relevant_edges = [(0, 1), (1, 2), (3, 2), (0, 5)]
    irrelevant_edges = [(3, 6), (7, 5), (10, 11), (11, 10)]
    rows = [
        (src, dst, NAMES[src], NAMES[dst])
        for src, dst in relevant_edges + irrelevant_edges
    ]
    edges_df = create_df(
        spark, rows, "src bigint, dst bigint, distribution string, dependency string"
    )
    vertices_df = create_df(spark, NAMES.items(), "id bigint, distribution string")
    recorded_edges = set()
    original_graph_metrics = refresh.graph_metrics

    def graph_metrics_spy(vertices_df, edges_df):
        recorded_edges.update(rows_of(edges_df.select("src", "dst")))
        return original_graph_metrics(vertices_df, edges_df)

    monkeypatch.setattr(refresh, "graph_metrics", graph_metrics_spy)
    changed_edges_df = create_df(spark, [(1, 2)], "src bigint, dst bigint")
    result_df = refresh.recompute_affected_metrics(
        vertices_df, edges_df, changed_edges_df
    )
    assert_rows_equal(result_df, [(0, 4, None), (1, 2, None), (2, None, 3)])
    assert recorded_edges == set(relevant_edges)
