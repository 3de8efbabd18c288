"""The optimized closure for large sparse graphs matches a reference search at lower cost."""

import random

import pytest

from depotlens.operators.graph import closure
from depotlens.runtime import parallel
from tests.support import assert_rows_equal, create_df, rows_of
from tests.test_hubs import compute_distances

EDGE_SCHEMA = "src bigint, dst bigint"
# A chain of libraries (0-11) containing a cycle, and applications (100-199) with no dependents.
LIBRARY_EDGES = [*((v, v + 1) for v in range(11)), (6, 3)]
EDGES = LIBRARY_EDGES + [
    (v, n) for v in range(100, 200) for n in random.Random(v).sample(range(12), 2)
]
DISTANCES = compute_distances(EDGES)
CLOSURE_ROWS = [
    (v, node, d) for v in DISTANCES for node, d in DISTANCES[v].items() if d
]


def lower_size_thresholds(monkeypatch):
    monkeypatch.setattr(closure, "DEFER_ABOVE_EDGES", 0)
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 200)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_roots_without_incoming_edges_are_deferred(spark, monkeypatch):
    lower_size_thresholds(monkeypatch)
    result = closure.shortest_distances(create_df(spark, EDGES, EDGE_SCHEMA))
    assert_rows_equal(result.pairs(), CLOSURE_ROWS)
    assert_rows_equal(
        result.inner_pairs(), [pair for pair in CLOSURE_ROWS if pair[0] < 100]
    )
    file_counts_df = (
        result.pairs().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(count for _, count in rows_of(file_counts_df)) <= parallel.ROWS_PER_TASK


def test_deferred_roots_preserve_graph_bitmasks(spark, monkeypatch):
    lower_size_thresholds(monkeypatch)
    masked_edges = [(*edge, 3 if index % 7 else 1) for index, edge in enumerate(EDGES)]
    pairs = rows_of(
        closure.reachability(
            create_df(spark, masked_edges, f"{EDGE_SCHEMA}, graphs bigint")
        ).pairs()
    )
    for bit in (1, 2):
        distances = compute_distances(
            [edge[:2] for edge in masked_edges if edge[2] & bit]
        )
        expected = [(v, node) for v in distances for node in distances[v] if node != v]
        assert_rows_equal([pair[:2] for pair in pairs if pair[2] & bit], expected)


@pytest.mark.parametrize("edges", [[], [(1, 2), (3, 2)]])
def test_handles_graph_without_inner_roots(spark, monkeypatch, edges):
    lower_size_thresholds(monkeypatch)
    pairs_df = closure.shortest_distances(create_df(spark, edges, EDGE_SCHEMA)).pairs()
    assert_rows_equal(pairs_df, [(*edge, 1) for edge in edges])


def test_detects_dense_closure_in_final_iteration(spark, monkeypatch):
    lower_size_thresholds(monkeypatch)
    result = closure.shortest_distances(create_df(spark, EDGES, EDGE_SCHEMA))
    assert not result.grow_while_sparse(max_pairs=600)
    assert_rows_equal(result.edges().select("src", "dst"), EDGES)
    assert set(EDGES) < set(rows_of(result.shortcuts().select("src", "dst")))
    assert_rows_equal(result.pairs(), CLOSURE_ROWS)
