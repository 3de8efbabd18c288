"""Tests that edge costs need only the closure pairs of vertices with incoming edges."""

from depotlens.operators.graph import closure, paths
from tests.support import assert_rows_equal, create_df
from tests.test_hubs import compute_distances
from tests.test_large_closures import (
    EDGE_SCHEMA,
    EDGES,
    DISTANCES,
    lower_size_thresholds,
)


def test_costs_match_brute_force_edge_removal_without_full_closure(spark, monkeypatch):
    def count_newly_unreachable(edge):
        still_reachable = compute_distances(
            [other for other in EDGES if other != edge]
        ).get(edge[0], [edge[0]])
        return len(DISTANCES[edge[0]]) - len(still_reachable)

    lower_size_thresholds(monkeypatch)
    monkeypatch.delattr(closure.Closure, "pairs")
    costs_df = paths.edge_costs(
        create_df(spark, zip(DISTANCES), "id bigint"),
        create_df(spark, EDGES, EDGE_SCHEMA),
    )
    assert_rows_equal(
        costs_df,
        [
            (*edge, len(DISTANCES[edge[1]]), count_newly_unreachable(edge))
            for edge in EDGES
        ],
    )
