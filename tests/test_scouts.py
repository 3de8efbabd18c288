"""Test that a dense transitive closure is detected before it is materialized."""

import pytest

from depotlens.operators.graph import closure
from depotlens.operators.graph.reach import Reachability
from depotlens.operators.graph.scouts import MAX_SAMPLE_HOPS, estimate_mean_reach
from tests.support import IntermediateRowCounter, create_df, rows_of
from tests.test_hubs import ROWS_PER_EDGE, assert_counts, build_layered_graph

EDGE_SCHEMA = "src bigint, dst bigint"


@pytest.mark.parametrize(
    "edges, expected",
    [
        ([], 0),
        ([(v, v // 5 * 5 + (v + 1) % 5) for v in range(500)], 4),
        ([(v, (v + 1) % 500) for v in range(500)], MAX_SAMPLE_HOPS),
        ([*((v, v + 100) for v in range(40)), *((-1, v) for v in range(200, 900))], 1),
    ],
    ids=["no edges", "small rings", "one long ring", "one bundle"],
)
def test_estimate_mean_reach(spark, edges, expected):
    assert estimate_mean_reach(create_df(spark, edges, EDGE_SCHEMA)) == expected


def test_large_dense_closure_aborts_after_materializing_only_edges(spark, monkeypatch):
    width = 10_000
    row_counter = IntermediateRowCounter(monkeypatch)
    edges_df = spark.range(11 * width * 3).selectExpr(
        "id DIV 3 AS src",
        f"(id DIV {3 * width} + 1) * {width} + pmod(xxhash64(id), {width}) AS dst",
        "1L AS graphs",
    )
    is_sparse, row_counts = row_counter.during(
        lambda: closure.reachability(edges_df).grow_while_sparse()
    )
    assert (is_sparse, row_counts) == (False, [11 * width * 3])


def test_sparse_closure_completes_with_size_estimation(spark, monkeypatch):
    monkeypatch.setattr(closure, "FORECAST_ABOVE_PAIRS", 0)
    monkeypatch.setattr(closure, "SPARSE_PAIRS", 0)
    assert closure.shortest_distances(
        create_df(spark, build_layered_graph(4, 200, 2), EDGE_SCHEMA)
    ).grow_while_sparse()


def test_counts_with_size_estimation_match_reference_traversal(spark, monkeypatch):
    monkeypatch.setattr(closure, "FORECAST_ABOVE_PAIRS", 0)
    edges = build_layered_graph(10, 300, 3)
    row_counter = IntermediateRowCounter(monkeypatch)

    def count_reachable():
        reachability = Reachability.of(create_df(spark, edges, EDGE_SCHEMA))
        return dict(rows_of(reachability.descendants())), dict(
            rows_of(reachability.ancestors())
        )

    counts, max_materialized_rows = row_counter.largest_during(count_reachable)
    assert_counts(*counts, edges)
    assert max_materialized_rows <= ROWS_PER_EDGE * len(edges)
