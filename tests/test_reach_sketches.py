"""Reach sketches are propagated only between intermediate vertices."""

import pytest

from depotlens.operators.graph.propagation import estimate_reach
from tests.support import IntermediateRowCounter, assert_rows_equal, create_df, rows_of
from tests.test_hubs import compute_distances
from tests.test_large_closures import EDGE_SCHEMA, EDGES, LIBRARY_EDGES


@pytest.mark.parametrize(
    "edges", [EDGES, [edge[::-1] for edge in EDGES]], ids=["down", "up"]
)
def test_iterations_materialize_only_intermediate_vertices(spark, monkeypatch, edges):
    edges_df = create_df(spark, edges, EDGE_SCHEMA)
    distances = compute_distances(edges)
    rows, row_counts = IntermediateRowCounter(monkeypatch).during(
        lambda: rows_of(estimate_reach(edges_df))
    )
    assert_rows_equal(
        rows, [(vertex, len(reached) - 1) for vertex, reached in distances.items()]
    )
    assert [count for count in row_counts if count > 2 * len(LIBRARY_EDGES)] == [
        len(distances)
    ]
