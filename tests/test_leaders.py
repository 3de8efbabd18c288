"""Top-k reach rankings are exact even though most vertices are pruned by their upper bounds."""

import random

import pytest

from depotlens.operators.graph import blocks, leaders
from depotlens.operators.ranking import top_k
from tests import test_graph
from tests.support import IntermediateRowCounter, create_df, rows_of
from tests.test_hubs import (
    ROWS_PER_EDGE,
    compute_distances,
    build_layered_graph,
    build_overlapping_hubs,
)


def build_preferential_attachment_graph(size):
    """Link each vertex to a few earlier ones, favouring the oldest, and add some reverse edges."""
    rng = random.Random(size)
    edges = {(v, int(v * rng.random() ** 4)) for v in range(1, size) for _ in range(3)}
    return [
        *edges,
        *(edge[::-1] for edge in rng.sample(sorted(edges), 600) if edge[1] > 900),
    ]


# Case name -> (edges, k, number of hubs).
CASES = {
    "grown": (build_preferential_attachment_graph(3000), 10, 512),
    "overlapping": (build_overlapping_hubs(20, 300, 4), 5, 64),
    "tangled": (test_graph.EDGES, 3, 1),
    "loose bounds": (build_layered_graph(9, 60, 3), 4, 8),
    "all tied": ([(v, v + 1) for v in range(0, 400, 2)], 7, 64),
    "more places than vertices": ([(1, 2), (2, 1), (3, 1)], 100, 64),
}


def name(vertex):
    return f"n{vertex * 7919 % 40_009}"


@pytest.fixture(scope="module")
def ranked(spark, background):
    def rank_vertices(edges, k, num_hubs):
        ids = [*compute_distances(edges), 39_999]
        vertices_df = create_df(
            spark, [(v, name(v)) for v in ids], "id bigint, distribution string"
        )
        edges_df = create_df(spark, edges, "src bigint, dst bigint")
        candidates_df = leaders.search_top_k_candidates(
            vertices_df, edges_df, k, num_hubs
        )
        bounds = dict(
            rows_of(leaders.compute_reach_upper_bounds(vertices_df, edges_df, num_hubs))
        )
        return rows_of(top_k(candidates_df, "reach", k)), candidates_df.count(), bounds

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(blocks, "SEARCH_SLOTS", 128)
        row_counter = IntermediateRowCounter(monkeypatch)
        yield {
            case: background(
                row_counter.largest_during,
                lambda case=case: rank_vertices(*CASES[case]),
            )
            for case in CASES
        }


@pytest.mark.parametrize("case", CASES)
def test_upper_bounds_hold_and_ranking_matches_brute_force(ranked, case):
    (rows, _, bounds), _ = ranked[case].result()
    edges, k, _ = CASES[case]
    exact_reach = {
        vertex: len(reached) for vertex, reached in compute_distances(edges).items()
    } | {39_999: 1}
    assert all(bounds[vertex] >= exact_reach[vertex] for vertex in exact_reach)
    top_vertices = sorted(
        exact_reach, key=lambda vertex: (-exact_reach[vertex], name(vertex))
    )[:k]
    assert sorted(rows) == [
        (rank, v, name(v), exact_reach[v]) for rank, v in enumerate(top_vertices, 1)
    ]


@pytest.mark.parametrize("case", ["grown", "all tied"])
def test_exact_reach_is_computed_for_few_vertices(ranked, case):
    (_, candidate_count, _), max_stored_rows = ranked[case].result()
    edges, k, _ = CASES[case]
    assert candidate_count <= 5 * k
    assert max_stored_rows <= ROWS_PER_EDGE * len(edges)


IMPACT_EXPR = "IF(fail > 0, fail * (reach - 1), NULL)"


@pytest.mark.parametrize("small_closure_pairs", [0, leaders.SMALL_CLOSURE_PAIRS])
def test_score_ranking_matches_with_and_without_pruning(
    spark, monkeypatch, small_closure_pairs
):
    monkeypatch.setattr(leaders, "SMALL_CLOSURE_PAIRS", small_closure_pairs)
    reversed_edges = [edge[::-1] for edge in build_preferential_attachment_graph(800)]
    exact_reach = {
        vertex: len(reached)
        for vertex, reached in compute_distances(reversed_edges).items()
    }
    fail_counts = {
        vertex: [0, None, -3, 1, 1, 7, 10**15][vertex % 7] for vertex in exact_reach
    }
    rows = [(vertex, name(vertex), fail) for vertex, fail in fail_counts.items()]
    vertices_df = create_df(spark, rows, "id bigint, distribution string, fail bigint")
    edges_df = create_df(spark, reversed_edges, "dst bigint, src bigint")
    candidates_df = leaders.compute_top_k_reach(
        vertices_df, edges_df, 9, IMPACT_EXPR, down=False
    )

    actual = rows_of(candidates_df.selectExpr("id", "reach", IMPACT_EXPR))
    assert all(reach == exact_reach[vertex] for vertex, reach, _ in actual)
    assert len(actual) == len(exact_reach) if small_closure_pairs else len(actual) <= 45
    impacts = {
        v: fail * (exact_reach[v] - 1)
        for v, fail in fail_counts.items()
        if fail and fail > 0
    }
    top_vertices = sorted(impacts, key=lambda vertex: (-impacts[vertex], name(vertex)))[
        :9
    ]
    assert {
        (vertex, exact_reach[vertex], impacts[vertex]) for vertex in top_vertices
    } <= set(actual)
