"""Compare graph operators with pure-Python references on a graph that covers the corner cases."""

import random
from collections import Counter, defaultdict

import pytest

from depotlens.operators import skew
from depotlens.operators.graph import (
    ConvergenceError,
    closure,
    components,
    cycles,
    paths,
)
from depotlens.operators.graph.nearest import find_nearest_target
from depotlens.operators.graph.pagerank import pagerank
from depotlens.operators.graph.propagation import estimate_reach
from depotlens.operators.graph.reach import Reachability
from tests.support import assert_rows_equal, create_df, rows_of


def build_cyclic_graph():
    """Build a dense cyclic core (0-59), a downstream chain (60-79), upstream layers (80-139)
    and disconnected components.
    """
    rng = random.Random(7)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(260)}
    edges |= {(v, v + 1) for v in range(59, 79)}
    edges |= {(v, rng.randrange(v)) for v in range(80, 140) for _ in range(2)}
    edges |= {(140, 141), (141, 140), (142, 143), (143, 144), (144, 142), (145, 144)}
    return sorted(edge for edge in edges if edge[0] != edge[1])


VERTICES = range(148)
EDGES = build_cyclic_graph()
# The second graph variant omits every fifth edge.
EDGE_SUBSET = [edge for i, edge in enumerate(EDGES) if i % 5]
ACYCLIC_EDGES = [(max(edge), min(edge)) for edge in EDGES]


def name(vertex):
    return f"n{vertex * 37 % 149}"


def search(edges, root):
    """Return the lexicographically smallest shortest path from root to each reachable vertex."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    shortest_paths = {root: [name(root)]}
    queue = [root]
    for vertex in queue:
        for neighbor in sorted(adjacency[vertex], key=name):
            if neighbor not in shortest_paths:
                shortest_paths[neighbor] = [*shortest_paths[vertex], name(neighbor)]
                queue.append(neighbor)
    return shortest_paths


REACHABLE = {root: search(EDGES, root) for root in VERTICES}


@pytest.fixture(scope="module")
def results(spark, background):
    """Run the operators with lowered thresholds to exercise the large-graph code paths."""
    vertices = create_df(
        spark, [(v, name(v)) for v in VERTICES], "id bigint, distribution string"
    )
    edges = create_df(spark, EDGES, "src bigint, dst bigint")
    acyclic_edges = create_df(spark, set(ACYCLIC_EDGES), "src bigint, dst bigint")
    masked_edges = [(*edge, 3 if edge in EDGE_SUBSET else 1) for edge in EDGES]
    variant_edges = create_df(
        spark, masked_edges, "src bigint, dst bigint, graphs bigint"
    )
    targets = vertices.selectExpr(
        "id", "distribution AS name", "nullif(id % 17, 0) AS kind"
    )

    def compute_reachability():
        reachability = Reachability(variant_edges, 2)
        assert reachability.landmarks
        attributes = vertices.selectExpr(
            "id", "id * id AS square", "distribution AS least"
        )
        totals = rows_of(
            reachability.totals(
                attributes, {"square": "sum", "least": "min"}, variant=1
            )
        )
        return (
            dict(rows_of(reachability.descendants())),
            dict(rows_of(reachability.ancestors())),
            totals,
        )

    def detect_communities():
        labels, modularity = components.communities(edges)
        return dict(rows_of(labels)), modularity

    tasks = {
        "counts": compute_reachability,
        "cycles": lambda: rows_of(
            cycles.strongly_connected_components(cycles.trim_acyclic_edges(edges))
        ),
        "costs": lambda: rows_of(paths.edge_costs(vertices, edges)),
        "chains": lambda: rows_of(paths.deepest_chains(vertices, edges)),
        "communities": detect_communities,
        "ranks": lambda: rows_of(pagerank(vertices.select("id"), edges)),
        "closure": lambda: rows_of(closure.transitive_closure(vertices, edges)),
        "targets": lambda: rows_of(find_nearest_target(targets, edges, itself=False)),
        "islands": lambda: rows_of(components.connected_components(edges)),
        "longest": lambda: rows_of(paths.longest_path_lengths(acyclic_edges)),
        "unfinished": lambda: closure.transitive_closure(vertices, edges, max_passes=1),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(closure, "SPARSE_PAIRS", 400)
        patch.setattr(closure, "SPARSE_PAIRS_PER_EDGE", 2)
        patch.setattr(closure, "WIDE_ROOT_PAIRS", 20)
        patch.setattr(closure, "BROADCAST_RIM_PAIRS", 500)
        patch.setattr(cycles, "TRIM_ABOVE_EDGES", 0)
        patch.setattr(closure, "CANDIDATES_PER_PAIR", 4)
        patch.setattr(paths, "OPEN_PATHS_PER_EDGE", 3)
        patch.setattr(paths, "MIN_BUCKET_PAIRS", 6000)
        patch.setattr(skew, "GRID_SIDE", 30)
        futures = {key: background(task) for key, task in tasks.items()}
        yield lambda key: futures[key].result()


def test_closure_has_shortest_distances(results):
    expected = [
        (v, node, len(path) - 1)
        for v in VERTICES
        for node, path in REACHABLE[v].items()
    ]
    assert_rows_equal(results("closure"), expected)


def test_closure_raises_if_not_converged(results):
    with pytest.raises(ConvergenceError):
        results("unfinished")


def test_nearest_targets_excluding_self_match_closure(results):
    candidates = defaultdict(list)
    for root, node, distance in results("closure"):
        if distance:
            candidates[root, node % 17 or None].append((distance, name(node), node))
    assert_rows_equal(
        results("targets"), [(*key, *min(rows)) for key, rows in candidates.items()]
    )


def test_reachability_counts_are_exact_for_both_variants_with_landmarks(results):
    descendants, ancestors, _ = results("counts")
    for variant, edges in enumerate([EDGES, EDGE_SUBSET]):
        reachable = {root: search(edges, root) for root in VERTICES}
        ancestor_counts = Counter(
            node for nodes in reachable.values() for node in nodes
        )
        for vertex in VERTICES:
            assert (
                descendants.get(vertex, [0, 0])[variant] == len(reachable[vertex]) - 1
            )
            assert ancestors.get(vertex, [0, 0])[variant] == ancestor_counts[vertex] - 1


def test_totals_are_exact_with_landmarks(results):
    reachable = {root: search(EDGE_SUBSET, root) for root in VERTICES}
    expected = [
        (v, sum(n * n for n in ids), min(map(name, ids)))
        for v, ids in reachable.items()
    ]
    assert_rows_equal(results("counts")[2], expected)


def test_strongly_connected_components(results):
    sccs = {
        v: [other for other in REACHABLE[v] if v in REACHABLE[other]] for v in VERTICES
    }
    assert_rows_equal(
        results("cycles"), [(v, min(scc)) for v, scc in sccs.items() if len(scc) > 1]
    )


def test_longest_paths(results):
    lengths = Counter()
    for src, dst in sorted(ACYCLIC_EDGES):
        lengths[src] = max(lengths[src], lengths[dst] + 1)
    assert_rows_equal(results("longest"), lengths.items())


def test_deepest_chains_break_ties_lexicographically(results):
    deepest = [
        min(REACHABLE[v].values(), key=lambda path: (-len(path), path[-1]))
        for v in VERTICES
    ]
    expected = [
        (path[0], path[-1], len(path) - 1, path) for path in deepest if len(path) > 1
    ]
    assert_rows_equal(results("chains"), expected)


def test_edge_costs_match_brute_force_edge_removal(results):
    def count_lost_vertices(edge):
        return len(REACHABLE[edge[0]]) - len(
            search([e for e in EDGES if e != edge], edge[0])
        )

    assert_rows_equal(
        results("costs"),
        [(*edge, len(REACHABLE[edge[1]]), count_lost_vertices(edge)) for edge in EDGES],
    )


def test_connected_components(results):
    members = defaultdict(set)
    for vertex, label in results("islands"):
        members[label].add(vertex)
    undirected = EDGES + [(dst, src) for src, dst in EDGES]
    expected = {frozenset(search(undirected, src)) for src, _ in EDGES}
    assert set(map(frozenset, members.values())) == expected


def test_pagerank_matches_power_iteration(results):
    num_vertices = len(VERTICES)
    out_degree = Counter(src for src, _ in EDGES)
    scores = [1 / num_vertices] * num_vertices
    for _ in range(20):
        contribs = [
            sum(scores[v] for v in VERTICES if not out_degree[v]) / num_vertices
        ] * num_vertices
        for src, dst in EDGES:
            contribs[dst] += scores[src] / out_degree[src]
        scores = [0.15 / num_vertices + 0.85 * contrib for contrib in contribs]
    assert_rows_equal(results("ranks"), enumerate(scores))


def test_communities_report_correct_modularity(results):
    labels, modularity = results("communities")
    edges = {frozenset(edge) for edge in EDGES}
    degree_sums = Counter(labels[vertex] for edge in edges for vertex in edge)
    num_internal = sum(labels[a] == labels[b] for a, b in edges)
    expected = num_internal / len(edges) - sum(
        (n / 2 / len(edges)) ** 2 for n in degree_sums.values()
    )
    assert modularity == pytest.approx(expected)
    assert modularity > 0.3


def test_reach_estimates_stay_within_tolerance_above_sketch_capacity(spark):
    num_vertices = 20_000
    tree = spark.range(1, num_vertices).selectExpr("id DIV 32 AS src", "id AS dst")
    exact = Counter()
    for vertex in range(num_vertices - 1, 0, -1):
        exact[vertex // 32] += exact[vertex] + 1
    for vertex, estimate in rows_of(estimate_reach(tree)):
        assert estimate == pytest.approx(
            exact[vertex], rel=0.1 if exact[vertex] > 1000 else 0
        )
