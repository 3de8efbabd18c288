"""Metrics stay exact and use O(edges) space on graphs with a quadratic transitive closure."""

import math
import random
from collections import Counter
from functools import partial
from itertools import pairwise

import pytest

from depotlens.operators.graph import blocks, closure, paths, reach
from depotlens.plans.graph import exposure, metrics
from depotlens.plans.warehouse.tables import build_distribution
from tests.support import (
    IntermediateRowCounter,
    assert_rows_equal,
    create_df,
    rows_of,
    write_archive,
)

FAN_OUT = 60
ROWS_PER_EDGE = 6


def hubs(num_hubs):
    """Build hubs that each have their own dependents and dependencies.

    For every second hub, one of its dependents also depends on the next hub.
    """
    hub_ids = [hub * 1000 for hub in range(num_hubs)]
    edges = [(hub + n, hub) for hub in hub_ids for n in range(1, FAN_OUT + 1)]
    edges += [
        (hub, hub + FAN_OUT + n) for hub in hub_ids for n in range(1, FAN_OUT + 1)
    ]
    return edges + [(hub + 1, hub + 1000) for hub in hub_ids[:-1:2]]


def build_overlapping_hubs(num_hubs, width, degree):
    """Connect ``width`` dependents and ``width`` dependencies to ``degree`` random hubs each."""
    rng = random.Random(num_hubs)
    in_edges = [
        (10_000 + n, hub)
        for n in range(width)
        for hub in rng.sample(range(num_hubs), degree)
    ]
    out_edges = [
        (hub, 20_000 + n)
        for n in range(width)
        for hub in rng.sample(range(num_hubs), degree)
    ]
    return in_edges + out_edges


def build_layered_graph(num_layers, width, degree, first_id=30_000):
    """Build a layered DAG with no hubs, where each vertex reaches most vertices a few layers down."""
    rng = random.Random(width)
    starts = range(first_id, first_id + (num_layers - 1) * width, width)
    sources = ((start + n, start + width) for start in starts for n in range(width))
    return [
        (src, next_start + n)
        for src, next_start in sources
        for n in rng.sample(range(width), degree)
    ]


def build_two_scc_graph():
    ring = [(n, (n * factor + 1) % 301) for n in range(301) for factor in (1, 2, 5)]
    edges = {
        (a + offset, b + offset) for a, b in ring for offset in (0, 1000) if a != b
    }
    return [*edges, (7, 1007), (2000, 3), (1003, 2001)]


def compute_distances(edges):
    adjacency = {vertex: [] for edge in edges for vertex in edge}
    for src, dst in edges:
        adjacency[src].append(dst)
    distances = {}
    for root in adjacency:
        distances[root], queue = {root: 0}, [root]
        for vertex in queue:
            for neighbor in adjacency[vertex]:
                if neighbor not in distances[root]:
                    distances[root][neighbor] = distances[root][vertex] + 1
                    queue.append(neighbor)
    return distances


LAYERED_EDGES = build_layered_graph(6, 450, 3)
# Combine hubs and layers. Some pairs are connected both within the layers and through a hub.
MIXED_EDGES = [*build_overlapping_hubs(10, 200, 3), *LAYERED_EDGES]
MIXED_EDGES += [
    *((30_450 + n, n) for n in range(10)),
    *((n, 31_350 + 7 * n) for n in range(10)),
]
GRAPHS = {
    "2": hubs(2),
    "12": hubs(12),
    "100": hubs(100),
    "cycles": build_two_scc_graph(),
    "overlapping": build_overlapping_hubs(40, 2500, 6),
    "layered": LAYERED_EDGES,
    "mixed": MIXED_EDGES,
}
EDGES = [
    *hubs(4),
    (FAN_OUT + 1, 2),
    *((a + 500, b + 500) for a, b in build_overlapping_hubs(16, 200, 4)),
]
DISTANCES = compute_distances(EDGES)
JOBS = [exposure.author_reach, exposure.retest_set, exposure.broken_installs]
JOBS += [exposure.license_exposure, exposure.minimum_language_version]
JOBS += [exposure.runtime_footprint, exposure.install_risk]
JOBS += [metrics.weight, metrics.volatility, build_distribution]
# The second variant of the mixed graph omits every seventh edge.
EDGE_SUBSET = [edge for i, edge in enumerate(MIXED_EDGES) if i % 7]
# The dependents of a hub all have the same edges, but one of them lies on a cycle with it.
TWO_HUB_EDGES = [*hubs(2), (FAN_OUT + 1, 2)]
VERTEX_ATTRIBUTES = {
    v: (
        v,
        [None, "a", "b"][v % 3],
        v * v - 9 * 10**8,
        v / 8,
        1 + v % 5 / 999 if v % 2 else None,
    )
    for v in compute_distances(MIXED_EDGES)
    if v % 11
}


def name(vertex):
    return f"D{vertex}"


def get_license(vertex):
    return [None, "mit", "MIT"][vertex % 3]


@pytest.fixture(scope="module")
def measured(spark, background, tmp_path_factory):
    """Yield futures for each task's result and the row count of its largest intermediate table."""
    deps = [(v, name(dst)) for v, dst in EDGES]
    deps += [(v, f"Gone{v % 7}") for v in DISTANCES if v % 4 == 0]
    deps += [(v, f"Core{v % 3}") for v in DISTANCES if v % 25 == 0]
    folder = write_archive(
        tmp_path_factory.mktemp("hubs"),
        src_auths=[(n, f"A{n}", "") for n in range(50)],
        src_dists=[(v, name(v), "1", name(v), v % 50) for v in DISTANCES],
        src_mods=[(name(v), None, v) for v in DISTANCES],
        src_uploads=[
            (v, name(v), "1", "A", "f", 1733011199 + (v % 5 == 0)) for v in DISTANCES
        ],
        src_testers=[
            (name(v), "1", 99, v % 2 or None, 0, 0) for v in DISTANCES if v % 3
        ],
        src_meta_dependency=[
            (f"A{v % 50}/{name(v)}", m, "0", "runtime", None) for v, m in deps
        ],
        src_meta_distribution=[
            (v, f"A{v % 50}/{name(v)}", 1, get_license(v)) for v in DISTANCES
        ],
        core_modules=[("Core0", 5.6), ("Core1", 5.8), ("Core2", 5.8), (name(0), 9.0)],
    )

    def collect_counts(reachability):
        strategies = reachability.landmarks is not None, reachability.swept is not None
        return (
            dict(rows_of(reachability.descendants())),
            dict(rows_of(reachability.ancestors())),
            strategies,
        )

    def run_single_graph(edges):
        return collect_counts(
            reach.Reachability.of(create_df(spark, edges, "src bigint, dst bigint"))
        )

    def run_variants():
        masked_edges = [
            (*edge, 3 if i % 7 else 1) for i, edge in enumerate(MIXED_EDGES)
        ]
        reachability = reach.Reachability(
            create_df(spark, masked_edges, "src bigint, dst bigint, graphs bigint"), 2
        )
        schema = "id bigint, colour string, whole bigint, eighths double, factor double"
        attributes = create_df(spark, VERTEX_ATTRIBUTES.values(), schema).selectExpr(
            "*", "IF(factor IS NULL, NULL, struct(factor, string(id))) AS least"
        )
        aggs = {"whole": "sum", "eighths": "sum", "factor": "product", "least": "min"}
        return collect_counts(reachability), rows_of(
            reachability.totals(attributes, aggs, variant=1, by=["colour"])
        )

    def run_path_operator(operator):
        vertex_rows = [(v, name(v)) for v in compute_distances(TWO_HUB_EDGES)]
        vertices = create_df(spark, vertex_rows, "id bigint, distribution string")
        return rows_of(
            operator(
                vertices, create_df(spark, TWO_HUB_EDGES, "src bigint, dst bigint")
            )
        )

    tasks = {"variants": run_variants}
    tasks |= {
        op: partial(run_path_operator, op)
        for op in (paths.deepest_chains, paths.edge_costs)
    }
    tasks |= {
        key: lambda edges=edges: run_single_graph(edges)
        for key, edges in GRAPHS.items()
    }
    tasks |= {job: lambda job=job: rows_of(job(spark, folder)) for job in JOBS}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(closure, "SPARSE_PAIRS", 0)
        patch.setattr(closure, "SPARSE_PAIRS_PER_EDGE", 2)
        patch.setattr(reach, "WAVE_ROWS", 0)
        patch.setattr(reach, "WAVE_ROWS_PER_EDGE", 2)
        patch.setattr(blocks, "SEARCH_SLOTS", 256)
        patch.setattr(blocks, "TILE_SIDE", 400)
        patch.setattr(blocks, "FILL", 1)
        row_counter = IntermediateRowCounter(patch)
        yield {
            key: background(row_counter.largest_during, task)
            for key, task in tasks.items()
        }


def assert_counts(descendants, ancestors, edges, variant=0):
    for counts, directed in (
        (descendants, edges),
        (ancestors, [edge[::-1] for edge in edges]),
    ):
        for vertex, reachable in compute_distances(directed).items():
            assert counts.get(vertex, [0, 0])[variant] == len(reachable) - 1


@pytest.mark.parametrize("graph", GRAPHS)
def test_reachability_counts_match_bfs(measured, graph):
    (descendants, ancestors, strategies), peak_rows = measured[graph].result()
    assert_counts(descendants, ancestors, GRAPHS[graph])
    assert strategies == (graph != "layered", graph in ("layered", "mixed"))
    assert peak_rows <= ROWS_PER_EDGE * len(GRAPHS[graph])


def test_variant_counts_and_totals_with_landmarks_and_sweep(measured):
    ((descendants, ancestors, strategies), totals), peak_rows = measured[
        "variants"
    ].result()
    assert strategies == (True, True)
    for variant, edges in enumerate((MIXED_EDGES, EDGE_SUBSET)):
        assert_counts(descendants, ancestors, edges, variant)
    expected = []
    for root, reachable in (
        {v: [v] for v in VERTEX_ATTRIBUTES} | compute_distances(EDGE_SUBSET)
    ).items():
        attributes = [VERTEX_ATTRIBUTES[v] for v in reachable if v in VERTEX_ATTRIBUTES]
        for colour in {row[1] for row in attributes}:
            ids, _, integers, eighths, factors = zip(
                *(row for row in attributes if row[1] == colour)
            )
            non_null = [(factor, str(v)) for v, factor in zip(ids, factors) if factor]
            product = math.prod(factor for factor, _ in non_null) if non_null else None
            minimum = min(non_null, default=None)
            expected.append(
                (root, colour, sum(integers), sum(eighths), product, minimum)
            )
    assert_rows_equal(
        [(*row[:-1], row[-1] and tuple(row[-1])) for row in totals], expected
    )
    assert peak_rows <= ROWS_PER_EDGE * len(MIXED_EDGES)


def test_vertices_with_identical_edges_share_one_traversal(measured):
    reachable = compute_distances(TWO_HUB_EDGES)
    chains, peak_rows = measured[paths.deepest_chains].result()
    farthest = {
        v: min((-d, name(node)) for node, d in reachable[v].items())
        for v in dict(TWO_HUB_EDGES)
    }
    assert_rows_equal(
        [row[:3] for row in chains],
        [(name(v), n, -d) for v, (d, n) in farthest.items()],
    )
    named_edges = {(name(src), name(dst)) for src, dst in TWO_HUB_EDGES}
    for start, target, depth, path in chains:
        assert (path[0], path[depth:]) == (start, [target]) and set(
            pairwise(path)
        ) <= named_edges
    assert peak_rows <= ROWS_PER_EDGE * len(TWO_HUB_EDGES)

    def count_lost_vertices(edge):
        still_reachable = compute_distances(
            [other for other in TWO_HUB_EDGES if other != edge]
        ).get(edge[0], [edge[0]])
        return len(reachable[edge[0]]) - len(still_reachable)

    costs, peak_rows = measured[paths.edge_costs].result()
    assert_rows_equal(
        costs,
        [
            (*edge, len(reachable[edge[1]]), count_lost_vertices(edge))
            for edge in TWO_HUB_EDGES
        ],
    )
    assert peak_rows <= ROWS_PER_EDGE * len(TWO_HUB_EDGES)


def expected_rows(job):
    if job is exposure.author_reach:
        for author in range(50):
            owned = {v for v in DISTANCES if v % 50 == author}
            dependents = [
                v for v in DISTANCES.keys() - owned if owned & DISTANCES[v].keys()
            ]
            yield f"A{author}", len(owned), len(dependents), len(
                {v % 50 for v in dependents}
            )
    ancestor_counts = Counter(
        vertex for reachable in DISTANCES.values() for vertex in reachable
    )
    for root, reachable in DISTANCES.items():
        if job is metrics.weight:
            yield name(root), len(reachable)
        elif job is metrics.volatility:
            yield name(root), ancestor_counts[root] - 1
        elif job is build_distribution:
            author = f"A{root % 50}"
            test_counts = (99, root % 2 or None, 0, 0) if root % 3 else [None] * 4
            metadata = (
                name(root),
                "1",
                author,
                1,
                get_license(root),
                f"{author}/{name(root)}",
                None,
            )
            yield *metadata, *test_counts, None, 0, len(reachable), ancestor_counts[
                root
            ] - 1
        elif job is exposure.retest_set:
            if changed := [(d, name(v)) for v, d in reachable.items() if v % 5 == 0]:
                yield name(root), len(changed), *min(changed)[::-1]
        elif job is exposure.broken_installs:
            if missing := [
                (d, f"Gone{v % 7}") for v, d in reachable.items() if v % 4 == 0
            ]:
                yield name(root), len({module for _, module in missing}), *min(missing)
        elif job is exposure.license_exposure:
            for license_name in {get_license(v) for v in reachable if v != root}:
                deps = [
                    (d, name(v))
                    for v, d in reachable.items()
                    if d and get_license(v) == license_name
                ]
                yield name(root), license_name, len(deps), *min(deps)[::-1]
        elif job is exposure.minimum_language_version:
            core_versions = {v: 5.8 if v % 3 else 5.6 for v in reachable if v % 25 == 0}
            strictest = min(
                core_versions,
                key=lambda v: (-core_versions[v], reachable[v], name(v)),
                default=None,
            )
            reason = (
                (name(strictest), f"Core{strictest % 3}")
                if core_versions
                else (None, None)
            )
            yield name(root), core_versions.get(root), core_versions.get(
                strictest
            ), *reason
        elif job is exposure.runtime_footprint:
            yield name(root), len(reachable), len(reachable), 0
        elif job is exposure.install_risk:
            pass_rates = [(0.99 if v % 2 else 1.0, name(v)) for v in reachable if v % 3]
            success_probability = 0.99 ** sum(rate < 1 for rate, _ in pass_rates)
            risk_fields = (
                (success_probability, min(pass_rates)[1])
                if pass_rates
                else (None, None)
            )
            yield name(root), len(reachable), len(reachable) - len(
                pass_rates
            ), *risk_fields, 0


@pytest.mark.parametrize("job", JOBS)
def test_reports_match_python_reference(measured, job):
    rows, peak_rows = measured[job].result()
    assert_rows_equal(rows, expected_rows(job))
    assert peak_rows <= ROWS_PER_EDGE * len(EDGES)
