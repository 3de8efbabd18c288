"""Path queries: longest paths, lexicographically smallest shortest paths and edge removal costs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph import ConvergenceError
from depotlens.operators.graph.closure import (
    WIDE_ROOT_PAIRS,
    Closure,
    shortest_distances,
    add_self_pairs,
)
from depotlens.operators.graph.cycles import (
    strongly_connected_components,
    trim_acyclic_edges,
)
from depotlens.operators.graph.propagation import propagate, reverse_edges
from depotlens.operators.graph.reach import Reachability
from depotlens.operators.pairs import fingerprint_sets
from depotlens.operators.skew import (
    approx_max_group_size_sql,
    grid_join,
    join_size,
    splittable,
)
from depotlens.runtime.parallel import in_bounded_tasks
from depotlens.runtime.scratch import (
    Stored,
    materialize,
    read_stored_tables,
    scratch_scope,
    store,
)

# Path doubling falls back to hop-by-hop propagation above this many open paths per edge.
OPEN_PATHS_PER_EDGE = 8
# A bucket with fewer pairs than this does not justify a separate search.
MIN_BUCKET_PAIRS = 2_000_000
_FIRST_STEP = (
    "src AS origin",
    "dst AS id",
    "named_struct('low', dst, 'high', dst) AS value",
)
_MERGE_STEP_BOUNDS = "named_struct('low', min(value.low), 'high', max(value.high))"


def _doubling_fits_budget(paths: Stored, budget: int) -> bool:
    if paths["widest"] <= WIDE_ROOT_PAIRS:
        return paths["open"] <= budget
    return (
        join_size(paths.rows.selectExpr("ahead AS id"), paths.rows, "id").first().rows
        <= budget
    )


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return (id, length) of the longest path from each DAG vertex with an outgoing edge.

    Each intermediate row is a path from ``id`` that is either open (continuing at ``ahead``) or
    complete. Each pass extends the open paths with a self-join, doubling their length.
    """
    metrics = {
        "open": "count(ahead)",
        "longest": "max(length)",
        "widest": approx_max_group_size_sql("id"),
    }
    initial = paths = store(
        edges.selectExpr("src AS id", "dst AS ahead", "1L AS length"), **metrics
    )
    while paths["open"]:
        if paths["longest"] > initial["open"]:
            raise ConvergenceError(
                "the graph has a cycle, so its paths have no greatest length"
            )
        if not _doubling_fits_budget(paths, OPEN_PATHS_PER_EDGE * initial["open"]):
            seeds = paths.rows.groupBy("id").agg(F.expr("max(length) AS value"))
            reversed_edges = reverse_edges(
                initial.rows.selectExpr("id AS src", "ahead AS dst")
            )
            return propagate(seeds, reversed_edges, "max(value)", "value + 1").toDF(
                "id", "length"
            )
        doubled = (
            paths.rows.filter("ahead IS NOT NULL")
            .toDF("id", "via", "covered")
            .join(paths.rows.toDF("via", "ahead", "length"), "via", "left")
            .selectExpr("id", "ahead", "covered + coalesce(length, 0) AS length")
            .union(paths.rows.filter("ahead IS NULL"))
        )
        paths = store(
            doubled.groupBy("id", "ahead").agg(F.expr("max(length) AS length")),
            **metrics,
        )
    return paths.rows.select("id", "length")


def _find_equivalent_roots(edges: DataFrame) -> DataFrame:
    """Return (src, twin): the smallest vertex with the same successors, whose search is reusable.

    A vertex on a cycle is revisited by its own search, so it always maps to itself.
    """
    cyclic_vertices = strongly_connected_components(
        trim_acyclic_edges(edges)
    ).selectExpr("id", "id AS alone")
    fingerprints = fingerprint_sets(edges.selectExpr("src AS id", "dst AS item")).join(
        cyclic_vertices, "id", "left"
    )
    fingerprints = materialize(
        fingerprints.selectExpr("id AS src", "nvl(string(alone), content) AS kind")
    )
    representatives = fingerprints.groupBy("kind").agg(F.expr("min(src) AS twin"))
    return materialize(
        fingerprints.join(splittable(representatives, "kind"), "kind").drop("kind")
    )


def _search_by_root_bucket(
    closure: Closure, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Search a dense graph one hash bucket of roots at a time, passing their edges to ``search``.

    Roots with identical successors are searched once, and the results are copied to each ``src``.
    Each search is aggregated and freed before the next, so the pair count never greatly exceeds
    that of a sparse closure, regardless of the size of the full closure.
    """
    edges = closure.edges().select("src", "dst")
    root_mapping = _find_equivalent_roots(edges)
    roots = root_mapping.filter("src = twin").select("src")
    with scratch_scope():
        counts = Reachability.of(edges).descendants().join(roots.toDF("id"), "id")
        pair_count = counts.selectExpr("sum(counts[0])").first()[0]
    num_buckets = pair_count // max(closure.sparse_limit, MIN_BUCKET_PAIRS) + 1
    results = []
    for bucket in range(num_buckets):
        root_edges = edges.join(
            roots.filter(f"pmod(xxhash64(src), {num_buckets}) = {bucket}"), "src"
        )
        with scratch_scope() as scope:
            results.append(store(search(root_edges)))
            scope.keep(results[-1])
    return root_mapping.join(
        read_stored_tables(results).withColumnRenamed("src", "twin"), "twin"
    ).drop("twin")


def _search_deepest_chains(vertices: DataFrame, closure: Closure) -> DataFrame:
    names = vertices.selectExpr("id AS dst", "distribution")
    named_edges = materialize(closure.edges().join(names, "dst"))
    extend_path_sql = "struct(value.depth + 1 AS depth, array_append(value.path, distribution) AS path)"
    farthest_sql = (
        "min_by(value, struct(-value.depth, element_at(value.path, -1), id)) AS chain"
    )

    def search(root_edges: DataFrame) -> DataFrame:
        roots = vertices.join(root_edges.selectExpr("src AS id"), "id", "left_semi")
        seed_sql = "struct(0L AS depth, array(distribution) AS path) AS value"
        shortest_paths = propagate(
            roots.selectExpr("id", "id AS root", seed_sql),
            named_edges,
            "min(value)",
            extend_path_sql,
        )
        return (
            shortest_paths.groupBy("root")
            .agg(F.expr(farthest_sql))
            .selectExpr("root AS src", "chain.*")
        )

    chains = _search_by_root_bucket(closure, search).join(
        names.withColumnRenamed("dst", "src"), "src"
    )
    rerooted_path_sql = "array_prepend(slice(path, 2, depth), distribution) AS path"
    return chains.selectExpr(
        "distribution", "element_at(path, -1) AS target", "depth", rerooted_path_sql
    )


def deepest_chains(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (distribution, target, depth, path) for each vertex's farthest reachable vertex.

    Ties are broken by the smallest name, both for the target and at each hop of the path. Names
    are joined only to vertices on a shortest path to a selected target.
    """
    closure = shortest_distances(edges)
    if not closure.grow_while_sparse():
        return _search_deepest_chains(vertices, closure)
    pairs = add_self_pairs(closure.pairs(), vertices)
    farthest = materialize(
        pairs.filter("distance > 0")
        .join(vertices.selectExpr("id AS node", "distribution AS name"), "node")
        .groupBy("root")
        .agg(F.expr("min(struct(-distance AS nearness, name, node)) AS far"))
        .selectExpr(
            "root", "far.node AS goal", "far.name AS target", "-far.nearness AS depth"
        )
    )
    path_vertices = materialize(
        pairs.join(farthest, "root")
        .selectExpr("node AS root", "goal AS node", "depth - distance AS distance")
        .join(pairs, ["root", "node", "distance"], "left_semi")
        .distinct()
    )
    next_hops = (
        path_vertices.toDF("src", "goal", "distance")
        .join(edges, "src")
        .join(
            path_vertices.selectExpr(
                "root AS dst", "node AS goal", "distance + 1 AS distance"
            ),
            ["dst", "goal", "distance"],
            "left_semi",
        )
        .join(vertices.selectExpr("id AS dst", "distribution AS name"), "dst")
        .groupBy("src", "goal")
        .agg(F.expr("min(struct(name, dst)) AS hop"))
        .selectExpr(
            "src AS root", "goal", "hop.dst AS ahead", "array(hop.name) AS names"
        )
    )
    return (
        farthest.join(_resolve_paths(next_hops), ["root", "goal"])
        .join(vertices.selectExpr("id AS root", "distribution"), "root")
        .selectExpr(
            "distribution",
            "target",
            "depth",
            "array_prepend(names, distribution) AS path",
        )
    )


def _resolve_paths(next_hops: DataFrame) -> DataFrame:
    """Extend (root, goal, ahead, names) rows by pointer doubling until all reach their ``goal``."""
    metrics = {"open": "count_if(ahead <> goal)"}
    chains = store(next_hops, **metrics)
    while chains["open"]:
        suffixes = chains.rows.toDF("ahead", "goal", "further", "more")
        extended = chains.rows.join(suffixes, ["ahead", "goal"], "left").selectExpr(
            "root",
            "goal",
            "coalesce(further, ahead) AS ahead",
            "coalesce(concat(names, more), names) AS names",
        )
        previous = chains
        chains = store(extended, **metrics)
        previous.discard()
    return chains.rows


def _search_edge_costs(closure: Closure) -> tuple[DataFrame, DataFrame]:
    """Return (src, dst, saved) and (dst, brings) using searches that never revisit their origin."""

    def search(root_edges: DataFrame) -> DataFrame:
        seeds = root_edges.selectExpr(*_FIRST_STEP)
        first_hop_bounds = propagate(
            seeds, closure.edges(), _MERGE_STEP_BOUNDS, "IF(dst = origin, NULL, value)"
        )
        unique_first_hop = F.expr("IF(value.low = value.high, value.low, NULL) AS dst")
        return first_hop_bounds.groupBy(F.expr("origin AS src"), unique_first_hop).agg(
            F.expr("count(*) AS saved")
        )

    savings = _search_by_root_bucket(closure, search)
    return savings, savings.groupBy(F.expr("src AS dst")).agg(
        F.expr("sum(saved) + 1 AS brings")
    )


def _edge_costs_from_closure(
    vertices: DataFrame, closure: Closure
) -> tuple[DataFrame, DataFrame]:
    """Compute edge costs, using the closure once a path leaves its strongly connected component."""
    pairs = add_self_pairs(closure.inner_pairs(), vertices)
    edges = closure.edges()
    reversed_pairs = pairs.selectExpr("root AS dst", "node AS src", "true AS cyclic")
    flagged_edges = materialize(
        edges.select("src", "dst")
        .join(reversed_pairs, ["src", "dst"], "left")
        .fillna(False)
    )
    cyclic_edges = flagged_edges.filter("cyclic").drop("cyclic")
    exit_edges = flagged_edges.filter("NOT cyclic")

    intra_component = propagate(
        cyclic_edges.selectExpr(*_FIRST_STEP),
        cyclic_edges,
        _MERGE_STEP_BOUNDS,
        "IF(dst = origin, NULL, value)",
    )
    exits = intra_component.join(exit_edges.withColumnRenamed("src", "id"), "id")
    exits = exits.select("origin", "dst", "value").union(
        exit_edges.selectExpr(*_FIRST_STEP)
    )
    cross_component = grid_join(
        exits, pairs.selectExpr("root AS dst", "node AS id"), "dst"
    )
    savings = (
        intra_component.union(cross_component.select("origin", "id", "value"))
        .transform(in_bounded_tasks, closure.pair_count, "origin", "id")
        .groupBy("origin", "id")
        .agg(F.expr(f"{_MERGE_STEP_BOUNDS} AS value"))
        .filter("value.low = value.high")
        .groupBy(F.expr("origin AS src"), F.expr("value.low AS dst"))
        .agg(F.expr("count(*) AS saved"))
    )
    return savings, pairs.groupBy(F.expr("root AS dst")).agg(
        F.expr("count(*) AS brings")
    )


def edge_costs(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge's ``brings`` (reach of ``dst``) and ``saved`` (reach ``src`` would lose).

    Removing an edge disconnects the vertices that ``src`` reaches only through that first hop, so
    it is enough to track the minimum and maximum first hop to each vertex.
    """
    closure = shortest_distances(edges)
    edges = closure.edges().select("src", "dst")
    if closure.grow_while_sparse():
        savings, reach_counts = _edge_costs_from_closure(vertices, closure)
    else:
        savings, reach_counts = _search_edge_costs(closure)
    return (
        edges.join(savings, ["src", "dst"], "left")
        .join(splittable(reach_counts, "dst"), "dst", "left")
        .selectExpr(
            "src", "dst", "coalesce(brings, 1) AS brings", "coalesce(saved, 0) AS saved"
        )
    )
