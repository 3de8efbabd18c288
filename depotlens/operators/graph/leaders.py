"""Find the top-k vertices by reach without computing an exact count for every vertex.

An upper bound is computed for every vertex in space linear in the graph size. Exact counts are then
computed in descending order of bound, stopping once no remaining vertex can enter the top k.

The bound has two parts. *Hubs*, the vertices with the highest in-degree, are counted exactly by one
bitmap search with a bit per hub. All other vertices are counted once per path to them, after
contracting each strongly connected component into one vertex. Every reachable vertex has at least
one such path, so the bound never undercounts. It is usually tight, as paths mostly merge at hubs.

Computing bounds takes a few dozen passes regardless of the edge count. A small transitive closure
takes fewer, so ``compute_top_k_reach`` tries that first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.operators.graph import blocks, cycles
from depotlens.operators.graph.bitmaps import WORD_BITS
from depotlens.operators.graph.closure import reachability
from depotlens.operators.graph.propagation import (
    HOPS_PER_PASS,
    propagate,
    reverse_edges,
)
from depotlens.operators.graph.reach import Reachability
from depotlens.operators.skew import splittable
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import materialize, scratch_scope, store

# The first exact search evaluates this multiple of k candidates.
INITIAL_CANDIDATE_FACTOR = 2
# Cap on path counts, which is safe because it exceeds the vertex count of any graph.
MAX_PATHS = 1e15
# Up to this many pairs, exact counts for all vertices are faster than computing bounds.
SMALL_CLOSURE_PAIRS = 10_000_000


def _build_top_k_block(df: DataFrame, by: str, size: int) -> DataFrame:
    """Assign the top ``size`` rows, ranked on column ``by``, to the slots of a single block."""
    order = [F.desc(by), "id"]
    slot = F.row_number().over(Window.orderBy(*order)) - 1
    top = df.orderBy(*order).limit(size).select("id", slot.alias("slot"))
    return materialize(top.withColumns({"variant": F.lit(0), "block": F.lit(0)}))


def _search_block(members: DataFrame, edges: DataFrame, size: int) -> DataFrame:
    masked_edges = edges.selectExpr("src", "dst", "1L AS graphs")
    return blocks.search_blocks(members, masked_edges, words=-(-size // WORD_BITS))


def _count_paths(sizes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, paths): the path count from each DAG vertex, weighted by endpoint ``size``.

    ``fresh`` is the delta added by the last hop; only that delta is propagated.
    """
    loop_vertices = edges.select("src").union(sizes.select("id")).distinct()
    links = edges.selectExpr("dst AS id", "src", "true AS crossing")
    links = store(links.union(loop_vertices.selectExpr("src", "src", "false")))
    capped_sums = [
        F.expr(f"least(sum({name}), {MAX_PATHS}D) AS {name}")
        for name in ("paths", "fresh")
    ]
    counts = sizes.selectExpr("id", "double(size) AS paths", "double(size) AS fresh")
    state = store(counts, open="count_if(fresh > 0)")
    while state["open"]:
        counts = state.rows
        for _ in range(HOPS_PER_PASS):
            messages = counts.join(links.rows, "id").selectExpr(
                "src AS id",
                "IF(crossing, fresh, paths) AS paths",
                "IF(crossing, fresh, 0) AS fresh",
            )
            counts = splittable(
                messages.filter("paths > 0").groupBy("id").agg(*capped_sums), "id"
            )
        previous = state
        state = store(counts, open="count_if(fresh > 0)")
        previous.discard()
    return state.rows.select("id", "paths")


def compute_reach_upper_bounds(
    vertices: DataFrame, edges: DataFrame, num_hubs: int
) -> DataFrame:
    """Return (id, bound): an upper bound on each vertex's reach, including the vertex itself.

    Both inputs are read several times, so they should be materialized.
    """
    hubs = _build_top_k_block(
        edges.groupBy(F.expr("dst AS id")).count(), "count", num_hubs
    )

    def count_reachable_hubs() -> DataFrame:
        popcount_sql = (
            "aggregate(bits, 0L, (total, word) -> total + bit_count(word)) AS hubs"
        )
        return _search_block(hubs, reverse_edges(edges), num_hubs).selectExpr(
            "id", popcount_sql
        )

    def count_paths_to_non_hubs() -> DataFrame:
        components = materialize(
            cycles.strongly_connected_components(cycles.trim_acyclic_edges(edges))
        )
        membership = vertices.join(components, "id", "left").selectExpr(
            "id", "nvl(unit, id) AS unit"
        )
        sizes = (
            membership.join(hubs, "id", "left_anti")
            .groupBy("unit")
            .count()
            .toDF("id", "size")
        )
        paths = _count_paths(
            materialize(sizes), materialize(cycles.contract_edges(edges, components))
        )
        return membership.join(paths.toDF("unit", "paths"), "unit", "left")

    hub_counts, path_counts = run_concurrently_ordered(
        edges.sparkSession, count_reachable_hubs, count_paths_to_non_hubs
    )
    joined = path_counts.join(hub_counts, "id", "left")
    return joined.selectExpr("id", "nvl(hubs, 0) + bigint(nvl(paths, 0)) AS bound")


def _count_block_reach(roots: DataFrame, edges: DataFrame, size: int) -> DataFrame:
    """Return (id, reach) for one block of roots by counting the vertices with each root's bit."""
    bit_counts = F.array(
        *(F.expr(f"sum(getbit(mask, {bit}))") for bit in range(WORD_BITS))
    )
    return (
        _search_block(roots, edges, size)
        .selectExpr("posexplode(bits) AS (word, mask)")
        .filter("mask <> 0")
        .groupBy("word")
        .agg(bit_counts.alias("sums"))
        .selectExpr("word", "posexplode(sums) AS (bit, reach)")
        .join(roots, F.expr(f"slot = word * {WORD_BITS} + bit"))
        .select("id", "reach")
    )


def _count_subgraph_reach(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, reach) for any number of roots, using only the subgraph reachable from them."""
    reachable = propagate(
        roots.selectExpr("id", "true AS value"), edges, "bool_or(value)"
    )
    subgraph_edges = edges.join(reachable.selectExpr("id AS src"), "src", "left_semi")
    root_counts = roots.join(
        Reachability.of(subgraph_edges).descendants(), "id", "left"
    )
    return root_counts.selectExpr("id", "nvl(counts[0], 0) + 1 AS reach")


def search_top_k_candidates(
    vertices: DataFrame,
    edges: DataFrame,
    k: int,
    num_hubs: int = blocks.SEARCH_SLOTS,
    score: str = "reach",
) -> DataFrame:
    """Return the candidates evaluated to find the top ``k``, with their exact ``reach``.

    Ordering matches ``ranking.top_k``: by ``score``, then by the name in ``distribution``.
    ``score`` is a SQL expression over a vertex's columns and its ``reach``, which includes itself.
    It must be non-decreasing in reach, and always null for an ineligible vertex.

    Vertices with the highest upper-bound scores are evaluated first, and the k-th best result sets
    the cutoff. Other vertices are pruned unless their upper-bound score makes that cutoff.
    """
    with scratch_scope() as scope:
        vertices, edges = materialize(vertices), materialize(edges.select("src", "dst"))

        def compute_scores(reach_counts: DataFrame) -> DataFrame:
            scored = vertices.join(reach_counts, "id").withColumn(
                "score", F.expr(score)
            )
            return scored.filter("score IS NOT NULL").select(
                "id", "distribution", "score"
            )

        def count_reach(candidates: DataFrame, size: int) -> DataFrame:
            if size <= blocks.SEARCH_SLOTS:
                return _count_block_reach(
                    _build_top_k_block(candidates, "score", size), edges, size
                )
            return _count_subgraph_reach(materialize(candidates), edges)

        # Cast to decimal so even a loose bound can be multiplied by any bigint without overflow.
        bound_sql = "CAST(bound AS decimal(18)) AS reach"
        score_bounds = materialize(
            compute_scores(
                compute_reach_upper_bounds(vertices, edges, num_hubs).selectExpr(
                    "id", bound_sql
                )
            )
        )
        order = [F.desc("score"), "distribution"]
        initial_size = max(1, INITIAL_CANDIDATE_FACTOR * k)
        exact_counts = materialize(
            count_reach(score_bounds.orderBy(*order).limit(initial_size), initial_size)
        )
        initial_top_k = compute_scores(exact_counts).orderBy(*order).limit(k)
        if cutoff := initial_top_k.orderBy("score", F.desc("distribution")).first():
            wins_tie = (F.col("score") == cutoff.score) & (
                F.col("distribution") <= cutoff.distribution
            )
            remaining = score_bounds.filter((F.col("score") > cutoff.score) | wins_tie)
            remaining = store(
                remaining.join(exact_counts, "id", "left_anti"), count="count(*)"
            )
            if remaining["count"]:
                exact_counts = exact_counts.union(
                    count_reach(remaining.rows, remaining["count"])
                )
        return scope.keep(materialize(vertices.join(exact_counts, "id")))


def compute_top_k_reach(
    vertices: DataFrame,
    edges: DataFrame,
    k: int,
    score: str = "reach",
    down: bool = True,
) -> DataFrame:
    """Return a superset of the top ``k`` vertices by ``score``, with their exact ``reach``.

    Returns all vertices if the closure is small, and otherwise uses ``search_top_k_candidates``.
    The (src, dst) ``edges`` must be distinct, with no self-loops. ``down=False`` traverses them
    backwards. That is faster than reversing the input, which would make hubs roots of the closure.
    """
    with scratch_scope() as scope:
        closure = reachability(edges.selectExpr("src", "dst", "1L AS graphs"))
        if not closure.grow_while_sparse(SMALL_CLOSURE_PAIRS):
            search_edges = closure.edges() if down else reverse_edges(closure.edges())
            return scope.keep(
                search_top_k_candidates(vertices, search_edges, k, score=score)
            )
        reach_counts = (
            scope.keep(closure.pairs()).groupBy("root" if down else "node").count()
        )
        with_reach = vertices.join(reach_counts.toDF("id", "reach"), "id", "left")
        return with_reach.withColumn("reach", F.expr("nvl(reach, 0) + 1"))
