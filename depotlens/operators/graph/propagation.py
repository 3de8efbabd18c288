"""Propagate values along edges until convergence, without materializing the transitive closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph import ConvergenceError
from depotlens.operators.skew import splittable
from depotlens.runtime.scratch import materialize, store

MAX_PASSES = 10_000
HOPS_PER_PASS = 4


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, preserving all other edge columns."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def propagate(
    seeds: DataFrame,
    edges: DataFrame,
    combine: str,
    across: str = "value",
    max_passes: int = MAX_PASSES,
    gain: str | None = None,
) -> DataFrame:
    """Propagate each seed's ``value`` from its vertex ``id`` along the edges to a fixed point.

    Extra columns of ``seeds`` are grouping keys. ``across`` is a SQL expression that transforms a
    value as it crosses an edge, or returns null to block it; it can reference the keys and the
    edge's columns. ``combine`` is an idempotent SQL aggregate of the values at a vertex.

    Only changed rows are propagated, several hops per pass. They are combined map-side before the
    shuffle, so a hub receives one row per task. For set values, ``gain`` is a SQL expression for
    the set difference of ``value`` and ``old``, and only that delta is propagated.
    """
    columns = seeds.columns
    key_cols = [name for name in columns if name not in ("id", "value")]
    combine_expr = F.expr(f"{combine} AS value")
    # A self-loop on each destination vertex preserves its value between hops.
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    with_self_loops = edges.selectExpr(
        "*", "explode(array(true, false)) AS crossing"
    ).selectExpr(
        "IF(crossing, src, dst) AS id",
        "dst",
        "crossing",
        *(f"IF(crossing, {name}, NULL) AS {name}" for name in attribute_cols),
    )
    links = store(with_self_loops.distinct())

    def send_messages(df: DataFrame) -> DataFrame:
        value_sql = f"IF(crossing, {across}, value) AS value"
        sent = df.join(links.rows, "id").selectExpr(
            "dst AS id", *key_cols, value_sql, "false AS stored"
        )
        return sent.filter("value IS NOT NULL")

    delta_exprs = [f"IF(value <=> old, NULL, {gain}) AS gained"] if gain else []
    state = store(seeds.selectExpr("*", "true AS changed"), changed="count(*)")
    for _ in range(max_passes + 1):
        if not state["changed"]:
            links.discard()
            return state.rows.select(columns)
        changed = state.rows.filter("changed")
        if "gained" in changed.columns:
            changed = changed.withColumn("value", F.coalesce("gained", "value"))
        messages = send_messages(changed)
        for _ in range(HOPS_PER_PASS - 1):
            messages = send_messages(
                splittable(messages.groupBy("id", *key_cols).agg(combine_expr), "id")
            )
        updated = (
            messages.union(state.rows.selectExpr("id", *key_cols, "value", "true"))
            .groupBy("id", *key_cols)
            .agg(combine_expr, F.expr("max(IF(stored, value, NULL)) AS old"))
            .selectExpr(*columns, "NOT value <=> old AS changed", *delta_exprs)
        )
        previous = state
        state = store(updated, changed="count_if(changed)")
        previous.discard()
    raise ConvergenceError(f"values are still spreading after {max_passes} passes")


def estimate_reach(edges: DataFrame, log2_sketch_size: int = 10) -> DataFrame:
    """Return (id, estimate): the approximate number of other vertices each edge endpoint reaches.

    Each vertex accumulates a theta sketch of the smallest reachable ID hashes, so per-vertex state
    is bounded regardless of closure size. Counts up to the sketch size are exact, larger ones have
    a standard error of 1 / sqrt(size), and the result is independent of merge order.

    Only internal vertices, which have both incoming and outgoing edges, take part in the passes.
    Sinks contribute their hash before the first pass; sources merge their neighbours' sketches
    after the last. ``edges`` is read several times, so it should be materialized.
    """
    union_sql = f"theta_union_agg(value, {log2_sketch_size})"
    endpoints = edges.selectExpr("stack(2, src, 1, dst, 2) AS (id, side)")
    vertices = materialize(
        endpoints.groupBy("id").agg(F.expr("bit_or(side) = 3 AS relay"))
    )
    internal_vertices = vertices.filter("relay").select("id")

    def build_neighbour_sketches(ids: DataFrame, out_edges: DataFrame) -> DataFrame:
        members = out_edges.selectExpr("src AS id", "dst").union(ids.select("id", "id"))
        sketch = F.expr(f"theta_sketch_agg(dst, {log2_sketch_size}) AS value")
        return members.groupBy("id").agg(sketch)

    edges_from_internal = edges.join(internal_vertices.toDF("src"), "src", "left_semi")
    internal_edges = edges_from_internal.join(
        internal_vertices.toDF("dst"), "dst", "left_semi"
    )
    seeds = build_neighbour_sketches(internal_vertices, edges_from_internal)
    reversed_edges = reverse_edges(internal_edges)
    sketches = propagate(
        seeds, reversed_edges, union_sql, gain="theta_difference(value, old)"
    )
    return (
        edges.join(sketches.toDF("dst", "value"), "dst")
        .selectExpr("src AS id", "value")
        .union(build_neighbour_sketches(vertices, edges))
        .groupBy("id")
        .agg(F.expr(f"theta_sketch_estimate({union_sql}) - 1 AS estimate"))
    )
