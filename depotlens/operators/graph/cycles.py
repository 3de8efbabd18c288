"""Strongly connected components (SCCs): groups of mutually reachable vertices."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph.closure import reachability
from depotlens.operators.graph.pivots import select_pivots, compute_pivot_reachability
from depotlens.operators.skew import splittable
from depotlens.runtime.scratch import store

# Below this edge count, another trimming pass is not worth the cost.
TRIM_ABOVE_EDGES = 100_000


def contract_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Map edge endpoints to their ``unit`` in (id, unit), then drop self-loops and duplicates."""
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(
                members.selectExpr(f"id AS {endpoint}", "unit"), endpoint, "left"
            )
            .withColumn(endpoint, F.coalesce("unit", endpoint))
            .drop("unit")
        )
    return edges.filter("src <> dst").distinct()


def trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Drop most edges that cannot be on a cycle by repeatedly removing sources and sinks.

    ``edges`` is read several times, so it should be materialized.
    """
    previous_count = math.inf
    while True:
        internal_vertices = (
            edges.selectExpr("posexplode(array(src, dst)) AS (inbound, id)")
            .groupBy("id")
            .agg(F.expr("min(inbound) < max(inbound) AS passable"))
            .filter("passable")
        )
        for endpoint in ("src", "dst"):
            edges = edges.join(
                splittable(internal_vertices.selectExpr(f"id AS {endpoint}"), endpoint),
                endpoint,
                "left_semi",
            )
        trimmed = store(edges.select("src", "dst"), count="count(*)")
        if not TRIM_ABOVE_EDGES < trimmed["count"] < 0.9 * previous_count:
            return trimmed.rows
        edges = trimmed.rows
        previous_count = trimmed["count"]


def _sccs_from_closure(pairs: DataFrame) -> DataFrame:
    return (
        pairs.selectExpr("least(root, node) AS low", "greatest(root, node) AS high")
        .groupBy("low", "high")
        .count()
        .filter("count = 2")
        .selectExpr("explode(array(low, high)) AS id", "low")
        .groupBy("id")
        .agg(F.expr("min(low) AS unit"))
    )


def _sccs_from_pivots(pivot_masks: DataFrame) -> DataFrame:
    members = pivot_masks.selectExpr("id", "above & below AS pivots").filter(
        "pivots <> 0"
    )
    sccs = members.groupBy("pivots").agg(
        F.expr("min(id) AS unit"), F.expr("count(*) AS size")
    )
    # Safe to broadcast: there is at most one SCC per pivot.
    return members.join(F.broadcast(sccs.filter("size > 1")), "pivots").select(
        "id", "unit"
    )


def _filter_cycle_candidate_edges(
    edges: DataFrame, pivot_masks: DataFrame
) -> DataFrame:
    """Keep edges that could be on a cycle outside the pivots' SCCs.

    All vertices on a cycle have the same reachability to and from every pivot.
    """
    for endpoint in ("src", "dst"):
        endpoint_masks = pivot_masks.selectExpr(
            f"id AS {endpoint}", f"struct(above, below) AS at_{endpoint}"
        )
        edges = edges.join(endpoint_masks, endpoint, "left")
    return edges.filter(
        "at_src <=> at_dst AND coalesce(at_src.above & at_src.below, 0) = 0"
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, unit) for every vertex on a cycle, where ``unit`` is the minimum id in its SCC.

    SCCs are derived from the transitive closure if it is sparse. Otherwise, forward and backward
    searches extract the SCCs of the highest-degree vertices and partition the remaining graph
    (Slota, Rajamanickam and Madduri, IPDPS 2014) until its closure is sparse. This keeps space
    linear in the number of edges.
    """
    pivot_sccs = []
    while True:
        closure = reachability(edges.selectExpr("src", "dst", "-1L AS graphs"))
        if closure.grow_while_sparse():
            return reduce(
                DataFrame.union, pivot_sccs, _sccs_from_closure(closure.pairs())
            )
        edges = closure.edges()
        pivot_masks = compute_pivot_reachability(select_pivots(edges), edges)
        pivot_sccs.append(_sccs_from_pivots(pivot_masks))
        edges = _filter_cycle_candidate_edges(edges, pivot_masks)
