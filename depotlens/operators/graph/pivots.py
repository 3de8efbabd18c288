"""Searches from a few central vertices (pivots) that encode many pairs in linear space."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph.propagation import propagate, reverse_edges
from depotlens.operators.ranking import MASK_BITS, assign_top_k_bits
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import materialize


def select_pivots(edges: DataFrame, min_path_ratio: float = 0) -> DataFrame:
    """Return (id, value) for the midpoints of the most two-hop paths, each with its own bit.

    Vertices with less than ``min_path_ratio`` times the highest path count are excluded.
    """
    endpoints = edges.selectExpr("posexplode(array(src, dst)) AS (inbound, id)")
    path_counts = endpoints.groupBy("id").agg(
        F.expr("double(sum(inbound)) * sum(1 - inbound) AS paths")
    )
    top = path_counts.orderBy(F.desc("paths"), F.xxhash64("id")).limit(MASK_BITS)
    pivots = top.selectExpr("*", "max(paths) OVER () AS most").filter(
        f"paths >= {min_path_ratio} * most"
    )
    return materialize(assign_top_k_bits(pivots, "paths"))


def compute_pivot_reachability(
    pivots: DataFrame, edges: DataFrame, across: str = "value"
) -> DataFrame:
    """Return (id, above, below): bitmasks of the pivots a vertex reaches and is reachable from.

    ``across`` and any extra columns of ``pivots`` behave as in ``propagate``.
    """
    search = partial(propagate, pivots, combine="bit_or(value)", across=across)
    ancestors, descendants = run_concurrently_ordered(
        edges.sparkSession,
        lambda: search(reverse_edges(edges)).withColumnRenamed("value", "above"),
        lambda: search(edges).withColumnRenamed("value", "below"),
    )
    return materialize(
        ancestors.join(descendants, pivots.drop("value").columns, "full").fillna(0)
    )
