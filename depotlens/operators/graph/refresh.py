"""Incremental refresh of weight and volatility for the vertices affected by edge changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph.metrics import graph_metrics
from depotlens.operators.graph.propagation import propagate


def _spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the (id, down) seeds and all they reach: downstream if ``down``, else upstream."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, along)"
    )
    initial_state = seeds.withColumn("value", F.lit(True))
    return propagate(
        initial_state,
        bidirectional_edges,
        "bool_or(value)",
        "IF(down = along, value, NULL)",
    ).drop("value")


def recompute_affected_metrics(
    vertices: DataFrame, edges: DataFrame, changed: DataFrame
) -> DataFrame:
    """Recompute (id, weight, volatility) after adding or removing the ``changed`` (src, dst) edges.

    ``edges`` is the updated graph. The first changed edge on any path is reached via unchanged
    edges, so weight can change only at or upstream of a changed edge's source, and volatility only
    at or downstream of its destination. Unaffected metrics are null, and vertices with no affected
    metric are omitted. The closure covers only the edges that the affected metrics depend on.
    """
    endpoints = changed.selectExpr(
        "stack(2, src, false, dst, true) AS (id, down)"
    ).distinct()
    affected = _spread(endpoints, edges)
    contributing = _spread(affected.withColumn("down", ~F.col("down")), edges)
    downstream_edges, upstream_edges = (
        edges.join(
            contributing.filter(condition).selectExpr(f"id AS {join_key}"),
            join_key,
            "left_semi",
        )
        for condition, join_key in (("down", "src"), ("NOT down", "dst"))
    )
    refresh_flags = affected.groupBy("id").agg(
        F.expr("bool_or(NOT down) AS reweigh"), F.expr("bool_or(down) AS recount")
    )
    vertices_to_refresh = vertices.select("id", "distribution").join(
        refresh_flags, "id"
    )
    return graph_metrics(
        vertices_to_refresh, downstream_edges.unionByName(upstream_edges)
    ).selectExpr(
        "id",
        "IF(reweigh, weight, NULL) AS weight",
        "IF(recount, volatility, NULL) AS volatility",
    )
