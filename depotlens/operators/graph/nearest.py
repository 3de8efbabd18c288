"""Find the nearest target for every vertex that can reach one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph.closure import (
    join_vertex_attributes,
    shortest_distances,
    add_self_pairs,
)
from depotlens.operators.graph.propagation import propagate, reverse_edges
from depotlens.runtime.scratch import materialize

_NEXT_HOP_VALUE = "struct(value.distance + 1 AS distance, value.name, value.target)"


def _find_nearest_other_targets(
    nearest: DataFrame, edges: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return (id, value) for each target's nearest other target, given every vertex's ``nearest``.

    Second-nearest candidates are seeded at edges whose endpoints have different nearest targets,
    then propagated along the remaining edges.
    """
    keyed = nearest.withColumn("place", F.struct("id", *group_cols))
    candidate_edges = materialize(
        keyed.join(edges.selectExpr("src", "dst AS id"), "id")
        .select(
            F.col("place").alias("src"),
            F.struct(F.col("src").alias("id"), *group_cols).alias("dst"),
            F.expr(f"{_NEXT_HOP_VALUE} AS offer"),
        )
        .join(keyed.selectExpr("place AS dst", "value.target"), "dst")
    )
    boundary_candidates = candidate_edges.filter("offer.target <> target").groupBy(
        F.expr("dst AS id")
    )
    internal_edges = candidate_edges.filter("offer.target = target").select(
        "src", "dst"
    )
    seeds = boundary_candidates.agg(F.expr("min(offer) AS value"))
    target_keys = keyed.filter("value.distance = 0").selectExpr("place AS id")
    second_nearest = propagate(seeds, internal_edges, "min(value)", _NEXT_HOP_VALUE)
    return second_nearest.join(target_keys, "id").select("id.*", "value")


def find_nearest_target(
    targets: DataFrame, edges: DataFrame, itself: bool = True
) -> DataFrame:
    """Return (id, distance, name, target): each vertex's nearest of the (id, name) ``targets``.

    Ties are broken by the smallest name. Extra columns of ``targets`` are grouping keys, and a
    vertex gets one row per group it reaches. With ``itself=False``, a target never matches itself,
    even through a cycle.

    A sparse closure is used when possible, as it takes the fewest passes. If hubs make it dense,
    one value per vertex and group is propagated along the edges instead.
    """
    group_cols = targets.drop("id", "name").columns
    seeds = targets.groupBy("id", *group_cols).agg(
        F.expr("min(struct(0L AS distance, name, id AS target)) AS value")
    )
    closure = shortest_distances(edges)
    if closure.grow_while_sparse():
        pairs = add_self_pairs(closure.pairs(), seeds) if itself else closure.pairs()
        reached = join_vertex_attributes(
            pairs, seeds.withColumnRenamed("id", "node"), "node"
        )
        reached = closure.by_root(reached, "root")
        nearest = reached.groupBy(F.expr("root AS id"), *group_cols).agg(
            F.expr("min(struct(distance, value.name, value.target)) AS value")
        )
    else:
        edges = closure.edges().select("src", "dst")
        nearest = propagate(seeds, reverse_edges(edges), "min(value)", _NEXT_HOP_VALUE)
        if not itself:
            nearest = nearest.filter("value.distance > 0").union(
                _find_nearest_other_targets(nearest, edges, group_cols)
            )
    return nearest.select("id", *group_cols, "value.*")
