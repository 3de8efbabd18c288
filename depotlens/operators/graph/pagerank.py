"""PageRank with a fixed number of iterations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.skew import splittable
from depotlens.runtime.scratch import materialize, store

HOPS_PER_PASS = 4


def pagerank(
    vertices: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to each vertex; dangling vertices redistribute theirs uniformly.

    Teleportation and dangling mass both add the same amount to every vertex in an iteration, so a
    score is a weighted sum, over k, of the mass received after k hops when all vertices start at 1.
    These hops need no global aggregate and quickly become sparse; the weights follow from the
    scores summing to 1. Both inputs are read several times, so they should be materialized.
    """
    out_degrees = splittable(edges.groupBy("src").count(), "src")
    transitions = materialize(
        edges.join(out_degrees, "src").selectExpr(
            "src AS id", "dst", f"{damping}D / count AS share"
        )
    )
    frontier = vertices.selectExpr("id", "0 AS hops", "1D AS mass")
    walks, mass_totals = [frontier], [vertices.count()]
    for start in range(1, iterations + 1, HOPS_PER_PASS):
        hop_counts = range(start, min(start + HOPS_PER_PASS, iterations + 1))
        pending = []
        for _ in hop_counts:
            frontier = (
                splittable(frontier, "id")
                .join(transitions, "id")
                .groupBy(F.expr("dst AS id"))
                .agg(
                    F.expr("max(hops) + 1 AS hops"), F.expr("sum(mass * share) AS mass")
                )
            )
            pending.append(frontier)
        mass_metrics = {
            f"after_{k}": f"coalesce(sum(IF(hops = {k}, mass, 0)), 0)"
            for k in hop_counts
        }
        stored = store(reduce(DataFrame.union, pending), **mass_metrics)
        walks.append(stored.rows)
        mass_totals += [stored[name] for name in mass_metrics]
        frontier = stored.rows.filter(f"hops = {hop_counts[-1]}")

    weights: list[float] = []
    for _ in mass_totals:
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, mass_totals[1:])
        )
        weights.insert(0, (1 - propagated_mass) / max(mass_totals[0], 1))
    weighted_mass = F.col("mass") * F.lit(weights)[F.col("hops")]
    scores = (
        reduce(DataFrame.union, walks)
        .groupBy("id")
        .agg(F.sum(weighted_mass).alias("score"))
    )
    return vertices.join(scores, "id")
