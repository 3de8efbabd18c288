"""Undirected graph algorithms: connected components and modularity-based community detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.skew import splittable
from depotlens.runtime.scratch import Stored, materialize, store

CONTRACTION_HOPS = 3
POINTER_JUMPS = 3
# Stop merging at the first level whose gain is below this fraction of the current modularity.
MIN_RELATIVE_GAIN = 0.1


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(labels.selectExpr(f"id AS {endpoint}", "label"), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, label) for each non-isolated vertex, with one unique label per component.

    Each pass contracts every vertex into the minimum id hash within a few hops and keeps only the
    edges between different hashes, so the graph shrinks geometrically regardless of its diameter
    (Lacki, Mirrokni and Wlodarczyk, 2018). ``xxhash64`` is collision-free on bigints.
    """

    def store_with_self_loops(df: DataFrame) -> Stored:
        with_self_loops = df.selectExpr("src", "explode(array(src, dst)) AS dst")
        return store(with_self_loops.distinct(), count="count(*)")

    graph = store_with_self_loops(_symmetrize_edges(edges))
    levels = []
    while graph["count"] or not levels:
        labels = graph.rows.groupBy("src").agg(F.expr("min(xxhash64(dst)) AS label"))
        for _ in range(CONTRACTION_HOPS - 1):
            messages = graph.rows.join(
                splittable(labels.toDF("dst", "label"), "dst"), "dst"
            )
            labels = messages.groupBy("src").agg(F.expr("min(label) AS label"))
        levels.append(materialize(labels.toDF("id", "label")))
        previous = graph
        graph = store_with_self_loops(
            _relabel(graph.rows, levels[-1]).filter("src <> dst")
        )
        previous.discard()

    labels = levels[0]
    for next_level in levels[1:]:
        labels = labels.join(next_level.toDF("label", "merged"), "label", "left")
        labels = labels.selectExpr("id", "coalesce(merged, xxhash64(label)) AS label")
    return labels


def _merge_by_modularity_gain(
    edges: DataFrame, degrees: DataFrame, total_degree: int
) -> DataFrame:
    """Return (id, label), merging each community with the neighbour of highest modularity gain.

    Gains are normalized by the sizes of both communities to stop hubs from dominating the merges.
    They are symmetric, so each chain of pointers ends at two communities that point to each other.
    """
    gain_sql = f"(double(weight) * {total_degree} - expected) / sqrt(expected)"
    merge_targets = materialize(
        edges.join(degrees.selectExpr("id AS src", "double(degree) AS own"), "src")
        .join(degrees.selectExpr("id AS dst", "degree"), "dst")
        .selectExpr("src", "dst", "weight", "own * degree AS expected")
        .selectExpr("src", "dst", f"IF(src = dst, 0, {gain_sql}) AS gain")
        .selectExpr("src", "struct(gain, xxhash64(src ^ dst) AS draw, dst) AS offer")
        .groupBy("src")
        .agg(F.expr("max(offer) AS best"))
        .selectExpr("src AS id", "IF(best.gain > 0, best.dst, src) AS ahead")
    )
    pointers = merge_targets
    for _ in range(POINTER_JUMPS):
        pointers = pointers.selectExpr("id", "ahead AS here").join(
            merge_targets.toDF("here", "ahead"), "here"
        )
    return materialize(pointers.selectExpr("id", "least(here, ahead) AS label"))


def communities(edges: DataFrame) -> tuple[DataFrame, float]:
    """Return the community (id, label) of each non-isolated vertex, and the overall modularity.

    Communities are merged in parallel, level by level, while modularity improves significantly.
    Each level runs on the contracted graph from the previous one. The result is deterministic.
    """

    def compute_degrees(df: DataFrame) -> Stored:
        degrees = df.groupBy(F.expr("src AS id")).agg(
            F.expr("sum(weight) AS degree"),
            F.expr("sum(IF(src = dst, weight, 0)) AS inside"),
        )
        modularity_sql = (
            "sum(inside) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2)"
        )
        return store(
            degrees, ends="sum(degree)", modularity=f"coalesce({modularity_sql}, 0)"
        )

    graph = materialize(
        _symmetrize_edges(edges).distinct().selectExpr("*", "1L AS weight")
    )
    level = compute_degrees(graph)
    labels = level.rows.selectExpr("id", "id AS label")
    gain = math.inf
    while level["ends"] and gain > MIN_RELATIVE_GAIN * abs(level["modularity"]):
        merged = _merge_by_modularity_gain(graph, level.rows, level["ends"])
        graph = (
            _relabel(graph, merged)
            .groupBy("src", "dst")
            .agg(F.expr("sum(weight) AS weight"))
        )
        graph = materialize(graph)
        next_level = compute_degrees(graph)
        gain = next_level["modularity"] - level["modularity"]
        if gain > 0:
            level = next_level
            labels = labels.toDF("id", "part").join(
                merged.toDF("part", "label"), "part"
            )
            labels = labels.select("id", "label")
    return labels, level["modularity"]


def assign_group_names(
    vertices: DataFrame, labels: DataFrame, output_col: str
) -> DataFrame:
    """Assign each vertex its group's minimum distribution name, as ``output_col``, and ``size``.

    A vertex missing from ``labels`` (id, label) is treated as a singleton group.
    """
    members = materialize(
        vertices.select("id", "distribution").join(labels, "id", "left")
    )
    groups = members.groupBy("label").agg(
        F.expr("min(distribution) AS least"), F.expr("count(*) AS n")
    )
    return members.join(splittable(groups, "label"), "label", "left").selectExpr(
        "id",
        "distribution",
        f"coalesce(least, distribution) AS {output_col}",
        "coalesce(n, 1) AS size",
    )
