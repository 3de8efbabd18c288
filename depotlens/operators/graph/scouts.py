"""Closure size estimation using a sampled, depth-limited search that materializes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.ranking import MASK_BITS, assign_top_k_bits
from depotlens.operators.skew import splittable

MAX_SAMPLE_HOPS = 8
# Treat this many of the largest sampled counts as outliers and cap them at the next largest.
NUM_OUTLIERS = 3


def estimate_mean_reach(edges: DataFrame) -> float:
    """Return a low estimate of the mean descendant count of the sources of (src, dst) edges.

    Up to 63 roots, sampled by hash, are tracked for a few hops as the bits of one bigint, so there
    is at most one row per vertex. ``edges`` is read once per hop, so it should be materialized.
    """
    roots = edges.selectExpr("src AS id").distinct().withColumn("lot", F.xxhash64("id"))
    root_masks = assign_top_k_bits(roots, "lot")
    self_loops = (
        edges.selectExpr("explode(array(src, dst)) AS id")
        .distinct()
        .selectExpr("id", "id")
    )
    search_edges = edges.selectExpr("src AS id", "dst").union(self_loops)
    for _ in range(MAX_SAMPLE_HOPS):
        messages = (
            splittable(root_masks, "id")
            .join(search_edges, "id")
            .selectExpr("dst AS id", "value")
        )
        root_masks = messages.groupBy("id").agg(F.expr("bit_or(value) AS value"))
    visited_counts = root_masks.selectExpr(
        *(f"sum(getbit(value, {bit}))" for bit in range(MASK_BITS))
    ).first()
    reach_counts = sorted(
        (count - 1 for count in visited_counts if count), reverse=True
    )
    if len(reach_counts) <= NUM_OUTLIERS:
        return 0
    return sum(min(count, reach_counts[NUM_OUTLIERS]) for count in reach_counts) / len(
        reach_counts
    )
