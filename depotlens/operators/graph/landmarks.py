"""Landmark index: a compact representation of all pairs connected through central vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph import blocks
from depotlens.operators.graph.pivots import select_pivots, compute_pivot_reachability
from depotlens.operators.ranking import MASK_BITS
from depotlens.runtime.scratch import materialize, scratch_scope, store

# Minimum path count of a landmark, as a fraction of the highest count in the same level.
MIN_LANDMARK_RATIO = 1 / 16
DIRECTIONS = ("above", "below")
# Bitmask of the variants in which the `above` and `below` arrays share a landmark.
_SHARED_LANDMARK_MASK = """aggregate(
    array_intersect(nvl(above, array()), nvl(below, array())), 0L,
    (mask, landmark) -> mask | shiftleft(1L, landmark % 64))"""


class Landmarks:
    """Reachability index in which every ancestor of a landmark reaches all of its descendants.

    For each vertex ``id``, ``sides`` lists the landmarks it reaches (``above``) and is reachable
    from (``below``). A landmark has one ID per graph variant; the ID modulo 64 is the variant.
    """

    def __init__(self, sides: DataFrame, levels: int):
        self.sides, self.levels = sides, levels

    @classmethod
    def extend(
        cls, existing: Landmarks | None, edges: DataFrame, num_variants: int
    ) -> Landmarks:
        """Add a level of landmarks: the most central vertices of the (src, dst, graphs) edges."""
        level = existing.levels if existing else 0

        def landmark_ids_sql(side: str) -> str:
            bits = f"filter(sequence(0, {MASK_BITS - 1}), bit -> getbit({side} & useful, bit) = 1)"
            return f"transform({bits}, bit -> (bit + {level * MASK_BITS}) * 64 + variant) AS {side}"

        with scratch_scope() as scope:
            variant_sql = f"explode(sequence(0, {num_variants - 1})) AS variant"
            pivots = select_pivots(edges, MIN_LANDMARK_RATIO).selectExpr(
                "*", variant_sql
            )
            masks = compute_pivot_reachability(
                pivots, edges, blocks.VALUE_IN_VARIANT_SQL
            )
            # Keep one representative pivot per strongly connected component.
            representatives = masks.join(pivots, ["id", "variant"]).filter(
                "(above & below & (value - 1)) = 0"
            )
            active_bits = representatives.groupBy("variant").agg(
                F.expr("bit_or(value) AS useful")
            )
            sides = masks.join(F.broadcast(active_bits), "variant").selectExpr(
                "id", *map(landmark_ids_sql, DIRECTIONS)
            )
            merge_exprs = (
                F.sort_array(F.flatten(F.collect_list(side))).alias(side)
                for side in DIRECTIONS
            )
            sides = (
                (sides.union(existing.sides) if existing else sides)
                .groupBy("id")
                .agg(*merge_exprs)
            )
            return cls(scope.keep(materialize(sides)), level + 1)

    def avoiding(
        self, pairs: DataFrame, src_col: str = "root", dst_col: str = "node"
    ) -> DataFrame:
        """Clear the ``graphs`` bit of each variant in which a landmark connects the pair."""
        return (
            pairs.join(
                self.sides.selectExpr(f"id AS {src_col}", "above"), src_col, "left"
            )
            .join(self.sides.selectExpr(f"id AS {dst_col}", "below"), dst_col, "left")
            .selectExpr(
                src_col, dst_col, f"graphs & ~{_SHARED_LANDMARK_MASK} AS graphs"
            )
            .filter("graphs <> 0")
        )

    def reaching_themselves(self) -> DataFrame:
        """Return (id, graphs): the variants where a vertex is a landmark or on a cycle with one."""
        return self.sides.selectExpr("id", f"{_SHARED_LANDMARK_MASK} AS graphs")

    def lists(self, side: str) -> DataFrame:
        """Return (id, variant, landmarks): each vertex's ``side`` array, split by variant."""
        variant_sql = (
            f"explode(array_distinct(transform({side}, mark -> mark % 64))) AS variant"
        )
        landmarks_sql = f"filter({side}, mark -> mark % 64 = variant) AS landmarks"
        return self.sides.selectExpr("*", variant_sql).selectExpr(
            "id", "variant", landmarks_sql
        )

    def totals(
        self, facts: DataFrame, measures: blocks.Measures, down: bool, row_budget: int
    ) -> DataFrame:
        """Aggregate, per ``id`` and ``variant``, the facts of vertices connected via its landmarks.

        Source and target vertices are each grouped by landmark set. Within a task, each landmark
        has a bitmap over a block of target groups, and a source group ORs its landmarks' bitmaps.
        """
        sources, targets = map(self.lists, DIRECTIONS if down else DIRECTIONS[::-1])
        target_groups = measures.merge(
            facts.join(targets, ["id", "variant"]), "landmarks", "variant"
        )
        target_blocks = blocks.Blocks(
            target_groups, "landmarks", measures, blocks.TILE_SIDE
        )
        source_groups = store(sources.drop("id").distinct(), count="count(*)")

        def pair_sources_with_blocks(batch: DataFrame) -> DataFrame:
            # Small enough to broadcast: one row per variant (at most 63), one ID per full block.
            block_ids = batch.groupBy("variant").agg(
                F.collect_set("block").alias("block")
            )
            paired = source_groups.rows.join(F.broadcast(block_ids), "variant")
            return paired.withColumn("block", F.explode("block"))

        group_totals = target_blocks.totals(
            pair_sources_with_blocks, row_budget, source_groups["count"]
        )
        return sources.join(group_totals, ["landmarks", "variant"]).select(
            "id", "variant", *measures.columns
        )
