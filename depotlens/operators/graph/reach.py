"""Exact counts and aggregates over the descendants or ancestors of each vertex.

The transitive closure is materialized only while it has few pairs per edge. Two things make a
closure quadratic, and each is handled differently:

- Hubs and large strongly connected components become *landmarks*. Pairs connected through them are
  never materialized, and edges used only by such pairs are removed from the graph.
- Any remaining dense subgraph is *swept*: searched from batches of vertex blocks, using one bit
  per pair. Each batch (a *wave*) is aggregated before the next one starts.

In both cases, the row count of every materialized table is linear in the edges or the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph import blocks
from depotlens.operators.graph.closure import (
    Closure,
    join_vertex_attributes,
    reachability,
)
from depotlens.operators.graph.landmarks import DIRECTIONS, Landmarks
from depotlens.operators.graph.propagation import reverse_edges
from depotlens.operators.ranking import MASK_BITS
from depotlens.operators.skew import join_size
from depotlens.runtime.scratch import materialize

# Row budget for one wave of blocks: the larger of a per-edge allowance and a fixed minimum.
WAVE_ROWS_PER_EDGE = 4
WAVE_ROWS = 100_000
# Prefer landmarks if they make the graph sparse within this many levels, even if a sweep is cheap.
CHEAP_LEVELS = 4


def _count_two_hop_paths(closure: Closure) -> float:
    edges = closure.edges()
    return join_size(edges.selectExpr("dst AS src"), edges, "src").first().rows


class Reachability:
    """Reachability over (src, dst, graphs) edges, for ``variants`` variants of one graph at once.

    ``landmarks`` is None unless landmarks were needed. ``swept`` holds the edges of the subgraph
    that is still dense after removing them, or None if there is no such subgraph.
    """

    def __init__(self, edges: DataFrame, variants: int):
        if not 1 <= variants <= MASK_BITS:
            raise ValueError(
                f"one closure holds 1 to {MASK_BITS} variants, not {variants}"
            )
        closure = reachability(edges)
        self._variants = variants
        self._room = max(WAVE_ROWS, WAVE_ROWS_PER_EDGE * closure.pair_count)
        self.landmarks = self.swept = self._listed = None
        while not closure.grow_while_sparse():
            shortcuts = materialize(closure.shortcuts())
            num_paths = _count_two_hop_paths(closure)
            extended_landmarks = Landmarks.extend(self.landmarks, shortcuts, variants)
            # If a pair has no path through a landmark, neither does any edge on its paths.
            remaining = reachability(
                extended_landmarks.avoiding(closure.edges(), "src", "dst")
            )
            num_waves = (
                variants * closure.root_count**2 / blocks.SEARCH_SLOTS / self._room
            )
            closure.discard()
            if (num_paths - _count_two_hop_paths(remaining)) * max(
                CHEAP_LEVELS, num_waves
            ) <= num_paths:
                remaining.discard()
                self.swept = shortcuts
                self._pairs = shortcuts.limit(0).toDF("root", "node", "graphs")
                return
            self.landmarks = extended_landmarks
            closure = remaining
        self._listed, pairs = closure, closure.pairs()
        self._pairs = self.landmarks.avoiding(pairs) if self.landmarks else pairs

    @classmethod
    def of(cls, edges: DataFrame) -> Reachability:
        """Build reachability for a single graph of (src, dst) edges."""
        return cls(edges.selectExpr("src", "dst", "1L AS graphs"), variants=1)

    def descendants(self) -> DataFrame:
        """Return (id, counts): descendants per variant, excluding the vertex itself.

        All-zero rows may be omitted.
        """
        return self._count(down=True)

    def ancestors(self) -> DataFrame:
        """Return ancestor counts in the same format as ``descendants``."""
        return self._count(down=False)

    def totals(
        self,
        facts: DataFrame,
        combine: Mapping[str, str],
        variant: int = 0,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate ``facts`` (at most one row per ``id``) over each vertex and its descendants.

        Returns one row per vertex and reachable value of the ``by`` columns. ``combine`` maps each
        remaining column to its aggregation: ``sum``, ``product`` or ``min``.
        """
        measures = blocks.Measures(combine, by)
        self_pairs = facts.selectExpr("id AS root", "id AS node", "-1L AS graphs")
        pairs = self._pairs.union(
            self.landmarks.avoiding(self_pairs) if self.landmarks else self_pairs
        )
        pairs = pairs.filter(f"getbit(graphs, {variant}) = 1").selectExpr(
            "root AS id", "node"
        )
        partials = [
            join_vertex_attributes(
                pairs, facts.withColumnRenamed("id", "node"), "node"
            ),
            *self._unlisted(
                facts.withColumn("variant", F.lit(variant)), measures, down=True
            ),
        ]
        combined = reduce(
            DataFrame.union, (df.select("id", *measures.columns) for df in partials)
        )
        return measures.merge(
            self._listed.by_root(combined, "id") if self._listed else combined, "id"
        )

    def _count(self, down: bool) -> DataFrame:
        group_col, counted_col = ("root", "dst") if down else ("node", "src")
        counts = self._pairs.selectExpr(f"{group_col} AS id", "graphs", "1L AS count")
        vertex_dfs = []
        if self.landmarks:
            counts = counts.union(
                self.landmarks.reaching_themselves().selectExpr("*", "-1L")
            )
            vertex_dfs.append(self.landmarks.sides.select("id"))
        if self.swept is not None:
            vertex_dfs.append(self.swept.selectExpr(f"{counted_col} AS id"))
        if vertex_dfs:
            variant_expr = f"explode(sequence(0, {self._variants - 1})) AS variant"
            unit_counts = reduce(DataFrame.union, vertex_dfs).distinct()
            unit_counts = unit_counts.selectExpr("id", variant_expr, "1L AS count")
            for partial in self._unlisted(unit_counts, blocks.COUNT, down):
                counts = counts.union(
                    partial.selectExpr("id", "shiftleft(1L, variant)", "count")
                )
        sums = ", ".join(
            f"sum(getbit(graphs, {bit}) * count)" for bit in range(self._variants)
        )
        return counts.groupBy("id").agg(F.expr(f"array({sums}) AS counts"))

    def _unlisted(
        self, facts: DataFrame, measures: blocks.Measures, down: bool
    ) -> list[DataFrame]:
        """Return partial aggregates per ``id`` and ``variant`` for the non-materialized pairs."""
        partials = (
            [self.landmarks.totals(facts, measures, down, self._room)]
            if self.landmarks
            else []
        )
        return (
            partials
            if self.swept is None
            else [*partials, self._sweep(facts, measures, down)]
        )

    def _sweep(
        self, facts: DataFrame, measures: blocks.Measures, down: bool
    ) -> DataFrame:
        """Aggregate over reachable pairs of distinct vertices with no path through a landmark."""
        search_edges = reverse_edges(self.swept) if down else self.swept
        root_direction, fact_direction = DIRECTIONS if down else DIRECTIONS[::-1]

        def with_landmarks(df: DataFrame, direction: str) -> DataFrame:
            if not self.landmarks:
                return df.withColumn("landmarks", F.expr("CAST(NULL AS array<int>)"))
            return df.join(self.landmarks.lists(direction), ["id", "variant"], "left")

        def search_wave(wave: DataFrame) -> DataFrame:
            return with_landmarks(
                blocks.search_blocks(wave, search_edges, fact_blocks.words),
                root_direction,
            )

        connected_facts = facts.join(
            search_edges.selectExpr("src AS id").distinct(), "id"
        )
        fact_blocks = blocks.Blocks(
            with_landmarks(connected_facts, fact_direction),
            "id",
            measures,
            blocks.SEARCH_SLOTS,
        )
        num_vertices = (
            search_edges.selectExpr("explode(array(src, dst))").distinct().count()
        )
        return fact_blocks.totals(
            search_wave, self._room, num_vertices * self._variants
        )
