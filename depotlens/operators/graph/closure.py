"""Transitive closure by path doubling.

The closure is built in materialized layers, each containing only pairs absent from earlier layers.
The *frontier* (``rim``) is the set of pairs at exactly the maximum distance covered so far. Every
longer shortest path starts with a frontier pair, so joining the frontier to all known pairs doubles
that distance, and a depth of d takes about log2(d) passes (the "smart" method of Ioannidis, VLDB
1986). The stride adapts to the measured sizes: a pass triples the distance in a sparse graph with a
small frontier, while in a dense graph, where doubling would generate too many duplicate pairs, it
joins only the first few layers.

A source vertex (a root with no incoming edges) is never an intermediate vertex of a path, and most
of an archive's roots are sources. In a large graph they are excluded from the doubling, and a final
pass joins their edges to the pairs of the other roots.

Multiple variants of a graph, such as yearly snapshots, are processed together: each edge and pair
has a ``graphs`` bitmask of the variants that contain it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph import ConvergenceError
from depotlens.operators.graph.scouts import estimate_mean_reach
from depotlens.operators.sieve import BloomFilter
from depotlens.operators.skew import approx_max_group_size_sql, grid_join, join_size
from depotlens.runtime.parallel import in_bounded_tasks
from depotlens.runtime.scratch import Stored, read_stored_tables, store

MAX_PASSES = 1000
# Approximate number of candidates that a pass may generate per known pair.
CANDIDATES_PER_PAIR = 32
# Thresholds for counting candidates instead of estimating them: one root's pairs in a layer
# (skew), the estimated candidate count, and the ratio of the worst case to the remaining budget.
WIDE_ROOT_PAIRS = 1000
COUNT_ABOVE_CANDIDATES = 50_000_000
WORST_CASE_BUDGET_FACTOR = 4
# Broadcast the frontier if it has at most this many pairs (a few megabytes).
BROADCAST_RIM_PAIRS = 250_000
# A closure is considered dense once it is about to exceed both of these limits.
SPARSE_PAIRS_PER_EDGE = 100
SPARSE_PAIRS = 1_000_000
# Before a closure exceeds this size, estimate its final size to detect dense closures early.
FORECAST_ABOVE_PAIRS = 1_000_000
# Above this edge count, deferring source vertices is worth the extra pass.
DEFER_ABOVE_EDGES = 200_000
_APPROX_ROOT_COUNT = "approx_count_distinct(root, 0.1)"

Partitioner = Callable[[DataFrame], DataFrame]


class PathRules(NamedTuple):
    """Rules for computing the value that a closure stores for each pair.

    ``joined`` is the SQL expression for path ``a`` followed by path ``b``. ``novel`` deduplicates
    candidates and removes what is already known, using its last argument to partition the rows.
    """

    joined: str
    novel: Callable[[DataFrame, DataFrame, Partitioner], DataFrame]


def _new_distance_pairs(
    candidates: DataFrame, known: DataFrame, deal: Partitioner
) -> DataFrame:
    """Return new pairs with their minimum distance.

    Known pairs are given distance 0, so a single aggregation both deduplicates and filters.
    """
    return (
        candidates.union(known.selectExpr("root", "node", "0L", "0"))
        .transform(deal)
        .groupBy("root", "node")
        .agg(F.expr("min(distance) AS distance"), F.expr("min(rim) AS rim"))
        .filter("distance > 0")
    )


def _new_variant_pairs(
    candidates: DataFrame, known: DataFrame, deal: Partitioner
) -> DataFrame:
    """Return pairs with the variants in which they are new.

    Here ``rim`` is also a bitmask: a pair is on the frontier in variants with no shorter path.
    """
    return (
        candidates.filter("graphs <> 0")
        .selectExpr(
            "root", "node", "graphs AS found", "graphs & ~rim AS near", "0L AS seen"
        )
        .union(known.selectExpr("root", "node", "0L", "graphs", "graphs"))
        .transform(deal)
        .groupBy("root", "node")
        .agg(
            F.expr("bit_or(found) & ~bit_or(seen) AS graphs"),
            F.expr("bit_or(found) & ~bit_or(near) AS rim"),
        )
        .filter("graphs <> 0")
    )


DISTANCE_RULES = PathRules("a.distance + b.distance AS distance", _new_distance_pairs)
VARIANT_RULES = PathRules("a.rim & b.graphs AS graphs", _new_variant_pairs)


class Closure:
    """An incrementally computed transitive closure, excluding self-pairs."""

    def __init__(self, edges: DataFrame, rules: PathRules):
        self._rules = rules
        self._layers: list[Stored] = []
        self._add(edges, roots=_APPROX_ROOT_COUNT)
        self._edges = self._layers[0]
        self._deferred: DataFrame | None = None

    @property
    def pair_count(self) -> int:
        return sum(layer["pairs"] for layer in self._layers)

    @property
    def root_count(self) -> int:
        """Approximate number of vertices with an outgoing edge."""
        return self._edges["roots"]

    def shortcuts(self) -> DataFrame:
        """Return (src, dst, graphs) for the edges and each frontier no larger than the edge set.

        The result has the same reachability as the edges, but long chains take far fewer hops.
        """
        small_layers = [
            layer for layer in self._layers[1:] if layer["rim"] <= self._edges["pairs"]
        ]
        frontiers = read_stored_tables([self._edges, *small_layers]).filter("rim <> 0")
        return frontiers.selectExpr(
            "root AS src", "node AS dst", "bigint(rim) AS graphs"
        )

    def edges(self) -> DataFrame:
        initial_pairs = self._edges.rows.drop("rim", "layer")
        return initial_pairs.withColumnsRenamed({"root": "src", "node": "dst"})

    @property
    def sparse_limit(self) -> int:
        """Maximum number of pairs worth materializing at once for a graph of this size."""
        return max(SPARSE_PAIRS, SPARSE_PAIRS_PER_EDGE * self._edges["pairs"])

    @cached_property
    def _forecast(self) -> float:
        """A low estimate of the final pair count, based on the first variant only."""
        first_variant = self._edges.rows.filter("getbit(rim, 0) = 1")
        return self.root_count * estimate_mean_reach(
            first_variant.selectExpr("root AS src", "node AS dst")
        )

    def grow_while_sparse(self, max_pairs: float = math.inf) -> bool:
        """Add layers until the closure is complete (True) or found to be dense (False).

        If a large closure would become dense within a few hops, stop before materializing them.
        Also stop if the closure is about to exceed ``max_pairs``.
        """
        return self._grow(min(self.sparse_limit, max_pairs), MAX_PASSES)

    def discard(self) -> None:
        for layer in self._layers:
            layer.discard()
        if self._is_split():
            self._edges.discard()

    def pairs(self, max_passes: int = MAX_PASSES) -> DataFrame:
        """Compute the full closure, regardless of size, and return its materialized rows."""
        self._grow(math.inf, max_passes)
        return read_stored_tables(self._layers).drop("rim", "layer")

    def inner_pairs(self) -> DataFrame:
        """Like ``pairs``, but may omit roots with no incoming edges."""
        self._grow(math.inf, MAX_PASSES)
        layers = self._layers[:-1] if self._is_split() else self._layers
        return read_stored_tables(layers).drop("rim", "layer")

    def by_root(self, df: DataFrame, root: str) -> DataFrame:
        """Partition ``df``, which has at most one row per pair, for an aggregation by ``root``.

        If a root is skewed, rely on map-side aggregation instead so no task receives all its rows.
        """
        return (
            df if self._has_wide_root() else in_bounded_tasks(df, self.pair_count, root)
        )

    def _grow(self, max_rows: float, max_passes: int) -> bool:
        while self._layers[-1]["rim"]:
            if len(self._layers) > max_passes:
                raise ConvergenceError(
                    f"the closure is still growing after {max_passes} passes"
                )
            rim = self._layers[-1].rows.filter("rim <> 0")
            known = read_stored_tables(self._layers)
            row_budget = max_rows - self.pair_count
            candidate_counts = self._candidates_by_stride(rim, known, row_budget)
            if candidate_counts[0] > row_budget:
                return False
            is_large = self.pair_count + candidate_counts[0] > FORECAST_ABOVE_PAIRS
            if is_large and math.isfinite(max_rows) and self._forecast > max_rows:
                return False
            if self._edges["pairs"] > DEFER_ABOVE_EDGES and not self._is_split():
                self._defer_outer_roots()
                continue
            pass_budget = min(row_budget, CANDIDATES_PER_PAIR * self.pair_count)
            stride = max(1, sum(count <= pass_budget for count in candidate_counts))
            # A second extension would skip distances unless the first spans all layers.
            extend_twice = stride == len(self._layers) and not self._has_wide_root()
            extra_count = candidate_counts[-1] ** 2 / self.pair_count
            # Its input is not deduplicated, so a large frontier would multiply the duplicates.
            extend_twice = (
                extend_twice and self._has_small_rim() and extra_count <= pass_budget
            )
            count = (
                self.pair_count
                + candidate_counts[stride - 1]
                + (extra_count if extend_twice else 0)
            )
            self._add(self._next_layer(rim, known, stride, extend_twice, count))
        return self._deferred is None or self._add_outer_roots(
            max_rows - self.pair_count
        )

    def _is_split(self) -> bool:
        return self._layers[0] is not self._edges

    def _defer_outer_roots(self) -> None:
        """Defer the edges of source vertices and restart from the remaining edges."""
        edges = self._layers.pop().rows.drop("layer")
        non_sources = edges.selectExpr("node AS root").distinct()
        self._deferred = edges.join(non_sources, "root", "left_anti")
        self._add(
            edges.join(non_sources, "root", "left_semi"), roots=_APPROX_ROOT_COUNT
        )

    def _add_outer_roots(self, row_budget: float) -> bool:
        """Add all pairs of the deferred roots as one layer, if the candidates fit the budget."""
        source_edges = store(self._deferred, pairs="count(*)")
        known = read_stored_tables(self._layers)
        frontier_reset = {"rim": F.lit(0)}
        extended_count = (
            join_size(source_edges.rows.selectExpr("node AS root"), known, "root")
            .first()
            .rows
        )
        count = source_edges["pairs"] + extended_count
        if count <= row_budget:
            extended = self._follow(source_edges.rows, known, self.pair_count + count)
            paths = source_edges.rows.unionByName(extended).withColumns(frontier_reset)
            self._add(self._novel(paths, known.limit(0), count))
            self._deferred = None
        source_edges.discard()
        return self._deferred is None

    def _add(self, pairs: DataFrame, **metrics: str) -> None:
        # A string literal, unlike a numeric one, lets successive passes reuse generated code.
        layer = store(
            pairs.selectExpr("*", f"'{len(self._layers)}' AS layer"),
            pairs="count(*)",
            rim="count_if(rim <> 0)",
            widest=approx_max_group_size_sql("root"),
            **metrics,
        )
        self._layers.append(layer)

    def _has_wide_root(self) -> bool:
        return any(
            layer["widest"] > WIDE_ROOT_PAIRS for layer in (self._edges, *self._layers)
        )

    def _has_small_rim(self) -> bool:
        return self._layers[-1]["rim"] <= BROADCAST_RIM_PAIRS

    def _candidates_by_stride(
        self, rim: DataFrame, known: DataFrame, row_budget: float
    ) -> list[float]:
        """Estimate or count the rows from joining the frontier to the first 1, 2, ... layers."""
        frontier_per_root = self._layers[-1]["rim"] / self._layers[0]["roots"]
        worst_case = self._layers[-1]["rim"] * sum(
            layer["widest"] for layer in self._layers
        )
        needs_count = (
            self._has_wide_root() or worst_case > WORST_CASE_BUDGET_FACTOR * row_budget
        )
        # The estimate can be far too high, so confirm it with a count before abandoning a closure.
        needs_count = (
            needs_count or frontier_per_root * self._layers[0]["pairs"] > row_budget
        )
        if (
            frontier_per_root * self.pair_count < COUNT_ABOVE_CANDIDATES
            and not needs_count
        ):
            return list(
                accumulate(frontier_per_root * layer["pairs"] for layer in self._layers)
            )
        join_sizes = join_size(rim.selectExpr("node AS root"), known, "root", "layer")
        rows_by_layer = {row.layer: row.rows for row in join_sizes.collect()}
        return list(
            accumulate(rows_by_layer.get(str(n), 0) for n in range(len(self._layers)))
        )

    def _follow(
        self, rim: DataFrame, suffixes: DataFrame, count: float = 0
    ) -> DataFrame:
        """Extend paths, bounding task size if given a ``count`` of input and output rows."""
        if count or self._has_wide_root():
            left = rim.selectExpr("node AS via", "struct(*) AS a")
            right = suffixes.selectExpr("root AS via", "struct(*) AS b")
            joined = grid_join(left, right, "via", count)
        else:
            joined = rim.alias("a").join(suffixes.alias("b"), F.expr("a.node = b.root"))
        joined = joined.filter("a.root <> b.node")
        return joined.selectExpr(
            "a.root", "b.node", self._rules.joined, "a.rim & b.rim AS rim"
        )

    def _novel(
        self, candidates: DataFrame, known: DataFrame, count: float
    ) -> DataFrame:
        """Deduplicate about ``count`` rows and return the new pairs.

        Rows are partitioned by root unless a root is skewed, which improves compression.
        """
        partition_keys = ["root", "node"] if self._has_wide_root() else ["root"]
        return self._rules.novel(
            candidates, known, lambda df: in_bounded_tasks(df, count, *partition_keys)
        )

    def _next_layer(
        self,
        rim: DataFrame,
        known: DataFrame,
        stride: int,
        extend_twice: bool,
        count: float,
    ) -> DataFrame:
        """Compute the next layer: join the frontier to the first ``stride`` layers.

        With ``extend_twice``, also join the frontier to the resulting paths.
        """
        layers = self._layers
        suffixes = (
            known if stride == len(layers) else read_stored_tables(layers[:stride])
        )
        suffixes = suffixes.withColumn(
            "rim", F.expr(f"IF(layer = '{stride - 1}', rim, 0)")
        )
        num_roots = layers[0]["roots"]
        many_roots_converged = layers[-1]["rim"] < 2 * num_roots
        if self._has_small_rim():
            # The final passes then only scan the closure and shuffle the rows of active roots.
            rim = rim if self._has_wide_root() else F.broadcast(rim)
            if many_roots_converged:
                known = known.join(rim.select("root"), "root", "left_semi")
            candidates = self._follow(rim, suffixes)
        else:
            # Long paths end at few vertices, and only pairs rooted there can extend them.
            suffixes = BloomFilter(rim.select("node"), num_roots).sift(suffixes, "root")
            if many_roots_converged:
                known = BloomFilter(rim.select("root"), num_roots).sift(known, "root")
            candidates = self._follow(rim, suffixes, count)
        if extend_twice:
            extended = self._follow(rim, candidates)
            candidates = candidates.withColumn("rim", F.lit(0)).union(extended)
        return self._novel(candidates, known, count)


def reachability(edges: DataFrame) -> Closure:
    """Initialize the closure of (src, dst, graphs) edges, with rows (root, node, graphs).

    A pair may have several rows, but each variant's bit is set in at most one of them.
    """
    initial_pairs = edges.selectExpr(
        "src AS root",
        "dst AS node",
        "bigint(graphs) AS graphs",
        "bigint(graphs) AS rim",
    )
    return Closure(initial_pairs, VARIANT_RULES)


def shortest_distances(edges: DataFrame) -> Closure:
    """Initialize the closure of (src, dst) edges, with rows (root, node, distance)."""
    initial_pairs = edges.selectExpr(
        "src AS root", "dst AS node", "1L AS distance", "1 AS rim"
    )
    return Closure(initial_pairs, DISTANCE_RULES)


def add_self_pairs(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a row of distance 0 from each vertex ``id`` to itself."""
    return pairs.unionByName(
        vertices.selectExpr("id AS root", "id AS node", "0L AS distance")
    )


def join_vertex_attributes(
    pairs: DataFrame, attributes: DataFrame, *keys: str
) -> DataFrame:
    """Hash join pairs to the much smaller vertex ``attributes``, to avoid sorting the pairs."""
    return pairs.join(attributes.hint("shuffle_hash"), list(keys))


def transitive_closure(
    vertices: DataFrame, edges: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return (root, node, distance) for all reachable pairs, including self-pairs."""
    return add_self_pairs(shortest_distances(edges).pairs(max_passes), vertices)
