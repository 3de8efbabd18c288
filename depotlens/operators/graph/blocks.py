"""Aggregations over very large vertex sets, using one bit per pair instead of one row.

Set *members* are partitioned into blocks, where each is assigned its own bit. Set *owners* are
processed against one block at a time, in tiles of bounded size, and a tile returns a single row of
aggregates per owner. Blocks are processed in batches, and each batch's results are merged before
the next starts, so the number of intermediate rows stays proportional to the size of the graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from depotlens.operators.graph import bitmaps
from depotlens.operators.graph.propagation import propagate
from depotlens.runtime.scratch import scratch_scope, store

# Serialize the module with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(bitmaps)

# Number of source members per search, which costs 256 bytes per visited vertex.
SEARCH_SLOTS = 2048
# Approximate number of owners, and maximum number of members, per tile.
TILE_SIDE = 32_768
# Target load factor for blocks. Members are assigned by hash, so headroom keeps overflows rare.
FILL = 0.9
VALUE_IN_VARIANT_SQL = "IF(getbit(graphs, variant) = 1, value, NULL)"
_AGGREGATES = {"sum": F.sum, "product": F.product, "min": F.min}


class Measures(NamedTuple):
    """Aggregation spec: ``combine`` maps columns to sum, product or min; ``by`` adds group keys."""

    combine: Mapping[str, str]
    by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.by, *self.combine]

    def merge(self, df: DataFrame, *keys: str) -> DataFrame:
        agg_exprs = (
            _AGGREGATES[how](name).alias(name) for name, how in self.combine.items()
        )
        return df.groupBy(*keys, *self.by).agg(*agg_exprs)


COUNT = Measures({"count": "sum"})


class Blocks:
    """Members, one row per ``key`` and ``variant``, each assigned a ``block`` and a ``slot`` in it.

    Members are hashed into ``hands`` buckets. Each bucket forms one block, or several if it has
    more than ``size`` members.
    """

    def __init__(self, members: DataFrame, key: str, measures: Measures, size: int):
        self._key, self._measures = key, measures
        staged = store(
            members, each="nvl(count(*) / bit_count(bit_or(shiftleft(1L, variant))), 0)"
        )
        self.hands = max(1, math.ceil(staged["each"] / (FILL * size)))
        window = Window.partitionBy("variant", "hand")
        rank_cols = {
            f"{name}_rank": F.rank().over(window.orderBy(name))
            for name, how in measures.combine.items()
            if how == "min"
        }
        bucketed = (
            staged.rows.withColumn(
                "hand", F.expr(f"int(pmod(xxhash64({key}), {self.hands}))")
            )
            .withColumn(
                "slot", F.row_number().over(window.orderBy(*measures.columns, key)) - 1
            )
            .withColumn(
                "kind", F.dense_rank().over(window.orderBy("hand", *measures.by))
            )
            .withColumn(
                "block", F.expr(f"int(hand + {self.hands} * (slot DIV {size}))")
            )
            .withColumns({"slot": F.col("slot") % size, **rank_cols})
        )
        stored = store(bucketed, last_slot="nvl(max(slot), 0)")
        staged.discard()
        self.members = stored.rows
        self.words = stored["last_slot"] // bitmaps.WORD_BITS + 1

    def _total_tiles(
        self, members: DataFrame, owners: DataFrame, most: int
    ) -> DataFrame:
        key = self._key
        combine = dict(self._measures.combine)
        schema = self._measures.merge(members, key, "variant").schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def aggregate_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from bitmaps.aggregate_tile(
                pa.concat_batches(batches), combine, arrow_schema
            )

        num_parts = max(1, math.ceil(most / TILE_SIDE))
        members = members.withColumn(
            "part", F.expr(f"explode(sequence(0L, {num_parts - 1}))")
        )
        owners = owners.withColumn(
            "part", F.expr(f"pmod(xxhash64({key}, 'part'), {num_parts})")
        )
        tiles = members.unionByName(owners, True).groupBy("variant", "block", "part")
        return tiles.applyInArrow(aggregate_tile, schema)

    def totals(
        self,
        get_owners: Callable[[DataFrame], DataFrame],
        row_budget: int,
        max_bucket_rows: int,
    ) -> DataFrame:
        """Aggregate the measures of each owner's set by ``key``, ``variant`` and grouping columns.

        ``get_owners`` takes a batch of members and returns the owners for each of their blocks, in
        the format ``bitmaps.Block.sets_of`` expects. Each batch targets at most ``row_budget``
        owner rows. The first is sized from ``max_bucket_rows``; since buckets are similar, later
        batches are sized from observed row counts.
        """
        merged = None
        start_bucket = 0
        bucket_rows = max_bucket_rows
        while start_bucket < self.hands:
            end_bucket = min(
                self.hands, start_bucket + max(1, row_budget // max(1, bucket_rows))
            )
            batch = self.members.where(
                f"hand >= {start_bucket} AND hand < {end_bucket}"
            )
            with scratch_scope() as scope:
                owners = get_owners(batch)
                block_counts = owners.groupBy("variant", "block").count()
                row_count, max_owners = block_counts.selectExpr(
                    "nvl(sum(count), 0)", "nvl(max(count), 0)"
                ).first()
                partials = self._total_tiles(batch, owners, max_owners)
                partials = partials.union(merged.rows) if merged else partials
                previous, merged = merged, store(
                    self._measures.merge(partials, self._key, "variant")
                )
                scope.keep(merged)
            if previous:
                previous.discard()
            start_bucket, bucket_rows = end_bucket, max(
                bucket_rows // 4, row_count // (end_bucket - start_bucket)
            )
        return merged.rows


def search_blocks(members: DataFrame, edges: DataFrame, words: int) -> DataFrame:
    """Return (id, variant, block, bits), where ``bits`` marks the members that reach the vertex.

    Runs a multi-source traversal per block over the (src, dst, graphs) edges, encoding members as
    bits in an array of ``words`` bigints (Then et al., VLDB 2014). Every member reaches itself.
    """
    seed_exprs = (
        f"IF(slot DIV 64 = {word}, shiftleft(1L, slot), 0L)" for word in range(words)
    )
    seeds = members.selectExpr(
        "id", "variant", "block", f"array({', '.join(seed_exprs)}) AS value"
    )
    bit_or_sql = ", ".join(f"bit_or(value[{word}])" for word in range(words))
    return propagate(
        seeds, edges, f"array({bit_or_sql})", VALUE_IN_VARIANT_SQL
    ).withColumnRenamed("value", "bits")
