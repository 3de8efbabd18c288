"""Weighted mixing of data sources, using only built-in Spark SQL functions.

Each source's words are packed into numbered, fixed-length blocks. For each output shard, the number
of slots assigned to each source is sampled. A source's slots, numbered across all shards, are
mapped to its blocks by a pseudorandom permutation that changes every epoch, and the blocks are
joined by block number. All randomness comes from seeded hashes, so results are deterministic across
reruns and task retries, regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depotlens.llm.batches import let, save, text_column, word_array
from depotlens.llm.kernels.texts import WHITESPACE_WORD_PATTERN

PERMUTATION_STEPS = 24
# A source's documents are ordered by hash, and their sizes are summed in hash-prefix buckets so
# that no single task has to process an entire source.
MIN_BUCKET_BITS = 10
ROWS_PER_BUCKET = 20_000
# A window partition covers at most 2**WINDOW_BITS of a source's buckets or shards.
WINDOW_BITS = 12
DRAWS_PER_ROW = 4096
SLOTS_PER_TASK = 250_000


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(size)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and
    supports any size: each round pairs up the indices, and a hash decides which pairs to swap.
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - current, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.lit(list(range(PERMUTATION_STEPS))), index.cast("long"), swap_or_not
    )


def _exclusive_running_sum(value_col: str | Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value_col).over(preceding_rows), F.lit(0))


def _with_offset(df: DataFrame, value_col: str, number: str, bits: int) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``value_col`` per source, ordered by ``number``.

    ``number`` must fit in ``bits`` bits and be unique within a source. Contiguous ranges are summed
    separately and their totals combined recursively, which bounds the window size for any source.
    """
    if bits <= WINDOW_BITS:
        source_window = Window.partitionBy("source_no").orderBy(number)
        return df.withColumn("offset", _exclusive_running_sum(value_col, source_window))
    df = df.withColumn("run", F.shiftright(number, WINDOW_BITS))
    totals = df.groupBy("source_no", F.col("run").alias(number)).agg(
        F.sum(value_col).alias(value_col)
    )
    run_offsets = _with_offset(totals, value_col, number, bits - WINDOW_BITS)
    run_offsets = run_offsets.selectExpr(
        "source_no", f"{number} AS run", "offset"
    ).hint("merge")
    local_offset = _exclusive_running_sum(
        value_col, Window.partitionBy("source_no", "run").orderBy(number)
    )
    joined = df.join(run_offsets, ["source_no", "run"])
    return joined.withColumn("offset", F.col("offset") + local_offset).drop("run")


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin in code point order, null last."""
    sources = documents.select(
        F.col("source").cast("string").alias("source")
    ).distinct()
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight", F.lit(list(map(float, weights)))[index % len(weights)]
    )


def _allocate_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Split the word budget by weight, up to each source's cap, into (source, source_size, target).

    Uses water-filling: sources reach their caps in order of size / weight. Capping a prefix of them
    and splitting the remaining budget gives a candidate level in words per unit of weight, and the
    highest candidate is the correct level.
    """
    weight = F.col("weight")
    global_window = Window.partitionBy()
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    ratio = F.try_divide("source_size", weight)
    budget = budget_ratio * F.sum("source_size").over(global_window)
    remaining_budget = budget - _exclusive_running_sum(
        cap, Window.orderBy(ratio, "source")
    )
    remaining_weight = weight + _exclusive_running_sum(
        weight, Window.orderBy(ratio.desc(), F.desc("source"))
    )
    with_level = sources.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    target = F.least(cap.cast("double"), F.max("level").over(global_window) * weight)
    return with_level.select("source", "source_size", target.alias("target"))


def _with_size_and_order(documents: DataFrame, seed: int) -> DataFrame:
    df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        text_column(),
    )
    size = F.size(word_array(F.col("text"), WHITESPACE_WORD_PATTERN)).cast("long")
    return df.withColumns(
        {"size": size, "order": F.xxhash64(F.lit(seed), "doc_id", "text")}
    )


def _join_on_source(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``source`` and ``keys``, using null-safe equality for ``source``."""
    right = right.withColumnsRenamed({key: f"other_{key}" for key in ("source", *keys)})
    condition = " AND ".join(
        ["source <=> other_source", *(f"{key} = other_{key}" for key in keys)]
    )
    return left.join(right, F.expr(condition), how).drop(
        *(f"other_{key}" for key in ("source", *keys))
    )


@dataclass(frozen=True)
class Mix:
    """A mixing plan. ``sources`` holds each source's ``source_size`` and ``target`` in words."""

    documents: DataFrame
    sizes: DataFrame
    bucket: Column
    buckets: DataFrame
    sources: DataFrame
    n_slots: int
    block_words: int
    shard_blocks: int
    seed: int

    def _spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by slot count, as rows that explode need more tasks than their size suggests."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            max(self.n_slots // SLOTS_PER_TASK, 2 * parallelism), *keys
        )

    def shard_counts(self) -> DataFrame:
        """Return (shard, source_no, count), the number of slots per shard and source.

        The counts are multinomial, conditioned on each source's total across all shards, so
        sampling noise cannot move a source off its target. They are computed by randomly permuting
        all draws, since a uniform permutation yields the same distribution.
        """
        chunk_size = DRAWS_PER_ROW
        chunks = self.sources.filter("draws > 0").selectExpr(
            "source_no",
            "first_draw + draws - 1 AS last",
            f"explode(sequence(first_draw, first_draw + draws - 1, {chunk_size})) AS first",
        )
        draws = self._spread(chunks, "first").selectExpr(
            "source_no",
            f"explode(sequence(first, least(first + {chunk_size - 1}, last))) AS draw",
        )
        slot = permute(F.col("draw"), F.lit(max(self.n_slots, 1)), F.lit(self.seed))
        return draws.groupBy(
            F.floor(slot / self.shard_blocks).alias("shard"), "source_no"
        ).count()

    def slots(self) -> DataFrame:
        """Assign a block to each slot, returning (shard, slot, source_no, epoch, block, n_words).

        A source's partial block comes last in each epoch, and its final slot is truncated to meet
        the target.
        """
        block_words = self.block_words
        shard_blocks = self.shard_blocks
        bits = (self.n_slots // shard_blocks).bit_length()
        counts = _with_offset(self.shard_counts(), "count", "shard", bits)
        slot_offset = _exclusive_running_sum(
            "count", Window.partitionBy("shard").orderBy("source_no")
        )
        counts = counts.withColumnRenamed("offset", "used").withColumn(
            "filled", slot_offset
        )
        # Counts and slots grow with the corpus, but Spark estimates their size from the small
        # sources table they are derived from. The merge hints prevent broadcast joins.
        draws = (
            self._spread(
                counts.hint("merge").join(self.sources, "source_no"),
                "shard",
                "source_no",
            )
            .withColumn("nth", F.expr("explode(sequence(0, count - 1))"))
            .withColumn("epoch", F.expr("(used + nth) DIV n_blocks"))
            .withColumn("turn", F.expr("(used + nth) % n_blocks"))
        )
        position = F.col("turn")
        n_full_blocks = F.expr(f"source_size DIV {block_words}")
        permuted = permute(
            position, n_full_blocks, F.xxhash64(F.lit(self.seed), "source_no", "epoch")
        )
        # Make the join key non-nullable so Spark does not evaluate it again for a null check.
        block = F.coalesce(
            F.when(position < n_full_blocks, permuted), position, F.lit(0)
        )
        shard_size = F.expr(
            f"least({shard_blocks}, {self.n_slots} - shard * {shard_blocks})"
        )
        slot = permute(
            F.expr("filled + nth"), shard_size, F.xxhash64(F.lit(self.seed), "shard")
        )
        remaining_words = (
            f"least(source_size, quota - epoch * source_size) - turn * {block_words}"
        )
        return draws.select(
            "shard",
            slot.alias("slot"),
            "source_no",
            "epoch",
            block.alias("block"),
            F.expr(f"least({block_words}, {remaining_words}) AS n_words"),
        ).hint("merge")

    def _pieces(self, df: DataFrame) -> DataFrame:
        """Add ``pieces``, the (block, position, first_word, length) for each block a row spans."""
        block_words = self.block_words
        df = _join_on_source(
            df.withColumn("bucket", self.bucket), self.buckets, "bucket"
        )
        bucket_window = Window.partitionBy("source_no", "bucket").orderBy(
            "order", "doc_id", "size"
        )
        with_offsets = df.withColumn(
            "at", F.col("bucket_start") + _exclusive_running_sum("size", bucket_window)
        )
        start = f"greatest(at, b * {block_words})"
        end = f"least(at + size, (b + 1) * {block_words})"
        pieces_sql = f"""transform(
            if(size > 0, sequence(at DIV {block_words}, (at + size - 1) DIV {block_words}), array()),
            b -> named_struct('block', b, 'position', {start} - b * {block_words},
                              'first_word', {start} - at, 'length', {end} - {start}))"""
        return with_offsets.withColumn("pieces", F.expr(pieces_sql))

    def _filled_slots(self, *extra_cols: str, how: str = "inner") -> DataFrame:
        """Pack documents into blocks, join the blocks to their slots and add each slot's ``text``.

        A block's ``pieces`` is a sorted array of (position, doc_id, text) plus ``extra_cols``.
        """

        def add_piece_texts(words: Column) -> Column:
            def add_text(piece: Column) -> Column:
                piece_words = F.slice(words, piece["first_word"] + 1, piece["length"])
                return piece.withField("text", F.array_join(piece_words, " "))

            return F.transform("pieces", add_text)

        pieces = self._pieces(_with_size_and_order(self.documents, self.seed)).select(
            "source",
            "source_no",
            "doc_id",
            "size",
            "at",
            F.inline(
                let(word_array(F.col("text"), WHITESPACE_WORD_PATTERN), add_piece_texts)
            ),
        )
        piece = F.struct("position", "doc_id", "text", *extra_cols)
        packed = pieces.groupBy("source_no", "block").agg(
            F.expr("first(source) AS source"),
            F.sort_array(F.collect_list(piece)).alias("pieces"),
        )
        text = F.expr(
            "substring_index(array_join(pieces.text, ' '), ' ', int(n_words))"
        )
        return packed.join(self.slots(), ["source_no", "block"], how).withColumn(
            "text", text
        )

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source) for every input row.

        ``taken`` is the number of the row's words in the packed output, including repeats.
        """
        # The offset within the source distinguishes rows that have the same id.
        row_key = ("source_no", "at", "doc_id", "size")
        word_count = (
            "octet_length(text) - octet_length(replace(text, ' ', '')) + 1 AS words"
        )
        filled_slots = self._filled_slots("length", "at", "size", how="left")
        filled_slots = filled_slots.selectExpr("source_no", word_count, "pieces")
        pieces = filled_slots.select("source_no", "words", F.inline("pieces"))
        words_used = "least(length, greatest(0, words - position))"
        doc_usage = pieces.groupBy(*row_key).agg(F.expr(f"sum({words_used}) AS taken"))
        empty_docs = self.sizes.filter("size = 0").withColumn("taken", F.col("size"))
        columns = ("doc_id", "size", "source_size", "target", "taken", "source")
        return (
            doc_usage.join(self.sources, "source_no")
            .select(*columns)
            .union(_join_on_source(empty_docs, self.sources).select(*columns))
        )

    def blocks(self) -> DataFrame:
        """Return the mixed dataset as (shard, slot, source, epoch, n_words, doc_ids, text).

        There is one row per slot. ``text`` is the block's words joined by single spaces, and
        ``doc_ids`` lists the documents they came from, in order.
        """
        return self._filled_slots().selectExpr(
            "shard",
            "slot",
            "source",
            "epoch",
            "n_words",
            "filter(pieces, piece -> piece.position < n_words).doc_id AS doc_ids",
            "text",
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget_ratio`` times the word count of ``documents`` (doc_id, source, text).

    Words are delimited by ASCII whitespace. The budget is split across sources by ``weights``
    (source, weight). Each source is capped at ``max_epochs`` times its size, and any excess is
    redistributed to the others by weight. Each source then supplies its target, rounded to a whole
    word, and no word is repeated until every word of its source has been used.

    A null source is treated as a separate source. Sources without a positive weight contribute
    nothing, and a source with several weights uses the largest. Null or blank text has size 0.
    Duplicate rows and rows with a null id are mixed like any others.
    """
    sizes = save(_with_size_and_order(documents, seed).drop("text"), count="count(*)")
    bits = max(MIN_BUCKET_BITS, (sizes["count"] // ROWS_PER_BUCKET).bit_length())
    bucket = F.shiftright("order", 64 - bits).alias("bucket")
    buckets = sizes.rows.groupBy("source", bucket).agg(F.sum("size").alias("words"))

    weights = weights.groupBy(F.col("source").cast("string").alias("source"))
    weights = weights.agg(F.max("weight").cast("double").alias("weight"))
    sources = sizes.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _join_on_source(sources, weights, how="left")
    sources = sources.withColumn("weight", F.expr("greatest(weight, 0)"))
    full_epoch_blocks = "quota DIV greatest(source_size, 1) * n_blocks"
    partial_epoch_blocks = f"ceil(quota % greatest(source_size, 1) / {block_words})"
    sources = _allocate_targets(sources, budget_ratio, max_epochs).selectExpr(
        "*",
        "row_number() OVER (ORDER BY source NULLS LAST) AS source_no",
        "bigint(round(target)) AS quota",
        f"ceil(source_size / {block_words}) AS n_blocks",
    )
    sources = sources.withColumn(
        "draws", F.expr(f"{full_epoch_blocks} + {partial_epoch_blocks}")
    )
    sources = sources.withColumn(
        "first_draw", _exclusive_running_sum("draws", Window.orderBy("source_no"))
    )
    sources = save(sources, slots="coalesce(sum(draws), 0)")

    buckets = _join_on_source(buckets, sources.rows.select("source", "source_no"))
    buckets = _with_offset(buckets, "words", "bucket", bits)
    buckets = save(
        buckets.selectExpr("source", "bucket", "offset AS bucket_start", "source_no")
    )
    return Mix(
        documents=documents,
        sizes=sizes.rows,
        bucket=bucket,
        buckets=buckets.rows,
        sources=sources.rows,
        n_slots=sources["slots"],
        block_words=block_words,
        shard_blocks=shard_blocks,
        seed=seed,
    )
