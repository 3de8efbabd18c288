"""Exact substring deduplication across documents, with one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the data is
partitioned by content. Each window of words has an anchor (its minimizer: the minimum hash of the
shorter n-grams inside it), and consecutive windows with the same anchor form a passage. Identical
windows have the same anchor, so a passage is routed only to its anchor's shard, and is skipped if
no other document has that anchor. Hashes only select the shard; duplicates are determined by
matching statistics on the words themselves.

Full texts are shuffled once, into a bucketed table. Shared anchors and duplicate intervals are then
joined to that table without shuffling the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import (
    Columns,
    select_id_and_text,
    in_shards,
    map_groups,
    map_texts,
    save,
    save_bucketed,
    shard_count,
)
from depotlens.llm.kernels.fm_index import FMIndex, encode_by_frequency
from depotlens.llm.kernels.ragged import (
    counts_to_bounds,
    covered,
    list_sums,
    overlap_run_starts,
    owners,
    concat_ranges,
    run_bounds,
    to_lists,
)
from depotlens.llm.kernels.texts import Spans, Texts, join_words, window_hashes
from depotlens.operators.skew import splittable
from depotlens.runtime.scratch import scratch_scope

# Anchors with more passages than this are hot keys. To limit skew, their windows are routed
# individually by window hash.
MAX_ANCHOR_PASSAGES = 2000
SHARD_BYTES = 2 << 20


@dataclass(frozen=True)
class _WindowMatcher:
    """Executor-side logic for matching windows of ``width`` words."""

    width: int

    def _passages(self, words: Spans, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the anchor, starting word index and window count of each passage."""
        anchor_width = max(1, self.width // 2)
        n_candidates = self.width - anchor_width + 1
        ngram_hashes = window_hashes(hashes, anchor_width).view(np.int64)
        min_hashes = ngram_hashes.copy()
        for shift in range(1, n_candidates):
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        starts = words.window_starts(self.width)
        bounds = run_bounds(min_hashes[starts], owners(words.counts)[starts])
        # Repetitive text can keep the same anchor indefinitely, so split it to cap passage length.
        run_offsets = concat_ranges(np.zeros_like(bounds[1:]), np.diff(bounds))
        first_windows = np.flatnonzero(run_offsets % n_candidates == 0)
        return (
            min_hashes[starts[first_windows]],
            starts[first_windows],
            np.diff(first_windows, append=len(starts)),
        )

    def anchors(self, batch: pa.RecordBatch) -> Columns:
        words = Texts.of(batch["text"]).words()
        anchors, starts, _ = self._passages(words, words.hashes())
        return [anchors, batch["doc_id"].take(owners(words.counts)[starts])]

    def route(self, batch: pa.RecordBatch) -> Columns:
        """Return (route, text, doc_id, text_hash, start) for passages with a shared anchor."""
        words = Texts.of(batch["text"]).words()
        hashes = words.hashes()
        anchors, starts, n_windows = self._passages(words, hashes)
        is_regular, is_hot = (
            pc.is_in(anchors, batch[kind].flatten()).to_numpy(zero_copy_only=False)
            for kind in ("plain", "crowded")
        )
        hot_starts = concat_ranges(starts[is_hot], n_windows[is_hot])
        window_keys = window_hashes(hashes, self.width).view(np.int64)
        routing_keys = np.append(anchors[is_regular], window_keys[hot_starts])
        starts = np.append(starts[is_regular], hot_starts)
        lengths = (
            np.append(n_windows[is_regular], np.ones_like(hot_starts)) + self.width - 1
        )
        row_indices = owners(words.counts)[starts]
        return [
            routing_keys,
            join_words(words.strings(), concat_ranges(starts, lengths), lengths),
            batch["doc_id"].take(row_indices),
            batch["text_hash"].take(row_indices),
            starts - words.bounds[row_indices],
        ]

    def search(self, shard: pa.Table) -> Columns:
        """Return duplicate intervals as (route, digest, first_id, later, low, high, source_id).

        Each distinct passage in the shard is indexed under its earliest document. It is queried
        once for that document and, if other documents contain it, once more for all of them.
        Identical windows share a routing key, so the earliest document for each key is skipped.
        """
        words = Texts.of(shard["text"].combine_chunks()).words()
        symbols = encode_by_frequency(
            words.strings().dictionary_encode().indices.to_numpy()
        )
        doc_ids = [shard["first_id"].to_numpy(), shard["last_id"].to_numpy()]
        doc_ids, (first_ranks, last_ranks) = np.unique(doc_ids, return_inverse=True)
        index = FMIndex(symbols, words.bounds, first_ranks, self.width)

        route_indices = np.unique(shard["route"].to_numpy(), return_inverse=True)[1]
        min_rank_by_route = np.full(len(shard), len(doc_ids))
        np.minimum.at(min_rank_by_route, route_indices, first_ranks)
        first_doc_rows = np.flatnonzero(first_ranks > min_rank_by_route[route_indices])
        query_rows = np.append(first_doc_rows, np.flatnonzero(last_ranks > first_ranks))
        is_later = np.arange(len(query_rows)) >= len(first_doc_rows)
        counts = words.counts[query_rows]
        bounds = counts_to_bounds(counts)
        query_symbols = symbols[concat_ranges(words.bounds[query_rows], counts)]
        rank_limits = np.where(
            is_later, last_ranks[query_rows], first_ranks[query_rows]
        )
        lengths, source_ranks = index.matching_statistics(
            query_symbols, bounds, rank_limits, ignored=~is_later
        )

        starts = np.flatnonzero(lengths >= self.width)
        ends = starts + lengths[starts]
        group_starts = overlap_run_starts(starts, ends)
        query_indices = np.searchsorted(bounds, starts[group_starts], "right") - 1
        return [
            *(
                shard[name].to_numpy()[query_rows[query_indices]]
                for name in ("route", "digest", "first_id")
            ),
            is_later[query_indices],
            starts[group_starts] - bounds[query_indices],
            np.maximum.reduceat(ends, group_starts) - bounds[query_indices],
            doc_ids[np.minimum.reduceat(source_ranks[starts], group_starts)],
        ]


def _find_shared_anchors(anchors: DataFrame, max_passages: int) -> DataFrame:
    """Return the regular (``plain``) and hot (``crowded``) anchors each document shares with others."""
    anchor_stats = anchors.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) AS shared"),
        F.expr(f"count(*) > {max_passages} AS many"),
    )
    shared_anchors = anchors.join(
        splittable(anchor_stats.filter("shared"), "anchor"), "anchor"
    )
    return shared_anchors.groupBy("doc_id").agg(
        F.expr("collect_set(anchor) FILTER (WHERE NOT many) AS plain"),
        F.expr("collect_set(anchor) FILTER (WHERE many) AS crowded"),
    )


def _find_repeated_intervals(
    texts: DataFrame, matcher: _WindowMatcher, max_passages: int, shard_bytes: int
) -> DataFrame:
    """Return (home, intervals) for each document id with duplicate passages.

    ``home`` is the bucketing key. ``intervals`` maps text hashes to intervals, which may overlap.
    """
    anchors = save(map_texts(texts, matcher.anchors, "anchor long, doc_id long"))
    shared_anchors = save(_find_shared_anchors(anchors.rows, max_passages))
    anchors.discard()
    schema = "route long, text string, doc_id long, text_hash long, start int"
    candidates = texts.join(
        shared_anchors.rows.withColumnRenamed("doc_id", "home"), "home"
    )
    passages = save(map_texts(candidates, matcher.route, schema)).rows
    shared_anchors.discard()

    id_range_aggs = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    distinct_passages = save(
        passages.groupBy("route", "text").agg(*id_range_aggs),
        size="sum(octet_length(text))",
    )
    hashed_passages = distinct_passages.rows.withColumn("digest", F.xxhash64("text"))
    shards = in_shards(
        hashed_passages, shard_count(distinct_passages, "size", shard_bytes), "route"
    )
    schema = "route long, digest long, first_id long, later boolean, low int, high int, source_id long"
    matches = save(map_groups(shards, matcher.search, schema)).rows
    distinct_passages.discard()

    matched_passages = passages.withColumn("digest", F.xxhash64("text")).join(
        matches, ["route", "digest"]
    )
    interval_expr = "struct(start + low AS start, start + high AS `end`, source_id)"
    return (
        matched_passages.filter("later = (doc_id > first_id)")
        .groupBy("doc_id", "text_hash")
        .agg(F.expr(f"collect_set({interval_expr}) AS own"))
        .groupBy(F.col("doc_id").alias("home"))
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(text_hash, own))) AS intervals"
            )
        )
    )


def _cut_out(batch: pa.RecordBatch) -> Columns:
    words = Texts.of(batch["text"]).words()
    offsets = np.repeat(
        words.bounds[:-1], batch["intervals"].value_lengths().fill_null(0)
    )
    starts, ends, source_ids = (
        field.to_numpy() for field in batch["intervals"].flatten().flatten()
    )
    order = np.argsort(starts + offsets)
    starts = (starts + offsets)[order]
    ends = (ends + offsets)[order]
    group_starts = overlap_run_starts(starts, ends)
    starts = starts[group_starts]
    ends = np.maximum.reduceat(ends, group_starts)
    offsets = offsets[order][group_starts]
    spans = pa.StructArray.from_arrays(
        [
            starts - offsets,
            ends - offsets,
            np.minimum.reduceat(source_ids[order], group_starts),
        ],
        ["start", "end", "source_id"],
    )
    keep_mask = ~covered(starts, ends, len(words))
    kept_counts = list_sums(keep_mask, words.bounds)
    return [
        batch["doc_id"],
        words.counts,
        words.counts - kept_counts,
        to_lists(spans, np.searchsorted(starts, words.bounds)),
        join_words(words.strings(), np.flatnonzero(keep_mask), kept_counts),
    ]


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    max_anchor_passages: int = MAX_ANCHOR_PASSAGES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Return (doc_id, n_words, n_removed, spans, kept_text) for every input row.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it
    is in a sequence of ``window`` words that also occurs in an input document with a smaller id.
    ``spans`` lists the removed (start, end, source_id) using zero-based, end-exclusive word offsets;
    the source is an earlier document containing at least one window of the span. ``kept_text`` is
    the remaining words joined by single spaces. ``max_anchor_passages`` and ``shard_bytes`` only
    limit shard size.

    Null or blank text has no words. Repeats within a document are preserved. Rows with the same id
    are not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    # Rows with a null id are excluded from matching, so they can go in any bucket.
    keyed_texts = texts.withColumn("home", F.coalesce("doc_id", "text_hash"))
    texts = save_bucketed(keyed_texts, "home")
    with scratch_scope() as scope:
        intervals = _find_repeated_intervals(
            texts.filter("doc_id IS NOT NULL"),
            _WindowMatcher(window),
            max_anchor_passages,
            shard_bytes,
        )
        intervals = scope.keep(save(intervals))
    schema = (
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: int, `end`: int, source_id: long>>, kept_text string"
    )
    row_intervals = F.expr(
        "IF(doc_id IS NULL, NULL, intervals[text_hash]) AS intervals"
    )
    texts_with_intervals = texts.join(intervals, "home", "left").select(
        "doc_id", "text", row_intervals
    )
    return map_texts(texts_with_intervals, _cut_out, schema)
