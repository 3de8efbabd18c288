"""Benchmark decontamination with a positional inverted index of the training documents.

The index is partitioned by document, as in search engines: each row of its table is a segment that
holds the postings of a few megabytes of text. A very frequent word is thus spread evenly over all
segments, and neither building nor searching shuffles individual postings. Terms are stored as
text, so matches are exact. One index can serve any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import (
    Columns,
    arrow_schema,
    select_id_and_text,
    in_shards,
    map_groups,
    map_texts,
    record_batch,
    save,
    text_column,
)
from depotlens.llm.kernels.postings import Postings
from depotlens.llm.kernels.ragged import (
    counts_to_bounds,
    overlap_run_starts,
    owners,
    concat_ranges,
    run_starts,
    to_lists,
)
from depotlens.llm.kernels.texts import FOLDED_WORD_PATTERN, Spans, Texts
from depotlens.runtime.scratch import Stored, scratch_scope

SEGMENT_BYTES = 6 << 20
SEGMENT_COLUMNS = (
    "doc_ids array<long>, doc_words array<int>, "
    "terms array<string>, term_counts array<int>, positions array<int>"
)
# Segments are large rows, so the Parquet writer must check its buffer size after every row.
SEGMENT_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
# Bytes of benchmark text that a task searches for at once.
BLOCK_BYTES = 4 << 20
# ``words`` holds the items' term ids. The last three arrays have one entry per distinct window.
BLOCK_COLUMNS = (
    "item_ids array<string>, item_terms array<string>, words array<int>, "
    "window_items array<int>, window_starts array<int>, window_lengths array<int>"
)
# A task buffers about this many segments while streaming the blocks of a large benchmark.
MAX_BUFFERED_SEGMENTS = 12
# Number of replicas of a block that a task creates, one per segment group.
BLOCK_REPLICAS_PER_TASK = 64
MATCH_COLUMNS = (
    "segment long, row int, doc_id long, n_words long, "
    "matches array<struct<start: int, `end`: int, item_id: string, exact: boolean>>"
)


def _encode_terms(texts: pa.Array) -> tuple[Spans, pa.Array, np.ndarray]:
    """Tokenize the texts and return the word spans, distinct terms and each word's term id."""
    words = Texts.of(texts).folded().words(FOLDED_WORD_PATTERN)
    encoded = words.strings().dictionary_encode()
    return words, encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _invert(batch: pa.RecordBatch) -> Columns:
    words, terms, term_ids = _encode_terms(batch["text"])
    positions = np.sort(term_ids << 32 | np.arange(len(words))) & 0xFFFFFFFF
    arrays = (batch["doc_id"], words.counts, terms, np.bincount(term_ids), positions)
    return [to_lists(values, np.array([0, len(values)])) for values in arrays]


def build_phrase_index(
    documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index all documents, write the index to the shared folder and return its segments.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Word positions
    are consecutive across a segment's documents; ``positions`` lists them grouped by term. To
    persist an index, write it with ``SEGMENT_WRITE_OPTIONS``.
    """
    segments = map_texts(
        select_id_and_text(documents), _invert, SEGMENT_COLUMNS, segment_bytes
    )
    index = segments.withColumn("segment", F.monotonically_increasing_id())
    return save(index, SEGMENT_WRITE_OPTIONS).rows


def _build_block_row(items: pa.Table, window_size: int) -> Columns:
    """Build a single ``BLOCK_COLUMNS`` row from one block of benchmark items."""
    words, terms, term_ids = _encode_terms(items["text"].combine_chunks())
    item_ids = items["item_id"].combine_chunks().dictionary_encode()
    lengths = np.minimum(words.counts, window_size)
    windows = [np.zeros((3, 0), np.int64)]
    for length in np.unique(lengths[lengths > 0]):
        counts = np.where(lengths == length, words.counts - length + 1, 0)
        item_idx, starts = item_ids.indices.to_numpy()[owners(counts)], concat_ranges(
            words.bounds[:-1], counts
        )
        sort_keys = [
            item_idx,
            *(term_ids[starts + offset].astype(np.int32) for offset in range(length)),
        ]
        order = np.lexsort(sort_keys)
        distinct_idx = np.sort(order[run_starts(*(key[order] for key in sort_keys))])
        windows.append(
            np.array([item_idx, starts, np.full(len(item_idx), length)])[
                :, distinct_idx
            ]
        )
    arrays = (item_ids.dictionary, terms, term_ids, *np.concatenate(windows, axis=1))
    return [to_lists(values, np.array([0, len(values)])) for values in arrays]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, keeping list values as Arrow arrays."""
    for batch in batches:
        for row in zip(*batch.columns):
            values = (
                scalar.values if isinstance(scalar, pa.ListScalar) else scalar.as_py()
                for scalar in row
            )
            yield dict(zip(batch.schema.names, values))


@dataclass(frozen=True)
class _ItemWindows:
    """A block's word windows, grouped by length into item indices and rows of term ids."""

    item_ids: pa.Array
    terms: pa.Array
    by_length: list[tuple[np.ndarray, np.ndarray]]
    slop: int

    @classmethod
    def of(cls, block: dict[str, pa.Array], slop: int) -> _ItemWindows:
        names = ("words", "window_items", "window_starts", "window_lengths")
        words, items, starts, lengths = (block[name].to_numpy() for name in names)
        by_length = [
            (items[lengths == n], sliding_window_view(words, n)[starts[lengths == n]])
            for n in np.unique(lengths)
        ]
        return cls(block["item_ids"], block["item_terms"], by_length, slop)

    def _passages(
        self, segment: dict[str, pa.Array], doc_bounds: np.ndarray
    ) -> np.ndarray:
        """Return (start, end, item, exact) matches, merging overlaps per item and match type."""
        postings = Postings(
            segment["term_counts"].to_numpy(), segment["positions"].to_numpy()
        )
        query_term_ids = (
            pc.index_in(segment["terms"], self.terms).fill_null(-1).to_numpy()
        )
        segment_term_ids = np.full(len(self.terms), -1)
        segment_term_ids[query_term_ids[query_term_ids >= 0]] = np.flatnonzero(
            query_term_ids >= 0
        )
        starts = ends = np.zeros(0, np.int64)
        for items, phrases in self.by_length:
            for phrase_idx, start, end in postings.search(
                segment_term_ids[phrases], self.slop
            ):
                within_doc = (
                    end <= doc_bounds[np.searchsorted(doc_bounds, start, "right")]
                )
                exact = end - start == phrases.shape[1]
                group_key = (2 * items[phrase_idx].astype(np.int64) + exact) << 32
                starts = np.append(starts, (group_key | start)[within_doc])
                ends = np.append(ends, (group_key | end)[within_doc])
                order = np.argsort(starts)
                runs = overlap_run_starts(starts[order], ends[order])
                starts = starts[order][runs]
                ends = np.maximum.reduceat(ends[order], runs)
        return np.array(
            [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF, starts >> 33, starts >> 32 & 1]
        )

    def match(self, segment: dict) -> Columns:
        doc_bounds = counts_to_bounds(segment["doc_words"].to_numpy())
        num_docs = len(segment["doc_ids"])
        passages = self._passages(segment, doc_bounds)
        start, end, item_idx, exact = passages[:, np.argsort(passages[0])]
        bounds = np.searchsorted(start, doc_bounds)
        doc_offsets = np.repeat(doc_bounds[:-1], np.diff(bounds))
        fields = [
            start - doc_offsets,
            end - doc_offsets,
            self.item_ids.take(item_idx),
            exact > 0,
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["start", "end", "item_id", "exact"]
        )
        row_keys = [[segment["segment"]] * num_docs, np.arange(num_docs)]
        return [
            *row_keys,
            segment["doc_ids"],
            segment["doc_words"],
            to_lists(matches, bounds),
        ]


def _save_blocks(
    items: DataFrame, window_size: int, block_bytes: int
) -> tuple[Stored, int]:
    """Deduplicate the items and save their windows in blocks of about ``block_bytes``.

    Return the stored table and the block count.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    distinct_items = save(
        items.select(item_id, text_column()).distinct(), size="sum(octet_length(text))"
    )
    num_blocks = (distinct_items["size"] or 0) // block_bytes + 1

    def build_windows(block: pa.Table) -> Columns:
        return _build_block_row(block, window_size)

    groups = in_shards(distinct_items.rows, num_blocks, "item_id", "text")
    blocks = save(
        map_groups(groups, build_windows, BLOCK_COLUMNS), SEGMENT_WRITE_OPTIONS
    )
    distinct_items.discard()
    return blocks, num_blocks


def _search_one_block(index: DataFrame, blocks: DataFrame, slop: int) -> DataFrame:
    """Broadcast a single, possibly empty, block and search the index without a shuffle."""
    schema = arrow_schema(MATCH_COLUMNS)
    block_table = blocks.toArrow()
    block = {
        name: block_table[name].combine_chunks().flatten()
        for name in block_table.column_names
    }

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _ItemWindows.of(block, slop)
        for segment in _iter_rows(batches):
            yield record_batch(windows.match(segment), schema)

    return index.mapInArrow(search, MATCH_COLUMNS)


def _search_many_blocks(index: DataFrame, blocks: DataFrame, slop: int) -> DataFrame:
    """Hash-partition the segments into groups and search each with a replica of every block."""
    schema = arrow_schema(MATCH_COLUMNS)
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_segments = index.count()
    num_groups = max(
        1, min(num_segments, parallelism), -(-num_segments // MAX_BUFFERED_SEGMENTS)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search the buffered segments, emitting unmatched rows for the first block only."""
        buffered_segments, min_matches = [], 0
        for row in _iter_rows(batches):
            if row["segment"] is not None:
                buffered_segments.append(row)
                continue
            windows = _ItemWindows.of(row, slop)
            for segment in buffered_segments:
                result = record_batch(windows.match(segment), schema)
                yield result.filter(
                    result["matches"].value_lengths().to_numpy() >= min_matches
                )
            min_matches = 1

    group_starts = F.expr(
        f"explode(sequence(0, {num_groups - 1}, {BLOCK_REPLICAS_PER_TASK}))"
    )
    group_ids = F.expr(
        f"explode(sequence(group, least(group + {BLOCK_REPLICAS_PER_TASK}, {num_groups}) - 1))"
    )
    replicas_df = blocks.withColumn("group", group_starts)
    if num_groups > BLOCK_REPLICAS_PER_TASK:
        replicas_df = replicas_df.repartition(
            num_groups // BLOCK_REPLICAS_PER_TASK + 1, "group"
        )
    matches_df = (
        index.withColumn("group", F.expr(f"pmod(hash(segment), {num_groups})"))
        .unionByName(
            replicas_df.withColumn("group", group_ids), allowMissingColumns=True
        )
        .repartitionById(num_groups, "group")
        .sortWithinPartitions(F.isnull("segment"))
        .mapInArrow(search, MATCH_COLUMNS)
    )
    merged_matches = F.flatten(F.collect_list("matches")).alias("matches")
    return matches_df.groupBy("segment", "row", "doc_id", "n_words").agg(merged_matches)


def search_phrase_index(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search for ``items`` (item_id, text); return (doc_id, n_words, matches, n_hit) per document.

    Every run of ``window`` words in an item is a query; a shorter item is queried as a whole.
    A match is ``exact`` if the words are contiguous, and is a proximity match if up to ``slop``
    other words occur between them. ``matches`` is a sorted array of (start, end, item_id, exact)
    with zero-based, end-exclusive word offsets. Overlapping matches of the same item and match type
    are merged. ``n_hit`` counts the words covered by exact matches.

    Null and empty texts have no words and match nothing, on either side. Item ids are cast to
    strings, with null becoming the empty string; rows with the same id form one item. Duplicate
    documents and documents with a null id each get their own output row.

    The index is read once. Items totaling up to ``block_bytes`` are broadcast; larger inputs are
    split into blocks of that size and distributed in a single shuffle together with the index.
    Memory therefore scales with ``block_bytes`` and the longest item, not the number of items.
    """
    blocks, num_blocks = _save_blocks(items, window, block_bytes)
    search = _search_one_block if num_blocks == 1 else _search_many_blocks
    matches_df = save(search(index, blocks.rows, slop)).rows
    blocks.discard()
    hit_count_sql = """aggregate(
        filter(matches, m -> m.exact),
        named_struct('words', 0L, 'reach', 0),
        (seen, m) -> named_struct(
            'words', seen.words + greatest(0, m.`end` - greatest(m.start, seen.reach)),
            'reach', greatest(m.`end`, seen.reach))).words"""
    sorted_matches_df = matches_df.select(
        "doc_id", "n_words", F.sort_array("matches").alias("matches")
    )
    return sorted_matches_df.withColumn("n_hit", F.expr(hit_count_sql))


def drop_contaminated(
    documents: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the documents that match no benchmark item, keeping all columns.

    Rows are indexed by a hash of their id and text, so rows with duplicate or null ids are each
    evaluated on their own text and do not skew the join.
    """
    join_key = F.xxhash64(F.col("doc_id").cast("long"), text_column())
    with scratch_scope() as scope:
        index = build_phrase_index(documents.select(join_key.alias("doc_id"), "text"))
        matches_df = search_phrase_index(index, items, window, slop).filter(
            "size(matches) > 0"
        )
        contaminated_df = scope.keep(
            save(matches_df.selectExpr("doc_id AS key").distinct())
        )
    return documents.join(
        contaminated_df, join_key == contaminated_df["key"], "left_anti"
    )
