"""Compressed FM-index (Ferragina and Manzini, 2000) for batch search over word sequences."""

from __future__ import annotations

import numpy as np

from depotlens.llm.kernels.ragged import (
    counts_to_bounds,
    owners,
    concat_ranges,
    run_starts,
)

# Cumulative popcounts reset every 2**GROUP_SHIFT words so that they fit in 16 bits.
GROUP_SHIFT = 10


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class BitVector:
    """Packed bit vector with a two-level rank index of cumulative popcounts per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        ranks = counts_to_bounds(np.bitwise_count(self.words))[1:]
        self.at_group = ranks[:: 1 << GROUP_SHIFT].copy()
        self.in_group = _downcast(
            ranks - self.at_group[np.arange(len(ranks)) >> GROUP_SHIFT]
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        tail_bits = self.words.take(word_idx)
        ranks = self.at_group.take(word_idx >> GROUP_SHIFT)
        tail_bits >>= (positions & 63).view(np.uint64)
        ranks += self.in_group.take(word_idx)
        ranks -= np.bitwise_count(tail_bits)
        return ranks


def _descend_level(
    positions: np.ndarray, ranks: np.ndarray, go_right: np.ndarray
) -> None:
    """Update ``positions`` in place to rank1 where ``go_right`` is 1, and to rank0 elsewhere."""
    positions -= ranks
    ranks -= positions
    ranks *= go_right
    positions += ranks


class _WeightBalancedTree:
    """Wavelet tree over a small zero-based alphabet of at least two symbols.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols have
    short paths (Grossi, Gupta and Vitter, 2003). A node's ID is the first symbol of its right
    subtree.
    """

    def __init__(self, sequence: np.ndarray):
        bounds = counts_to_bounds(np.bincount(sequence))
        num_symbols = len(bounds) - 1
        self.depths = np.zeros(num_symbols, np.uint8)
        # Edges 2n and 2n + 1 lead to node n's left and right children; edge 0 leads to the root.
        children, targets = np.zeros((2, 2 * num_symbols), np.int64)
        low = np.array([0])
        high = np.array([num_symbols])
        edges = np.array([0])
        levels = []
        starts = np.zeros(num_symbols, np.int64)
        while len(low):
            median = np.searchsorted(bounds, (bounds[low] + bounds[high]) // 2)
            split = np.clip(median, low + 1, high - 1)
            sizes = bounds[high] - bounds[low]
            children[edges] = split
            targets[edges] = starts[split] = (
                sum(map(len, levels)) + counts_to_bounds(sizes)[:-1]
            )
            levels.append(go_right := sequence >= np.repeat(split, sizes))
            low = np.append(low, split)
            high = np.append(split, high)
            edges = np.append(2 * split, 2 * split + 1)
            is_internal = high - low > 1
            targets[edges], self.depths[low] = bounds[low], len(levels)
            sequence = np.append(
                sequence.compress(~go_right), sequence.compress(go_right)
            )
            sequence = sequence[np.repeat(is_internal, bounds[high] - bounds[low])]
            low = low[is_internal]
            high = high[is_internal]
            edges = edges[is_internal]
        self.bits = BitVector(np.concatenate(levels))
        self.children = _downcast(children)
        # All nodes share one bit vector. Each shift maps a rank0 or rank1 in it to a position in
        # the left or right child, or to the final result if that child is a leaf.
        ranks = self.bits.rank(starts)
        self.shifts = (
            targets - np.column_stack((starts - ranks, ranks)).ravel()
        ).astype(np.int32)

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count ``symbols[i]`` before ``positions[:, i]`` plus all smaller symbols (LF mapping)."""
        depths = self.depths[symbols]
        order = np.argsort(depths, kind="stable")
        symbols = symbols[order]
        mapped = positions.take(order, axis=1)
        nodes = np.full(len(symbols), self.children[0], np.intp)
        for start in np.cumsum(np.bincount(depths))[:-1]:
            active = mapped[:, start:]
            go_right = (symbols[start:] >= nodes[start:]).astype(np.intp)
            _descend_level(active, self.bits.rank(active), go_right)
            edges = 2 * nodes[start:] + go_right
            active += self.shifts.take(edges)
            nodes[start:] = self.children.take(edges)
        result = np.empty_like(mapped)
        result[:, order] = mapped
        return result


def encode_by_frequency(values: np.ndarray) -> np.ndarray:
    """Encode values as one-based symbols by descending frequency, which keeps the index small."""
    return np.argsort(np.argsort(-np.bincount(values)))[values] + 1


def _log2_buckets(symbols: np.ndarray) -> np.ndarray:
    return (np.frexp(symbols + 1)[1] - 1).astype(np.uint8)


class WaveletTree:
    """Wavelet tree over zero-based symbols, near entropy size if frequent symbols have low IDs.

    Most words are rare, so a full node table would be larger than the bit vectors. Only the top of
    the tree has one: it partitions the alphabet into buckets of 1, 2, 4, ... symbols (Barbay et
    al., 2010). Below it, level n sorts each bucket after the nth by bit n and needs no nodes.
    """

    def __init__(self, sequence: np.ndarray):
        buckets = _log2_buckets(sequence)
        self.top = _WeightBalancedTree(buckets)
        self.levels = []
        self.starts = counts_to_bounds(np.bincount(buckets))
        shifts = []
        codes = sequence[np.argsort(buckets, kind="stable")] + 1
        buckets = np.sort(buckets)
        for level, bucket_size in enumerate(np.diff(self.starts)[:-1]):
            codes = codes[bucket_size:]
            buckets = buckets[bucket_size:]
            bits = codes >> level & 1 == 1
            self.levels.append(BitVector(bits))
            codes = codes[np.argsort(2 * buckets + bits, kind="stable")]
            ranks = self.levels[-1].rank(
                np.maximum(self.starts - self.starts[level + 1], 0)
            )
            shifts.append(
                np.column_stack((ranks[:-1], (self.starts - ranks)[1:])).ravel()
            )
        self.shifts = np.array(shifts)

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count ``symbols[i]`` before ``positions[:, i]`` plus all smaller symbols (LF mapping)."""
        order = np.argsort(_log2_buckets(symbols), kind="stable")
        codes = symbols[order] + 1
        buckets = _log2_buckets(symbols[order]).astype(np.intp)
        mapped = self.top.sorted_places(buckets, positions.take(order, axis=1))
        for level, bits in enumerate(self.levels):
            start = np.searchsorted(buckets, level, "right")
            level_offset = self.starts[level + 1]
            active = mapped[:, start:]
            go_right = codes[start:] >> level & 1
            _descend_level(active, bits.rank(active - level_offset), go_right)
            active += self.shifts[level].take(2 * buckets[start:] + go_right)
        result = np.empty_like(mapped)
        result[:, order] = mapped
        return result


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol of ``text`` must be unique."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        keys = ranks << 32 | np.roll(ranks, -prefix_length)
        suffixes = np.argsort(keys)
        is_distinct = run_starts(keys[suffixes])
        if is_distinct.all():
            return suffixes
        ranks[suffixes], prefix_length = np.cumsum(is_distinct), 2 * prefix_length


class FMIndex:
    """FM-index over short passages of one-based symbols, each tagged with an owner ID.

    The text and suffix array are not stored. The index holds only the Burrows-Wheeler transform as
    a wavelet tree, a bitmap of suffixes with at least ``min_length`` symbols, and their owner IDs.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        passage_owners: np.ndarray,
        min_length: int,
    ):
        count = len(passage_owners)
        sizes = np.diff(bounds) + 1
        text = np.insert(symbols, bounds[1:], 0)
        # Terminate each passage with a unique sentinel for suffix sorting.
        suffixes = _build_suffix_array(
            np.insert(symbols + count, bounds[1:], range(count))
        )
        is_long = (concat_ranges(1 - sizes, sizes) <= -min_length)[suffixes]
        self.size, self.min_length = len(text), min_length
        self.transform = WaveletTree(text[suffixes - 1])
        self.long = BitVector(is_long)
        self.owners = _downcast(
            np.append(passage_owners[owners(sizes)[suffixes[is_long]]], 0)
        )

    def _least_owners(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum owner ID in each suffix array interval.

        Intervals must be non-empty and contain only suffixes of at least ``min_length`` symbols.
        """
        order = np.argsort(intervals[0])
        owner_bounds = self.long.rank(intervals[:, order].T.ravel())
        min_owners = np.empty(len(order), np.int64)
        min_owners[order] = np.minimum.reduceat(self.owners, owner_bounds)[::2]
        return min_owners

    def matching_statistics(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        owner_limits: np.ndarray,
        ignored: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and minimum owner ID of the longest match from each query position.

        Query ``i`` only matches passages whose owner ID is less than ``owner_limits[i]``. Lengths
        below ``min_length`` are reported as 0. ``ignored[i]`` counts known copies of the query that
        are indexed but excluded, which lets the search stop early once no other occurrence remains.

        Each query is scanned right to left, one backward search step per symbol. When a match
        cannot be extended, any match starting further left must end earlier, so the search restarts
        one symbol before the previous end position.
        """
        lengths = np.zeros(len(symbols), np.int32)
        sources = np.zeros(len(symbols), np.int32)
        query = np.arange(len(owner_limits))
        end = bounds[1:]
        initial = np.array([[0], [self.size]])
        pos = end - 1
        interval = np.repeat(initial, len(query), axis=1)
        while True:
            active = np.flatnonzero(
                (pos >= bounds[query]) & (end - bounds[query] >= self.min_length)
            )
            if not len(active):
                return lengths, sources
            query = query[active]
            end = end[active]
            pos = pos[active]
            interval = self.transform.sorted_places(
                symbols[pos], interval.take(active, axis=1)
            )
            found = interval[1] - interval[0] > ignored[query]

            hits = np.flatnonzero(
                found & (end - pos >= self.min_length) & (lengths[pos] == 0)
            )
            min_owners = self._least_owners(interval[:, hits])
            found[hits] = min_owners < owner_limits[query[hits]]
            lengths[pos[hits]], sources[pos[hits]] = (end - pos)[hits] * found[
                hits
            ], min_owners

            end = end - ~found
            pos = np.where(found, pos, end) - 1
            interval = np.where(found, interval, initial)
