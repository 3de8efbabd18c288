"""Aggregations over bitmap-encoded sets, computed inside a task for one block of members."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BITS = 64
# Total number of bitmap words that a task processes at a time.
CHUNK_WORDS = 1 << 19


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, bitorder="little").view(np.uint64)


def _slot_bitmask(slots: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (slots % WORD_BITS).astype(np.uint64)


def weighted_counts(bitmaps: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the integer weights of each bitmap's set slots, using one popcount per bit plane."""
    weights = weights.astype(np.uint64)
    sums = np.zeros(len(bitmaps), np.uint64)
    for bit in range(int(weights.max()).bit_length()):
        bit_plane = _pack_bits(weights >> bit & 1 == 1)
        nonzero = np.flatnonzero(bit_plane)
        sums += (
            np.bitwise_count(bitmaps[:, nonzero] & bit_plane[nonzero]).sum(axis=1)
            << bit
        )
    return sums.view(np.int64)


def folded(
    bitmaps: np.ndarray, values: np.ndarray, op: np.ufunc, identity: float
) -> np.ndarray:
    """Reduce the values of each bitmap's set slots with ``op``, using a lookup table per byte."""
    lookup = np.full((len(values) // 8, 1), identity)
    for bit in range(8):
        lookup = np.hstack((lookup, op(lookup, values[bit::8, None])))
    return op.reduce(lookup[np.arange(len(lookup)), bitmaps.view(np.uint8)], axis=1)


class Block:
    """A block's members sorted by slot, with a membership bitmap for each landmark."""

    def __init__(self, members: pa.RecordBatch):
        self.members = members.sort_by("slot")
        self.words = -(-len(members) // WORD_BITS)
        landmark_lists = self.members["landmarks"]
        slots = pc.list_parent_indices(landmark_lists).to_numpy()
        encoded = landmark_lists.flatten().dictionary_encode()
        self.landmarks = encoded.dictionary
        # The last bitmap is an empty sentinel for landmarks that no member has.
        self.at_landmark = np.zeros((len(self.landmarks) + 1, self.words), np.uint64)
        indices = encoded.indices.to_numpy(), slots // WORD_BITS
        np.bitwise_or.at(self.at_landmark, indices, _slot_bitmask(slots))

    def _at_any(self, landmark_lists: pa.Array) -> np.ndarray:
        indices = (
            pc.index_in(landmark_lists.flatten(), self.landmarks)
            .fill_null(-1)
            .to_numpy()
        )
        lengths = landmark_lists.value_lengths().fill_null(0).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        bitmaps = np.zeros((len(landmark_lists), self.words), np.uint64)
        for position in range(lengths.max()):
            rows = np.flatnonzero(lengths > position)
            bitmaps[rows] |= self.at_landmark[indices[offsets[rows] + position]]
        return bitmaps

    def sets_of(self, owners: pa.RecordBatch) -> np.ndarray:
        """Return a membership bitmap per set owner: by default, the members at its ``landmarks``.

        If ``bits`` is present, each owner is a vertex, and its set is ``bits`` excluding both those
        members and the vertex itself.
        """
        landmark_bitmaps = self._at_any(owners["landmarks"])
        if "bits" not in owners.schema.names:
            return landmark_bitmaps
        bitmaps = (
            owners["bits"].flatten().to_numpy().view(np.uint64).reshape(len(owners), -1)
        )
        bitmaps = bitmaps[:, : self.words] & ~landmark_bitmaps
        owner_slots = (
            pc.index_in(owners["id"], self.members["id"]).fill_null(-1).to_numpy()
        )
        rows = np.flatnonzero(owner_slots >= 0)
        bitmaps[rows, owner_slots[rows] // WORD_BITS] &= ~_slot_bitmask(
            owner_slots[rows]
        )
        return bitmaps

    def totals(
        self, bitmaps: np.ndarray, combine: Mapping[str, str]
    ) -> Iterator[tuple[int, np.ndarray, list[pa.Array]]]:
        """Yield (first slot, indices of matching bitmaps, aggregates) per member ``kind``."""
        kinds = self.members["kind"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(kinds, prepend=-1)), len(kinds)]
        ):
            members, padding = self.members[start:end], (
                start % WORD_BITS,
                -end % WORD_BITS,
            )
            kind_bitmaps = bitmaps[:, start // WORD_BITS : -(-end // WORD_BITS)]
            kind_bitmaps = kind_bitmaps & _pack_bits(
                np.pad(np.ones(len(members), bool), padding)
            )
            if len(rows := np.flatnonzero(kind_bitmaps.any(axis=1))):
                kind_bitmaps = kind_bitmaps[rows]
                yield start, rows, [
                    _aggregate_measure(kind_bitmaps, members, padding, *measure)
                    for measure in combine.items()
                ]


def _aggregate_measure(
    bitmaps: np.ndarray,
    members: pa.RecordBatch,
    padding: tuple[int, int],
    name: str,
    how: str,
) -> pa.Array:
    """Aggregate a column per bitmap. As in SQL, skip nulls and return null if no values remain."""

    def align_to_slots(values: pa.Array) -> np.ndarray:
        return np.pad(values.to_numpy(zero_copy_only=False), padding)

    column = members[name]
    bitmaps = bitmaps & _pack_bits(align_to_slots(column.is_valid()))
    is_empty = ~bitmaps.any(axis=1)
    if how == "min":
        order = np.argsort(members[f"{name}_rank"].to_numpy())
        min_ranks = folded(
            bitmaps, np.pad(np.argsort(order), padding), np.minimum, len(order) - 1
        )
        return column.take(pa.array(order[min_ranks], mask=is_empty))
    values = align_to_slots(column.fill_null(0))
    if how == "sum" and pa.types.is_integer(column.type):
        return pa.array(weighted_counts(bitmaps, values), mask=is_empty)
    op = {"sum": np.add, "product": np.multiply}[how]
    return pa.array(folded(bitmaps, values, op, float(op.identity)), mask=is_empty)


def aggregate_tile(
    tile: pa.RecordBatch, combine: Mapping[str, str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield (owner, variant, grouping columns, aggregates) batches for one tile.

    The tile contains a block's members and the set owners, which have a null ``slot``.
    """
    is_member = tile["slot"].is_valid()
    block = Block(tile.filter(is_member))
    owners = tile.filter(pc.invert(is_member))
    owner_cols = schema.names[:2]
    group_cols = schema.names[2 : -len(combine)]
    chunk_size = max(1, CHUNK_WORDS // block.words)
    for chunk in (
        owners[start : start + chunk_size]
        for start in range(0, len(owners), chunk_size)
    ):
        for slot, rows, aggregates in block.totals(block.sets_of(chunk), combine):
            group_values = [
                pa.repeat(block.members[name][slot], len(rows)) for name in group_cols
            ]
            columns = [
                *chunk.select(owner_cols).take(rows).columns,
                *group_values,
                *aggregates,
            ]
            yield pa.record_batch(columns, names=schema.names).cast(schema)
