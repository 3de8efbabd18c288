"""Phrase and proximity search over the posting lists of one index segment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from depotlens.llm.kernels.ragged import (
    counts_to_bounds,
    owners,
    concat_ranges,
    slice_by_size,
)

NO_POSITION = 1 << 31
CANDIDATE_BATCH_SIZE = 1 << 18


class Postings:
    """Positional posting lists that map each term ID to its sorted positions in the segment."""

    def __init__(self, counts: np.ndarray, positions: np.ndarray):
        self.counts = counts
        self.firsts = counts_to_bounds(counts)
        self.positions = positions
        self.keys = np.append(owners(counts) << 32 | positions, np.iinfo(np.int64).max)

    def next_position(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``starts``, or ``NO_POSITION``."""
        next_keys = self.keys[
            np.searchsorted(self.keys, terms << 32 | np.maximum(starts, 0))
        ]
        return np.minimum(next_keys - (terms << 32), NO_POSITION)

    def search(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of (phrase index, start, end) matches. Each phrase is a row of term IDs.

        A match contains the phrase's terms in order with at most ``slop`` intervening words. Only
        the shortest match per start is returned. Term ID -1 marks a term missing from the segment.
        """
        valid_ids = np.flatnonzero((phrases >= 0).all(axis=1))
        phrases = phrases[valid_ids]
        counts = self.counts[phrases]
        frequency_order = np.argsort(counts, axis=1)
        for batch in slice_by_size(counts.min(axis=1), CANDIDATE_BATCH_SIZE):
            phrase_ids, anchors = self._intersect(
                phrases[batch], frequency_order[batch], slop
            )
            phrase_ids, starts, ends = self._align(
                phrases[batch], phrase_ids, anchors, slop
            )
            yield np.array([valid_ids[batch][phrase_ids], starts, ends])

    def _intersect(
        self, phrases: np.ndarray, frequency_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists within ``slop`` and return (phrase index, anchor) candidates.

        An anchor is a position of the rarest term minus that term's offset in the phrase.
        """
        rarest = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        phrase_ids = owners(self.counts[rarest])
        anchors = self.positions[
            concat_ranges(self.firsts[rarest], self.counts[rarest])
        ]
        anchors = anchors - frequency_order[phrase_ids, 0]
        for offsets in frequency_order.T[1:]:
            expected = anchors + offsets[phrase_ids]
            next_pos = self.next_position(
                phrases[phrase_ids, offsets[phrase_ids]], expected - slop
            )
            within_slop = next_pos <= expected + slop
            phrase_ids = phrase_ids[within_slop]
            anchors = anchors[within_slop]
        return phrase_ids, anchors

    def _align(
        self,
        phrases: np.ndarray,
        phrase_ids: np.ndarray,
        anchors: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match each phrase's terms in order, starting up to ``slop`` words before an anchor."""
        candidates = np.maximum(anchors[:, None] - np.arange(slop + 1), 0)
        phrase_ids, starts = np.divmod(
            np.unique(phrase_ids[:, None] << 32 | candidates), 1 << 32
        )
        has_first_term = self.next_position(phrases[phrase_ids, 0], starts) == starts
        phrase_ids = phrase_ids[has_first_term]
        starts = starts[has_first_term]
        ends = starts + 1
        for terms in phrases.T[1:]:
            ends = self.next_position(terms[phrase_ids], ends) + 1
        within_slop = ends - starts <= phrases.shape[1] + slop
        return phrase_ids[within_slop], starts[within_slop], ends[within_slop]
