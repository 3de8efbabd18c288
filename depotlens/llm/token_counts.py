"""Token counts under a unigram tokenizer, computed once per shared prefix.

A unigram tokenizer (Kudo, 2018) segments each pre-token into the pieces that maximise the product
of their probabilities. The Viterbi score at a character depends only on the prefix up to it, so the
distinct pre-tokens of a batch are inserted into a trie, each node's forward score is computed once,
and the terminal nodes hold the token counts. Pre-tokens too long for the trie are scored
individually with the same recurrence, without truncation. Requires one scan and no shuffle.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotlens.llm.batches import Columns, with_text_columns
from depotlens.llm.kernels.ragged import (
    counts_to_bounds,
    list_sums,
    owners,
    concat_ranges,
)
from depotlens.llm.kernels.texts import Texts, code_points

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"
# Each trie level has a fixed overhead that few longer words would share, so score those separately.
TRIE_DEPTH = 256
TRIE_BYTES = 1 << 21

# A score packs the cost (in 1/COST_SCALE nats) into an integer's high bits and the token count into
# its low bits. Sums are exact, and ties on cost favour the segmentation with fewer tokens.
COST_SCALE = 1 << 20
COUNT_BITS = 12
# Outside the trie, scores are Python integers with enough count bits for a word of any length.
WIDE_COUNT_BITS = 64
CHAR_BITS = 21
# The smallest code points that need two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def _token_score(log_probability: float) -> int:
    return (round(-log_probability * COST_SCALE) << COUNT_BITS) + 1


def _widen_score(score: int) -> int:
    cost, token_count = divmod(score, 1 << COUNT_BITS)
    return (cost << WIDE_COUNT_BITS) + token_count


@dataclass(frozen=True)
class UnigramModel:
    """The vocabulary as a trie: sorted (state, character) edges, their targets, and state scores.

    State 0 is the root. ``scores`` is 0 for states that do not complete a piece.
    """

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    byte_score: int

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> UnigramModel:
        """Build a model with byte fallback, where a byte token is far less likely than a piece."""
        edges, scores = {np.iinfo(np.int64).max: 0}, {}
        for piece, log_probability in log_probabilities.items():
            state = 0
            for char in piece:
                state = edges.setdefault(state << CHAR_BITS | ord(char), len(edges))
            scores[state] = _token_score(log_probability)
        keys, targets = np.array(sorted(edges.items())).T.copy()
        state_scores = np.array([scores.get(state, 0) for state in range(len(edges))])
        min_log_probability = min(log_probabilities.values(), default=0.0)
        return cls(keys, targets, state_scores, _token_score(min_log_probability - 10))

    def advance(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, character), or 0 if there is no transition."""
        keys = states << CHAR_BITS | chars
        indices = np.searchsorted(self.edges, keys)
        return np.where(self.edges[indices] == keys, self.targets[indices], 0)

    @functools.cached_property
    def steps(self) -> dict[int, tuple[int, int]]:
        """Transition table mapping each edge to its target state and that state's wide score."""
        scores = map(_widen_score, self.scores[self.targets].tolist())
        return dict(zip(self.edges.tolist(), zip(self.targets.tolist(), scores)))


def read_piece_probabilities(path: str | None = None) -> dict[str, float]:
    """Read the log probabilities of the non-special pieces in a SentencePiece model file.

    ``path`` defaults to ``DEFAULT_MODEL_FILE`` in the ``TOKENIZER_DIR`` directory. A unigram model
    stores log probabilities directly. A BPE model stores only ranks, which are converted using
    Zipf's law, so the resulting token counts only approximate that tokenizer's own.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


def _terminal_scores(
    model: UnigramModel, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the best score of each pre-token, building the prefix trie level by level.

    Each node stores its forward score and its partial matches: for every suffix of the node's
    prefix that starts a piece, the model state and the forward score before that suffix.
    """
    best_scores = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    node = np.zeros(len(starts), np.int64)
    forward = np.zeros(1, np.int64)
    match_counts = forward.copy()
    match_states = forward[:0]
    match_scores = forward[:0]
    for depth in range(lengths.max(initial=0)):
        edges = node << CHAR_BITS | chars[starts[active] + depth]
        keys, node = np.unique(edges, return_inverse=True)
        parent = keys >> CHAR_BITS
        char = keys & ((1 << CHAR_BITS) - 1)

        # Each node extends its parent's partial matches and starts a new match in its last slot.
        slot_counts = match_counts[parent] + 1
        inherited = concat_ranges(counts_to_bounds(match_counts)[parent], slot_counts)
        bounds = counts_to_bounds(slot_counts)
        states = np.append(match_states, 0)[inherited]
        prefix_scores = np.append(match_scores, 0)[inherited]
        states[bounds[1:] - 1], prefix_scores[bounds[1:] - 1] = 0, forward[parent]
        match_nodes = owners(slot_counts)
        states = model.advance(states, char[match_nodes])
        valid = np.flatnonzero(states)
        match_nodes = match_nodes[valid]
        match_states = states[valid]
        match_scores = prefix_scores[valid]
        match_counts = np.bincount(match_nodes, minlength=len(keys))

        byte_count = np.searchsorted(UTF8_LENGTH_THRESHOLDS, char, "right") + 1
        forward = forward[parent] + byte_count * model.byte_score
        piece_scores = model.scores[match_states]
        complete = np.flatnonzero(piece_scores)
        np.minimum.at(
            forward, match_nodes[complete], (match_scores + piece_scores)[complete]
        )

        is_terminal = lengths[active] == depth + 1
        best_scores[active[is_terminal]] = forward[node[is_terminal]]
        active = active[~is_terminal]
        node = node[~is_terminal]
    return best_scores


def _find_best_segmentation(model: UnigramModel, chars: np.ndarray) -> tuple[int, int]:
    """Return the cost and token count of the best segmentation of a pre-token of any length."""
    transitions = model.steps
    byte_score = _widen_score(model.byte_score)
    byte_counts = np.searchsorted(UTF8_LENGTH_THRESHOLDS, chars, "right") + 1
    forward, partial_matches = 0, []
    for char, byte_count in zip(memoryview(chars), memoryview(byte_counts)):
        candidates = [*partial_matches, (0, forward)]
        partial_matches = []
        forward += byte_count * byte_score
        for state, prefix_score in candidates:
            if transition := transitions.get(state << CHAR_BITS | char):
                target, score = transition
                partial_matches.append((target, prefix_score))
                if score and prefix_score + score < forward:
                    forward = prefix_score + score
    return divmod(forward, 1 << WIDE_COUNT_BITS)


def _word_totals(model: UnigramModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and cost of each word, prefixed with the word boundary marker."""
    chars, bounds = code_points(words)
    chars = np.roll(chars, 1)
    chars[bounds[:-1]] = ord(WORD_BOUNDARY_MARKER)
    starts, lengths = bounds[:-1], np.diff(bounds)
    fits_trie = lengths <= TRIE_DEPTH
    scores = np.zeros(len(starts), np.int64)
    scores[fits_trie] = _terminal_scores(
        model, chars, starts[fits_trie], lengths[fits_trie]
    )
    costs, token_counts = np.divmod(scores, 1 << COUNT_BITS)
    for i in np.flatnonzero(~fits_trie):
        costs[i], token_counts[i] = _find_best_segmentation(
            model, chars[bounds[i] : bounds[i + 1]]
        )
    return token_counts, costs


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and the ``log_probability`` of each text's best segmentation.

    Words are split on ASCII whitespace and prefixed with the word boundary marker; the whitespace
    itself has no cost. Ties between equally likely segmentations go to the one with the fewest
    tokens. Null or blank texts get 0 in all three columns.
    """

    def count_batch(texts: pa.Array) -> Columns:
        words = Texts.of(texts).words()
        encoded = words.strings().dictionary_encode()
        token_counts, costs = (
            list_sums(totals[encoded.indices.to_numpy()], words.bounds)
            for totals in _word_totals(model, encoded.dictionary)
        )
        return [words.counts, token_counts, -costs / COST_SCALE]

    output_schema = "n_words long, n_tokens long, log_probability double"
    return with_text_columns(documents, count_batch, output_schema, TRIE_BYTES)
