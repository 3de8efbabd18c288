"""Quality filtering by labelling lines as content or boilerplate.

A linear-chain conditional random field (CRF; Lafferty, McCallum and Pereira, 2001) scores each line
from its features and its neighbours' labels, so a short heading inside prose is content while a
short sentence inside a menu is boilerplate. Labels come from Viterbi decoding, and documents are
filtered by their content share. Scoring takes a single scan and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import Columns, save, with_text_columns
from depotlens.llm.kernels.chains import chain_steps, forward_backward, viterbi
from depotlens.llm.kernels.ragged import (
    counts_to_bounds,
    list_sums,
    mix64,
    owners,
    concat_ranges,
    to_lists,
)
from depotlens.llm.kernels.texts import Spans, Texts, byte_classes, window_hashes
from depotlens.llm.training import (
    Arrays,
    adam,
    make_sample_aggregator,
    softmax,
    training_sample,
)

CONTENT, BOILERPLATE = 0, 1
REPEAT_WINDOW = 3
# Chunk sizes that limit the memory used by per-byte arrays and per-line feature matrices.
WINDOW_BYTES = 2 << 20
WINDOW_LINES = 1 << 16
# During training, long documents are split into independent sequences of at most this many lines.
STRETCH_LINES = 200

# Byte classes; the first match wins. A non-ASCII character counts as one letter followed by
# UTF-8 continuation ("tail") bytes.
BYTE_KINDS = {
    "space": r"[\x20\x09-\x0D]",
    "tail": r"[\x80-\xBF]",
    "letter": r"[a-z\xC0-\xFF]",
    "capital": r"[A-Z]",
    "digit": r"[0-9]",
    "symbol": r"[#*$%&|<>]",
    "exclamation": r"!",
    "punctuation": r".",
}
# Common boilerplate phrases, such as legal notices and navigation links.
NOTICE = (
    r"(?i)all rights reserved|copyright|©|licensed under|privacy policy|terms of (use|service)"
    r"|uses? cookies|sign (in|up)|log in|subscribe|click here|read more|skip to"
)
SENTENCE_END = r"""[.?"')\x80-\xFF]"""

# Prior weight of each line feature. Positive weights favour the boilerplate label.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "length": -1.0,
    "ends_sentence": -1.0,
    "symbols": 7.0,
    "exclamations": 4.0,
    "capitals": 6.0,
    "digits": 5.0,
    "punctuation": 5.0,
    "stutter": 7.0,
    "repeated_phrases": 2.0,
    "repeated_line": 4.0,
    "notice": 6.0,
}


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature weights for the boilerplate state and label transition scores."""

    weights: np.ndarray
    transition: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack((np.zeros(len(features)), features @ self.weights))


PRIOR_MODEL = LineModel(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0, -0.8], [-0.8, 0]])
)


def _in_repeated_window(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same text."""
    keys = window_hashes(hashes, REPEAT_WINDOW)
    is_complete = np.ones(len(hashes), bool)
    keys += np.repeat(mix64(np.arange(len(bounds) - 1)), np.diff(bounds))
    partial_counts = np.minimum(np.diff(bounds), REPEAT_WINDOW - 1)
    is_complete[concat_ranges(bounds[1:] - partial_counts, partial_counts)] = False
    dup_keys = keys[is_complete]
    dup_keys.sort()
    dup_keys = dup_keys[1:][dup_keys[1:] == dup_keys[:-1]]
    mask = np.zeros(len(hashes), bool)
    if len(dup_keys):
        starts = is_complete & (
            dup_keys.take(np.searchsorted(dup_keys, keys), mode="clip") == keys
        )
        for offset in range(REPEAT_WINDOW):
            mask[offset:] |= starts[: len(starts) - offset]
    return mask


def _mark_duplicate_lines(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_byte_kinds(lines: Spans) -> dict[str, np.ndarray]:
    """Count the bytes of each class per line, including the trailing newline."""
    n_kinds = len(BYTE_KINDS)
    table = byte_classes(*BYTE_KINDS.values())
    counts = np.zeros((len(lines), n_kinds), np.int32)
    bounds = np.append(0, lines.ends + 1)
    for start in range(0, len(lines.raw), WINDOW_BYTES):
        classes = np.frombuffer(
            lines.raw[start : start + WINDOW_BYTES].translate(table), np.uint8
        )
        first, last = np.searchsorted(lines.ends, (start, start + len(classes) - 1))
        sizes = np.diff(np.clip(bounds[first : last + 2] - start, 0, len(classes)))
        bins = np.repeat(np.arange(len(sizes)) * n_kinds - 1, sizes) + classes
        counts[first : last + 1] += np.bincount(
            bins, None, len(sizes) * n_kinds
        ).reshape(-1, n_kinds)
    return dict(zip(BYTE_KINDS, counts.T))


def _describe_words(
    lines: Spans,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word hashes, line indices and sentence-end flags in chunks split at word boundaries."""
    raw = lines.raw
    start = 0
    whitespace = re.compile(BYTE_KINDS["space"].encode())
    while start < len(raw):
        end = whitespace.search(raw, min(start + WINDOW_BYTES, len(raw) - 1)).end()
        chunk = Texts(raw[start:end], np.array([0, end - start]))
        words = chunk.words()
        first, last = np.searchsorted(lines.ends, (start, end - 1))
        offsets = np.searchsorted(words.starts, lines.ends[first : last + 1] - start)
        line_indices = np.repeat(
            np.arange(first, last + 1, dtype=np.int32), np.diff(offsets, prepend=0)
        )
        yield words.hashes(), line_indices, chunk.classes(byte_classes(SENTENCE_END))[
            words.ends - 1
        ]
        start = end


def _measure_lines(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return named statistics for each non-blank line, and the line offsets of each text."""
    lines = Texts.of(column).lines()
    hashes, line_indices, ends_sentence = map(
        np.concatenate, zip(*_describe_words(lines))
    )
    word_bounds = np.searchsorted(
        line_indices, np.arange(len(lines) + 1, dtype=np.int32)
    )
    repeat_counts = list_sums(
        _in_repeated_window(hashes, word_bounds[lines.bounds]), word_bounds
    )
    equals_previous = np.zeros(len(hashes) + 1, bool)
    equals_previous[1:-1] = hashes[1:] == hashes[:-1]
    equals_previous[word_bounds] = False

    strings = lines.strings()
    text_indices = owners(lines.counts)
    counts = _count_byte_kinds(lines) | {
        "number": np.arange(len(lines)) - lines.bounds[text_indices],
        "words": np.diff(word_bounds),
        "echoes": list_sums(equals_previous[:-1], word_bounds),
        "repeats": repeat_counts,
        "duplicate": _mark_duplicate_lines(strings, text_indices),
        "notice": pc.match_substring_regex(strings, NOTICE).to_numpy(
            zero_copy_only=False
        ),
    }
    counts["chars"] = lines.ends + 1 - lines.starts - counts["space"] - counts["tail"]

    has_words = counts["words"] > 0
    counts = {name: values[has_words] for name, values in counts.items()}
    counts["ends_sentence"] = ends_sentence[word_bounds[1:][has_words] - 1]
    return counts, counts_to_bounds(list_sums(has_words, lines.bounds))


def _iter_feature_batches(counts: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
    """Yield batches of features in [0, 1]: one row per line, one column per ``PRIOR_WEIGHTS`` key."""
    for start in range(0, len(counts["words"]) + 1, WINDOW_LINES):
        yield _build_feature_matrix(
            {
                name: values[start : start + WINDOW_LINES]
                for name, values in counts.items()
            }
        )


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words = counts["words"]
    n_chars = counts["chars"]
    features = {
        "constant": np.ones(len(n_words)),
        "length": np.log(n_words) / np.log(30),
        "ends_sentence": counts["ends_sentence"],
        "symbols": 2 * counts["symbol"] / (n_words + 1),
        "exclamations": counts["exclamation"] / (n_words + 1),
        "capitals": counts["capital"] / (n_chars + 4),
        "digits": counts["digit"] / (n_chars + 4),
        "punctuation": counts["punctuation"] / (n_chars + 4),
        "stutter": counts["echoes"] / n_words,
        "repeated_phrases": counts["repeats"] / n_words,
        "repeated_line": counts["duplicate"],
        "notice": counts["notice"] * 12 / n_words,
    }
    return np.minimum(np.column_stack([features[name] for name in PRIOR_WEIGHTS]), 1)


def _mark_main_lines(n_chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of each text's longest lines, just enough to cover half of its characters."""
    text_indices = owners(np.diff(bounds))
    order = np.lexsort((-n_chars, text_indices))
    offsets = counts_to_bounds(n_chars[order])
    is_main = np.empty(len(n_chars), bool)
    is_main[order] = (
        2 * (offsets[:-1] - offsets[bounds[text_indices]])
        < list_sums(n_chars, bounds)[text_indices]
    )
    return is_main


def _build_training_lines(texts: pa.Array) -> Columns:
    """Return each text's flattened line features and a mask of the lines that inherit its label."""
    counts, bounds = _measure_lines(texts)
    features = np.concatenate(
        [batch.astype(np.float32) for batch in _iter_feature_batches(counts)]
    )
    is_main = _mark_main_lines(counts["chars"], bounds)
    return [
        to_lists(features.ravel(), bounds * len(PRIOR_WEIGHTS)),
        to_lists(is_main, bounds),
    ]


def _compute_gradients(
    sample: pa.RecordBatch, weights: np.ndarray, transition: np.ndarray
) -> Arrays:
    """Compute the negative log-likelihood gradients for a batch of labelled documents."""
    features = sample["features"].flatten().to_numpy().reshape(-1, len(weights))
    is_main = sample["main"].flatten().to_numpy(zero_copy_only=False)
    n_lines = sample["main"].value_lengths().to_numpy()
    excluded_states = np.repeat(
        np.where(sample["label"].to_numpy() == 1, BOILERPLATE, CONTENT), n_lines
    )
    state_mask = np.ones((len(features), 2))
    state_mask[is_main, excluded_states[is_main]] = 0
    sequence_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(n_lines), n_lines) % STRETCH_LINES == 0
    )
    steps = chain_steps(np.append(sequence_starts, len(features)))

    potentials = softmax(LineModel(weights, transition).scores(features))
    free_marginals, free_transitions = forward_backward(potentials, transition, steps)
    clamped_marginals, clamped_transitions = forward_backward(
        potentials * state_mask, transition, steps
    )
    return [
        (free_marginals - clamped_marginals)[:, BOILERPLATE] @ features,
        free_transitions - clamped_transitions,
    ]


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 1000,
    prior_strength: float = 1.0,
) -> LineModel:
    """Train the CRF on documents that ``labels`` (doc_id, label) marks as good (1) or bad (0).

    A document label is weak supervision: it only describes the majority of the text. The longest
    lines covering half of the text inherit the label; the other lines' labels are latent and are
    marginalised out. A Gaussian prior centred on ``PRIOR_MODEL`` regularises parameters that the
    labels do not constrain, and that model is returned if there are no labelled lines. At most
    ``max_rows`` documents are sampled, and they are never truncated.
    """
    sample = training_sample(documents, labels.filter("label IN (0, 1)"), max_rows)
    line_features = with_text_columns(
        sample, _build_training_lines, "features array<float>, main array<boolean>"
    )
    sample = save(
        line_features.drop("text"), count="count(*)", size="sum(4L * size(features))"
    )
    if not sample["size"]:
        return PRIOR_MODEL
    aggregate = make_sample_aggregator(sample)

    def compute_loss_gradients(
        weights: np.ndarray, transition: np.ndarray
    ) -> list[np.ndarray]:
        weight_grad, transition_grad = aggregate(
            _compute_gradients, weights, transition
        )
        return [
            weight_grad + prior_strength * (weights - PRIOR_MODEL.weights),
            # Lines in a document share a label by construction, which is weak evidence for
            # transitions, so average this gradient over documents instead of summing it.
            transition_grad / sample["count"]
            + prior_strength * (transition - PRIOR_MODEL.transition),
        ]

    initial_params = (PRIOR_MODEL.weights, PRIOR_MODEL.transition)
    model = LineModel(
        *adam(initial_params, compute_loss_gradients, steps=60, rate=0.15)
    )
    sample.discard()
    return model


def label_lines(documents: DataFrame, model: LineModel = PRIOR_MODEL) -> DataFrame:
    """Add the counts used by the quality rules and the CRF's line predictions.

    - ``n_words``, ``word_chars``: words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur more than once in the text.
    - ``boilerplate_lines``: zero-based indices of the lines labelled as boilerplate.
    - ``content_share``: the fraction of ``word_chars`` in content lines.

    Blank lines are not labelled. For null or blank text, all counts and the content share are 0.
    Ties are resolved in favour of content. A long text is decoded as a single sequence, but its
    bytes are processed in chunks; only word hashes and per-line statistics are held for the whole
    text.
    """

    def decode(texts: pa.Array) -> Columns:
        counts, bounds = _measure_lines(texts)
        scores = np.concatenate(
            [model.scores(features) for features in _iter_feature_batches(counts)]
        )
        is_boilerplate = (
            viterbi(scores, model.transition, chain_steps(bounds)) == BOILERPLATE
        )
        count_names = ("words", "chars", "symbol", "duplicate", "repeats")
        totals = {name: list_sums(counts[name], bounds) for name in count_names}
        return [
            *totals.values(),
            to_lists(
                counts["number"][is_boilerplate],
                counts_to_bounds(list_sums(is_boilerplate, bounds)),
            ),
            list_sums(counts["chars"] * ~is_boilerplate, bounds)
            / np.maximum(totals["chars"], 1),
        ]

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "boilerplate_lines array<int>, content_share double"
    )
    return with_text_columns(documents, decode, schema)


def assess_quality(
    documents: DataFrame,
    model: LineModel = PRIOR_MODEL,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add the ``label_lines`` columns and the quality filter flags.

    ``base_failed`` flags texts that are too short (including null and empty) or too repetitive.
    ``kept`` flags the remaining texts whose content share is at least ``min_content_share``.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    passes_filter = ~base_failed & (F.col("content_share") >= min_content_share)
    return label_lines(documents, model).withColumns(
        {"base_failed": base_failed, "kept": passes_filter}
    )
