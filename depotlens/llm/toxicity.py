"""Toxicity scoring with a bag-of-subwords classifier.

Each character n-gram of a word is hashed to a bucket with its own embedding. A text is represented
by the unweighted mean of its n-gram embeddings and scored by a linear softmax layer, which is
trained jointly with the embeddings (Joulin et al., 2017). An unseen misspelling shares most n-grams
with the original word, so it has a similar effect on the score. Scoring requires one scan and
no shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import Columns, save, with_text_columns
from depotlens.llm.kernels.ragged import counts_to_bounds, list_sums, owners, to_lists
from depotlens.llm.kernels.texts import FOLDED_WORD_PATTERN, Texts, byte_classes
from depotlens.llm.training import (
    adam,
    make_sample_aggregator,
    softmax,
    training_sample,
)

GRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 21
# Each n-gram length hashes into its own quarter of the buckets.
SECTION_BITS = BUCKET_BITS - 2
# N-grams are extracted from this many bytes of text at a time.
WINDOW_BYTES = 1 << 18
# Typical relative frequency of an informative n-gram in a text; sets the scale of the embeddings.
SHARE_SCALE = 1e-3
# Learning rate of an individually uninformative n-gram, relative to the most informative one.
MIN_LEARNING_RATE_SCALE = 0.002
# Learning rate multiplier for each additional character in an n-gram.
LEARNING_RATE_SCALE_PER_CHAR = 2.0
# Fraction of labels assumed to be wrong, so that training does not overfit to them.
LABEL_NOISE = 0.02
WEIGHT_DECAY = 3e-3


def _iter_subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, buckets) for the n-grams of each lowercased word, boundaries included.

    Texts are processed in windows. Each window yields the n-grams that end in it, so it is
    prefixed with the last characters of the previous window.
    """
    lowered = pc.utf8_lower(texts)
    raw = Texts.of(lowered, " ").raw
    bounds = counts_to_bounds(pc.utf8_length(lowered).to_numpy() + 1)
    is_word_char = np.frombuffer(byte_classes(FOLDED_WORD_PATTERN), bool)
    decoder = codecs.getincrementaldecoder("utf-8")()
    overlap = np.zeros(1, np.uint32)
    char_offset = 0
    for byte_offset in range(0, len(raw), WINDOW_BYTES):
        utf32 = decoder.decode(raw[byte_offset : byte_offset + WINDOW_BYTES]).encode(
            "utf-32-le"
        )
        new_chars = np.frombuffer(utf32, "<u4")
        chars = np.append(overlap, new_chars * is_word_char[np.minimum(new_chars, 128)])
        char_to_text = owners(np.diff(np.clip(bounds - char_offset, 0, len(new_chars))))
        hashes = chars + np.uint32(1)
        in_word = np.ones(len(chars), bool)
        text_indices, buckets = [], []
        for length in range(2, GRAM_LENGTHS.stop):
            hashes = hashes[:-1] * np.uint32(0x9E3779B1)
            hashes = (hashes ^ hashes >> 15 ^ chars[length - 1 :]) * np.uint32(
                0x85EBCA6B
            )
            in_word = (
                in_word[:-1] & (chars[length - 2 : -1] > 0)
                if length > 2
                else in_word[:-1]
            )
            if length in GRAM_LENGTHS:
                first = max(0, len(overlap) - length + 1)
                starts = np.flatnonzero(in_word[first:])
                text_indices.append(
                    char_to_text[first + length - 1 - len(overlap) :][starts]
                )
                section = GRAM_LENGTHS.index(length) << SECTION_BITS
                buckets.append(hashes[first:][starts] >> (32 - SECTION_BITS) | section)
        yield np.concatenate(text_indices), np.concatenate(buckets)
        overlap = chars[1 - max(GRAM_LENGTHS) :]
        char_offset = char_offset + len(new_chars)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-bucket embeddings (``vectors``) and softmax weights for the clean and toxic classes."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _build_ngram_bags(texts: pa.Array) -> Columns:
    """Return each text's distinct buckets and the number of its n-grams in each bucket."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0)
    for text_indices, buckets in _iter_subword_buckets(texts):
        window_keys, window_counts = np.unique(
            text_indices << 32 | buckets, return_counts=True
        )
        keys, inverse = np.unique(np.append(keys, window_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, window_counts))
    bounds = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    return [to_lists(keys & 0xFFFFFFFF, bounds), to_lists(counts, bounds)]


def _unpack_bags(bags: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    buckets, counts = (
        bags[name].flatten().to_numpy() for name in ("buckets", "counts")
    )
    return (
        buckets,
        counts,
        bags["buckets"].value_lengths().to_numpy(),
        bags["label"].to_numpy(),
    )


def _count_buckets_by_class(bags: pa.RecordBatch) -> list[np.ndarray]:
    """Sum the log-scaled per-text counts of each bucket, separately for clean and toxic texts."""
    buckets, counts, lengths, labels = _unpack_bags(bags)
    flat_indices = np.repeat(labels << BUCKET_BITS, lengths) + buckets
    return list(
        np.bincount(flat_indices, np.log2(1 + counts), 2 << BUCKET_BITS).reshape(2, -1)
    )


def _compute_learning_rate_scales(
    bucket_counts: list[np.ndarray], class_rows: np.ndarray
) -> np.ndarray:
    """Compute per-bucket learning rate scales, higher for buckets that reliably predict a class.

    Without this scaling, the many rare n-grams would overfit the few texts they occur in.
    Confidence is the smoothed log ratio of counts per text, minus two standard errors. Long n-grams
    get more weight because short ones are more likely to occur in benign words outside the sample.
    """
    confidence = np.zeros(len(bucket_counts[0]))
    for label, other in ((0, 1), (1, 0)):
        smoothed = bucket_counts[label] + 0.5
        ratio = (
            smoothed
            / (bucket_counts[other] + 1.5)
            * class_rows[other]
            / class_rows[label]
        )
        confidence = np.maximum(confidence, np.log(ratio) - 2 / np.sqrt(smoothed))
    length_scales = LEARNING_RATE_SCALE_PER_CHAR ** (
        np.array(GRAM_LENGTHS) - max(GRAM_LENGTHS)
    )
    confidence *= np.repeat(length_scales, 1 << SECTION_BITS) / max(confidence.max(), 1)
    return (confidence + MIN_LEARNING_RATE_SCALE) / SHARE_SCALE


def _compute_gradients(
    bags: pa.RecordBatch, margins: np.ndarray, bias: np.ndarray, class_rows: np.ndarray
) -> list[np.ndarray]:
    """Compute the loss gradients for each bucket's toxic-minus-clean margin and for the bias."""
    buckets, counts, lengths, labels = _unpack_bags(bags)
    bounds = counts_to_bounds(lengths)
    bag_sizes = np.maximum(list_sums(counts, bounds), 1)
    logits = (
        np.outer(list_sums(margins[buckets] * counts, bounds) / bag_sizes, [0, 1])
        + bias
    )
    likelihood = np.abs(np.eye(2) - LABEL_NOISE)[labels]
    errors = softmax(logits) - softmax(logits + np.log(likelihood))
    errors /= 2 * class_rows[labels, None]
    margin_grad = np.bincount(
        buckets, np.repeat(errors[:, 1] / bag_sizes, lengths) * counts, len(margins)
    )
    return [margin_grad, errors.sum(axis=0)]


def _train(
    total: Callable, class_rows: np.ndarray, dimensions: int, steps: int
) -> ToxicityModel:
    """Minimise class-balanced cross-entropy. ``total`` sums a function over the sample's bags.

    Buckets absent from the sample receive no gradient, so their embeddings stay at zero.
    """
    bucket_counts = total(_count_buckets_by_class)
    seen = np.flatnonzero(bucket_counts[0] + bucket_counts[1])
    lr_scales = _compute_learning_rate_scales(bucket_counts, class_rows)[seen]
    margins = np.zeros(1 << BUCKET_BITS, np.float32)
    class_signs = np.array([-1.0, 1.0])

    def gradient_fn(
        vectors: np.ndarray, output: np.ndarray, bias: np.ndarray
    ) -> list[np.ndarray]:
        direction = output @ class_signs
        margins[seen] = lr_scales * (vectors @ direction)
        margin_grad, bias_grad = total(_compute_gradients, margins, bias, class_rows)
        margin_grad = lr_scales * margin_grad[seen]
        return [
            np.outer(margin_grad, direction) + WEIGHT_DECAY * vectors,
            np.outer(margin_grad @ vectors, class_signs) + WEIGHT_DECAY * output,
            bias_grad,
        ]

    output = np.random.default_rng(0).normal(0, 1 / dimensions, (dimensions, 2))
    initial_params = [np.zeros((len(seen), dimensions)), output, -class_signs]
    learned_vectors, output, bias = adam(initial_params, gradient_fn, steps, rate=0.15)
    vectors = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    vectors[seen] = lr_scales[:, None] * learned_vectors
    return ToxicityModel(vectors, output, bias)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    dimensions: int = 4,
    steps: int = 40,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents labelled 1 or 0 in ``labels`` (doc_id, label).

    Only the row count is capped: tasks extract all n-grams without truncating texts. Other labels
    are ignored. If either class is missing, the model gives every text the same low score.
    """
    labels = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "label IN (0, 1)"
    )
    sample = training_sample(documents, labels, max_rows)
    bags = with_text_columns(
        sample, _build_ngram_bags, "buckets array<int>, counts array<int>"
    ).drop("text")
    metrics = {"clean": "count_if(label = 0)", "toxic": "count_if(label = 1)"}
    bags = save(bags, size="sum(8L * size(buckets))", **metrics)
    class_rows = np.array([bags["clean"], bags["toxic"]])
    if not class_rows.all():
        vectors = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
        return ToxicityModel(vectors, np.zeros((dimensions, 2)), np.array([1.0, -1.0]))
    model = _train(make_sample_aggregator(bags), class_rows, dimensions, steps)
    bags.discard()
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Null or empty texts have no n-grams, so their mean embedding is zero. Long texts are processed
    in full, one window at a time, using a few times their size in memory.
    """
    # The logits are linear in the mean, so tasks need only each embedding's precomputed margin.
    margins = model.vectors @ np.diff(model.output).ravel().astype(np.float32)
    bias = model.bias

    def score_batch(texts: pa.Array) -> Columns:
        margin_sums, bag_sizes = np.zeros((2, len(texts)))
        for text_indices, buckets in _iter_subword_buckets(texts):
            margin_sums += np.bincount(text_indices, margins[buckets], len(texts))
            bag_sizes += np.bincount(text_indices, minlength=len(texts))
        return [
            softmax(np.outer(margin_sums / np.maximum(bag_sizes, 1), [0, 1]) + bias)[
                :, 1
            ]
        ]

    scored = with_text_columns(documents, score_batch, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
