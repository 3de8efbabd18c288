"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct byte n-grams of length one to four shared
by two texts, normalised so that self-similarity is 1. A few training documents serve as
Nyström landmarks (Williams and Seeger, 2001), and a one-vs-rest kernel ridge regression is
fitted for each language. Scoring takes one scan and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import Columns, pieces, save, text_column, with_text_columns
from depotlens.llm.kernels.ragged import owners, run_starts, to_lists
from depotlens.llm.kernels.texts import Texts
from depotlens.llm.training import training_sample

UNDETERMINED = "und"
MAX_GRAM = 4
LETTER = r"\p{L}"
# Number of presence matrix cells per block in the matrix multiplication.
BLOCK_CELLS = 1 << 22
# Texts with a byte length in this range are preferred as landmarks.
LANDMARK_BYTES = (300, 4000)
# Bytes per n-gram extraction window. Only distinct n-grams are retained between windows.
WINDOW_BYTES = 2 << 20


def _extract_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, n-gram code) arrays for the distinct n-grams of each text.

    ASCII letters are lowercased and trailing n-grams are padded with spaces. Shorter n-grams are
    prefixes of the longest ones, so one sort covers all lengths.
    """
    texts = Texts.of(column, " " * (MAX_GRAM - 1)).folded()
    ngrams = np.ndarray(len(texts.raw), ">u4", texts.raw + bytes(MAX_GRAM), strides=1)
    padding = (texts.bounds[1:, None] - np.arange(1, MAX_GRAM)).ravel()
    keys = np.zeros(0, np.int64)
    for start in range(0, len(ngrams), WINDOW_BYTES):
        window = ngrams[start : start + WINDOW_BYTES]
        window_keys = (
            owners(np.diff(np.clip(texts.bounds - start, 0, len(window)))) << 32
            | window
        )
        window_keys[
            padding[padding // WINDOW_BYTES == start // WINDOW_BYTES] - start
        ] = -1
        keys = np.append(keys, window_keys)
        keys.sort()
        keys = keys[run_starts(keys) & (keys >= 0)]
    text_ids, codes = [], []
    for bits in range(8 * MAX_GRAM, 0, -8):
        keys = keys[run_starts(keys)]
        text_ids.append(keys >> bits)
        codes.append(keys & ((1 << bits) - 1) | 1 << bits)
        keys >>= 8
    return np.concatenate(text_ids), np.concatenate(codes)


def _build_ngram_lists(texts: pa.Array) -> Columns:
    text_ids, codes = _extract_ngrams(texts)
    order = np.argsort(text_ids, kind="stable")
    return [
        to_lists(
            codes[order], np.searchsorted(text_ids[order], np.arange(len(texts) + 1))
        )
    ]


def _project(texts: pa.Array, vocab: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply each text's L2-normalised n-gram presence vector by ``matrix``.

    The rows of ``matrix`` correspond to the sorted n-gram codes in ``vocab``.
    """
    text_ids, codes = _extract_ngrams(texts)
    norms = np.sqrt(np.maximum(np.bincount(text_ids, minlength=len(texts)), 1))
    vocab_ids = np.minimum(np.searchsorted(vocab, codes), len(vocab) - 1)
    flat_idx = (text_ids * len(vocab) + vocab_ids)[vocab[vocab_ids] == codes]
    block_rows = max(1, BLOCK_CELLS // len(vocab))
    products = []
    for start in range(0, len(texts), block_rows):
        presence = np.zeros(
            (min(block_rows, len(texts) - start), len(vocab)), np.float32
        )
        local_idx = flat_idx - start * len(vocab)
        presence.ravel()[local_idx[(local_idx >= 0) & (local_idx < presence.size)]] = 1
        products.append(presence @ matrix)
    return np.concatenate(products) / norms[:, None]


@dataclass(frozen=True)
class Landmarks:
    """The sorted n-gram vocabulary of the landmark texts and their bit-packed presence matrix."""

    grams: np.ndarray
    packed_presence: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ngram_lists: pa.ListArray) -> Landmarks:
        """Build from one list of n-gram codes per landmark."""
        vocab, vocab_ids = np.unique(
            ngram_lists.flatten().to_numpy(), return_inverse=True
        )
        presence = np.zeros((len(vocab), len(ngram_lists)), bool)
        presence[vocab_ids, ngram_lists.value_parent_indices().to_numpy()] = True
        return cls(vocab, np.packbits(presence, axis=1), np.sqrt(presence.sum(axis=0)))

    def presence(self) -> np.ndarray:
        return np.unpackbits(
            self.packed_presence, axis=1, count=len(self.norms)
        ).astype(np.float32)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        presence = self.presence()
        projections = [
            _project(texts[batch], self.grams, presence) for batch in pieces(texts)
        ]
        return np.concatenate(projections) / self.norms


@dataclass(frozen=True)
class LanguageModel:
    """Fitted one-vs-rest regressions, with one column of ``weights`` per language.

    Given presence matrices X for texts and L for landmarks, the outputs are (X L') a for dual
    coefficients a. ``weights`` stores L' a, so scoring a batch takes one matrix multiplication.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame,
    max_rows: int = 4000,
    landmarks: int = 160,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of at most ``max_rows`` sampled documents.

    The sample and the ``landmarks`` are split evenly across languages, with at least one landmark
    each. Having more languages than ``max_rows`` is an error. Rows without an ID, a language or any
    letter are skipped; if none remain, the model is empty. Texts stay on the executors: only the
    landmarks' n-gram sets and the kernel values are collected to the driver.
    """
    valid_df = documents.filter(text_column().rlike(LETTER))
    labels = save(
        valid_df.select("doc_id", F.col("lang").cast("string").alias("label"))
    )
    sample = save(training_sample(valid_df, labels.rows, max_rows))
    labels.discard()
    languages = sorted(
        row.label for row in sample.rows.select("label").distinct().collect()
    )
    if not languages:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    order = "octet_length(text) NOT BETWEEN {} AND {}, draw".format(*LANDMARK_BYTES)
    ranked = sample.rows.selectExpr(
        "*", f"rank() OVER (PARTITION BY label ORDER BY {order}) AS n"
    )
    basis_df = ranked.filter(F.col("n") <= max(1, landmarks // len(languages)))
    basis_df = with_text_columns(
        basis_df, _build_ngram_lists, "grams array<long>"
    ).select("draw", "grams")
    basis = Landmarks.of(basis_df.toArrow().sort_by("draw")["grams"].combine_chunks())

    def compute_kernel_rows(texts: pa.Array) -> Columns:
        return [
            to_lists(
                basis.kernel(texts).ravel(),
                np.arange(len(texts) + 1) * len(basis.norms),
            )
        ]

    rows = with_text_columns(sample.rows, compute_kernel_rows, "kernel array<double>")
    rows = rows.select("draw", "label", "kernel").toArrow().sort_by("draw")
    sample.discard()
    kernel = rows["kernel"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    targets = rows["label"].to_numpy()[:, None] == np.array(languages, object)
    presence = basis.presence()
    landmark_kernel = presence.T @ presence / np.outer(basis.norms, basis.norms)
    normal_matrix = kernel.T @ kernel + ridge * landmark_kernel
    dual_coef = np.linalg.lstsq(normal_matrix, kernel.T @ targets, rcond=1e-10)[0]
    weights = presence @ (dual_coef / basis.norms[:, None]).astype(np.float32)
    return LanguageModel(languages, basis.grams, weights)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the highest-scoring language, and a ``score`` between 0 and 1.

    The score is that language's share of the positive regression outputs. Ties go to the language
    that sorts first. Null texts and texts without letters get ``und`` and 0, as do all texts if the
    model is empty. Long texts are processed in full, keeping only distinct n-grams between windows.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    def classify(texts: pa.Array) -> Columns:
        outputs = _project(texts, model.grams, model.weights)
        clipped = np.maximum(outputs, 1e-9)
        scores = np.round(clipped.max(axis=1) / clipped.sum(axis=1), 4)
        return [pa.array(model.languages).take(outputs.argmax(axis=1)), scores]

    has_letter = text_column().rlike(LETTER)
    return with_text_columns(
        documents, classify, "lang_pred string, score double"
    ).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
        }
    )
