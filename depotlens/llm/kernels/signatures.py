"""Shingle sets, b-bit MinHash signatures, and probe keys for multi-index Hamming search."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from depotlens.llm.kernels.ragged import (
    counts_to_bounds,
    list_sums,
    mix64,
    owners,
    concat_ranges,
    run_starts,
)
from depotlens.llm.kernels.texts import Texts, window_hashes

SYMBOL_BITS = 8
# A probe key stores the chunk's symbols in this many low bits and the probe index above them.
CHUNK_BITS = 48
PARITY_BYTES = 512


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        words = Texts.of(texts).folded().words()
        # Zero-pad each text so that one with fewer than ``width`` words still yields a shingle.
        starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
        padded = np.zeros(len(words) + (width - 1) * len(texts), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = window_hashes(padded, width)[concat_ranges(starts, counts)]
        bounds = counts_to_bounds(counts)
        for start, end in itertools.pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_distinct = run_starts(owners(counts), hashes)
        return cls(
            hashes[is_distinct], counts_to_bounds(list_sums(is_distinct, bounds))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 16-byte fingerprint that identifies each set."""
        hash_pairs = np.column_stack((self.hashes, mix64(self.hashes)))
        return list_sums(hash_pairs, self.bounds).view(np.uint8)

    def parities(self) -> np.ndarray:
        """Return one parity bitmap per set, in which each shingle toggles one bit.

        The Hamming distance of two bitmaps is at most the size of the sets' symmetric difference.
        """
        bitmaps = np.zeros((len(self.sizes), PARITY_BYTES), np.uint8)
        indices = owners(self.sizes), (self.hashes >> 3) % PARITY_BYTES
        np.bitwise_xor.at(bitmaps, indices, 1 << (self.hashes & 7).astype(np.uint8))
        return bitmaps

    def similar(
        self, query: int, candidates: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Check which candidates reach ``threshold_pct`` Jaccard similarity with the query.

        ``query`` and ``candidates`` are set indices. The query set must be non-empty.
        """
        hashes = self.hashes[self.bounds[query] : self.bounds[query + 1]]
        sizes = self.bounds[candidates + 1] - self.bounds[candidates]
        other_hashes = self.hashes[concat_ranges(self.bounds[candidates], sizes)]
        in_query = (
            hashes.take(np.searchsorted(hashes, other_hashes), mode="clip")
            == other_hashes
        )
        intersection_sizes = list_sums(in_query, counts_to_bounds(sizes))
        return 100 * intersection_sizes >= threshold_pct * (
            len(hashes) + sizes - intersection_sizes
        )


@dataclass(frozen=True)
class HammingScheme:
    """Signatures of ``chunks * chunk_symbols`` 8-bit MinHash values (Li and König, 2010).

    The Hamming distance between two signatures is the number of differing symbols. Within
    ``max_distance``, the pigeonhole principle guarantees a chunk with at most ``chunk_errors``
    mismatches (Norouzi, Punjani and Fleet, 2012). A probe is a chunk with one combination of that
    many symbols masked out, so any two such signatures share a probe.
    """

    chunks: int = 32
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not self.chunk_errors < self.chunk_symbols <= CHUNK_BITS // SYMBOL_BITS:
            raise ValueError(
                "a chunk has at most six symbols, and more symbols than errors"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def probe_count(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that sets this similar have signatures beyond ``max_distance``."""
        p_mismatch = (1 - similarity) * (1 - 2**-SYMBOL_BITS)
        return sum(
            math.comb(self.length, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (self.length - k)
            for k in range(self.max_distance + 1, self.length + 1)
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute one signature row per set. Each permutation multiplies by an odd constant."""
        hashes = (sets.hashes >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(sets.sizes)
        minima = np.zeros((self.length, len(sets.sizes)), np.uint32)
        permuted = np.empty_like(hashes)
        starts = sets.bounds[non_empty]
        for row, factor in zip(
            minima, mix64(np.arange(1, self.length + 1)).astype(np.uint32) | 1
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(hashes, factor, permuted), starts
            )
        return mix64(minima.T).astype(np.uint8)

    def probes(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of ``probe_count`` probe keys per signature."""
        chunks = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        chunks[..., : self.chunk_symbols] = signatures.reshape(
            -1, self.chunks, self.chunk_symbols
        )
        error_patterns = itertools.combinations(
            range(self.chunk_symbols), self.chunk_errors
        )
        masks = [
            ~sum(0xFF << SYMBOL_BITS * pos for pos in pattern)
            for pattern in error_patterns
        ]
        keys = (chunks.view("<i8") & masks).reshape(-1, self.probe_count)
        return keys | np.arange(self.probe_count) << CHUNK_BITS


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(left != right, axis=-1)).sum(
        axis=-1, dtype=np.int32
    )


def differing_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1, dtype=np.int32)


def to_binary(rows: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    buffers = [None, pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers).cast(
        pa.binary()
    )


def to_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to the rows of a byte matrix."""
    buffer = b"".join(values.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint8).reshape(len(values), -1)
