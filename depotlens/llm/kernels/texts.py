"""Word and line tokenisation for a batch of texts stored in one contiguous byte buffer."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depotlens.llm.kernels.ragged import (
    counts_to_bounds,
    mix64,
    concat_ranges,
    to_lists,
)

# Word token patterns. Both behave the same in Java and Python, on characters and on bytes.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FOLDED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

HASH_FACTOR = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*patterns: str) -> bytes:
    """Build a lookup table from each byte to its first matching pattern (one-based), or 0."""
    table = bytearray(256)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        for byte in b"".join(re.findall(pattern.encode(), bytes(range(256)))):
            table[byte] = class_id
    return bytes(table)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Each ends with a separator that is included in its bounds."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, separator: str = "\n") -> Texts:
        texts = pc.binary_join_element_wise(
            column.cast(pa.string()).fill_null(""), "", separator
        )
        bounds = counts_to_bounds(pc.binary_length(texts).to_numpy())
        return cls(
            texts.buffers()[2].to_pybytes()[: bounds[-1]] if len(texts) else b"", bounds
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def folded(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def classes(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def words(self, pattern: str = WHITESPACE_WORD_PATTERN) -> Spans:
        is_word_byte = self.classes(byte_classes(pattern)).view(bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        ends = np.flatnonzero(np.frombuffer(self.raw, np.uint8) == ord("\n"))
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.raw, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Spans:
    """Disjoint byte ranges in text order. Text ``i`` contains spans ``bounds[i]:bounds[i + 1]``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.StringArray:
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.raw))
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.raw)
        with_gaps = pa.StringArray.from_buffers(2 * len(self), *buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span in 8-byte blocks."""
        blocks = np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=1)

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            content = (
                blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(content) + remaining_bytes.astype(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_ids = np.flatnonzero(lengths > 8)
        n_tail = (lengths[long_ids] - 1) // 8
        span = np.repeat(long_ids, n_tail)
        offset = 8 * concat_ranges(np.ones_like(n_tail), n_tail)
        tail_hashes = hash_blocks(self.starts[span] + offset, lengths[span] - offset)
        hashes[long_ids] += np.add.reduceat(tail_hashes, counts_to_bounds(n_tail)[:-1])
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` spans within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padding past the end."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= HASH_FACTOR
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def join_words(words: pa.Array, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join the words at ``indices`` into space-separated texts of ``counts[i]`` words each."""
    return pc.binary_join(to_lists(words.take(indices), counts_to_bounds(counts)), " ")


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each terminated by a space, and the text offsets."""
    utf32 = Texts.of(column, " ").raw.decode().encode("utf-32-le")
    lengths = pc.utf8_length(column).fill_null(0).to_numpy()
    return np.frombuffer(utf32, "<u4"), counts_to_bounds(lengths + 1)
