"""Fill-in-the-middle examples (Bavarian et al., 2022), built with a vectorized byte scatter.

A text is split into prefix, middle and suffix, and the parts are reordered, each preceded by its
sentinel. This needs no string slicing or concatenation. All bytes of a part move by the same shift,
so a difference array holds the change in shift at each split point of a batch, its cumulative sum
gives every byte's shift, and a scatter writes the outputs. A gather with the same shifts restores
the texts. Both directions take one scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import (
    Columns,
    arrow_schema,
    pieces,
    record_batch,
    text_column,
)
from depotlens.llm.kernels.ragged import counts_to_bounds
from depotlens.llm.kernels.texts import WHITESPACE_WORD_PATTERN, byte_classes

PREFIX, MIDDLE, SUFFIX = range(3)
SENTINELS = ("<P>", "<M>", "<S>")
# Order of the parts in each form. A plain text is all prefix, with no sentinel.
FORMS = {
    "plain": (PREFIX, MIDDLE, SUFFIX),
    "psm": (PREFIX, SUFFIX, MIDDLE),
    "spm": (SUFFIX, PREFIX, MIDDLE),
}
PLAIN, PSM, SPM = range(3)
# Shifts are materialized for this many bytes at a time, regardless of text length.
WINDOW_BYTES = 1 << 20


def _encode_sentinels(sentinels: Sequence[str]) -> list[bytes]:
    """Encode the sentinels, rejecting overlaps that would let adjacent text form a false one."""
    encoded = [sentinel.encode() for sentinel in sentinels]
    has_nesting = any(a in b for a, b in permutations(encoded, 2))
    has_overlap = any(
        b.startswith(a[n:])
        for a, b in product(encoded, encoded)
        for n in range(1, len(a))
    )
    if len(encoded) != 3 or has_nesting or has_overlap:
        raise ValueError(
            f"three sentinels are needed that cannot overlap, not {sentinels}"
        )
    return encoded


def _flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the text boundary offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _to_string_array(raw: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, raw))
    )


def _find_token_boundaries(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the token boundary offsets: after each word and at both ends of each text."""
    in_word = np.frombuffer(
        raw.tobytes().translate(byte_classes(WHITESPACE_WORD_PATTERN)), bool
    )
    is_boundary = np.zeros(len(raw) + 1, bool)
    np.greater(in_word[:-1], in_word[1:], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _iter_byte_destinations(
    starts: np.ndarray, targets: np.ndarray, size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield, per window, the destinations of ``size`` bytes as parts move to ``targets``."""
    starts, shift_deltas = starts.ravel(), np.diff(
        (targets - starts).ravel(), prepend=0
    )
    last_shift = 0
    for low in range(0, size, WINDOW_BYTES):
        high = min(low + WINDOW_BYTES, size)
        window_parts = slice(*np.searchsorted(starts, (low, high)))
        differences = np.zeros(high - low, np.int64)
        differences[0] = last_shift
        np.add.at(differences, starts[window_parts] - low, shift_deltas[window_parts])
        shifts = np.cumsum(differences, out=differences)
        last_shift = shifts[-1]
        yield slice(low, high), shifts + np.arange(low, high)


def _scatter_parts(
    raw: np.ndarray,
    part_bounds: np.ndarray,
    forms: np.ndarray,
    sentinel_bytes: list[bytes],
) -> pa.Array:
    """Build the outputs. ``part_bounds`` holds each text's start, two split points and end."""
    is_fim = forms != PLAIN
    sentinel_sizes = is_fim[:, None] * np.array(
        [len(sentinel) for sentinel in sentinel_bytes]
    )
    order = np.array(list(FORMS.values()))[forms]
    output_bounds = counts_to_bounds(
        np.take_along_axis(np.diff(part_bounds) + sentinel_sizes, order, axis=1).ravel()
    )
    sentinel_starts = np.take_along_axis(
        output_bounds[:-1].reshape(-1, 3), np.argsort(order), axis=1
    )
    output = np.empty(output_bounds[-1], np.uint8)
    for window, positions in _iter_byte_destinations(
        part_bounds[:, :-1], sentinel_starts + sentinel_sizes, len(raw)
    ):
        output[positions] = raw[window]
    for part, sentinel in enumerate(sentinel_bytes):
        output[sentinel_starts[is_fim, part, None] + np.arange(len(sentinel))] = list(
            sentinel
        )
    return _to_string_array(output, output_bounds[::3].copy())


def _gather_parts(
    outputs: pa.Array, is_fim: np.ndarray, sentinel_bytes: list[bytes]
) -> pa.Array:
    """Restore the original texts from the outputs, returning null where a sentinel is missing."""
    raw, bounds = _flatten_texts(outputs)
    match_offsets = np.column_stack(
        [pc.find_substring(outputs, sentinel).to_numpy() for sentinel in sentinel_bytes]
    )
    is_malformed = is_fim & (match_offsets < 0).any(axis=1)
    is_fim = (is_fim & ~is_malformed)[:, None]
    lengths = np.diff(bounds)[:, None]
    sentinel_starts = np.where(
        is_fim, match_offsets, lengths * (np.arange(3) != PREFIX)
    )
    order = np.argsort(sentinel_starts, kind="stable")
    ends = np.column_stack((np.sort(sentinel_starts)[:, 1:], lengths))
    starts = sentinel_starts + is_fim * np.array(
        [len(sentinel) for sentinel in sentinel_bytes]
    )
    part_bounds = counts_to_bounds(
        (np.take_along_axis(ends, np.argsort(order), axis=1) - starts).ravel()
    )
    restored = np.empty(part_bounds[-1], np.uint8)
    for window, positions in _iter_byte_destinations(
        part_bounds[:-1], (starts + bounds[:-1, None]).ravel(), part_bounds[-1]
    ):
        restored[window] = raw[positions]
    return pc.if_else(
        is_malformed, None, _to_string_array(restored, part_bounds[::3].copy())
    )


def _with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    columns: str,
    text: Column,
    metadata_col: Column,
) -> DataFrame:
    schema = arrow_schema(columns)

    def process_chunks(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        batches = (
            record_batch(compute(texts[chunk], metadata[chunk]), schema)
            for chunk in pieces(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    results = F.arrow_udf(process_chunks, columns)(text, metadata_col)
    return df.withColumns({name: results[name] for name in schema.names})


def fill_in_middle(
    documents: DataFrame,
    seed: int = 0,
    percent: int = 50,
    spm_percent: int = 80,
    sentinels: Sequence[str] = SENTINELS,
) -> DataFrame:
    """Add each text's ``output``, ``form``, ``n_tokens``, ``prefix_chars`` and ``middle_chars``.

    A token is a word with its leading whitespace, or a text's trailing whitespace. The first four
    32-bit integers of the SHA-256 of ``<seed>:<doc_id>`` determine two split points between tokens,
    whether the text is among the ``percent`` that are rearranged, and if so whether it is among the
    ``spm_percent`` that put the suffix first. Results are therefore deterministic across reruns and
    duplicate rows. Equal split points give an empty middle. ``sentinels`` precede the prefix,
    middle and suffix, respectively.

    A text stays ``plain``, with null part lengths, if it is empty or null (treated as empty),
    contains a sentinel or has a null id. A long text is processed whole and needs a few times its
    size in memory. All rows are kept, and existing columns with the output names are overwritten.
    """
    sentinel_bytes = _encode_sentinels(sentinels)

    def rearrange(texts: pa.Array, digests: pa.Array) -> Columns:
        raw, bounds = _flatten_texts(texts)
        digest_bytes = b"".join(digest or bytes(32) for digest in digests.to_pylist())
        draws = np.frombuffer(digest_bytes, ">u4").reshape(-1, 8).astype(np.int64)
        token_bounds = _find_token_boundaries(raw, bounds)
        first_token_idx = np.searchsorted(token_bounds, bounds)
        token_counts = np.diff(first_token_idx)

        ineligible = [
            digests.is_null(),
            *(pc.match_substring(texts, sentinel) for sentinel in sentinel_bytes),
        ]
        ineligible = np.any(
            [flags.to_numpy(zero_copy_only=False) for flags in ineligible], axis=0
        )
        is_plain = ineligible | (token_counts == 0) | (draws[:, 2] % 100 >= percent)
        forms = np.where(
            is_plain, PLAIN, np.where(draws[:, 3] % 100 < spm_percent, SPM, PSM)
        )
        split_points = np.sort(draws[:, :2] % (token_counts[:, None] + 1))
        split_points[is_plain] = token_counts[is_plain, None]
        part_bounds = np.column_stack(
            (
                bounds[:-1],
                token_bounds[first_token_idx[:-1, None] + split_points],
                bounds[1:],
            )
        )

        char_counts = pc.utf8_length(
            _to_string_array(raw, np.append(part_bounds[:, :-1], len(raw)))
        ).to_numpy()
        return [
            _scatter_parts(raw, part_bounds, forms, sentinel_bytes),
            pa.array(list(FORMS)).take(forms),
            token_counts,
            *(
                pa.array(char_counts[part::3], mask=is_plain)
                for part in (PREFIX, MIDDLE)
            ),
        ]

    digest = F.unhex(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    )
    columns = "output string, form string, n_tokens long, prefix_chars long, middle_chars long"
    return _with_computed_columns(documents, rearrange, columns, text_column(), digest)


def restore_texts(
    examples: DataFrame, sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Add ``restored``, the exact original text rebuilt from each row's ``output`` and ``form``.

    A null output is treated as empty and a null form as plain. A rearranged output with a missing
    sentinel yields null. All rows are kept, and an existing ``restored`` column is overwritten.
    """
    sentinel_bytes = _encode_sentinels(sentinels)

    def restore(outputs: pa.Array, is_fim: pa.Array) -> Columns:
        return [
            _gather_parts(
                outputs, is_fim.to_numpy(zero_copy_only=False), sentinel_bytes
            )
        ]

    is_fim = F.coalesce(F.col("form") != "plain", F.lit(False))
    return _with_computed_columns(
        examples, restore, "restored string", text_column("output"), is_fim
    )
