"""Credential detection and redaction.

All rules are compiled into one minimal automaton, so scanning costs one table lookup per byte
regardless of the number of rules. A backward pass finds where each rule's matches start, and a
forward pass from only those offsets finds where they end. This takes a single scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import Columns, compute_text_columns, with_text_columns
from depotlens.llm.kernels.automaton import SEPARATOR, Automaton
from depotlens.llm.kernels.ragged import overlap_run_starts, to_lists
from depotlens.llm.kernels.texts import Texts

REDACTION_PLACEHOLDER = "[REDACTED]"
SECRETS_COLUMN = (
    "secrets array<struct<kind: string, start: int, secret_start: int, `end`: int>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule: ``context`` followed by ``secret``, each with longest-match semantics.

    Matches of the same rule do not overlap; the leftmost takes precedence. A match is skipped
    entirely if its secret is shorter than ``min_length`` bytes.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


# Match assignments to sensitive names and the published formats of common credentials.
GENERIC_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *GENERIC_RULES,
    Rule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=28),
    Rule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", min_length=24, context=r"Bearer\x20"),
    Rule("pem", r"[A-Za-z0-9+/=\r\n]+", min_length=64, context=r"PRIVATE KEY-----"),
)


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        patterns = [f"({rule.context})({rule.secret})" for rule in rules]
        self.finder = Automaton.compile(patterns, finds_starts=True)
        self.readers = [
            Automaton.compile([rule.context, pattern])
            for rule, pattern in zip(rules, patterns)
        ]

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, rule_index, secret_start, end) for each match, using byte offsets."""
        states = self.finder.states(data[::-1])[::-1]
        starts = np.flatnonzero(self.finder.accepts.any(axis=1)[states])
        for rule_index, (rule, reader) in enumerate(zip(self.rules, self.readers)):
            end = 0
            for start in starts[
                self.finder.accepts[states[starts], rule_index]
            ].tolist():
                if start >= end:
                    secret_start, end = reader.longest_matches(data, start)
                    if end - secret_start >= rule.min_length:
                        yield start, rule_index, secret_start, end

    def _scan(self, column: pa.Array) -> tuple[Texts, np.ndarray, pa.Array]:
        """Return the texts, sorted matches (byte offsets) and per-text spans (code point offsets)."""
        texts = Texts.of(column)
        data = np.frombuffer(texts.raw, np.uint8).copy()
        data[texts.bounds[1:] - 1] = SEPARATOR
        matches = np.array(sorted(self._matches(data.tobytes())), np.int64).reshape(
            -1, 4
        )
        starts, rule_indices, secret_starts, ends = matches.T
        bounds = np.searchsorted(starts, texts.bounds)

        text_starts = np.repeat(texts.bounds[:-1], np.diff(bounds))
        offsets = np.array([text_starts, starts, secret_starts, ends])
        offsets -= np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), offsets)
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_indices)
        fields = ["kind", "start", "secret_start", "end"]
        spans = pa.StructArray.from_arrays([kinds, *(offsets[1:] - offsets[0])], fields)
        return texts, matches, to_lists(spans, bounds)

    def find(self, column: pa.Array) -> Columns:
        return [self._scan(column)[2]]

    def redact(self, placeholder: bytes, column: pa.Array) -> Columns:
        """Return each row's matches and redacted text. The text is None if nothing matched."""
        texts, matches, span_lists = self._scan(column)
        starts, ends = matches[np.argsort(matches[:, 2]), 2:].T
        group_starts = overlap_run_starts(starts, ends)
        starts = starts[group_starts]
        ends = np.maximum.reduceat(ends, group_starts)
        bounds = np.searchsorted(starts, texts.bounds)
        redacted = [None] * len(texts)
        for row in np.flatnonzero(np.diff(bounds)):
            row_slice = slice(bounds[row], bounds[row + 1])
            gaps = zip(
                [texts.bounds[row], *ends[row_slice]],
                [*starts[row_slice], texts.bounds[row + 1] - 1],
            )
            redacted[row] = placeholder.join(
                texts.raw[start:end] for start, end in gaps
            ).decode()
        return [span_lists, redacted]


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` column with the (kind, start, secret_start, end) of every match.

    Offsets are in code points and ends are exclusive. Matches are sorted by start, then by rule
    order. Matches from different rules may overlap. Null or empty text has no matches.
    """
    return with_text_columns(documents, _Scanner(rules).find, SECRETS_COLUMN)


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = REDACTION_PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder`` and add the ``find_secrets`` column.

    Context such as ``password=`` is preserved, and overlapping secrets share one placeholder. Texts
    without secrets, including nulls, are unchanged. Offsets in ``secrets`` refer to the original text.
    """
    redact = partial(_Scanner(rules).redact, placeholder.encode())
    columns = compute_text_columns(redact, f"{SECRETS_COLUMN}, text string")
    return documents.withColumns(
        columns | {"text": F.coalesce(columns["text"], "text")}
    )
