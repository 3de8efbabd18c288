"""Compile multiple regular expressions into one minimal DFA over bytes.

Patterns may use ASCII literals, escapes, character classes, groups, ``(?i:...)``, alternation and
quantifiers. Anchors, lookaround, lazy quantifiers and backreferences cannot be represented and are
rejected. Non-ASCII characters in the input are treated as their individual bytes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF
MAX_STATES = 50_000
LANE_BYTES = 256

_ATOM = re.compile(
    r"\[\^?\]?(?:\\.|[^]\\])*\]|\\x\w\w|\\[^AbBZz0-9]|[^\\^$*+?{[]", re.DOTALL
)
_GROUP = re.compile(r"\((?:\?(i?):)?")
_REPEAT = re.compile(r"[*+?]|\{(\d+)(,?)(\d*)\}")
_QUANTIFIER_BOUNDS = {"*": (0, None), "+": (1, None), "?": (0, 1)}


class _NFA:
    """An NFA built by Thompson's construction. Each parser links a new end state to ``start``."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.size = 0
        self.free_moves: dict[int, list[int]] = defaultdict(list)
        self.moves: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)

    def add(self, pattern: str) -> tuple[int, int]:
        """Add a pattern and return its start and accepting states."""
        start = self._state()
        end, rest = self._alternatives(pattern, start, 0)
        if rest or not pattern.isascii():
            raise ValueError(f"cannot compile {pattern!r}")
        return (end, start) if self.backwards else (start, end)

    def closure(self, states: set[int]) -> frozenset[int]:
        visited, stack = set(states), list(states)
        while stack:
            new_states = set(self.free_moves[stack.pop()]) - visited
            visited |= new_states
            stack += new_states
        return frozenset(visited)

    def _state(self, *predecessors: int, on: frozenset[int] | None = None) -> int:
        self.size += 1
        for source in predecessors:
            self._link(source, self.size, on)
        return self.size

    def _link(self, source: int, target: int, on: frozenset[int] | None = None) -> None:
        if self.backwards:
            source, target = target, source
        if on is None:
            self.free_moves[source].append(target)
        else:
            self.moves[source].append((on, target))

    def _alternatives(self, pattern: str, start: int, flags: int) -> tuple[int, str]:
        ends = [start]
        while pattern and pattern[0] != ")":
            if pattern[0] == "|":
                ends, pattern = [*ends, start], pattern[1:]
            else:
                ends[-1], pattern = self._repeated(pattern, ends[-1], flags)
        return self._state(*ends), pattern

    def _repeated(self, pattern: str, start: int, flags: int) -> tuple[int, str]:
        entry = self._state(start)
        end, rest = self._item(pattern, entry, flags)
        if not (quantifier := _REPEAT.match(rest)):
            return end, rest
        min_repeats, max_repeats = _QUANTIFIER_BOUNDS.get(quantifier[0]) or (
            int(quantifier[1]),
            (
                (int(quantifier[3]) if quantifier[3] else None)
                if quantifier[2]
                else int(quantifier[1])
            ),
        )
        repeat_ends = [start, end]
        while len(repeat_ends) <= (min_repeats if max_repeats is None else max_repeats):
            entry = self._state(repeat_ends[-1])
            repeat_ends.append(self._item(pattern, entry, flags)[0])
        if max_repeats is None:
            self._link(repeat_ends[-1], entry)
        exits = repeat_ends[
            min_repeats : None if max_repeats is None else max_repeats + 1
        ]
        return self._state(*exits), rest[quantifier.end() :]

    def _item(self, pattern: str, start: int, flags: int) -> tuple[int, str]:
        if group := _GROUP.match(pattern):
            inner_flags = re.IGNORECASE if group[1] else flags
            end, rest = self._alternatives(pattern[group.end() :], start, inner_flags)
            if rest:
                return end, rest[1:]
        elif atom := _ATOM.match(pattern):
            matched = re.findall(atom[0].encode(), bytes(range(SEPARATOR)), flags)
            return (
                self._state(start, on=frozenset(b"".join(matched))),
                pattern[atom.end() :],
            )
        raise ValueError(f"cannot compile the pattern from {pattern!r} on")


def _minimise(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge equivalent states using Moore's algorithm. State 0 is the input's start state."""
    partition = np.unique(accepts, axis=0, return_inverse=True)[1].ravel()
    while True:
        signatures = np.column_stack((partition, partition[table]))
        _, representatives, refined = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        converged = refined.max() == partition.max()
        partition = refined.ravel()
        if converged:
            return (
                partition[table[representatives]],
                accepts[representatives],
                int(partition[0]),
            )


@dataclass(frozen=True)
class Automaton:
    """A DFA over byte equivalence classes.

    ``table[state, classes[byte]]`` is the next state, and ``accepts[state, pattern]`` is true if
    the state accepts that pattern.
    """

    classes: bytes
    table: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def compile(cls, patterns: Sequence[str], finds_starts: bool = False) -> Automaton:
        """Build a DFA that accepts full matches of the patterns, using subset construction.

        With ``finds_starts``, the DFA instead consumes reversed text and accepts at every position
        where a match starts in the original text.
        """
        nfa = _NFA(backwards=finds_starts)
        start_states, accept_states = zip(*map(nfa.add, patterns))
        labels = list(
            {label for transitions in nfa.moves.values() for label, _ in transitions}
        )
        membership = np.array(
            [[byte in label for label in labels] for byte in range(256)]
        )
        _, representatives, classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )

        subsets = [nfa.closure(set(start_states))]
        restart_states = subsets[0] if finds_starts else frozenset()
        state_ids, table = {subsets[0]: 0}, []
        for subset in subsets:
            transitions = [
                transition for state in subset for transition in nfa.moves[state]
            ]
            for byte in representatives.tolist():
                target = restart_states | nfa.closure(
                    {dest for label, dest in transitions if byte in label}
                )
                if target not in state_ids:
                    state_ids[target] = len(subsets)
                    subsets.append(target)
                table.append(state_ids[target])
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"the patterns need more than {MAX_STATES} states together"
                )
        accepts = np.array(
            [[state in subset for state in accept_states] for subset in subsets]
        )
        minimal = _minimise(np.reshape(table, (len(subsets), -1)), accepts)
        return cls(classes.astype(np.uint8).tobytes(), *minimal)

    def states(self, data: bytes) -> np.ndarray:
        """Return the state after each byte.

        The data is split into lanes that run in lockstep, each speculatively from the start state.
        A lane that should have begun in another state is then rerun until both runs converge,
        which usually takes a few bytes.
        """
        num_classes = self.table.shape[1]
        flat_table = self.table.ravel().astype(np.int32)
        symbols = (data + bytes(-len(data) % LANE_BYTES)).translate(self.classes)
        lanes = np.frombuffer(symbols, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        states = np.empty(lanes.shape, np.int32)
        current = np.full(lanes.shape[1], self.start, np.int32)
        for step, column in enumerate(lanes):
            current = states[step] = flat_table.take(current * num_classes + column)
        states = states.T.ravel()

        states_view = memoryview(states)
        transitions = memoryview(flat_table)
        pos = 0
        for lane in np.flatnonzero(current[:-1] != self.start).tolist():
            pos = max(pos, (lane + 1) * LANE_BYTES)
            while pos < len(data):
                state = transitions[states_view[pos - 1] * num_classes + symbols[pos]]
                if state == states_view[pos]:
                    break
                states_view[pos], pos = state, pos + 1
        return states[: len(data)]

    def longest_matches(self, data: bytes, start: int) -> list[int]:
        """Return the end of each pattern's longest match at ``start``, or ``start`` if none."""
        transitions = memoryview(self.table)
        state = self.start
        dead_state = transitions[state, self.classes[SEPARATOR]]
        last_seen = {}
        for pos in range(start, len(data)):
            state = transitions[state, self.classes[data[pos]]]
            if state == dead_state:
                break
            last_seen[state] = pos + 1
        ends = (
            self.accepts[list(last_seen)]
            * np.array(list(last_seen.values()), int)[:, None]
        )
        return ends.max(axis=0, initial=start).tolist()
