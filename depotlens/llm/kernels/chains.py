"""Linear-chain inference, vectorized across all sequences in a batch, one time step at a time."""

from __future__ import annotations

import numpy as np

from depotlens.llm.kernels.ragged import concat_ranges


def chain_steps(bounds: np.ndarray) -> list[np.ndarray]:
    """Group item positions by time step, starting from the second item of each sequence."""
    lengths = np.diff(bounds)
    time_steps = concat_ranges(np.zeros_like(lengths), lengths)
    return np.split(
        np.argsort(time_steps, kind="stable"), np.cumsum(np.bincount(time_steps))
    )[1:-1]


def viterbi(
    scores: np.ndarray, transition: np.ndarray, steps: list[np.ndarray]
) -> np.ndarray:
    """Return the highest-scoring state path of each sequence. Ties go to the lower state."""
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, np.intp)
    for positions in steps:
        path_scores = best_scores[positions - 1, :, None] + transition
        backpointers[positions] = path_scores.argmax(axis=1)
        best_scores[positions] += path_scores.max(axis=1)
    states = best_scores.argmax(axis=1)
    for positions in reversed(steps):
        states[positions - 1] = backpointers[positions, states[positions]]
    return states


def forward_backward(
    potentials: np.ndarray, transition: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal state probabilities and the expected transition counts."""
    transition_weights = np.exp(transition)
    belief = potentials / potentials.sum(axis=1, keepdims=True)
    for positions in steps:
        joint = belief[positions - 1] @ transition_weights * belief[positions]
        belief[positions] = joint / joint.sum(axis=1, keepdims=True)
    unweighted_counts = np.zeros_like(transition_weights)
    for positions in reversed(steps):
        prev_belief = belief[positions - 1]
        correction = belief[positions] / (prev_belief @ transition_weights)
        unweighted_counts += prev_belief.T @ correction
        belief[positions - 1] = prev_belief * (correction @ transition_weights.T)
    return belief, unweighted_counts * transition_weights
