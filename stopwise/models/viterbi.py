"""Viterbi decoding for left-to-right models, over a whole sequence or block by block.

A path adds the emission score ``gains[state, step]`` at each step and subtracts ``skip_cost`` per skipped state. A block
of steps acts on the best scores as a matrix in the (max, +) algebra. Blocks can therefore be reduced independently, and
their matrices then determine the boundary states of the best path in each block.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np


def _forward(
    gains: np.ndarray, skip_cost: float, openings: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run the forward pass, yielding each state's relative entry score and best path score at every step.

    ``openings[..., state]`` is the state's initial score. The score for remaining in a state is a difference of
    cumulative sums, so the recurrence loops over states and is vectorised over steps.
    """
    incoming = np.full((*openings.shape[:-1], gains.shape[-1]), -np.inf)
    for state, emissions in enumerate(gains):
        cumulative = np.cumsum(emissions, axis=-1)
        incoming[..., 0] = openings[..., state]
        entry_scores = incoming - cumulative + emissions
        best_scores = np.maximum.accumulate(entry_scores, axis=-1) + cumulative
        incoming[..., 1:] = np.maximum(
            incoming[..., 1:] - skip_cost, best_scores[..., :-1]
        )
        yield entry_scores, best_scores


def _transition_scores(num_states: int, skip_cost: float) -> np.ndarray:
    """Return the matrix of single-step transition scores, indexed by [from_state, to_state]."""
    state_delta = np.arange(num_states) - np.arange(num_states)[:, None]
    return np.where(
        state_delta < 0, -np.inf, -skip_cost * np.maximum(state_delta - 1, 0)
    )


def best_path(
    gains: np.ndarray, skip_cost: float, ends: Sequence[int] | None = None
) -> tuple[float, np.ndarray]:
    """Return the score and states of the best non-decreasing state sequence.

    ``ends`` fixes the state before the first step and the state at the last step. By default both are unconstrained.
    """
    scores, paths = best_paths(
        gains[:, None], np.array([gains.shape[1]]), skip_cost, [ends]
    )
    return float(scores[0]), paths[0]


def best_paths(
    gains: np.ndarray,
    lengths: np.ndarray,
    skip_cost: float,
    ends: Sequence[Sequence[int] | None],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``best_path`` for every track in ``gains[state, track, step]``, ignoring steps past a track's length."""
    states, tracks, steps = map(np.arange, gains.shape)
    initial_states, final_states = np.array(
        [(-1, -1) if pair is None else pair for pair in ends]
    ).T
    initial_scores = np.zeros((len(tracks), len(states)))
    if (is_constrained := initial_states >= 0).any():
        initial_scores[is_constrained] = _transition_scores(len(states), skip_cost)[
            initial_states[is_constrained]
        ]
    entry_scores, best_scores = map(
        np.array, zip(*_forward(gains, skip_cost, initial_scores), strict=True)
    )
    state, end = (
        np.where(
            is_constrained,
            final_states,
            best_scores[:, tracks, lengths - 1].argmax(axis=0),
        ),
        lengths,
    )
    scores = best_scores[state, tracks, end - 1]
    entered_states = np.zeros(gains.shape[1:], dtype=int)
    while len(tracks):
        start = np.where(
            steps < end[:, None], entry_scores[state, tracks], -np.inf
        ).argmax(axis=1)
        entered_states[tracks, start] = state
        tracks, state, end = (values[start > 0] for values in (tracks, state, start))
        predecessor_scores = best_scores[:, tracks, end - 1].T + skip_cost * states
        state = np.where(states < state[:, None], predecessor_scores, -np.inf).argmax(
            axis=1
        )
    return scores, np.maximum.accumulate(entered_states, axis=1)


def block_matrix(gains: np.ndarray, skip_cost: float) -> np.ndarray:
    """Return the matrix of best scores from each state before a block to each state at its last step."""
    return np.array(
        [
            scores[:, -1]
            for _, scores in _forward(
                gains, skip_cost, _transition_scores(len(gains), skip_cost)
            )
        ]
    ).T


def chain_matrices(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the (max, +) product of the matrices of consecutive blocks."""
    return reduce(
        lambda acc, matrix: np.array(
            [(row[:, None] + matrix).max(axis=0) for row in acc]
        ),
        matrices,
    )


def block_ends(
    matrices: Sequence[np.ndarray], ends: Sequence[int] | None = None
) -> list[tuple[int, int]]:
    """Return the best path's boundary states for each consecutive block, given the ``ends`` of the whole path."""
    states = np.arange(len(matrices[0]))
    scores = [
        (
            np.zeros(len(states))
            if ends is None
            else np.where(states == ends[0], 0, -np.inf)
        )
    ]
    for matrix in matrices:
        scores.append((scores[-1][:, None] + matrix).max(axis=0))
    boundary_states = [int(scores[-1].argmax()) if ends is None else ends[1]]
    for prev_scores, matrix in zip(scores[-2::-1], matrices[::-1], strict=True):
        boundary_states.append(
            int((prev_scores + matrix[:, boundary_states[-1]]).argmax())
        )
    return list(zip(boundary_states[:0:-1], boundary_states[-2::-1], strict=True))
