"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised over many sequences.

Sequences are concatenated and delimited by offsets. Each token has one feature per feature template, so the features
form an integer matrix with one row per template and one column per token.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from gaugebook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)

_FORBIDDEN_SCORE = -100.0
_SWEEP_SPACING = 128


class Crf(NamedTuple):
    """CRF weights: emission scores per feature and label, transition scores per label pair, and start scores."""

    emissions: np.ndarray
    transitions: np.ndarray
    starts: np.ndarray


def train(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    allowed_transitions: np.ndarray,
    n_epochs: int = 4,
    batch_size: int = 64,
    learning_rate: float = 0.5,
    l2_penalty: float = 1e-3,
    margin: float = 2.0,
) -> Crf:
    """Train a CRF by maximising the L2-regularised log-likelihood with AdaGrad on random mini-batches of sequences.

    ``allowed_transitions[a, b]`` is true if label b can follow label a. Each sequence starts as if preceded by label 0.
    ``margin`` is subtracted from the true labels' scores during training, so they end up leading by about that much.
    """
    constraints = np.where(allowed_transitions, 0.0, _FORBIDDEN_SCORE)
    weights = [np.zeros((n_features, len(constraints))), np.zeros_like(constraints)]
    squared_grad_sums = [np.full_like(values, 1e-2) for values in weights]
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    for _ in range(n_epochs):
        order = rng.permutation(np.flatnonzero(lengths))
        for batch_start in range(0, len(order), batch_size):
            batch = order[batch_start : batch_start + batch_size]
            tokens = expand_ranges(offsets[batch], lengths[batch])
            model = Crf(weights[0], weights[1] + constraints, constraints[0])
            grads = compute_gradients(
                model,
                features[:, tokens],
                labels[tokens],
                lengths_to_offsets(lengths[batch]),
                margin,
            )
            for values, squared_grad_sum, grad in zip(
                weights, squared_grad_sums, grads, strict=True
            ):
                grad += l2_penalty * values
                squared_grad_sum += grad**2
                values -= learning_rate * grad / np.sqrt(squared_grad_sum)
    return Crf(
        *(
            values.astype(np.float32)
            for values in (weights[0], weights[1] + constraints, constraints[0])
        )
    )


def compute_gradients(
    model: Crf,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    margin: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the emission and transition gradients of the negative log-likelihood using forward-backward."""
    token_order, step_offsets = _order_by_time_step(offsets)
    features, labels = features[:, token_order], labels[token_order]
    scores = _compute_emission_scores(model, features)
    scores[np.arange(len(labels)), labels] -= margin
    emission_factors = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_factors = np.exp(model.transitions)
    forward = _normalize_rows(emission_factors * np.exp(model.starts))
    backward = np.ones_like(emission_factors)
    for prev, curr in _iter_adjacent_steps(step_offsets):
        forward[curr] = _normalize_rows(
            forward[prev] @ transition_factors * emission_factors[curr]
        )
    transition_grad = np.zeros_like(transition_factors)
    for prev, curr in reversed(list(_iter_adjacent_steps(step_offsets))):
        weighted_backward = _normalize_rows(emission_factors[curr] * backward[curr])
        backward[prev] = weighted_backward @ transition_factors.T
        totals = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
        transition_grad += transition_factors * (
            (forward[prev] / totals).T @ weighted_backward
        )
        np.subtract.at(transition_grad, (labels[prev], labels[curr]), 1)
    errors = _normalize_rows(forward * backward)
    errors[np.arange(len(labels)), labels] -= 1
    n_templates = len(features)
    n_features = len(model.emissions)
    emission_grads = [
        np.bincount(features.ravel(), np.tile(error, n_templates), n_features)
        for error in errors.T
    ]
    return np.column_stack(emission_grads), transition_grad


def viterbi(
    model: Crf, features: np.ndarray | Iterable[np.ndarray], offsets: np.ndarray
) -> np.ndarray:
    """Return the labels on the most likely path through each sequence, for sequences of any length.

    ``features`` may be an iterable of consecutive token blocks; scores carry over between blocks. Within a block, many
    sweeps start in parallel from placeholder values. Each continues, overwriting the results of the sweeps ahead of it,
    until its values stop changing. The result is identical to a single sequential sweep but takes far fewer steps.
    """
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True
    # No sweep can produce these sentinel values, so none stops at an unvisited token.
    trellis = np.ones((offsets[-1], len(model.starts)), model.emissions.dtype)
    labels = np.full(offsets[-1], -1)
    blocks, block_start = [], 0
    for block_features in [features] if isinstance(features, np.ndarray) else features:
        blocks.append(slice(block_start, block_start + block_features.shape[1]))
        _viterbi_forward(
            model,
            _compute_emission_scores(model, block_features),
            is_boundary,
            blocks[-1],
            trellis,
        )
        block_start = blocks[-1].stop
    for block in reversed(blocks):
        _viterbi_backtrack(model, trellis, is_boundary, block, labels)
    return labels


def _viterbi_forward(
    model: Crf,
    scores: np.ndarray,
    is_boundary: np.ndarray,
    block: slice,
    trellis: np.ndarray,
) -> None:
    """Fill a block of ``trellis`` with the best path score per token and label, minus each token's maximum."""
    positions = np.arange(block.start, block.stop, _SWEEP_SPACING)
    while len(positions):
        prev_scores = np.ascontiguousarray(trellis.take(positions - 1, axis=0).T)
        curr_scores = (prev_scores[:, None] + model.transitions[:, :, None]).max(axis=0)
        curr_scores[:, is_boundary[positions]] = model.starts[:, None]
        curr_scores += scores.take(positions - block.start, axis=0).T
        curr_scores -= curr_scores.max(axis=0)
        is_changed = (curr_scores != trellis.take(positions, axis=0).T).any(axis=0)
        trellis[positions] = curr_scores.T
        positions = positions[is_changed & (positions + 1 < block.stop)] + 1


def _viterbi_backtrack(
    model: Crf,
    trellis: np.ndarray,
    is_boundary: np.ndarray,
    block: slice,
    labels: np.ndarray,
) -> None:
    """Fill a block of ``labels`` by backtracking from the end of each sequence. Later blocks must be filled first."""
    positions = np.arange(block.stop - 1, block.start - 1, -_SWEEP_SPACING)
    while len(positions):
        transition_scores = model.transitions.T[labels.take(positions + 1, mode="clip")]
        transition_scores[is_boundary[positions + 1]] = 0
        best_labels = (trellis.take(positions, axis=0) + transition_scores).argmax(
            axis=1
        )
        is_changed = best_labels != labels[positions]
        labels[positions] = best_labels
        positions = positions[is_changed & (positions > block.start)] - 1


def _compute_emission_scores(model: Crf, features: np.ndarray) -> np.ndarray:
    scores = model.emissions.take(features[0], axis=0)
    for template in features[1:]:
        scores += model.emissions.take(template, axis=0)
    return scores


def _order_by_time_step(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order tokens by time step, longest sequence first. Return the token order and the offset of each time step."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = lengths_to_offsets(n_active)
    return (
        offsets[longest_first][expand_ranges(np.zeros_like(n_active), n_active)]
        + offsets_to_segment_ids(step_offsets),
        step_offsets,
    )


def _iter_adjacent_steps(step_offsets: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield aligned (previous, current) token slices for each time step after the first."""
    bounds = step_offsets.tolist()
    for prev_start, start, stop in zip(bounds, bounds[1:], bounds[2:], strict=False):
        yield slice(prev_start, prev_start + stop - start), slice(start, stop)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
