"""Character-level BiLSTM-CRF (Lample et al., 2016): forward pass, decoding and gradients.

Windows of equal length are batched together. The batch is the last axis of every array, so each gate is one
contiguous block. Tags follow the BIO scheme: 0 is outside, and kind n uses 2n + 1 for begin and 2n + 2 for inside.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# ASCII plus one out-of-vocabulary ID for all other characters.
VOCAB_SIZE = 129

# Gates saturate just below 1, so cell states level off within a training window and can't drift in longer ones.
_HALF_OPEN = 0.48


class Weights(NamedTuple):
    """Model weights. ``gates`` and ``output`` have one matrix per direction, bias last. Transitions are ``[from, to]``."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray


def encode_text(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), VOCAB_SIZE - 1
    ).astype(np.uint8)


def init_weights(
    num_tags: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
) -> Weights:
    gates = rng.normal(
        0,
        (embed_dim + hidden_dim) ** -0.5,
        (2, 4 * hidden_dim, embed_dim + hidden_dim + 1),
    )
    gates[:, hidden_dim : 2 * hidden_dim, -1] = 1
    output = rng.normal(0, 0.1, (2, num_tags, hidden_dim + 1))
    output[:, 0, -1] = 1
    params = (
        rng.normal(0, 0.3, (embed_dim, VOCAB_SIZE)),
        gates,
        output,
        np.zeros((num_tags, num_tags)),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def compute_emission_scores(
    weights: Weights, char_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute ``(position, tag, window)`` emission scores from ``(position, window)`` character IDs.

    If given, ``cache`` collects the activations needed for backpropagation. The input, forget and output gates
    implement their sigmoid as a shifted and scaled tanh, so a single tanh call covers all four gates.
    """
    (seq_len, batch_size), embed_dim, hidden_dim = (
        char_ids.shape,
        len(weights.embedding),
        weights.gates.shape[1] // 4,
    )
    state = np.zeros((2, embed_dim + hidden_dim + 1, batch_size), np.float32)
    cell = np.zeros((2, hidden_dim, batch_size), np.float32)
    state[:, -1] = 1
    gates = np.empty((2, 4 * hidden_dim, batch_size), np.float32)
    buffer = np.empty_like(cell)
    sigmoids, (input_gate, forget_gate, output_gate, candidate) = gates[
        :, : 3 * hidden_dim
    ], np.split(gates, 4, axis=1)
    scores = np.zeros((seq_len, len(weights.transitions), batch_size), np.float32)
    for step in range(seq_len):
        positions = (step, seq_len - 1 - step)
        for direction, pos in enumerate(positions):
            weights.embedding.take(
                char_ids[pos], axis=1, out=state[direction, :embed_dim], mode="wrap"
            )
        np.tanh(np.matmul(weights.gates, state, out=gates), out=gates)
        sigmoids *= _HALF_OPEN
        sigmoids += _HALF_OPEN
        if cache is not None:
            cache.append((state.copy(), gates.copy(), cell.copy()))
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=buffer)
        np.multiply(output_gate, np.tanh(cell, out=buffer), out=state[:, embed_dim:-1])
        for pos, emissions in zip(positions, weights.output @ state[:, embed_dim:]):
            scores[pos] += emissions
    return scores


def decode_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path of each window as a ``(position, window)`` array.

    Scores are relative to the all-outside path. Only windows whose best path scores higher need backtracking.
    """
    tiled_transitions = _tile_transitions(
        transitions - transitions[0, 0], scores.shape[2]
    )
    best_scores = scores[0] - scores[0, 0]
    for emissions in scores[1:]:
        best_scores = (best_scores + tiled_transitions).max(axis=1) + (
            emissions - emissions[0]
        )
    has_spans = best_scores.max(axis=0) > 0
    tags = np.zeros((len(scores), scores.shape[2]), np.uint8)
    if has_spans.any():
        tags[:, has_spans] = _viterbi(
            np.ascontiguousarray(scores[:, :, has_spans]), transitions
        )
    return tags


def compute_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> Weights:
    """Compute the gradients of the negative log-likelihood of the tags, summed over the batch."""
    cache = []
    d_scores, d_transitions = _crf_gradients(
        compute_emission_scores(weights, char_ids, cache), weights.transitions, tags
    )
    grads = Weights(*map(np.zeros_like, weights[:3]), d_transitions)
    embed_dim = len(weights.embedding)
    d_hidden = 0
    d_cell = 0
    d_input = np.zeros((embed_dim, *char_ids.shape), np.float32)
    for step, (state, gates, prev_cell) in reversed([*enumerate(cache)]):
        positions = [step, len(cache) - 1 - step]
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            2, 4, *prev_cell.shape[1:]
        ).swapaxes(0, 1)
        cell_tanh = np.tanh(prev_cell * forget_gate + input_gate * candidate)
        d_emissions = d_scores[positions]
        grads.output[:] += (
            d_emissions
            @ np.concatenate([output_gate * cell_tanh, state[:, -1:]], axis=1).mT
        )
        d_hidden = d_hidden + weights.output[..., :-1].mT @ d_emissions
        d_cell = d_cell + d_hidden * output_gate * (1 - cell_tanh**2)
        d_sigmoids = np.concatenate(
            [d_cell * candidate, d_cell * prev_cell, d_hidden * cell_tanh], axis=1
        )
        sigmoids = gates[:, : d_sigmoids.shape[1]]
        d_sigmoids *= sigmoids * (2 - sigmoids / _HALF_OPEN)
        d_preactivations = np.concatenate(
            [d_sigmoids, d_cell * input_gate * (1 - candidate**2)], axis=1
        )
        grads.gates[:] += d_preactivations @ state.mT
        d_state = weights.gates.mT @ d_preactivations
        d_hidden = d_state[:, embed_dim:-1]
        d_cell = d_cell * forget_gate
        for direction, pos in enumerate(positions):
            d_input[:, pos] += d_state[direction, :embed_dim]
    grads.embedding[:] = [
        np.bincount(char_ids.ravel(), d_feature.ravel(), VOCAB_SIZE)
        for d_feature in d_input
    ]
    return grads


def _tile_transitions(transitions: np.ndarray, batch_size: int) -> np.ndarray:
    """Repeat the transposed transition matrix per window, which NumPy adds much faster than a broadcast array."""
    return np.repeat(transitions.T[:, :, None], batch_size, axis=2)


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    best_scores = scores.copy()
    tiled_transitions = _tile_transitions(transitions, scores.shape[2])
    for pos in range(1, len(best_scores)):
        best_scores[pos] += (best_scores[pos - 1] + tiled_transitions).max(axis=1)
    tags = [best_scores[-1].argmax(axis=0)]
    for prev_scores in best_scores[-2::-1]:
        tags.append((prev_scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.array(tags[::-1])


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using the scaled forward-backward algorithm."""
    exp_scores = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for pos in range(len(exp_scores)):
        if pos:
            forward[pos] *= exp_transitions.T @ forward[pos - 1]
        scale = forward[pos].sum(axis=0)
        forward[pos] /= scale
        exp_scores[pos] /= scale
    for pos in range(len(exp_scores) - 1, 0, -1):
        backward[pos - 1] = exp_transitions @ (exp_scores[pos] * backward[pos])
    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    d_transitions = (
        exp_transitions * (forward[:-1] @ (exp_scores * backward)[1:].mT)
        - observed[:-1] @ observed[1:].mT
    )
    return (forward * backward - observed).astype(np.float32), d_transitions.sum(
        axis=0
    ).astype(np.float32)
