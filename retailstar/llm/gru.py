"""A gated recurrent layer in numpy, for many sequences in step, with its gradient."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def forward(inputs: np.ndarray, weights: np.ndarray, state: np.ndarray, keep: bool = False):
    """States after each step, and with ``keep`` what ``backward`` needs.

    ``inputs`` (steps, sequences, 3 * size) already holds each step's input times its weights: for the
    update gate, the reset gate and the candidate.  ``weights`` (size, 3 * size) apply to the state.
    """
    size, states, kept = len(weights), np.empty((*inputs.shape[:2], len(weights)), np.float32), []
    for t, x in enumerate(inputs):
        recurrent = state @ weights
        gates = sigmoid(x[:, : 2 * size] + recurrent[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        candidate = np.tanh(x[:, 2 * size :] + reset * recurrent[:, 2 * size :])
        if keep:
            kept.append((state, update, reset, candidate, recurrent[:, 2 * size :]))
        state = states[t] = candidate + update * (state - candidate)
    return states, kept


def backward(gradient: np.ndarray, weights: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``inputs`` and ``weights`` from those of all states, back to the first step given."""
    size, inputs, total = len(weights), [None] * len(kept), np.zeros_like(weights)
    carried = 0
    for t in reversed(range(len(kept))):
        state, update, reset, candidate, recurrent = kept[t]
        d = gradient[t] + carried
        d_candidate = d * (1 - update) * (1 - candidate**2)
        d_update = d * (state - candidate) * update * (1 - update)
        d_reset = d_candidate * recurrent * reset * (1 - reset)
        inputs[t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_recurrent = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        total += state.T @ d_recurrent
        carried = d * update + d_recurrent @ weights.T
    return np.stack(inputs), total


class Adagrad:
    """Steps scaled by the size of past gradients; ``rows`` restricts a step to some rows of a table."""

    def __init__(self, rate: float):
        self.rate, self.past = rate, {}

    def step(self, name: str, values: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        past = self.past.setdefault(name, np.full_like(values, 1e-6))
        past[rows] += gradient**2
        values[rows] -= self.rate * gradient / np.sqrt(past[rows])


def add_rows(rows: np.ndarray, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the gradients of equal rows: (different rows, their sums)."""
    order = np.argsort(rows, kind="stable")
    different, first = np.unique(rows[order], return_index=True)
    return different, np.add.reduceat(gradient[order], first)
