"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that classifies every byte of a window.

With ``e`` the byte's embedding and ``h`` the hidden state, each direction computes::

    update, reset = gate(e + h U)        candidate = softsign(e + reset * (h U))        h += update * (candidate - h)

``gate`` is softsign rescaled to (0, 1). ``softsign`` and ``gate`` replace tanh and sigmoid, which would dominate
the runtime. Arrays are laid out as (gate, direction, window, unit).
"""

from typing import NamedTuple

import numpy as np

from cytotally.llm.adam import Adam

# Pads a window past the end of a text. This symbol has an embedding but no label.
PADDING = 256

_SYMBOLS = PADDING + 1
_BATCH, _RATE = 48, 0.05


class Network(NamedTuple):
    """GRU parameters. The backward direction's embeddings are stored after the forward direction's."""

    embeddings: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, units: int, num_labels: int, rng: np.random.Generator
    ) -> "Network":
        shapes = (
            (3, 2 * _SYMBOLS, units),
            (3, 2, units, units),
            (2, num_labels, units),
            (num_labels, 1),
        )
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def label(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return probabilities of shape (position, label, window) for symbols of shape (window, position).

        If ``tape`` is given, each step's activations are appended to it for backpropagation.
        """
        inputs = _bidirectional_indices(windows)
        state = np.zeros(
            (2, len(windows), self.recurrent.shape[-1]), self.recurrent.dtype
        )
        direction_logits = np.empty(
            (len(inputs), 2, len(self.bias), len(windows)), state.dtype
        )
        for step, symbols in enumerate(inputs):
            cell = self.embeddings.take(symbols, axis=1, mode="clip")
            hidden_proj = state @ self.recurrent
            gates, candidate = cell[:2], cell[2]
            gates += hidden_proj[:2]
            _activate_in_place(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            _activate_in_place(candidate)
            next_state = candidate - state
            next_state *= gates[0]
            next_state += state
            if tape is not None:
                tape.append((state, cell, hidden_proj[2], next_state))
            state = next_state
            np.matmul(self.readout, state.mT, out=direction_logits[step])
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Backpropagate through time the mean cross-entropy of each byte against its window's label."""
        tape = []
        valid_mask = (windows != PADDING).T[:, None, :]
        d_logits = self.label(windows, tape)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= valid_mask / valid_mask.sum()
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        grads = Network(*map(np.zeros_like, self))
        d_state, d_cells = 0, []
        for (
            state,
            (update, reset, candidate),
            hidden_proj,
            next_state,
        ), d_step_logits in zip(tape[::-1], d_direction_logits[::-1]):
            grads.readout[:] += d_step_logits @ next_state
            d_state = d_state + d_step_logits.mT @ self.readout
            d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
            d_gates = d_state * (candidate - state) * _gate_derivative(
                update
            ), d_candidate * hidden_proj * _gate_derivative(reset)
            d_cells.append(np.stack([*d_gates, d_candidate]))
            d_hidden_proj = np.stack([*d_gates, d_candidate * reset])
            grads.recurrent[:] += state.mT @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        units = self.recurrent.shape[-1]
        flat_indices = (
            _bidirectional_indices(windows)[..., None] * units + np.arange(units)
        ).ravel()
        for gate, d_gate in enumerate(np.stack(d_cells[::-1], axis=1)):
            grads.embeddings[gate] = np.bincount(
                flat_indices, d_gate.ravel(), 2 * _SYMBOLS * units
            ).reshape(-1, units)
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        return grads


def train(
    windows: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> Network:
    """Train a network on windows with 0-based labels, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = Network.untrained(units, len(label_counts), rng)
    optimizer = Adam(network)
    sample_weights = 1 / label_counts[labels]
    for step, batch in enumerate(
        rng.choice(
            len(labels), (steps, _BATCH), p=sample_weights / sample_weights.sum()
        )
    ):
        optimizer.step(
            network.gradient(windows[batch], labels[batch]), _RATE * (1 - step / steps)
        )
    return network


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices of shape (step, direction, window)."""
    symbols = windows.T.astype(np.intp, order="C")
    return np.stack([symbols, symbols[::-1] + _SYMBOLS], axis=1)


def _activate_in_place(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2
