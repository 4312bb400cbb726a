"""A stacked LSTM with a sigmoid head that predicts the next scaled row from a window of rows.

Weights are stored as one flat array. For each layer it holds the input matrix, the recurrent matrix
and two bias vectors, with gate blocks ordered input, forget, candidate, output; the head's matrix
and bias come last. At run time, each layer is fused into one matrix that multiplies
``[input; hidden; 1; 1]``, so a time step costs a single matrix multiplication.

Series values are channel-major here: shape ``(channels, rows)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Windows per prediction batch; small enough for a step's gates to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class NetworkShape:
    """The dimensions of a network."""

    n_channels: int
    hidden_size: int
    n_layers: int

    @property
    def matrices(self) -> list[tuple[int, int]]:
        """The shape of each fused layer matrix, followed by the shape of the head."""
        hidden = self.hidden_size
        input_sizes = [self.n_channels] + [hidden] * (self.n_layers - 1)
        return [(4 * hidden, n + hidden + 2) for n in input_sizes] + [
            (self.n_channels, hidden + 1)
        ]

    @property
    def n_params(self) -> int:
        return sum(rows * columns for rows, columns in self.matrices)

    def split(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat array, or each row of a stack, into views of the layer and head matrices."""
        views, start = [], 0
        for rows, columns in self.matrices:
            entries = flat[..., start : start + rows * columns]
            views.append(entries.reshape(*flat.shape[:-1], rows, columns))
            start += rows * columns
        return views

    def fuse(self, weights: np.ndarray) -> np.ndarray:
        """Reorder stored weights into fused matrices with the output gate first."""
        hidden, fused = self.hidden_size, []
        *layers, head = self.split(weights)
        for layer in layers:
            matrix = _hstack_flat_matrices(
                layer, [layer.shape[1] - hidden - 2, hidden, 1, 1]
            )
            fused += [matrix[3 * hidden :], matrix[: 3 * hidden]]
        fused.append(_hstack_flat_matrices(head, [hidden, 1]))
        return np.concatenate(fused, axis=None)


def _hstack_flat_matrices(block: np.ndarray, widths: Sequence[int]) -> np.ndarray:
    """Horizontally stack row-major matrices of the given widths stored in order in ``block``."""
    flat = block.ravel()
    rows = len(block)
    parts = []
    start = 0
    for width in widths:
        parts.append(flat[start : start + rows * width].reshape(rows, width))
        start += rows * width
    return np.concatenate(parts, axis=1)


def gate_exponents(hidden_size: int, dtype: np.dtype) -> np.ndarray:
    """Return row scale factors that let all gates share one ``exp`` call.

    Uses the identity tanh(x) = 2 / (1 + exp(-2x)) - 1.
    """
    return np.repeat(np.array([-1, -1, -1, -2], dtype), hidden_size)[:, None]


class Network:
    """An LSTM network whose ``layers`` and ``head`` are views into the flat ``parameters``."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape = shape
        self.parameters = parameters
        *self.layers, self.head = shape.split(parameters)

    @classmethod
    def from_weights(cls, shape: NetworkShape, weights: np.ndarray) -> Network:
        """Load stored weights, cast to float64."""
        return cls(shape, shape.fuse(np.asarray(weights, np.float64)))

    @classmethod
    def random(cls, shape: NetworkShape, rng: np.random.Generator) -> Network:
        """Initialize a float32 network with weights uniform in +/- 1 / sqrt(hidden_size)."""
        bound = shape.hidden_size**-0.5
        return cls(shape, rng.uniform(-bound, bound, shape.n_params).astype(np.float32))

    def weights(self) -> np.ndarray:
        """Return the parameters in storage order."""
        stored = np.empty_like(self.parameters)
        stored[self.shape.fuse(np.arange(len(stored)))] = self.parameters
        return stored

    def predict(self, values: np.ndarray, window: int) -> np.ndarray:
        """Predict every row of ``values`` that has ``window`` preceding rows."""
        n_windows = max(values.shape[1] - window, 0)
        predicted = np.empty((len(values), n_windows))
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            stop = min(start + _WINDOW_BATCH_SIZE, n_windows)
            state = _LstmState([self], 1, stop - start)
            for offset in range(window):
                hidden = state.step(values[:, start + offset : stop + offset])
            predicted[:, start:stop] = state.read_out(hidden)[0]
        return predicted


def forecast_recursive(
    networks: Sequence[Network],
    windows: np.ndarray,
    horizon: int,
    overrides: np.ndarray | None = None,
) -> np.ndarray:
    """Forecast ``horizon`` rows after each window, feeding every prediction back as input.

    ``windows`` has shape ``(count, channels, window)``; ``networks`` holds one network per window,
    or a single shared one. Each forecast step processes its full sliding window from a zero state.
    All windows that contain a row process it in parallel, each in its own state slot, which takes
    ``window + horizon - 1`` sequential steps instead of ``window * horizon``.

    ``overrides`` has shape ``(count, channels)``. Its non-NaN entries replace the predicted values.
    """
    count, n_channels, window = windows.shape
    rows = np.concatenate([windows, np.empty((count, n_channels, horizon))], axis=2)
    state = _LstmState(networks, count, min(window, horizon))
    for position in range(window + horizon - 1):
        if position < horizon:
            state.reset(position % window)
        hidden = state.step(rows[:, :, position, None])
        if position >= window - 1:
            finished_slot = (position + 1) % window
            rows[:, :, position + 1, None] = state.read_out(
                hidden[:, :, finished_slot, None]
            )
            if overrides is not None:
                np.copyto(
                    rows[:, :, position + 1], overrides, where=~np.isnan(overrides)
                )
    return rows[:, :, window:]


def _sigmoid_of_negated(neg_logits: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(neg_logits)) in place."""
    with np.errstate(over="ignore"):
        np.exp(neg_logits, out=neg_logits)
    neg_logits += 1.0
    return np.divide(1.0, neg_logits, out=neg_logits)


class _LstmState:
    """Running LSTM state for ``count`` groups of ``n_slots`` windows. No history is retained."""

    def __init__(self, networks: Sequence[Network], count: int, n_slots: int):
        self.hidden_size = size = networks[0].shape.hidden_size
        exponents = gate_exponents(size, np.float64)
        self.layers = [
            np.stack(weights) * exponents
            for weights in zip(*(n.layers for n in networks))
        ]
        self.head = -np.stack([network.head for network in networks])
        self.inputs = [
            np.ones((count, layer.shape[2], n_slots)) for layer in self.layers
        ]
        self.hidden = [stacked[:, -size - 2 : -2] for stacked in self.inputs]
        self.memory = [np.empty((count, size, n_slots)) for _ in self.layers]
        self.reset(slice(None))

    def reset(self, slot: int | slice) -> None:
        for state in self.hidden + self.memory:
            state[:, :, slot] = 0.0

    def step(self, row: np.ndarray) -> np.ndarray:
        """Feed one row to every slot and return the top layer's hidden state."""
        size = self.hidden_size
        for layer, stacked, hidden, cell in zip(
            self.layers, self.inputs, self.hidden, self.memory
        ):
            stacked[:, : -size - 2] = row
            gates = _sigmoid_of_negated(layer @ stacked)
            out_gate, in_gate, forget_gate, candidate = gates.reshape(
                len(gates), 4, size, -1
            ).swapaxes(0, 1)
            cell *= forget_gate
            cell += in_gate * (2.0 * candidate - 1.0)
            row = np.multiply(
                out_gate, 2.0 * _sigmoid_of_negated(-2.0 * cell) - 1.0, out=hidden
            )
        return row

    def read_out(self, hidden: np.ndarray) -> np.ndarray:
        return _sigmoid_of_negated(self.head[:, :, :-1] @ hidden + self.head[:, :, -1:])
