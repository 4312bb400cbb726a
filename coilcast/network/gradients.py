"""Backpropagation through time and the Adam update (Kingma and Ba, 2015).

This is the training hot path, so buffers and their per-step views are allocated once per batch size
and every operation runs in place. The activations of a full batch exceed a core's cache, so all
steps and layers share one small workspace. Only the values needed by the backward pass are saved,
and each is written once and read once. Matrix multiplications are split into chunks small enough
for BLAS to skip repacking their operands.

For a small batch or network, NumPy call overhead outweighs the arithmetic. Several networks can
therefore concatenate their batches in the same buffers to amortize it. Each network still has its
own matrix multiplications, so its gradient is bit-identical to the one it would get on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from coilcast.network.lstm import Network, NetworkShape, gate_exponents

# Adam's decay rates for the two moments, and the epsilon added to the denominator.
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8

# Cache line size in bytes, and the number of float32 values per cache line.
_CACHE_LINE, _LANES = 64, 16

# Largest matmul, in scalar multiplications, for which OpenBLAS does not repack the operands.
_SMALL_MATMUL_THRESHOLD = 1_000_000

# NumPy copies broadcast operands through its ufunc buffer if their rows are shorter than the buffer.
# The rows of a single network's batch are shorter than the default buffer size.
_UFUNC_BUFFER_SIZE = 512

# The left operand, right operand and output of a batched matmul.
_MatmulArgs = tuple[np.ndarray, np.ndarray, np.ndarray]


def adam_update(
    parameters: np.ndarray,
    moments: np.ndarray,
    gradient: np.ndarray,
    step: int,
    lr: float,
) -> None:
    """Apply Adam update ``step`` (1-based) in place to ``parameters`` and both ``moments`` rows."""
    first_moment, second_moment = moments
    delta = gradient - first_moment
    delta *= 1 - _BETA_1
    first_moment += delta
    np.multiply(gradient, gradient, out=delta)
    delta -= second_moment
    delta *= 1 - _BETA_2
    second_moment += delta
    denominator = second_moment / (1 - _BETA_2**step)
    np.sqrt(denominator, out=denominator)
    denominator += _EPSILON
    np.multiply(first_moment, lr / (1 - _BETA_1**step), out=delta)
    delta /= denominator
    parameters -= delta


class Objective:
    """One-step-ahead mean squared error of a network over selected rows of ``values``."""

    def __init__(self, network: Network, values: np.ndarray, window: int):
        self.values = values.astype(network.parameters.dtype, copy=False)
        self.team = StackedObjective(network.shape, network.parameters[None], window)

    def __call__(self, label_indices: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and gradient for a batch. The next call overwrites the gradient array."""
        [loss], [gradient] = self.team(self.values, [label_indices])
        return loss, gradient


def padded_size(n_samples: int) -> int:
    """Return the buffer columns a batch occupies, rounded up to a multiple of ``_LANES``."""
    return n_samples + -n_samples % _LANES


class StackedObjective:
    """``Objective`` for several networks of the same shape, one per row of ``parameters``."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray, window: int):
        self.hidden_size = shape.hidden_size
        self.lags = np.arange(-window, 0)[:, None]
        self.gradients = aligned_rows(parameters.shape, parameters.dtype)
        *self.layers, self.head = shape.split(parameters)
        *self.d_layers, self.d_head = shape.split(self.gradients)
        self.buffers: dict[tuple[int, ...], tuple[_Workspace, list[_Tape]]] = {}

    def __call__(
        self, values: np.ndarray, batches: Sequence[np.ndarray]
    ) -> tuple[list[float], np.ndarray]:
        """Return losses and gradients for the leading networks, one per batch of label indices."""
        batch_sizes = [len(batch) for batch in batches]
        workspace, tapes = self._buffers_for(tuple(map(padded_size, batch_sizes)))
        # Pad each row to a cache line by repeating a label. Padding is masked out of the loss.
        for label_indices, batch, size in zip(
            workspace.own_labels, batches, batch_sizes
        ):
            label_indices[:size], label_indices[size:] = batch, batch[0]
        sequence = values.take(workspace.labels + self.lags, axis=1).swapaxes(0, 1)
        targets = values.take(workspace.labels, axis=1)
        losses = []

        # Exiting this context also restores the ufunc buffer size.
        with np.errstate(over="ignore"):
            np.setbufsize(_UFUNC_BUFFER_SIZE)
            for tape in tapes:
                sequence = tape.forward(sequence)
            for group in workspace.groups:
                losses += self._read_out(
                    group, sequence[-1], targets, batch_sizes[group.networks]
                )
            for tape in reversed(tapes):
                tape.backward(
                    from_all_steps=tape is not tapes[-1], to_inputs=tape is not tapes[0]
                )
        return losses, self.gradients[: len(batches)]

    def _buffers_for(self, widths: tuple[int, ...]) -> tuple[_Workspace, list[_Tape]]:
        if widths not in self.buffers:
            workspace = _Workspace(
                len(self.lags), self.hidden_size, widths, self.head.dtype
            )
            layers = zip(self.layers, self.d_layers)
            count = len(widths)
            tapes = [
                _Tape(layer[:count], d_layer[:count], workspace)
                for layer, d_layer in layers
            ]
            self.buffers[widths] = workspace, tapes
        return self.buffers[widths]

    def _read_out(
        self,
        group: _NetworkGroup,
        last_hidden: np.ndarray,
        targets: np.ndarray,
        sizes: Sequence[int],
    ) -> list[float]:
        """Return a group's losses and backpropagate through its heads.

        Fills the head gradients and overwrites ``last_hidden`` with its gradient.
        """
        head = self.head[group.networks]
        d_head = self.d_head[group.networks]
        weights = head[..., :-1]
        hidden = np.ascontiguousarray(group.view(last_hidden))
        predicted = 1 / (1 + np.exp(-(weights @ hidden + head[..., -1:])))
        errors = np.subtract(predicted, group.view(targets), order="C")
        losses = []
        scales = np.empty((len(sizes), 1, 1), errors.dtype)
        for error, scale, size in zip(errors, scales, sizes):
            n_errors = len(error) * size
            error[:, size:], scale[:] = 0, 2 / n_errors
            losses.append(float(np.vdot(error, error)) / n_errors)

        d_logits = errors * predicted * (1 - predicted) * scales
        d_head[..., :-1], d_head[..., -1] = d_logits @ hidden.mT, d_logits.sum(axis=2)
        group.view(last_hidden)[:] = weights.mT @ d_logits
        return losses


class _NetworkGroup(NamedTuple):
    """Consecutive networks with the same padded batch width, which can share a batched matmul."""

    networks: slice
    columns: slice
    width: int

    def view(self, buffer: np.ndarray) -> np.ndarray:
        """Return a view of the group's columns of ``buffer``, with one matrix per network."""
        return (
            buffer[:, self.columns].reshape(len(buffer), -1, self.width).swapaxes(0, 1)
        )


def _group_by_batch_width(widths: Sequence[int]) -> Iterator[_NetworkGroup]:
    network = column = 0
    for width, group in groupby(widths):
        count = len(list(group))
        yield _NetworkGroup(
            slice(network, network + count),
            slice(column, column + count * width),
            width,
        )
        network = network + count
        column = column + count * width


class _Workspace:
    """Scratch buffers shared by all time steps and layers.

    The networks' batches are concatenated along the last axis. A ``d_`` prefix denotes the gradient
    of the loss with respect to the named value.
    """

    def __init__(self, n_steps: int, size: int, widths: Sequence[int], dtype: np.dtype):
        self.groups = list(_group_by_batch_width(widths))
        n_columns = sum(widths)
        self.labels = np.zeros(n_columns, np.intp)
        self.own_labels = np.split(self.labels, np.cumsum(widths)[:-1])
        # Passed between layers: hidden states in the forward pass, gradients in the backward pass.
        self.sequence = _aligned_zeros((n_steps, size, n_columns), dtype)
        self.one = np.array(1, dtype)
        self.two = np.array(2, dtype)

        # The three gates and the raw candidate, the values the gates multiply, and their products.
        scratch = _aligned_zeros((10, size, n_columns), dtype)
        self.gates, self.gated, self.terms = np.split(scratch, [4, 7])
        self.sigmoids = scratch[:3]
        self.output, self.input, self.forget, self.raw_candidate = self.gates
        self.squashed, self.candidate, self.memory = self.gated
        self.hidden, self.admitted, self.kept = self.terms
        self.input_and_forget, self.candidate_and_memory = (
            self.sigmoids[1:],
            self.gated[1:],
        )
        self.memory_terms, self.tanh_terms = self.terms[1:], self.terms[:2]
        self.tanhs = self.gated[:2]

        # The backward pass reuses the same buffer.
        self.via_hidden = scratch[:2]
        self.via_memory = scratch[2:6]
        self.d_gates = scratch[1:5]
        self.d_memory_via_hidden = scratch[0]
        self.d_memory_via_next, self.d_memory, self.d_hidden = scratch[5:8]

    def activate(self) -> None:
        """Compute the new cell and hidden states from the scaled pre-activations in ``gates``."""
        np.exp(self.gates, out=self.gates)
        self.gates += self.one
        np.divide(self.one, self.sigmoids, out=self.sigmoids)
        np.divide(self.two, self.raw_candidate, out=self.candidate)
        self.candidate -= self.one
        np.multiply(
            self.input_and_forget, self.candidate_and_memory, out=self.memory_terms
        )
        np.add(self.admitted, self.kept, out=self.memory)
        np.tanh(self.memory, out=self.squashed)
        np.multiply(self.output, self.squashed, out=self.hidden)

    def keep_slopes(self, step: _StepViews) -> None:
        """Save the local derivatives, which do not depend on later steps, in ``step``."""
        self.tanhs *= self.tanh_terms
        np.subtract(self.output, self.squashed, out=step.squash_slope)
        np.subtract(self.input, self.candidate, out=step.candidate_slope)
        step.retention[:] = self.forget
        np.subtract(self.one, self.sigmoids, out=self.sigmoids)
        np.multiply(self.sigmoids, self.terms, out=step.gate_slopes)

    def apply_slopes(self, step: _StepViews) -> None:
        """Compute ``d_gates`` from ``d_hidden`` and backpropagate the cell state by one step."""
        np.multiply(step.hidden_slopes, self.d_hidden, out=self.via_hidden)
        np.add(self.d_memory_via_next, self.d_memory_via_hidden, out=self.d_memory)
        np.multiply(step.memory_slopes, self.d_memory, out=self.via_memory)


class _Tape:
    """Forward-pass values saved for backpropagation through one layer of each network."""

    def __init__(
        self, weights: np.ndarray, d_weights: np.ndarray, workspace: _Workspace
    ):
        n_steps, hidden_size, n_columns = workspace.sequence.shape
        width, dtype = weights.shape[2], weights.dtype
        self.matrices = weights
        self.d_matrices = d_weights
        self.space = workspace
        self.exponents = gate_exponents(hidden_size, dtype) * np.ones(width, dtype)
        self.scaled, self.d_total = _aligned_zeros((2, *weights.shape), dtype)
        # The backward pass does not need the scaled weights, so per-step gradients reuse the buffer.
        self.d_in_step = self.scaled

        # Operand of the fused weight matrix: the input, previous hidden state and two bias rows.
        self.stacked = _aligned_zeros((width, n_columns), dtype)
        self.inputs, self.last_hidden, ones = np.split(
            self.stacked, [-hidden_size - 2, -2]
        )
        ones[:] = 1
        saved_inputs = aligned_rows((n_steps, n_columns, width), dtype)
        local_grads = _aligned_zeros((n_steps, 6, hidden_size, n_columns), dtype)
        self.steps = [
            _StepViews(*views)
            for views in zip(workspace.sequence, saved_inputs, local_grads)
        ]

        self.to_gates: list[_MatmulArgs] = []
        self.to_hidden: list[_MatmulArgs] = []
        for group in workspace.groups:
            self._add_products(group)

    def _add_products(self, group: _NetworkGroup) -> None:
        workspace = self.space
        transposed = self.matrices[group.networks].mT
        (n_networks, width, n_rows), n_inputs = transposed.shape, len(self.inputs)
        n_chunks = next(
            (
                n
                for n in (1, 2)
                if n_rows * width * group.width <= n * _SMALL_MATMUL_THRESHOLD
            ),
            4,
        )

        def chunk_matmul(
            left: np.ndarray, right: np.ndarray, out: np.ndarray
        ) -> _MatmulArgs:
            chunked_shape = (n_networks, n_chunks, n_rows // n_chunks, -1)
            return (
                left.reshape(chunked_shape),
                right[:, None],
                out.reshape(chunked_shape),
            )

        gates, d_gates = (
            group.view(g.reshape(n_rows, -1))
            for g in (workspace.gates, workspace.d_gates)
        )
        scaled = self.scaled[group.networks]
        d_weights = self.d_in_step[group.networks]
        self.to_gates.append(chunk_matmul(scaled, group.view(self.stacked), gates))
        self.to_hidden.append(
            (transposed[:, n_inputs:-2], d_gates, group.view(workspace.d_hidden))
        )
        for step in self.steps:
            step.to_weights.append(
                chunk_matmul(d_gates, group.view(step.by_sample.T).mT, d_weights)
            )
            step.to_input.append(
                (transposed[:, :n_inputs], d_gates, group.view(step.handed))
            )

    def forward(self, sequence: np.ndarray) -> np.ndarray:
        """Return the layer's hidden states for inputs of shape ``(steps, inputs, batch)``."""
        workspace = self.space
        self.last_hidden[:] = workspace.memory[:] = 0
        np.multiply(self.matrices, self.exponents, out=self.scaled)
        for step, inputs in zip(self.steps, sequence):
            self.inputs[:] = inputs
            step.by_sample[:] = self.stacked.T
            _run_matmuls(self.to_gates)
            workspace.activate()
            self.last_hidden[:] = step.handed[:] = workspace.hidden
            workspace.keep_slopes(step)
        return workspace.sequence

    def backward(self, from_all_steps: bool, to_inputs: bool) -> None:
        """Compute ``d_matrices`` from the upstream gradients of all steps, or of the last only.

        If ``to_inputs`` is set, overwrite the upstream gradients with the layer's input gradients.
        """
        workspace = self.space
        self.d_total[:] = workspace.d_memory_via_next[:] = workspace.d_hidden[:] = 0
        for step in reversed(self.steps):
            if from_all_steps or step is self.steps[-1]:
                workspace.d_hidden += step.handed
            workspace.apply_slopes(step)
            _run_matmuls(step.to_weights)
            self.d_total += self.d_in_step
            if to_inputs:
                _run_matmuls(step.to_input)
            if step is not self.steps[0]:
                _run_matmuls(self.to_hidden)
        self.d_matrices[:] = self.d_total


class _StepViews:
    """Named views of a tape's saved values for one time step, and that step's backward matmuls."""

    def __init__(
        self,
        layer_output: np.ndarray,
        saved_inputs: np.ndarray,
        local_grads: np.ndarray,
    ):
        self.handed = layer_output
        self.by_sample = saved_inputs
        # Derivatives of the hidden state w.r.t. the cell state and output gate, then of the cell
        # state w.r.t. the input gate, forget gate, candidate and previous cell state.
        self.hidden_slopes = local_grads[:2]
        self.memory_slopes = local_grads[2:]
        self.squash_slope = local_grads[0]
        self.gate_slopes = local_grads[1:4]
        self.candidate_slope, self.retention = local_grads[4:]
        self.to_weights: list[_MatmulArgs] = []
        self.to_input: list[_MatmulArgs] = []


def _run_matmuls(matmuls: Sequence[_MatmulArgs]) -> None:
    for left, right, out in matmuls:
        np.matmul(left, right, out)


def aligned_rows(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array in which every row is cache-line aligned."""
    return _aligned_zeros((*shape[:-1], padded_size(shape[-1])), dtype)[
        ..., : shape[-1]
    ]


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array so no SIMD load or store spans two lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE
    return buffer[offset : offset + n_bytes].view(dtype).reshape(shape)
