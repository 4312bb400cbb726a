"""Mini-batch training of a single network, with deterministic per-epoch sample shuffling."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np

from coilcast.network.gradients import (
    Objective,
    StackedObjective,
    adam_update,
    aligned_rows,
)
from coilcast.network.lstm import Network, NetworkShape
from coilcast.settings import ForecastConfig

# The increment and the two multipliers of the SplitMix64 generator.
_STRIDE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_FEISTEL_ROUNDS = 6

# Maximum number of shuffled positions computed per batch.
_POSITION_BATCH_SIZE = 65_536


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ (bits >> 30)) * np.uint64(_FIRST_MIX)
    bits = (bits ^ (bits >> 27)) * np.uint64(_SECOND_MIX)
    return bits ^ (bits >> 31)


def shuffled_positions(
    indices: np.ndarray, n_samples: int, seed: int, epochs: range
) -> np.ndarray:
    """Return the position of each sample in ``indices`` in each epoch's shuffle of ``n_samples``.

    Positions are computed independently per sample index, so tasks that hold different parts of a
    series agree on the permutation. A Feistel network permutes a square domain, and out-of-range
    positions are permuted again (cycle walking; Black and Rogaway, 2002).
    """
    side = np.uint64(math.isqrt(n_samples - 1) + 1)
    epoch_keys = _mix_bits(
        np.array(epochs, np.uint64) * np.uint64(_STRIDE) + np.uint64(seed % 2**64)
    )
    keys = epoch_keys.repeat(len(indices))
    positions = np.tile(indices.astype(np.uint64), len(epochs))
    pending = np.arange(len(positions))
    while len(pending):
        key, (row, column) = keys[pending], np.divmod(positions[pending], side)
        for _ in range(_FEISTEL_ROUNDS):
            key += np.uint64(_STRIDE)
            row, column = column, (row + (_mix_bits(key + column) >> 1)) % side
        positions[pending] = row * side + column
        pending = pending[positions[pending] >= n_samples]
    return positions.astype(np.int64).reshape(len(epochs), len(indices))


def _iter_epoch_shuffles(
    labels: np.ndarray, seed: int, epochs: range
) -> Iterator[np.ndarray]:
    """Yield shuffled ``labels`` for each epoch, computing positions in bounded batches."""
    n_samples = len(labels)
    chunk_size = max(_POSITION_BATCH_SIZE // len(labels), 1)
    for epoch_chunk in (
        epochs[i : i + chunk_size] for i in range(0, len(epochs), chunk_size)
    ):
        shuffled = np.empty((len(epoch_chunk), n_samples), labels.dtype)
        for start in range(0, n_samples, _POSITION_BATCH_SIZE):
            indices = np.arange(start, min(start + _POSITION_BATCH_SIZE, n_samples))
            positions = shuffled_positions(indices, n_samples, seed, epoch_chunk)
            np.put_along_axis(shuffled, positions, labels[indices], axis=1)
        yield from shuffled


class TrainerCheckpoint(NamedTuple):
    """Saved trainer state. ``weights`` use the same layout as a trained model's weights."""

    weights: np.ndarray
    moments: np.ndarray
    mean_loss: np.ndarray
    last_batch_loss: np.ndarray


class Trainer:
    """Trains a network and tracks its Adam moments and per-epoch losses.

    All of these are serialized in the ``state`` vector, from which training resumes exactly.
    """

    def __init__(
        self,
        n_channels: int,
        config: ForecastConfig,
        seed: int,
        state: np.ndarray | None = None,
    ):
        self.config, self.seed = config, seed % 2**64
        shape = NetworkShape(n_channels, config.hidden_size, config.n_layers)
        n_params = shape.n_params
        if state is None:
            untrained = Network.random(shape, np.random.default_rng(self.seed))
            state = np.concatenate(
                [untrained.parameters, np.zeros(2 * (n_params + config.epochs))]
            )
        self.network = Network(shape, state[:n_params].astype(np.float32))
        self.moments = (
            state[n_params : 3 * n_params].astype(np.float32).reshape(2, n_params)
        )
        self.mean_loss, self.last_batch_loss = (
            state[3 * n_params :].copy().reshape(2, config.epochs)
        )

    @property
    def state(self) -> np.ndarray:
        parts = [
            self.network.parameters,
            self.moments,
            self.mean_loss,
            self.last_batch_loss,
        ]
        return np.concatenate(parts, axis=None)

    @property
    def progress(self) -> TrainerCheckpoint:
        losses = (self.mean_loss, self.last_batch_loss)
        return TrainerCheckpoint(self.network.weights(), self.moments.ravel(), *losses)

    def restore(self, checkpoint: TrainerCheckpoint) -> None:
        self.network.parameters[:] = self.network.shape.fuse(checkpoint.weights)
        self.moments.flat = checkpoint.moments
        self.mean_loss[:], self.last_batch_loss[:] = (
            checkpoint.mean_loss,
            checkpoint.last_batch_loss,
        )

    def run(
        self,
        values: np.ndarray,
        labels: np.ndarray,
        window: int,
        epochs: range,
        shard: int = 0,
        first_step: int = 0,
    ) -> None:
        """Train on every row in ``labels`` once per epoch, in shuffled mini-batches.

        Updates before ``first_step`` are treated as already applied and skipped.
        """
        skip_steps = first_step - epochs.start * math.ceil(
            len(labels) / self.config.batch_size
        )
        train_stacked(
            [(self, values, labels)], window, epochs, shard, max(skip_steps, 0)
        )

    def follow(
        self, batches: Iterable[tuple[int, np.ndarray]], window: int, n_batches: int
    ) -> None:
        """Apply the same updates as ``run``, using prebuilt batches.

        Each batch is paired with its zero-based step and holds each sample's window and label rows.
        """
        objective = Objective(self.network, np.empty(0), window)
        for step, rows in batches:
            objective.values = np.ascontiguousarray(rows.T)
            self._update(
                step, n_batches, *objective(np.arange(window, len(rows), window + 1))
            )

    def _update(
        self, step: int, n_batches: int, loss: float, gradient: np.ndarray
    ) -> None:
        epoch = step // n_batches
        learning_rate = self.config.rate_in(epoch)
        adam_update(
            self.network.parameters, self.moments, gradient, step + 1, learning_rate
        )
        self.mean_loss[epoch] += loss / n_batches
        self.last_batch_loss[epoch] = loss


def train_stacked(
    jobs: Sequence[tuple[Trainer, np.ndarray, np.ndarray]],
    window: int,
    epochs: range,
    shard: int = 0,
    skip_steps: int = 0,
) -> None:
    """Train ``(trainer, values, labels)`` jobs together, with the same results as ``Trainer.run``.

    All trainers must have the same settings. A trainer with fewer batches is idle for the rest of
    each epoch. The first ``skip_steps`` updates of these epochs are skipped.
    """
    trainers, series, labels = zip(*sorted(jobs, key=lambda job: -len(job[2])))
    shape = trainers[0].network.shape
    batch_size = trainers[0].config.batch_size
    parameters = aligned_rows((len(jobs), shape.n_params), np.dtype(np.float32))
    for trainer, row in zip(trainers, parameters):
        row[:] = trainer.network.parameters
        trainer.network = Network(shape, row)
    objective = StackedObjective(shape, parameters, window)

    # Concatenate the series along the time axis. A single series may be long, so avoid copying it.
    values = (np.hstack(series) if len(jobs) > 1 else series[0]).astype(
        np.float32, copy=False
    )
    offsets = list(accumulate((x.shape[1] for x in series[:-1]), initial=0))
    shuffles = [
        _iter_epoch_shuffles(y, t.seed + shard, epochs)
        for t, y in zip(trainers, labels)
    ]
    batch_counts = [math.ceil(len(y) / batch_size) for y in labels]
    steps = (
        (epoch, orders, batch_idx)
        for epoch, *orders in zip(epochs, *shuffles)
        for batch_idx in range(batch_counts[0])
    )
    for epoch, orders, batch_idx in islice(steps, skip_steps, None):
        slices = [
            order[batch_idx * batch_size : (batch_idx + 1) * batch_size]
            for order in orders
        ]
        batches = [
            indices + offset for indices, offset in zip(slices, offsets) if len(indices)
        ]
        for trainer, n_batches, loss, gradient in zip(
            trainers, batch_counts, *objective(values, batches)
        ):
            trainer._update(epoch * n_batches + batch_idx, n_batches, loss, gradient)
