"""Test the NumPy network against the reference LSTM, without Spark."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coilcast import ForecastConfig
from coilcast.network.gradients import Objective
from coilcast.network.lstm import Network, NetworkShape, forecast_recursive
from coilcast.network.trainer import Trainer, shuffled_positions
from tests.support.textbook import ReferenceLstm

NETWORK_SIZES = st.tuples(st.integers(1, 4), st.integers(1, 5), st.integers(1, 3))
hypothesis_settings = settings(
    max_examples=25, deadline=None, derandomize=True, database=None
)


def pair(sizes, seed=0):
    weights = np.random.default_rng(seed).normal(size=NetworkShape(*sizes).n_params)
    return Network.from_weights(NetworkShape(*sizes), weights), ReferenceLstm(
        weights, *sizes
    )


def build_windows(values, label_indices, window):
    return np.array([values.T[index - window : index] for index in label_indices])


def test_default_network_has_documented_parameter_count():
    assert NetworkShape(5, 32, 3).n_params == 22_053


@hypothesis_settings
@given(NETWORK_SIZES, st.integers(1, 6), st.integers(1, 600))
def test_predictions_match_reference(sizes, window, count):
    network, reference = pair(sizes)
    values = np.random.default_rng(1).random((sizes[0], window + count))
    expected = reference.predict(
        build_windows(values, range(window, window + count), window)
    )
    np.testing.assert_allclose(network.predict(values, window).T, expected, atol=1e-12)
    np.testing.assert_array_equal(network.weights(), reference.weights)


@hypothesis_settings
@given(NETWORK_SIZES, st.integers(1, 6), st.integers(1, 12))
def test_recursive_forecast_resets_state_for_each_window(sizes, window, horizon):
    networks, references = zip(*(pair(sizes, seed) for seed in range(3)))
    windows = np.random.default_rng(2).random((3, sizes[0], window))
    for forecast, reference, initial_window in zip(
        forecast_recursive(networks, windows, horizon), references, windows
    ):
        np.testing.assert_allclose(
            forecast.T, reference.feed_back(initial_window.T, horizon), atol=1e-10
        )


@pytest.mark.filterwarnings("error")
def test_extreme_inputs_saturate_without_warnings():
    network, reference = pair((2, 3, 2))
    values = np.array([[1e9, -1e9, 1e9, 0], [-1e12, 5, 0, 0]])
    np.testing.assert_allclose(
        network.predict(values, 3).T, reference.predict([values.T[:3]])
    )


def test_gradient_matches_finite_differences():
    network, _ = pair((2, 3, 2))
    objective = Objective(network, np.random.default_rng(3).random((2, 20)), 4)
    label_indices = np.arange(4, 20)
    numerical_gradient = []
    for index, original in enumerate(network.parameters.copy()):
        losses = []
        for delta in (1e-6, -1e-6, 0):
            network.parameters[index] = original + delta
            losses.append(objective(label_indices)[0])
        numerical_gradient.append((losses[0] - losses[1]) / 2e-6)
    np.testing.assert_allclose(
        objective(label_indices)[1], numerical_gradient, atol=1e-9
    )


@hypothesis_settings
@given(NETWORK_SIZES, st.integers(1, 5))
def test_gradient_does_not_depend_on_earlier_batches(sizes, window):
    network, reference = pair(sizes)
    values = np.random.default_rng(4).random((sizes[0], 30))
    objective = Objective(network, values, window)
    for label_indices in map(np.array, ([9, 5, 20], [7], [29, 6, 11])):
        loss, gradient = objective(label_indices)
        expected = reference.loss_and_gradient(
            build_windows(values, label_indices, window), values.T[label_indices]
        )
        assert loss == pytest.approx(expected[0])
        reordered_gradient = Network(network.shape, gradient).weights()
        np.testing.assert_allclose(reordered_gradient, expected[1], atol=1e-12)


def test_batch_padding_does_not_change_loss_or_gradient():
    shape = NetworkShape(5, 32, 3)
    rng = np.random.default_rng(5)
    network = Network(shape, Network.random(shape, rng).parameters.astype(np.float32))
    reference = ReferenceLstm(network.weights().astype(np.float64), 5, 32, 3)
    values = rng.random((5, 200))
    objective = Objective(network, values, 10)
    for batch_size in (128, 113, 17, 32, 1):
        label_indices = rng.permutation(np.arange(10, 200))[:batch_size]
        loss, gradient = objective(label_indices)
        expected = reference.loss_and_gradient(
            build_windows(values, label_indices, 10), values.T[label_indices]
        )
        assert loss == pytest.approx(expected[0], rel=1e-5)
        np.testing.assert_allclose(
            Network(shape, gradient).weights(), expected[1], atol=1e-7
        )


@hypothesis_settings
@given(st.integers(1, 3000), st.integers(-(2**63), 2**63 - 1))
def test_epoch_shuffle_is_a_permutation_consistent_across_subsets(count, seed):
    samples = np.arange(count)
    positions = shuffled_positions(samples, count, seed, range(4))
    np.testing.assert_array_equal(np.sort(positions), [samples] * 4)
    subset_positions = shuffled_positions(samples[::7], count, seed, range(2, 4))
    np.testing.assert_array_equal(subset_positions, positions[2:, ::7])


def test_shuffle_positions_adjacent_samples_uniformly_and_independently():
    positions = shuffled_positions(np.arange(2), 300, 1, range(9_000))
    joint_counts = np.bincount(positions[:, 0] // 100 * 3 + positions[:, 1] // 100)
    assert np.abs(joint_counts - 1_000).max() < 150


def test_training_matches_adam_with_step_decay():
    config = ForecastConfig(hidden_size=4, n_layers=2, epochs=45)
    values = np.random.default_rng(5).random((3, 40))
    label_indices = np.arange(10, 40)
    trainer = Trainer(3, config, seed=-7)
    reference = ReferenceLstm(trainer.network.weights(), 3, 4, 2)
    assert np.abs(reference.weights).max() <= 0.5

    trainer.run(values, label_indices, 10, range(45))
    learning_rates = [0.001] * 20 + [0.0009] * 20 + [0.00081] * 5
    losses = reference.descend(
        build_windows(values, label_indices, 10),
        values.T[label_indices],
        learning_rates,
    )
    np.testing.assert_allclose(trainer.mean_loss, losses[:-1], rtol=1e-5)
    np.testing.assert_allclose(trainer.network.weights(), reference.weights, atol=1e-4)


def test_training_resumes_exactly_from_state_vector():
    config = ForecastConfig(hidden_size=3, n_layers=1, epochs=6, batch_size=8)
    train_args = np.random.default_rng(6).random((2, 40)), np.arange(10, 40), 10
    uninterrupted = Trainer(2, config, 1)
    paused = Trainer(2, config, 1)
    uninterrupted.run(*train_args, range(6))
    paused.run(*train_args, range(2))
    resumed = Trainer(2, config, 1, paused.state)
    resumed.run(*train_args, range(2, 6))
    np.testing.assert_array_equal(resumed.state, uninterrupted.state)


def test_backward_pass_skips_input_and_initial_state_gradients():
    layers, window = 3, 4
    network, _ = pair((2, 3, layers))
    objective = Objective(network, np.random.default_rng(7).random((2, 20)), window)
    with mock.patch.object(np, "matmul", wraps=np.matmul) as matmul_spy:
        objective(np.arange(window, 20))
    forward_calls = weight_grad_calls = layers * window
    lower_layer_grad_calls = (layers - 1) * window
    recurrent_grad_calls = layers * (window - 1)
    assert (
        matmul_spy.call_count
        == forward_calls
        + weight_grad_calls
        + lower_layer_grad_calls
        + recurrent_grad_calls
    )


def test_single_network_broadcasts_avoid_numpy_buffering():
    network = Network.random(NetworkShape(2, 32, 1), np.random.default_rng(8))
    objective = Objective(network, np.random.default_rng(9).random((2, 132)), 4)
    original_multiply = np.multiply
    original_bufsize = np.getbufsize()
    unbuffered = []

    def multiply_spy(left, right, out):
        if right.shape == (32, 128) != left.shape:
            unbuffered.append(right.size >= np.getbufsize())
        return original_multiply(left, right, out=out)

    with mock.patch.object(np, "multiply", multiply_spy):
        objective(np.arange(4, 132))
    assert unbuffered and all(unbuffered)
    assert np.getbufsize() == original_bufsize
