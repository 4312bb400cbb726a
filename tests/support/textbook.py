"""Reference LSTM that implements the standard equations directly on the stored weight layout."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


def get_weight_shapes(n_channels, hidden, n_layers):
    shapes = []
    for layer in range(n_layers):
        input_size = hidden if layer else n_channels
        shapes += [
            (4 * hidden, input_size),
            (4 * hidden, hidden),
            (4 * hidden, 1),
            (4 * hidden, 1),
        ]
    return [*shapes, (n_channels, hidden), (n_channels, 1)]


def count_weights(n_channels, hidden, n_layers):
    single_layer_count = sum(
        rows * columns for rows, columns in get_weight_shapes(n_channels, hidden, 1)
    )
    return single_layer_count + (n_layers - 1) * 4 * hidden * (2 * hidden + 2)


class ReferenceLstm:
    """Stacked LSTM with a sigmoid output layer. Windows have shape ``(batch, steps, channels)``."""

    def __init__(self, weights, n_channels, hidden, n_layers):
        self.weights = np.array(weights, float)
        self.hidden = hidden
        shapes = get_weight_shapes(n_channels, hidden, n_layers)
        chunks = np.split(
            self.weights, np.cumsum([rows * columns for rows, columns in shapes])
        )
        *layer_params, self.head, self.bias = (
            chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)
        )
        self.layers = [
            layer_params[start : start + 4] for start in range(0, len(layer_params), 4)
        ]

    @classmethod
    def of(cls, model):
        return cls(
            model["weights"],
            len(model["channels"]),
            model["hidden_size"],
            model["n_layers"],
        )

    def predict(self, windows):
        inputs, self.trace = list(np.asarray(windows).transpose(1, 2, 0)), []
        for w_ih, w_hh, b_ih, b_hh in self.layers:
            h = c = np.zeros((self.hidden, len(windows)))
            activations, outputs = [], []
            for x in inputs:
                i, f, g, o = np.split(w_ih @ x + b_ih + w_hh @ h + b_hh, 4)
                i = sigmoid(i)
                f = sigmoid(f)
                g = np.tanh(g)
                o = sigmoid(o)
                activations.append((x, h, c, i, f, g, o))
                c = f * c + i * g
                h = o * np.tanh(c)
                outputs.append(h)
            self.trace.append(activations)
            inputs = outputs
        self.top = inputs[-1]
        return sigmoid(self.head @ self.top + self.bias).T

    def feed_back(self, window, steps):
        rows = list(window)
        for _ in range(steps):
            rows.append(self.predict([rows[-len(window) :]])[0])
        return np.array(rows[len(window) :])

    def loss_and_gradient(self, windows, labels):
        predicted = self.predict(windows)
        d_logits = (
            2 * (predicted - labels) * predicted * (1 - predicted) / labels.size
        ).T
        gradient = [d_logits @ self.top.T, d_logits.sum(axis=1)]
        d_outputs = [0] * (len(self.trace[0]) - 1) + [self.head.T @ d_logits]
        for (w_ih, w_hh, _, _), activations in zip(self.layers[::-1], self.trace[::-1]):
            d_h = d_c = d_w_ih = d_w_hh = d_bias = 0
            d_inputs = []
            for (x, h, c, i, f, g, o), d_output in zip(
                activations[::-1], d_outputs[::-1]
            ):
                tanh_c = np.tanh(f * c + i * g)
                d_h = d_h + d_output
                d_c = d_c + d_h * o * (1 - tanh_c**2)
                d_i = d_c * g * i * (1 - i)
                d_f = d_c * c * f * (1 - f)
                d_gates = np.vstack(
                    [d_i, d_f, d_c * i * (1 - g**2), d_h * tanh_c * o * (1 - o)]
                )
                d_w_ih = d_w_ih + d_gates @ x.T
                d_w_hh = d_w_hh + d_gates @ h.T
                d_bias = d_bias + d_gates.sum(1)
                d_h, d_c = w_hh.T @ d_gates, d_c * f
                d_inputs.insert(0, w_ih.T @ d_gates)
            gradient = [d_w_ih, d_w_hh, d_bias, d_bias, *gradient]
            d_outputs = d_inputs
        return np.mean((predicted - labels) ** 2), np.concatenate(gradient, axis=None)

    def descend(self, windows, labels, learning_rates):
        """Run one full-batch Adam step per learning rate; return the pre-step and final losses."""
        losses = self.learn((windows, labels, lr) for lr in learning_rates)
        return [*losses, np.mean((self.predict(windows) - labels) ** 2)]

    def learn(self, batches):
        """Run one Adam step per ``(windows, labels, lr)`` batch; return the loss before each step."""
        m = v = 0
        losses = []
        for step, (windows, labels, lr) in enumerate(batches, 1):
            loss, gradient = self.loss_and_gradient(windows, labels)
            m = 0.9 * m + 0.1 * gradient
            v = 0.999 * v + 0.001 * gradient**2
            sqrt_v_hat = np.sqrt(v / (1 - 0.999**step))
            self.weights -= lr * m / (1 - 0.9**step) / (sqrt_v_hat + 1e-8)
            losses.append(loss)
        return losses
