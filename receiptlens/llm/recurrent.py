"""A gated recurrent layer in numpy: forward over time, and backpropagation.

Inputs come projected: for each step three gates' worth of input per row. Rows
are independent sequences, so one matrix product serves all of them.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what backpropagation needs: update and reset gates, candidate, its recurrent part."""
    size = state.shape[1]
    back = state @ recurrent
    gates = sigmoid(inputs[:, : 2 * size] + back[:, : 2 * size])
    update, reset, inner = gates[:, :size], gates[:, size:], back[:, 2 * size :]
    candidate = np.tanh(inputs[:, 2 * size :] + reset * inner)
    return candidate + update * (state - candidate), update, reset, candidate, inner


def forward(
    inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray, fresh: np.ndarray | None = None
) -> tuple[np.ndarray, list[tuple]]:
    """States after each step, (time, rows, size), with the trace for ``backward``.

    ``fresh`` marks steps at which a row begins anew from a zero state.
    """
    states, trace = np.empty((*inputs.shape[:2], state.shape[1]), np.float32), []
    for time, row in enumerate(inputs):
        if fresh is not None and fresh[time].any():
            state = np.where(fresh[time][:, None], np.float32(0), state)
        after, *rest = step(row, state, recurrent)
        trace.append((state, *rest))
        states[time] = state = after
    return states, trace


def backward(
    grad_states: np.ndarray, trace: list[tuple], recurrent: np.ndarray, fresh: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights from those of the states."""
    size = recurrent.shape[0]
    grad_inputs = np.empty((*grad_states.shape[:2], 3 * size), np.float32)
    grad_recurrent = np.zeros_like(recurrent)
    later = np.zeros_like(grad_states[0])
    for time in range(len(trace) - 1, -1, -1):
        state, update, reset, candidate, inner = trace[time]
        grad = grad_states[time] + later
        grad_candidate = grad * (1 - update) * (1 - candidate * candidate)
        grad_update = grad * (state - candidate) * update * (1 - update)
        grad_reset = grad_candidate * inner * reset * (1 - reset)
        grad_inputs[time] = np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
        grad_back = np.concatenate([grad_update, grad_reset, grad_candidate * reset], axis=1)
        grad_recurrent += state.T @ grad_back
        later = grad * update + grad_back @ recurrent.T
        if fresh is not None:
            later[fresh[time]] = 0
    return grad_inputs, grad_recurrent


class Adam:
    """Adam over a dict of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.times = weights, rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}

    def update(self, grads: dict[str, np.ndarray]) -> None:
        """One step against ``grads``, which are overwritten."""
        self.times += 1
        rate = self.rate * (1 - 0.999**self.times) ** 0.5 / (1 - 0.9**self.times)
        for name, grad in grads.items():
            mean, square = self.mean[name], self.square[name]
            np.clip(grad, -1, 1, out=grad)
            change = grad - mean
            change *= 0.1
            mean += change
            grad *= grad
            grad -= square
            grad *= 0.001
            square += grad
            np.sqrt(square, out=grad)
            grad += 1e-7
            np.multiply(mean, rate, out=change)
            change /= grad
            self.weights[name] -= change
