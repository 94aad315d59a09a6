"""The gated layer of ``recurrent`` for long sequences in many lanes.

A model that reads a whole corpus spends most of its time here. So each gate
lies in one block of memory, and whatever does not wait for the step before is
worked out for all steps at once. Results equal those of ``recurrent`` but for
rounding.
"""

from __future__ import annotations

import numpy as np


def forward(
    inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray, fresh: np.ndarray | None = None
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """States after each step, (time, rows, size), with the trace for ``backward``.

    ``fresh`` marks steps at which a row begins anew from a zero state.
    """
    times, (rows, size) = len(inputs), state.shape
    # With the rows last, each gate is one block of memory. The two gates get their input
    # negated, as sigmoid(x) is 1 / (1 + exp(-x)); where that is infinite, the gate is shut.
    gates = np.ascontiguousarray(inputs.transpose(0, 2, 1), np.float32)
    gates[:, : 2 * size] *= -1
    again = np.ascontiguousarray(recurrent.T * np.repeat(np.array([-1, -1, 1], np.float32), size)[:, None])
    goes_on = None if fresh is None else (~fresh).astype(np.float32)
    before, states, inner = (np.empty((times, size, rows), np.float32) for _ in range(3))
    back = np.empty((3 * size, rows), np.float32)
    last = state.T
    for time in range(times):
        own, after, gate = before[time], states[time], gates[time]
        both, update, reset, candidate = gate[: 2 * size], gate[:size], gate[size : 2 * size], gate[2 * size :]
        own[:] = last
        if goes_on is not None:
            own *= goes_on[time]
        np.matmul(again, own, out=back)
        both += back[: 2 * size]
        with np.errstate(over="ignore"):
            np.exp(both, out=both)
        both += 1
        np.reciprocal(both, out=both)
        inner[time] = back[2 * size :]
        np.multiply(reset, back[2 * size :], out=after)
        candidate += after
        np.tanh(candidate, out=candidate)
        np.subtract(own, candidate, out=after)
        after *= update
        after += candidate
        last = after
    return np.ascontiguousarray(states.transpose(0, 2, 1)), (before, gates, inner)


def backward(
    grad_states: np.ndarray, trace: tuple[np.ndarray, ...], recurrent: np.ndarray, fresh: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights from those of the states."""
    before, gates, inner = trace
    times, size, rows = before.shape
    update, reset, candidate = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
    # What each gate's gradient takes of the state's (the reset gate's: of the candidate's).
    to_candidate = (1 - update) * (1 - candidate * candidate)
    to_update = (before - candidate) * update * (1 - update)
    to_reset = inner * reset * (1 - reset)
    grads = np.ascontiguousarray(grad_states.transpose(0, 2, 1), np.float32)
    grad_back, grad_candidates = np.empty_like(gates), np.empty_like(inner)
    later = np.zeros((size, rows), np.float32)
    goes_on = None if fresh is None else (~fresh).astype(np.float32)
    for time in range(times - 1, -1, -1):
        grad, back, grad_candidate = grads[time], grad_back[time], grad_candidates[time]
        grad += later
        np.multiply(grad, to_candidate[time], out=grad_candidate)
        np.multiply(grad, to_update[time], out=back[:size])
        np.multiply(grad_candidate, to_reset[time], out=back[size : 2 * size])
        np.multiply(grad_candidate, reset[time], out=back[2 * size :])
        np.matmul(recurrent, back, out=later)
        grad *= update[time]
        later += grad
        if goes_on is not None:
            later *= goes_on[time]
    grad_recurrent = np.matmul(before, grad_back.transpose(0, 2, 1)).sum(0)
    grad_back[:, 2 * size :] = grad_candidates
    return np.ascontiguousarray(grad_back.transpose(0, 2, 1)), grad_recurrent
