"""A gated recurrent layer in numpy: fast lane-parallel steps and their gradients.

States are arrays of shape (units, lanes): every lane is an independent
sequence, and one step advances all of them.  Inputs are symbol numbers, so the
input projection is a table lookup.  Gates and candidate use the softsign
``x / (1 + |x|)``, which needs no exponential and therefore costs a fraction of
a tanh in numpy.
"""

from __future__ import annotations

import numpy as np


def softsign(x: np.ndarray, room: np.ndarray | None = None) -> np.ndarray:
    """``x / (1 + |x|)`` in place; ``room`` is scratch space of x's shape."""
    room = np.abs(x, out=room)
    room += 1
    x /= room
    return x


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities over the first axis, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


def new_layer(rng: np.random.Generator, symbols: int, units: int) -> dict[str, np.ndarray]:
    """Random weights: ``inputs`` (3 * units, symbols) and ``recur`` (3 * units, units).

    The rows are update gate, reset gate and candidate, ``units`` of each.
    """
    return {
        "inputs": (rng.standard_normal((3 * units, symbols)) * 0.3).astype("f4"),
        "recur": (rng.standard_normal((3 * units, units)) / np.sqrt(units)).astype("f4"),
    }


class Stepper:
    """Advances states through symbols, reusing its buffers between steps."""

    def __init__(self, layer: dict[str, np.ndarray], lanes: int):
        self.inputs, self.recur = layer["inputs"], layer["recur"]
        self.units = self.recur.shape[1]
        self.seen = np.empty((3 * self.units, lanes), "f4")
        self.kept = np.empty_like(self.seen)
        self.room = np.empty_like(self.seen)

    def step(self, state: np.ndarray, symbols: np.ndarray) -> None:
        """Move ``state`` (units, lanes) one symbol on, in place."""
        n, seen, kept, room = self.units, self.seen, self.kept, self.room
        np.take(self.inputs, symbols, axis=1, out=seen, mode="clip")
        np.matmul(self.recur, state, out=kept)
        gates = seen[: 2 * n]
        gates += kept[: 2 * n]
        softsign(gates, room[: 2 * n])
        gates += 1
        gates *= 0.5
        candidate = kept[2 * n :]
        candidate *= gates[n:]
        candidate += seen[2 * n :]
        softsign(candidate, room[:n])
        candidate -= state
        candidate *= gates[:n]
        state += candidate


def unroll(layer: dict[str, np.ndarray], symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each of ``symbols`` (steps, lanes), with what ``gradients`` needs.

    The first entry of the returned states is the initial ``state``.
    """
    inputs, recur = layer["inputs"], layer["recur"]
    n = recur.shape[1]
    states, tape = [state], []
    for now in symbols:
        seen, kept = inputs[:, now], recur @ state
        gates = softsign(seen[: 2 * n] + kept[: 2 * n])
        update, reset = (1 + gates[:n]) / 2, (1 + gates[n:]) / 2
        candidate = softsign(seen[2 * n :] + reset * kept[2 * n :])
        tape.append((gates, update, reset, candidate, kept[2 * n :]))
        state = state + update * (candidate - state)
        states.append(state)
    return np.stack(states), tape


def gradients(
    layer: dict[str, np.ndarray], symbols: np.ndarray, states: np.ndarray, tape: list, from_states: np.ndarray
) -> dict[str, np.ndarray]:
    """Backpropagation through time: weight gradients from the loss gradient of every state."""
    recur = layer["recur"]
    n = recur.shape[1]
    grown = np.zeros_like(recur)
    into = np.empty((len(symbols), 3 * n, symbols.shape[1]), "f4")
    carried = np.zeros_like(states[0])
    for t in range(len(symbols) - 1, -1, -1):
        gates, update, reset, candidate, kept = tape[t]
        carried = carried + from_states[t]
        before = carried * update * (1 - np.abs(candidate)) ** 2
        gate = np.concatenate([carried * (candidate - states[t]), before * kept])
        gate *= 0.5 * (1 - np.abs(gates)) ** 2
        into[t, : 2 * n], into[t, 2 * n :] = gate, before
        back = np.concatenate([gate, before * reset])
        grown += back @ states[t].T
        carried = carried * (1 - update) + recur.T @ back
    # Sum the columns that belong to one symbol.
    flat = symbols.ravel()
    order = np.argsort(flat, kind="stable")
    found, first = np.unique(flat[order], return_index=True)
    inputs = np.zeros_like(layer["inputs"])
    each = np.take(into.transpose(0, 2, 1).reshape(-1, 3 * n), order, axis=0)
    inputs[:, found] = np.add.reduceat(each, first, axis=0).T
    return {"inputs": inputs, "recur": grown}


def unroll_lanes(
    layer: dict[str, np.ndarray], symbols: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """``unroll`` for large batches: few passes over arrays that hold all steps; sums round otherwise.

    Returns the states and what ``lane_gradients`` needs.
    """
    inputs, recur = layer["inputs"], layer["recur"]
    n, (steps, lanes) = recur.shape[1], symbols.shape
    states = np.empty((steps + 1, n, lanes), "f4")
    # Softsigns of both gates and the candidate; update gate, reset gate and what the reset gate scales.
    signs, opened = np.empty((2, steps, 3 * n, lanes), "f4")
    room = np.empty((2 * n, lanes), "f4")
    states[0] = state
    for now, before, after, sign, open_ in zip(symbols, states, states[1:], signs, opened):
        np.take(inputs, now, axis=1, out=sign, mode="clip")
        np.matmul(recur, before, out=open_)
        gates, candidate, change = sign[: 2 * n], sign[2 * n :], room[:n]
        gates += open_[: 2 * n]
        softsign(gates, room)
        np.add(gates, 1, out=open_[: 2 * n])
        open_[: 2 * n] *= 0.5
        candidate += np.multiply(open_[n : 2 * n], open_[2 * n :], out=change)
        softsign(candidate, change)
        np.subtract(candidate, before, out=change)
        change *= open_[:n]
        np.add(before, change, out=after)
    return states, (signs, opened)


def lane_gradients(
    layer: dict[str, np.ndarray],
    symbols: np.ndarray,
    states: np.ndarray,
    tape: tuple[np.ndarray, np.ndarray],
    from_states: np.ndarray,
) -> dict[str, np.ndarray]:
    """``gradients`` for what ``unroll_lanes`` returns."""
    recur, (signs, opened) = layer["recur"], tape
    n, (steps, lanes) = recur.shape[1], symbols.shape
    # All that doesn't depend on later steps is computed for all steps at once.
    slopes = np.abs(signs)
    np.subtract(1, slopes, out=slopes)
    slopes *= slopes
    slopes[:, : 2 * n] *= 0.5
    slopes[:, 2 * n :] *= opened[:, :n]
    slopes[:, :n] *= signs[:, 2 * n :] - states[:-1]
    slopes[:, n : 2 * n] *= opened[:, 2 * n :]
    stay = 1 - opened[:, :n]
    back, candidates = np.empty((steps, 3 * n, lanes), "f4"), np.empty((steps, n, lanes), "f4")
    carried = np.zeros((n, lanes), "f4")
    for t in range(steps - 1, -1, -1):
        now, slope = back[t], slopes[t]
        carried += from_states[t]
        before = np.multiply(carried, slope[2 * n :], out=candidates[t])
        np.multiply(carried, slope[:n], out=now[:n])
        np.multiply(before, slope[n : 2 * n], out=now[n : 2 * n])
        np.multiply(before, opened[t, n : 2 * n], out=now[2 * n :])
        carried *= stay[t]
        carried += recur.T @ now
    grown = np.matmul(back, states[:-1].transpose(0, 2, 1)).sum(axis=0)
    back[:, 2 * n :] = candidates  # inputs reach the candidate past the reset gate
    into = back.transpose(1, 0, 2).reshape(3 * n, -1)
    return {"inputs": sum_columns(into, symbols.ravel(), layer["inputs"].shape[1]), "recur": grown}


def sum_columns(values: np.ndarray, symbols: np.ndarray, many: int) -> np.ndarray:
    """Sums of the columns of ``values`` that belong to each of ``many`` symbols."""
    order = np.argsort(symbols.astype(np.min_scalar_type(many)), kind="stable")
    ordered = symbols[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    sums = np.zeros((len(values), many), "f4")
    sums[:, ordered[first]] = np.add.reduceat(np.take(values, order, axis=1, mode="clip"), first, axis=1)
    return sums


class Adam:
    """The Adam optimiser over a dictionary of arrays, with clipped gradients."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01, clip: float = 1.0):
        self.weights, self.rate, self.clip, self.steps = weights, rate, clip, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.spread = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, grads: dict[str, np.ndarray], rate: float | None = None) -> None:
        self.steps += 1
        norm = float(np.sqrt(sum(float(np.vdot(g, g)) for g in grads.values())))
        shrink = min(1.0, self.clip / (norm + 1e-9))
        # Plain floats keep the arrays in single precision.
        scale = float((rate or self.rate) * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps))
        for k, g in grads.items():
            g = g * shrink
            self.mean[k] += 0.1 * (g - self.mean[k])
            g *= g
            self.spread[k] += 0.001 * (g - self.spread[k])
            room = np.sqrt(self.spread[k])
            room += 1e-8
            np.divide(self.mean[k], room, out=room)
            room *= scale
            self.weights[k] -= room
