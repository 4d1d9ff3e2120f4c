"""The arithmetic of a gated recurrent language model, as one task does it.

The cell is that of Cho et al. (2014). The output first picks a class and then a unit within it
(Mikolov et al., 2011), so a prediction costs about the square root of the number of units.

Texts are read side by side in *lanes*, a *window* of steps at a time. Arrays of units are indexed
by step and lane, and states by feature and lane. The state passes from window to window, and is
cleared after each ``end`` unit.
"""

import heapq
import math
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

MAX_LANES = 512
# The units that are scored at a time. No score depends on it.
SCORING_WINDOW_UNITS = 8192
# How slowly Adam forgets the gradients and their squares.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_MAX_SAFE_EXPONENT = 75


class Layers(NamedTuple):
    """Views of one flat array. Gates come as update, reset and candidate; outputs end in a bias."""

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    class_output: np.ndarray
    unit_output: np.ndarray


class _ForwardCache(NamedTuple):
    """What the steps of a window computed, kept for the way back."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Network:
    """A model of sequences of units. ``classes`` has each unit's class, and ascends."""

    classes: np.ndarray
    end: int
    hidden: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, end: int, hidden: int, seed: int) -> Self:
        """A network that predicts units in proportion to their ``masses``, which should descend.

        A new class begins whenever the roots of the probabilities add up to another 1. That makes
        the classes plus the expected size of one, which a prediction has to weigh, the fewest.
        """
        roots = np.sqrt(masses / masses.sum())
        classes = np.unique((roots.cumsum() - roots) // 1, return_inverse=True)[1]
        size = sum(map(math.prod, _get_layer_shapes(classes, hidden)))
        network = cls(classes, end, hidden, np.zeros(size, np.float32))

        layers = network.layers()
        random = np.random.default_rng(seed)
        for layer in (layers.embedding, layers.input_gates, layers.state_gates):
            layer[:] = random.normal(scale=hidden**-0.5, size=layer.shape)
        # A feature that starts alike in all units serves as the bias of the gates.
        layers.embedding[:, -1] = 1
        class_masses = np.bincount(classes, masses)
        layers.class_output[:, -1] = np.log(class_masses / masses.sum())
        layers.unit_output[:, -1] = np.log(masses / class_masses[classes])
        return network

    def layers(self) -> Layers:
        shapes = _get_layer_shapes(self.classes, self.hidden)
        parts = np.split(self.weights, np.cumsum(list(map(math.prod, shapes[:-1]))))
        return Layers(*map(np.reshape, parts, shapes))

    def trained(
        self, units: np.ndarray, window: int, updates: int, rate: float
    ) -> Self:
        """The network after one pass over ``units``, in about so many ``updates`` by Adam.

        Errors are propagated back through ``window`` steps at most. The ``rate`` falls to zero.
        """
        lanes = min(max(len(units) // (window * updates), 1), MAX_LANES)
        shape = lanes, -(-len(units) // lanes)
        inputs, targets = (
            np.resize(row, shape).T.copy() for row in (np.roll(units, 1), units)
        )
        learner = replace(self, weights=self.weights.copy())
        weights = learner.weights
        state = np.zeros((self.hidden, lanes), self.weights.dtype)
        mean = np.zeros_like(weights)
        square = np.zeros_like(weights)
        for done, start in enumerate(range(0, len(targets), window), 1):
            steps = slice(start, start + window)
            slope, state = learner.gradient(inputs[steps], targets[steps], state)
            mean += (1 - _MEAN_DECAY) * (slope - mean)
            square += (1 - _SQUARE_DECAY) * (slope * slope - square)
            spread = np.sqrt(square / (1 - _SQUARE_DECAY**done)) + 0.1
            weights -= rate * (1 - start / len(targets)) * mean / spread
        return learner

    def log_chances(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log of each unit's probability, given all of its own text before it."""
        lanes, starts = _pack_into_lanes(lengths)
        width = lanes.max() + 1
        shifts = (starts - (lengths.cumsum() - lengths)) * width + lanes
        cells = shifts.repeat(lengths) + np.arange(0, len(units) * width, width)
        grid = np.full(((starts + lengths).max() + 1, width), self.end, units.dtype)
        inputs, targets = grid[:-1], grid[1:]
        targets.reshape(-1)[cells] = units

        layers = self.layers()
        found = np.empty(targets.shape, self.weights.dtype)
        state = np.zeros((self.hidden, width), self.weights.dtype)
        window = -(-SCORING_WINDOW_UNITS // width)
        for start in range(0, len(targets), window):
            steps = slice(start, start + window)
            after = self._forward(layers, inputs[steps], state).after
            found[steps], state = (
                self._predict(layers, after, targets[steps])[0],
                after[-1],
            )
        return found.reshape(-1)[cells]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The slope of one window's negative log-likelihood by weight, and its last state."""
        layers = self.layers()
        result = replace(self, weights=np.zeros_like(self.weights))
        slopes = result.layers()
        trace = self._forward(layers, inputs, state)
        errors = self._predict(layers, trace.after, targets, slopes)[1]

        from_later = 0
        gate_errors = np.empty_like(trace.gates)
        for step in reversed(range(len(inputs))):
            error = errors[step] + from_later
            before = trace.before[step]
            update, reset, candidate = trace.gates[step].reshape(3, *state.shape)
            at_update, at_reset, at_third = gate_errors[step].reshape(3, *state.shape)
            passed_on = error * update
            at_candidate = (error - passed_on) * (1 - candidate * candidate)
            np.multiply(passed_on, before - trace.after[step], out=at_update)
            # The state reaches the candidate through the reset gate, and the input directly.
            np.multiply(at_candidate, reset, out=at_third)
            np.multiply(at_candidate - at_third, trace.recalled[step], out=at_reset)
            slopes.state_gates[:] += gate_errors[step] @ before.T
            from_later = passed_on + layers.state_gates.T @ gate_errors[step]
            from_later *= trace.carried[step]
            at_third[:] = at_candidate

        slopes.input_gates[:] = (gate_errors @ trace.embedded).sum(axis=0)
        read = inputs.ravel().astype(np.intp)
        for feature, error in enumerate(
            (layers.input_gates.T @ gate_errors).swapaxes(0, 1)
        ):
            slopes.embedding[:, feature] = np.bincount(
                read, error.ravel(), len(self.classes)
            )
        return result.weights, trace.after[-1]

    def _forward(
        self, layers: Layers, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        size = self.hidden
        embedded = layers.embedding.take(inputs, axis=0)
        # A sigmoid is (1 + tanh(x / 2)) / 2, which cannot overflow. The weights do the halving.
        halves = np.repeat(np.array([0.5, 0.5, 1], state.dtype), size)[:, None]
        gates = (halves * layers.input_gates) @ embedded.swapaxes(1, 2)
        state_gates = halves * layers.state_gates
        half = np.array(0.5, state.dtype)
        carried = (inputs != self.end).astype(state.dtype)
        before, recalled, after = np.empty((3, len(inputs), *state.shape), state.dtype)
        for step, (switches, candidate) in enumerate(
            zip(gates[:, :-size], gates[:, -size:])
        ):
            state = np.multiply(state, carried[step], out=before[step])
            from_state = state_gates @ state
            switches += from_state[:-size]
            np.tanh(switches, out=switches)
            switches *= half
            switches += half
            candidate += np.multiply(
                switches[size:], from_state[-size:], out=recalled[step]
            )
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, switches[:size] * (state - candidate), out=after[step]
            )
        return _ForwardCache(embedded, carried, before, recalled, gates, after)

    def _predict(
        self,
        layers: Layers,
        after: np.ndarray,
        targets: np.ndarray,
        slopes: Layers | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """The log chances of ``targets`` and, given ``slopes`` to fill, the states' errors."""
        order = targets.ravel().argsort(kind="stable")
        wanted = targets.take(order).astype(np.intp)
        states = np.ones((*targets.shape, self.hidden + 1), after.dtype)
        states[..., :-1] = after.swapaxes(1, 2)
        states = states.reshape(len(order), -1).take(order, axis=0)
        logs = np.zeros(len(order), after.dtype)
        places = np.arange(len(order))
        errors = np.zeros((len(order) if slopes else 0, self.hidden), after.dtype)

        # One softmax over the classes for all rows, and one per class for the rows that lie in it.
        choices = [("class_output", slice(None), slice(None), self.classes[wanted])]
        firsts = self.classes.searchsorted(np.arange(self.classes[-1] + 2)).tolist()
        row_ranges = pairwise(wanted.searchsorted(firsts).tolist())
        for (first, stop), (low, high) in zip(pairwise(firsts), row_ranges):
            if stop - first > 1 and high > low:
                picks = wanted[low:high] - first
                choices.append(
                    ("unit_output", slice(first, stop), slice(low, high), picks)
                )

        # No state exceeds 1, so the weights alone tell whether a softmax could overflow.
        reach = max(np.abs(layer).sum(axis=1).max() for layer in layers[-2:])
        for layer, options, rows, picks in choices:
            weights = getattr(layers, layer)[options]
            odds = weights @ states[rows].T
            picked = picks * len(picks) + places[: len(picks)]
            if reach > _MAX_SAFE_EXPONENT:
                odds -= odds.max(axis=0)
            logs[rows] += odds.take(picked)
            total = np.ones(len(odds), odds.dtype) @ np.exp(odds, out=odds)
            logs[rows] -= np.log(total)
            if slopes:
                odds *= 1 / total
                odds.reshape(-1)[picked] -= 1
                getattr(slopes, layer)[options] = odds @ states[rows]
                errors[rows] += odds.T @ weights[:, :-1]

        unsorted = np.empty_like(order)
        unsorted[order] = places
        unsorted = unsorted.reshape(targets.shape)
        if not slopes:
            return logs[unsorted], None
        return logs[unsorted], errors.take(unsorted, axis=0).swapaxes(1, 2).copy()


def _get_layer_shapes(classes: np.ndarray, hidden: int) -> list[tuple[int, int]]:
    units, gates = len(classes), (3 * hidden, hidden)
    return [
        (units, hidden),
        gates,
        gates,
        (classes[-1] + 1, hidden + 1),
        (units, hidden + 1),
    ]


def _pack_into_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's lane and first step. The longest go first, each to the shortest lane so far."""
    filled = [
        (0, lane) for lane in range(min(lengths.sum() // lengths.max(), MAX_LANES))
    ]
    lanes, starts = np.empty((2, len(lengths)), np.intp)
    for text in (-lengths).argsort(kind="stable").tolist():
        starts[text], lanes[text] = start, lane = filled[0]
        heapq.heapreplace(filled, (start + int(lengths[text]), lane))
    return lanes, starts
