"""A gated recurrent network (Cho et al., 2014) that predicts the next unit of a text, in NumPy.

The output is factored by class (Goodman, 2001): one softmax picks a class of units, and another a unit within it, so
a step costs about twice the square root of the number of units. Texts are streams of unit numbers in which each text
closes with `END`. Many lanes of a stream advance side by side, a window of steps at a time; the state is carried from
each window to the next, and cleared where a text starts. Arrays have the lane as their last axis.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hearthline.llm.adam import Adam, Weights
from hearthline.llm.arrays import run_start_mask, row_sums
from hearthline.llm.exponentials import MAX_ABS_EXPONENT, close_exp, rough_exp

END_TOKEN_ID = 0
_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NetworkConfig:
    """The sizes of a network, and how it is trained."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 16  # steps that a gradient reaches back
    lanes: int = 256  # windows in one update

    @property
    def units(self) -> int:
        return self.classes * self.class_size


def init_weights(
    shape: NetworkConfig, unit_counts: np.ndarray, seed: int = 0
) -> Weights:
    """Random weights with which the network predicts each unit about as often as it was counted.

    The last column of each output matrix is its bias.
    """
    generator = np.random.default_rng(seed)
    hidden = shape.hidden
    weights = {
        "embedding": generator.normal(0, 0.3, (shape.units, hidden)),
        "input": generator.normal(0, hidden**-0.5, (3 * hidden, hidden)),
        "recurrent": generator.normal(0, hidden**-0.5, (3 * hidden, hidden)),
        "bias": np.zeros((3 * hidden, 1)),
        "class_output": generator.normal(0, 0.05, (shape.classes, hidden + 1)),
        "unit_output": generator.normal(
            0, 0.05, (shape.classes, shape.class_size, hidden + 1)
        ),
    }
    counts = unit_counts.reshape(shape.classes, shape.class_size) + 0.01
    weights["bias"][:hidden, 0] = np.linspace(
        -1, 3, hidden
    )  # memories from very short to long
    weights["class_output"][:, -1] = np.log(counts.sum(axis=1) / counts.sum())
    weights["unit_output"][:, :, -1] = np.log(
        counts / counts.sum(axis=1, keepdims=True)
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


class GRUForwardPass:
    """The gated layer's pass over one window of `inputs` (steps by lanes), starting from `state`."""

    def __init__(self, weights: Weights, inputs: np.ndarray, state: np.ndarray):
        hidden = len(state)
        self.weights, self.inputs = weights, inputs
        self.embedded = _append_bias_term(weights["embedding"]).take(inputs, axis=0)
        self.restarts = {
            step: inputs[step] == END_TOKEN_ID
            for step in np.flatnonzero((inputs == END_TOKEN_ID).any(axis=1)).tolist()
        }
        # For each step: the update gate, the reset gate and the proposed state, one below the other. A sigmoid
        # is (1 + tanh(x / 2)) / 2, and its argument is halved here once, on the weights.
        scales = np.repeat(np.array([0.5, 0.5, 1], state.dtype), hidden)[:, None]
        recurrent = scales * weights["recurrent"]
        self.gates = (
            scales * np.hstack([weights["input"], weights["bias"]])
        ) @ self.embedded.transpose(0, 2, 1)
        self.states, self.admitted, self.retained = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        self.before = []
        for step in range(len(inputs)):
            state = self._advance(step, state, recurrent)

    def _advance(
        self, step: int, state: np.ndarray, recurrent: np.ndarray
    ) -> np.ndarray:
        if step in self.restarts:
            state = state.copy()
            state[:, self.restarts[step]] = 0
        self.before.append(state)
        hidden = len(state)
        recalled = recurrent.dot(state)
        both = self.gates[step, : 2 * hidden]
        proposed = self.gates[step, 2 * hidden :]
        both += recalled[: 2 * hidden]
        np.tanh(both, out=both)
        both += 1
        both *= 0.5
        proposed += np.multiply(
            both[hidden:], recalled[2 * hidden :], out=self.admitted[step]
        )
        np.tanh(proposed, out=proposed)
        retained = np.subtract(state, proposed, out=self.retained[step])
        retained *= both[:hidden]
        return np.add(proposed, retained, out=self.states[step])

    def gradients(self, by_state: np.ndarray) -> Weights:
        """Backpropagate the loss's gradient by each step's state through the window, and no further.

        The gates are overwritten with the gradients by their arguments, so this can be done only once.
        """
        hidden = by_state.shape[1]
        recurrent = self.weights["recurrent"]
        by_recurrent = np.zeros_like(recurrent)
        by_recalled = np.empty_like(self.gates[0])
        by_update, by_reset, by_recall = by_recalled.reshape(3, hidden, -1)
        total = np.zeros_like(by_state[0])
        for step in reversed(range(len(by_state))):
            update, reset, proposed = self.gates[step].reshape(3, hidden, -1)
            total += by_state[step]
            kept = total * update
            total -= kept
            np.multiply(total, self.retained[step], out=by_update)
            by_proposed = np.multiply(
                total, 1 - np.square(proposed, out=proposed), out=proposed
            )
            np.multiply(by_proposed, reset, out=by_recall)
            np.multiply(by_proposed - by_recall, self.admitted[step], out=by_reset)
            self.gates[step, : 2 * hidden] = by_recalled[: 2 * hidden]
            by_recurrent += by_recalled.dot(self.before[step].T)
            np.add(kept, recurrent.T.dot(by_recalled), out=total)
            if step in self.restarts:
                total[:, self.restarts[step]] = 0

        by_input, by_bias = np.hsplit(
            (self.gates @ self.embedded).sum(axis=0), [hidden]
        )
        by_embedding = np.zeros_like(self.weights["embedding"].T, order="C")
        for row, by_embedded in zip(
            by_embedding, (self.weights["input"].T @ self.gates).transpose(1, 0, 2)
        ):
            np.add.at(row, self.inputs.ravel(), by_embedded.ravel())
        return {
            "embedding": by_embedding.T,
            "input": by_input,
            "bias": by_bias,
            "recurrent": by_recurrent,
        }


class HierarchicalSoftmax:
    """The two softmaxes for the `targets` (steps by lanes) of one window. Steps are sorted by their target's class."""

    def __init__(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        exp: Callable = close_exp,
    ):
        classes, class_size, width = weights["unit_output"].shape
        self.weights, self.shape = weights, targets.shape
        self.order = np.argsort(targets.ravel().astype(np.uint16), kind="stable")
        ordered = targets.ravel()[self.order]
        columns = np.arange(targets.size)
        parts = pairwise(
            np.searchsorted(ordered, class_size * np.arange(classes + 1)).tolist()
        )
        self.parts = [
            (number, slice(start, end))
            for number, (start, end) in enumerate(parts)
            if end > start
        ]
        target_class = ordered // class_size
        self.truths = [
            row * targets.size + columns
            for row in (target_class, ordered - class_size * target_class)
        ]

        self.features = (
            _append_bias_term(states.transpose(0, 2, 1))
            .reshape(-1, width)
            .take(self.order, axis=0)
        )
        unit_logits = np.empty((class_size, targets.size), states.dtype)
        for number, part in self.parts:
            np.matmul(
                weights["unit_output"][number],
                self.features[part].T,
                out=unit_logits[:, part],
            )
        class_logits = weights["class_output"] @ self.features.T
        logits = {"class_output": class_logits, "unit_output": unit_logits}
        self.odds = [
            exp(_stabilize_logits(values, weights[name]))
            for name, values in logits.items()
        ]

    def log_probs(self) -> np.ndarray:
        """The natural logarithm of each target's probability."""
        of_class, in_class = (
            odds.take(truth) / odds.sum(axis=0)
            for odds, truth in zip(self.odds, self.truths)
        )
        probs = np.empty(len(self.order))
        probs[self.order] = of_class.astype(float) * in_class
        return np.log(np.maximum(probs, np.finfo(float).tiny)).reshape(self.shape)

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """The summed loss's gradients by the output weights and by the states. This can be done only once."""
        for odds, truth in zip(self.odds, self.truths):
            odds *= 1 / odds.sum(axis=0)
            odds.ravel()[truth] -= 1
        (by_class, by_unit), unit_output = self.odds, self.weights["unit_output"]
        by_features = by_class.T @ self.weights["class_output"][:, :-1]
        by_output = np.zeros_like(unit_output)
        through_units = np.empty_like(by_features)
        for number, part in self.parts:
            np.matmul(by_unit[:, part], self.features[part], out=by_output[number])
            np.matmul(
                by_unit[:, part].T, unit_output[number, :, :-1], out=through_units[part]
            )
        by_features += through_units
        unsorted = np.empty_like(self.order)
        unsorted[self.order] = np.arange(len(unsorted))
        by_state = (
            by_features.take(unsorted, axis=0)
            .reshape(*self.shape, -1)
            .transpose(0, 2, 1)
        )
        return {
            "class_output": by_class @ self.features,
            "unit_output": by_output,
        }, np.ascontiguousarray(by_state)


def train(optimizer: Adam, stream: np.ndarray, shape: NetworkConfig) -> None:
    """One pass of truncated backpropagation over a stream. Its start is repeated to fill the last lane."""
    lanes = min(shape.lanes, -(-len(stream) // (4 * shape.window)))
    steps = -(-len(stream) // (lanes * shape.window)) * shape.window
    starts = np.arange(lanes) * steps + np.arange(-1, shape.window)[:, None]
    state = np.zeros((shape.hidden, lanes), np.float32)
    for step in range(0, steps, shape.window):
        units = stream.take(starts + step, mode="wrap").astype(np.int64)
        recurrence = GRUForwardPass(optimizer.weights, units[:-1], state)
        by_output, by_state = HierarchicalSoftmax(
            optimizer.weights, recurrence.states, units[1:], rough_exp
        ).gradients()
        optimizer.step(by_output | recurrence.gradients(by_state))
        state = recurrence.states[-1]


def compute_log_likelihoods(
    weights: Weights, stream: np.ndarray, bounds: np.ndarray, window: int
) -> np.ndarray:
    """The natural log-probability of each whole text of a stream. No text is split between lanes."""
    lane_size = len(stream) // _SCORING_BATCH_SIZE + 1
    places = bounds[:-1][run_start_mask(bounds[:-1] // lane_size)]
    ends = np.append(places[1:], len(stream))
    state = np.zeros(
        (weights["embedding"].shape[1], len(places)), weights["embedding"].dtype
    )
    log_probs = np.empty(len(stream), state.dtype)
    while len(places):
        # As lanes finish, the others take longer windows, which keeps the arrays large enough to be fast.
        steps = min(
            window * max(_SCORING_BATCH_SIZE // len(places), 1),
            int((ends - places).max()),
        )
        positions = places + np.arange(-1, steps)[:, None]
        units = stream.take(positions, mode="wrap").astype(np.int64)
        states = GRUForwardPass(weights, units[:-1], state).states
        own = positions[1:] < ends
        log_probs[positions[1:][own]] = HierarchicalSoftmax(
            weights, states, units[1:]
        ).log_probs()[own]
        going = places + steps < ends
        places = places[going] + steps
        ends = ends[going]
        state = states[-1].compress(going, axis=1)
    return row_sums(log_probs.astype(np.float64), bounds)


def _append_bias_term(vectors: np.ndarray) -> np.ndarray:
    """Each vector with a last component of 1, so that a matrix product adds the bias."""
    extended = np.ones((*vectors.shape[:-1], vectors.shape[-1] + 1), vectors.dtype)
    extended[..., :-1] = vectors
    return extended


def _stabilize_logits(logits: np.ndarray, output_weights: np.ndarray) -> np.ndarray:
    """Shift each column to where its exponentials are safe. States lie within ±1, so small weights need no shift."""
    if np.abs(output_weights).sum(axis=-1).max() > MAX_ABS_EXPONENT:
        logits -= logits.max(axis=0) - MAX_ABS_EXPONENT
        np.maximum(logits, -MAX_ABS_EXPONENT, out=logits)
    return logits
