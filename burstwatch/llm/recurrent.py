"""A gated recurrent language model in numpy with a class-factored softmax."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

CLASSES = 32
SYMBOLS = CLASSES * CLASSES
HIDDEN = 16
WINDOW = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass
class RecurrentModel:
    """Predicts a symbol's class from the state, and the symbol from the state and its class.

    Symbol ``s`` is number ``s % 32`` of class ``s // 32``. ``inputs`` holds what
    each symbol adds to the three gates, ``state`` what the former state adds.
    ``squares`` are the sums of squared gradients so far, by which steps shrink.
    """

    inputs: np.ndarray
    state: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    squares: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def start(cls, counts: np.ndarray | None = None, seed: int = 0) -> RecurrentModel:
        """A model with random weights; with the symbols' ``counts``, it predicts these shares at first."""
        draw = np.random.default_rng(seed)
        shapes = ((SYMBOLS, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN + 1, CLASSES), (CLASSES, HIDDEN + 1, CLASSES))
        model = cls(*(draw.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))
        if counts is not None:
            shares = (counts + 0.5).reshape(CLASSES, CLASSES)
            model.classes[-1] = np.log(shares.sum(axis=1) / shares.sum())
            model.members[:, -1] = np.log(shares / shares.sum(axis=1, keepdims=True))
        return model

    @classmethod
    def unpack(cls, values: np.ndarray) -> RecurrentModel:
        """The model whose ``pack`` gave ``values``."""
        parts, at = [], 0
        for part in cls.start().parts:
            parts.append(np.asarray(values[at : at + part.size], np.float32).reshape(part.shape))
            at += part.size
        return cls(*parts)

    @property
    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.classes, self.members]

    def pack(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts])

    def run(self, symbols: np.ndarray, hidden: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states after each of a window's steps; ``symbols`` is steps by texts."""
        out = np.empty((*symbols.shape, HIDDEN), np.float32)
        for t, row in enumerate(self.inputs[symbols]):
            recurrent = hidden @ self.state
            gates = _sigmoid(row[:, : 2 * HIDDEN] + recurrent[:, : 2 * HIDDEN])
            keep, reset, inner = gates[:, :HIDDEN], gates[:, HIDDEN:], recurrent[:, 2 * HIDDEN :]
            fresh = np.tanh(row[:, 2 * HIDDEN :] + reset * inner)
            if trace is not None:
                trace.append((hidden, keep, reset, inner, fresh))
            hidden = out[t] = fresh + keep * (hidden - fresh)
        return out

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray, gradients: list | None = None) -> np.ndarray:
        """Natural log probability of each target; with ``gradients``, adds those of the mean loss and appends that of the states."""
        states = np.concatenate([states, np.ones((len(states), 1), np.float32)], axis=1)
        group, member = targets // CLASSES, targets % CLASSES
        by_class = _log_softmax(states @ self.classes)
        result = by_class[np.arange(len(targets)), group].astype(float)
        slope = None
        if gradients is not None:
            error = np.exp(by_class)
            error[np.arange(len(targets)), group] -= 1
            error /= len(targets)
            gradients[2] += states.T @ error
            slope = error @ self.classes.T
        order = np.argsort(group.astype(np.int8), kind="stable")
        edges = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(edges)):
            at = order[edges[c] : edges[c + 1]]
            own = states[at]
            within = _log_softmax(own @ self.members[c])
            result[at] += within[np.arange(len(at)), member[at]]
            if gradients is not None:
                error = np.exp(within)
                error[np.arange(len(at)), member[at]] -= 1
                error /= len(targets)
                gradients[3][c] += own.T @ error
                slope[at] += error @ self.members[c].T
        if gradients is not None:
            gradients.append(slope[:, :-1])
        return result

    def train(self, segments: np.ndarray, rate: float = 0.05) -> None:
        """Backpropagation truncated to windows of 16 steps, with the state carried on; one row for each segment."""
        self.squares = self.squares or [np.full_like(part, 1e-6) for part in self.parts]
        for first in range(0, len(segments), 256):
            rows = segments[first : first + 256].T
            hidden = np.zeros((rows.shape[1], HIDDEN), np.float32)
            for at in range(0, len(rows) - 1, WINDOW):
                trace: list = []
                given, targets = rows[:-1][at : at + WINDOW], rows[1:][at : at + WINDOW]
                states = self.run(given, hidden, trace)
                gradients = [np.zeros_like(part) for part in self.parts]
                self.log_probabilities(states.reshape(-1, HIDDEN), targets.ravel(), gradients)
                self._back(given, trace, gradients.pop().reshape(states.shape), gradients)
                for part, gradient, square in zip(self.parts, gradients, self.squares, strict=True):
                    square += gradient**2
                    part -= rate * gradient / np.sqrt(square)
                hidden = states[-1]

    def _back(self, given: np.ndarray, trace: list, slopes: np.ndarray, gradients: list) -> None:
        carried = np.zeros_like(slopes[0])
        to_inputs = np.empty((*given.shape, 3 * HIDDEN), np.float32)
        for t in reversed(range(len(given))):
            hidden, keep, reset, inner, fresh = trace[t]
            slope = slopes[t] + carried
            to_fresh = slope * (1 - keep) * (1 - fresh**2)
            to_keep = slope * (hidden - fresh) * keep * (1 - keep)
            to_reset = to_fresh * inner * reset * (1 - reset)
            to_inputs[t] = np.concatenate([to_keep, to_reset, to_fresh], axis=1)
            to_state = np.concatenate([to_keep, to_reset, to_fresh * reset], axis=1)
            gradients[1] += hidden.T @ to_state
            carried = slope * keep + to_state @ self.state.T
        np.add.at(gradients[0], given.ravel(), to_inputs.reshape(-1, 3 * HIDDEN))

    def score_texts(self, symbols: np.ndarray, bounds: np.ndarray, first: int, window: int = 64) -> np.ndarray:
        """Natural log probability of each whole text ``symbols[bounds[i]:bounds[i + 1]]``.

        All texts advance together, window by window, each with its own state;
        ``first`` is the symbol that stands before a text.
        """
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        lengths, starts = lengths[order], bounds[:-1][order]
        totals = np.zeros(len(lengths))
        hidden, last = np.zeros((len(lengths), HIDDEN), np.float32), np.full(len(lengths), first)
        for at in range(0, int(lengths[0]) if len(lengths) else 0, window):
            alive = int(np.searchsorted(-lengths, -at))  # longer than ``at``
            steps = min(window, int(lengths[0]) - at)
            places = np.minimum(starts[:alive] + at + np.arange(steps)[:, None], starts[:alive] + lengths[:alive] - 1)
            targets = symbols[places]
            given = np.concatenate([last[None, :alive], targets[:-1]])
            states = self.run(given, hidden[:alive])
            real = np.arange(steps)[:, None] < lengths[:alive] - at
            logs = np.zeros(targets.shape)
            logs[real] = self.log_probabilities(states[real], targets[real])
            totals[:alive] += logs.sum(axis=0)
            hidden, last = states[-1], targets[-1]
        result = np.empty(len(totals))
        result[order] = totals
        return result
