"""A small text classifier in numpy: convolutions over embedded symbols, max-pooled over the whole text."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Layout:
    """Texts laid out in one array, each padded so that every window starts at a multiple of the stride."""

    symbols: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


@dataclass
class MaxPoolNet:
    """``filters`` filters of each width slide over the text in steps of ``stride``.

    Symbols are numbers below ``n_symbols``; that number itself is padding and
    embeds to zeros. Widths are multiples of the stride. Each filter's largest
    response, squashed, is one feature of a logistic output.
    """

    n_symbols: int
    dims: int
    widths: tuple[int, ...]
    filters: int
    stride: int = 1
    seed: int = 0
    table: np.ndarray = field(init=False)
    kernel: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)
    bias: float = 0.0

    def __post_init__(self) -> None:
        draw = np.random.default_rng(self.seed)
        self.table = draw.normal(0, 0.1, (self.n_symbols + 1, self.dims)).astype(np.float32)
        self.table[-1] = 0
        rows = self.stride * self.dims
        self.kernel = draw.normal(0, 1 / np.sqrt(rows), (rows, self.filters * sum(self.taps))).astype(np.float32)
        self.weights = draw.normal(0, 0.1, self.filters * len(self.widths)).astype(np.float32)

    @property
    def taps(self) -> list[int]:
        return [w // self.stride for w in self.widths]

    def to_rows(self) -> np.ndarray:
        """All parameters in rows of ``dims`` values: the embeddings, then the rest, filled up with zeros."""
        rest = np.concatenate([self.kernel.ravel(), self.weights, [self.bias]]).astype(np.float32)
        return np.concatenate([self.table, np.pad(rest, (0, -len(rest) % self.dims)).reshape(-1, self.dims)])

    def from_rows(self, rows: np.ndarray) -> MaxPoolNet:
        """Take over parameters laid out by ``to_rows``."""
        rest = rows[len(self.table) :].ravel()
        kernel, weights = self.kernel.size, self.weights.size
        self.table, self.kernel = rows[: len(self.table)].copy(), rest[:kernel].reshape(self.kernel.shape).copy()
        self.weights, self.bias = rest[kernel : kernel + weights].copy(), float(rest[kernel + weights])
        return self

    def lay_out(self, symbols: np.ndarray, bounds: np.ndarray) -> Layout:
        """Pad the texts ``symbols[bounds[i]:bounds[i + 1]]``; an empty one becomes a window of padding."""
        counts = np.maximum(1, -(-np.diff(bounds) // self.stride))
        starts = np.concatenate([[0], np.cumsum(counts + max(self.taps) - 1)])
        padded = np.full(starts[-1] * self.stride, self.n_symbols, np.int32)
        for i, start in enumerate((starts[:-1] * self.stride).tolist()):
            padded[start : start + bounds[i + 1] - bounds[i]] = symbols[bounds[i] : bounds[i + 1]]
        return Layout(padded, starts[:-1], counts)

    def responses(self, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
        """Embedded blocks of ``stride`` symbols, and each filter's response at every window."""
        blocks = self.table.take(layout.symbols, axis=0).reshape(-1, self.stride * self.dims)
        parts = blocks @ self.kernel
        out = np.zeros((len(blocks), self.filters * len(self.widths)), np.float32)
        column = 0
        for k, taps in enumerate(self.taps):
            own = out[:, k * self.filters : (k + 1) * self.filters]
            for tap in range(taps):
                own[: len(own) - tap] += parts[tap:, column : column + self.filters]
                column += self.filters
        return blocks, out

    def score(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        if len(bounds) < 2:
            return np.zeros(0)
        layout = self.lay_out(symbols, bounds)
        _, out = self.responses(layout)
        edges = np.stack([layout.starts, layout.starts + layout.counts], axis=1).ravel()
        if edges[-1] >= len(out):
            edges = edges[:-1]
        pooled = np.maximum.reduceat(out, edges, axis=0)[::2]
        return 1 / (1 + np.exp(-(np.tanh(pooled) @ self.weights + self.bias).astype(float)))

    def fit(
        self, texts: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, epochs: int, frozen: np.ndarray | None = None, table_rate: float = 1.0, rate: float = 0.01, batch: int = 32
    ) -> MaxPoolNet:
        """Minimise the weighted log loss with Adam; embeddings are updated where a maximum lies.

        Symbols marked in ``frozen`` keep their embeddings; the others learn
        ``table_rate`` times as fast as the filters.
        """
        draw = np.random.default_rng(self.seed + 1)
        dense = {"kernel": self.kernel, "weights": self.weights}
        moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in dense.items()}
        squares = np.full(len(self.table), 1e-4, np.float32)
        if frozen is not None:
            squares[:-1][frozen] = np.inf
        step, n_filters = 0, self.filters * len(self.widths)
        first_tap = np.repeat(np.concatenate([[0], np.cumsum(self.taps)[:-1]]), self.filters)
        for epoch in range(epochs):
            now = rate * (1 - epoch / epochs) + rate / 20
            order = draw.permutation(len(texts))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                bounds = np.concatenate([[0], np.cumsum([len(texts[i]) for i in own])])
                layout = self.lay_out(np.concatenate([texts[i] for i in own]), bounds)
                blocks, out = self.responses(layout)
                peak = np.stack([a + out[a : a + n].argmax(axis=0) for a, n in zip(layout.starts, layout.counts, strict=True)])
                hidden = np.tanh(np.take_along_axis(out, peak, axis=0))
                error = 1 / (1 + np.exp(-(hidden @ self.weights + self.bias))) - labels[own]
                error = (error * importance[own] / importance[own].sum()).astype(np.float32)
                slope = error[:, None] * self.weights * (1 - hidden**2)
                gradients = {"weights": hidden.T @ error + 1e-4 * self.weights, "kernel": np.zeros_like(self.kernel)}
                for tap in range(max(self.taps)):
                    active = np.flatnonzero(np.repeat(self.taps, self.filters) > tap)
                    columns = (first_tap[active] + tap) * self.filters + active % self.filters
                    places = peak[:, active] + tap
                    gradients["kernel"][:, columns] += np.einsum("df,dfr->rf", slope[:, active], blocks[places])
                    to_blocks = slope[:, active, None] * self.kernel[:, columns].T
                    touched = layout.symbols.reshape(-1, self.stride)[places].ravel()
                    self._update_table(touched, to_blocks.reshape(-1, self.dims), squares, now * table_rate)
                self.bias -= now * float(error.sum())
                step += 1
                for name, value in dense.items():
                    mean, square = moments[name]
                    mean += 0.1 * (gradients[name] - mean)
                    square += 0.001 * (gradients[name] ** 2 - square)
                    value -= now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
        return self

    def _update_table(self, touched: np.ndarray, gradient: np.ndarray, squares: np.ndarray, rate: float) -> None:
        """Adagrad with one step size for each embedding; padding stays zero."""
        ids, where = np.unique(touched, return_inverse=True)
        total = np.zeros((len(ids), self.dims), np.float32)
        np.add.at(total, where, gradient)
        squares[ids] += (total**2).mean(axis=1)
        self.table[ids] -= rate * total / np.sqrt(squares[ids])[:, None]
        self.table[-1] = 0
