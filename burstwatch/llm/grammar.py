"""Re-Pair compression of id sequences: frequent pairs become symbols of their own, again and again.

A rule names a pair of earlier symbols. The compressed sequence, the rules and the
number of ids that every rule expands to are all that is needed to decode any part
of the sequence without the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair becomes a rule when a round replaces it at least this often.
LEAST_USES = 8
#: Rounds end when one shortens the sequence by a smaller share than this.
LEAST_GAIN = 0.02
_TABLE_BITS = 17
_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass
class Grammar:
    """``symbols`` under ``rules`` (rows of two symbols); rule ``k`` is symbol ``terminals + k`` and yields ``lengths[k]`` ids."""

    terminals: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        made = np.arange(len(self.rules)) + self.terminals
        while (deeper := made >= self.terminals).any():
            at = np.cumsum(1 + deeper) - 1 - deeper
            pairs = self.rules[made[deeper] - self.terminals]
            made = np.repeat(made, 1 + deeper)
            made[at[deeper]], made[at[deeper] + 1] = pairs[:, 0], pairs[:, 1]
        #: What every symbol expands to, one after another, and where each begins.
        self._all = np.append(np.arange(self.terminals, dtype=np.uint32), made.astype(np.uint32))
        self._sizes = np.append(np.ones(self.terminals, np.int64), self.lengths)
        self._first = np.cumsum(self._sizes) - self._sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of some of the symbols."""
        sizes = self._sizes[symbols]
        ends = np.cumsum(sizes)
        places = np.repeat(self._first[symbols] - ends + sizes, sizes)
        return self._all[places + np.arange(len(places))]

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``end``; only the symbols that hold them are expanded."""
        sizes = self._sizes[self.symbols]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        end = total if end is None else min(end, total)
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end, side="left") + 1
        before = int(ends[first] - sizes[first])
        return self.expand(self.symbols[first:last])[start - before : end - before]


def symbol_type(terminals: int) -> str:
    """The stored type of symbols: vocabularies of up to 60,000 ids leave room for rules within 16 bits."""
    return "<u2" if terminals <= 60_000 else "<u4"


def _frequent_pairs(pairs: np.ndarray, slots: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A table with the most frequent pair of each slot, and how often it occurs (0 if less than ``LEAST_USES`` times)."""
    found = np.sort(pairs[inner])
    edges = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
    uses = np.diff(np.append(edges, len(found)))
    enough = np.flatnonzero(uses >= LEAST_USES)
    enough = enough[np.argsort(uses[enough], kind="stable")]
    names, uses = found[edges[enough]], uses[enough]
    owner, count = np.zeros(1 << _TABLE_BITS, pairs.dtype), np.zeros(1 << _TABLE_BITS, np.int32)
    owner[_slots(names)] = names
    count[_slots(names)] = uses
    return owner, count


def _slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (pairs * pairs.dtype.type(_MULTIPLIER >> (64 - bits) | 1)) >> pairs.dtype.type(bits - _TABLE_BITS)


def compress(ids: np.ndarray, bounds: np.ndarray, terminals: int) -> tuple[Grammar, np.ndarray]:
    """The grammar of ``ids``, and where each document starts among its symbols.

    Document ``i`` owns ``ids[bounds[i]:bounds[i + 1]]`` and no pair reaches over its
    end. Of overlapping pairs the more frequent one is replaced. Rules end when
    the symbols' type holds no more of them.
    """
    small = symbol_type(terminals) == "<u2"
    limit, kind = (1 << 16, np.uint32) if small else (1 << 31, np.uint64)
    half = kind(4 * kind().itemsize)
    symbols = ids.astype(kind)
    last = np.zeros(len(ids) + 1, bool)  # whether a symbol is the last one of its document
    last[bounds] = True
    last = last[1:]
    rules, made = [np.zeros((0, 2), np.int64)], terminals
    while made < limit and len(symbols) > 1:
        inner = ~last[:-1]
        pairs = (symbols[:-1] << half) | symbols[1:]
        slots = _slots(pairs)
        owner, count = _frequent_pairs(pairs, slots, inner)
        uses = count[slots] * ((owner[slots] == pairs) & inner)
        best = uses > 0
        best[1:] &= uses[1:] >= uses[:-1]
        best[:-1] &= uses[:-1] >= uses[1:]
        tied = np.flatnonzero(best[1:] & (uses[1:] == uses[:-1])) + 1
        if len(tied):  # of equally frequent pairs in a row, every other one
            before = np.arange(len(tied)) - np.maximum.accumulate(np.where(np.append(True, np.diff(tied) > 1), np.arange(len(tied)), 0))
            best[tied[before % 2 == 0]] = False
        at = np.flatnonzero(best)
        replaced = np.bincount(slots[at], minlength=1 << _TABLE_BITS)
        new = np.flatnonzero(replaced >= LEAST_USES)
        new = new[np.argsort(-replaced[new], kind="stable")][: limit - made]
        names = np.zeros(1 << _TABLE_BITS, kind)
        names[new] = made + np.arange(len(new))
        named = names[slots[at]]
        at, named = at[named > 0], named[named > 0]
        if not len(at):
            break
        rules.append(np.stack([owner[new] >> half, owner[new] & kind((1 << int(half)) - 1)], axis=1).astype(np.int64))
        made += len(new)
        symbols[at], last[at] = named, last[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, last = symbols[kept], last[kept]
        if len(at) < LEAST_GAIN * len(kept):
            break
    lengths = np.ones(terminals, np.int64)
    for pairs in rules:  # a round's rules name only symbols of earlier rounds
        lengths = np.append(lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]])
    grammar = Grammar(terminals, symbols.astype(symbol_type(terminals)), np.concatenate(rules), lengths[terminals:])
    starts = np.searchsorted(np.append(0, np.cumsum(grammar._sizes[grammar.symbols])), bounds)
    return grammar, starts
