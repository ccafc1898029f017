"""Fingerprints of words, computed for whole Arrow columns at once.

A word is a run of word characters after lower-casing A-Z. Both character
classes used here treat every non-ASCII character alike, so they can be applied
to UTF-8 bytes directly. A word's fingerprint is a 64-bit polynomial hash of its
bytes; two different words agree with a probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def _lower_table(is_word: np.ndarray) -> np.ndarray:
    """Per byte: its lower-cased value, or 0 where the byte separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[~is_word] = 0
    return table


_codes = np.arange(256)
#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = _lower_table(
    ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 65) & (_codes <= 90)) | ((_codes >= 97) & (_codes <= 122)) | (_codes > 127)
)
#: Everything but ASCII white space. Byte 0 is a word character, written as 1.
NON_SPACE = _lower_table(~np.isin(_codes, [32, 9, 10, 11, 12, 13]))
NON_SPACE[0] = 255


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2^64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, factor in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """Words of a run of consecutive documents.

    ``first_doc`` is the index of the run's first document in its column;
    document ``i`` of the run owns ``hashes[bounds[i]:bounds[i + 1]]``. ``starts``
    and ``ends`` are the byte ranges of the words in ``data``.
    """

    first_doc: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column; nulls become empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets.astype(np.int64)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Arrow batches in slices of at most ``rows`` rows, for work that takes many times the memory of its texts."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def words_of(column: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Fingerprint every word of a text column, in runs of documents of about half a megabyte.

    A document is never cut: a longer one makes a run of its own.
    """
    if not len(column):
        return
    data, offsets = binary_column(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        yield _fingerprint(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], table)
        first = last


def _fingerprint(first_doc: int, raw: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    data = np.frombuffer(raw.tobytes().translate(table.tobytes()), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    opening = inside[1:-1] & ~inside[:-2]
    closing = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opening[edges] = inside[edges + 1]  # a word never runs on into the next document
    closing[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opening), np.flatnonzero(closing) + 1
    up, down = _Powers.upto(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES.take(data, mode="clip") * up[: len(data)], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * down[starts])
    return Words(first_doc, hashes, np.searchsorted(starts, offsets), starts, ends, data)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of ``width`` consecutive words, one for each position where they fit."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k : k + len(out)]) * np.uint64(_MULTIPLIER) + np.uint64(k + 1)
    return mix(out)


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    bounds = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, kind))


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed numbers, which is what a SQL bigint holds."""
    return np.ascontiguousarray(values).view(np.int64)
