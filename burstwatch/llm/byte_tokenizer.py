"""Token ids of whole text columns under a byte-level tokenizer, with each distinct piece encoded once."""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from burstwatch.llm.words import binary_column

#: Encoded pieces that a worker remembers, about 150 bytes each.
REMEMBERED_PIECES = 1_000_000
#: Bytes of text handled at once; a longer document makes a run of its own.
RUN_BYTES = 1 << 23

_LETTER, _DIGIT, _SYMBOL, _SPACE, _OTHER = 1, 2, 3, 4, 5
_codes = np.arange(256)
_CLASSES = np.full(256, _OTHER, np.uint8)
_CLASSES[33:127] = _SYMBOL
_CLASSES[48:58] = _DIGIT
_CLASSES[(_codes < 128) & np.isin(_codes | 32, np.arange(97, 123))] = _LETTER
_CLASSES[[32, 9, 10, 11, 12, 13]] = _SPACE

#: Pieces that the tokenizer keeps whole before it merges bytes.
_SINGLE = re.compile(
    rb" ?(?:(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4\xc5][\x80-\xbf])+|[0-9]+|[!-&(-/:-@\[-`{-~]+)"
)
#: The printable stand-in of each byte in a byte-level vocabulary: printable Latin-1 characters
#: stand for themselves, the others follow from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_STAND_INS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class ByteTokenizer(dict):
    """Encodes text columns with a byte-level tokenizer that splits letters, digits, symbols and white space.

    Such a tokenizer always starts a new token where a letter, digit or symbol is
    followed by something of another kind, except after an apostrophe. Texts are
    cut there, so most pieces are words that occur often, and each distinct piece
    goes through the tokenizer once. Characters outside Latin letters may be of any
    kind and are not cut from their neighbours; texts that name a special token are
    not cut at all. The object itself maps pieces to their ids as packed unsigned
    32-bit numbers.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: bytes) -> bytes:
        if _SINGLE.fullmatch(piece):
            if piece.isascii():
                text = piece.decode().replace(" ", _STAND_INS[32])
            else:
                text = piece.decode("latin-1").translate(_STAND_INS)
            ids = [token.id for token in self.model.tokenize(text)]
        else:
            ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        self[piece] = packed = struct.pack(f"={len(ids)}I", *ids)
        return packed

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Byte positions where pieces start, and the end of the data; ``bounds`` are the documents'."""
        kind = _CLASSES[data]
        lead = np.flatnonzero((data >= 0xC3) & (data <= 0xC5))
        if len(lead):
            lead = lead[(data[lead] > 0xC3) | ((data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7))]
            kind[lead] = kind[lead + 1] = _LETTER
        cut = np.ones(len(data) + 1, bool)
        before, after = kind[:-1], kind[1:]
        cut[1:-1] = (before != after) & (before <= _SYMBOL) & (after != _OTHER) & (data[:-1] != ord("'"))
        text = data.tobytes()
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                doc = int(np.searchsorted(bounds, at, side="right"))
                cut[bounds[doc - 1] : bounds[doc]] = False
                at = text.find(special, int(bounds[doc]))
        cut[bounds] = True
        return np.flatnonzero(cut)

    def _encode_run(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts = self._cuts(data, bounds)
        offsets = pa.py_buffer(cuts.astype(np.int32))
        pieces = pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        distinct, which = pieces.dictionary.to_pylist(), pieces.indices.to_numpy()
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        packed = list(map(self.__getitem__, distinct))
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        first = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        places = np.repeat(first[which] - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
        ids = np.frombuffer(b"".join(packed), np.uint32)[places]
        return ids, np.append(0, ends)[np.searchsorted(cuts, bounds)]

    def encode(self, column: pa.Array):
        """Yield ``(first document, ids, bounds)`` for runs of documents; nulls count as empty texts.

        Document ``first + i`` owns ``ids[bounds[i]:bounds[i + 1]]``.
        """
        if not len(column):
            return
        data, offsets = binary_column(column)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, side="right")) - 1)
            yield first, *self._encode_run(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last


_loaded: dict[str, ByteTokenizer] = {}


def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteTokenizer(path)
    return _loaded[path]
