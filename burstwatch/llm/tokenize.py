"""Token ids of whole documents, with each distinct run of characters encoded once."""

from __future__ import annotations

import re
import struct

from tokenizers import Tokenizer, pre_tokenizers

#: Encoded runs that a worker remembers, about 200 bytes each.
REMEMBERED_RUNS = 600_000

_RUNS = re.compile(rb"[a-z\x80-\xff]+|[^a-z\x80-\xff \t-\r]+")
#: Characters that are no letters, or whose lower-case form isn't one alone, among the bytes of Latin letters: × ÷ İ.
_NO_LETTERS = (b"\xc3\x97", b"\xc3\xb7", b"\xc4\xb0")
_PLAIN = bytes([*(c for c in range(128) if c != ord("'")), *range(0x80, 0xC0), 0xC3, 0xC4, 0xC5])


class CachedTokenizer(dict):
    """Encodes with a lower-casing word tokenizer that drops white space; a mapping from runs to packed ids.

    Such a tokenizer never joins a letter with a symbol or characters across white
    space, so a text's ids are those of its runs, one after another. Only
    contractions, special tokens and characters outside ASCII that may not be
    letters break this rule: texts with an apostrophe, ``<|`` or such characters are
    cut at white space only. Ids are packed as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.latin = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def __missing__(self, run: bytes) -> bytes:
        text = run.decode().lower()
        if text.isalpha() and all(c <= "z" or "ß" <= c <= "ÿ" for c in text):
            ids = [token.id for token in self.model.tokenize(text.translate(self.latin))]
        else:
            ids = self.tokenizer.encode(run.decode(), add_special_tokens=False).ids
        if len(self) >= REMEMBERED_RUNS:
            self.clear()
        self[run] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a UTF-8 text."""
        text = text.lower()
        if text.translate(None, _PLAIN) or b"<|" in text or any(c in text for c in _NO_LETTERS):
            runs = text.split()
        else:
            runs = _RUNS.findall(text)
        return b"".join(map(self.__getitem__, runs))


_loaded: dict[str, CachedTokenizer] = {}


def cached_tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = CachedTokenizer(path)
    return _loaded[path]
