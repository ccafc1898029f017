"""Find short licence notices in texts, also misspelt ones.

A notice is a short phrase. With at most ``k`` edits allowed, a phrase cut into
``k + 1`` pieces keeps at least one piece unchanged (the pigeonhole principle),
so exact searches for the pieces locate every candidate. The ``regex`` library's
bounded-error matching then checks the surroundings of each candidate and
counts its edits.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.words import ALPHANUMERIC


@dataclass(frozen=True)
class Notice:
    """A phrase in lower-case words, its label, and the edits allowed in it."""

    phrase: str
    label: str
    edits: int = 0


#: Notices that count as exact places when their words stand consecutively.
BASE_NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 2),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit", 1),
)
#: Further notices, which only add labels.
OTHER_NOTICES = (
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("all rights reserved", "reserved", 2),
)

_TO_WORDS = ALPHANUMERIC.copy()
_TO_WORDS[_TO_WORDS == 0] = ord(" ")
_TO_WORDS = _TO_WORDS.tobytes()

_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("base_starts", pa.list_(pa.int64())),
        ("base_labels", pa.list_(pa.string())),
        (
            "notices",
            pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("edits", pa.int32()), ("score", pa.float64())])),
        ),
    ]
)
_COLUMNS = (
    "n_words bigint, base_starts array<bigint>, base_labels array<string>, "
    "notices array<struct<label: string, first_word: bigint, end_word: bigint, edits: int, score: double>>"
)


def pieces(notice: Notice) -> list[tuple[int, bytes]]:
    """The phrase cut into one piece more than the edits allowed, with their offsets."""
    text, n = notice.phrase.encode(), notice.edits + 1
    cuts = [round(i * len(text) / n) for i in range(n + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


class _Search:
    """Finds one notice in a text given as words between single spaces."""

    def __init__(self, notice: Notice):
        self.notice = notice
        self.exact = f" {notice.phrase} ".encode()
        self.pieces = pieces(notice)
        self.fuzzy = regex.compile(rf"(?<= )(?:{regex.escape(notice.phrase, literal_spaces=True)}){{e<={notice.edits}}}(?= )", regex.BESTMATCH)

    def exact_starts(self, text: bytes) -> list[int]:
        starts, at = [], text.find(self.exact)
        while at >= 0:
            starts.append(at + 1)
            at = text.find(self.exact, at + 1)
        return starts

    def matches(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and edits of every match within the allowed edits, by start.

        Exact matches come first, and misspelt ones only where there is room. Matches
        are kept in order, so each candidate is compared with its neighbours alone.
        """
        size, slack = len(self.notice.phrase), self.notice.edits + 1
        found = [(at, at + size, 0) for at in self.exact_starts(text)]
        if self.notice.edits:
            for offset, piece in self.pieces:
                at = text.find(piece)
                while at >= 0:
                    before = bisect(found, (at, len(text)))  # matches that start at or before the piece
                    if not (before and at < found[before - 1][1]):
                        # Up to the allowed edits may come before the piece; each is at most four bytes long.
                        match = self._verify(text, max(0, at - offset - 4 * slack), at - offset + size + 4 * slack)
                        place = bisect(found, match) if match else 0
                        if match and not (place and match[0] < found[place - 1][1]) and not (place < len(found) and found[place][0] < match[1]):
                            found.insert(place, match)
                    at = text.find(piece, at + 1)
        return found

    def _verify(self, text: bytes, low: int, high: int) -> tuple[int, int, int] | None:
        """The best match in a stretch of the text."""
        around = text[low:high].decode("utf-8", "ignore")
        cut = len(text[low:high]) - len(around.encode())  # bytes of characters cut at the ends
        match = self.fuzzy.search(around)
        if not match:
            return None
        start = low + len(around[: match.start()].encode())
        if text[start - 1 : start] != b" ":
            start += cut
        return start, start + len(match[0].encode()), sum(match.fuzzy_counts)


def scan_notices(
    documents: DataFrame, base: tuple[Notice, ...] = BASE_NOTICES, others: tuple[Notice, ...] = OTHER_NOTICES
) -> DataFrame:
    """The licence notices of each ``text``, beside the other columns.

    Adds ``n_words``; ``base_starts`` and ``base_labels`` for places where the words
    of a base notice stand consecutively; and ``notices``: every exact or misspelt
    notice with its label, word range, edits and a score of 1 minus the share of
    edited characters. Null and empty texts have no words and no notices. Columns
    of these names in the input are replaced.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [(_Search(n), n in base) for n in (*base, *others)]
        for batch in batches:
            rows = [_row(text, searches) for text in batch["text"].cast(pa.binary()).to_pylist()]
            added = pa.RecordBatch.from_pylist(rows, _SCHEMA)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *added.columns], [*columns, *_SCHEMA.names])

    columns = [c for c in documents.columns if c != "text" and c not in _SCHEMA.names]
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns)
    return documents.select(*(F.col(f"`{c}`") for c in columns), "text").mapInArrow(scan, f"{kinds}, {_COLUMNS}")


def _row(text: bytes | None, searches: list[tuple[_Search, bool]]) -> dict:
    words = (text or b"").translate(_TO_WORDS).split()
    line = b" %b " % b" ".join(words)
    starts, labels, notices = [], set(), []
    for search, is_base in searches:
        if not any(piece in line for _, piece in search.pieces):
            continue
        first, last = -1, 0
        for start, end, edits in search.matches(line):
            first, last = first + line.count(b" ", last, start), start
            score = max(0.0, 1 - edits / len(search.notice.phrase))
            end_word = first + line.count(b" ", start, end) + 1
            notices.append({"label": search.notice.label, "first_word": first, "end_word": end_word, "edits": edits, "score": score})
            if is_base and not edits:
                starts.append(first)
                labels.add(search.notice.label)
    return {"n_words": len(words), "base_starts": sorted(starts), "base_labels": sorted(labels), "notices": notices}
