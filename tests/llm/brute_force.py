"""Plain Python versions of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def benchmark_passages(documents, items, size=10):
    """(id, words, words hit, sorted item ids) of each document."""
    windows = defaultdict(set)
    for item, text in items:
        words = alphanumeric_words(text)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[at : at + size])].add(item)
    out = []
    for doc, text in documents:
        words, hit, found = alphanumeric_words(text), set(), set()
        for length in {len(w) for w in windows}:
            for at in range(len(words) - length + 1):
                if (own := tuple(words[at : at + length])) in windows:
                    hit.update(range(at, at + length))
                    found |= windows[own]
        out.append((doc, len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    return sorted(out, key=str)


class Components:
    def __init__(self, n):
        self.parent = list(range(n))

    def find(self, i):
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def link(self, a, b):
        self.parent[self.find(a)] = self.find(b)

    def smallest(self, ids):
        least = {}
        for i, own in enumerate(ids):
            least[self.find(i)] = min(least.get(self.find(i), own), own)
        return [least[self.find(i)] for i in range(len(ids))]


def similar_documents(documents, width, percent):
    """(id, shingles, component) of each document."""
    sets, holders, parts = [], defaultdict(list), Components(len(documents))
    for i, (_, text) in enumerate(documents):
        words = spaced_words(text)
        own = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        shared = Counter(j for shingle in own for j in holders[shingle])
        for shingle in own:
            holders[shingle].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                parts.link(i, j)
        sets.append(own)
    smallest = parts.smallest([doc for doc, _ in documents])
    return sorted((doc, len(sets[i]), smallest[i]) for i, (doc, _) in enumerate(documents))


def ranked_documents(documents, items, keep=10):
    """(item, rank, document, score) of the best documents for each item."""
    counts = [(doc, Counter(alphanumeric_words(text))) for doc, text in documents]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            norm = 25 + 75 * own.total() * n // max(1, length)
            score = 0
            for term in alphanumeric_words(text):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                    score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * norm))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:keep], 1)]
    return sorted(out, key=str)


def exact_notices(text, notices):
    """(words, sorted starts, sorted labels) of the places where a notice's words stand consecutively."""
    words, starts, labels = alphanumeric_words(text), [], set()
    for notice in notices:
        own = notice.phrase.split()
        for at in range(len(words)):
            if words[at : at + len(own)] == own:
                starts.append(at)
                labels.add(notice.label)
    return len(words), sorted(starts), sorted(labels)


def secret_spans(text, rules):
    """(start, order of the rule, end, kind) of every secret, sorted."""
    out = []
    for rank, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match[rule.group]) >= rule.least:
                out.append((match.start(), rank, match.end(), rule.kind))
    return sorted(out)


def masked(text, spans, mask="[secret]"):
    out, at = "", 0
    for start, _, end, _ in spans:
        if start >= at:
            out += text[at:start] + mask
        at = max(at, end)
    return out + text[at:]
