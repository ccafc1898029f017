"""Find secrets with an incremental ledger of scanned contents.

Every version of a text is addressed by the SHA-256 of its content. The ledger
records which rules, in which version, have seen a content and what they found.
A run scans each content once, and only with the rules that have not seen it,
then joins the findings back to every row that holds the content. All steps are
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.storage import stored

SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"
#: Matches of a text that are handled at once, and characters that are cut out at once.
CHUNK = 512
BLOCK = 4096


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``hint`` is a text that every match holds; contents without it are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    hint: str = ""
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
OTHER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hint="-----BEGIN "),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", hint="eyJ"),
    Rule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@", hint="://"),
)
ALL_RULES = BASE_RULES + OTHER_RULES


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(
    items: Column, kind: str, advance: Callable[[Column, Column], Column], join: Callable[[Column, Column], Column], row: Callable[[Column, Column], Column]
) -> Column:
    """``row(at, item)`` for every item, where ``at`` starts at 0 and every item moves it on with ``advance``.

    An accumulator that holds all rows would be copied for every item, which takes
    quadratic time in a text full of matches. So items are cut into chunks: each
    chunk's own ``at`` is found first, ``join`` adds up those of earlier chunks, and
    only a chunk's rows are copied. Null rows are left out. ``kind`` is the type of a row.
    """
    zero = F.lit(0).cast("long")

    def rows(chunk: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("rows"))

        def step(done: Column, item: Column) -> Column:
            more = F.concat(done["rows"], F.array(row(done["at"], item)))
            return F.struct(advance(done["at"], item).alias("at"), more.alias("rows"))

        return F.aggregate(chunk, start, step)["rows"]

    def with_starts(chunks: Column) -> Column:
        own = F.transform(chunks, lambda chunk: F.aggregate(chunk, zero, advance))
        return _bound(own, lambda ends: F.transform(chunks, lambda chunk, i: rows(chunk, F.aggregate(F.slice(ends, F.lit(1), i), zero, join))))

    chunks = _bound(items, lambda all: F.transform(F.sequence(F.lit(0), F.floor(F.size(all) / CHUNK).cast("int")), lambda i: F.slice(all, i * CHUNK + 1, F.lit(CHUNK))))
    return F.array_compact(F.flatten(_bound(chunks, with_starts)))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Places of a rule's matches, in characters from 0, end exclusive.

    The texts between the matches and the matches themselves alternate, so a
    running sum of their lengths gives each match its place.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), lambda piece: F.length(piece).cast("long"))
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda match: F.length(match).cast("long"))
    secrets = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(between.alias("gap"), matches.alias("size"), F.transform(secrets, F.length).alias("secret"))

    def span(at: Column, one: Column) -> Column:
        first = at + one["gap"]
        found = F.struct(first.alias("start"), F.lit(rank).alias("rank"), (first + one["size"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.when(one["secret"] >= rule.least, found)

    present = text.rlike(rule.pattern)
    if rule.hint:
        present = text.contains(rule.hint) & present
    found = _running(steps, SPANS[6:-1], lambda at, one: at + one["gap"] + F.coalesce(one["size"], F.lit(0)), lambda a, b: a + b, span)
    return F.when(present, found).otherwise(F.array().cast(SPANS))


def content_address(text: Column) -> Column:
    """The SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """New ledger rows for the contents of ``versions.text`` and the rules that have not seen them.

    A ledger row has the ``blob`` address, the ``rules`` applied and the ``spans``
    found. Append the result to the ledger to make the next run incremental.
    """
    contents = versions.select(content_address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    contents = contents.groupBy("blob").agg(F.any_value("text").alias("text"))
    names = F.array(*(F.lit(r.name) for r in rules))
    if ledger is None:
        unseen = contents.withColumn("rules", names)
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        missing = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
        unseen = contents.join(seen, "blob", "left").select("blob", "text", missing.alias("rules")).where(F.size("rules") > 0)
    found = [
        F.when(F.array_contains("rules", rule.name), _spans(F.col("text"), rule, rank)).otherwise(F.array().cast(SPANS))
        for rank, rule in enumerate(rules)
    ]
    return unseen.select("blob", "rules", F.array_sort(F.concat(*found)).alias("spans"))


def find_secrets(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = ALL_RULES) -> tuple[DataFrame, DataFrame]:
    """``versions`` with their ``spans`` of secrets, and the ledger with this run's rows added.

    Each span has its start and end in characters (end exclusive) and its kind;
    spans are sorted by start, then by the order of ``rules``, and those of
    different kinds may overlap. Null and empty texts have none. Rows with equal
    texts share one scan. A column ``spans`` of the input is replaced. Findings of
    rules or rule versions that are no longer asked for are left out.
    """
    new = stored(scan_unseen(versions, ledger, rules), "secret-ledger")
    whole = new if ledger is None else ledger.select("blob", "rules", "spans").unionByName(new)
    current = whole
    if ledger is not None:
        asked = F.array(*(F.lit(r.name) for r in rules))
        rule_of = F.transform(F.filter("rules", lambda name: F.array_contains(asked, name)), lambda name: F.split(name, "@")[0])
        kept = F.filter("spans", lambda span: F.array_contains(rule_of, span["kind"]))
        current = whole.select("blob", kept.alias("spans")).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    columns = [F.col(f"`{c}`") for c in versions.columns if c != "spans"]
    addressed = versions.select(*columns, content_address(F.col("text")).alias("blob"))
    return addressed.join(current.select("blob", "spans"), "blob", "left").drop("blob"), whole


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans become one."""
    piece = "struct<start: bigint, end: bigint>"

    def before(at: Column, span: Column) -> Column:
        return F.when(span["start"] >= at, F.struct(at.alias("start"), span["start"].alias("end")))

    def cut(blocks: Column) -> Column:
        def own(part: Column) -> Column:
            first, last = F.floor(part["start"] / BLOCK), F.floor((part["end"] - 1) / BLOCK)
            around = F.array_join(F.slice(blocks, (first + 1).cast("int"), (last - first + 1).cast("int")), "")
            inside = F.substring(around, (part["start"] % BLOCK + 1).cast("int"), (part["end"] - part["start"]).cast("int"))
            return F.when(part["end"] > part["start"], inside).otherwise("")

        kept = _running(spans, piece, lambda at, span: F.greatest(at, span["end"]), lambda a, b: F.greatest(a, b), before)
        rest = F.struct(F.array_max(F.transform(spans, lambda span: span["end"])).alias("start"), F.length(text).cast("long").alias("end"))
        return F.array_join(F.transform(F.concat(kept, F.array(rest)), own), mask)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _bound(blocks, cut)).otherwise(text)
