"""Personal data in texts: checked formats, and further spans chosen by boosted trees.

Four formats (mail addresses, IPv4 addresses, payment cards, phone numbers) are found by rule and
always reported. Generators with high recall also propose anything that looks like a number, an
address or a secret; trees on format and context features decide which proposals are added.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.boosting import BoostedTrees
from quarry.session import ship_package, stored_frame
from quarry.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "secret", "number", "address"]
BASE = KINDS[:4]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

#: High-recall proposals for the trees: a value after "=" or ":", long runs of mixed characters,
#: any longer number with separators, and spelled-out mail addresses.
PROPOSALS = {
    "secret": re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/-]{12,}(?![A-Za-z0-9_+/-])|(?<=[=:])[^\s\"'=:,;]{8,}|(?<=[=:]\")[^\s\"]{8,}"),
    "number": re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}"),
    "address": re.compile(r"[A-Za-z0-9._-]+ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]+)+"),
}
#: Words that announce a secret or a contact when they stand just before a value.
NAMES_SECRET = re.compile(r"(?:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key|private[_-]?key)\W{0,5}\Z", re.I)
NAMES_CONTACT = re.compile(r"(?:phone|tel|call|mobile|fax|card|account|iban|ssn|mail)\W{0,5}\Z", re.I)
#: Numbers that are dates, times or decimals.
PLAIN_NUMBER = re.compile(r"(?:19|20)[0-9]{2}[-. ][0-9]{1,2}[-. ][0-9]{1,2}(?:[ .:0-9-]*)|[0-9]{1,2}[-. ][0-9]{1,2}[-. ](?:19|20)[0-9]{2}|[0-9]+\.[0-9]+")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def checked_spans(text: str) -> list[Span]:
    """The four checked formats: for each, leftmost matches that don't overlap, less those that fail
    their check. Runs in time linear in the text."""
    out: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            out.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for run in DOTTED.finditer(text):
        parts = run.group().split(".")
        start = run.start()
        for i in range(0, len(parts) - 3, 4):
            size = sum(map(len, parts[i: i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i: i + 4]):
                out.append((start, 1, start + size))
            start += size + 1
    for found in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", found.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((found.start(), 2, found.end()))
    for found in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGIT.sub("", found.group())) <= 15:
            out.append((found.start(), 3, found.end()))
    return sorted(out)


def proposals(text: str) -> Iterator[Span]:
    for kind, pattern in PROPOSALS.items():
        if kind == "address" and "@" not in text and "at)" not in text and "at]" not in text:
            continue
        for found in pattern.finditer(text):
            yield found.start(), KINDS.index(kind), found.end()


class Covered:
    """Stretches of a text in order, none of which touch, with a search that doesn't visit them all."""

    def __init__(self, spans: list[Span] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, span: Span) -> bool:
        i = bisect_left(self.starts, span[2]) - 1
        return i >= 0 and self.ends[i] > span[0]

    def add(self, span: Span) -> None:
        """Add a span that meets none of the others."""
        i = bisect_left(self.starts, span[0])
        self.starts.insert(i, span[0])
        self.ends.insert(i, span[2])


def fills(span: Span, checked: list[Span]) -> bool:
    """Whether ``span`` lies on one of the sorted ``checked`` spans and fills half of it at least."""
    start, _, end = span
    at = bisect_left(checked, (end - 1 - 2 * (end - start),))
    while at < len(checked) and checked[at][0] <= start + 1:
        if end - 1 <= checked[at][2] <= checked[at][0] + 2 * (end - start):
            return True
        at += 1
    return False


def describe(text: str, span: Span) -> list[float]:
    """Format features of a span and features of the text around it."""
    start, kind, end = span
    value, before = text[start:end], text[max(0, start - 24): start]
    n = len(value)
    digits = sum(c.isdigit() for c in value)
    capitals = sum(c.isupper() for c in value)
    letters = sum(c.isalpha() for c in value)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return [kind, min(n, 200), digits, digits / n, capitals / n, letters / n, changes / n, n - digits - letters,
            entropy(value), len(re.findall(r"[0-9]+", value)), value.startswith(("+", "(")),
            before[-1:] in ("=", ":", '"'), bool(NAMES_SECRET.search(before)), bool(NAMES_CONTACT.search(before)),
            text[end: end + 1].isalnum(), before[-1:].isalnum()]


def entropy(value: str) -> float:
    """Bits a character, from how often each occurs in ``value``."""
    return -sum(p * math.log2(p) for p in (value.count(c) / len(value) for c in set(value)))


def looks_random(value: str) -> bool:
    """Whether letters and digits alternate as in a generated key, not as in names with a number."""
    kinds = [c.isdigit() + 2 * c.isupper() for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return len(value) >= 20 and 1 in kinds and any(c.isalpha() for c in value) and 4 * changes >= len(value) and entropy(value) >= 3


def rule_of_thumb(text: str, span: Span, checked: list[Span]) -> int | None:
    """A training label: 1 for personal data, 0 for ordinary text, None where no rule can tell.

    Personal are spans that a checked format fills or a name announces, spelled-out mail addresses and
    random keys. Ordinary are words without digits, dates, decimals, digits inside a
    longer word and card numbers that fail their check.
    """
    start, kind, end = span
    if fills(span, checked):
        return 1
    value, before = text[start:end], text[max(0, start - 24): start]
    if NAMES_SECRET.search(before):
        return 1
    if 12 <= len(NOT_DIGIT.sub("", value)) <= 19 and not any(c.isalpha() for c in value):
        return 0  # as long as a card number, but its check digit is wrong
    if KINDS[kind] == "address":
        return 1 if "(at)" in value or "[at]" in value else None
    if KINDS[kind] == "number":
        piece = before[-1:].isalnum() or text[end: end + 1].isalnum()
        return 0 if piece or PLAIN_NUMBER.fullmatch(value) else 1 if NAMES_CONTACT.search(before) else None
    return 1 if looks_random(value) else None if any(c.isdigit() for c in value) else 0


class Selector:
    """Trees with a threshold for each kind, set on held-back proposals to reach ``precision``.

    ``weight`` is the number of proposals that each row stands for.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, precision: float):
        self.trees, self.thresholds = None, np.full(len(KINDS), np.inf)
        held = np.arange(len(y)) % 3 == 0
        if len(np.unique(y[~held])) < 2:
            return
        self.trees = BoostedTrees().fit(x[~held], y[~held])
        chance = self.trees.chance(x[held])
        for kind in np.unique(x[held, 0]):
            own = x[held, 0] == kind
            order = np.argsort(-chance[own], kind="stable")
            stands_for = weight[held][own][order]
            right = np.cumsum(y[held][own][order] * stands_for) / np.cumsum(stands_for)
            good = np.flatnonzero(right >= precision)
            if len(good):
                self.thresholds[int(kind)] = max(0.5, chance[own][order][good[-1]])

    def add(self, text: str, checked: list[Span]) -> list[Span]:
        """``checked`` and the chosen proposals, likeliest first, that overlap nothing chosen before."""
        taken = Covered(checked)
        found = [s for s in proposals(text) if not taken.meets(s)] if self.trees else []
        if not found:
            return checked
        x = np.array([describe(text, s) for s in found], float)
        chance = self.trees.chance(x)
        extra: list[Span] = []
        for i in np.argsort(-chance, kind="stable"):
            if chance[i] >= self.thresholds[found[i][1]] and not taken.meets(found[i]):
                taken.add(found[i])
                extra.append(found[i])
        return sorted(checked + extra)


def fit_selector(docs: DataFrame, sample: int = 4000, quota: int = 2000, precision: float = 0.95) -> Selector:
    """Fit on the proposals of about ``sample`` different texts, spread over all by a hash.

    Of each kind and label at most ``quota`` proposals are used, chosen by a hash of their features,
    so neither numbers nor words crowd the others out. The result doesn't depend on how the rows are
    stored.
    """
    ship_package(docs.sparkSession)
    step = max(1, docs.count() // sample)
    digest = F.xxhash64("text")
    some = docs.where("text is not null").where(F.pmod(digest, F.lit(step)) == 0).groupBy(digest).agg(F.min("text").alias("text"))

    def examples(batches):
        for batch in batches:
            x, y = [], []
            for text in batch.column("text").to_pylist():
                checked = checked_spans(text)
                for span in proposals(text):
                    label = rule_of_thumb(text, span, checked)
                    if label is not None:
                        x.append([float(v) for v in describe(text, span)])
                        y.append(label)
            yield pa.record_batch([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.int32())], names=["x", "y"])

    kind, place = F.col("x")[0].alias("kind"), F.xxhash64("x")
    alike = (some.select("text").mapInArrow(examples, "x array<double>, y int").groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
             .select("x", "y", "n", kind))
    alike = stored_frame(alike, "proposals")
    by_hash = Window.partitionBy("kind", "y").orderBy(place, "x")
    chosen = alike.withColumn("_place", F.row_number().over(by_hash)).where(F.col("_place") <= quota)
    totals = alike.groupBy("kind", "y").agg(F.count(F.lit(1)).alias("all"))
    rows = chosen.join(totals, ["kind", "y"]).orderBy(place, "x", "y").select(
        "x", "y", (F.col("n") * F.greatest(F.lit(1.0), F.col("all") / quota)).alias("weight")).collect()
    x = np.array([r["x"] for r in rows], float) if rows else np.zeros((0, 1))
    return Selector(x, np.array([r["y"] for r in rows]), np.array([r["weight"] for r in rows]), precision)


def map_spans(docs: DataFrame, schema: str, row: Callable[[str, list[Span]], tuple], selector: Selector) -> DataFrame:
    """Replace ``text`` by what ``row`` makes of it and its spans; other columns pass through."""
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(selector)  # a few dozen small trees
    full = docs.select(*others, F.from_json(F.lit(None).cast("string"), schema).alias("_")).select(*others, "_.*").schema
    from pyspark.sql.pandas.types import to_arrow_schema

    new = to_arrow_schema(full)

    def apply(batches):
        for batch in batches:
            made = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                made.append(row(text, shared.value.add(text, checked_spans(text))))
            columns = [pa.array([m[i] for m in made], new.field(len(others) + i).type) for i in range(len(new) - len(others))]
            yield pa.record_batch([*(batch.column(c) for c in others), *columns], names=new.names)

    return docs.select(*others, "text").mapInArrow(apply, full)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add to each row the number of spans of each checked format, a digest of those spans, and all spans.

    Spans read kind:start:end in code points, end exclusive. Null and empty texts have none; very
    long texts are searched whole; repeated rows each get their result.
    """
    def row(text: str, spans: list[Span]) -> tuple:
        base = [s for s in spans if s[1] < len(BASE)]
        counts = [sum(s[1] == k for s in base) for k in range(len(BASE))]
        return *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)

    added = ", ".join(f"n_{k} long" for k in BASE) + ", base_sha256 string, spans string"
    names = {f"n_{k}" for k in BASE} | {"base_sha256", "spans"}
    return map_spans(docs.drop(*names), added, row, fit_selector(docs))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets. Null becomes empty."""
    def row(text: str, spans: list[Span]) -> tuple:
        parts, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
            done = max(done, end)
        return ("".join(parts) + text[done:],)

    return map_spans(docs, "text string", row, fit_selector(docs)).select(*docs.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document, with its place."""
    return find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
