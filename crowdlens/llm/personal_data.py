"""Personal data in texts: fixed patterns joined by a semi-Markov random field.

The patterns find plain e-mail addresses, IP addresses, card numbers and phone
numbers. Where several stand side by side, a pattern takes them as one number
and fails. The semi-Markov conditional random field scores whole spans of
number groups instead and chooses boundaries and types together. It learns from
places where the patterns explain everything, and adds the spans they miss.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.tables import map_text

KINDS = ("email", "ip", "card", "phone")
#: Number groups that one span may have.
MAX_GROUPS = 8
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"\+?[0-9][0-9 ().-]*[0-9]")
# A match can only begin where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUP = re.compile(r"\+?\(?[0-9]+")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def valid(kind: int, text: str) -> bool:
    """Whether a number is possible for its kind."""
    if kind == 1:
        parts = [p.lstrip("0") for p in text.split(".")] if _DOTTED.fullmatch(text) else ["999"]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def emails(text: str) -> list[Span]:
    """E-mail addresses, leftmost first, none overlapping."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        left = at
        while left > floor and text[left - 1] in _LOCAL:
            left -= 1
        domain = _DOMAIN.match(text, at + 1) if left < at else None
        floor = domain.end() if domain else at + 1
        if domain:
            found.append(Span(left, 0, floor))
        at = text.find("@", floor)
    return found


def regions(text: str) -> list[tuple[int, str]]:
    """Stretches of digits and their separators that may hold a number of some kind."""
    return [(m.start(), m.group()) for m in _NUMBERS.finditer(text) if m.end() - m.start() >= 7]


def plain_numbers(region: str) -> list[Span]:
    """What the patterns find in one region; failing matches are dropped."""
    patterns = [(1, _IP)] * (region.count(".") >= 3) + [(2, _CARD)] + [(3, _PHONE)] * (region[0] == "+")
    return sorted(Span(m.start(), kind, m.end()) for kind, pattern in patterns for m in pattern.finditer(region)
                  if valid(kind, m.group()))


def _groups(region: str) -> list[tuple[int, int]]:
    return [m.span() for m in _GROUP.finditer(region)]


def _features(region: str, groups: list[tuple[int, int]], i: int, j: int, kind: int) -> list[tuple]:
    """Features of groups i to j (exclusive) as one span of a kind; -1 is no span."""
    if kind < 0:
        return [("none", min(groups[i][1] - groups[i][0], 8))]
    text = region[groups[i][0]:groups[j - 1][1]]
    digits = _digits(text)
    between = {region[groups[k][1]:groups[k + 1][0]] for k in range(i, j - 1)}
    return [(kind,), (kind, "groups", j - i), (kind, "digits", min(len(digits), 20)), (kind, "plus", text[0] == "+"),
            (kind, "valid", valid(kind, text) if kind != 1 or (j - i == 4 and between == {"."}) else False),
            (kind, "between", "".join(sorted("".join(between)))[:4]),
            (kind, "shape", tuple(groups[k][1] - groups[k][0] for k in range(i, j)) if j - i < 6 else ())]


def _segments(region: str) -> tuple[int, dict[tuple[int, int, int], list[tuple]]]:
    groups = _groups(region)
    return len(groups), {(i, j, kind): _features(region, groups, i, j, kind)
                         for i in range(len(groups)) for j in range(i + 1, min(i + MAX_GROUPS, len(groups)) + 1)
                         for kind in ((-1, 1, 2, 3) if j == i + 1 else (1, 2, 3))}


def _log_sum(values: list[float]) -> float:
    top = max(values, default=-math.inf)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in values))


def fit(texts: Iterable[str], rounds: int = 6, rate: float = 0.3) -> dict[tuple, float]:
    """Weights of span features, by gradient steps on the likelihood of labelled regions.

    A region teaches if the patterns explain all its groups, or if it has too
    few digits to hold anything.
    """
    lessons = []
    for region in texts:
        groups, gold = _groups(region), plain_numbers(region)
        if len(groups) > 3 * MAX_GROUPS or any(a.end > b.start for a, b in zip(gold, gold[1:])):
            continue
        truth, i = set(), 0
        for span in [*gold, Span(len(region) + 1, -1, 0)]:
            while i < len(groups) and groups[i][1] <= span.start:
                truth.add((i, i + 1, -1))
                i += 1
            first = i
            while i < len(groups) and groups[i][1] <= span.end:
                i += 1
            if i > first:
                truth.add((first, i, span.kind))
        loose = sum(groups[i][1] - groups[i][0] for i, _, kind in truth if kind < 0)
        if loose < 10 and i == len(groups):
            lessons.append((*_segments(region), truth))
    weights: dict[tuple, float] = {}
    for _ in range(rounds):
        for count, segments, truth in lessons:
            score = {s: sum(weights.get(f, 0.0) for f in fs) for s, fs in segments.items()}
            ahead, behind = [0.0] + [-math.inf] * count, [-math.inf] * count + [0.0]
            for j in range(1, count + 1):
                ahead[j] = _log_sum([ahead[i] + v for (i, k, _), v in score.items() if k == j])
            for i in range(count - 1, -1, -1):
                behind[i] = _log_sum([behind[j] + v for (k, j, _), v in score.items() if k == i])
            for s, fs in segments.items():
                step = rate * ((s in truth) - math.exp(ahead[s[0]] + score[s] + behind[s[1]] - ahead[count]))
                if abs(step) > 1e-4:
                    for f in fs:
                        weights[f] = weights.get(f, 0.0) + step
    return weights


def decode(region: str, weights: dict[tuple, float]) -> list[Span]:
    """The best segmentation of a region into spans and loose groups."""
    groups = _groups(region)
    best: list[tuple[float, int, int]] = [(0.0, 0, -1)]
    for j in range(1, len(groups) + 1):
        options = []
        for i in range(max(0, j - MAX_GROUPS), j):
            for kind in ((-1, 1, 2, 3) if j == i + 1 else (1, 2, 3)):
                # Nothing impossible for its kind is returned, so it needs no score.
                if kind < 0 or ((kind != 1 or j - i == 4) and valid(kind, region[groups[i][0]:groups[j - 1][1]].strip("+("))):
                    options.append((best[i][0] + sum(weights.get(f, 0.0) for f in _features(region, groups, i, j, kind)),
                                    i, kind))
        best.append(max(options))
    spans, j = [], len(groups)
    while j:
        _, i, kind = best[j]
        if kind >= 0:
            spans.append(Span(groups[i][0], kind, groups[j - 1][1]))
        j = i
    return spans[::-1]


def find_spans(text: str, weights: dict[tuple, float]) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those with the spans that the random field adds.

    An added span never overlaps one of the patterns.
    """
    base = emails(text) if "@" in text else []
    more = []
    for at, region in regions(text):
        plain = plain_numbers(region)
        base += [Span(at + s.start, s.kind, at + s.end) for s in plain]
        more += [Span(at + s.start, s.kind, at + s.end) for s in decode(region, weights)
                 if all(s.end <= p.start or s.start >= p.end for p in plain)]
    mail = [s for s in base if s.kind == 0]
    more = [s for s in more if all(s.end <= m.start or s.start >= m.end for m in mail)]
    return sorted(base), sorted(base + more)


def learn_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 4000,
                most: int = 1000) -> dict[tuple, float]:
    """Fit the random field on at most ``most`` regions of about ``sample`` documents,
    chosen by a hash of the id."""
    count = max(docs.count(), 1)
    chosen = docs.where(F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("spans")), F.lit(1_000_000))
                        < F.lit(1_000_000 * sample // count))

    def function(_ids: pa.Array, texts: pa.Array) -> dict:
        return {"regions": pa.array([[r for _, r in regions(t.as_py() or "") if len(r) < 200] for t in texts],
                                    pa.list_(pa.string()))}

    found = map_text(chosen, function, [("regions", T.ArrayType(T.StringType()))], id_col, text_col)
    rows = found.select(F.explode("regions").alias("region")).distinct().orderBy(F.xxhash64("region")).limit(most).collect()
    return fit(r.region for r in rows)


def find_personal_data(docs: DataFrame, weights: dict[tuple, float], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Return the id, ``base`` and ``spans``: arrays of (kind, start, end) in characters.

    ``base`` holds what the patterns find, ``spans`` also what the random field
    adds; both are ordered by start and then kind. Null and empty texts have none.
    Repeated rows give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def function(_ids: pa.Array, texts: pa.Array) -> dict:
        found = [find_spans(t.as_py() or "", shared.value) for t in texts]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return {name: pa.array([[(KINDS[s.kind], s.start, s.end) for s in f[k]] for f in found], kind)
                for k, name in enumerate(("base", "spans"))}

    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType())]))
    return map_text(docs, function, [("base", span), ("spans", span)], id_col, text_col)


def without_overlaps(spans: Iterable[Span]) -> list[Span]:
    """The spans in order, each without what earlier ones cover."""
    parts, floor = [], 0
    for span in sorted(spans):
        if span.end > floor:
            parts.append(span._replace(start=max(span.start, floor)))
            floor = span.end
    return parts


def mask(text: str, weights: dict[tuple, float]) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    parts, at = [], 0
    for span in without_overlaps(find_spans(text, weights)[1]):
        parts += [text[at:span.start], f"<{KINDS[span.kind]}>"]
        at = span.end
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, weights: dict[tuple, float], text_col: str = "text") -> DataFrame:
    """All columns of ``docs``, with personal data in the text replaced by its kind; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda t: None if t is None else mask(t, shared.value))

    return docs.withColumn(text_col, masked(F.col(text_col).cast("string")))


def redactions(text: str) -> list[tuple[int, int, str]]:
    """Edits (start, end, kind in angle brackets) that mask what the patterns find, none overlapping."""
    found = emails(text) if "@" in text else []
    found += [Span(at + s.start, s.kind, at + s.end) for at, region in regions(text) for s in plain_numbers(region)]
    return [(span.start, span.end, f"<{KINDS[span.kind]}>") for span in without_overlaps(found)]
