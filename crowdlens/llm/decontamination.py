"""Benchmark questions in documents, re-parameterised ones included.

Texts are reduced to templates: numbers, units after a number and names become
typed placeholders, so a question whose figures and names were changed keeps
its template. Windows of the template are joined by hash with those of the
benchmark. The values that fill the placeholders must then correspond: within one
occurrence, a name in the question always stands for one name in the document.
Windows of the plain words are joined too: they find copies in which names can't
be told from other words, as in upper case.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.tables import bit_filter, passes, stored
from crowdlens.llm.words import Words, mix, shingles, slice_words, slices, text_bytes

#: Words that are units when they follow a number.
UNITS = ("%", "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yards", "mile", "miles", "mg", "g", "kg",
         "ounces", "pounds", "tons", "ml", "l", "litres", "liters", "gallons", "seconds", "minutes", "hours", "days",
         "weeks", "months", "years", "cents", "dollars", "euros", "degrees", "percent", "mph", "kmh", "watts", "volts")
_NUMBER, _UNIT, _NAME = (np.uint64(0xA0B1C2D3E4F50600 + k) for k in (1, 2, 3))
#: Bits of the filter that benchmark windows set; its size never grows.
FILTER_BITS = 1 << 22
#: An item of fewer words says too little within other words: it must fill a whole line or sentence.
TELLING_WORDS = 3
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?:\n\r\"|")] = True


def _separators() -> np.ndarray:
    """Every ASCII byte that is neither a letter, a digit nor a percent sign ends a word."""
    table = np.zeros(256, bool)
    table[:128] = True
    table[[37, *range(48, 58), *range(65, 91), *range(97, 123)]] = False
    return table


def _unit_hashes() -> np.ndarray:
    data, offsets = text_bytes(pa.array([" ".join(UNITS)]))
    return np.sort(slice_words(data, offsets, 0, 1, _separators()).hash)


def folded_words(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> Words:
    """Words of the rows ``first`` to ``last``, hashed with their case folded by Unicode rules."""
    words = slice_words(data, offsets, first, last, _separators())
    if not (data[int(offsets[first]):int(offsets[last])] > 127).any():
        return words
    # Folding changes the length of some words, but neither their number nor their order.
    places = offsets[first:last + 1].tolist()
    texts = [data[a:b].tobytes().decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
             for a, b in zip(places, places[1:])]
    ends = np.cumsum([0, *map(len, texts)])
    return words._replace(hash=slice_words(np.frombuffer(b"".join(texts), np.uint8), ends, 0, last - first, _separators()).hash)


def template(words: Words, data: np.ndarray, offsets: np.ndarray, first: int, last: int,
             running: bool = False) -> tuple[Words, np.ndarray]:
    """Words with placeholders for numbers, units and names, and what each placeholder
    stands for (0 elsewhere; odd for numbers, even for others). Neighbouring
    placeholders of one type are one. A capitalised first word is a name only if
    the texts are taken as parts of ``running`` text."""
    if not len(words.hash):
        return words, np.zeros(0, np.uint64)
    low = int(offsets[first])
    part = data[low:int(offsets[last])]
    digits = np.concatenate([[0], np.cumsum((part >= 48) & (part <= 57), dtype=np.int32)])
    stops = np.concatenate([[0], np.cumsum(_STOPS[part], dtype=np.int32)])
    start, end = words.start - low, words.end - low
    before = np.maximum(np.concatenate([[0], end[:-1]]), offsets[first + words.doc] - low)
    same = np.concatenate([[False], words.doc[1:] == words.doc[:-1]])
    number = digits[end] > digits[start]
    unit = np.isin(words.hash, _unit_hashes()) & same & np.concatenate([[False], number[:-1]])
    upper = (part >= 65) & (part <= 90)
    second = part[np.minimum(start + 1, len(part) - 1)]
    name = upper[start] & (end - start > 1) & ~((second >= 65) & (second <= 90)) & (same | running) & (stops[start] == stops[before])
    kind = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name & ~number, _NAME, np.uint64(0))))
    slot = kind != 0
    keep = ~(slot & same & np.concatenate([[False], kind[1:] == kind[:-1]]))
    hashes = np.where(slot, kind, words.hash)
    values = (words.hash | np.uint64(1)) - (~number).astype(np.uint64)
    return (Words(words.start[keep], words.end[keep], words.doc[keep], hashes[keep]),
            np.where(slot, values, np.uint64(0))[keep])


def full_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of exactly ``size`` words, with their document and first word."""
    window, doc, at = shingles(words, size)
    full = np.zeros(len(at), bool)
    inside = at + size <= len(words.doc)
    full[inside] = words.doc[at[inside] + size - 1] == doc[inside]
    return window[full], doc[full], at[full]


def alone(words: Words, data: np.ndarray, offsets: np.ndarray, first: int, last: int, length: int,
          at: np.ndarray) -> np.ndarray:
    """Whether the ``length`` words from each word ``at`` fill a whole line or sentence."""
    low = int(offsets[first])
    stops = np.concatenate([[0], np.cumsum(_STOPS[data[low:int(offsets[last])]], dtype=np.int32)])
    same = words.doc[1:] == words.doc[:-1]
    apart = np.concatenate([[True], ~same | (stops[words.start[1:] - low] > stops[words.end[:-1] - low]), [True]])
    return apart[at] & apart[at + length]


def text_windows(texts: DataFrame, id_col: str, text_col: str, size: int, min_plain: int,
                 wanted: np.ndarray | None = None, lengths: Sequence[int] | None = None) -> DataFrame:
    """Windows of words: id, ``form``, ``window`` hash, ``at`` and ``slots``.

    Form 0 has the windows of ``size`` template words; those with fewer than
    ``min_plain`` ordinary words say too little and are left out. Positive forms
    have windows of so many plain words, without slots. ``wanted`` is a bit filter
    of the window hashes to return, and ``lengths`` the positive forms. Without
    ``lengths`` the texts are items to look for: form -1 has their template as part
    of running text, and an item of fewer than ``size`` words is one plain window.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def forms(data, offsets, first, last):
        plain = folded_words(data, offsets, first, last)
        for form in (0, -1) if lengths is None else (0,):
            words, values = template(plain, data, offsets, first, last, form < 0)
            window, doc, at = full_windows(words, size)
            slots = values[at[:, None] + np.arange(size)[None, :]] if len(at) else np.zeros((0, size), np.uint64)
            telling = (slots == 0).sum(axis=1) >= min_plain
            yield form, window[telling], doc[telling], at[telling], slots[telling]
        count = np.bincount(plain.doc, minlength=last - first)
        for length in range(1, size + 1) if lengths is None else lengths:
            window, doc, at = full_windows(plain, length)
            if lengths is None:
                whole = np.minimum(count[doc], size) == length
                window, doc, at = window[whole], doc[whole], at[whole]
            elif length < TELLING_WORDS:
                whole = alone(plain, data, offsets, first, last, length, at)
                window, doc, at = window[whole], doc[whole], at[whole]
            yield length, mix(window, length), doc, at, np.zeros((len(at), 0), np.uint64)

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in slices(offsets):
                for form, window, doc, at, slots in forms(data, offsets, first, last):
                    if shared.value is not None:
                        keep = passes(shared.value, window)
                        window, doc, at, slots = window[keep], doc[keep], at[keep], slots[keep]
                    opens = np.searchsorted(doc, doc)
                    ends = np.arange(len(at) + 1, dtype=np.int32) * slots.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + doc)), pa.array(np.full(len(at), form, np.int32)),
                         pa.array(window.view(np.int64)), pa.array((at - (at[opens] if len(at) else at)).astype(np.int32)),
                         pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.ascontiguousarray(slots).ravel().view(np.int64)))],
                        names=[id_col, "form", "window", "at", "slots"])

    schema = T.StructType([T.StructField(id_col, texts.schema[id_col].dataType), T.StructField("form", T.IntegerType()),
                           T.StructField("window", T.LongType()), T.StructField("at", T.IntegerType()),
                           T.StructField("slots", T.ArrayType(T.LongType()))])
    return texts.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", window: int = 5,
                         coverage: float = 0.8, consistency: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item whose template or words it holds.

    Returns the two ids, ``coverage`` (share of the item's windows found),
    ``reparameterised`` (not held word for word: some placeholder has another value) and
    ``consistency`` (1 when every value always stands for the same value).
    A pair is returned when both shares reach their limits. A document may hold
    several versions of an item, so each occurrence is judged by itself: those that
    are consistent must cover the item, or all of them together be consistent.
    Numbers are compared place by place, as equal ones may stand for different things.
    An item shorter than a window is found where all its words stand in a row, one of
    fewer than ``TELLING_WORDS`` words only where they fill a line or sentence. Null or
    empty texts and null ids match nothing; repeated rows count once. Very long texts
    are read whole, like all others. Other columns are not read.
    """
    items = stored(text_windows(benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col, window, 3)
                   .withColumnRenamed(item_col, "item"), "benchmark-windows").dropDuplicates(["item", "form", "window", "at"])
    sizes = items.groupBy("item", "form").agg(F.count_distinct("window").alias("windows"))
    lengths = [r.form for r in items.where("form > 0").select("form").distinct().collect()]
    found = (text_windows(docs.where(F.col(id_col).isNotNull()), id_col, text_col, window, 3, bit_filter(items, "window", FILTER_BITS), lengths)
             .withColumnRenamed(id_col, "doc").withColumnRenamed("slots", "doc_slots").withColumnRenamed("at", "doc_at").drop("form"))
    pairs = F.expr("filter(transform(arrays_zip(slots, doc_slots), (p, i) -> struct(p.slots AS slots, p.doc_slots AS doc_slots, "
                   "if(p.slots & 1 = 1, at + i, -1) AS place)), p -> p.slots <> 0)")
    distinct = lambda side: f"size(array_distinct(transform(filled, p -> struct(p.{side}, p.place))))"
    consistent = F.expr(f"if(size(filled) = 0, 1D, least({distinct('slots')}, {distinct('doc_slots')}) / size(filled))")
    merged = lambda column: F.array_distinct(F.flatten(F.collect_list(column)))
    occurrences = (found.join(items, "window").groupBy("doc", "item", "form", (F.col("doc_at") - F.col("at")).alias("shift"))
                   .agg(F.collect_set("window").alias("held"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("filled"))
                   .withColumn("consistency", consistent))
    fits = F.col("consistency") >= consistency
    matched = (occurrences.groupBy("doc", "item", "form")
               .agg(F.size(merged("held")).alias("found"), F.size(merged(F.when(fits, F.col("held")))).alias("fitting"),
                    F.max(F.when(fits, F.struct(F.size("held"), "consistency"))).alias("best"), merged("filled").alias("filled"))
               .join(sizes, ["item", "form"]).where(F.col("found") >= F.lit(coverage) * F.col("windows"))
               .withColumn("consistency", F.when(F.col("fitting") >= F.lit(coverage) * F.col("windows"), F.col("best.consistency"))
                           .otherwise(consistent)))
    # Of forms that cover the item equally, the plain words tell most.
    match = F.struct((F.col("found") / F.col("windows")).alias("coverage"), (F.col("form") > 0).alias("plain"),
                     F.expr("exists(filled, p -> p.slots <> p.doc_slots)").alias("reparameterised"), "consistency")
    return (matched.where(fits).groupBy("doc", "item").agg(F.max(match).alias("match"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "match.coverage", "match.reparameterised",
                    "match.consistency"))
