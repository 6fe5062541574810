"""Passages that repeat across documents, found as runs of sentences.

Long sentences, such as text without full stops, are cut into parts at places that
depend only on the words nearby, so copies are cut alike wherever they begin. Every
run of consecutive parts is hashed and joined over all documents. The first place
of a run, by document id and position, keeps it; everywhere else its parts are
removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.tables import stored
from crowdlens.llm.words import mix, slice_words, slices, text_bytes

#: Words from which two parts are as telling as a longer run.
LONG_WORDS = 24
#: A run of fewer words, such as three one-word sentences, says too little and goes on.
TELLING_WORDS = 16
#: A sentence is cut only after so many words, and then once or more in every window of
#: ``CUT_WINDOW`` words. Any 51 words in a row then hold a run of ``LONG_WORDS`` whose
#: cuts depend on none of the words around them.
UNCUT_WORDS = CUT_WINDOW = 6
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True
_WIDE_STOPS = [int.from_bytes(c.encode(), "big") for c in "。！？"]


def _cuts(hashes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Words before which long sentences are cut: those with the smallest hash of some window."""
    if len(hashes) < CUT_WINDOW:
        return np.zeros(0, np.int64)
    place = np.arange(len(hashes))
    head = np.maximum.accumulate(np.where(heads, place, 0))
    last = len(hashes) - CUT_WINDOW + 1
    window = np.flatnonzero((place - head >= UNCUT_WORDS)[:last] & (head[:last] == head[CUT_WINDOW - 1:]))
    return window + np.lib.stride_tricks.sliding_window_view(hashes, CUT_WINDOW)[window].argmin(axis=1)


def sentence_parts(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> tuple[np.ndarray, ...]:
    """Document, hash, number of words, first and end byte of each part, and whether it begins a sentence.

    A sentence ends with a line or with a word that ends in a full stop,
    question mark or exclamation mark, ideographic ones too. Short ones are one
    part. Each character of Chinese or Japanese text, which has no spaces, counts
    as a word. The hash covers the folded words.
    """
    low = int(offsets[first])
    part = data[low:int(offsets[last])]
    wide = np.flatnonzero(((part >= 0xE3) & (part <= 0xE9)) | (part == 0xEF))
    words = slice_words(data, offsets, first, last, breaks=np.concatenate([wide, np.minimum(wide + 3, len(part))]))
    if not len(words.hash):
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none, none, none.astype(bool)
    lines = np.concatenate([[0], np.cumsum(data[low:int(offsets[last])] == 10, dtype=np.int32)])
    opens = np.ones(len(words.hash), bool)
    last_three = sum(data[np.maximum(words.end[:-1] - k, 0)].astype(np.int32) << 8 * (k - 1) for k in (1, 2, 3))
    opens[1:] = ((words.doc[1:] != words.doc[:-1]) | _STOPS[data[words.end[:-1] - 1]] | np.isin(last_three, _WIDE_STOPS)
                 | (lines[words.start[1:] - low] > lines[words.end[:-1] - low]))
    heads = opens.copy()
    opens[_cuts(words.hash, heads)] = True
    at = np.flatnonzero(opens)
    size = np.diff(np.append(at, len(opens)))
    place = (np.arange(len(opens)) - np.repeat(at, size)).astype(np.uint64)
    hashes = mix(np.add.reduceat(mix(words.hash + place * np.uint64(0x9E3779B97F4A7C15), 21), at))
    return words.doc[at], hashes, size, words.start[at], words.end[at + size - 1], heads[at]


def sentence_runs(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """All runs: ``doc``, ``run`` hash, ``first`` part and number of ``parts``.

    A run ends with the first sentence after which it has ``length`` sentences and
    ``TELLING_WORDS`` words, or earlier with ``LONG_WORDS`` words in two or more parts.
    """

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in slices(offsets):
                doc, hashes, size, _, _, heads = sentence_parts(data, offsets, a, b)
                count = len(doc)
                joined, span, total = hashes.copy(), np.ones(count, np.int32), size.copy()
                whole = np.zeros(count, bool)
                sentence = np.cumsum(heads)
                active = np.arange(count)
                for k in range(1, LONG_WORDS + 1):
                    after = active + k
                    inside = after < count
                    inside[inside] = doc[after[inside]] == doc[active[inside]]
                    # The sentences before the next part, or before the document's end, are complete.
                    ends = np.where(inside, heads[np.minimum(after, count - 1)], True)
                    passed = sentence[active + k - 1] - sentence[active] + 1
                    short = heads[active] & ends & (passed >= length) & (total[active] >= TELLING_WORDS)
                    whole[active[short]] = True
                    active = active[inside & ~short]
                    if not len(active):
                        break
                    joined[active] = mix(joined[active] + hashes[active + k] * np.uint64(3), 30 + k)
                    total[active] += size[active + k]
                    span[active] += 1
                    long = total[active] >= LONG_WORDS
                    whole[active[long]] = True
                    active = active[~long]
                keep = whole
                at = (np.arange(count) - np.searchsorted(doc, doc))[keep]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(a + doc[keep])), pa.array(joined[keep].view(np.int64)),
                     pa.array(at.astype(np.int32)), pa.array(span[keep].astype(np.int32))],
                    names=["doc", "run", "first", "parts"])

    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("run", T.LongType()),
                           T.StructField("first", T.IntegerType()), T.StructField("parts", T.IntegerType())])
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def remove_repeated_passages(docs: DataFrame, length: int = 3, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """The documents that repeat a passage, without it.

    A run has ``length`` sentences or more with ``TELLING_WORDS`` words, or
    ``LONG_WORDS`` words in two or more parts of sentences; a shared stretch of over 50 words always holds one.
    Returns the id, ``first_doc`` (the smallest document that keeps a removed
    run), ``removed`` (numbers of the removed parts, from 0) and
    the remaining text. Documents that lose nothing are not returned, so null and
    empty texts never are; neither are null ids. Rows that repeat an id with the
    same text are one document. Other columns are not read.
    """
    runs = stored(sentence_runs(docs.where(F.col(id_col).isNotNull()), length, id_col, text_col), "sentence-runs")
    # Written before the join, which adaptive execution can then split where a run is very common.
    again = stored(runs.groupBy("run").agg(F.count("*").alias("places"), F.min(F.struct("doc", "first")).alias("kept"))
                   .where("places > 1").select("run", "kept"), "repeated-runs")
    removed = (runs.join(again, "run").where("kept <> struct(doc, first)")
               .select("doc", F.col("kept.doc").alias("first_doc"),
                       F.explode(F.expr("sequence(first, first + parts - 1)")).alias("part"))
               .groupBy("doc").agg(F.min("first_doc").alias("first_doc"),
                                   F.sort_array(F.collect_set("part")).alias("removed")))
    removed = stored(removed, "repeated-sentences")

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            texts = []
            for a, b in slices(offsets):
                doc, _, _, _, end, _ = sentence_parts(data, offsets, a, b)
                edges = np.searchsorted(doc, np.arange(b - a + 1))
                for i in range(b - a):
                    gone = set(batch.column(3)[a + i].as_py())
                    # A part takes the white space before it along.
                    left, parts = int(offsets[a + i]), []
                    for k, at in enumerate(range(edges[i], edges[i + 1])):
                        if k not in gone:
                            parts.append(data[left:end[at]].tobytes())
                        left = end[at]
                    texts.append(b"".join(parts).decode("utf-8", "replace").lstrip())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(texts, pa.string())],
                                             names=[id_col, "first_doc", "removed", text_col])

    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, kind), T.StructField("first_doc", kind),
                           T.StructField("removed", T.ArrayType(T.IntegerType())), T.StructField(text_col, T.StringType())])
    return (docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).join(removed, "doc")
            .select("doc", "first_doc", "text", "removed").dropDuplicates(["doc"])
            .mapInArrow(cut, schema))
