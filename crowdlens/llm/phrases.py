"""Phrases whose words stand together far more often than apart.

Counts are gathered one phrase length at a time: a longer phrase is counted only
where both phrases of one word less are common, which is checked by a filter of
fixed size. The counts are then two sorted streams, one in the order of the words
from the front and one from the back. Merge joins read them in lockstep with the
candidates and give the counts of each candidate's left and right parts, and of
its extensions by one word, without a hash table of phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.llm.tables import bit_filter, passes, stored
from crowdlens.llm.words import mix, slice_words, slices, text_bytes

UNKNOWN = "und"
#: Characters that end a piece; no phrase goes across them.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
#: Bits of the filter of common phrases; its size never grows.
FILTER_BITS = 1 << 25
_SLICE = 1 << 20
#: Parts in which the first rows of a language are ranked before they meet.
PARTS = 64


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


def _turn(value: np.ndarray, bits: int) -> np.ndarray:
    return (value << np.uint64(bits)) | (value >> np.uint64(64 - bits))


def _key(words: list[np.ndarray]) -> np.ndarray:
    """One number for each run of word hashes; ``_key_column`` gives the same in Spark."""
    return reduce(np.bitwise_xor, [w if not k else _turn(w, 19 * k) for k, w in enumerate(words)])


def _key_column(size: int) -> str:
    return " ^ ".join(["w0", *[f"(shiftleft(w{k}, {19 * k}) | shiftrightunsigned(w{k}, {64 - 19 * k}))" for k in range(1, size)]])


def count_runs(docs: DataFrame, size: int, least: int, common: np.ndarray | None = None) -> DataFrame:
    """Counts of runs of ``size`` words per language that occur ``least`` times or more.

    ``docs`` has ``lang`` and ``text``. Words are given by their hashes ``w0``, ``w1``
    and so on; single words also by their ``word``, and one row per language without
    a word counts all of them. ``common`` is a filter of the runs of one word less.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)
    names = ["lang", *[f"w{k}" for k in range(size)], *(["word"] if size == 1 else []), "amount"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, separators = _marks(PIECE_ENDS), _marks(" \t" + PIECE_ENDS)
        for batch in batches:
            langs = pc.dictionary_encode(pc.fill_null(batch.column(0), UNKNOWN))
            data, offsets = text_bytes(batch.column(1))
            for first, last in slices(offsets, _SLICE):
                words = slice_words(data, offsets, first, last, separators)
                low, count = int(offsets[first]), len(words.hash) - size + 1
                if count < 1:
                    continue
                stops = np.concatenate([[0], np.cumsum(ends[data[low:int(offsets[last])]], dtype=np.int32)])
                apart = (words.doc[1:] != words.doc[:-1]) | (stops[words.start[1:] - low] > stops[words.end[:-1] - low])
                piece = np.concatenate([[0], np.cumsum(apart)])
                at = np.flatnonzero(piece[size - 1:] == piece[:count])
                run_words = lambda places, length: [words.hash[places + k] for k in range(length)]
                if size > 1:
                    known = passes(shared.value, _key(run_words(np.arange(len(words.hash) - size + 2), size - 1)))
                    at = at[known[at] & known[at + 1]]
                lang = langs.indices.to_numpy()[first + words.doc[at]]
                parts = run_words(at, size)
                group = lang.astype(np.uint64)
                for part in parts:
                    group = mix(group * np.uint64(3) + part)
                _, one, amount = np.unique(group, return_index=True, return_counts=True)
                found = [langs.dictionary.take(pa.array(lang[one])), *[pa.array(p[one].view(np.int64)) for p in parts]]
                if size == 1:
                    spelled = [data[a:b].tobytes().lower().decode("utf-8", "replace")
                               for a, b in zip(words.start[one].tolist(), words.end[one].tolist())]
                    every = np.flatnonzero(np.bincount(lang))
                    found = [pa.concat_arrays([found[0], langs.dictionary.take(pa.array(every))]),
                             pa.concat_arrays([found[1], pa.nulls(len(every), pa.int64())]),
                             pa.array(spelled + [None] * len(every), pa.string())]
                    amount = np.concatenate([amount, np.bincount(lang)[every]])
                yield pa.RecordBatch.from_arrays([*found, pa.array(amount)], names=names)

    schema = ", ".join(f"{n} {'string' if n in ('lang', 'word') else 'long'}" for n in names)
    counted = docs.select("lang", "text").mapInArrow(run, schema).groupBy(*names[:-1]).agg(F.sum("amount").alias("amount"))
    return counted.where((F.col("amount") >= least) | F.col("w0").isNull())


def common_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Single words, and the counts of all phrases of 1 to ``longest`` words as arrays of word hashes."""
    words = stored(count_runs(docs, 1, least), "words")
    levels = [words.where("w0 IS NOT NULL")]
    for size in range(2, longest + 1):
        known = bit_filter(levels[-1].select(F.expr(_key_column(size - 1)).alias("key")), "key", FILTER_BITS)
        levels.append(stored(count_runs(docs, size, least, known), f"phrases-{size}"))
    return words, reduce(DataFrame.unionByName, [
        level.select("lang", F.array(*[f"w{k}" for k in range(size)]).alias("phrase"), "amount") for size, level in enumerate(levels, 1)])


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, percent: int = 80,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language.

    A phrase occurs ``least`` times or more. Cut after each of its words, it scores
    ``2000000 * amount // (left + right)`` by the counts of both parts; the lowest
    cut counts, ties to the first. Phrases that a longer one explains, with at least
    ``percent`` % of their count, are dropped. Returns ``lang``, ``rank``, ``phrase``,
    ``amount``, ``left``, ``right``, ``words`` (all words of the language) and
    ``score``, by score, count and phrase.

    A-Z count as a-z; words are split at spaces and tabs, and no phrase goes across a
    line or punctuation mark. Null languages are ``und``, null and empty texts have no
    words, very long ones are read whole and repeated rows count again. Other columns
    are not read.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words, counts = common_phrases(docs, longest, least)
    phrases = counts.where("size(phrase) > 1")
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("cut")).select(
        "lang", "phrase", "amount", "cut", F.expr("slice(phrase, 1, cut)").alias("front"),
        F.expr("slice(phrase, cut + 1, size(phrase) - cut)").alias("back"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("amount").alias(count)).hint("merge")
    score = F.expr("cast(2000000 * cast(amount AS decimal(20, 0)) div (cast(left AS decimal(20, 0)) + right) AS long)")
    scored = (cuts.join(part("front", "left"), ["lang", "front"]).join(part("back", "right"), ["lang", "back"])
              .groupBy("lang", "phrase", "amount").agg(F.min(F.struct(score.alias("score"), "cut", "left", "right")).alias("lowest")))
    # A longer phrase that explains this one implies one that is longer by a single word.
    extended = (phrases.where("size(phrase) > 2")
                .select("lang", F.explode(F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)")))
                        .alias("phrase"), "amount").groupBy("lang", "phrase").agg(F.max("amount").alias("longer")))
    kept = (scored.join(extended.hint("merge"), ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {percent} * amount")
            .select("lang", "phrase", "amount", "lowest.left", "lowest.right", "lowest.score"))
    best = [F.col("score").desc(), F.col("amount").desc()]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for keys in (["lang", part_of], ["lang"]):
        kept = kept.withColumn("place", F.rank().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("place") <= top)
    kept = stored(kept, "best-phrases")
    spelled = words.where("w0 IS NOT NULL").select("lang", F.col("w0").alias("code"), "word")
    named = (kept.select("*", F.posexplode("phrase").alias("at", "code")).join(spelled, ["lang", "code"])
             .groupBy("lang", "amount", "left", "right", "score", F.col("phrase").alias("codes"))
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w.word), " ").alias("phrase")))
    total = words.where("w0 IS NULL").select("lang", F.col("amount").alias("words"))
    return (named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")))
            .where(F.col("rank") <= top).join(total, "lang")
            .select("lang", "rank", "phrase", "amount", "left", "right", "words", "score"))
