"""Quality grades of texts by ordinal regression on hashed words.

A cumulative-link model has one weight per hash bucket, shared by all grades,
and ordered thresholds between the grades. A text's score gives the chance of
each grade, the expected grade and the chance of reaching a given grade.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.tables import map_text
from crowdlens.llm.words import mix, slice_words, slices, sums_by_doc, text_bytes

BUCKETS = 1 << 18


class Model(NamedTuple):
    """Weight of each bucket and the threshold below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and buckets of all words, word endings and immediate repetitions."""
    words = slice_words(data, offsets, first, last)
    if not len(words.hash):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    tail = sum(data[np.maximum(words.end - k, words.start)].astype(np.uint64) << np.uint64(8 * k) for k in (1, 2, 3))
    again = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])])
    parts = np.stack([mix(words.hash, 41), mix(tail, 42), mix(again.astype(np.uint64), 43)], axis=1)
    return np.repeat(words.doc, 3), (parts & np.uint64(BUCKETS - 1)).astype(np.int64).ravel()


def text_scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean weight of each text's features; not a number without words."""
    data, offsets = text_bytes(texts)
    out = np.full(len(texts), np.nan)
    for first, last in slices(offsets):
        doc, bucket = features(data, offsets, first, last)
        count = np.bincount(doc, minlength=last - first)
        np.divide(sums_by_doc(doc, weights[bucket], last - first), count, out=out[first:last], where=count > 0)
    return out


def fit(texts: pa.Array, grades: np.ndarray, steps: int = 150, penalty: float = 1e-5) -> Model:
    """Fit weights and thresholds to grades 0 to K - 1 by gradient steps (Adam)."""
    levels = int(grades.max()) + 1 if len(grades) else 1
    data, offsets = text_bytes(texts)
    doc, bucket, value = [], [], []
    for first, last in slices(offsets):
        d, b = features(data, offsets, first, last)
        pair, count = np.unique(d * BUCKETS + b, return_counts=True)
        total = np.bincount(d, minlength=last - first)
        doc.append(first + pair // BUCKETS)
        bucket.append(pair % BUCKETS)
        value.append(count / total[pair // BUCKETS])
    doc, bucket, value = (np.concatenate(x) if x else np.zeros(0) for x in (doc, bucket, value))
    share = np.array([(grades >= k).mean() for k in range(1, levels)]).clip(1e-3, 1 - 1e-3)
    state = np.concatenate([np.zeros(BUCKETS), np.log((1 - share) / share)])
    if levels == 1 or not len(doc):
        return Model(state[:BUCKETS], state[BUCKETS:])
    moment, spread = np.zeros_like(state), np.zeros_like(state)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        score = np.bincount(doc, value * state[:BUCKETS][bucket], len(grades))
        # Chance of lying above each threshold, between certainty below the first and above the last.
        p = np.column_stack([np.ones(len(grades)), 1 / (1 + np.exp(-np.clip(score[:, None] - state[BUCKETS:], -30, 30))),
                             np.zeros(len(grades))])
        chance = np.maximum(p[rows, grades] - p[rows, grades + 1], 1e-9)
        slope = p * (1 - p)
        by_score = (slope[rows, grades] - slope[rows, grades + 1]) / chance
        by_limit = np.zeros((len(grades), levels + 1))
        by_limit[rows, grades] -= slope[rows, grades] / chance
        by_limit[rows, grades + 1] += slope[rows, grades + 1] / chance
        gradient = np.concatenate([np.bincount(bucket, value * by_score[doc], BUCKETS), by_limit[:, 1:-1].sum(axis=0)])
        gradient = gradient / len(grades) - penalty * np.concatenate([state[:BUCKETS], np.zeros(levels - 1)])
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        state = state + 0.5 * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        state[BUCKETS:] = np.maximum.accumulate(state[BUCKETS:])
    return Model(state[:BUCKETS], state[BUCKETS:])


def learn_quality(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  grade_col: str = "grade", sample: int = 4000) -> Model:
    """Learn from at most ``sample`` rated documents, those with the smallest hashes
    of their ids. Grades are whole numbers from 0; rows without one teach nothing."""
    chosen = (ratings.where(F.col(grade_col).isNotNull()).select(id_col, F.col(grade_col).cast("int").alias("rated"))
              .orderBy(F.xxhash64(F.col(id_col).cast("string"), F.lit("quality")), id_col).limit(sample))
    # At most ``sample`` ids and grades are sent to the executors.
    rows = (docs.select(id_col, F.col(text_col).cast("string").alias("words")).join(F.broadcast(chosen), id_col)
            .orderBy(id_col).select("rated", "words").toArrow())
    texts = rows.column(1).combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return fit(texts, np.array(rows.column(0).to_pylist(), np.int64))


def grade_quality(docs: DataFrame, model: Model, good: int | None = None, tail: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id, ``expected_grade``, ``tail_probability`` of reaching grade
    ``good`` (the highest if None) and ``selected`` (that chance is at least ``tail``).

    Texts without a word, null ones too, have no evidence for any grade: they get
    the grade below all thresholds, 0, and are not selected. Very long texts are
    read whole. Repeated rows give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    level = len(model.thresholds) if good is None else good

    def function(_ids: pa.Array, texts: pa.Array) -> dict:
        known = shared.value
        score = text_scores(known.weights, texts)
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - known.thresholds[None, :], -30, 30)))
        above[np.isnan(score)] = 0
        chance = above[:, level - 1] if level else np.where(np.isnan(score), 0.0, 1.0)
        return {"expected_grade": above.sum(axis=1), "tail_probability": chance, "selected": chance >= tail}

    return map_text(docs, function, [("expected_grade", T.DoubleType()), ("tail_probability", T.DoubleType()),
                                     ("selected", T.BooleanType())], id_col, text_col)
