"""Hard negatives: rows of another label that score nearly as high as a positive.

Rows are indexed by an inverted multi-index. Each half of a vector goes to the
nearest of a few centres, and the pair of centres is the row's cell. For an anchor,
each half of a cell has a highest possible score, from its centre and the radius of
the rows around it. A heap visits cells by the sum of both, and stops once no
unvisited cell can change any window of scores that is asked for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.tables import stored
from crowdlens.llm.vectors import as_kind, best_of, bounded, exact_kind, search_blocks, usable, whole_numbers

#: Rows scored together once their cells are due.
ROWS_AT_ONCE = 512
_ANY = (-(1 << 63), (1 << 63) - 1)


class Index(NamedTuple):
    """Rows in order of their cells; per half: the centres and the radius around each."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]


def halves(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return values[:, :values.shape[1] // 2], values[:, values.shape[1] // 2:]


def nearest(values: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, and the distance to it."""
    away = (centres ** 2).sum(axis=1) - 2 * values @ centres.T
    chosen = away.argmin(axis=1)
    return chosen, np.sqrt(((values - centres[chosen]) ** 2).sum(axis=1))


def fit_centres(values: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of the rows by k-means; fewer than ``count`` if there are fewer distinct rows."""
    distinct = np.unique(values, axis=0)
    centres = distinct[np.random.default_rng(7).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        chosen, _ = nearest(values, centres)
        used, back = np.unique(chosen, return_inverse=True)
        sums = np.zeros((len(used), values.shape[1]))
        np.add.at(sums, back, values)
        centres = sums / np.bincount(back)[:, None]
    return centres


def build(ids: np.ndarray, labels: np.ndarray, values: np.ndarray, centres: tuple[np.ndarray, np.ndarray]) -> Index:
    """Index rows by the cells of two sets of centres."""
    near = [nearest(part, own) for part, own in zip(halves(values), centres)]
    radii = []
    for (chosen, away), own in zip(near, centres):
        radius = np.zeros(len(own))
        np.maximum.at(radius, chosen, away)
        radii.append(radius)
    cell = near[0][0] * len(centres[1]) + near[1][0]
    order = np.lexsort((ids, cell))
    starts = np.searchsorted(cell[order], np.arange(len(centres[0]) * len(centres[1]) + 1))
    return Index(ids[order], labels[order], values[order], starts, centres, tuple(radii))


def cells_by_bound(index: Index, anchor: np.ndarray) -> Iterator[tuple[int, float]]:
    """Cells with the highest score that a row in them can have, highest first."""
    tops = [own @ half[0] + np.linalg.norm(half[0]) * radius
            for own, half, radius in zip(index.centres, halves(anchor[None, :]), index.radii)]
    first, second = (np.argsort(-top, kind="stable") for top in tops)
    bound = lambda i, j: tops[0][first[i]] + tops[1][second[j]]
    heap = [(-bound(0, 0), 0, 0)]
    while heap:
        top, i, j = heapq.heappop(heap)
        # Rounding must never make a bound too low.
        yield int(first[i] * len(second) + second[j]), -top + 1e-6 * (1 + abs(top))
        if j + 1 < len(second):
            heapq.heappush(heap, (-bound(i, j + 1), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-bound(i + 1, 0), i + 1, 0))


def search(index: Index, anchor: np.ndarray, fits: np.ndarray, windows: list[tuple[int, int]],
           count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the ``count`` best rows that fit, for each window of scores (both ends included)."""
    kind = exact_kind(index.values, anchor[None, :])
    own = as_kind(anchor, kind)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    due, held = [], 0

    def visit() -> None:
        rows = np.concatenate([np.arange(index.starts[c], index.starts[c + 1]) for c in due])
        rows = rows[fits[rows]]
        scores = bounded(as_kind(index.values[rows], kind) @ own)
        for k, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            ids, values = np.concatenate([best[k][0], index.ids[rows[inside]]]), np.concatenate([best[k][1], scores[inside]])
            order = np.lexsort((ids, -values))[:count]
            best[k] = ids[order], values[order]

    for cell, bound in cells_by_bound(index, anchor):
        if all(low > high or bound < low or (len(found) == count and bound < found[-1]) for (low, high), (_, found) in zip(windows, best)):
            break
        size = int(index.starts[cell + 1] - index.starts[cell])
        if size:
            due.append(cell)
            held += size
        if held >= ROWS_AT_ONCE:
            visit()
            due, held = [], 0
    if due:
        visit()
    return best


def _rows(found: list[tuple]) -> pa.RecordBatch:
    """One row per result of (anchor, positive, its score, ids, scores)."""
    size = [len(ids) for *_, ids, _ in found]
    columns = [np.repeat(np.array([f[k] for f in found], np.int64), size) for k in range(3)]
    columns += [np.concatenate([f[k] for f in found]) for k in (3, 4)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      names=["anchor_id", "positive_id", "positive_score", "id", "score"])


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256, centres: int = 16, sample: int = 4096, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Positives are the ``positives`` other rows of the anchor's label with the
    highest inner products. Their hard negatives are the ``negatives`` best rows
    of other labels whose score lies between ``percent`` % of the positive's and
    the positive's own. Components are first turned into ``floor(scale * x)``, so
    scores are exact; ties go to smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; fewer rows in a window give fewer
    results. Rows without id, label or vector, or with null or non-finite
    components take no part. Of rows that repeat an id, one counts; shorter vectors
    end in zeros. The centres come from about ``sample`` rows, the index and the
    search cover all. Other columns are not read.
    """
    plain = lambda frame: (frame.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col)))
                           .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                                   F.col(label_col).cast("long").alias("label")))
    rows, anchors = plain(rows), plain(anchors)
    drawn = rows.orderBy(F.xxhash64("id", F.lit("centres")), "id").limit(sample).select("vector").toArrow().column(0)
    values = whole_numbers(drawn.combine_chunks(), scale) if len(drawn) else np.zeros((1, 2))
    width = values.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast(tuple(fit_centres(part, centres) for part in halves(values)))

    def prepare(block: pa.Table) -> Index:
        own = whole_numbers(block.column("vector").chunk(0), scale)
        if own.shape[1] > width:
            # Longer vectors than any of the sample: the centres end in zeros.
            first = np.zeros((1, own.shape[1] // 2)), np.zeros((1, own.shape[1] - own.shape[1] // 2))
            return build(block.column("id").to_numpy(), block.column("label").to_numpy(), own, first)
        own = np.pad(own, ((0, 0), (0, width - own.shape[1])))
        return build(block.column("id").to_numpy(), block.column("label").to_numpy(), own, shared.value)

    def asked_of(index: Index, asked: pa.RecordBatch) -> Iterator[tuple]:
        vectors = whole_numbers(asked.column("vector"), scale, index.values.shape[1])
        return zip(asked.column("id").to_pylist(), asked.column("label").to_pylist(), vectors, asked.column("positives").to_pylist())

    def positive(index: Index, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [(own, 0, 0, *search(index, anchor, (index.labels == label) & (index.ids != own), [_ANY], positives)[0])
                 for own, label, anchor, _ in asked_of(index, asked)]
        yield _rows(found)

    def negative(index: Index, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for own, label, anchor, pairs in asked_of(index, asked):
            windows = [(-(-percent * p["score"] // 100), p["score"]) for p in pairs]
            found += [(own, p["id"], p["score"], *result)
                      for p, result in zip(pairs, search(index, anchor, index.labels != label, windows, negatives))]
        yield _rows(found)

    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    none = F.lit(None).cast("array<struct<id: long, score: long>>")
    near = best_of(search_blocks(rows, anchors.withColumn("positives", none), prepare, positive, schema), ["anchor_id"], positives)
    chosen = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("positives"))
    found = search_blocks(rows, anchors.join(stored(chosen, "positives"), "id"), prepare, negative, schema)
    return best_of(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
