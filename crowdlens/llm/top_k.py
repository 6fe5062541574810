"""Exact search for the vectors with the highest inner products.

Each dimension is a term with a list of postings: the rows that have it and their
weights. A query adds its weight times the postings of each of its terms to an
array with one score per row (term-at-a-time accumulation). A partition of that
array selects the best rows of a block, and the blocks' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.vectors import as_kind, best_of, bounded, exact_kind, search_blocks, usable, whole_numbers

#: Scores accumulated together.
SCORES_AT_ONCE = 1 << 19


class Postings(NamedTuple):
    """Ids of a block in ascending order, all weights, and for each term the rows that have it."""

    ids: np.ndarray
    weights: np.ndarray
    terms: list[np.ndarray]


def accumulate(index: Postings, queries: np.ndarray) -> np.ndarray:
    """Scores of all rows (first axis) for the rows of ``queries``."""
    kind = exact_kind(index.weights, queries)
    weights, asked = as_kind(index.weights, kind), as_kind(queries, kind)
    scores = np.zeros((len(index.ids), len(queries)), kind)
    for term, rows in enumerate(index.terms):
        having = np.flatnonzero(queries[:, term])
        if not len(rows) or not len(having):
            continue
        if len(rows) == len(scores) and len(having) == len(queries):
            scores += np.multiply.outer(weights[:, term], asked[:, term])
        else:
            scores[np.ix_(rows, having)] += np.multiply.outer(weights[rows, term], asked[having, term])
    return bounded(scores)


def select(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and row of the ``count`` highest scores of each query; ties go to earlier rows."""
    floor = np.partition(scores, max(len(scores) - count, 0), axis=0)[max(len(scores) - count, 0)]
    row, query = np.nonzero(scores >= floor)
    order = np.lexsort((row, -scores[row, query], query))
    row, query = row[order], query[order]
    keep = np.arange(len(row)) - np.searchsorted(query, query) < count
    return query[keep], row[keep]


def top_k(rows: DataFrame, queries: DataFrame, count: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``count`` rows with the highest inner products for each query.

    Components are first turned into ``floor(scale * x)``, so scores are whole
    numbers and exact. Returns ``query_id``, ``rank`` from 1, the row's id and
    ``score``; ties go to the smaller id. A query never finds its own id. Fewer rows
    than ``count`` give fewer results. Vectors that are null or hold null or
    non-finite components take no part, nor do null ids. Of rows that repeat an
    id, one counts; shorter vectors end in zeros. Other columns are not read.
    """
    plain = lambda frame: (frame.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
                           .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")))

    def prepare(block: pa.Table) -> Postings:
        weights = whole_numbers(block.column("vector").chunk(0), scale)
        return Postings(block.column("id").to_numpy(), weights, [np.flatnonzero(column) for column in weights.T])

    def answer(index: Postings, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        step = max(SCORES_AT_ONCE // len(index.ids), 1)
        for low in range(0, asked.num_rows, step):
            part = asked.slice(low, step)
            own = part.column("id").to_numpy()
            scores = accumulate(index, whole_numbers(part.column("vector"), scale, index.weights.shape[1]))
            # One more than asked for, as the query itself may be among them.
            query, row = select(scores, count + 1)
            other = own[query] != index.ids[row]
            query, row = query[other], row[other]
            yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(index.ids[row]), pa.array(scores[row, query])],
                                             names=["query_id", "id", "score"])

    found = search_blocks(plain(rows), plain(queries), prepare, answer, "query_id long, id long, score long")
    return best_of(found, ["query_id"], count).select("query_id", "rank", F.col("id").alias(id_col), "score")
