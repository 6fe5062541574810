"""All rows against a set of query vectors, block by block.

Rows are dealt to blocks of bounded size by a hash of their id, and every query
visits every block. A task holds one block at a time and answers the queries
that stream past it, so neither rows nor queries are ever held whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, about.
BLOCK_ROWS = 1 << 16
#: Components count as no larger than this, so that they fit whole numbers.
LARGEST = float(1 << 62)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def whole_numbers(vectors: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """``floor(scale * x)`` of each component as a matrix; short vectors end in zeros."""
    size = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(np.clip(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale, -LARGEST, LARGEST))
    out = np.zeros((len(size), max(int(size.max(initial=0)), width or 0)))
    out[np.arange(out.shape[1]) < size[:, None]] = flat
    return out[:, :width]


def bounded(scores: np.ndarray) -> np.ndarray:
    """Exact scores as 64-bit numbers; what lies beyond them counts as the largest or smallest one."""
    if scores.dtype == object:
        scores = np.clip(scores, -(1 << 63), (1 << 63) - 1)
    return scores.astype(np.int64)


def exact_kind(left: np.ndarray, right: np.ndarray) -> type:
    """The smallest type in which inner products of rows of both matrices are exact."""
    most = float(np.abs(left).max(axis=0, initial=0) @ np.abs(right).max(axis=0, initial=0))
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else object


def as_kind(values: np.ndarray, kind: type) -> np.ndarray:
    return values.astype(np.int64).astype(object) if kind is object else values.astype(kind)


def _first_of_each(rows: pa.Table) -> pa.Table:
    """Rows in order of their ids; of those that repeat one, the first by vector and other columns."""
    ids = rows.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    if (ids[order[1:]] == ids[order[:-1]]).any():
        keys = [tuple(row.values()) for row in rows.to_pylist()]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        order = order[np.concatenate([[True], ids[order[1:]] != ids[order[:-1]]])]
    return rows.take(pa.array(order)).combine_chunks()


def search_blocks(rows: DataFrame, queries: DataFrame, prepare: Callable[[pa.Table], object],
                  answer: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Answer every query against every block of rows.

    ``rows`` have an ``id`` and any further columns; ``queries`` have the same and
    may have more. ``prepare`` turns the rows of a block into what ``answer`` searches
    for a batch of queries. Of rows or queries that repeat an id, one counts. Small
    tables are cut into a few blocks per core.
    """
    spark, fields = rows.sparkSession, rows.columns
    blocks = max(math.ceil(rows.count() / block_rows), 3 * spark.sparkContext.defaultParallelism)
    others = [c for c in queries.columns if c != "id"]
    asked = (queries.groupBy("id").agg(F.min(F.struct(*others)).alias("q")).select("id", "q.*")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(True)))
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(False))
             .unionByName(asked, allowMissingColumns=True)
             .repartition(blocks, "block").sortWithinPartitions("block", "asks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ready = None, [], None
        for batch in batches:
            kind = 2 * batch.column("block").to_numpy() + batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1], [True]])) if len(kind) else [0]
            for low, high in zip(edges[:-1], edges[1:]):
                part, number = batch.slice(low, high - low), kind[low] // 2
                if number != block:
                    block, held, ready = number, [], None
                if kind[low] % 2 == 0:
                    held.append(part.select(fields))
                elif held or ready is not None:
                    if ready is None:
                        ready, held = prepare(_first_of_each(pa.Table.from_batches(held))), []
                    yield from answer(ready, part)

    return dealt.mapInArrow(run, schema)


def best_of(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each key by score, ties by smaller ``id``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
