"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.session import new_work_dir


#: Folders that ``stored`` has made in the innermost ``scratch_tables`` block.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet below ``spark.checkpoint.dir`` and read them back.

    Later steps neither recompute the rows nor depend on the executors that
    made them, and the planner knows their size.
    """
    path = new_work_dir(rows.sparkSession, name)
    if (made := _MADE.get()) is not None:
        made.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that ``stored`` wrote within the block once it ends.

    Results that outlive the block must not depend on them. The block gets the
    list of folders to remove and may take out one that it still needs.
    """
    made: list[str] = []
    token = _MADE.set(made)
    try:
        yield made
    finally:
        _MADE.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def map_text(docs: DataFrame, function: Callable[[pa.Array, pa.Array], dict], fields: list[tuple[str, T.DataType]],
             id_col: str = "doc_id", text_col: str = "text", finish: Callable[[], None] = lambda: None,
             rows_at_once: int | None = None) -> DataFrame:
    """Apply ``function(ids, texts)`` to Arrow batches of two columns.

    It returns a dict of arrays for ``fields``, one row per document unless it
    also returns its own ``id`` array; all other columns stay behind. ``finish``
    runs in the worker after the last batch of a task, to free what it cached.
    ``rows_at_once`` bounds the documents of a call, for functions with large results.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           *[T.StructField(name, kind) for name, kind in fields]])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = rows_at_once or batch.num_rows
            for part in (batch.slice(first, size) for first in range(0, batch.num_rows, size or 1)):
                out = function(part.column(0), part.column(1))
                columns = [out.pop("id", part.column(0)), *[out[name] for name in names[1:]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns],
                                                 names=names)
        finish()

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def bit_filter(rows: DataFrame, hash_col: str, bits: int) -> np.ndarray:
    """A filter in which the low bits of every row's 64-bit hash are set.

    Its size is fixed: at most ``bits`` / 64 numbers reach the driver. With very
    many rows it only lets more others through, which a join then removes.
    """
    place = F.col(hash_col).bitwiseAND(bits - 1)
    words = (rows.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({hash_col} & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(bits // 64, np.int64)
    out[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return out.view(np.uint8)


def passes(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among those of the filter."""
    place = hashes.view(np.uint64) & np.uint64(8 * len(filter_) - 1)
    return (filter_[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def semi_join(rows: DataFrame, keys: DataFrame, column: str, bits: int = 1 << 25) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``keys``; a filter drops most others before the shuffle."""
    hashed = keys.select(F.xxhash64(column).alias("hash"))
    shared = rows.sparkSession.sparkContext.broadcast(bit_filter(hashed, "hash", bits))

    @F.arrow_udf("boolean")
    def may_match(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(shared.value, hashes.to_numpy()))

    return rows.where(may_match(F.xxhash64(column))).join(keys.select(column), column, "left_semi")
