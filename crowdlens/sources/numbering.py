"""Dense numbers without a single-partition window.

Checkpointed rows have fixed partitions, so they are numbered by per-partition
offsets computed from one small row per partition. The result is deterministic,
so a lost task recomputes the same numbers. Numbers in key order need a range
partitioning and a sort first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.session import checkpointed


def dense_numbers(rows: DataFrame, keys: list[str], start: int = 1,
                  out: str = "number", partitions: int | None = None) -> DataFrame:
    """Number the rows start, start + 1, ... in ascending order of ``keys``.

    ``keys`` must be unique among ``rows``.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored_order_numbers(checkpointed(rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)), start, out)


def stored_order_numbers(rows: DataFrame, start: int = 1, out: str = "number") -> DataFrame:
    """Number the rows start, start + 1, ... as they lie, without moving any.

    ``rows`` must be checkpointed, or be taken from a checkpointed frame by filters
    and column choices only.
    """
    placed = (rows.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    offsets = sizes.select(
        "_pid", "_base",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    first = F.lit(start).cast("bigint")
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (first + F.coalesce(F.col("_before"), F.lit(0))
                              + F.col("_mid") - F.col("_base")).cast("bigint"))
            .drop("_pid", "_mid", "_base", "_before"))
