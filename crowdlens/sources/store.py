"""Parquet tables written by the jobs: insert-if-absent and append.

Parquet enforces no keys, so uniqueness is kept by the writers: a row is
appended only when its key is not stored yet (a left anti join against the
stored keys, restricted to the partitions the new rows touch). One writer
per table is assumed.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a written table (a folder with a success marker or data) exists."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when absent."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_counted(rows: DataFrame, path: str, mode: str = "append",
                  partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> int:
    """Write rows and return how many were written, counted while writing."""
    obs = Observation()
    counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    if sort_within:
        counted = counted.sortWithinPartitions(*sort_within)
    writer = counted.write.mode(mode)
    if partition_by:
        # Overwriting a partitioned table replaces only the partitions written.
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0) or 0)


def insert_new(rows: DataFrame, stored: DataFrame, keys: list[str], target: str,
               partition_by: list[str] | None = None,
               sort_within: list[str] | None = None, unique_rows: bool = False) -> int:
    """Append the rows whose key is not stored yet; return how many were added.

    ``stored`` is the already-stored table, restricted by the caller to the
    partitions the new rows can touch so only those are scanned. Duplicate
    keys among ``rows`` keep one row each; callers whose rows are already
    unique by key say so with ``unique_rows`` and save that shuffle.
    """
    if not unique_rows:
        rows = rows.dropDuplicates(keys)
    fresh = rows.join(stored.select(*keys), keys, "left_anti")
    return write_counted(fresh, target, "append", partition_by, sort_within)


def local_path(path: str) -> str:
    """The file-system path of a local URI (``file:/x`` or ``/x``)."""
    parsed = urlparse(path)
    return parsed.path if parsed.scheme in ("", "file") else path

