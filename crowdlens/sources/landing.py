"""Delivered text files read as (file_name, line_no, line) rows.

Lines end at LF only; CRs stay in the line for the line rules to strip, and
a final newline ends the last line rather than starting an empty one.
``root`` turns absolute paths into names relative to the landing root (for
example ``landing/2025-06-09/sig-00-c00-000.txt``).

In batch, files are split across tasks as usual and lines are numbered
without gathering a file in one place: each split's lines carry increasing
ids, one small row per split gives its line count, a per-file running sum
over those rows gives each split's first line number, and every line adds
its position within its split. A stream reads each new file whole instead,
since a landed file is one bounded chunk of a collector's feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.session import checkpointed


def _lines(files: DataFrame, root: str | None) -> DataFrame:
    name = _file_name(F.col("_metadata.file_path"), root)
    text = F.col("value")
    parts = F.split(text, "\n", -1)
    parts = F.when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = files.select(name.alias("file_name"), F.posexplode(parts).alias("_i", "line"))
    return exploded.select("file_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")


def _file_name(path: F.Column, root: str | None) -> F.Column:
    if root is None:
        return path
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def read_landed_text(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """A folder (or glob) of delivered text files as line rows, in batch."""
    raw = (spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
           .select(F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    raw = checkpointed(raw)
    splits = raw.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_split")
                              .rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("_path", "_split", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = raw.join(starts, ["_path", "_split"])
    return numbered.select(_file_name(F.col("_path"), root).alias("file_name"),
                           (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                           "line")


def landed_text_stream(spark: SparkSession, path: str, root: str | None = None,
                       files_per_trigger: int = 1) -> DataFrame:
    """The same rows from a landing folder read as a stream of new files."""
    files = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(path, wholetext=True)
    return _lines(files, root)
