"""Continuous ingestion: landed signal files appended as stored sightings.

Every micro-batch classifies its lines, appends the accepted ones with new
surrogate ids above every id stored so far, and quarantines the refused
ones with their reason. Bad lines never stop the stream, and no event is
dropped for being late or early. A line delivered again in a later batch
adds nothing: each batch lists its files and lines, and a batch that holds
a known file reads the lines of the batches that had it. Batch outputs go to their own batch
folders, overwritten on replay, and the id base of a batch only reads
the batch before it, so a restart from the checkpoint neither loses nor
duplicates a line.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crowdlens.schemas import USER_EVENTS
from crowdlens.session import checkpointed
from crowdlens.sources.ingest import EVENT_COLUMNS, stored_max_id
from crowdlens.sources.numbering import stored_order_numbers
from crowdlens.sources.signal import (
    ACCEPTED, BAD_FIELD_COUNT, BAD_TIMESTAMP, LINE_KEYS, classify_lines, distinct_lines,
    with_event_date,
)
from crowdlens.sources.store import read_if_exists, table_exists
from crowdlens.streaming.batches import batch_path, read_batches, write_batch


def new_lines(spark: SparkSession, batch: DataFrame, target: str, batch_id: int) -> DataFrame:
    """The distinct lines of a batch that no earlier batch took.

    Only the batches that held one of the same files are looked at, so the cost
    follows the redelivered files and not the history.
    """
    lines = distinct_lines(batch)
    files = read_batches(spark, f"{target}_files", before=batch_id)
    if files is None:
        return lines
    held = [row.batch_id for row in files.join(batch.select("file_name").distinct(), "file_name", "left_semi")
            .select("batch_id").distinct().collect()]
    if not held:
        return lines
    known = spark.read.parquet(*[batch_path(f"{target}_lines", n) for n in held])
    return lines.join(known, LINE_KEYS, "left_anti")


def start_stream_ingest(spark: SparkSession, lines: DataFrame, stored_events: DataFrame,
                        target: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, processing_time: str = "1 minute"):
    """Start the ingestion stream; returns the StreamingQuery.

    Each batch records the id high-water mark after it; the next one starts
    above that mark and above the stored ids, which are scanned once per start.
    """
    marks = f"{target}_id_marks"

    @cache
    def stored_ids() -> int:
        return stored_max_id(stored_events)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        classified = checkpointed(classify_lines(new_lines(spark, batch, target, batch_id)))
        # Marks never fall, so the last one is the greatest.
        last = batch_path(marks, batch_id - 1)
        logged = spark.read.parquet(last).first()[0] if table_exists(spark, last) else 0
        base = max(int(logged), stored_ids())
        accepted = classified.where(F.col("status") == ACCEPTED).select("imsi", "cell_id", "event_time")
        numbered = stored_order_numbers(accepted, start=base + 1, out="id")
        obs = Observation()
        (with_event_date(numbered.select(*EVENT_COLUMNS))
         .observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .partitionBy("event_date").parquet(batch_path(target, batch_id)))
        added = int(obs.get.get("rows", 0) or 0)
        write_batch(spark.range(1).select(F.lit(base + added).cast("bigint").alias("max_id")),
                    marks, batch_id)
        write_batch(classified.where(F.col("status").isin(BAD_FIELD_COUNT, BAD_TIMESTAMP))
                    .select(*LINE_KEYS, "line", F.col("status").alias("reason")),
                    quarantine, batch_id)
        write_batch(classified.select(*LINE_KEYS), f"{target}_lines", batch_id)
        write_batch(classified.select("file_name").distinct(), f"{target}_files", batch_id)

    writer = (lines.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def ingested_events(spark: SparkSession, target: str) -> DataFrame:
    """The sightings appended by the stream so far."""
    return read_if_exists(spark, target, USER_EVENTS).select(*EVENT_COLUMNS)
