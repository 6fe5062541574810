"""Each subscriber's latest cell, kept current from the live feed.

A streaming aggregation keyed by subscriber holds the latest sighting in
Spark's checkpointed state store: greatest event time, ties to the
greatest file name, then line number. No line is dropped for lateness, so
there is no watermark; the state holds one small row per subscriber.
Changed rows are written per micro-batch (update mode); a reader takes the
latest of them per subscriber.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.sources.signal import ACCEPTED, classify_lines
from crowdlens.streaming.batches import read_batches, write_batch



def _order() -> F.Column:
    """Latest first by event time, then file name, then line number."""
    return F.struct("event_time", "file_name", "line_no")


def start_last_cell_stream(spark: SparkSession, lines: DataFrame, updates: str, checkpoint: str,
                           available_now: bool = True, processing_time: str = "1 minute"):
    """Start the live last-cell stream; returns the StreamingQuery."""
    accepted = (classify_lines(lines).where(F.col("status") == ACCEPTED)
                .where(F.col("imsi").isNotNull()))
    latest = accepted.groupBy("imsi").agg(
        F.max_by(F.struct("cell_id", "event_time", "file_name", "line_no"), _order()).alias("_l"))
    rows = latest.select("imsi", "_l.cell_id", "_l.event_time", "_l.file_name", "_l.line_no")

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    writer = (rows.writeStream.outputMode("update").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def streamed_last_cells(spark: SparkSession, updates: str) -> DataFrame:
    """Each subscriber's latest cell from the stream's updates."""
    df = read_batches(spark, updates)
    if df is None:
        return spark.createDataFrame([], "imsi string, cell_id string, event_time timestamp")
    latest = df.groupBy("imsi").agg(F.max_by(F.struct("cell_id", "event_time"), _order()).alias("_l"))
    return latest.select("imsi", "_l.cell_id", "_l.event_time")
