"""Batch ingestion of landed signal files into stored sightings.

Accepted lines are appended to the sightings table (partitioned by run and UTC
event date) with new surrogate ids above the stored maximum; refused lines
go to a quarantine table with their reason; the names of ingested files are
logged so a re-run over the same files appends nothing. Resent sightings on
other lines are kept, as the feed delivers them.

The log is written last and commits the run: rows of a run that it doesn't name
were left by a run that stopped, and readers skip them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.session import checkpointed
from crowdlens.sources.numbering import stored_order_numbers
from crowdlens.sources.signal import (
    ACCEPTED, BAD_FIELD_COUNT, BAD_TIMESTAMP, LINE_KEYS, classify_lines, distinct_lines,
    with_event_date,
)
from crowdlens.sources.store import read_if_exists, write_counted

INGEST_LOG = T.StructType([T.StructField("file_name", T.StringType(), False),
                           T.StructField("max_id", T.LongType()), T.StructField("run", T.StringType())])
EVENTS = T.StructType([T.StructField("id", T.LongType()), T.StructField("imsi", T.StringType()),
                       T.StructField("cell_id", T.StringType()), T.StructField("event_time", T.TimestampType()),
                       T.StructField("run", T.StringType()), T.StructField("event_date", T.DateType())])
EVENT_COLUMNS = ["id", "imsi", "cell_id", "event_time"]


def id_high_water(spark: SparkSession, log: DataFrame, stored_events: DataFrame) -> int:
    """The greatest id handed out so far, by earlier deliveries or another writer."""
    return max(int(log.agg(F.max("max_id")).first()[0] or 0), stored_max_id(stored_events))


def ingested_events(spark: SparkSession, target: str, log: str) -> DataFrame:
    """The sightings of all finished runs."""
    runs = read_if_exists(spark, log, INGEST_LOG).select("run").distinct()
    return read_if_exists(spark, target, EVENTS).join(runs, "run", "left_semi").select(*EVENT_COLUMNS)


def stored_max_id(*tables: DataFrame) -> int:
    """The greatest id over the given sighting tables, 0 when all are empty."""
    best = 0
    for t in tables:
        value = t.agg(F.max("id")).first()[0]
        if value is not None:
            best = max(best, int(value))
    return best


def ingest_signal_files(spark: SparkSession, lines: DataFrame, stored_events: DataFrame,
                        target: str, quarantine: str, log: str) -> tuple[DataFrame, int]:
    """Append the accepted lines of files not ingested yet; return the rows
    appended by this run and their number.

    ``stored_events`` are the sightings stored before the first delivery;
    ``target`` is where new sightings are appended (it may already hold
    earlier deliveries), ``quarantine`` takes refused lines and ``log`` the
    names of ingested files with the id high-water mark after each run. One
    writer per table is assumed.
    """
    run = uuid.uuid4().hex
    done = read_if_exists(spark, log, INGEST_LOG)
    fresh = lines.join(done.select("file_name").distinct(), "file_name", "left_anti")
    classified = checkpointed(classify_lines(distinct_lines(fresh)))
    base = id_high_water(spark, done, stored_events)
    accepted = classified.where(F.col("status") == ACCEPTED).select("imsi", "cell_id", "event_time")
    numbered = stored_order_numbers(accepted, start=base + 1, out="id")
    n = write_counted(with_event_date(numbered.select(*EVENT_COLUMNS)).withColumn("run", F.lit(run)), target, "append",
                      partition_by=["run", "event_date"], sort_within=["event_time"])
    write_counted(classified.where(F.col("status").isin(BAD_FIELD_COUNT, BAD_TIMESTAMP))
                  .select(*LINE_KEYS, "line", F.col("status").alias("reason"), F.lit(run).alias("run")),
                  quarantine, "append", partition_by=["run"])
    write_counted(classified.select("file_name").distinct()
                  .withColumns({"max_id": F.lit(base + n).cast("bigint"), "run": F.lit(run)}), log, "append")
    result = read_if_exists(spark, target, EVENTS).where(F.col("run") == run).select(*EVENT_COLUMNS)
    return result, n
