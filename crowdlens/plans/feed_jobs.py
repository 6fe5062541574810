"""Jobs over the raw signal feed and the stored sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.functions.columns import HOUR_TEXT_FORMAT, parse_hour, utc_hour
from crowdlens.operators import approx, backfill, lastseen, quality
from crowdlens.operators.presence import events_in_range, hourly_presence
from crowdlens.plans.inputs import HOUR, presence_bounds, presence_from_events, profiles, table
from crowdlens.plans.presence_jobs import append_presence, backfill_presence
from crowdlens.plans.sql_common import CLASSIFIED_LINES_SQL, PRESENCE_SQL
from crowdlens.session import checkpointed, new_work_dir
from crowdlens.sources import signal
from crowdlens.sources.ingest import ingest_signal_files

#: Hours before this were aggregated before the late lines arrived.
PROCESSED_UNTIL = "2025-06-09 00:00:00"


def parse_signal_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sightings of the delivered signal lines."""
    return signal.parse_signal_lines(table(spark, folder, "signal_lines"))


def signal_line_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refused signal lines with their reason."""
    return signal.signal_line_rejects(table(spark, folder, "signal_lines"))


def signal_file_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: line outcomes and the time span of its sightings."""
    return signal.signal_file_summary(table(spark, folder, "signal_lines"))


def ingest_signal_files_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ingest the landed lines next to the stored sightings; return the rows appended."""
    store = store or new_work_dir(spark, "ingest")
    rows, _ = ingest_signal_files(spark, table(spark, folder, "signal_lines"),
                                  table(spark, folder, "user_events"),
                                  f"{store}/user_events", f"{store}/quarantine", f"{store}/ingested_files")
    return rows


def late_event_backfill_job(spark: SparkSession, folder: str,
                            processed_until: str = PROCESSED_UNTIL) -> DataFrame:
    """Add the presence rows the landed lines reveal for processed hours.

    The stored presence of the affected hours is built from the stored
    sightings into a work table; the missing rows are inserted there and
    returned.
    """
    until = parse_hour(processed_until, HOUR_TEXT_FORMAT)
    target = new_work_dir(spark, "presence-backfill")
    new_events = checkpointed(signal.parse_signal_lines(table(spark, folder, "signal_lines"))
                              .select("imsi", "cell_id", "event_time"))
    hours = checkpointed(backfill.affected_hours(new_events, until))
    first, last = presence_bounds(hours)
    region_cells = table(spark, folder, "region_cells")
    events = (events_in_range(table(spark, folder, "user_events"), first, last and last + HOUR)
              .join(hours, utc_hour("event_time") == hours.produce_hour, "left_semi"))
    append_presence(hourly_presence(events, region_cells), target)
    return backfill_presence(spark, new_events, region_cells, target, hours, until)


def event_quality_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quality counts over the stored sightings."""
    return quality.event_quality_summary(table(spark, folder, "user_events"), table(spark, folder, "cells"),
                                         table(spark, folder, "region_cells"), profiles(spark, folder))


def last_known_cell_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's latest sighting and its cell."""
    return lastseen.last_known_cell(table(spark, folder, "user_events"))


def last_known_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """The regions holding each subscriber's latest cell."""
    return lastseen.last_known_region(table(spark, folder, "user_events"),
                                      table(spark, folder, "region_cells"))


def approx_hourly_headcount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated head count per region and hour."""
    return approx.approx_hourly_headcount(presence_from_events(spark, folder, repeats=True))


def approx_daily_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors per region and UTC day."""
    return approx.approx_daily_visitors(presence_from_events(spark, folder, repeats=True))


def approx_range_portrait_counts_job(spark: SparkSession, folder: str, start: str | None = None,
                                     end: str | None = None) -> DataFrame:
    """Estimated distinct bucket counts per region over an hour range (default all hours)."""
    return approx.approx_range_portrait_counts(
        presence_from_events(spark, folder), profiles(spark, folder),
        parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT))


# Reference statements (DuckDB dialect over the stored tables) of what the
# jobs above return; the tests compare each job with its statement.
PARSE_SIGNAL_LINES_SQL = f"""
SELECT file_name, line_no, imsi, cell_id, event_time FROM ({CLASSIFIED_LINES_SQL}) c
WHERE status = 'accepted'
"""

SIGNAL_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, line, status AS reason FROM ({CLASSIFIED_LINES_SQL}) c
WHERE status IN ('bad_field_count', 'bad_timestamp')
"""

SIGNAL_FILE_SUMMARY_SQL = f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE status = 'bad_field_count') AS BIGINT) AS bad_field_count,
       CAST(count(*) FILTER (WHERE status = 'bad_timestamp') AS BIGINT) AS bad_timestamp,
       CAST(count(*) FILTER (WHERE status = 'blank') AS BIGINT) AS blank,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ({CLASSIFIED_LINES_SQL}) c GROUP BY file_name
"""

LATE_EVENT_BACKFILL_SQL = f"""
WITH new_events AS (SELECT imsi, cell_id, event_time FROM ({CLASSIFIED_LINES_SQL}) c
                    WHERE status = 'accepted' AND event_time < TIMESTAMPTZ '2025-06-09 00:00:00+00'),
fresh AS (SELECT DISTINCT to_timestamp(floor(epoch(e.event_time) / 3600) * 3600) AS produce_hour,
                 rc.region_id, e.imsi
          FROM new_events e JOIN region_cells rc ON e.cell_id = rc.cell_id
          WHERE e.imsi IS NOT NULL)
SELECT * FROM fresh EXCEPT SELECT * FROM ({PRESENCE_SQL}) p
"""

EVENT_QUALITY_SUMMARY_SQL = """
WITH e AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS DATE)
                  AS event_date FROM user_events),
g AS (SELECT event_date, imsi, cell_id, event_time, count(*) AS n FROM e GROUP BY ALL)
SELECT e.event_date, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE e.imsi IS NULL OR e.cell_id IS NULL) AS BIGINT) AS missing_field,
  CAST(count(*) FILTER (WHERE e.cell_id IS NOT NULL
                          AND e.cell_id NOT IN (SELECT cell_id FROM cells WHERE cell_id IS NOT NULL))
       AS BIGINT) AS unknown_cell,
  CAST(count(*) FILTER (WHERE e.cell_id IS NOT NULL
                          AND e.cell_id NOT IN (SELECT cell_id FROM region_cells)) AS BIGINT) AS unmapped_cell,
  CAST(count(*) FILTER (WHERE e.imsi IS NOT NULL
                          AND e.imsi NOT IN (SELECT imsi FROM user_profiles)) AS BIGINT) AS unprofiled,
  CAST((SELECT sum(n - 1) FROM g WHERE g.event_date IS NOT DISTINCT FROM e.event_date) AS BIGINT) AS resent
FROM e GROUP BY e.event_date
"""

LAST_KNOWN_CELL_SQL = """
SELECT imsi, arg_max({'c': cell_id}, (event_time, id)).c AS cell_id, max(event_time) AS event_time
FROM user_events WHERE imsi IS NOT NULL AND event_time IS NOT NULL GROUP BY imsi
"""

LAST_KNOWN_REGION_SQL = f"""
SELECT l.imsi, rc.region_id, l.cell_id, l.event_time
FROM ({LAST_KNOWN_CELL_SQL}) l JOIN (SELECT DISTINCT region_id, cell_id FROM region_cells) rc
  ON l.cell_id = rc.cell_id
"""
