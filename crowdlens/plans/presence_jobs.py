"""Jobs over hourly presence: build and store it, and the reports read from it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens import schemas
from crowdlens.functions.columns import parse_hour, previous_full_hour, ts_lit
from crowdlens.operators import backfill
from crowdlens.operators import presence as P
from crowdlens.plans.inputs import (
    derived_presence, mark_processed, newest_hour, presence_bounds, presence_from_events, profiles, table,
)
from crowdlens.plans.sql_common import PRESENCE_SQL
from crowdlens.session import checkpointed, new_work_dir
from crowdlens.sources.store import insert_new, read_if_exists, write_counted

PRESENCE_KEYS = ["produce_hour", "region_id", "imsi"]
#: The stored table; read with this schema, as a quiet hour leaves no files to infer it from.
STORED = T.StructType(schemas.PRESENCE.fields + [T.StructField("produce_date", T.DateType())])


def store_presence(spark: SparkSession, presence: DataFrame, target: str,
                   hours: list[datetime] | None = None) -> int:
    """Add presence rows not stored yet, partitioned by UTC date and sorted by
    region and hour inside each file; return the number added. Presence rows
    are distinct by construction, so they are not deduplicated again.

    When ``hours`` is given only those hours of the stored table are read for
    the key check, which prunes to their date partitions.
    """
    stored = read_if_exists(spark, target, STORED)
    if hours:
        dates = sorted({h.astimezone(timezone.utc).date() for h in hours})
        stored = stored.where(F.col("produce_date").isin(dates)
                              & F.col("produce_hour").isin([ts_lit(h) for h in hours]))
    return insert_new(P.with_presence_date(presence), stored, PRESENCE_KEYS, target,
                      partition_by=["produce_date"], sort_within=["region_id", "produce_hour"],
                      unique_rows=True)


def append_presence(presence: DataFrame, target: str) -> int:
    """Add presence rows that are known not to be stored yet; return their number."""
    return write_counted(P.with_presence_date(presence), target, "append", partition_by=["produce_date"],
                         sort_within=["region_id", "produce_hour"])


def backfill_presence(spark: SparkSession, new_events: DataFrame, region_cells: DataFrame, target: str,
                      hours: DataFrame, until: datetime) -> DataFrame:
    """Insert and return the presence that new sightings add to the processed ``hours``."""
    stored = backfill.restrict_to_hours(read_if_exists(spark, target, STORED), hours, *presence_bounds(hours))
    missing = checkpointed(backfill.missing_presence(new_events, region_cells, stored, until))
    append_presence(missing, target)
    return missing


def read_presence(spark: SparkSession, target: str) -> DataFrame:
    """The presence rows stored at ``target``."""
    return read_if_exists(spark, target, STORED).select(*PRESENCE_KEYS)


def hourly_presence_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Reduce all stored sightings to presence, store it, and return it."""
    target = target or new_work_dir(spark, "presence")
    store_presence(spark, derived_presence(spark, folder), target)
    rows = read_presence(spark, target)
    mark_processed(spark, target, *presence_bounds(rows))
    return rows


def aggregate_hour(spark: SparkSession, events: DataFrame, region_cells: DataFrame,
                   target: str, hour: str | None = None,
                   now: datetime | None = None) -> tuple[DataFrame, int]:
    """The hourly batch: presence of one hour, inserting only rows not stored.

    ``hour`` is 'YYYY-MM-DD HH:MM:SS' on a whole hour; when absent, the hour
    before ``now`` (UTC). A bad hour raises before anything is written.
    Returns that hour's stored rows and the number inserted by this run.
    """
    if hour is not None:
        h = parse_hour(hour)
    else:
        h = previous_full_hour(now or datetime.now(timezone.utc))
    rows = P.presence_for_hour(events, region_cells, h)
    inserted = store_presence(spark, rows, target, [h])
    mark_processed(spark, target, h, h)
    stored = read_presence(spark, target).where(
        (F.col("produce_hour") == ts_lit(h)))
    return stored, inserted


def aggregate_hour_job(spark: SparkSession, folder: str, hour: str | None = "2025-06-05 18:00:00",
                       now: datetime | None = None) -> DataFrame:
    """Run the hourly batch for one hour into a fresh presence table."""
    target = new_work_dir(spark, "presence-hour")
    result, _ = aggregate_hour(spark, table(spark, folder, "user_events"),
                               table(spark, folder, "region_cells"), target, hour, now)
    return result


def latest_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest hour with presence, one row (none when presence is empty)."""
    hour = newest_hour(spark, folder)
    return spark.createDataFrame([] if hour is None else [(hour,)], "produce_hour timestamp")


def hourly_headcount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per region and hour, with and without a profile."""
    return P.hourly_headcount(presence_from_events(spark, folder), profiles(spark, folder))


def daily_region_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors per region and UTC day, and those with a profile."""
    return P.daily_region_visitors(presence_from_events(spark, folder), profiles(spark, folder))


def user_dwell_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hours present, first and last hour, per subscriber and region."""
    return P.user_dwell_hours(presence_from_events(spark, folder))



# Reference statements (DuckDB dialect over the stored tables) of what the
# jobs above return; the tests compare each job with its statement.
HOURLY_PRESENCE_SQL = PRESENCE_SQL

AGGREGATE_HOUR_SQL = f"""
SELECT * FROM ({PRESENCE_SQL}) p
WHERE produce_hour = TIMESTAMPTZ '2025-06-05 18:00:00+00'
"""

LATEST_HOUR_SQL = f"SELECT max(produce_hour) AS produce_hour FROM ({PRESENCE_SQL}) p HAVING count(*) > 0"

HOURLY_HEADCOUNT_SQL = f"""
SELECT p.produce_hour, p.region_id, CAST(count(*) AS BIGINT) AS users,
       CAST(count(u.imsi) AS BIGINT) AS profiled,
       CAST(count(*) - count(u.imsi) AS BIGINT) AS unprofiled
FROM ({PRESENCE_SQL}) p LEFT JOIN user_profiles u ON p.imsi = u.imsi
GROUP BY p.produce_hour, p.region_id
"""

DAILY_REGION_VISITORS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(DATE '1970-01-01' + CAST(floor(epoch(produce_hour) / 86400) AS INTEGER)
                                AS DATE) AS visit_date, region_id, imsi FROM ({PRESENCE_SQL}) p)
SELECT d.visit_date, d.region_id, CAST(count(*) AS BIGINT) AS visitors,
       CAST(count(u.imsi) AS BIGINT) AS profiled_visitors
FROM d LEFT JOIN user_profiles u ON d.imsi = u.imsi
GROUP BY d.visit_date, d.region_id
"""

USER_DWELL_HOURS_SQL = f"""
SELECT imsi, region_id, CAST(count(DISTINCT produce_hour) AS BIGINT) AS hours,
       min(produce_hour) AS first_hour, max(produce_hour) AS last_hour
FROM ({PRESENCE_SQL}) p GROUP BY imsi, region_id
"""
