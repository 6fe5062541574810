"""Inputs shared by the jobs, read from a folder of stored tables.

Presence of hours that the hourly job has processed is read from the stored
presence table ``hourly_region_users`` (partitioned by UTC date); hour ranges
then prune date partitions and row groups. Presence of all other hours is
derived from the stored sightings, and an hour range is turned into an
event-time range before the join, so the filter reaches the Parquet scan
instead of running on the derived hour after the join.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.columns import ts_lit, utc_hour
from crowdlens.operators.presence import region_sightings
from crowdlens.sources.store import read_if_exists, table_exists
from crowdlens.tables import read_table

HOUR = timedelta(hours=1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``."""
    return read_table(spark, folder, name)


#: Folder name of the stored presence table inside a table folder.
STORED_PRESENCE = "hourly_region_users"


def processed_path(presence: str) -> str:
    """Where the hours that a stored presence table covers completely are listed."""
    return f"{presence.rstrip('/')}_processed"


def hours_between(spark: SparkSession, first: datetime, last: datetime) -> DataFrame:
    """The hours first..last, both included, as ``produce_hour``."""
    begin, end = (int(h.timestamp()) // 3600 for h in (first, last))
    return spark.range(begin, end + 1).select(F.timestamp_seconds(F.col("id") * 3600).alias("produce_hour"))


def processed_hours(spark: SparkSession, presence: str) -> DataFrame:
    """The hours that a stored presence table covers completely."""
    return read_if_exists(spark, processed_path(presence), "produce_hour timestamp").distinct()


def record_processed(hours: DataFrame, presence: str) -> None:
    """List hours as complete, once their presence is written."""
    hours.coalesce(1).write.mode("append").parquet(processed_path(presence))


def mark_processed(spark: SparkSession, presence: str, first: datetime | None, last: datetime | None) -> None:
    """List the hours first..last as complete, once their presence is written."""
    if first is not None and last is not None:
        record_processed(hours_between(spark, first, last), presence)


def derived_presence(spark: SparkSession, folder: str, start: datetime | None = None,
                     end: datetime | None = None, repeats: bool = False) -> DataFrame:
    """Presence of the hours start..end computed from the stored sightings."""
    rows = region_sightings(table(spark, folder, "user_events"), table(spark, folder, "region_cells"),
                            start, end + HOUR if end is not None else None)
    return rows if repeats else rows.distinct()


def presence_from_events(spark: SparkSession, folder: str, start: datetime | None = None,
                         end: datetime | None = None, repeats: bool = False) -> DataFrame:
    """Presence of the hours start..end (both included; open when None).

    Hours listed as processed come from the stored table, all others from the
    sightings. A range that is stored completely reads no sightings. With
    ``repeats`` a row may come more than once, which saves the distinct.
    """
    path = f"{folder.rstrip('/')}/{STORED_PRESENCE}"
    derived = derived_presence(spark, folder, start, end, repeats)
    if not table_exists(spark, processed_path(path)):
        return derived
    hours = processed_hours(spark, path)
    rows = spark.read.schema("produce_hour timestamp, region_id string, imsi string, produce_date date").parquet(path)
    if start is not None:
        hours = hours.where(F.col("produce_hour") >= ts_lit(start))
        rows = rows.where((F.col("produce_date") >= F.lit(start.astimezone(timezone.utc).date()))
                          & (F.col("produce_hour") >= ts_lit(start)))
    if end is not None:
        hours = hours.where(F.col("produce_hour") <= ts_lit(end))
        rows = rows.where((F.col("produce_date") <= F.lit(end.astimezone(timezone.utc).date()))
                          & (F.col("produce_hour") <= ts_lit(end)))
    rows = rows.select("produce_hour", "region_id", "imsi")
    if start is not None and end is not None and hours.count() == (end - start) // HOUR + 1:
        return rows
    return (rows.join(hours, "produce_hour", "left_semi")
            .unionByName(derived.join(hours, "produce_hour", "left_anti")))


def presence_bounds(presence: DataFrame) -> tuple[datetime | None, datetime | None]:
    """First and last hour of presence, from one two-value aggregate."""
    row = presence.agg(F.min(F.unix_seconds("produce_hour")).alias("a"),
                       F.max(F.unix_seconds("produce_hour")).alias("b")).first()
    to_dt = (lambda s: None if s is None else datetime.fromtimestamp(s, tz=timezone.utc))
    return to_dt(row["a"]), to_dt(row["b"])


def _sighting_hours(spark: SparkSession, folder: str) -> tuple[datetime | None, datetime | None]:
    """First and last hour with a sighting or listed as processed, from one column."""
    hours = table(spark, folder, "user_events").select(utc_hour("event_time").alias("produce_hour"))
    processed = processed_path(f"{folder.rstrip('/')}/{STORED_PRESENCE}")
    if table_exists(spark, processed):
        hours = hours.unionByName(spark.read.schema("produce_hour timestamp").parquet(processed))
    return presence_bounds(hours)


def _outer_hour(spark: SparkSession, folder: str, first: datetime | None, last: datetime | None,
                newest: bool) -> datetime | None:
    """The newest or oldest hour with presence in first..last.

    Looks at one day at that end and goes on, twice as far each time, only while no
    sighting there falls into a region.
    """
    span = 24 * HOUR
    while first is not None and first <= last:
        reach = min(span - HOUR, last - first)
        start, end = (last - reach, last) if newest else (first, first + reach)
        found = presence_bounds(presence_from_events(spark, folder, start, end, repeats=True))[newest]
        if found is not None:
            return found
        first, last, span = (first, start - HOUR, 2 * span) if newest else (end + HOUR, last, 2 * span)
    return None


def newest_hour(spark: SparkSession, folder: str) -> datetime | None:
    """The newest hour with presence, None without any."""
    return _outer_hour(spark, folder, *_sighting_hours(spark, folder), newest=True)


def presence_horizon(spark: SparkSession, folder: str) -> tuple[datetime | None, datetime | None]:
    """First and last hour with presence, found from both ends."""
    first, last = _sighting_hours(spark, folder)
    last = _outer_hour(spark, folder, first, last, newest=True)
    return (None, None) if last is None else (_outer_hour(spark, folder, first, last, newest=False), last)


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The stored subscriber profiles."""
    return table(spark, folder, "user_profiles")
