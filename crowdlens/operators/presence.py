"""Hourly presence: who was in which region in which hour.

Presence is the pivot of every other query. It is built from stored
sightings by a broadcast join of the cell-to-region bridge, a truncation of
the event time to its UTC hour and a distinct over (hour, region, subscriber).
The distinct is partially aggregated on the map side, so a hot cell or a very
active subscriber collapses to one row per hour before anything is shuffled,
and the shuffle key includes the subscriber, so a crowded region spreads over
all reducers.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.columns import ts_lit, utc_date, utc_hour


def valid_events(events: DataFrame) -> DataFrame:
    """Sightings that can be placed: subscriber, cell and time all present."""
    return (events.select("imsi", "cell_id", "event_time")
            .where(F.col("imsi").isNotNull() & F.col("cell_id").isNotNull()
                   & F.col("event_time").isNotNull()))


def events_in_range(events: DataFrame, start: datetime | None = None,
                    end: datetime | None = None) -> DataFrame:
    """Half-open time range: start <= event_time < end."""
    if start is not None:
        events = events.where(F.col("event_time") >= ts_lit(start))
    if end is not None:
        events = events.where(F.col("event_time") < ts_lit(end))
    return events


def events_to_regions(events: DataFrame, region_cells: DataFrame) -> DataFrame:
    """Inner equi-join on the exact cell id: unmapped cells drop out and cells
    in two regions count in both; a pair stored twice counts once. The bridge
    is a bounded dimension and is broadcast after a size check, so the event
    side is never shuffled here."""
    bridge = (region_cells.select("cell_id", "region_id").distinct())
    return events.join(bridge, "cell_id", "inner")


def region_sightings(events: DataFrame, region_cells: DataFrame,
                     start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """(produce_hour, region_id, imsi) of every sighting, repeats included.

    ``start`` and ``end`` optionally restrict the sightings to a half-open
    time range before anything is joined. Enough for extremes and sketches,
    which repeats don't change, and free of any shuffle of sightings.
    """
    ev = events_in_range(valid_events(events), start, end)
    return (events_to_regions(ev, region_cells)
            .select(utc_hour("event_time").alias("produce_hour"), "region_id", "imsi"))


def hourly_presence(events: DataFrame, region_cells: DataFrame,
                    start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """One row per distinct (produce_hour, region_id, imsi), every hour at once."""
    return region_sightings(events, region_cells, start, end).distinct()


def presence_for_hour(events: DataFrame, region_cells: DataFrame, hour: datetime) -> DataFrame:
    """Presence of one hour, all rows stamped with that hour."""
    return hourly_presence(events, region_cells, hour, hour + timedelta(hours=1))


def presence_slice(presence: DataFrame, region: str | None = None,
                   hour: datetime | None = None) -> DataFrame:
    """Equality filters on region and hour; omitted ones keep everything."""
    if region is not None:
        presence = presence.where(F.col("region_id") == F.lit(region))
    if hour is not None:
        presence = presence.where(F.col("produce_hour") == ts_lit(hour))
    return presence


def presence_in_hours(presence: DataFrame, start: datetime | None = None,
                      end: datetime | None = None) -> DataFrame:
    """Closed hour range: start <= produce_hour <= end."""
    if start is not None:
        presence = presence.where(F.col("produce_hour") >= ts_lit(start))
    if end is not None:
        presence = presence.where(F.col("produce_hour") <= ts_lit(end))
    return presence


def latest_hour_value(presence: DataFrame):
    """The newest produce_hour over all regions, as a scalar-subquery column."""
    return presence.select(F.max("produce_hour")).scalar()


def with_presence_date(presence: DataFrame) -> DataFrame:
    """Adds the UTC date used as the storage partition."""
    return presence.withColumn("produce_date", utc_date("produce_hour"))


def hourly_headcount(presence: DataFrame, profiles: DataFrame) -> DataFrame:
    """Head count per region and hour, split by whether a profile exists."""
    known = profiles.select("imsi", F.lit(True).alias("_profiled"))
    return (presence.join(known, "imsi", "left")
            .groupBy("produce_hour", "region_id")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count("_profiled").alias("profiled"))
            .withColumn("unprofiled", F.col("users") - F.col("profiled")))


def daily_region_visitors(presence: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct visitors per region and UTC day, and how many have a profile."""
    daily = (presence.select(utc_date("produce_hour").alias("visit_date"), "region_id", "imsi")
             .distinct())
    known = profiles.select("imsi", F.lit(True).alias("_profiled"))
    return (daily.join(known, "imsi", "left")
            .groupBy("visit_date", "region_id")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.count("_profiled").alias("profiled_visitors")))


def user_dwell_hours(presence: DataFrame) -> DataFrame:
    """Hours present, first and last hour, per subscriber and region.
    Presence rows are distinct, so counting rows counts distinct hours in a
    single aggregation."""
    return (presence.groupBy("imsi", "region_id")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.min("produce_hour").alias("first_hour"),
                 F.max("produce_hour").alias("last_hour")))
