"""Repairing processed hours after late sightings arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.columns import ts_lit, utc_date, utc_hour
from crowdlens.operators.presence import hourly_presence, presence_in_hours


def affected_hours(new_events: DataFrame, processed_until: datetime) -> DataFrame:
    """The distinct hours (``produce_hour``) of new sightings before ``processed_until``."""
    return (new_events.where(F.col("event_time") < ts_lit(processed_until))
            .select(utc_hour("event_time").alias("produce_hour")).distinct())


def missing_presence(new_events: DataFrame, region_cells: DataFrame, stored: DataFrame,
                     processed_until: datetime) -> DataFrame:
    """Presence rows the new sightings reveal for already processed hours and
    the stored presence lacks. Presence is a set, so these are exactly the
    rows a full re-run of those hours would add."""
    fresh = hourly_presence(new_events.where(F.col("event_time") < ts_lit(processed_until)),
                            region_cells)
    keys = ["produce_hour", "region_id", "imsi"]
    return fresh.join(stored.select(*keys), keys, "left_anti")


def restrict_to_hours(presence: DataFrame, hours: DataFrame, first: datetime | None,
                      last: datetime | None) -> DataFrame:
    """Stored presence of the given hours, which lie between ``first`` and ``last``.

    The two bounds prune date partitions and row groups; the join drops the
    hours between them that are not listed.
    """
    presence = presence_in_hours(presence, first, last)
    if "produce_date" in presence.columns and first is not None:
        presence = presence.where(F.col("produce_date").between(utc_date(ts_lit(first)), utc_date(ts_lit(last))))
    return presence.join(hours, "produce_hour", "left_semi")
