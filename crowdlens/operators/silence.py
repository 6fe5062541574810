"""Presence across short silences.

A phone that sends nothing for a few hours has rarely left. Its last region is
carried over the hours between two sightings, so that flows don't show a departure
and an arrival where nobody moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.columns import utc_hour
from crowdlens.operators.presence import events_to_regions, hourly_presence


def carried_presence(events: DataFrame, region_cells: DataFrame, limit: int = 3) -> DataFrame:
    """Hourly presence, with silences of up to ``limit`` hours filled (``carried``).

    A silent hour has no sighting at all, in a region or not. It gets the regions of
    the last sighting before it, by time and then id. Longer silences stay empty.
    """
    placed = events.where("imsi IS NOT NULL AND cell_id IS NOT NULL AND event_time IS NOT NULL")
    hours = (placed.groupBy("imsi", utc_hour("event_time").alias("hour"))
             .agg(F.max_by("cell_id", F.struct("event_time", "id")).alias("cell_id")))
    later = F.lead("hour").over(Window.partitionBy("imsi").orderBy("hour"))
    silent = (hours.withColumn("hours", ((F.unix_seconds(later) - F.unix_seconds("hour")) / 3600 - 1).cast("int"))
              .where(F.col("hours").between(1, limit)))
    filled = (events_to_regions(silent, region_cells)
              .select("region_id", "imsi", "hour", F.explode(F.sequence(F.lit(1), F.col("hours"))).alias("after"))
              .select(F.timestamp_seconds(F.unix_seconds("hour") + 3600 * F.col("after")).alias("produce_hour"), "region_id", "imsi"))
    return (hourly_presence(events, region_cells).withColumn("carried", F.lit(False))
            .unionByName(filled.withColumn("carried", F.lit(True))))
