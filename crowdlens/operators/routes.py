"""Sequences of regions that many subscribers travel through.

Routes are found one length at a time. A longer route is looked for only where two
common routes follow each other by one visit, so rare beginnings drop out early
and each round works on fewer visits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.session import checkpointed


def visits(events: DataFrame, region_cells: DataFrame, max_gap: int = 2) -> DataFrame:
    """Visits of each subscriber: ``trip``, running number ``place`` and ``region_id``.

    A sighting belongs to the least region of its cell. A gap of more than
    ``max_gap`` hours starts a new trip; successive sightings in one region are one visit.
    """
    home = region_cells.groupBy("cell_id").agg(F.min("region_id").alias("region_id"))
    seen = (events.where("imsi IS NOT NULL AND cell_id IS NOT NULL AND event_time IS NOT NULL")
            .groupBy("imsi", "cell_id", "event_time").agg(F.min("id").alias("id")).join(home, "cell_id"))
    order = Window.partitionBy("imsi").orderBy("event_time", "id")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(order))
    trip = F.coalesce(gap > max_gap * 3_600_000_000, F.lit(True))
    opened = (seen.select("imsi", "region_id", "event_time", "id", trip.alias("leaves"),
                          (trip | (F.lag("region_id").over(order) != F.col("region_id"))).alias("arrives")))
    count = lambda flag: F.sum(F.col(flag).cast("long")).over(order)
    return (opened.select("imsi", "region_id", "arrives", count("leaves").alias("trip"), count("arrives").alias("place"))
            .where("arrives").drop("arrives"))


def frequent_routes(events: DataFrame, region_cells: DataFrame, min_users: int = 3, max_gap: int = 2) -> DataFrame:
    """Every sequence of two or more directly following visits that ``min_users`` subscribers share.

    Returns ``route`` (region ids joined by ``>``), ``regions`` (how many) and ``users``.
    """
    after = Window.partitionBy("imsi").orderBy("place")
    found = checkpointed(visits(events, region_cells, max_gap).withColumn("route", F.col("region_id")))
    levels, length = [], 1
    while True:
        # Two routes whose visits start one after the other make one that is longer by a visit.
        joined = (found.withColumn("next", F.lead(F.struct("trip", "place", "region_id")).over(after))
                  .where("next.trip = trip AND next.place = place + 1")
                  .select("imsi", "trip", "place", F.col("next.region_id").alias("region_id"),
                          F.concat_ws(">", "route", "next.region_id").alias("route")))
        joined, length = checkpointed(joined), length + 1
        common = checkpointed(joined.select("route", "imsi").distinct().groupBy("route").agg(F.count(F.lit(1)).alias("users"))
                              .where(F.col("users") >= min_users))
        levels.append(common.select("route", F.lit(length).cast("long").alias("regions"), "users"))
        if common.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        found = joined.join(common.select("route"), "route", "left_semi")
