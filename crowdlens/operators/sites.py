"""Choosing sites: which regions an audience visits, and where visitors come from."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.operators.keys import with_region_info
from crowdlens.operators.portrait import (
    attribute_filter, attribute_match, crowd, profile_columns, range_members, range_user_detail,
)
from crowdlens.operators.presence import presence_in_hours, user_dwell_hours
from crowdlens.session import checkpointed


def audience_region_ranking(presence: DataFrame, profiles: DataFrame, regions: DataFrame,
                            start: datetime | None = None, end: datetime | None = None,
                            genders=None, age_groups=None) -> DataFrame:
    """Regions by the number of distinct audience members seen there.

    The audience are the profiled visitors whose codes pass the filters;
    ``share`` is their part of all profiled visitors. ``peak_hour`` is the hour
    with most of them, the earliest on ties. Regions of equal audience share a
    rank. Regions without an audience are left out.
    """
    sizes = (crowd(range_members(presence, start, end), profiles).groupBy("region_id")
             .agg(F.count_if(attribute_match(genders, age_groups)).alias("audience"),
                  F.count(F.lit(1)).alias("visitors"))
             .where("audience > 0"))
    target = attribute_filter(profile_columns(profiles), genders, age_groups).select("imsi")
    hours = (presence_in_hours(presence, start, end).join(target, "imsi")
             .groupBy("region_id", "produce_hour").agg(F.count(F.lit(1)).alias("users")))
    peaks = (hours.groupBy("region_id")
             .agg(F.max(F.struct("users", (-F.unix_seconds("produce_hour")).alias("earliness"))).alias("peak"))
             .select("region_id", F.timestamp_seconds(-F.col("peak.earliness")).alias("peak_hour"),
                     F.col("peak.users").alias("peak_users")))
    # One row per region is left here, however long the history is.
    rank = F.rank().over(Window.orderBy(F.desc("audience"))).cast("bigint")
    return (with_region_info(sizes.withColumn("rank", rank).join(peaks, "region_id"), regions)
            .select("rank", "region_id", "region_name", "audience", "visitors",
                    (F.col("audience") / F.col("visitors")).alias("share"), "peak_hour", "peak_users"))


def region_catchment(presence: DataFrame) -> DataFrame:
    """Visitors of each region by their home, the region they spend most hours in.

    Ties go to the smallest region id. A subscriber counts once per region,
    with the hours spent there in ``visitor_hours``.
    """
    stays = user_dwell_hours(presence).select("imsi", "region_id", "hours")
    by_hours = Window.partitionBy("imsi").orderBy(F.desc("hours"), "region_id")
    return (stays.withColumn("home_region", F.first("region_id").over(by_hours))
            .groupBy("region_id", "home_region")
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum("hours").alias("visitor_hours")))


def audience_site_plan(presence: DataFrame, profiles: DataFrame, regions: DataFrame, sites: int,
                       start: datetime | None = None, end: datetime | None = None,
                       genders=None, age_groups=None) -> DataFrame:
    """Choose up to ``sites`` regions that together reach most of an audience.

    Each step takes the region with the most members that no earlier region
    reaches, the smallest id on ties, and ends when no region adds anybody.

    Members who visit the same regions are counted as one row first. A step is
    one pass over those rows without any of the chosen regions, so no member is
    joined or written again.
    """
    members = range_user_detail(presence, profiles, start, end, genders, age_groups)
    habits = checkpointed(members.groupBy("imsi").agg(F.array_sort(F.collect_set("region_id")).alias("visited"))
                          .groupBy("visited").agg(F.count(F.lit(1)).alias("members")))
    total = habits.agg(F.sum("members")).first()[0]
    chosen: list[tuple[int, str, int, int]] = []
    while len(chosen) < sites:
        taken = F.array(*[F.lit(region) for _, region, _, _ in chosen]).cast("array<string>")
        best = (habits.where(~F.arrays_overlap("visited", taken))
                .select(F.explode("visited").alias("region_id"), "members")
                .groupBy("region_id").agg(F.sum("members").alias("added"))
                .orderBy(F.desc("added"), "region_id").first())
        if best is None:
            break
        reached = best.added + (chosen[-1][3] if chosen else 0)
        chosen.append((len(chosen) + 1, best.region_id, best.added, reached))
    plan = presence.sparkSession.createDataFrame(chosen, "step long, region_id string, added long, reached long")
    sizes = (habits.select(F.explode("visited").alias("region_id"), "members")
             .groupBy("region_id").agg(F.sum("members").alias("audience")))
    return (with_region_info(plan.join(sizes, "region_id"), regions)
            .select("step", "region_id", "region_name", "audience", "added", "reached",
                    (F.col("reached") / F.lit(total)).alias("share")))
