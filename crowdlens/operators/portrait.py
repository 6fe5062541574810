"""Portraits: gender and age make-up of the crowds in presence.

A crowd is presence joined to subscriber profiles on the exact subscriber id.
Profiles grow with the subscriber base, so that join is left to the planner
(sort-merge on imsi, with adaptive skew splitting) rather than forced into a
broadcast. Buckets are folded with conditional counts inside one aggregation,
partially combined before the shuffle, so a crowded region never lands whole
in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.columns import (
    BUCKET_NAMES, PORTRAIT_IDS, boundary_points, bucket_aggs, bucket_sum, center_point,
    portrait_match, ts_lit,
)
from crowdlens.operators.presence import latest_hour_value, presence_in_hours, presence_slice


def profile_columns(profiles: DataFrame) -> DataFrame:
    """The profile columns the portraits use."""
    return profiles.select("imsi", "gender", "age_group")


def crowd(presence: DataFrame, profiles: DataFrame) -> DataFrame:
    """Presence with profile codes; subscribers without a profile drop out."""
    return presence.join(profile_columns(profiles), "imsi", "inner")


def crowd_keep_unprofiled(presence: DataFrame, profiles: DataFrame) -> DataFrame:
    """Presence with profile codes; unprofiled rows keep null codes and a
    null ``_profiled`` flag, so regions with no profiled user still appear."""
    prof = profile_columns(profiles).withColumn("_profiled", F.lit(True))
    return presence.join(prof, "imsi", "left")


def portrait_aggs() -> list:
    """Bucket counts plus pepCnt, the number of profiled users."""
    return bucket_aggs() + [F.count("_profiled").alias("pepCnt")]


def _with_bucket_sum(df: DataFrame) -> DataFrame:
    return df.withColumn("bucketSum", bucket_sum())


def hourly_region_portrait(presence: DataFrame, profiles: DataFrame) -> DataFrame:
    """Buckets, head count and bucket sum for every region and hour in presence."""
    return _with_bucket_sum(
        crowd_keep_unprofiled(presence, profiles)
        .groupBy("produce_hour", "region_id").agg(*portrait_aggs()))


def region_portrait(presence: DataFrame, profiles: DataFrame, region: str | None = None,
                    spark: SparkSession | None = None) -> DataFrame:
    """Crowd make-up at the newest hour over all of presence.

    Without ``region``: one row per region present in that hour. With it:
    exactly one row for that region, zeros when it has nobody. Empty presence
    gives no rows either way. ``pepCnt`` is the head count of profiled users;
    ``bucketSum`` adds the five buckets.
    """
    latest = latest_hour_value(presence)
    now = presence.where(F.col("produce_hour") == latest)
    if region is not None:
        now = now.where(F.col("region_id") == F.lit(region))
    counts = (crowd_keep_unprofiled(now, profiles)
              .groupBy("region_id").agg(*portrait_aggs()))
    if region is not None:
        spark = spark or presence.sparkSession
        key = spark.range(1).select(F.lit(region).alias("region_id"))
        counts = (key.join(counts, "region_id", "left")
                  .where(latest.isNotNull())
                  .fillna(0, subset=list(BUCKET_NAMES) + ["pepCnt"]))
    return _with_bucket_sum(counts).select(
        F.col("region_id").alias("regionId"),
        F.lit(None).cast("string").alias("regionName"),
        *BUCKET_NAMES, "pepCnt", "bucketSum")


def named_region_portrait(presence: DataFrame, profiles: DataFrame, regions: DataFrame) -> DataFrame:
    """Crowd make-up of every region at the newest hour, under its stored name.

    Regions without anybody get zeros, regions that are not stored a null
    name. Empty presence gives no rows.
    """
    counts = region_portrait(presence, profiles).drop("regionName", "bucketSum")
    names = regions.select(F.col("region_id").alias("regionId"), F.col("region_name").alias("regionName"))
    measures = [*BUCKET_NAMES, "pepCnt"]
    return (names.join(counts, "regionId", "full")
            .where(latest_hour_value(presence).isNotNull())
            .fillna(0, subset=measures).select("regionId", "regionName", *measures))


def gender_age_counts(presence: DataFrame, profiles: DataFrame) -> DataFrame:
    """Joint distribution of stored codes per region and hour; null codes group."""
    return (crowd(presence, profiles)
            .groupBy("produce_hour", "region_id", "gender", "age_group")
            .agg(F.count(F.lit(1)).alias("count")))


def _stack_portraits(df: DataFrame, keys: list[str]) -> DataFrame:
    """Turn one column per portrait id (c0..c4) into one row per portrait id."""
    pairs = ", ".join(f"{p}, c{p}" for p in PORTRAIT_IDS)
    return df.selectExpr(*keys, f"stack({len(PORTRAIT_IDS)}, {pairs}) AS (portrait_id, cnt)")


def user_count(presence: DataFrame, profiles: DataFrame, region: str | None = None,
               hour: datetime | None = None) -> DataFrame:
    """Matching crowd members per region, hour and portrait id, zeros kept."""
    sliced = presence_slice(presence, region, hour)
    wide = (crowd_keep_unprofiled(sliced, profiles)
            .groupBy("produce_hour", "region_id")
            .agg(*[F.count_if(portrait_match(p)).alias(f"c{p}") for p in PORTRAIT_IDS]))
    return (_stack_portraits(wide, ["produce_hour", "region_id"])
            .select("produce_hour", "region_id", F.col("portrait_id").cast("int"),
                    F.col("cnt").cast("bigint")))


def _matching_portraits(imsi: str = "imsi") -> F.Column:
    """Five (portrait_id, imsi-or-null) pairs for one crowd row."""
    return F.array(*[F.struct(F.lit(p).alias("portrait_id"),
                              F.when(portrait_match(p), F.col(imsi)).alias("member"))
                     for p in PORTRAIT_IDS])


def user_list(presence: DataFrame, profiles: DataFrame, region: str | None = None,
              hour: datetime | None = None) -> DataFrame:
    """Matching crowd members listed per region, hour and portrait id.

    Each presence row fans out to the five portrait ids, so the list of one
    (hour, region, portrait) is built by its own reducer group; an empty
    crowd gives an empty list. The list of one group is the feature itself
    and is bounded by the people one region holds in one hour.
    """
    sliced = presence_slice(presence, region, hour)
    fanned = (crowd_keep_unprofiled(sliced, profiles)
              .select("produce_hour", "region_id", F.inline(_matching_portraits())))
    return (fanned.groupBy("produce_hour", "region_id", "portrait_id")
            .agg(F.sort_array(F.collect_list("member")).alias("user_list"))
            .select("produce_hour", "region_id", F.col("portrait_id").cast("int"),
                    F.size("user_list").cast("bigint").alias("cnt"), "user_list"))


def range_members(presence: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """Distinct (region, subscriber) present in some hour start <= h <= end."""
    return presence_in_hours(presence, start, end).select("region_id", "imsi").distinct()


def range_portrait_counts(presence: DataFrame, profiles: DataFrame,
                          start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Bucket counts of distinct users per region over an hour range.

    Distinct counts do not add up over hours, so this starts from
    subscriber-level rows, deduplicated per region, never from hourly counts.
    """
    members = range_members(presence, start, end)
    return (crowd_keep_unprofiled(members, profiles)
            .groupBy("region_id").agg(*portrait_aggs()))


def portrait_shares(counts: DataFrame) -> DataFrame:
    """Each bucket as a share of pepCnt; null share when pepCnt is 0."""
    pairs = ", ".join(f"'{b}', {b}" for b in BUCKET_NAMES)
    keys = [c for c in counts.columns if c not in BUCKET_NAMES and c not in ("pepCnt", "bucketSum")]
    return (counts.selectExpr(*keys, "pepCnt", f"stack({len(BUCKET_NAMES)}, {pairs}) AS (bucket, cnt)")
            .select(*keys, "bucket", F.col("cnt").cast("bigint"),
                    F.try_divide(F.col("cnt").cast("double"),
                                 F.col("pepCnt").cast("double")).alias("share")))


def range_user_count(presence: DataFrame, profiles: DataFrame,
                     start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Distinct matching users per region and portrait id over an hour range."""
    members = range_members(presence, start, end)
    wide = (crowd_keep_unprofiled(members, profiles)
            .groupBy("region_id")
            .agg(*[F.count_if(portrait_match(p)).alias(f"c{p}") for p in PORTRAIT_IDS]))
    return (_stack_portraits(wide, ["region_id"])
            .select("region_id", F.col("portrait_id").cast("int"), F.col("cnt").cast("bigint")))


def attribute_match(genders=None, age_groups=None) -> F.Column:
    """Separate gender and age filters, combined with AND; an absent filter
    admits every value including null."""
    match = F.lit(True)
    if genders is not None:
        match = match & F.col("gender").isin(list(genders))
    if age_groups is not None:
        match = match & F.col("age_group").isin(list(age_groups))
    return match


def attribute_filter(df: DataFrame, genders=None, age_groups=None) -> DataFrame:
    """The rows whose gender and age codes pass ``attribute_match``."""
    return df.where(attribute_match(genders, age_groups))


def range_user_detail(presence: DataFrame, profiles: DataFrame,
                      start: datetime | None = None, end: datetime | None = None,
                      genders=None, age_groups=None) -> DataFrame:
    """One row per matching (region, subscriber) over an hour range, with codes.

    This is the form of a user list that scales: rows, not one array per crowd.
    """
    members = range_members(presence, start, end)
    prof = attribute_filter(profile_columns(profiles), genders, age_groups)
    return members.join(prof, "imsi", "inner").select("region_id", "imsi", "gender", "age_group")


def region_geometry(regions: DataFrame) -> DataFrame:
    """Regions with centre and boundary as point arrays for display."""
    return regions.select(
        "region_id", "region_name",
        center_point("center_longitude", "center_latitude").alias("center"),
        boundary_points("boundary").alias("boundary"))


def _hour_or_latest(presence: DataFrame, at: datetime | None):
    return ts_lit(at) if at is not None else latest_hour_value(presence)


def heat_map(presence: DataFrame, profiles: DataFrame, regions: DataFrame,
             at: datetime | None = None) -> DataFrame:
    """Head count and geometry of every region with profiled users at one hour."""
    hour = _hour_or_latest(presence, at)
    counts = (crowd(presence.where(F.col("produce_hour") == hour), profiles)
              .groupBy("region_id").agg(F.count(F.lit(1)).alias("pepCnt")))
    # Region rows carry long boundary texts, so the join strategy is left to
    # the planner's measured sizes rather than forced.
    geometry = region_geometry(regions).select("region_id", "center", "boundary")
    return (counts.join(geometry, "region_id", "left")
            .select(F.col("region_id").alias("regionId"), "pepCnt", "center", "boundary")
            .orderBy("regionId"))


def heat_map_totals(presence: DataFrame, profiles: DataFrame,
                    at: datetime | None = None) -> DataFrame:
    """The five buckets summed over all regions at one hour; a subscriber in two
    regions counts twice. One row of zeros when nobody is there."""
    hour = _hour_or_latest(presence, at)
    return (crowd(presence.where(F.col("produce_hour") == hour), profiles)
            .agg(*bucket_aggs()))
