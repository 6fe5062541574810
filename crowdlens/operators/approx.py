"""Approximate distinct counts from mergeable HyperLogLog sketches.

Hourly sketches per region (and per portrait bucket) are the stored unit.
Days and long ranges union the hourly sketches instead of re-reading
subscriber rows, so a report over months costs one small aggregation over
sketches rather than a distinct over every sighting. Sketches use
lg_k = 14 (about 0.8% relative standard error); for small crowds the
sketch is in its exact list mode.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.columns import AGE_BUCKETS, GENDER_BUCKETS, utc_date
from crowdlens.operators.portrait import crowd
from crowdlens.operators.presence import presence_in_hours

LG_K = 14


def _estimate(sketch: str) -> F.Column:
    return F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("bigint")


def hourly_sketches(presence: DataFrame) -> DataFrame:
    """One subscriber sketch per (produce_hour, region_id)."""
    return (presence.groupBy("produce_hour", "region_id")
            .agg(F.hll_sketch_agg("imsi", LG_K).alias("sketch")))


def approx_hourly_headcount(presence: DataFrame) -> DataFrame:
    """Estimated distinct users per hour and region, from the hourly sketches."""
    return hourly_sketches(presence).select("produce_hour", "region_id",
                                            _estimate("sketch").alias("users_est"))


def approx_daily_visitors(presence: DataFrame) -> DataFrame:
    """Union of the hourly sketches of each UTC day."""
    return (hourly_sketches(presence)
            .groupBy(utc_date("produce_hour").alias("visit_date"), "region_id")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("visit_date", "region_id", _estimate("sketch").alias("visitors_est")))


_BUCKETS = [(name, "gender", code) for name, code in GENDER_BUCKETS] + \
           [(name, "age_group", code) for name, code in AGE_BUCKETS]


def hourly_bucket_sketches(presence: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per (produce_hour, region_id): a sketch of the profiled crowd and one per
    bucket; a bucket without members has a null sketch."""
    c = crowd(presence, profiles)
    aggs = [F.hll_sketch_agg("imsi", LG_K).alias("pepCnt")] + [
        F.hll_sketch_agg(F.when(F.col(col) == code, F.col("imsi")), LG_K).alias(name)
        for name, col, code in _BUCKETS]
    counted = [F.count_if(F.col(col) == code).alias(f"_{name}") for name, col, code in _BUCKETS]
    return c.groupBy("produce_hour", "region_id").agg(*aggs, *counted)


def approx_range_portrait_counts(presence: DataFrame, profiles: DataFrame,
                                 start: datetime | None = None,
                                 end: datetime | None = None) -> DataFrame:
    """Estimated distinct bucket counts per region over an hour range.

    Regions with presence but no profiled user get zeros; a bucket nobody
    falls in is exactly 0.
    """
    ranged = presence_in_hours(presence, start, end)
    sk = hourly_bucket_sketches(ranged, profiles)
    names = [name for name, _, _ in _BUCKETS] + ["pepCnt"]
    merged = sk.groupBy("region_id").agg(
        *[F.hll_union_agg(n).alias(n) for n in names],
        *[F.sum(f"_{name}").alias(f"_{name}") for name, _, _ in _BUCKETS])
    est = [F.when(F.col(f"_{name}") > 0, _estimate(name)).otherwise(F.lit(0)).cast("bigint").alias(name)
           for name, _, _ in _BUCKETS]
    est_all = _estimate("pepCnt").alias("pepCnt")
    regions = ranged.select("region_id").distinct()
    out = regions.join(merged.select("region_id", *est, est_all), "region_id", "left")
    return out.fillna(0, subset=names).select("region_id", *[F.col(n).cast("bigint") for n in names])
