"""Approximate flows over long histories, from stored sketches of hourly crowds.

A theta sketch can be taken away from another one, which HyperLogLog can't do:
the sketch of an hour less that of the hour before gives those who arrived, and a
union over many hours counts each of them once. A report then reads a few kilobytes
for each region and hour, however many subscribers were there.

Counts are exact while crowds stay below 2**lg_k users. Beyond that, a flow of f
users has a standard error of at most sqrt(f * n / 2**lg_k), where n is the largest
hourly crowd of the region or f, whichever is greater.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.columns import AGE_BUCKETS, FLOW_BUCKET_NAMES, GENDER_BUCKETS, plus_hours, ts_lit
from crowdlens.operators.flow import FLOW_TYPES
from crowdlens.operators.portrait import crowd_keep_unprofiled
from crowdlens.operators.presence import presence_in_hours

LG_K = 14
_CODES = [("gender", code) for _, code in GENDER_BUCKETS] + [("age_group", code) for _, code in AGE_BUCKETS]
_MEASURES = ["total", *FLOW_BUCKET_NAMES]


def crowd_sketches(presence: DataFrame, profiles: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """(produce_hour, region_id, measure, sketch) of profiled users.

    ``measure`` is 'total' or a gender or age bucket; a bucket without users has no
    row. The total of a region whose users all lack a profile is an empty sketch.
    """
    measures = F.array_compact(F.array(F.lit("total"), *[
        F.when(F.col(column) == code, F.lit(name)) for name, (column, code) in zip(FLOW_BUCKET_NAMES, _CODES)]))
    return (crowd_keep_unprofiled(presence, profiles)
            .select("produce_hour", "region_id", F.when(F.col("_profiled"), F.col("imsi")).alias("imsi"),
                    F.explode(measures).alias("measure"))
            .groupBy("produce_hour", "region_id", "measure").agg(F.theta_sketch_agg("imsi", lg_k).alias("sketch")))


def approx_region_flow(sketches: DataFrame, start: datetime, end: datetime, first: datetime, last: datetime,
                       lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct users flowing in and out of each region in start < hour <= end.

    Same columns and rows as ``region_flow``. ``first`` and ``last`` are the first and
    last hour of all presence.
    """
    ranged = presence_in_hours(sketches, start, end)
    keys = ["produce_hour", "region_id", "measure"]
    now = ranged.select(*keys, F.col("sketch").alias("now"))
    before = ranged.select(plus_hours("produce_hour", 1).alias("produce_hour"), *keys[1:], F.col("sketch").alias("before"))

    def less(one: str, two: str):
        return F.when(F.col(one).isNull() | F.col(two).isNull(), F.col(one)).otherwise(F.theta_difference(one, two))

    moved = (now.join(before, keys, "full")
             .where((F.col("produce_hour") > ts_lit(max(start, first))) & (F.col("produce_hour") <= ts_lit(min(end, last))))
             .select("region_id", "measure", F.inline(F.array(
                 F.struct(F.lit("inflow").alias("flow_type"), less("now", "before").alias("sketch")),
                 F.struct(F.lit("outflow").alias("flow_type"), less("before", "now").alias("sketch")))))
             .where("sketch IS NOT NULL")
             .groupBy("region_id", "flow_type", "measure")
             .agg(F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_k)).alias("users")))
    wide = moved.groupBy("region_id", "flow_type").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("users"))).alias(m) for m in _MEASURES])
    regions = ranged.select("region_id").distinct().select(
        "region_id", F.explode(F.array(*[F.lit(t) for t in FLOW_TYPES])).alias("flow_type"))
    return (regions.join(wide, ["region_id", "flow_type"], "left")
            .select("region_id", "flow_type", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in _MEASURES]))
