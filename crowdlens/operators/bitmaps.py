"""Audience bitmaps: dense user numbers and per-bucket user bitmaps.

Every profiled subscriber gets a dense, stable user number. User n lives in
bucket (n - 1) div 32768 + 1 at bit (n - 1) mod 32768 of a 4,096-byte bitmap
(byte q div 8, bit q mod 8 from the least significant), Spark's own bitmap
layout. Portrait bitmaps mark the users matching a portrait id; presence
bitmaps mark the users of a region in an hour. Audiences over a range of
hours are an OR over the hours followed by an AND with the portrait, bucket
by bucket, so work and state grow with buckets, not with users.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.bitmaps import set_bit_positions
from crowdlens.functions.columns import PORTRAIT_IDS
from crowdlens.operators.presence import presence_in_hours, with_presence_date
from crowdlens.sources.numbering import dense_numbers

BUCKET_BITS = 32768


def user_dictionary(profiles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(imsi, user_no): dense numbers from 1 in ascending imsi order.

    With an ``existing`` dictionary, its numbers stay and new subscribers are
    numbered after its greatest number, in ascending imsi order.
    """
    ids = profiles.select("imsi").where(F.col("imsi").isNotNull()).distinct()
    if existing is None:
        return dense_numbers(ids, ["imsi"], 1, "user_no").select("imsi", "user_no")
    top = existing.agg(F.max("user_no")).first()[0] or 0
    new = ids.join(existing.select("imsi"), "imsi", "left_anti")
    return existing.select("imsi", "user_no").unionByName(
        dense_numbers(new, ["imsi"], int(top) + 1, "user_no").select("imsi", "user_no"))


def _bucket(col: str = "user_no") -> F.Column:
    return F.bitmap_bucket_number(F.col(col)).alias("bucket_no")


def _bitmap(col: str = "user_no") -> F.Column:
    return F.bitmap_construct_agg(F.bitmap_bit_position(F.col(col))).alias("bitmap")


def portrait_bitmaps(profiles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(portrait_id, bucket_no, bitmap) of users whose gender or age code
    equals the portrait id."""
    numbered = profiles.select("imsi", "gender", "age_group").join(dictionary, "imsi", "inner")
    pairs = (numbered.select("user_no", F.explode(F.array("gender", "age_group")).alias("portrait_id"))
             .where(F.col("portrait_id").isin(list(PORTRAIT_IDS))))
    return (pairs.groupBy(F.col("portrait_id").cast("int").alias("portrait_id"), _bucket())
            .agg(_bitmap()))


def presence_bitmaps(presence: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(produce_date, region_id, produce_hour, bucket_no, bitmap) of numbered users present.

    User numbers are brought together and sorted before any bitmap is made, as one
    number is far smaller than a bitmap. Each partition's rows come in key order.
    """
    keys = ["produce_date", "region_id", "produce_hour", "bucket_no"]
    numbers = with_presence_date(presence.join(dictionary, "imsi", "inner")).select(*keys[:3], _bucket(), "user_no")
    return numbers.repartition(*keys).groupBy(*keys).agg(_bitmap())


def audience_bitmaps(presence_bm: DataFrame, portrait_bm: DataFrame,
                     start: datetime | None, end: datetime | None) -> DataFrame:
    """(region_id, portrait_id, bucket_no, bitmap): users present in some hour
    start..end who match the portrait. Only buckets present on both sides
    are paired, since an AND with a missing bucket is empty."""
    ranged = (presence_in_hours(presence_bm, start, end)
              .groupBy("region_id", "bucket_no").agg(F.bitmap_or_agg("bitmap").alias("_present")))
    paired = ranged.join(portrait_bm.withColumnRenamed("bitmap", "_match"), "bucket_no", "inner")
    return (paired.select("region_id", "portrait_id", "bucket_no",
                          F.explode(F.array("_present", "_match")).alias("_b"))
            .groupBy("region_id", "portrait_id", "bucket_no")
            .agg(F.bitmap_and_agg("_b").alias("bitmap")))


def bitmap_user_count(presence_bm: DataFrame, portrait_bm: DataFrame,
                      start: datetime | None, end: datetime | None) -> DataFrame:
    """Non-empty audience sizes per region and portrait id over the range."""
    return (audience_bitmaps(presence_bm, portrait_bm, start, end)
            .groupBy("region_id", "portrait_id")
            .agg(F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("cnt"))
            .where(F.col("cnt") > 0))


def bitmap_members(bitmaps: DataFrame, keys: list[str]) -> DataFrame:
    """Expand bitmaps into (keys..., user_no), one row per set bit."""
    bits = bitmaps.select(*keys, "bucket_no", F.explode(set_bit_positions("bitmap")).alias("_q"))
    user_no = (F.col("bucket_no") - 1) * BUCKET_BITS + F.col("_q") + 1
    return bits.select(*keys, user_no.cast("bigint").alias("user_no"))


def bitmap_user_list(presence_bm: DataFrame, portrait_bm: DataFrame, dictionary: DataFrame,
                     start: datetime | None, end: datetime | None) -> DataFrame:
    """One row per audience member: region, portrait id, user number, imsi."""
    members = bitmap_members(audience_bitmaps(presence_bm, portrait_bm, start, end),
                             ["region_id", "portrait_id"])
    return members.join(dictionary, "user_no", "inner").select("region_id", "portrait_id", "user_no", "imsi")
