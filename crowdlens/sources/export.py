"""Response documents as JSON lines, one document per result row.

Documents are built with ``to_json`` on the executors and written with the
text writer; null fields are written as null, never omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.columns import BUCKET_NAMES, FLOW_BUCKET_NAMES

JSON_OPTIONS = {"ignoreNullFields": "false"}


def envelope(data: F.Column) -> F.Column:
    """``{"msg": "", "code": 200, "data": ...}`` as JSON text."""
    return F.to_json(F.struct(F.lit("").alias("msg"), F.lit(200).alias("code"), data.alias("data")),
                     JSON_OPTIONS)


def write_json_lines(docs: DataFrame, path: str, column: str = "json") -> None:
    """Write one document per line to an output folder."""
    docs.select(column).write.mode("overwrite").text(path)


def region_portrait_documents(portrait: DataFrame) -> DataFrame:
    """One portrait response document per region."""
    data = F.struct("regionId", "regionName", *[F.col(b).cast("bigint").alias(b) for b in BUCKET_NAMES],
                    F.col("pepCnt").cast("bigint").alias("pepCnt"))
    return portrait.select(F.col("regionId").alias("region_id"), envelope(data).alias("json"))


def user_count_documents(counts: DataFrame) -> DataFrame:
    """One user-count response document per hour, region and portrait id."""
    return counts.select("produce_hour", "region_id", "portrait_id",
                         envelope(F.struct(F.col("cnt").cast("bigint").alias("cnt"))).alias("json"))


def user_list_documents(lists: DataFrame) -> DataFrame:
    """One user-list response document per hour, region and portrait id."""
    data = F.struct(F.col("cnt").cast("bigint").alias("cnt"), F.col("user_list").alias("userList"))
    return lists.select("produce_hour", "region_id", "portrait_id", envelope(data).alias("json"))


def heat_map_document(region_rows: DataFrame) -> DataFrame:
    """One document for the map view from per-region rows holding regionId,
    pepCnt, center, boundary and the five buckets.

    A single aggregation sums the buckets and gathers the region entries,
    sorted by regionId; the list is bounded by the number of regions.
    """
    entry = F.struct("regionId", F.col("pepCnt").cast("bigint").alias("pepCnt"), "center", "boundary")
    doc = region_rows.agg(
        *[F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias(b) for b in BUCKET_NAMES],
        F.sort_array(F.collect_list(entry)).alias("heatDataList"))
    data = F.struct(F.struct(*BUCKET_NAMES).alias("statis"), F.col("heatDataList"))
    return doc.select(envelope(data).alias("json"))


def flow_documents(flow: DataFrame) -> DataFrame:
    """Per region, the bare array ``[{"inflow": {...}, "outflow": {...}}]``."""
    measures = F.struct(*[F.col(m).cast("bigint").alias(m) for m in ("total", *FLOW_BUCKET_NAMES)])
    per_region = flow.groupBy("region_id").agg(
        *[F.first(F.when(F.col("flow_type") == t, measures), ignorenulls=True).alias(t)
          for t in ("inflow", "outflow")])
    return per_region.select("region_id", F.to_json(F.array(F.struct("inflow", "outflow")),
                                                    JSON_OPTIONS).alias("json"))
