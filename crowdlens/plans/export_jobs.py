"""Jobs writing endpoint response documents to an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.operators import portrait as Q
from crowdlens.operators.presence import latest_hour_value
from crowdlens.plans import flow_jobs, portrait_jobs
from crowdlens.plans.inputs import profiles, table
from crowdlens.session import checkpointed, new_work_dir
from crowdlens.sources import export as X


def _written(spark: SparkSession, docs: DataFrame, name: str, out: str | None) -> DataFrame:
    """Checkpoint the documents, write them as JSON lines, return them."""
    out = out or new_work_dir(spark, name)
    docs = checkpointed(docs)
    X.write_json_lines(docs, out)
    return docs


def export_region_portrait_json_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Portrait documents per region, also written as JSON lines."""
    return _written(spark, X.region_portrait_documents(portrait_jobs.region_portrait_job(spark, folder)),
                    "portrait-json", out)


def export_user_count_json_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """User-count documents per hour, region and portrait id, also written."""
    return _written(spark, X.user_count_documents(portrait_jobs.user_count_job(spark, folder)),
                    "count-json", out)


def export_user_list_json_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """User-list documents per hour, region and portrait id, also written."""
    return _written(spark, X.user_list_documents(portrait_jobs.user_list_job(spark, folder)),
                    "list-json", out)


def export_flow_json_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flow documents per region over the flow range, also written."""
    return _written(spark, X.flow_documents(flow_jobs.region_flow_job(spark, folder)), "flow-json", out)


def export_heat_map_json_job(spark: SparkSession, folder: str, at: str | None = None,
                             out: str | None = None) -> DataFrame:
    """The heat map and its bucket totals as one document."""
    presence = portrait_jobs.at_hour(spark, folder, at)
    now = presence.where(F.col("produce_hour") == latest_hour_value(presence))
    per_region = (Q.crowd(now, profiles(spark, folder))
                  .withColumn("_profiled", F.lit(True))
                  .groupBy("region_id").agg(*Q.portrait_aggs()))
    geometry = Q.region_geometry(table(spark, folder, "regions")).select("region_id", "center", "boundary")
    rows = (per_region.join(geometry, "region_id", "left")
            .withColumnRenamed("region_id", "regionId"))
    return _written(spark, X.heat_map_document(rows), "heat-map-json", out)
