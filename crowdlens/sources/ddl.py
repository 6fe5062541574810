"""The database and its seven tables, created if absent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables bucketed by subscriber, so presence joins profiles without a shuffle.
BUCKETED_BY_SUBSCRIBER = ("user_profiles", "hourly_region_users")

#: Table name, column list and partition column of every stored table.
TABLES = (
    ("user_profiles", "imsi STRING, gender INT, age_group INT", None),
    ("cells", "cell_id STRING, latitude DECIMAL(10,8), longitude DECIMAL(11,8)", None),
    ("regions", "region_id STRING, region_name STRING, center_latitude DECIMAL(10,8), "
                "center_longitude DECIMAL(11,8), boundary STRING", None),
    ("region_cells", "region_id STRING, cell_id STRING", None),
    ("user_events", "id BIGINT, imsi STRING, cell_id STRING, event_time TIMESTAMP, event_date DATE",
     "event_date"),
    ("hourly_region_users", "produce_hour TIMESTAMP, region_id STRING, imsi STRING, produce_date DATE",
     "produce_date"),
    ("daily_region_flow", "analysis_date DATE, region_id STRING, flow_type STRING, gender INT, "
                          "age_group INT, user_count BIGINT", "analysis_date"),
)


def create_tables(spark: SparkSession, database: str, location: str,
                  seed_folder: str | None = None, buckets: int = 64) -> DataFrame:
    """Create ``database`` and its tables under ``location`` if absent.

    Profiles and presence are bucketed by subscriber into ``buckets``
    buckets, so joining them needs no shuffle on either side. With
    ``seed_folder``, the stored reference tables of that folder are inserted
    into the new tables that are still empty. Returns one row per table:
    name, partition column and row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, columns, part in TABLES:
        partition = f" PARTITIONED BY ({part})" if part else ""
        clustered = (f" CLUSTERED BY (imsi) SORTED BY (imsi) INTO {buckets} BUCKETS"
                     if name in BUCKETED_BY_SUBSCRIBER else "")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet"
                  f"{partition}{clustered} LOCATION '{location}/{name}'")
    if seed_folder:
        for name in ("user_profiles", "cells", "regions", "region_cells"):
            target = f"{database}.{name}"
            if spark.table(target).isEmpty():
                cols = spark.table(target).columns
                spark.read.parquet(f"{seed_folder.rstrip('/')}/{name}.parquet").select(*cols) \
                    .write.insertInto(target)
    counts = None
    for name, _, part in TABLES:
        row = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(part).cast("string").alias("partition_column"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def create_table_folders(spark: SparkSession, root: str) -> None:
    """Create the seven tables as empty Parquet tables below ``root``; those that exist stay as they are."""
    for name, columns, part in TABLES:
        writer = spark.createDataFrame([], columns).write.mode("ignore")
        (writer.partitionBy(part) if part else writer).parquet(f"{root}/{name}")


def store_presence_rows(presence: DataFrame, database: str) -> None:
    """Append presence rows to the bucketed presence table of ``database``."""
    from crowdlens.operators.presence import with_presence_date
    with_presence_date(presence).select("produce_hour", "region_id", "imsi", "produce_date") \
        .write.insertInto(f"{database}.hourly_region_users")


def co_located_crowd(spark: SparkSession, database: str) -> DataFrame:
    """Stored presence joined to stored profiles bucket by bucket: both tables
    are bucketed by subscriber into the same number of buckets, so the join
    reads matching buckets together and shuffles neither side."""
    presence = spark.table(f"{database}.hourly_region_users")
    profiles = spark.table(f"{database}.user_profiles")
    return presence.join(profiles, "imsi", "inner").select(
        "produce_hour", "region_id", "imsi", "gender", "age_group")
