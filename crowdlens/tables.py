"""Reading the stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("cells", "regions", "region_cells", "user_profiles", "user_events",
               "signal_lines", "static_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, kept as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
