"""Schemas of the stored tables and of the raw text feeds."""

from pyspark.sql import types as T

CELLS = T.StructType([
    T.StructField("cell_id", T.StringType(), False),
    T.StructField("latitude", T.DecimalType(10, 8)),
    T.StructField("longitude", T.DecimalType(11, 8)),
])

REGIONS = T.StructType([
    T.StructField("region_id", T.StringType(), False),
    T.StructField("region_name", T.StringType()),
    T.StructField("center_latitude", T.DecimalType(10, 8)),
    T.StructField("center_longitude", T.DecimalType(11, 8)),
    T.StructField("boundary", T.StringType()),
])

REGION_CELLS = T.StructType([
    T.StructField("region_id", T.StringType(), False),
    T.StructField("cell_id", T.StringType(), False),
])

USER_PROFILES = T.StructType([
    T.StructField("imsi", T.StringType(), False),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age_group", T.IntegerType()),
])

USER_EVENTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("imsi", T.StringType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

PRESENCE = T.StructType([
    T.StructField("produce_hour", T.TimestampType(), False),
    T.StructField("region_id", T.StringType(), False),
    T.StructField("imsi", T.StringType(), False),
])

DAILY_REGION_FLOW = T.StructType([
    T.StructField("analysis_date", T.DateType(), False),
    T.StructField("region_id", T.StringType(), False),
    T.StructField("flow_type", T.StringType(), False),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age_group", T.IntegerType()),
    T.StructField("user_count", T.LongType()),
])

#: Raw delivered text: one row per line of a landed file.
TEXT_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

REJECTS = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType(), False),
])
