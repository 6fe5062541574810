"""Jobs building and querying the audience bitmap tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crowdlens.functions.columns import HOUR_TEXT_FORMAT, parse_hour
from crowdlens.operators import audience_index as A
from crowdlens.operators import bitmaps as B
from crowdlens.plans.inputs import HOUR, presence_from_events, profiles
from crowdlens.plans.portrait_jobs import REPORT_DAY_END, REPORT_DAY_START
from crowdlens.plans.sql_common import PRESENCE_SQL
from crowdlens.session import new_work_dir
from crowdlens.sources.store import read_if_exists, write_counted

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
#: Hours of the range audience unless told otherwise: a working week.
RANGE_START, RANGE_END = "2025-06-02 07:00:00", "2025-06-06 18:00:00"


def build_dictionary(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Number the folder's profiles into the dictionary table at ``target``,
    keeping numbers already stored there; return the stored dictionary."""
    schema = T.StructType([T.StructField("imsi", T.StringType()), T.StructField("user_no", T.LongType())])
    existing = read_if_exists(spark, target, schema)
    stored_any = not existing.isEmpty()
    fresh = B.user_dictionary(profiles(spark, folder), existing if stored_any else None)
    if stored_any:
        fresh = fresh.join(existing.select("imsi"), "imsi", "left_anti")
    write_counted(fresh, target, "append")
    return spark.read.parquet(target)


def user_dictionary_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The user dictionary, built or extended in ``target`` (default a fresh work folder)."""
    return build_dictionary(spark, folder, target or new_work_dir(spark, "dictionary"))


def portrait_bitmaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bitmaps of the users matching each portrait id."""
    dictionary = user_dictionary_job(spark, folder)
    return B.portrait_bitmaps(profiles(spark, folder), dictionary)


def write_presence_bitmaps(bitmaps: DataFrame, target: str) -> int:
    """Store presence bitmaps partitioned by UTC date, in the order of region and hour that they come in."""
    return write_counted(bitmaps, target, "overwrite", partition_by=["produce_date"])


def presence_bitmaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bitmaps of the users present per region and hour, stored by date."""
    dictionary = user_dictionary_job(spark, folder)
    target = new_work_dir(spark, "presence-bitmaps")
    write_presence_bitmaps(B.presence_bitmaps(presence_from_events(spark, folder), dictionary), target)
    return spark.read.parquet(target).select("produce_hour", "region_id", "bucket_no", "bitmap")


def _audience_inputs(spark: SparkSession, folder: str, start: datetime | None, end: datetime | None):
    """Bitmaps of the hours start..end only, of the portraits, and the dictionary."""
    dictionary = user_dictionary_job(spark, folder)
    target = new_work_dir(spark, "presence-bitmaps")
    write_presence_bitmaps(B.presence_bitmaps(presence_from_events(spark, folder, start, end), dictionary), target)
    presence_bm = spark.read.parquet(target)
    return presence_bm, B.portrait_bitmaps(profiles(spark, folder), dictionary), dictionary


def bitmap_user_count_job(spark: SparkSession, folder: str, start: str = REPORT_DAY_START,
                          end: str = REPORT_DAY_END) -> DataFrame:
    """Audience sizes per region and portrait id over an hour range, from bitmaps."""
    first, last = parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT)
    presence_bm, portrait_bm, _ = _audience_inputs(spark, folder, first, last)
    return B.bitmap_user_count(presence_bm, portrait_bm, first, last)


def bitmap_user_list_job(spark: SparkSession, folder: str, start: str = REPORT_DAY_START,
                         end: str = REPORT_DAY_END) -> DataFrame:
    """The members of those audiences, one row per region, portrait id and user."""
    first, last = parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT)
    presence_bm, portrait_bm, dictionary = _audience_inputs(spark, folder, first, last)
    return B.bitmap_user_list(presence_bm, portrait_bm, dictionary, first, last)


def sparse_presence_bitmaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """User sets per region, hour and bucket: sorted lists for thin crowds, bitmaps for dense ones."""
    return A.sparse_presence_bitmaps(presence_from_events(spark, folder), user_dictionary_job(spark, folder))


def write_audience_index(spark: SparkSession, folder: str, dictionary: DataFrame, target: str,
                         start: datetime, end: datetime) -> DataFrame:
    """Build the audience index at ``target`` for all weeks that the hours start..end touch.

    These weeks replace what is stored of them; others stay. Run it again for the last
    hours whenever presence was added. Returns the whole index.
    """
    week = A.WIDTHS[-1] * HOUR
    first = start - (start - EPOCH) % week
    last = end - (end - EPOCH) % week + week - HOUR
    nodes = A.audience_index(presence_from_events(spark, folder, first, last), dictionary)
    write_counted(nodes, target, "overwrite", partition_by=["width", "week"], sort_within=["region_id", "first_hour"])
    return spark.read.schema(nodes.schema).parquet(target)


def range_audience_job(spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END,
                       index: str | None = None, dictionary: str | None = None) -> DataFrame:
    """Audience sizes per region and portrait id over any hour range, from the time tree.

    ``index`` and ``dictionary`` are stored tables that belong together; without
    them both are built for the weeks of the range.
    """
    first, last = parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT)
    if index is None or dictionary is None:
        numbers = user_dictionary_job(spark, folder, dictionary)
        nodes = write_audience_index(spark, folder, numbers, index or new_work_dir(spark, "audience-index"), first, last)
    else:
        numbers, nodes = spark.read.parquet(dictionary), spark.read.parquet(index)
    return A.range_audience(nodes, B.portrait_bitmaps(profiles(spark, folder), numbers), first, last)


# Reference statements (DuckDB dialect over the stored tables) of what the
# jobs above return; the tests compare each job with its statement.
USER_DICTIONARY_SQL = """
SELECT imsi, CAST(row_number() OVER (ORDER BY imsi) AS BIGINT) AS user_no FROM user_profiles
"""

_AUDIENCE_SQL = f"""
SELECT DISTINCT m.region_id, CAST(pid AS INTEGER) AS portrait_id, m.imsi
FROM (SELECT DISTINCT region_id, imsi FROM ({PRESENCE_SQL}) p
      WHERE produce_hour BETWEEN TIMESTAMPTZ '2025-06-03 00:00:00+00'
                             AND TIMESTAMPTZ '2025-06-03 23:00:00+00') m
JOIN user_profiles u ON m.imsi = u.imsi, (SELECT unnest([0, 1, 2, 3, 4]) AS pid) ids
WHERE u.gender = pid OR u.age_group = pid
"""

RANGE_AUDIENCE_SQL = f"""
SELECT m.region_id, CAST(pid AS INTEGER) AS portrait_id, CAST(count(DISTINCT m.imsi) AS BIGINT) AS cnt
FROM ({PRESENCE_SQL}) m JOIN user_profiles u ON m.imsi = u.imsi, (SELECT unnest([0, 1, 2, 3, 4]) AS pid) ids
WHERE produce_hour BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
  AND (u.gender = pid OR u.age_group = pid)
GROUP BY ALL
"""

BITMAP_USER_COUNT_SQL = f"""
SELECT region_id, portrait_id, CAST(count(*) AS BIGINT) AS cnt FROM ({_AUDIENCE_SQL}) a GROUP BY ALL
"""

BITMAP_USER_LIST_SQL = f"""
SELECT a.region_id, a.portrait_id, d.user_no, a.imsi
FROM ({_AUDIENCE_SQL}) a JOIN ({USER_DICTIONARY_SQL}) d ON a.imsi = d.imsi
"""
