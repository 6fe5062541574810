"""Jobs over flows: transitions, per-range and per-hour flows, the daily table."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.columns import HOUR_TEXT_FORMAT, parse_hour, utc_date
from crowdlens.operators import flow as W
from crowdlens.operators import flow_sketches as S
from crowdlens.plans.inputs import HOUR, presence_bounds, presence_from_events, presence_horizon, profiles
from crowdlens.plans.sql_common import PRESENCE_SQL, TRANSITIONS_SQL
from crowdlens.session import checkpointed, new_work_dir
from crowdlens.sources.store import write_counted

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
#: The morning window reported by the range flow jobs unless told otherwise.
FLOW_START = "2025-06-04 07:00:00"
FLOW_END = "2025-06-04 10:00:00"


def _horizon(spark: SparkSession, folder: str):
    """All of presence with its first and last hour, for jobs that read it twice.

    It is stored once, so that sightings are not reduced to presence again.
    """
    full = checkpointed(presence_from_events(spark, folder))
    return full, *presence_bounds(full)


def flow_transitions_job(spark: SparkSession, folder: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Arrivals and departures between consecutive hours (optionally start < h <= end)."""
    s, e = parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT)
    first, last = presence_horizon(spark, folder)
    return W.flow_transitions(presence_from_events(spark, folder, s, e), s, e, first, last)


def region_flow_job(spark: SparkSession, folder: str, start: str = FLOW_START,
                    end: str = FLOW_END) -> DataFrame:
    """Profiled inflow and outflow per region over an hour range, with buckets."""
    s, e = parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT)
    first, last = presence_horizon(spark, folder)
    return W.region_flow(presence_from_events(spark, folder, s, e), profiles(spark, folder),
                         s, e, first, last)


def hourly_region_flow_job(spark: SparkSession, folder: str, start: str = FLOW_START,
                           end: str = FLOW_END) -> DataFrame:
    """Profiled inflow and outflow per region and hour of a range, with buckets."""
    s, e = parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT)
    first, last = presence_horizon(spark, folder)
    return W.hourly_region_flow(presence_from_events(spark, folder, s, e), profiles(spark, folder),
                                s, e, first, last)


def write_crowd_sketches(spark: SparkSession, folder: str, target: str, start: datetime | None = None,
                         end: datetime | None = None) -> DataFrame:
    """Store the hourly crowd sketches of all dates that the hours start..end touch, by date.

    These dates replace what is stored of them. Returns the whole table.
    """
    day = 24 * HOUR
    start = start and start - timedelta(hours=start.hour)
    end = end and end - timedelta(hours=end.hour) + day - HOUR
    sketches = (S.crowd_sketches(presence_from_events(spark, folder, start, end), profiles(spark, folder))
                .withColumn("produce_date", utc_date("produce_hour")))
    write_counted(sketches, target, "overwrite", partition_by=["produce_date"], sort_within=["region_id", "produce_hour"])
    return spark.read.schema(sketches.schema).parquet(target)


def approx_region_flow_job(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                           sketches: str | None = None) -> DataFrame:
    """Estimated inflow and outflow per region over a long range (default all hours), with buckets.

    ``sketches`` is a table of stored crowd sketches; without it they are made first.
    """
    first, last = presence_horizon(spark, folder)
    s = parse_hour(start, HOUR_TEXT_FORMAT) or first or EPOCH
    e = parse_hour(end, HOUR_TEXT_FORMAT) or last or EPOCH
    stored = (spark.read.parquet(sketches) if sketches else
              write_crowd_sketches(spark, folder, new_work_dir(spark, "crowd-sketches"), s, e))
    stored = stored.where(F.col("produce_date").between(F.lit(s.date()), F.lit(e.date())))
    return S.approx_region_flow(stored, s, e, first or s, last or e)


def write_daily_region_flow(flow: DataFrame, target: str) -> int:
    """Write the daily flow table partitioned by date, replacing only the
    dates present in ``flow`` (dynamic partition overwrite)."""
    return write_counted(flow, target, mode="overwrite", partition_by=["analysis_date"],
                         sort_within=["region_id", "flow_type"])


def daily_region_flow_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Fill the daily flow table over the whole horizon and return it."""
    target = target or new_work_dir(spark, "daily-flow")
    flow = W.daily_region_flow(presence_from_events(spark, folder, repeats=True), profiles(spark, folder),
                               *presence_horizon(spark, folder))
    write_daily_region_flow(flow, target)
    return spark.read.parquet(target).select(
        "analysis_date", "region_id", "flow_type", "gender", "age_group", "user_count")


def region_hour_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Previous crowd, arrivals, departures and current crowd per region and hour."""
    return W.region_hour_balance(*_horizon(spark, folder))


def region_transfer_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users moving from one region to another within an hour."""
    return W.region_transfer_counts(*_horizon(spark, folder))


# Reference statements (DuckDB dialect over the stored tables) of what the
# jobs above return; the tests compare each job with its statement.
FLOW_TRANSITIONS_SQL = TRANSITIONS_SQL

_FLOW_RANGE = ("produce_hour > TIMESTAMPTZ '2025-06-04 07:00:00+00' "
               "AND produce_hour <= TIMESTAMPTZ '2025-06-04 10:00:00+00'")
_FLOW_MEASURES = """
CAST(count(DISTINCT imsi) AS BIGINT) AS total,
CAST(count(DISTINCT imsi) FILTER (WHERE gender = 1) AS BIGINT) AS male,
CAST(count(DISTINCT imsi) FILTER (WHERE gender = 0) AS BIGINT) AS female,
CAST(count(DISTINCT imsi) FILTER (WHERE age_group = 2) AS BIGINT) AS age_10_20,
CAST(count(DISTINCT imsi) FILTER (WHERE age_group = 3) AS BIGINT) AS age_20_40,
CAST(count(DISTINCT imsi) FILTER (WHERE age_group = 4) AS BIGINT) AS age_40_plus
"""
_PROFILED_TRANSITIONS = f"""
SELECT t.*, u.gender, u.age_group FROM ({TRANSITIONS_SQL}) t JOIN user_profiles u ON t.imsi = u.imsi
"""

REGION_FLOW_SQL = f"""
WITH regions_in AS (
  SELECT DISTINCT region_id FROM ({PRESENCE_SQL}) p
  WHERE produce_hour BETWEEN TIMESTAMPTZ '2025-06-04 07:00:00+00' AND TIMESTAMPTZ '2025-06-04 10:00:00+00'),
keys AS (SELECT region_id, unnest(['inflow', 'outflow']) AS flow_type FROM regions_in),
m AS (SELECT region_id, flow_type, {_FLOW_MEASURES} FROM ({_PROFILED_TRANSITIONS}) t
      WHERE {_FLOW_RANGE} GROUP BY region_id, flow_type)
SELECT k.region_id, k.flow_type, coalesce(total, 0) AS total, coalesce(male, 0) AS male,
       coalesce(female, 0) AS female, coalesce(age_10_20, 0) AS age_10_20,
       coalesce(age_20_40, 0) AS age_20_40, coalesce(age_40_plus, 0) AS age_40_plus
FROM keys k LEFT JOIN m ON k.region_id = m.region_id AND k.flow_type = m.flow_type
"""

HOURLY_REGION_FLOW_SQL = f"""
SELECT produce_hour, region_id, flow_type, {_FLOW_MEASURES}
FROM ({_PROFILED_TRANSITIONS}) t WHERE {_FLOW_RANGE}
GROUP BY produce_hour, region_id, flow_type
"""

DAILY_REGION_FLOW_SQL = f"""
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch(produce_hour) / 86400) AS INTEGER) AS DATE)
         AS analysis_date, region_id, flow_type, gender, age_group,
       CAST(count(DISTINCT imsi) AS BIGINT) AS user_count
FROM ({_PROFILED_TRANSITIONS}) t
GROUP BY ALL
"""

REGION_HOUR_BALANCE_SQL = f"""
WITH p AS ({PRESENCE_SQL}),
bounds AS (SELECT min(produce_hour) AS first_h, max(produce_hour) AS last_h FROM p),
sizes AS (SELECT produce_hour, region_id, count(*) AS n FROM p GROUP BY ALL),
t AS ({TRANSITIONS_SQL}),
moves AS (SELECT produce_hour, region_id, count(*) FILTER (WHERE flow_type = 'inflow') AS inflow,
                 count(*) FILTER (WHERE flow_type = 'outflow') AS outflow FROM t GROUP BY ALL),
keys AS (SELECT produce_hour, region_id FROM sizes
         UNION SELECT produce_hour + INTERVAL 1 HOUR, region_id FROM sizes)
SELECT k.produce_hour, k.region_id, CAST(coalesce(prev.n, 0) AS BIGINT) AS previous,
       CAST(coalesce(m.inflow, 0) AS BIGINT) AS inflow, CAST(coalesce(m.outflow, 0) AS BIGINT) AS outflow,
       CAST(coalesce(cur.n, 0) AS BIGINT) AS current
FROM keys k CROSS JOIN bounds b
LEFT JOIN sizes cur ON cur.produce_hour = k.produce_hour AND cur.region_id = k.region_id
LEFT JOIN sizes prev ON prev.produce_hour + INTERVAL 1 HOUR = k.produce_hour AND prev.region_id = k.region_id
LEFT JOIN moves m ON m.produce_hour = k.produce_hour AND m.region_id = k.region_id
WHERE k.produce_hour > b.first_h AND k.produce_hour <= b.last_h
"""

REGION_TRANSFER_COUNTS_SQL = f"""
WITH t AS ({TRANSITIONS_SQL})
SELECT o.produce_hour, o.region_id AS from_region, i.region_id AS to_region,
       CAST(count(DISTINCT o.imsi) AS BIGINT) AS users
FROM t o JOIN t i ON o.produce_hour = i.produce_hour AND o.imsi = i.imsi
WHERE o.flow_type = 'outflow' AND i.flow_type = 'inflow' AND o.region_id <> i.region_id
GROUP BY ALL
"""
