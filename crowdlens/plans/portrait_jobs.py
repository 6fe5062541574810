"""Jobs answering portrait questions for every region and hour at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.functions.columns import HOUR_KEY_FORMAT, HOUR_TEXT_FORMAT, parse_hour
from crowdlens.operators import portrait as Q
from crowdlens.operators import suppression, weighting
from crowdlens.plans.inputs import newest_hour, presence_from_events, profiles, table
from crowdlens.plans.sql_common import BUCKETS_SQL, CROWD_SQL, PRESENCE_SQL

#: The day reported by the range jobs unless told otherwise.
REPORT_DAY_START = "2025-06-03 00:00:00"
REPORT_DAY_END = "2025-06-03 23:00:00"
DETAIL_DAY_START = "2025-06-04 00:00:00"
DETAIL_DAY_END = "2025-06-04 23:00:00"


def _hours(start, end):
    return parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT)


def _ranged(spark: SparkSession, folder: str, start, end) -> DataFrame:
    return presence_from_events(spark, folder, start, end)


def at_hour(spark: SparkSession, folder: str, at: str | None) -> DataFrame:
    """Presence of one hour: the given one, else the newest over all regions.
    Empty presence stays empty."""
    hour = parse_hour(at, HOUR_TEXT_FORMAT)
    if hour is None:
        hour = newest_hour(spark, folder)
    if hour is None:
        return presence_from_events(spark, folder)
    return presence_from_events(spark, folder, hour, hour)


def region_portrait_job(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    """Each region's portrait at the newest hour (or one region's, zeros when empty)."""
    return Q.region_portrait(at_hour(spark, folder, None), profiles(spark, folder), region)


def named_region_portrait_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest portrait of every stored region under its name, empty regions included."""
    return Q.named_region_portrait(at_hour(spark, folder, None), profiles(spark, folder),
                                   table(spark, folder, "regions"))


def hourly_region_portrait_job(spark: SparkSession, folder: str) -> DataFrame:
    """The portrait of every region in every hour."""
    return Q.hourly_region_portrait(presence_from_events(spark, folder), profiles(spark, folder))


def gender_age_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users per stored gender and age code, per region and hour."""
    return Q.gender_age_counts(presence_from_events(spark, folder), profiles(spark, folder))


def user_count_job(spark: SparkSession, folder: str, region: str | None = None,
                   hour: str | None = None) -> DataFrame:
    """Counts per (hour, region, portrait id); ``hour`` is 'yyyyMMddHH'."""
    h = parse_hour(hour, HOUR_KEY_FORMAT)
    return Q.user_count(_ranged(spark, folder, h, h), profiles(spark, folder), region, h)


def user_list_job(spark: SparkSession, folder: str, region: str | None = None,
                  hour: str | None = None) -> DataFrame:
    """Sorted lists per (hour, region, portrait id); ``hour`` is 'yyyyMMddHH'."""
    h = parse_hour(hour, HOUR_KEY_FORMAT)
    return Q.user_list(_ranged(spark, folder, h, h), profiles(spark, folder), region, h)


def range_portrait_counts_job(spark: SparkSession, folder: str, start: str | None = None,
                              end: str | None = None) -> DataFrame:
    """Distinct users per bucket and region over an hour range (default all hours)."""
    s, e = _hours(start, end)
    return Q.range_portrait_counts(_ranged(spark, folder, s, e), profiles(spark, folder), s, e)


def portrait_shares_job(spark: SparkSession, folder: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Each bucket's share of the distinct crowd per region over an hour range."""
    return Q.portrait_shares(range_portrait_counts_job(spark, folder, start, end))


def range_user_count_job(spark: SparkSession, folder: str, start: str | None = REPORT_DAY_START,
                         end: str | None = REPORT_DAY_END) -> DataFrame:
    """Distinct matching users per region and portrait id over an hour range."""
    s, e = _hours(start, end)
    return Q.range_user_count(_ranged(spark, folder, s, e), profiles(spark, folder), s, e)


def range_user_detail_job(spark: SparkSession, folder: str, start: str | None = DETAIL_DAY_START,
                          end: str | None = DETAIL_DAY_END, genders=(0,),
                          age_groups=(3, 4)) -> DataFrame:
    """Matching users per region over an hour range, with codes (default women aged 20 and over)."""
    s, e = _hours(start, end)
    return Q.range_user_detail(_ranged(spark, folder, s, e), profiles(spark, folder),
                               s, e, genders, age_groups)


def weighted_portrait_job(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Make-up of each region's whole crowd, subscribers without a profile included."""
    s, e = _hours(start, end)
    return weighting.weighted_portrait(presence_from_events(spark, folder, s, e), profiles(spark, folder), s, e)


def publishable_portrait_job(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Region portraits in which small counts are hidden and can't be worked out (default all hours)."""
    s, e = _hours(start, end)
    return suppression.publishable_portrait(presence_from_events(spark, folder, s, e, repeats=True), profiles(spark, folder), s, e)


def region_geometry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regions with centre and boundary as point arrays."""
    return Q.region_geometry(table(spark, folder, "regions"))


def heat_map_job(spark: SparkSession, folder: str, at: str | None = None) -> DataFrame:
    """Head count and geometry of occupied regions at one hour (default the newest)."""
    return Q.heat_map(at_hour(spark, folder, at), profiles(spark, folder),
                      table(spark, folder, "regions"), parse_hour(at, HOUR_TEXT_FORMAT))


def heat_map_totals_job(spark: SparkSession, folder: str, at: str | None = None) -> DataFrame:
    """The heat map's bucket totals at one hour (default the newest)."""
    return Q.heat_map_totals(at_hour(spark, folder, at), profiles(spark, folder),
                             parse_hour(at, HOUR_TEXT_FORMAT))


# Reference statements (DuckDB dialect over the stored tables) of what the
# jobs above return; the tests compare each job with its statement.
_LEFT_CROWD = f"""
SELECT p.produce_hour, p.region_id, p.imsi, u.gender, u.age_group, u.imsi AS profiled
FROM ({PRESENCE_SQL}) p LEFT JOIN user_profiles u ON p.imsi = u.imsi
"""
_PORTRAIT_COLUMNS = f"""{BUCKETS_SQL},
CAST(count(profiled) AS BIGINT) AS pepCnt"""

REGION_PORTRAIT_SQL = f"""
WITH c AS ({_LEFT_CROWD}),
latest AS (SELECT max(produce_hour) AS h FROM ({PRESENCE_SQL}) p),
agg AS (SELECT region_id AS regionId, {_PORTRAIT_COLUMNS}
        FROM c, latest WHERE c.produce_hour = latest.h GROUP BY region_id)
SELECT regionId, CAST(NULL AS VARCHAR) AS regionName, man, women, age_10_20, age_20_40, age_40,
       pepCnt, man + women + age_10_20 + age_20_40 + age_40 AS bucketSum
FROM agg
"""

NAMED_REGION_PORTRAIT_SQL = f"""
SELECT coalesce(r.region_id, c.regionId) AS regionId, r.region_name AS regionName,
       coalesce(man, 0) AS man, coalesce(women, 0) AS women, coalesce(age_10_20, 0) AS age_10_20,
       coalesce(age_20_40, 0) AS age_20_40, coalesce(age_40, 0) AS age_40, coalesce(pepCnt, 0) AS pepCnt
FROM regions r FULL JOIN ({REGION_PORTRAIT_SQL}) c ON r.region_id = c.regionId
WHERE EXISTS (SELECT 1 FROM ({PRESENCE_SQL}) p)
"""

HOURLY_REGION_PORTRAIT_SQL = f"""
WITH agg AS (SELECT produce_hour, region_id, {_PORTRAIT_COLUMNS}
             FROM ({_LEFT_CROWD}) c GROUP BY produce_hour, region_id)
SELECT *, man + women + age_10_20 + age_20_40 + age_40 AS bucketSum FROM agg
"""

GENDER_AGE_COUNTS_SQL = f"""
SELECT produce_hour, region_id, gender, age_group, CAST(count(*) AS BIGINT) AS count
FROM ({CROWD_SQL}) c GROUP BY produce_hour, region_id, gender, age_group
"""

USER_COUNT_SQL = f"""
SELECT produce_hour, region_id, CAST(pid AS INTEGER) AS portrait_id,
       CAST(count(*) FILTER (WHERE gender = pid OR age_group = pid) AS BIGINT) AS cnt
FROM ({_LEFT_CROWD}) c, (SELECT unnest([0, 1, 2, 3, 4]) AS pid) ids
GROUP BY produce_hour, region_id, pid
"""

USER_LIST_SQL = f"""
SELECT produce_hour, region_id, CAST(pid AS INTEGER) AS portrait_id,
       CAST(count(*) FILTER (WHERE gender = pid OR age_group = pid) AS BIGINT) AS cnt,
       coalesce(list_sort(list(imsi) FILTER (WHERE gender = pid OR age_group = pid)), []) AS user_list
FROM ({_LEFT_CROWD}) c, (SELECT unnest([0, 1, 2, 3, 4]) AS pid) ids
GROUP BY produce_hour, region_id, pid
"""

_RANGE = ("produce_hour BETWEEN TIMESTAMPTZ '2025-06-03 00:00:00+00' "
          "AND TIMESTAMPTZ '2025-06-03 23:00:00+00'")
_RANGE_MEMBERS = f"""
SELECT DISTINCT m.region_id, m.imsi, u.gender, u.age_group, u.imsi AS profiled
FROM (SELECT DISTINCT region_id, imsi FROM ({PRESENCE_SQL}) p WHERE {_RANGE}) m
LEFT JOIN user_profiles u ON m.imsi = u.imsi
"""

RANGE_PORTRAIT_COUNTS_SQL = f"""
SELECT region_id, {_PORTRAIT_COLUMNS} FROM ({_RANGE_MEMBERS}) c GROUP BY region_id
"""

PORTRAIT_SHARES_SQL = f"""
WITH r AS ({RANGE_PORTRAIT_COUNTS_SQL}),
u AS (UNPIVOT r ON man, women, age_10_20, age_20_40, age_40 INTO NAME bucket VALUE cnt)
SELECT region_id, bucket, CAST(cnt AS BIGINT) AS cnt,
       CASE WHEN pepCnt = 0 THEN NULL ELSE cnt / pepCnt END AS share
FROM u
"""

RANGE_USER_COUNT_SQL = f"""
SELECT region_id, CAST(pid AS INTEGER) AS portrait_id,
       CAST(count(*) FILTER (WHERE gender = pid OR age_group = pid) AS BIGINT) AS cnt
FROM ({_RANGE_MEMBERS}) c, (SELECT unnest([0, 1, 2, 3, 4]) AS pid) ids
GROUP BY region_id, pid
"""

RANGE_USER_DETAIL_SQL = f"""
SELECT DISTINCT m.region_id, m.imsi, u.gender, u.age_group
FROM (SELECT DISTINCT region_id, imsi FROM ({PRESENCE_SQL}) p
      WHERE produce_hour BETWEEN TIMESTAMPTZ '2025-06-04 00:00:00+00'
                             AND TIMESTAMPTZ '2025-06-04 23:00:00+00') m
JOIN user_profiles u ON m.imsi = u.imsi
WHERE u.gender IN (0) AND u.age_group IN (3, 4)
"""

REGION_GEOMETRY_SQL = """
SELECT region_id, region_name,
       CASE WHEN center_longitude IS NOT NULL AND center_latitude IS NOT NULL
            THEN [CAST(center_longitude AS VARCHAR), CAST(center_latitude AS VARCHAR)] END AS center,
       list_transform(string_split(boundary, ';'), lambda x: string_split(x, ',')) AS boundary
FROM regions
"""

HEAT_MAP_SQL = f"""
WITH latest AS (SELECT max(produce_hour) AS h FROM ({PRESENCE_SQL}) p),
counts AS (SELECT region_id, CAST(count(*) AS BIGINT) AS pepCnt FROM ({CROWD_SQL}) c, latest
           WHERE c.produce_hour = latest.h GROUP BY region_id)
SELECT c.region_id AS regionId, c.pepCnt, g.center, g.boundary
FROM counts c LEFT JOIN ({REGION_GEOMETRY_SQL}) g ON c.region_id = g.region_id
ORDER BY regionId
"""

HEAT_MAP_TOTALS_SQL = f"""
WITH latest AS (SELECT max(produce_hour) AS h FROM ({PRESENCE_SQL}) p)
SELECT {BUCKETS_SQL} FROM ({CROWD_SQL}) c, latest WHERE c.produce_hour = latest.h
"""
