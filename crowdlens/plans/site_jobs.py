"""Jobs that support the choice of campaign and business sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.columns import HOUR_TEXT_FORMAT, parse_hour
from crowdlens.operators import forecast, impact, sites
from crowdlens.plans.inputs import presence_bounds, presence_from_events, profiles, table
from crowdlens.plans.sql_common import CROWD_SQL, PRESENCE_SQL
from crowdlens.session import checkpointed


def audience_region_ranking_job(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                                genders=(0,), age_groups=(3,)) -> DataFrame:
    """Regions ranked by a target audience (default women aged 20 to 40, all hours)."""
    s, e = parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT)
    return sites.audience_region_ranking(presence_from_events(spark, folder, s, e), profiles(spark, folder),
                                         table(spark, folder, "regions"), s, e, genders, age_groups)


def region_catchment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each region's visitors spend most of their hours, over all hours."""
    return sites.region_catchment(presence_from_events(spark, folder))


def audience_site_plan_job(spark: SparkSession, folder: str, count: int = 20, start: str | None = None,
                           end: str | None = None, genders=(0,), age_groups=(3,)) -> DataFrame:
    """The ``count`` regions that together reach most of a target audience (default women aged 20 to 40, all hours)."""
    s, e = parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT)
    return sites.audience_site_plan(presence_from_events(spark, folder, s, e, repeats=True), profiles(spark, folder),
                                    table(spark, folder, "regions"), count, s, e, genders, age_groups)


def campaign_impact_job(spark: SparkSession, folder: str, start: str = "2025-06-05 18:00:00",
                        end: str = "2025-06-05 21:00:00") -> DataFrame:
    """Visitors of each region in a window of hours against the same hours of other days."""
    presence = presence_from_events(spark, folder, repeats=True)
    return impact.campaign_impact(presence, parse_hour(start, HOUR_TEXT_FORMAT), parse_hour(end, HOUR_TEXT_FORMAT),
                                  *presence_bounds(presence))


def headcount_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Head count of each region for the next 24 hours, and for the last 24 as a test (no rows without presence)."""
    counts = checkpointed(presence_from_events(spark, folder).groupBy("region_id", "produce_hour")
                          .agg(F.count(F.lit(1)).alias("users")))
    first, last = presence_bounds(counts)
    if last is None:
        return spark.createDataFrame([], "produce_hour timestamp, region_id string, forecast double, actual long")
    return forecast.headcount_forecast(counts, first, last)


# Reference statements (DuckDB dialect over the stored tables) of what the
# jobs above return; the tests compare each job with its statement.
AUDIENCE_REGION_RANKING_SQL = f"""
WITH c AS ({CROWD_SQL}),
sizes AS (SELECT region_id, count(DISTINCT imsi) FILTER (WHERE gender = 0 AND age_group = 3) AS audience,
                 count(DISTINCT imsi) AS visitors FROM c GROUP BY region_id),
hours AS (SELECT region_id, produce_hour, count(*) AS users FROM c WHERE gender = 0 AND age_group = 3 GROUP BY ALL),
peaks AS (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY users DESC, produce_hour) = 1)
SELECT 1 + (SELECT count(*) FROM sizes o WHERE o.audience > s.audience) AS rank, s.region_id, r.region_name,
       s.audience, s.visitors, s.audience / s.visitors AS share, p.produce_hour AS peak_hour, p.users AS peak_users
FROM sizes s JOIN peaks p ON s.region_id = p.region_id LEFT JOIN regions r ON s.region_id = r.region_id
WHERE s.audience > 0
"""

REGION_CATCHMENT_SQL = f"""
WITH stays AS (SELECT imsi, region_id, count(*) AS hours FROM ({PRESENCE_SQL}) p GROUP BY ALL),
homes AS (SELECT imsi, region_id AS home_region FROM stays
          QUALIFY row_number() OVER (PARTITION BY imsi ORDER BY hours DESC, region_id) = 1)
SELECT s.region_id, h.home_region, CAST(count(*) AS BIGINT) AS visitors, CAST(sum(s.hours) AS BIGINT) AS visitor_hours
FROM stays s JOIN homes h ON s.imsi = h.imsi GROUP BY ALL
"""

CAMPAIGN_IMPACT_SQL = f"""
WITH p AS ({PRESENCE_SQL}),
window_hours AS (SELECT TIMESTAMPTZ '2025-06-05 18:00:00+00' AS a, TIMESTAMPTZ '2025-06-05 21:00:00+00' AS b),
moved AS (SELECT k, a + to_days(k::INT) AS a, b + to_days(k::INT) AS b FROM window_hours, range(-400, 400) d(k)),
others AS (SELECT * FROM moved WHERE k <> 0 AND a >= (SELECT min(produce_hour) FROM p) AND b <= (SELECT max(produce_hour) FROM p)),
usual AS (SELECT region_id, k, count(DISTINCT imsi) AS n FROM p JOIN others ON produce_hour BETWEEN a AND b GROUP BY ALL),
visits AS (SELECT DISTINCT region_id, imsi FROM p, window_hours WHERE produce_hour BETWEEN a AND b),
fresh AS (SELECT * FROM visits v WHERE NOT EXISTS (
          SELECT 1 FROM p, window_hours WHERE p.region_id = v.region_id AND p.imsi = v.imsi AND produce_hour < a)),
back AS (SELECT * FROM fresh f WHERE EXISTS (
         SELECT 1 FROM p WHERE p.region_id = f.region_id AND p.imsi = f.imsi AND produce_hour >= TIMESTAMPTZ '2025-06-06 00:00:00+00')),
counts AS (SELECT region_id, (SELECT count(*) FROM visits v WHERE v.region_id = r.region_id) AS visitors,
                  CASE WHEN (SELECT count(*) FROM others) > 0 THEN coalesce((SELECT sum(n) FROM usual u WHERE u.region_id = r.region_id), 0)
                       / (SELECT count(*) FROM others) END AS usual,
                  (SELECT count(*) FROM fresh f WHERE f.region_id = r.region_id) AS newcomers,
                  (SELECT count(*) FROM back b WHERE b.region_id = r.region_id) AS returned
           FROM (SELECT region_id FROM visits UNION SELECT region_id FROM usual) r)
SELECT region_id, visitors, usual, CASE WHEN usual > 0 THEN visitors / usual END AS lift, newcomers, returned FROM counts
"""
