"""Jobs that follow subscribers between their sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.operators import routes, silence
from crowdlens.plans.inputs import table
from crowdlens.plans.sql_common import PRESENCE_SQL


def carried_presence_job(spark: SparkSession, folder: str, limit: int = 3) -> DataFrame:
    """Hourly presence in which a phone that is silent for up to ``limit`` hours stays in its last region."""
    return silence.carried_presence(table(spark, folder, "user_events"), table(spark, folder, "region_cells"), limit)


def frequent_routes_job(spark: SparkSession, folder: str, min_users: int = 3, max_gap: int = 2) -> DataFrame:
    """Sequences of regions that ``min_users`` subscribers travel through without a gap of over ``max_gap`` hours."""
    return routes.frequent_routes(table(spark, folder, "user_events"), table(spark, folder, "region_cells"), min_users, max_gap)


# Reference statements (DuckDB dialect over the stored tables) of what the
# jobs above return; the tests compare each job with its statement.
CARRIED_PRESENCE_SQL = f"""
WITH seen AS (
  SELECT imsi, cell_id, event_time, id, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour FROM user_events
  WHERE imsi IS NOT NULL AND cell_id IS NOT NULL AND event_time IS NOT NULL),
last_in_hour AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY imsi, hour ORDER BY event_time DESC, id DESC) = 1),
gaps AS (SELECT *, lead(hour) OVER (PARTITION BY imsi ORDER BY hour) AS later FROM last_in_hour),
filled AS (SELECT imsi, cell_id, unnest(generate_series(hour + INTERVAL 1 HOUR, later - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS produce_hour
           FROM gaps WHERE epoch(later) - epoch(hour) BETWEEN 7200 AND 4 * 3600)
SELECT produce_hour, region_id, imsi, false AS carried FROM ({PRESENCE_SQL}) p
UNION ALL
SELECT DISTINCT produce_hour, region_id, imsi, true FROM filled JOIN region_cells USING (cell_id)
"""

#: Lists every part of every trip, where the job drops rare beginnings.
FREQUENT_ROUTES_SQL = """
WITH home AS (SELECT cell_id, min(region_id) AS region_id FROM region_cells GROUP BY cell_id),
seen AS (SELECT imsi, region_id, event_time, min(id) AS id FROM user_events JOIN home USING (cell_id)
         WHERE imsi IS NOT NULL AND event_time IS NOT NULL GROUP BY imsi, cell_id, region_id, event_time),
steps AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 2 HOUR, true) AS leaves, lag(region_id) OVER w AS before
          FROM seen WINDOW w AS (PARTITION BY imsi ORDER BY event_time, id)),
trips AS (SELECT *, sum(leaves::INT) OVER (PARTITION BY imsi ORDER BY event_time, id) AS trip FROM steps),
lists AS (SELECT imsi, trip, list(region_id ORDER BY event_time, id) AS r FROM trips WHERE leaves OR region_id <> before GROUP BY ALL),
starts AS (SELECT imsi, r, unnest(range(1, len(r))) AS a FROM lists),
parts AS (SELECT imsi, r, a, unnest(range(a + 1, len(r) + 1)) AS b FROM starts)
SELECT array_to_string(r[a:b], '>') AS route, b - a + 1 AS regions, count(DISTINCT imsi) AS users
FROM parts GROUP BY ALL HAVING users >= 3
"""
