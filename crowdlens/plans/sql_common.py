"""SQL building blocks that state, in DuckDB's dialect over the stored tables,
what the jobs compute. Each job module keeps its own full statements next to
its code; these fragments keep the shared definitions in one place."""

#: Presence: distinct (UTC hour, region, subscriber) over placed sightings.
PRESENCE_SQL = """
SELECT DISTINCT to_timestamp(floor(epoch(e.event_time) / 3600) * 3600) AS produce_hour,
       rc.region_id, e.imsi
FROM user_events e JOIN region_cells rc ON e.cell_id = rc.cell_id
WHERE e.imsi IS NOT NULL AND e.event_time IS NOT NULL
"""

#: Presence with the subscriber's profile codes (profiled users only).
CROWD_SQL = f"""
SELECT p.produce_hour, p.region_id, p.imsi, u.gender, u.age_group
FROM ({PRESENCE_SQL}) p JOIN user_profiles u ON p.imsi = u.imsi
"""

#: Bucket counts over a crowd with columns gender and age_group.
BUCKETS_SQL = """
CAST(count(*) FILTER (WHERE gender = 1) AS BIGINT) AS man,
CAST(count(*) FILTER (WHERE gender = 0) AS BIGINT) AS women,
CAST(count(*) FILTER (WHERE age_group = 2) AS BIGINT) AS age_10_20,
CAST(count(*) FILTER (WHERE age_group = 3) AS BIGINT) AS age_20_40,
CAST(count(*) FILTER (WHERE age_group = 4) AS BIGINT) AS age_40
"""

#: Transitions by set difference of adjacent hours, over the whole horizon.
TRANSITIONS_SQL = f"""
WITH p AS ({PRESENCE_SQL}),
bounds AS (SELECT min(produce_hour) AS first_h, max(produce_hour) AS last_h FROM p),
inflow AS (
  SELECT produce_hour, region_id, imsi FROM p, bounds WHERE produce_hour > first_h
  EXCEPT
  SELECT produce_hour + INTERVAL 1 HOUR, region_id, imsi FROM p),
outflow AS (
  SELECT produce_hour + INTERVAL 1 HOUR AS produce_hour, region_id, imsi FROM p, bounds
  WHERE produce_hour + INTERVAL 1 HOUR <= last_h
  EXCEPT
  SELECT produce_hour, region_id, imsi FROM p)
SELECT produce_hour, region_id, imsi, 'inflow' AS flow_type FROM inflow
UNION ALL
SELECT produce_hour, region_id, imsi, 'outflow' AS flow_type FROM outflow
"""

#: Signal lines classified: status, and parsed fields of accepted lines.
CLASSIFIED_LINES_SQL = """
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM signal_lines),
s AS (SELECT *, regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS stripped FROM d),
f AS (SELECT *, string_split(stripped, '|') AS parts FROM s),
t AS (SELECT *, CASE WHEN len(parts) = 5 AND regexp_full_match(parts[5], '[+-]?[0-9]+')
                     THEN floor((TRY_CAST(parts[5] AS HUGEINT) + 500) / 1000.0) END AS secs
      FROM f)
SELECT file_name, line_no, line,
       CASE WHEN stripped = '' THEN 'blank'
            WHEN len(parts) <> 5 THEN 'bad_field_count'
            WHEN secs IS NULL OR secs < 0 OR secs > 253402300799 THEN 'bad_timestamp'
            ELSE 'accepted' END AS status,
       parts[1] AS imsi, parts[2] AS cell_id,
       CASE WHEN secs BETWEEN 0 AND 253402300799 THEN to_timestamp(secs) END AS event_time
FROM t
"""
