"""Erasing subscribers on request from everything that is stored about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.operators import erasure
from crowdlens.operators.flow import daily_region_flow
from crowdlens.operators.presence import with_presence_date
from crowdlens.plans.inputs import presence_bounds, presence_from_events, profiles, table
from crowdlens.plans.sql_common import PRESENCE_SQL, TRANSITIONS_SQL
from crowdlens.session import checkpointed, new_work_dir
from crowdlens.sources.store import read_if_exists, write_counted

#: Record of the tables written without the erased subscribers, one row each.
FINISHED = "requests long, table_name string, path string, rows_before long, rows_after long"


def erase_subscribers(spark: SparkSession, folder: str, requests: DataFrame, root: str) -> DataFrame:
    """Write all tables of ``folder`` to ``root`` without the subscribers in ``requests``.

    Covers profiles, sightings, both kinds of delivered text, presence and the
    daily flow. Each table goes to a folder of its own and is recorded once it is
    complete. A run that was stopped is repeated with the same requests and root:
    it keeps what is recorded and writes the rest. Returns the record: where each
    table is and its number of rows before and after. The tables of ``folder`` stay
    until their owner replaces them.
    """
    asked = requests.select(erasure.same_subscriber("imsi").alias("imsi")).dropna().distinct()
    mark = asked.agg(F.coalesce(F.bit_xor(F.xxhash64("imsi")), F.lit(0))).first()[0]
    finished = f"{root.rstrip('/')}/finished"

    def record() -> DataFrame:
        return read_if_exists(spark, finished, FINISHED).where(F.col("requests") == mark)

    done = {r.table_name for r in record().select("table_name").collect()}

    def write(name: str, before: DataFrame, after: DataFrame, by: list[str] | None = None) -> None:
        path = f"{root.rstrip('/')}/{name}-{new_work_dir(spark, name).rsplit('-', 1)[1]}"
        row = (mark, name, path, before.count(), write_counted(after, path, partition_by=by))
        spark.createDataFrame([row], FINISHED).coalesce(1).write.mode("append").parquet(finished)

    owners = {"user_profiles": None, "user_events": None, "signal_lines": erasure.line_owner(),
              "static_lines": erasure.line_owner(erasure.PROFILE_FILES)}
    for name, owner in owners.items():
        if name not in done:
            rows = table(spark, folder, name)
            write(name, rows, erasure.split_erased(rows, asked, owner)[0])
    if not {"hourly_region_users", "daily_region_flow"} <= done:
        presence, people = checkpointed(presence_from_events(spark, folder)), profiles(spark, folder)
        kept, gone = erasure.split_erased(presence, asked)
        if "hourly_region_users" not in done:
            write("hourly_region_users", presence, with_presence_date(kept), ["produce_date"])
        if "daily_region_flow" not in done:
            # What was written above, so that presence is not split again for each use.
            stored = record().where("table_name = 'hourly_region_users'").first().path
            kept = spark.read.schema(with_presence_date(presence).schema).parquet(stored).select(*presence.columns)
            before, after = presence_bounds(presence), presence_bounds(kept)
            flow = checkpointed(daily_region_flow(presence, people, *before))
            write("daily_region_flow", flow, erasure.flow_without(flow, kept, gone, people, before, after), ["analysis_date"])
    return record().drop("requests")


def erase_subscribers_job(spark: SparkSession, folder: str, requests: DataFrame | None = None,
                          root: str | None = None) -> DataFrame:
    """Erase subscribers (default all profiled ids that end in 7) and report the rows of each table."""
    if requests is None:
        requests = profiles(spark, folder).where(F.endswith("imsi", F.lit("7")))
    return (erase_subscribers(spark, folder, requests, root or new_work_dir(spark, "erasure"))
            .select("table_name", "rows_before", "rows_after"))


# Reference statement (DuckDB dialect over the stored tables) of what the job
# above returns: every table is counted again from what is left.
def _plain(text: str) -> str:
    return f"lower(trim({text}, ' ' || chr(9) || chr(10) || chr(13)))"


_DAILY_FLOW = """
SELECT DISTINCT CAST(floor(epoch(produce_hour) / 86400) AS BIGINT) AS day, region_id, flow_type, gender, age_group
FROM ({}) t JOIN {} u ON t.imsi = u.imsi
"""

ERASE_SUBSCRIBERS_SQL = f"""
WITH asked AS (SELECT DISTINCT {_plain('imsi')} AS id FROM user_profiles WHERE imsi LIKE '%7'),
profiles_left AS (SELECT * FROM user_profiles WHERE {_plain('imsi')} NOT IN (FROM asked)),
events_left AS (SELECT * FROM user_events WHERE imsi IS NULL OR {_plain('imsi')} NOT IN (FROM asked)),
signals_left AS (SELECT * FROM signal_lines WHERE {_plain("split_part(line, '|', 1)")} NOT IN (FROM asked)),
static_left AS (SELECT * FROM static_lines WHERE NOT starts_with(file_name, 'static/user_info')
                OR {_plain("split_part(line, '|', 1)")} NOT IN (FROM asked)),
presence_before AS ({PRESENCE_SQL}), presence_after AS ({PRESENCE_SQL.replace("user_events", "events_left")}),
flow_before AS ({_DAILY_FLOW.format(TRANSITIONS_SQL, "user_profiles")}),
flow_after AS ({_DAILY_FLOW.format(TRANSITIONS_SQL.replace("user_events", "events_left"), "profiles_left")})
SELECT 'user_profiles' AS table_name, (SELECT count(*) FROM user_profiles) AS rows_before, (SELECT count(*) FROM profiles_left) AS rows_after
UNION ALL SELECT 'user_events', (SELECT count(*) FROM user_events), (SELECT count(*) FROM events_left)
UNION ALL SELECT 'signal_lines', (SELECT count(*) FROM signal_lines), (SELECT count(*) FROM signals_left)
UNION ALL SELECT 'static_lines', (SELECT count(*) FROM static_lines), (SELECT count(*) FROM static_left)
UNION ALL SELECT 'hourly_region_users', (SELECT count(*) FROM presence_before), (SELECT count(*) FROM presence_after)
UNION ALL SELECT 'daily_region_flow', (SELECT count(*) FROM flow_before), (SELECT count(*) FROM flow_after)
"""
