"""Jobs that keep the stored tables complete: first set-up, missed hours,
newly mapped towers and the daily close.

Each can be stopped at any point and run again: what a run has finished is
listed last, and rows that are stored already aren't added twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.functions.columns import HOUR_TEXT_FORMAT, plus_hours, previous_full_hour, utc_date, utc_hour
from crowdlens.operators import backfill, flow, portrait
from crowdlens.operators.presence import hourly_presence
from crowdlens.plans.flow_jobs import write_daily_region_flow
from crowdlens.plans.inputs import (
    HOUR, hours_between, presence_bounds, presence_from_events, processed_hours, profiles, record_processed, table,
)
from crowdlens.plans.presence_jobs import PRESENCE_KEYS, STORED, append_presence, read_presence, store_presence
from crowdlens.plans.sql_common import PRESENCE_SQL
from crowdlens.plans.static_jobs import LOAD_REGION_CELLS_SQL, load_region_cells_job
from crowdlens.session import checkpointed, new_work_dir
from crowdlens.sources import static
from crowdlens.sources.ddl import create_table_folders
from crowdlens.sources.ingest import EVENTS, INGEST_LOG, ingest_signal_files, ingested_events
from crowdlens.sources.store import read_if_exists, table_exists

FLOW = T.StructType([T.StructField("region_id", T.StringType()), T.StructField("flow_type", T.StringType()),
                     T.StructField("gender", T.IntegerType()), T.StructField("age_group", T.IntegerType()),
                     T.StructField("user_count", T.LongType()), T.StructField("analysis_date", T.DateType())])
FLOW_COLUMNS = ["analysis_date", "region_id", "flow_type", "gender", "age_group", "user_count"]
#: Ingestion runs whose sightings the daily flow covers, and its first and last hour then.
CLOSED = "run string, first_hour timestamp, last_hour timestamp"


def add_missing(spark: SparkSession, presence: DataFrame, hours: DataFrame, target: str) -> int:
    """Store the presence rows of ``hours`` that are not stored yet; return their number."""
    stored = backfill.restrict_to_hours(read_if_exists(spark, target, STORED), hours, *presence_bounds(hours))
    return append_presence(presence.join(stored.select(*PRESENCE_KEYS), PRESENCE_KEYS, "left_anti"), target)


def catch_up_hours(spark: SparkSession, events: DataFrame, region_cells: DataFrame, target: str,
                   now: datetime) -> DataFrame:
    """Store the presence of every full hour before ``now`` that isn't recorded as processed.

    All missing hours are aggregated by one job and recorded after their rows
    are written, quiet hours included. Returns every hour from the first
    sighting on with its number of presence rows.
    """
    first = presence_bounds(events.select(utc_hour("event_time").alias("produce_hour")))[0]
    last = previous_full_hour(now)
    if first is None or first > last:
        return spark.createDataFrame([], "produce_hour timestamp, presence_rows bigint")
    due = hours_between(spark, first, last)
    missing = checkpointed(due.join(processed_hours(spark, target), "produce_hour", "left_anti"))
    begin, end = presence_bounds(missing)
    if begin is not None:
        fresh = hourly_presence(events.join(missing, utc_hour("event_time") == missing.produce_hour, "left_semi"),
                                region_cells, begin, end + HOUR)
        add_missing(spark, fresh, missing, target)
        record_processed(missing, target)
    rows = read_presence(spark, target).groupBy("produce_hour").agg(F.count(F.lit(1)).alias("presence_rows"))
    return due.join(rows, "produce_hour", "left").fillna(0, subset=["presence_rows"])


def catch_up_hours_job(spark: SparkSession, folder: str, now: str = "2025-06-09 03:20:00",
                       target: str | None = None) -> DataFrame:
    """Aggregate all hours that are due at ``now`` (UTC) and return the record of hours."""
    clock = datetime.strptime(now, HOUR_TEXT_FORMAT).replace(tzinfo=timezone.utc)
    return catch_up_hours(spark, table(spark, folder, "user_events"), table(spark, folder, "region_cells"),
                          target or new_work_dir(spark, "presence"), clock)


def backfill_new_towers(spark: SparkSession, events: DataFrame, new_pairs: DataFrame,
                        target: str) -> tuple[DataFrame, int]:
    """Add the presence that stored sightings at newly mapped towers reveal.

    ``new_pairs`` are the region and cell pairs that the bridge has gained.
    Returns the rows added and their number.
    """
    found = hourly_presence(events, new_pairs)
    missing = checkpointed(found.join(read_presence(spark, target), PRESENCE_KEYS, "left_anti"))
    return missing, append_presence(missing, target)


def new_tower_backfill_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the delivered bridge file and return the presence rows its new pairs add.

    Without a stored presence table in ``target``, a work table is filled with
    the presence of the regions that get new towers, as no other can change.
    """
    events, bridge = table(spark, folder, "user_events"), table(spark, folder, "region_cells")
    new_pairs = checkpointed(load_region_cells_job(spark, folder).join(bridge, ["region_id", "cell_id"], "left_anti"))
    if target is None:
        target = new_work_dir(spark, "presence-towers")
        regions = new_pairs.select("region_id").distinct()
        append_presence(hourly_presence(events, bridge.join(regions, "region_id", "left_semi")), target)
    return backfill_new_towers(spark, events, new_pairs, target)[0]


def fresh_install_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load a delivery into empty tables below ``root`` and report each region's hourly portrait.

    Run again over the same ``root``, it adds nothing and reports the same.
    """
    root = root or new_work_dir(spark, "install")
    create_table_folders(spark, root)
    stores = {name: static.TableStore(spark.createDataFrame([], static.SCHEMAS[name]), f"{root}/{name}")
              for name in static.KEYS}
    static.load_static_files(spark, table(spark, folder, "static_lines"), stores)
    events, log, presence = f"{root}/user_events", f"{root}/ingested_files", f"{root}/hourly_region_users"
    ingest_signal_files(spark, table(spark, folder, "signal_lines"), spark.createDataFrame([], EVENTS), events,
                        f"{root}/quarantine", log)
    store_presence(spark, hourly_presence(ingested_events(spark, events, log),
                                          stores["region_cells"].current(spark, "region_cells")), presence)
    return portrait.hourly_region_portrait(read_presence(spark, presence),
                                           stores["user_profiles"].current(spark, "user_profiles"))


@dataclass
class Books:
    """The folders that the daily close keeps up to date."""
    root: str

    def __post_init__(self):
        self.events, self.log = f"{self.root}/user_events", f"{self.root}/ingested_files"
        self.quarantine, self.closed = f"{self.root}/quarantine", f"{self.root}/closed_runs"
        self.presence, self.flow = f"{self.root}/hourly_region_users", f"{self.root}/daily_region_flow"


def open_books(spark: SparkSession, presence: DataFrame, people: DataFrame, books: Books) -> None:
    """Fill presence and daily flow from the stored history, unless that is done."""
    if table_exists(spark, books.closed):
        return
    store_presence(spark, presence, books.presence)
    rows = read_presence(spark, books.presence)
    first, last = presence_bounds(rows)
    if first is not None:
        write_daily_region_flow(flow.daily_region_flow(rows, people, first, last), books.flow)
    _close(spark, books, [""], first, last)


def _close(spark: SparkSession, books: Books, runs: list[str], first: datetime | None, last: datetime | None) -> None:
    rows = spark.createDataFrame([(run, first, last) for run in runs], CLOSED)
    rows.coalesce(1).write.mode("append").parquet(books.closed)


def close_day(spark: SparkSession, lines: DataFrame, history: DataFrame, region_cells: DataFrame, people: DataFrame,
              books: Books) -> DataFrame:
    """Ingest delivered files, add the presence they reveal and renew the flow of the dates it touches.

    A sighting changes the flow of its own hour and of the next one. It also
    does so at the ends of the history: the first hour has no arrivals and the
    last no departures after it, until an earlier or later hour appears.
    Returns the whole daily flow table.
    """
    ingest_signal_files(spark, lines, history, books.events, books.quarantine, books.log)
    closed = spark.read.schema(CLOSED).parquet(books.closed)
    # One name per ingestion run that no close has covered: usually the one above.
    runs = [r.run for r in read_if_exists(spark, books.log, INGEST_LOG).select("run").distinct()
            .join(closed, "run", "left_anti").collect()]
    if runs:
        events = read_if_exists(spark, books.events, EVENTS).where(F.col("run").isin(runs))
        fresh = checkpointed(hourly_presence(events, region_cells))
        old = closed.agg(F.min("first_hour").alias("a"), plus_hours(F.max("last_hour"), 1).alias("b"))
        hours = fresh.select(F.explode(F.array("produce_hour", plus_hours("produce_hour", 1))).alias("h"))
        dates = checkpointed(hours.union(old.select(F.explode(F.array("a", "b"))))
                             .select(utc_date("h").alias("analysis_date")).dropna().distinct())
        add_missing(spark, fresh, fresh.select("produce_hour").distinct(), books.presence)
        rows = read_if_exists(spark, books.presence, STORED)
        first, last = presence_bounds(rows)
        if first is not None:
            write_daily_region_flow(_flow_of_dates(rows, people, dates, first, last), books.flow)
        _close(spark, books, runs, first, last)
    return read_if_exists(spark, books.flow, FLOW).where("region_id IS NOT NULL").select(*FLOW_COLUMNS)


def _flow_of_dates(presence: DataFrame, people: DataFrame, dates: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Daily flow of some dates, from their presence and that of the hour before each.

    A date without flow gets one row without a region, so that writing the
    table by date replaces what the date held before.
    """
    near = dates.union(dates.select(F.date_sub("analysis_date", 1))).toDF("produce_date").distinct()
    needed = presence.join(near, "produce_date", "left_semi")
    return dates.join(flow.daily_region_flow(needed, people, first, last), "analysis_date", "left")


def daily_close_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Close the delivered signal files on top of the stored history; return the daily flow table."""
    books = Books(root or new_work_dir(spark, "books"))
    people = profiles(spark, folder)
    open_books(spark, presence_from_events(spark, folder), people, books)
    return close_day(spark, table(spark, folder, "signal_lines"), table(spark, folder, "user_events"),
                     table(spark, folder, "region_cells"), people, books)


# Reference statements (DuckDB dialect over the stored tables) of what the
# jobs above return; the tests compare each job with its statement.
CATCH_UP_HOURS_SQL = f"""
WITH due AS (SELECT unnest(generate_series(
               (SELECT to_timestamp(floor(epoch(min(event_time)) / 3600) * 3600) FROM user_events),
               TIMESTAMPTZ '2025-06-09 02:00:00+00', INTERVAL 1 HOUR)) AS produce_hour)
SELECT d.produce_hour, count(p.imsi) AS presence_rows
FROM due d LEFT JOIN ({PRESENCE_SQL}) p ON d.produce_hour = p.produce_hour GROUP BY d.produce_hour
"""

NEW_TOWER_BACKFILL_SQL = f"""
WITH bridge AS ({LOAD_REGION_CELLS_SQL})
{PRESENCE_SQL.replace("region_cells", "bridge")} EXCEPT SELECT * FROM ({PRESENCE_SQL}) p
"""
