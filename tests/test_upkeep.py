"""Set-up, missed hours and the daily close: same result however often and in
whatever portions they run."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from crowdlens.plans import flow_jobs, portrait_jobs, static_jobs, upkeep_jobs
from crowdlens.plans.inputs import processed_hours, profiles, table
from crowdlens.plans.sql_common import CLASSIFIED_LINES_SQL
from crowdlens.session import new_work_dir
from crowdlens.sources.ddl import TABLES
from tests.compare import assert_matches
from tests.conftest import data_dir, duck_over

ACCEPTED = f"SELECT imsi, cell_id, event_time FROM ({CLASSIFIED_LINES_SQL}) c WHERE status = 'accepted'"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fresh_install_equals_the_delivery_and_repeats(spark, scale):
    folder = data_dir(scale)
    con = duck_over(folder)
    for name in ("cells", "regions", "region_cells", "user_profiles"):
        con.execute(f"CREATE TABLE empty_{name} AS SELECT * FROM {name} LIMIT 0")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM empty_{name}")
    loads = {"region_cells": static_jobs.LOAD_REGION_CELLS_SQL, "user_profiles": static_jobs.LOAD_USER_PROFILES_SQL}
    for name, sql in loads.items():
        con.execute(f"CREATE TABLE loaded_{name} AS {sql}")
    for name in loads:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM loaded_{name}")
    con.execute(f"CREATE OR REPLACE VIEW user_events AS {ACCEPTED}")
    root = new_work_dir(spark, "install-test")
    for _ in range(2):
        assert_matches(upkeep_jobs.fresh_install_job(spark, folder, root), con, portrait_jobs.HOURLY_REGION_PORTRAIT_SQL)
        for name, columns, _ in TABLES:
            assert spark.read.schema(columns).parquet(f"{root}/{name}").isEmpty() == (name == "daily_region_flow")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_close_equals_flow_over_all_sightings(spark, scale):
    folder = data_dir(scale)
    con = duck_over(folder)
    con.execute(f"CREATE TABLE sightings AS SELECT imsi, cell_id, event_time FROM user_events UNION ALL {ACCEPTED}")
    con.execute("CREATE OR REPLACE VIEW user_events AS SELECT * FROM sightings")
    root = new_work_dir(spark, "books-test")
    for _ in range(2):
        assert_matches(upkeep_jobs.daily_close_job(spark, folder, root), con, flow_jobs.DAILY_REGION_FLOW_SQL)


def test_daily_close_in_portions_and_after_a_stop(spark):
    folder = data_dir("sf0.001")
    con = duck_over(folder)
    con.execute(f"CREATE TABLE sightings AS SELECT imsi, cell_id, event_time FROM user_events UNION ALL {ACCEPTED}")
    con.execute("CREATE OR REPLACE VIEW user_events AS SELECT * FROM sightings")
    books, people = upkeep_jobs.Books(new_work_dir(spark, "books-test")), profiles(spark, folder)
    events, bridge = table(spark, folder, "user_events"), table(spark, folder, "region_cells")
    upkeep_jobs.open_books(spark, upkeep_jobs.presence_from_events(spark, folder), people, books)
    lines = table(spark, folder, "signal_lines")
    late = F.crc32(F.col("file_name").cast("binary")) % 2 == 0
    # The first delivery is ingested, but the run stops before it closes the day.
    upkeep_jobs.ingest_signal_files(spark, lines.where(late), events, books.events, books.quarantine, books.log)
    assert_matches(upkeep_jobs.close_day(spark, lines, events, bridge, people, books), con,
                   flow_jobs.DAILY_REGION_FLOW_SQL)


def test_a_date_that_loses_all_flow_is_emptied(spark):
    hour = lambda text: datetime.strptime(text, "%Y-%m-%d %H").replace(tzinfo=timezone.utc)
    people = spark.createDataFrame([("a", 1, 2)], "imsi string, gender int, age_group int")
    bridge = spark.createDataFrame([("r", "c")], "region_id string, cell_id string")
    events = spark.createDataFrame([(1, "a", "c", hour("2025-06-01 22")), (2, "b", "c", hour("2025-06-02 00"))],
                                   "id bigint, imsi string, cell_id string, event_time timestamp")
    # Made-up lines: the subscriber is seen in the two hours after the first.
    lines = spark.createDataFrame(
        [("f", n, f"a|c|0|0|{int(hour(h).timestamp()) * 1000}") for n, h in enumerate(["2025-06-01 23", "2025-06-02 00"])],
        "file_name string, line_no bigint, line string")
    books = upkeep_jobs.Books(new_work_dir(spark, "books-test"))
    upkeep_jobs.open_books(spark, upkeep_jobs.hourly_presence(events, bridge), people, books)
    assert spark.read.parquet(books.flow).count() == 1
    assert upkeep_jobs.close_day(spark, lines, events, bridge, people, books).count() == 0


def test_catch_up_ignores_what_is_recorded_and_repeats(spark):
    folder = data_dir("sf0.001")
    con = duck_over(folder)
    target = new_work_dir(spark, "catch-up-test")
    upkeep_jobs.catch_up_hours_job(spark, folder, "2025-06-04 10:30:00", target)
    # A stop after the rows were written and before they were recorded.
    hour = datetime(2025, 6, 5, 12, tzinfo=timezone.utc)
    upkeep_jobs.append_presence(upkeep_jobs.presence_from_events(spark, folder, hour, hour), target)
    for _ in range(2):
        assert_matches(upkeep_jobs.catch_up_hours_job(spark, folder, target=target), con, upkeep_jobs.CATCH_UP_HOURS_SQL)
    assert processed_hours(spark, target).count() == spark.read.parquet(f"{target}_processed").count()


def test_new_towers_add_nothing_twice(spark):
    folder = data_dir("sf0.001")
    events = table(spark, folder, "user_events")
    pairs = table(spark, folder, "region_cells")
    target = new_work_dir(spark, "towers-test")
    assert upkeep_jobs.backfill_new_towers(spark, events, pairs, target)[1] > 0
    assert upkeep_jobs.backfill_new_towers(spark, events, pairs, target)[1] == 0
