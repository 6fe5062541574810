"""Quiet hours, partly stored presence, extreme times and stray carriage returns."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from crowdlens import schemas
from crowdlens.functions.columns import epoch_ms_to_seconds, is_decimal_text, is_int_text, parse_hour
from crowdlens.plans import portrait_jobs, presence_jobs, static_jobs
from crowdlens.plans.inputs import STORED_PRESENCE, newest_hour, table
from crowdlens.sources.ingest import ingest_signal_files, ingested_events
from tests.conftest import data_dir


def test_one_processed_hour_changes_no_report(spark):
    source, folder = data_dir("sf0.01"), tempfile.mkdtemp(prefix="crowdlens-partial-")
    for name in ("user_events", "region_cells", "user_profiles", "regions"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    presence_jobs.aggregate_hour(spark, table(spark, source, "user_events"), table(spark, source, "region_cells"),
                                 os.path.join(folder, STORED_PRESENCE), "2025-06-03 18:00:00")
    for job in (presence_jobs.hourly_headcount_job, portrait_jobs.range_user_count_job):
        a, b = job(spark, source), job(spark, folder)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quiet_hour_stores_nothing_and_later_runs_work(spark, scratch_dir):
    events = table(spark, data_dir("sf0.001"), "user_events")
    cells = table(spark, data_dir("sf0.001"), "region_cells")
    target = os.path.join(scratch_dir, "quiet-presence")
    rows, added = presence_jobs.aggregate_hour(spark, events, cells, target, "2030-01-01 00:00:00")
    assert (rows.count(), added) == (0, 0)
    rows, added = presence_jobs.aggregate_hour(spark, events, cells, target, "2025-06-03 18:00:00")
    assert rows.count() == added > 0


def test_extreme_and_malformed_numbers_are_null(spark):
    texts = ["-9223372036854775808", "9223372036854775807", "253402300799499", "253402300799500", "-500", "-501", "1499", "1\r"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", epoch_ms_to_seconds(F.col("t")).alias("s"), is_int_text(F.col("t")).alias("n"),
        is_decimal_text(F.concat("t", F.lit("\r"))).alias("d")).orderBy("i").collect()
    assert [r.s for r in rows] == [None, None, 253402300799, None, 0, None, 1, None]
    assert [r.n for r in rows] == [True] * 7 + [False] and not any(r.d for r in rows)


@pytest.mark.parametrize("text", ["2025-6-05  18:00:00", "2025-6-5  18:00:00", "2025-06-05 18:00:01"])
def test_malformed_hours_are_refused(text):
    with pytest.raises(ValueError):
        parse_hour(text)


def test_each_created_database_holds_its_own_folder(spark):
    counts = [{r.table_name: r.rows for r in static_jobs.create_tables_job(spark, data_dir(s)).collect()}
              for s in ("sf0.001", "sf0.01")]
    assert counts[0]["user_profiles"] < counts[1]["user_profiles"]


def test_a_stopped_ingestion_is_repeated_without_duplicates(spark, scratch_dir):
    # Made-up lines: one sighting, one refused line; then a delivery of refused lines only.
    first = [("a", 1, "u1|c1|1|1|1749400000000"), ("a", 2, "nonsense")]
    lines = spark.createDataFrame(first, "file_name string, line_no long, line string")
    rejects = spark.createDataFrame([("b", 1, "nonsense")], "file_name string, line_no long, line string")
    stored = spark.createDataFrame([(7, "u", "c")], "id long, imsi string, cell_id string")
    base = os.path.join(scratch_dir, "stopped-ingestion")
    target, quarantine, log = (f"{base}/{x}" for x in ("events", "quarantine", "log"))
    # The first run stops before its log is written.
    ingest_signal_files(spark, lines, stored, target, quarantine, f"{base}/lost-log")
    rows, count = ingest_signal_files(spark, lines, stored, target, quarantine, log)
    assert count == 1 and [r.id for r in rows.collect()] == [8]
    assert ingest_signal_files(spark, lines, stored, target, quarantine, log)[1] == 0
    assert ingest_signal_files(spark, rejects, stored, target, quarantine, log)[0].count() == 0
    assert [r.id for r in ingested_events(spark, target, log).collect()] == [8]


def test_newest_hour_skips_days_without_presence(spark, scratch_dir):
    folder = f"{scratch_dir}/far-apart"
    utc = timezone.utc
    # The newest sightings, up to 40 days after the last one in a region, are of an unmapped cell.
    sightings = [("u1", "1", datetime(2025, 6, 1, 7, 30, tzinfo=utc)), ("u2", "1", datetime(2025, 6, 2, 9, 59, tzinfo=utc)),
                 ("u1", "9", datetime(2025, 6, 20, tzinfo=utc)), ("u1", "9", datetime(2025, 7, 12, 1, tzinfo=utc))]
    events = spark.createDataFrame([(i, *row) for i, row in enumerate(sightings)], schemas.USER_EVENTS)
    events.write.parquet(f"{folder}/user_events.parquet")
    spark.createDataFrame([("A", "1")], schemas.REGION_CELLS).write.parquet(f"{folder}/region_cells.parquet")
    assert newest_hour(spark, folder) == datetime(2025, 6, 2, 9, tzinfo=utc)
    events.limit(0).write.mode("overwrite").parquet(f"{folder}/user_events.parquet")
    assert newest_hour(spark, folder) is None
