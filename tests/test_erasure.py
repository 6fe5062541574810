"""Erased subscribers leave no trace, also after a stopped run and at the ends of the history."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crowdlens.operators.erasure import split_erased
from crowdlens.operators.flow import daily_region_flow
from crowdlens.operators.presence import hourly_presence
from crowdlens.plans import erasure_jobs
from tests.conftest import data_dir
from tests.fixture import signal_lines, static_lines

FLOW = ["analysis_date", "region_id", "flow_type", "gender", "age_group", "user_count"]


def rows(frame, columns):
    return sorted(map(repr, frame.select(*columns).collect()))


@pytest.fixture
def small(spark, tmp_path):
    """Made-up tables in which u2 alone is seen in the last hour, under three spellings."""
    seen = [(1, "u1", "1", 10), (2, "u2", "1", 10), (3, " U2\t", "2", 11), (4, "u3", "1", 11), (5, None, "1", 11),
            (6, "u1", "2", 12), (7, "u2", "2", 13), (8, "u22", "1", 12)]
    events = spark.createDataFrame(seen, "id long, imsi string, cell_id string, h int").selectExpr(
        "id", "imsi", "cell_id", "timestamp_seconds(1749600000 + h * 3600) AS event_time")
    tables = {
        "user_events": events,
        "region_cells": spark.createDataFrame([("A", "1"), ("B", "2")], "region_id string, cell_id string"),
        "user_profiles": spark.createDataFrame([("u1", 1, 2), ("u2", 0, 3), ("U2", 0, 3), ("u3", None, 1), ("u22", 1, 2)],
                                               "imsi string, gender int, age_group int"),
        "signal_lines": signal_lines(spark), "static_lines": static_lines(spark)}
    for name, frame in tables.items():
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("who", [["U2 "], ["u3", None], ["nobody"], ["u1", "u2", "u3", "u22"]])
def test_derived_tables_equal_a_fresh_count(spark, small, tmp_path, who):
    requests = spark.createDataFrame([(w,) for w in who], "imsi string")
    root = str(tmp_path / "erased")
    paths = {r.table_name: r for r in erasure_jobs.erase_subscribers(spark, small, requests, root).collect()}
    read = {name: spark.read.schema(spark.read.parquet(r.path).schema).parquet(r.path) for name, r in paths.items() if r.rows_after}
    ids = {w.strip().lower() for w in who if w}
    for name in ("user_profiles", "user_events"):
        left = [r.imsi for r in read[name].collect()] if name in read else []
        assert not ids & {i.strip().lower() for i in left if i}
    if "hourly_region_users" not in read:
        assert paths["hourly_region_users"].rows_after == 0 == paths["daily_region_flow"].rows_after
        return
    presence = hourly_presence(read["user_events"], spark.read.parquet(f"{small}/region_cells.parquet"))
    assert rows(read["hourly_region_users"], presence.columns) == rows(presence, presence.columns)
    assert rows(read["daily_region_flow"], FLOW) == rows(daily_region_flow(presence, read["user_profiles"]), FLOW)


def test_a_stopped_run_is_completed(spark, small, tmp_path, monkeypatch):
    requests, root = spark.createDataFrame([("u1",)], "imsi string"), str(tmp_path / "erased")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(erasure_jobs, "with_presence_date", stop)
        with pytest.raises(RuntimeError):
            erasure_jobs.erase_subscribers(spark, small, requests, root)
    written = spark.read.parquet(os.path.join(root, "finished")).collect()
    assert len(written) == 4
    record = erasure_jobs.erase_subscribers(spark, small, requests, root)
    assert record.count() == 6 and {r.path for r in written} <= {r.path for r in record.collect()}
    again = erasure_jobs.erase_subscribers(spark, small, requests, root)
    assert rows(again, again.columns) == rows(record, record.columns)
    # Other requests don't reuse these tables.
    other = erasure_jobs.erase_subscribers(spark, small, requests.select(F.lit("u3").alias("imsi")), root)
    assert other.count() == 6 and not {r.path for r in other.collect()} & {r.path for r in record.collect()}


def test_registered_requests_leave_other_lines_alone(spark):
    counts = {r.table_name: r for r in erasure_jobs.erase_subscribers_job(spark, data_dir("sf0.001")).collect()}
    assert len(counts) == 6 and all(0 < r.rows_after < r.rows_before for r in counts.values())


def test_rows_of_others_are_not_shuffled_however_many_ask(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        sightings = spark.range(50).selectExpr("concat('U', id) AS imsi", "id")
        kept, gone = split_erased(sightings, spark.range(0, 50, 5).selectExpr("concat(' u', id) AS imsi"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
        assert sorted(r.id for r in gone.collect()) == list(range(0, 50, 5))
        assert sorted(r.id for r in kept.collect()) == [n for n in range(50) if n % 5]
    finally:
        spark.conf.set(limit, before)
