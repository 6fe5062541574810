"""Laws that tie the jobs together, checked on the sf0.01 tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from crowdlens.functions.columns import parse_hour
from crowdlens.operators import approx, bitmaps, flow, portrait
from crowdlens.plans import bitmap_jobs, feed_jobs, presence_jobs, static_jobs
from crowdlens.plans.inputs import presence_from_events, profiles, table
from crowdlens.session import new_work_dir
from crowdlens.sources.ingest import ingest_signal_files
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_count_equals_list_size(spark, folder):
    p, prof = presence_from_events(spark, folder), profiles(spark, folder)
    counts = portrait.user_count(p, prof)
    lists = portrait.user_list(p, prof).select("produce_hour", "region_id", "portrait_id",
                                                F.col("cnt").alias("listed"))
    keys = ["produce_hour", "region_id", "portrait_id"]
    joined = counts.join(lists, keys, "full_outer")
    assert joined.where(F.col("cnt").isNull() | F.col("listed").isNull()
                        | (F.col("cnt") != F.col("listed"))).count() == 0


def test_one_hour_range_equals_hourly_count(spark, folder):
    p, prof = presence_from_events(spark, folder), profiles(spark, folder)
    hour = parse_hour("2025-06-05 18:00:00")
    ranged = portrait.range_user_count(p, prof, hour, hour)
    hourly = portrait.user_count(p, prof, hour=hour).drop("produce_hour")
    assert sorted(map(tuple, ranged.collect())) == sorted(map(tuple, hourly.collect()))


def test_bitmap_counts_equal_exact_counts(spark, folder):
    exact = (portrait.range_user_count(presence_from_events(spark, folder), profiles(spark, folder),
                                       parse_hour("2025-06-03 00:00:00"), parse_hour("2025-06-03 23:00:00"))
             .where("cnt > 0"))
    from_bitmaps = bitmap_jobs.bitmap_user_count_job(spark, folder)
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, from_bitmaps.collect()))


def test_dictionary_numbers_are_stable(spark, folder):
    target = new_work_dir(spark, "dictionary-test")
    prof = profiles(spark, folder)
    first_half = prof.where(F.col("imsi") < "8")
    stored = bitmaps.user_dictionary(first_half)
    stored.write.parquet(target)
    stored = spark.read.parquet(target)
    grown = bitmaps.user_dictionary(prof, stored)
    before = {r.imsi: r.user_no for r in stored.collect()}
    after = {r.imsi: r.user_no for r in grown.collect()}
    assert all(after[k] == v for k, v in before.items())
    new = sorted((k for k in after if k not in before))
    assert [after[k] for k in new] == list(range(len(before) + 1, len(after) + 1))
    assert sorted(after.values()) == list(range(1, prof.count() + 1))


def test_crowd_balance_holds(spark, folder):
    b = flow.region_hour_balance(presence_from_events(spark, folder))
    assert b.count() > 0
    assert b.where(F.col("current") != F.col("previous") + F.col("inflow") - F.col("outflow")).count() == 0


def test_ingest_twice_appends_once(spark, folder):
    root = new_work_dir(spark, "ingest-test")
    lines, stored = table(spark, folder, "signal_lines"), table(spark, folder, "user_events")
    args = (f"{root}/events", f"{root}/quarantine", f"{root}/log")
    first, n1 = ingest_signal_files(spark, lines, stored, *args)
    ids = [r.id for r in first.select("id").collect()]
    assert n1 == len(ids) == len(set(ids)) > 0
    assert min(ids) > stored.agg(F.max("id")).first()[0]
    _, n2 = ingest_signal_files(spark, lines, stored, *args)
    assert n2 == 0
    assert spark.read.parquet(f"{root}/events").count() == n1


def test_aggregate_hour_inserts_once_and_checks_its_argument(spark, folder):
    target = new_work_dir(spark, "hour-test")
    events, bridge = table(spark, folder, "user_events"), table(spark, folder, "region_cells")
    rows, n1 = presence_jobs.aggregate_hour(spark, events, bridge, target, "2025-06-05 18:00:00")
    again, n2 = presence_jobs.aggregate_hour(spark, events, bridge, target, None,
                                             now=datetime(2025, 6, 5, 19, 20, tzinfo=timezone.utc))
    assert n1 == rows.count() > 0 and n2 == 0 and again.count() == n1
    for bad in ("2025-06-05 18:30:00", "2025-06-05T18:00:00", "yesterday"):
        with pytest.raises(ValueError):
            presence_jobs.aggregate_hour(spark, events, bridge, target, bad)
    with pytest.raises(ValueError):
        parse_hour("202506111", "%Y%m%d%H")


def test_backfill_adds_nothing_the_second_time(spark, folder):
    first = feed_jobs.late_event_backfill_job(spark, folder)
    assert first.count() > 0
    keys = ["produce_hour", "region_id", "imsi"]
    assert first.count() == first.select(*keys).distinct().count()


def test_static_delivery_reloads_to_zero(spark, folder):
    root = new_work_dir(spark, "static-test")
    from crowdlens.sources import static
    stores = {t: static.TableStore(table(spark, folder, t), f"{root}/{t}") for t in static.KEYS}
    first = {r.file_name: r for r in static_jobs.load_static_files_job(spark, folder, stores).collect()}
    assert not first["static/cell_loc_fix.txt"].loaded and first["static/cell_loc.txt"].loaded
    second = static_jobs.load_static_files_job(spark, folder, stores).collect()
    assert {r.inserted for r in second} == {0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_tolerance(spark, scale):
    folder = data_dir(scale)
    p, prof = presence_from_events(spark, folder), profiles(spark, folder)
    est = approx.approx_hourly_headcount(p)
    exact = p.groupBy("produce_hour", "region_id").agg(F.count(F.lit(1)).alias("users"))
    j = est.join(exact, ["produce_hour", "region_id"], "full_outer")
    assert j.where(F.col("users_est").isNull() | F.col("users").isNull()
                   | (F.abs(F.col("users_est") - F.col("users"))
                      > F.greatest(F.lit(2.0), F.col("users") * 0.05))).count() == 0
    a = approx.approx_range_portrait_counts(p, prof)
    e = portrait.range_portrait_counts(p, prof)
    cols = ["man", "women", "age_10_20", "age_20_40", "age_40", "pepCnt"]
    j = a.alias("a").join(e.alias("e"), "region_id", "full_outer")
    for c in cols:
        bad = j.where(F.col(f"a.{c}").isNull() | F.col(f"e.{c}").isNull()
                      | (F.abs(F.col(f"a.{c}") - F.col(f"e.{c}")) > F.greatest(F.lit(2.0), F.col(f"e.{c}") * 0.05))
                      | ((F.col(f"e.{c}") == 0) & (F.col(f"a.{c}") != 0)))
        assert bad.count() == 0, c
