"""Audiences and flows over any range of hours: the time tree, compact user sets and sketches."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from crowdlens import schemas
from crowdlens.operators import audience_index as A
from crowdlens.operators import flow, flow_sketches
from crowdlens.operators.bitmaps import bitmap_members, presence_bitmaps, user_dictionary
from crowdlens.plans import bitmap_jobs, flow_jobs, portrait_jobs
from crowdlens.plans.inputs import presence_bounds, presence_from_events, presence_horizon
from crowdlens.session import new_work_dir
from tests.compare import assert_matches
from tests.conftest import data_dir, duck_over

START = datetime(2025, 6, 2, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


def test_covering_nodes_span_each_hour_once():
    rng = random.Random(3)
    for _ in range(2000):
        first = rng.randrange(480_000, 490_000)
        last = first + rng.choice([0, 1, 5, 30, 200, 9000]) + rng.randrange(7)
        nodes = [(w, at) for w, low, high in A.covering_nodes(first, last) for at in range(low, high, w)]
        assert all(at % w == 0 for w, at in nodes)
        assert sorted(h for w, at in nodes for h in range(at, at + w)) == list(range(first, last + 1))
        assert len(nodes) <= 22 + (last - first) // A.WIDTHS[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_answers_random_ranges(spark, scale):
    folder, rng = data_dir(scale), random.Random(5)
    index, numbers = new_work_dir(spark, "index"), new_work_dir(spark, "numbers")
    # Built in two runs: the second replaces the week that both touch.
    dictionary = bitmap_jobs.user_dictionary_job(spark, folder, numbers)
    for begin, end in ((START, START + 3 * HOUR), (START + 48 * HOUR, START + 400 * HOUR)):
        bitmap_jobs.write_audience_index(spark, folder, dictionary, index, begin, end)
    for length in (0, 20, 90):
        start = START + rng.randrange(70) * HOUR
        texts = [f"{h:%Y-%m-%d %H:%M:%S}" for h in (start, start + length * HOUR)]
        want = portrait_jobs.range_user_count_job(spark, folder, *texts).collect()
        got = bitmap_jobs.range_audience_job(spark, folder, *texts, index=index, dictionary=numbers).collect()
        assert sorted((r.region_id, r.portrait_id, r.cnt) for r in got) == \
            sorted((r.region_id, r.portrait_id, r.cnt) for r in want if r.cnt)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_range_audience_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches(bitmap_jobs.range_audience_job(spark, folder), duck_over(folder), bitmap_jobs.RANGE_AUDIENCE_SQL)


def test_thin_sets_are_lists_and_dense_ones_bitmaps(spark):
    people = spark.range(40_000).select(F.format_string("u%05d", "id").alias("imsi"))
    numbers = user_dictionary(people)
    rows = people.select(F.lit(START).cast("timestamp").alias("produce_hour"), F.lit("hub").alias("region_id"), "imsi")
    few = rows.where("imsi < 'u02047'").withColumn("region_id", F.lit("edge"))
    one = rows.where("imsi = 'u39999'").withColumn("region_id", F.lit("lone"))
    presence = rows.unionByName(few).unionByName(few).unionByName(one)
    sets = A.sparse_presence_bitmaps(presence, numbers)
    got = {(r.region_id, r.bucket_no): (r.n_users, r.users is None, r.bitmap is None) for r in sets.collect()}
    assert got == {("hub", 1): (32768, True, False), ("hub", 2): (7232, True, False),
                   ("edge", 1): (2047, False, True), ("lone", 2): (1, False, True)}
    keys = ["produce_hour", "region_id"]
    expand = [bitmap_members(b, keys) for b in (A.union_bitmaps(sets, keys), presence_bitmaps(presence, numbers))]
    assert expand[0].exceptAll(expand[1]).isEmpty() and expand[1].exceptAll(expand[0]).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("hours", [(flow_jobs.FLOW_START, flow_jobs.FLOW_END), ("2025-06-01 00:00:00", "2025-07-01 00:00:00")])
def test_flow_of_small_crowds_is_exact(spark, scale, hours):
    folder = data_dir(scale)
    exact = flow_jobs.region_flow_job(spark, folder, *hours)
    approx = flow_jobs.approx_region_flow_job(spark, folder, *hours)
    assert sorted(map(tuple, approx.collect())) == sorted(map(tuple, exact.select(approx.columns).collect()))


def test_flow_error_stays_in_its_bound(spark):
    lg_k, hours = 9, 6
    # Each subscriber is at each of four regions in about half of the hours.
    presence = (spark.range(20_000).select(F.format_string("u%d", "id").alias("imsi"), F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("h"))
                .select("imsi", "h", F.explode(F.array(*map(F.lit, "ABCD"))).alias("region_id"))
                .where(F.pmod(F.xxhash64("imsi", "h", "region_id"), F.lit(2)) == 0)
                .select((F.lit(START).cast("timestamp") + F.make_interval(hours=F.col("h"))).alias("produce_hour"), "region_id", "imsi"))
    profiles = spark.range(20_000).select(F.format_string("u%d", "id").alias("imsi"), (F.col("id") % 2).cast("int").alias("gender"),
                                          (F.col("id") % 5).cast("int").alias("age_group"))
    last = START + (hours - 1) * HOUR
    keys = ["region_id", "flow_type"]
    exact = {tuple(r[k] for k in keys): r for r in flow.region_flow(presence, profiles, START, last, START, last).collect()}
    sketches = flow_sketches.crowd_sketches(presence, profiles, lg_k)
    rows = flow_sketches.approx_region_flow(sketches, START, last, START, last, lg_k).collect()
    assert len(rows) == 8
    for row in rows:
        for measure in ("total", "male", "age_40_plus"):
            true = exact[tuple(row[k] for k in keys)][measure]
            assert 0 < abs(row[measure] - true) < 4 * (true * max(true, 10_500) / 2 ** lg_k) ** 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_horizon_is_found_from_both_ends(spark, scale):
    folder = data_dir(scale)
    assert presence_horizon(spark, folder) == presence_bounds(presence_from_events(spark, folder))


def test_no_presence_has_no_horizon(spark, scratch_dir):
    folder = f"{scratch_dir}/unmapped"
    spark.createDataFrame([(1, "u1", "c1", START)], schemas.USER_EVENTS).write.parquet(f"{folder}/user_events.parquet")
    spark.createDataFrame([], schemas.REGION_CELLS).write.parquet(f"{folder}/region_cells.parquet")
    spark.createDataFrame([], schemas.USER_PROFILES).write.parquet(f"{folder}/user_profiles.parquet")
    assert presence_horizon(spark, folder) == (None, None)
    assert flow_jobs.approx_region_flow_job(spark, folder).count() == 0
