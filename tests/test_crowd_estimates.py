"""Boundaries, silences, weights and routes on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from crowdlens import schemas
from crowdlens.operators.geography import cells_in_regions
from crowdlens.operators.presence import hourly_presence
from crowdlens.operators.routes import frequent_routes
from crowdlens.operators.silence import carried_presence
from crowdlens.operators.weighting import GROUPS, weighted_portrait
from crowdlens.plans import portrait_jobs
from crowdlens.plans.inputs import presence_from_events, profiles
from tests.conftest import data_dir

NOON = datetime(2025, 6, 2, 12)


def test_points_on_edges_are_inside_however_the_boundary_runs(spark):
    # A star-shaped corner, a hole-free L and boundaries that can't be used.
    shape = ["0,0", "4,0", "4,1", "1.5,1", "1.5,3", "0,3"]
    bounds = {f"turn{k}": ";".join(shape[k:] + shape[:k]) for k in range(3)} | {"back": ";".join(reversed(shape))}
    unusable = {"two": "0,0;1,1", "word": "0,0;4,0;x,1", "end": "0,0;4,0;4,1;", "none": None}
    regions = spark.createDataFrame([(r, b) for r, b in (bounds | unusable).items()], "region_id string, boundary string")
    points = {"in": (1.0, 2.0), "corner": (4.0, 1.0), "edge": (1.5, 2.0), "notch": (3.0, 2.0), "left": (-0.1, 1.0), "low": (2.0, 0.0), "lost": (None, 1.0)}
    cells = spark.createDataFrame([(c, y, x) for c, (x, y) in points.items()], "cell_id string, latitude double, longitude double")
    pairs = [("turn0", "in"), ("turn0", "notch"), ("two", "in"), ("turn0", "lost"), ("gone", "in"), ("turn0", "gone")]
    got = {(r.region_id, r.cell_id): (r.mapped, r.inside) for r in
           cells_in_regions(cells, regions, spark.createDataFrame(pairs, "region_id string, cell_id string")).collect()}
    want = {(r, c): ((r, c) in pairs, True) for r in bounds for c in ("in", "corner", "edge", "low")}
    assert got == want | {("turn0", "notch"): (True, False), **{p: (True, None) for p in pairs[2:]}}


def events(spark, rows):
    return spark.createDataFrame([(k, i, c, NOON + timedelta(minutes=m)) for k, (i, c, m) in enumerate(rows)],
                                 "id long, imsi string, cell_id string, event_time timestamp")


def test_short_silences_are_carried(spark):
    bridge = spark.createDataFrame([("A", "1"), ("B", "1"), ("C", "2")], "region_id string, cell_id string")
    # u1 is silent for two hours, then for four; u2's last cell is in no region; u3 is heard outside all regions.
    seen = events(spark, [("u1", "2", 0), ("u1", "1", 30), ("u1", "2", 180), ("u1", "2", 480), ("u2", "1", 0), ("u2", "9", 5), ("u2", "1", 120),
                          ("u3", "1", 0), ("u3", "9", 60), ("u3", "1", 120), (None, "1", 60)])
    found = carried_presence(seen, bridge, 3)
    hours = {(r.hour, r.region_id, r.imsi) for r in found.where("carried").withColumn("hour", F.hour("produce_hour")).collect()}
    assert hours == {(h, r, "u1") for h in (13, 14) for r in "AB"}
    plain = sorted(map(tuple, hourly_presence(seen, bridge).collect()))
    assert sorted(map(tuple, carried_presence(seen, bridge, 0).drop("carried").collect())) == plain
    assert sorted(map(tuple, found.where("NOT carried").drop("carried").collect())) == plain
    assert found.count() < carried_presence(seen, bridge, 4).count()


def test_weights_meet_both_totals(spark):
    folder = data_dir("sf0.01")
    rows = portrait_jobs.weighted_portrait_job(spark, folder).toPandas()
    presence = presence_from_events(spark, folder)
    crowds = {r.region_id: r.n for r in presence.groupBy("region_id").agg(F.count_distinct("imsi").alias("n")).collect()}
    by_region = rows.groupby("region_id").weighted.sum()
    assert set(by_region.index) == set(crowds) and len(rows) == 8 * len(crowds)
    assert all(abs(by_region[r] / n - 1) < 1e-5 for r, n in crowds.items())
    base = profiles(spark, folder).where("gender IN (0, 1) AND age_group IN (1, 2, 3, 4)").groupBy("gender", "age_group").count().collect()
    share = {(r.gender, r.age_group): r["count"] / sum(b["count"] for b in base) for r in base}
    by_group = rows.groupby(["gender", "age_group"]).weighted.sum()
    assert all(abs(by_group[g] / (share[g] * sum(crowds.values())) - 1) < 1e-5 for g in GROUPS)


def test_weights_without_profiles(spark):
    presence = spark.createDataFrame([(NOON, "A", "u1")], schemas.PRESENCE)
    for people in ([], [("u1", 2, 3), ("u2", None, 1)]):
        assert weighted_portrait(presence, spark.createDataFrame(people, schemas.USER_PROFILES)).count() == 0
    only = spark.createDataFrame([("u2", 1, 3)], schemas.USER_PROFILES)
    assert {r.weighted for r in weighted_portrait(presence, only).collect()} == {0.0, 1.0}
    assert weighted_portrait(presence.limit(0), only).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_routes_equal_full_enumeration(spark, seed):
    rng = random.Random(seed)
    regions = {str(c): sorted({rng.choice("ABCD") for _ in range(2)}) for c in range(6)}
    bridge = spark.createDataFrame([(r, c) for c, rs in regions.items() for r in rs], "region_id string, cell_id string")
    rows = [(f"u{rng.randrange(8)}", str(rng.randrange(7)), rng.randrange(0, 3000, 10)) for _ in range(300)]
    rows += rows[:20]
    users: dict[tuple, set] = {}
    for imsi in {r[0] for r in rows}:
        # Of equal sightings the first counts; cell 6 lies in no region.
        own, trips, last = list(dict.fromkeys(r for r in rows if r[0] == imsi)), [], None
        for _, cell, minute in sorted(own, key=lambda r: (r[2], rows.index(r))):
            if cell in regions:
                if last is None or minute - last > 120:
                    trips.append([])
                if trips[-1][-1:] != [regions[cell][0]]:
                    trips[-1].append(regions[cell][0])
                last = minute
        for trip in trips:
            for a in range(len(trip)):
                for b in range(a + 2, len(trip) + 1):
                    users.setdefault(tuple(trip[a:b]), set()).add(imsi)
    want = {(">".join(r), len(r), len(u)) for r, u in users.items() if len(u) >= 3}
    assert {tuple(r) for r in frequent_routes(events(spark, rows), bridge).collect()} == want and len(want) > 5
