"""Campaigns: their effect, the choice of sites and forecasts, against plain versions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from crowdlens import schemas
from crowdlens.operators.forecast import headcount_forecast
from crowdlens.operators.impact import campaign_impact, comparison_days
from crowdlens.operators.sites import audience_site_plan
from crowdlens.plans import portrait_jobs, site_jobs
from crowdlens.plans.inputs import presence_from_events
from tests.conftest import data_dir

START = datetime(2025, 6, 2, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sites_are_chosen_greedily(spark, scale):
    folder = data_dir(scale)
    members: dict[str, set] = {}
    for r in portrait_jobs.range_user_detail_job(spark, folder, None, None, (0,), (3,)).collect():
        members.setdefault(r.region_id, set()).add(r.imsi)
    everyone, reached, want = set().union(*members.values()), set(), []
    while len(want) < 20:
        region = min(members, key=lambda r: (-len(members[r] - reached), r))
        added = len(members[region] - reached)
        if not added:
            break
        reached |= members[region]
        want.append((len(want) + 1, region, len(members[region]), added, len(reached), len(reached) / len(everyone)))
    plan = site_jobs.audience_site_plan_job(spark, folder).orderBy("step").collect()
    assert [(r.step, r.region_id, r.audience, r.added, r.reached, r.share) for r in plan] == want


def test_site_plan_ends_when_all_are_reached(spark):
    presence = spark.createDataFrame([(START, r, u) for r, u in [("A", "u1"), ("B", "u1"), ("B", "u2"), ("C", "u2")]], schemas.PRESENCE)
    people = spark.createDataFrame([("u1", 0, 3), ("u2", 0, 3)], schemas.USER_PROFILES)
    regions = spark.createDataFrame([], schemas.REGIONS)
    assert [tuple(r) for r in audience_site_plan(presence, people, regions, 5).collect()] == [(1, "B", None, 2, 2, 2, 1.0)]
    assert audience_site_plan(presence.limit(0), people, regions, 5).count() == 0


def test_windows_longer_than_a_day(spark):
    days = 6
    # u0 comes every day at noon, u1 on the third and the last day only, u2 only before the window.
    rows = [(START + d * 24 * HOUR + 12 * HOUR, "A", "u0") for d in range(days)]
    rows += [(START + d * 24 * HOUR, "A", "u1") for d in (2, 5)] + [(START, "B", "u2")]
    first, last = START, START + (days * 24 - 1) * HOUR
    begin, end = START + 48 * HOUR, START + 77 * HOUR
    assert comparison_days(begin, end, first, last) == [-2, 2]
    got = {r.region_id: tuple(r)[1:] for r in
           campaign_impact(spark.createDataFrame(rows * 2, schemas.PRESENCE), begin, end, first, last).collect()}
    assert got == {"A": (2, 1.5, 2 / 1.5, 1, 1), "B": (0, 0.5, 0.0, 0, 0)}
    alone = campaign_impact(spark.createDataFrame(rows, schemas.PRESENCE), first, last, first, last)
    assert {(r.usual, r.lift) for r in alone.collect()} == {(None, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_plain_mean(spark, scale):
    folder = data_dir(scale)
    rows = site_jobs.headcount_forecast_job(spark, folder).toPandas()
    counts = presence_from_events(spark, folder).groupBy("region_id", "produce_hour").count().toPandas()
    regions, last, first = counts.region_id.unique(), counts.produce_hour.max(), counts.produce_hour.min()
    assert len(rows) == 48 * len(regions) == len(rows.drop_duplicates(["region_id", "produce_hour"]))
    assert (rows.forecast >= 0).all() and rows.actual.isna().equals(rows.produce_hour > last)
    test = rows[rows.produce_hour <= last].merge(counts, "left", ["region_id", "produce_hour"]).fillna({"count": 0})
    assert (test.actual == test["count"]).all() and test.actual.sum() > 0
    before = counts[counts.produce_hour <= last - 24 * HOUR]
    own = before.groupby(["region_id", before.produce_hour.dt.hour])["count"].sum()
    hours = [(first + k * HOUR).hour for k in range(int((last - first) / HOUR) - 23)]
    plain = [own.get((r, h.hour), 0) / hours.count(h.hour) for r, h in zip(test.region_id, test.produce_hour)]
    assert ((test.forecast - test.actual) ** 2).mean() < ((plain - test.actual) ** 2).mean()
    assert 0.5 < rows[rows.produce_hour > last].forecast.sum() / test.actual.sum() < 2


def test_forecast_follows_a_busy_region(spark):
    # One region is busy by night, the other by day; a history of one hour gives forecasts, too.
    rows = [(r, START + k * HOUR, 400 if (k % 24 < 12) == (r == "night") else 100) for r in ("night", "day") for k in range(96)]
    counts = spark.createDataFrame(rows, "region_id string, produce_hour timestamp, users long")
    for r in headcount_forecast(counts, START, START + 95 * HOUR).collect():
        assert abs(r.forecast / (400 if (r.produce_hour.hour < 12) == (r.region_id == "night") else 100) - 1) < 0.05
    single = headcount_forecast(counts.where("produce_hour = '2025-06-02 00:00:00'"), START, START).collect()
    assert len(single) == 96 and {r.forecast for r in single} == {0.0, 100.0, 400.0}
