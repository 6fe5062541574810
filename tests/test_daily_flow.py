"""Daily flow from the hours of a day. Subscriber ids are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from crowdlens import schemas
from crowdlens.operators.flow import daily_region_flow

START = datetime(2025, 6, 2, 21, tzinfo=timezone.utc)
PEOPLE = [(f"u{n}", n % 2, 2 + n % 3) for n in range(12)]


def stays():
    pick = random.Random(5)
    return {(pick.randrange(60), pick.choice("AB"), f"u{pick.randrange(14)}") for _ in range(900)}


def presence_of(spark, rows):
    return spark.createDataFrame([(START + timedelta(hours=h), r, u) for h, r, u in rows], "produce_hour timestamp, region_id string, imsi string")


def test_daily_flow_of_repeated_rows_equals_a_count_by_hand(spark):
    rows, codes = stays(), {u: (g, a) for u, g, a in PEOPLE}
    first, last = min(h for h, _, _ in rows), max(h for h, _, _ in rows)
    moved = {(h, r, u, "inflow") for h, r, u in rows if (h - 1, r, u) not in rows and h > first}
    moved |= {(h + 1, r, u, "outflow") for h, r, u in rows if (h + 1, r, u) not in rows and h < last}
    users = {((START + timedelta(hours=h)).date(), r, t, u) for h, r, u, t in moved if u in codes}
    expected = Counter((d, r, t, *codes[u]) for d, r, t, u in users)
    flow = daily_region_flow(presence_of(spark, sorted(rows) * 2), spark.createDataFrame(PEOPLE, schemas.USER_PROFILES))
    assert {tuple(r)[:5]: r.user_count for r in flow.collect()} == expected
