"""Nobody can work out a hidden count, and nothing is hidden without need."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from crowdlens import schemas
from crowdlens.operators.suppression import GROUPS, SMALL, choose_hidden, publishable_portrait
from crowdlens.plans import portrait_jobs
from tests.conftest import data_dir


def can_differ(table, hidden, at) -> bool:
    """Look for a ring of hidden counts through ``at``, one step after the other."""
    rows, cols = table.shape

    def moves(r, c, up):
        if (r == rows - 1) != (c == cols - 1):
            up = not up
        return hidden[r, c] and (up or table[r, c] > 0)

    def walk(r, c, up, seen_rows, seen_cols):
        # The count (r, c) has moved; its row is balanced next, then the column found there.
        for d in range(cols):
            if d == c or not moves(r, d, not up):
                continue
            if d == at[1] and len(seen_rows) > 1:
                return True
            if d in seen_cols:
                continue
            for q in range(rows):
                if q not in seen_rows and moves(q, d, up) and walk(q, d, up, seen_rows | {q}, seen_cols | {d}):
                    return True
        return False

    return any(moves(*at, up) and walk(*at, up, {at[0]}, {at[1]}) for up in (True, False))


def with_sums(inner):
    table = np.column_stack([inner, inner.sum(axis=1)])
    return np.vstack([table, table.sum(axis=0)])


@pytest.mark.parametrize("seed", range(60))
def test_choice_is_secret_and_minimal(seed):
    rng = np.random.default_rng(seed)
    inner = rng.choice([0, 0, 1, 3, 7, 9, 20], (rng.integers(1, 5), rng.integers(2, 5)), p=[.15, .15, .1, .1, .2, .2, .1])
    table = with_sums(inner)
    small = (table > 0) & (table <= SMALL)
    hidden = choose_hidden(table, np.ones(len(table), int))
    assert hidden[small].all()
    assert all(can_differ(table, hidden, at) for at in zip(*np.nonzero(hidden)))
    for at in zip(*np.nonzero(hidden & ~small)):
        less = hidden.copy()
        less[at] = False
        assert not all(can_differ(table, less, other) for other in zip(*np.nonzero(small)))
    without_sums = small.copy()
    without_sums[:-1, :-1] = True
    if all(can_differ(table, without_sums, at) for at in zip(*np.nonzero(small))):
        assert not (hidden & ~without_sums).any()


def test_equal_regions_decided_together_are_as_safe():
    # Forty regions with one small count each, and forty without.
    inner = np.array([[2, 9, 9, 0]] * 40 + [[9, 9, 0, 9]] * 40)
    table = with_sums(inner)
    kinds = np.array([*table[:13], *table[40:53], table[-1]])
    amount = np.array(([28] + [1] * 12) * 2 + [1])
    hidden = choose_hidden(kinds, amount)
    whole = np.vstack([np.repeat(hidden[:-1], amount[:-1], axis=0), hidden[-1:]])
    small = (table > 0) & (table <= SMALL)
    assert whole[small].all() and whole.sum() == 80
    assert all(can_differ(table, whole, at) for at in [(0, 0), (39, 0)] + [(39, c) for c in np.flatnonzero(whole[39])])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_published_counts_are_true(spark, scale):
    folder = data_dir(scale)
    rows = {(r.region_id, r.portrait_group): r.users for r in portrait_jobs.publishable_portrait_job(spark, folder).collect()}
    true: dict[tuple, int] = {}
    for r in portrait_jobs.range_user_detail_job(spark, folder, None, None, None, None).collect():
        group = f"{r.gender}-{r.age_group}"
        for region in (r.region_id, "all"):
            for name in (group if group in GROUPS else "other", "all"):
                true[region, name] = true.get((region, name), 0) + 1
    assert set(rows) == {(region, name) for region, _ in true for name in GROUPS}
    assert all(users in (None, true.get(at, 0)) for at, users in rows.items())
    assert all(rows[at] is None for at, users in true.items() if users <= SMALL)


def test_published_portrait_of_nobody(spark):
    presence = spark.createDataFrame([(datetime(2025, 6, 2), "A", "u1")], schemas.PRESENCE)
    nobody = publishable_portrait(presence, spark.createDataFrame([], schemas.USER_PROFILES)).collect()
    assert {(r.region_id, r.users) for r in nobody} == {("all", 0)} and len(nobody) == 10
    one = publishable_portrait(presence, spark.createDataFrame([("u1", None, 3)], schemas.USER_PROFILES)).collect()
    assert {r.portrait_group for r in one if r.users is None} == {"other", "all"} and len(one) == 20
