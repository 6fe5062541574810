"""Portraits fit for publication: small counts hidden beyond recovery.

Rows are regions and their sum, columns are groups and their sum. A hidden count
stays secret if another table has the same shown counts and sums but differs
there. Such a table exists exactly if one person can be moved around a ring of
hidden counts: up in one, down in the next of the same region, up in the next of
the same group, and so on, where an empty count can't go down.

Only this matters of a count: whether it is zero, small or neither. Regions alike
in all counts are interchangeable, so what to hide is decided on the number of
regions of each kind. There are at most 3 ** 10 kinds, however many regions exist.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.operators.portrait import profile_columns, range_members
from crowdlens.session import checkpointed

#: Gender and age codes with a group of their own.
CODES = [(gender, age) for gender in (0, 1) for age in (1, 2, 3, 4)]
GROUPS = [*[f"{gender}-{age}" for gender, age in CODES], "other", "all"]
#: Counts from 1 to this are always hidden.
SMALL = 4
#: Regions of each kind that are decided one by one. A ring passes each of the ten
#: columns once at most, so regions beyond these never make a further ring possible.
SINGLE = 12


def _reach(arcs: np.ndarray) -> np.ndarray:
    """Which columns can be reached from which, in one step or more."""
    for _ in range(4):
        arcs = arcs | (arcs.astype(np.int64) @ arcs > 0)
    return arcs


class Table:
    """Counts that are zero, small or larger, and which of them are hidden.

    ``kinds`` has one row of counts for ``amount`` equal regions each; the last row
    is the sum of all regions. All counts are hidden at first.
    """

    def __init__(self, kinds: np.ndarray, amount: np.ndarray) -> None:
        self.amount = amount
        self.small = (kinds > 0) & (kinds <= SMALL)
        self.hidden = np.ones(kinds.shape, bool)
        # A sum balances its parts: when it rises, it takes the place of a part that falls.
        is_sum = np.zeros(kinds.shape, bool)
        is_sum[:-1, -1] = is_sum[-1, :-1] = True
        self.rises, self.falls = ~is_sum | (kinds > 0), is_sum | (kinds > 0)

    def is_secret(self) -> bool:
        """Whether each small count has a ring."""
        up, down = self.hidden & self.rises, self.hidden & self.falls
        arcs = (up * self.amount[:, None]).T @ down.astype(np.int64)
        np.fill_diagonal(arcs, 0)
        # Steps that two regions allow remain without either of them.
        open_ = np.flatnonzero((self.small & ~self._ringed(up, down, _reach(arcs > 1))).any(axis=1))
        for kind in open_:
            own = np.outer(up[kind], down[kind])
            np.fill_diagonal(own, False)
            ringed = self._ringed(up[kind:kind + 1], down[kind:kind + 1], _reach(arcs > own))
            if (self.small[kind] & ~ringed[0]).any():
                return False
        return True

    @staticmethod
    def _ringed(up: np.ndarray, down: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Counts that can change if ``reach`` leads back to them through other regions."""
        others = reach.astype(np.int64) * (1 - np.eye(len(reach), dtype=np.int64))
        return (up & (down @ others > 0)) | (down & (up @ others.T > 0))

    def show(self, counts: list[tuple[int, int]]) -> None:
        """Show one count after the other where all small ones stay secret.

        Hiding more never gives a secret away, so many are tried at once.
        """
        if not counts:
            return
        at = tuple(np.array(counts).T)
        self.hidden[at] = False
        if self.is_secret():
            return
        self.hidden[at] = True
        if len(counts) > 1:
            self.show(counts[:len(counts) // 2])
            self.show(counts[len(counts) // 2:])


def choose_hidden(kinds: np.ndarray, amount: np.ndarray) -> np.ndarray:
    """Which counts to hide: all small ones, and others of which none could be shown.

    Large sums are shown first, so one stays hidden only where nothing else helps, then
    zeros, which protect less than other counts.
    """
    table = Table(kinds, amount)
    last, size = len(kinds) - 1, kinds.shape[1]
    # Regions decided together come before those of their kind decided one by one.
    order = sorted(range(last), key=lambda k: amount[k] == 1)
    free = ~table.small
    sums = [(last, c) for c in reversed(range(size))] + [(k, size - 1) for k in order]
    parts = [(k, c) for k in order for c in range(size - 1)]
    for counts in (sums, [at for at in parts if not kinds[at]], [at for at in parts if kinds[at]]):
        table.show([at for at in counts if free[at]])
    return table.hidden


def group_counts(presence: DataFrame, profiles: DataFrame, start: datetime | None = None,
                 end: datetime | None = None) -> DataFrame:
    """Distinct profiled users per region in one column for each of ``GROUPS``."""
    code = [F.coalesce((F.col("gender") == g) & (F.col("age_group") == a), F.lit(False)) for g, a in CODES]
    known = code[0]
    for match in code[1:]:
        known = known | match
    return (range_members(presence, start, end).join(profile_columns(profiles), "imsi").groupBy("region_id")
            .agg(*[F.count_if(c).alias(name) for c, name in zip([*code, ~known, F.lit(True)], GROUPS)]))


def publishable_portrait(presence: DataFrame, profiles: DataFrame, start: datetime | None = None,
                         end: datetime | None = None) -> DataFrame:
    """Users per region and group, and over all regions (``all``), null where hidden.

    Counts from 1 to 4 are hidden, and so many others that none of them can be
    worked out from what is shown. A user seen in two regions counts in both.
    """
    spark = presence.sparkSession
    counts = checkpointed(group_counts(presence, profiles, start, end))
    total = [value or 0 for value in counts.agg(*[F.sum(f"`{g}`") for g in GROUPS]).first()]
    # A kind lists for each group 0, 1 (small) or SMALL + 1.
    kind = F.array(*[F.when(F.col(f"`{g}`") > SMALL, SMALL + 1).otherwise(F.signum(F.col(f"`{g}`"))).cast("int") for g in GROUPS])
    regions = counts.withColumn("kind", kind)
    first = (regions.select("region_id", F.row_number().over(Window.partitionBy("kind").orderBy("region_id")).alias("place"))
             .where(F.col("place") <= SINGLE))
    found = [(r.kind, place, amount) for r in regions.groupBy("kind").count().orderBy("kind").collect()
             for place, amount in [(0, r["count"] - SINGLE), *[(p + 1, 1) for p in range(min(r["count"], SINGLE))]] if amount > 0]
    hidden = choose_hidden(np.array([k for k, _, _ in found] + [total]), np.array([a for _, _, a in found] + [1]))
    choice = spark.createDataFrame([(k, p, [bool(x) for x in h]) for (k, p, _), h in zip(found, hidden)],
                                   "kind array<int>, place int, hidden array<boolean>")
    whole = spark.createDataFrame([("all", *total, [bool(x) for x in hidden[-1]])],
                                  ", ".join(["region_id string", *[f"`{g}` long" for g in GROUPS], "hidden array<boolean>"]))
    rows = (regions.join(first, "region_id", "left").fillna(0, ["place"])
            .join(choice, ["kind", "place"]).select(*whole.columns).unionByName(whole))
    cells = F.array(*[F.struct(F.lit(g).alias("portrait_group"), F.when(~F.get("hidden", F.lit(k)), F.col(f"`{g}`")).alias("users"))
                      for k, g in enumerate(GROUPS)])
    return rows.select("region_id", F.inline(cells))
