"""Flows: arrivals into and departures from regions between consecutive hours.

With P(h, r) the subscribers of region r in hour h, an inflow at h is a
subscriber in P(h, r) but not in P(h - 1 hour, r), an outflow at h one in
P(h - 1 hour, r) but not in P(h, r). Hours run over the horizon first < h <=
last of presence; an hour without presence counts as empty.

Transitions come from one window per (region, subscriber) ordered by hour:
``lag`` finds a gap before a row (an inflow at that hour) and ``lead`` a gap
after it (an outflow the hour after). The shuffle key holds the subscriber,
so a crowded region spreads over all reducers, and each window partition is
bounded by the hours one subscriber spent in one region.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.columns import (
    FLOW_BUCKET_NAMES, GENDER_BUCKETS, AGE_BUCKETS, plus_hours, ts_lit,
)
from crowdlens.operators.portrait import crowd
from crowdlens.operators.presence import presence_in_hours

FLOW_TYPES = ("inflow", "outflow")


def _bound(value, presence: DataFrame, agg) -> F.Column:
    """A horizon bound: a given hour, else a scalar subquery over presence."""
    if value is not None:
        return ts_lit(value)
    return presence.select(agg("produce_hour")).scalar()


def flow_transitions(presence: DataFrame, start: datetime | None = None,
                     end: datetime | None = None, first: datetime | None = None,
                     last: datetime | None = None) -> DataFrame:
    """One row per (produce_hour, region_id, imsi) arrival or departure.

    ``start`` and ``end`` narrow the reported hours to start < h <= end; only
    presence of hours start..end is read, since h - 1 hour >= start there.
    ``first`` and ``last`` are the horizon of all presence; when not given
    they are taken from ``presence`` itself.
    """
    first = _bound(first, presence, F.min)
    last = _bound(last, presence, F.max)
    rows = presence_in_hours(presence, start, end).select("produce_hour", "region_id", "imsi")
    w = Window.partitionBy("region_id", "imsi").orderBy("produce_hour")
    h = F.col("produce_hour")
    prev_h = F.lag("produce_hour").over(w)
    next_h = F.lead("produce_hour").over(w)
    hour_before, hour_after = plus_hours(h, -1), plus_hours(h, 1)
    arrival = F.when((prev_h.isNull() | (prev_h != hour_before)) & (h > first),
                     F.struct(h.alias("produce_hour"), F.lit("inflow").alias("flow_type")))
    departure = F.when((next_h.isNull() | (next_h != hour_after)) & (hour_after <= last),
                       F.struct(hour_after.alias("produce_hour"), F.lit("outflow").alias("flow_type")))
    marked = (rows.select("region_id", "imsi",
                          F.array_compact(F.array(arrival, departure)).alias("_t"))
              .select("region_id", "imsi", F.inline("_t")))
    if start is not None:
        marked = marked.where(F.col("produce_hour") > ts_lit(start))
    if end is not None:
        marked = marked.where(F.col("produce_hour") <= ts_lit(end))
    return marked.select("produce_hour", "region_id", "imsi", "flow_type")


def flow_measures() -> list:
    """Total and gender and age buckets of moving users."""
    conds = [F.col("gender") == code for _, code in GENDER_BUCKETS] + \
            [F.col("age_group") == code for _, code in AGE_BUCKETS]
    return [F.count(F.lit(1)).alias("total")] + \
        [F.count_if(c).alias(n) for c, n in zip(conds, FLOW_BUCKET_NAMES)]


def region_flow(presence: DataFrame, profiles: DataFrame, start: datetime,
                end: datetime, first: datetime | None = None,
                last: datetime | None = None) -> DataFrame:
    """Distinct profiled users flowing in and out of each region over a range.

    Every region with presence in start..end gets an 'inflow' and an
    'outflow' row, zeros when nobody moved.
    """
    moved = (crowd(flow_transitions(presence, start, end, first, last), profiles)
             .dropDuplicates(["region_id", "flow_type", "imsi"])
             .groupBy("region_id", "flow_type").agg(*flow_measures()))
    keys = (presence_in_hours(presence, start, end).select("region_id").distinct()
            .select("region_id", F.explode(F.array(*[F.lit(t) for t in FLOW_TYPES])).alias("flow_type")))
    measures = ["total", *FLOW_BUCKET_NAMES]
    return (keys.join(moved, ["region_id", "flow_type"], "left")
            .fillna(0, subset=measures)
            .select("region_id", "flow_type", *[F.col(m).cast("bigint") for m in measures]))


def hourly_region_flow(presence: DataFrame, profiles: DataFrame, start: datetime,
                       end: datetime, first: datetime | None = None,
                       last: datetime | None = None) -> DataFrame:
    """region_flow's measures for each hour start < h <= end that has movers."""
    return (crowd(flow_transitions(presence, start, end, first, last), profiles)
            .groupBy("produce_hour", "region_id", "flow_type").agg(*flow_measures()))


def _shifted(value: int, places: F.Column) -> F.Column:
    """A constant shifted left by 0 to 24 places; other numbers of places count as the nearest of these."""
    return F.call_function("shiftleft", F.lit(value), F.greatest(F.lit(0), F.least(F.lit(24), places)).cast("int"))


def daily_region_flow(presence: DataFrame, profiles: DataFrame, first: datetime | None = None,
                      last: datetime | None = None) -> DataFrame:
    """Distinct profiled users per UTC day, region, direction, gender and age.

    The hours of a subscriber in a region on one day are the bits of one number, with
    the last hour of the day before as bit 0. So one aggregation, which needs no sort
    and takes repeated presence rows as one, tells who came and who left that day.
    """
    number = lambda hour: F.call_function("div", F.unix_seconds(hour), F.lit(3600))
    first, last = number(_bound(first, presence, F.min)), number(_bound(last, presence, F.max))
    hour = number("produce_hour")
    day, place = F.call_function("div", hour, F.lit(24)), hour % 24
    entry = lambda d, bit: F.struct(d.alias("day"), bit.alias("bit"))
    entries = F.when(place == 23, F.array(entry(day, place + 1), entry(day + 1, F.lit(0).cast("bigint")))).otherwise(
        F.array(entry(day, place + 1)))
    days = (presence.where("produce_hour IS NOT NULL").select("region_id", "imsi", F.inline(entries))
            .groupBy("day", "region_id", "imsi").agg(F.bit_or(_shifted(1, F.col("bit"))).alias("hours")))
    here, before = F.shiftright("hours", 1), F.col("hours").bitwiseAND((1 << 24) - 1)
    since_midnight = lambda bound: bound - F.col("day") * 24 + 1
    came = here.bitwiseAND(F.bitwise_not(before)).bitwiseAND(_shifted(-1, since_midnight(first)))
    left = before.bitwiseAND(F.bitwise_not(here)).bitwiseAND(F.bitwise_not(_shifted(-1, since_midnight(last))))
    moved = days.select(F.date_from_unix_date(F.col("day").cast("int")).alias("analysis_date"), "region_id", "imsi",
                        F.explode(F.array_compact(F.array(F.when(came != 0, "inflow"), F.when(left != 0, "outflow")))).alias("flow_type"))
    return (crowd(moved, profiles.dropDuplicates(["imsi"]))
            .groupBy("analysis_date", "region_id", "flow_type", "gender", "age_group")
            .agg(F.count(F.lit(1)).alias("user_count")))


def region_hour_balance(presence: DataFrame, first: datetime | None = None,
                        last: datetime | None = None) -> DataFrame:
    """previous + inflow - outflow = current, per region and hour of the horizon.

    Crowd sizes and transition counts are aggregated to (hour, region) first;
    only those small tables are combined.
    """
    first_c = _bound(first, presence, F.min)
    last_c = _bound(last, presence, F.max)
    sizes = presence.groupBy("produce_hour", "region_id").agg(F.count(F.lit(1)).alias("n"))
    moves = (flow_transitions(presence, first=first, last=last)
             .groupBy("produce_hour", "region_id")
             .agg(F.count_if(F.col("flow_type") == "inflow").alias("inflow"),
                  F.count_if(F.col("flow_type") == "outflow").alias("outflow")))
    cur = sizes.select("produce_hour", "region_id", F.col("n").alias("current"),
                       F.lit(0).cast("bigint").alias("previous"))
    prev = sizes.select(plus_hours("produce_hour", 1).alias("produce_hour"), "region_id",
                        F.lit(0).cast("bigint").alias("current"), F.col("n").alias("previous"))
    both = (cur.unionByName(prev)
            .where((F.col("produce_hour") > first_c) & (F.col("produce_hour") <= last_c))
            .groupBy("produce_hour", "region_id")
            .agg(F.sum("previous").alias("previous"), F.sum("current").alias("current")))
    return (both.join(moves, ["produce_hour", "region_id"], "left")
            .fillna(0, subset=["inflow", "outflow"])
            .select("produce_hour", "region_id", "previous",
                    F.col("inflow").cast("bigint"), F.col("outflow").cast("bigint"), "current"))


def region_transfer_counts(presence: DataFrame, first: datetime | None = None,
                           last: datetime | None = None) -> DataFrame:
    """Origin-destination counts: subscribers leaving one region and entering
    another in the same hour. The pairing is an equi-join of one hour's
    departures and arrivals on (hour, subscriber), so the pairs of one key are
    bounded by the regions one subscriber touches in one hour."""
    t = flow_transitions(presence, first=first, last=last)
    outs = t.where(F.col("flow_type") == "outflow").select(
        "produce_hour", "imsi", F.col("region_id").alias("from_region"))
    ins = t.where(F.col("flow_type") == "inflow").select(
        "produce_hour", "imsi", F.col("region_id").alias("to_region"))
    # Transitions are unique per (hour, region, subscriber), so each joined
    # (hour, subscriber, origin, destination) is unique and a count is exact.
    return (outs.join(ins, ["produce_hour", "imsi"], "inner")
            .where(F.col("from_region") != F.col("to_region"))
            .groupBy("produce_hour", "from_region", "to_region")
            .agg(F.count(F.lit(1)).alias("users")))
