"""What a campaign or an event brought to each region."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.columns import ts_lit, utc_date

DAY = 86_400


def comparison_days(start: datetime, end: datetime, first: datetime | None, last: datetime | None) -> list[int]:
    """Days by which the window can be moved so that it fits between ``first`` and
    ``last`` and doesn't overlap itself."""
    if first is None or last is None:
        return []
    begin, stop, low, high = (int(h.timestamp()) for h in (start, end, first, last))
    return [k for k in range(-((begin - low) // DAY), (high - stop) // DAY + 1) if abs(k) * DAY > stop - begin]


def campaign_impact(presence: DataFrame, start: datetime, end: datetime, first: datetime | None,
                    last: datetime | None) -> DataFrame:
    """Visitors per region in the hours ``start`` to ``end`` against the same hours of other days.

    ``presence`` may repeat rows and spans the hours ``first`` to ``last``.
    ``usual`` is the mean number of distinct visitors over all days on which the
    window fits; it is null when there is none. ``newcomers`` are visitors never
    seen in the region before, ``returned`` those of them seen there again after
    the last day of the window.

    All measures come from one row per region and subscriber, which lists the
    days it counts for, so presence is shuffled once.
    """
    days = comparison_days(start, end, first, last)
    seconds = F.unix_seconds("produce_hour")
    # An hour belongs to several windows when they are longer than a day.
    least = F.ceil((seconds - int(end.timestamp())) / DAY).cast("int")
    most = F.floor((seconds - int(start.timestamp())) / DAY).cast("int")
    counted = F.array(*[F.lit(k) for k in [0, *days]])
    windows = F.when(least <= most, F.array_intersect(F.sequence(least, most), counted))
    people = (presence.withColumn("day", F.explode_outer(windows)).groupBy("region_id", "imsi")
              .agg(F.collect_set("day").alias("days"),
                   F.min("produce_hour").alias("since"),
                   F.max(utc_date("produce_hour")).alias("until")))
    visited = F.array_contains("days", 0)
    new = visited & (F.col("since") >= ts_lit(start))
    back = new & (F.col("until") > utc_date(ts_lit(end)))
    usual = F.try_divide(F.sum(F.size("days") - visited.cast("int")).cast("double"), F.lit(len(days)))
    return (people.where(F.size("days") > 0).groupBy("region_id")
            .agg(F.count_if(visited).alias("visitors"), usual.alias("usual"),
                 F.count_if(new).alias("newcomers"), F.count_if(back).alias("returned"))
            .select("region_id", "visitors", "usual", F.try_divide(F.col("visitors").cast("double"), "usual").alias("lift"),
                    "newcomers", "returned"))
