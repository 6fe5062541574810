"""Hourly head counts forecast for each region."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.columns import ts_lit
from crowdlens.operators.presence import presence_in_hours

HOUR = timedelta(hours=1)


def hour_of_day(column: str = "produce_hour") -> F.Column:
    """The UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(column) / 3600), F.lit(24)).cast("int")


def daily_pattern(counts: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Expected head count of each region of ``counts`` at each hour of the day.

    Learns from the hours ``first`` to ``last``, hours without anybody included.
    A region's own mean at one hour of the day rests on few people, so it is drawn
    towards the region's overall mean times the pattern of all regions together.
    How far follows from how much more the regions differ from that pattern than
    chance explains (a gamma-Poisson estimate): busy regions and long histories
    keep their own pattern.
    """
    hours = max((last - first) // HOUR + 1, 0)
    begin = int(first.timestamp()) // 3600
    days = [len(range((h - begin) % 24, hours, 24)) for h in range(24)]
    seen = (presence_in_hours(counts, first, last).groupBy("region_id", hour_of_day().alias("hour"))
            .agg(F.sum("users").alias("own")))
    city = {r.hour: r.total for r in seen.groupBy("hour").agg(F.sum("own").alias("total")).collect()}
    everyone = sum(city.values())
    # Part of a region's people that the pattern of all regions puts into each hour of the day.
    part = F.array(*[F.lit(city.get(h, 0) / everyone if everyone else 0.0) for h in range(24)])
    grid = (counts.select("region_id").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .join(seen, ["region_id", "hour"], "left").fillna(0, ["own"])
            .withColumn("common", F.sum("own").over(Window.partitionBy("region_id")) * F.get(part, F.col("hour")))
            .withColumn("days", F.get(F.array(*[F.lit(d) for d in days]), F.col("hour"))))
    excess, scale = grid.agg(F.sum(F.pow(F.col("own") - F.col("common"), 2) - F.col("common")),
                             F.sum(F.pow("common", 2))).first()
    spread = max(excess / scale, 0.0) if scale else 0.0
    # The mean of what the pattern and the region's own people say, weighted by their certainty.
    drawn = F.col("common") * (1 + spread * F.col("own")) / (1 + spread * F.col("common"))
    return grid.select("region_id", "hour", F.coalesce(F.try_divide(drawn, "days"), F.lit(0.0)).alias("forecast"))


def headcount_forecast(counts: DataFrame, first: datetime, last: datetime, ahead: int = 24) -> DataFrame:
    """Forecast the ``ahead`` hours after ``last``, and the ``ahead`` hours up to it as a test.

    ``counts`` holds ``users`` per region and hour from ``first`` to ``last``. Test
    forecasts learn only from earlier hours. ``actual`` is null after ``last``.
    """
    parts = []
    for known in (last - ahead * HOUR, last):
        after = int(known.timestamp()) // 3600 + 1
        coming = (counts.sparkSession.range(after, after + ahead)
                  .select(F.timestamp_seconds(F.col("id") * 3600).alias("produce_hour")))
        parts.append(daily_pattern(counts, first, known)
                     .join(F.broadcast(coming.withColumn("hour", hour_of_day())), "hour"))
    actual = presence_in_hours(counts, last - (ahead - 1) * HOUR, last).select("region_id", "produce_hour", "users")
    return (parts[0].unionByName(parts[1]).join(actual, ["region_id", "produce_hour"], "left")
            .select("produce_hour", "region_id", "forecast",
                    F.when(F.col("produce_hour") <= ts_lit(last), F.coalesce("users", F.lit(0))).alias("actual")))
