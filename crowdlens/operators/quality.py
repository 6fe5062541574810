"""Data-quality counts over stored sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.columns import utc_date


def event_quality_summary(events: DataFrame, cells: DataFrame, region_cells: DataFrame,
                          profiles: DataFrame) -> DataFrame:
    """Per UTC date of event_time: all rows, rows missing imsi or cell, unknown
    cells, cells in no region, subscribers without a profile, resent rows.

    Sightings are first collapsed to one row per (event_time, imsi, cell_id)
    with a multiplicity, which both counts resends and shrinks everything
    joined later. Cell checks use broadcast dimensions; the profile check
    runs on (date, imsi) counts, so an active subscriber adds one row per day.
    """
    groups = (events.select("event_time", "imsi", "cell_id")
              .groupBy("event_time", "imsi", "cell_id").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("event_date", utc_date("event_time")))
    known_cells = (cells.select("cell_id").distinct()
                                  .withColumn("_known", F.lit(True)))
    mapped_cells = (region_cells.select("cell_id").distinct()
                                   .withColumn("_mapped", F.lit(True)))
    flagged = (groups.join(known_cells, "cell_id", "left").join(mapped_cells, "cell_id", "left"))
    has_cell = F.col("cell_id").isNotNull()
    per_date = flagged.groupBy("event_date").agg(
        F.sum("n").alias("events"),
        F.sum(F.when(F.col("imsi").isNull() | F.col("cell_id").isNull(), F.col("n")).otherwise(0))
        .alias("missing_field"),
        F.sum(F.when(has_cell & F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("unknown_cell"),
        F.sum(F.when(has_cell & F.col("_mapped").isNull(), F.col("n")).otherwise(0)).alias("unmapped_cell"),
        F.sum(F.col("n") - 1).alias("resent"))
    per_user = (groups.where(F.col("imsi").isNotNull())
                .groupBy("event_date", "imsi").agg(F.sum("n").alias("n")))
    unprofiled = (per_user.join(profiles.select("imsi"), "imsi", "left_anti")
                  .groupBy(F.col("event_date").alias("_date")).agg(F.sum("n").alias("unprofiled")))
    return (per_date.join(unprofiled, F.col("event_date").eqNullSafe(F.col("_date")), "left")
            .select("event_date", "events", "missing_field", "unknown_cell",
                    "unmapped_cell", F.coalesce("unprofiled", F.lit(0)).alias("unprofiled"), "resent")
            .select("event_date", *[F.col(c).cast("bigint") for c in
                                    ("events", "missing_field", "unknown_cell", "unmapped_cell",
                                     "unprofiled", "resent")]))
