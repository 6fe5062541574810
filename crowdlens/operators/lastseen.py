"""Where each subscriber was last seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def last_known_cell(events: DataFrame, order_cols: tuple[str, ...] = ("event_time", "id")) -> DataFrame:
    """Each subscriber's latest sighting: greatest event_time, ties to the
    greatest of the further ``order_cols``. The cell is reported as stored.

    ``max_by`` is a partial aggregate, so a very active subscriber is reduced
    on the map side before the shuffle on imsi.
    """
    valid = events.where(F.col("imsi").isNotNull() & F.col("event_time").isNotNull())
    order = F.struct(*[F.col(c) for c in order_cols])
    latest = F.max_by(F.struct("cell_id", "event_time"), order)
    return (valid.groupBy("imsi").agg(latest.alias("_l"))
            .select("imsi", "_l.cell_id", "_l.event_time"))


def last_known_region(events: DataFrame, region_cells: DataFrame) -> DataFrame:
    """The regions holding each subscriber's latest cell (none when unmapped)."""
    bridge = (region_cells.select("cell_id", "region_id").distinct())
    return (last_known_cell(events).join(bridge, "cell_id", "inner")
            .select("imsi", "region_id", "cell_id", "event_time"))
