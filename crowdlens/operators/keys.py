"""Key rules the stored tables follow without a database to enforce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def first_row_per_key(rows: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The earliest row of each key under ``order``, as ordered inserts that
    ignore repeated keys would keep. ``min_by`` is a partial aggregate, so a
    repeated key is reduced before the shuffle."""
    rest = [c for c in rows.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    first = F.min_by(F.struct(*rest), ordering)
    return rows.groupBy(*keys).agg(first.alias("_first")).select(*keys, *[f"_first.{c}" for c in rest])


def enforce_foreign_keys(bridge: DataFrame, regions: DataFrame, cells: DataFrame) -> DataFrame:
    """Bridge pairs whose region and cell both exist (two semi joins)."""
    return (bridge.join(regions.select("region_id").distinct(), "region_id", "left_semi")
            .join(cells.select("cell_id").distinct(), "cell_id", "left_semi"))


def with_region_info(result: DataFrame, regions: DataFrame, key: str = "region_id") -> DataFrame:
    """Adds region name, centre and boundary; results for unknown regions keep
    nulls. Region rows carry long boundary texts, so the planner picks the
    join strategy from measured sizes."""
    info = regions.select(F.col("region_id").alias(key), "region_name", "center_latitude",
                          "center_longitude", "boundary")
    return result.join(info, key, "left")
