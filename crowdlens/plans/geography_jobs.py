"""Jobs over the positions of towers and the boundaries of regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.operators import geography
from crowdlens.plans.inputs import table


def cells_in_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Towers inside each region's boundary, compared with the stored mapping."""
    return geography.cells_in_regions(*[table(spark, folder, name) for name in ("cells", "regions", "region_cells")])


# Reference statement (DuckDB dialect over the stored tables) that tests every
# tower against every boundary.
CELLS_IN_REGIONS_SQL = """
WITH shapes AS (
  SELECT region_id, list_transform(string_split(boundary, ';'), lambda p: [CAST(split_part(p, ',', 1) AS DOUBLE), CAST(split_part(p, ',', 2) AS DOUBLE)]) AS v
  FROM regions WHERE regexp_full_match(boundary, '[+-]?[0-9]+([.][0-9]+)?,[+-]?[0-9]+([.][0-9]+)?(;[+-]?[0-9]+([.][0-9]+)?,[+-]?[0-9]+([.][0-9]+)?){2,}')),
numbered AS (SELECT region_id, v, unnest(range(1, len(v) + 1)) AS i FROM shapes),
edges AS (SELECT region_id, v[i][1] AS ax, v[i][2] AS ay, v[i % len(v) + 1][1] AS bx, v[i % len(v) + 1][2] AS by_ FROM numbered),
towers AS (SELECT cell_id, CAST(longitude AS DOUBLE) AS x, CAST(latitude AS DOUBLE) AS y FROM cells
           WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
tested AS (
  SELECT region_id, cell_id,
         bool_or((bx - ax) * (y - ay) = (x - ax) * (by_ - ay) AND y BETWEEN least(ay, by_) AND greatest(ay, by_)
                 AND x BETWEEN least(ax, bx) AND greatest(ax, bx))
         OR count(*) FILTER (WHERE (ay <= y) <> (by_ <= y) AND x < ax + (bx - ax) * (y - ay) / (by_ - ay)) % 2 = 1 AS hit
  FROM edges, towers GROUP BY ALL),
pairs AS (SELECT DISTINCT region_id, cell_id, true AS listed FROM region_cells)
SELECT region_id, cell_id, coalesce(p.listed, false) AS mapped, t.hit AS inside
FROM pairs p FULL JOIN tested t USING (region_id, cell_id) WHERE p.listed OR t.hit
"""
