"""Towers inside region boundaries.

Each boundary is entered into a grid whose squares are at least as large as the
region, so it touches at most four of them, and towers are looked up in the grids
of all sizes in use. Only towers in the same square as a region are tested against
its edges, however large the map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sizes of grid squares, as powers of two of a degree.
SMALLEST, LARGEST = -20, 10
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"


def boundary_edges(boundary: Column) -> Column:
    """The edges of a boundary ``lon,lat;lon,lat;...``, the last point joined to the first.

    Null unless all of three or more points are two plain decimal numbers. Each edge
    runs from its lower end, so results don't depend on the direction of the boundary.
    """
    usable = boundary.rlike(f"^{_NUMBER},{_NUMBER}(;{_NUMBER},{_NUMBER}){{2,}}$") & ~boundary.contains("\n")
    points = F.transform(F.split(boundary, ";"), lambda p: F.struct(
        F.split_part(p, F.lit(","), F.lit(2)).cast("double").alias("y"), F.split_part(p, F.lit(","), F.lit(1)).cast("double").alias("x")))
    turned = F.concat(F.slice(points, 2, F.size(points)), F.slice(points, 1, 1))
    return F.when(usable, F.zip_with(points, turned, lambda a, b: F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))))


def inside(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point lies in a polygon or on its edge: an odd number of edges lie to its right."""
    side = lambda e: (e.high.x - e.low.x) * (y - e.low.y) - (x - e.low.x) * (e.high.y - e.low.y)
    on_edge = F.exists(edges, lambda e: (side(e) == 0) & y.between(e.low.y, e.high.y)
                       & x.between(F.least(e.low.x, e.high.x), F.greatest(e.low.x, e.high.x)))
    right = F.filter(edges, lambda e: (e.low.y <= y) & (y < e.high.y) & (side(e) > 0))
    return on_edge | (F.size(right) % 2 == 1)


def cells_in_regions(cells: DataFrame, regions: DataFrame, region_cells: DataFrame) -> DataFrame:
    """Pairs of a region and a tower that lies in its boundary or is mapped to it.

    ``mapped`` tells whether ``region_cells`` has the pair, ``inside`` whether the
    tower lies in the boundary; null if the region or the tower is unknown, or has no
    usable boundary or no position.
    """
    towers = cells.select("cell_id", F.col("longitude").cast("double").alias("x"), F.col("latitude").cast("double").alias("y")) \
        .where("x IS NOT NULL AND y IS NOT NULL").dropDuplicates(["cell_id"])
    shapes = (regions.dropDuplicates(["region_id"]).select("region_id", boundary_edges(F.col("boundary")).alias("edges"))
              .where("edges IS NOT NULL"))
    least = lambda axis: F.array_min(F.transform("edges", lambda e: F.least(e.low[axis], e.high[axis])))
    most = lambda axis: F.array_max(F.transform("edges", lambda e: F.greatest(e.low[axis], e.high[axis])))
    boxes = shapes.select("*", least("x").alias("x0"), most("x").alias("x1"), least("y").alias("y0"), most("y").alias("y1"))
    width = F.greatest(F.expr("x1 - x0"), F.expr("y1 - y0"), F.lit(2.0 ** SMALLEST))
    boxes = boxes.withColumn("size", F.least(F.ceil(F.log2(width)), F.lit(LARGEST)).cast("int"))
    squares = lambda low, high: F.expr(f"sequence(cast(floor({low} / power(2D, size)) AS long), cast(floor({high} / power(2D, size)) AS long))")
    gridded = boxes.withColumn("gx", F.explode(squares("x0", "x1"))).withColumn("gy", F.explode(squares("y0", "y1")))
    # At most one number per size of square.
    sizes = [row.size for row in boxes.select("size").distinct().collect()]
    placed = (towers.withColumn("size", F.explode(F.array(*[F.lit(s) for s in sizes]).cast("array<int>")))
              .withColumn("gx", F.expr("cast(floor(x / power(2D, size)) AS long)"))
              .withColumn("gy", F.expr("cast(floor(y / power(2D, size)) AS long)")))
    found = (placed.join(gridded, ["size", "gx", "gy"]).where(inside(F.col("edges"), F.col("x"), F.col("y")))
             .select("region_id", "cell_id", F.lit(True).alias("hit")))
    pairs = region_cells.select("region_id", "cell_id").distinct().withColumn("listed", F.lit(True))
    known = lambda frame, key, name: frame.select(key, F.lit(True).alias(name))
    return (pairs.join(found, ["region_id", "cell_id"], "full")
            .join(known(shapes, "region_id", "bounded"), "region_id", "left").join(known(towers, "cell_id", "located"), "cell_id", "left")
            .select("region_id", "cell_id", F.col("listed").isNotNull().alias("mapped"),
                    F.when(F.col("hit"), True).when(F.col("bounded") & F.col("located"), False).alias("inside")))
