"""The nearest area of every point, at any distance, by branch and bound over a tree of boxes.

The layer's boxes are folded into ever finer square cells, each with the box around
what it holds. A point starts with the whole map and moves down level by level. At each
level it keeps only the cells that can still hold its nearest area (the bounds are those of
Roussopoulos, Kelley and Vincent 1995). Points and cells meet by equal cell numbers, so no
step compares all points with all areas, and no distance is too far.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions.jvm import ensure_functions
from geotally.operators.spatial import finite

BOX = ("xmin", "ymin", "xmax", "ymax")
SPLIT = 2       # binary digits of a cell number from one level to the next: 4 by 4 cells
SAME = 1e-12    # distances closer than this are equal
ROUNDING = 1e-9  # room for rounding in the bounds


def _bounds(x: Column, y: Column) -> tuple[Column, Column]:
    """No area in a box is nearer to the point than the first; some area is at least as near as the second."""
    def side(p: Column, low: str, high: str) -> tuple[Column, Column, Column]:
        to_low, to_high = F.abs(p - F.col(low)), F.abs(p - F.col(high))
        outside = F.greatest(F.col(low) - p, p - F.col(high), F.lit(0.0))
        return outside, F.least(to_low, to_high), F.greatest(to_low, to_high)

    (dx, near_x, far_x), (dy, near_y, far_y) = side(x, "xmin", "xmax"), side(y, "ymin", "ymax")
    return F.hypot(dx, dy), F.least(F.hypot(near_x, far_y), F.hypot(far_x, near_y))


def _promising(pairs: DataFrame) -> DataFrame:
    """Leaves out boxes that cannot hold the nearest area of their point."""
    least, most = _bounds(F.col("x"), F.col("y"))
    best = F.min("_most").over(Window.partitionBy("x", "y"))
    return (pairs.withColumn("_least", least).withColumn("_most", most).withColumn("_best", best)
            .where(F.col("_least") <= F.col("_best") + ROUNDING).drop("_least", "_most", "_best", *BOX))


def nearest_areas(points: DataFrame, areas: DataFrame, *, key: str, geom: str = "geom") -> DataFrame:
    """``x, y, <key>, distance``: the nearest area of each distinct point ``x, y``.

    A hole is not part of an area, its edge is. Distances below 1e-12 become 0, and
    of equally near areas the smallest key wins. Empty geometries and points that are not finite are
    ignored; without any area there are no rows.
    """
    ensure_functions(points.sparkSession)
    boxes = areas.select(F.col(key), *[c.alias(n) for c, n in zip(G.bbox(geom), BOX, strict=True)])
    boxes = boxes.where(finite(F.col("xmin")) & finite(F.col("ymin")) & finite(F.col("xmax")) & finite(F.col("ymax")))
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    x0, y0, x1, y1, usual = boxes.agg(
        F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax"), F.percentile_approx(extent, 0.5, 1000)).first()
    side = max(x1 - x0, y1 - y0) if x0 is not None else 0.0
    levels = max(1, math.ceil(math.log(side / usual, 1 << SPLIT))) if side and usual else 1
    width = (side or 1.0) / (1 << SPLIT * levels)

    def cell(low: str, high: str, start: float | None) -> Column:
        return F.floor(((F.col(low) + F.col(high)) / 2 - F.lit(start or 0.0)) / F.lit(width)).cast("long")

    boxes = boxes.withColumn("_i", cell("xmin", "xmax", x0)).withColumn("_j", cell("ymin", "ymax", y0))
    near = points.select("x", "y").where(finite(F.col("x")) & finite(F.col("y"))).distinct()
    for level in range(1, levels + 1):
        up = SPLIT * (levels - level)
        child = [F.shiftright(c, up).alias(c) for c in ("_i", "_j")]
        cells = boxes.select(*child, *BOX).groupBy("_i", "_j").agg(*[(F.min if c in BOX[:2] else F.max)(c).alias(c) for c in BOX])
        above = [F.shiftright(c, SPLIT).alias(f"{c}_above") for c in ("_i", "_j")]
        if level == 1:
            # The centre of a box at the map's edge may fall one cell further: the first level takes all cells.
            above = [F.lit(0).cast("long").alias(f"{c}_above") for c in ("_i", "_j")]
            near = near.withColumns({"_i_above": F.lit(0).cast("long"), "_j_above": F.lit(0).cast("long")})
        else:
            near = near.withColumnsRenamed({"_i": "_i_above", "_j": "_j_above"})
        near = _promising(near.join(cells.select("*", *above), ["_i_above", "_j_above"])).drop("_i_above", "_j_above")
    near = _promising(near.join(boxes, ["_i", "_j"])).select("x", "y", key)

    place = Window.partitionBy("x", "y")
    measured = near.join(areas.select(key, geom), key).select("x", "y", key, G.distance(geom, "x", "y").alias("distance"))
    nearest = measured.withColumn("_nearest", F.min("distance").over(place)).where(F.col("distance") <= F.col("_nearest") + SAME)
    return nearest.groupBy("x", "y").agg(
        F.min(key).alias(key), F.when(F.min("distance") < SAME, 0.0).otherwise(F.min("distance")).alias("distance"))
