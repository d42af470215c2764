"""Geometry as Spark columns.

A polygonal geometry is ``array<array<array<array<double>>>>``: polygons, their
rings (ring 0 the shell, later rings holes), vertices, ``[x, y]``. ``[]`` is the
empty geometry and NULL a missing one. A point is ``array<double>`` ``[x, y]``.

Everything here is built from Spark's own higher-order functions, so it runs in
the JVM with no Python in the loop. Planar maths is done relative to the
geometry's first vertex to keep sums of products small and accurate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.functions.jvm import call

POLY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
POINT = T.ArrayType(T.DoubleType())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertices(geom) -> Column:
    """All stored vertices of all rings and polygons, in order."""
    return F.flatten(F.flatten(_col(geom)))


def bbox(geom) -> tuple[Column, Column, Column, Column]:
    """``(xmin, ymin, xmax, ymax)`` over every vertex; NULL for a NULL or empty geometry."""
    vs = vertices(geom)
    xs = F.transform(vs, lambda v: v[0])
    ys = F.transform(vs, lambda v: v[1])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def with_bbox(df, geom: str = "geom", prefix: str = ""):
    """Adds ``xmin, ymin, xmax, ymax`` columns (optionally prefixed) for ``geom``."""
    xmin, ymin, xmax, ymax = bbox(geom)
    return df.select(
        "*",
        xmin.alias(f"{prefix}xmin"),
        ymin.alias(f"{prefix}ymin"),
        xmax.alias(f"{prefix}xmax"),
        ymax.alias(f"{prefix}ymax"),
    )


def rectangle(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """The area between two corners."""
    return F.array(F.array(F.array(*[F.array(x, y) for x, y in ((x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0))])))


def _origin(geom: Column) -> tuple[Column, Column]:
    first = F.try_element_at(F.try_element_at(F.try_element_at(geom, F.lit(1)), F.lit(1)), F.lit(1))
    ox = F.coalesce(F.try_element_at(first, F.lit(1)), F.lit(0.0))
    oy = F.coalesce(F.try_element_at(first, F.lit(2)), F.lit(0.0))
    return ox, oy


def _next_vertices(ring: Column) -> Column:
    """The ring rotated by one, so ``zip_with(ring, next)`` walks every edge, closing one included."""
    n = F.size(ring)
    return F.concat(F.slice(ring, 2, F.greatest(n - 1, F.lit(0))), F.slice(ring, 1, 1))


def _ring_terms(ring: Column, ox: Column, oy: Column) -> Column:
    """Shoelace terms of one ring: struct(a2 = twice the signed area, mx, my = first moments × 6)."""
    edges = F.zip_with(
        ring,
        _next_vertices(ring),
        lambda a, b: F.struct(
            ((a[0] - ox) * (b[1] - oy) - (b[0] - ox) * (a[1] - oy)).alias("c"),
            (a[0] + b[0] - ox * 2).alias("sx"),
            (a[1] + b[1] - oy * 2).alias("sy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        edges,
        zero,
        lambda acc, e: F.struct(
            (acc["a2"] + e["c"]).alias("a2"),
            (acc["mx"] + e["c"] * e["sx"]).alias("mx"),
            (acc["my"] + e["c"] * e["sy"]).alias("my"),
        ),
    )


def _oriented_terms(geom: Column, ox: Column | None = None, oy: Column | None = None) -> Column:
    """Sum over all rings of area and moments about ``(ox, oy)`` (default: the first
    vertex), shells counted positive and holes negative, whatever direction each ring runs."""
    if ox is None or oy is None:
        ox, oy = _origin(geom)
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def ring_contrib(ring, i):
        t = _ring_terms(ring, ox, oy)
        orient = F.when(t["a2"] < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        role = F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        s = orient * role
        return F.struct((t["a2"] * s).alias("a2"), (t["mx"] * s).alias("mx"), (t["my"] * s).alias("my"))

    def add(acc, t):
        return F.struct(
            (acc["a2"] + t["a2"]).alias("a2"),
            (acc["mx"] + t["mx"]).alias("mx"),
            (acc["my"] + t["my"]).alias("my"),
        )

    per_polygon = F.transform(geom, lambda poly: F.aggregate(F.transform(poly, ring_contrib), zero, add))
    return F.aggregate(per_polygon, zero, add)


def ring_signed_area2(ring: Column) -> Column:
    """Twice the signed area of one ring (negative when it runs clockwise), summed about
    the ring's own first vertex so that each edge term reads only the ring."""
    first = F.try_element_at(ring, F.lit(1))
    ox, oy = first[0], first[1]
    terms = F.zip_with(ring, _next_vertices(ring),
                       lambda a, b: (a[0] - ox) * (b[1] - oy) - (b[0] - ox) * (a[1] - oy))
    return F.aggregate(terms, F.lit(0.0), lambda acc, c: acc + c)


def area(geom) -> Column:
    """Planar area: shells minus holes, summed over polygons, independent of ring direction."""
    g = _col(geom)

    def ring_part(ring, i):
        a2 = F.abs(ring_signed_area2(ring))
        return F.when(i == 0, a2).otherwise(-a2)

    per_polygon = F.transform(
        g, lambda poly: F.aggregate(F.transform(poly, ring_part), F.lit(0.0), lambda acc, v: acc + v))
    total = F.aggregate(per_polygon, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(g.isNull(), F.lit(None).cast("double")).otherwise(total / 2.0)


def perimeter(geom) -> Column:
    """Planar length of all rings, holes included."""
    def length(ring):
        steps = F.zip_with(ring, _next_vertices(ring), lambda a, b: F.hypot(a[0] - b[0], a[1] - b[1]))
        return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)

    return F.aggregate(F.transform(F.flatten(_col(geom)), length), F.lit(0.0), lambda total, ring: total + ring)


def centroid(geom) -> tuple[Column, Column]:
    """Area-weighted centroid ``(cx, cy)`` of all polygons together, holes subtracted.

    It may fall outside the shape. NULL for a NULL, empty or zero-area geometry.
    For a whole column prefer :func:`with_centroid`, which computes the sums once.
    """
    g = _col(geom)
    t = _oriented_terms(g)
    ox, oy = _origin(g)
    ok = g.isNotNull() & (F.size(g) > 0) & (t["a2"] != 0)
    cx = F.when(ok, t["mx"] / (t["a2"] * 3.0) + ox)
    cy = F.when(ok, t["my"] / (t["a2"] * 3.0) + oy)
    return cx, cy


def with_centroid(df: DataFrame, geom: str = "geom", x: str = "cx", y: str = "cy") -> DataFrame:
    """Adds the centroid of :func:`centroid` as columns ``x`` and ``y``.

    The origin and the ring sums are projected once per row and then read by
    both coordinates, instead of being recomputed inside every edge term.
    """
    g = F.col(geom)
    ox, oy = _origin(g)
    with_origin = df.withColumn("_c_origin", F.struct(ox.alias("x"), oy.alias("y")))
    o = F.col("_c_origin")
    with_terms = with_origin.withColumn("_c_terms", _oriented_terms(g, o["x"], o["y"]))
    t = F.col("_c_terms")
    ok = g.isNotNull() & (F.size(g) > 0) & (t["a2"] != 0)
    return with_terms.select(
        *[F.col(c) for c in df.columns],
        F.when(ok, t["mx"] / (t["a2"] * 3.0) + o["x"]).alias(x),
        F.when(ok, t["my"] / (t["a2"] * 3.0) + o["y"]).alias(y),
    )


def point_x(point) -> Column:
    p = _col(point)
    return F.when(F.size(p) == 2, F.try_element_at(p, F.lit(1)))


def point_y(point) -> Column:
    p = _col(point)
    return F.when(F.size(p) == 2, F.try_element_at(p, F.lit(2)))


def round_coordinates(geom, digits: int = 9) -> Column:
    """Every coordinate rounded half up to at most ``digits`` decimals."""
    return F.transform(
        _col(geom),
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(ring, lambda v: F.transform(v, lambda c: F.round(c, digits))),
        ),
    )


def geojson_multipolygon(geom, digits: int | None = 9) -> Column:
    """GeoJSON MultiPolygon geometry as a struct (serialise it once, with the feature)."""
    coords = _col(geom) if digits is None else round_coordinates(geom, digits)
    return F.when(
        _col(geom).isNotNull(),
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")),
    )


def geojson_point(x, y, digits: int | None = 9) -> Column:
    """GeoJSON Point geometry as a struct; NULL when either coordinate is NULL."""
    xs, ys = _col(x), _col(y)
    if digits is not None:
        xs, ys = F.round(xs, digits), F.round(ys, digits)
    return F.when(
        _col(x).isNotNull() & _col(y).isNotNull(),
        F.struct(F.lit("Point").alias("type"), F.array(xs, ys).alias("coordinates")),
    )


def ring_count(geom) -> Column:
    return F.aggregate(F.transform(_col(geom), lambda p: F.size(p)), F.lit(0), lambda a, b: a + b)


# JTS-backed functions; call functions.jvm.ensure_functions(spark) first.

def locate_point(geom, x, y) -> Column:
    """2 when the point is in the interior, 1 on an edge or vertex, 0 outside (holes are outside)."""
    return call("gt_locate_point", _col(geom), _col(x), _col(y))


def pack(geom) -> Column:
    """The area as compact binary for repeated point queries (see ``locate_packed``)."""
    return call("gt_pack", _col(geom))


def locate_packed(packed, key, x, y) -> Column:
    """``locate_point`` over a packed area; each area is indexed once per task thread.

    ``key`` is a 64-bit hash of the packed bytes (``F.xxhash64(packed)``), computed
    once per area, under which the indexed area is cached.
    """
    return call("gt_locate_packed", _col(packed), _col(key), _col(x), _col(y))


def intersects(a, b) -> Column:
    return call("gt_intersects", _col(a), _col(b))


def intersection(a, b) -> Column:
    """The region that two areas share; lines and points where they only touch are left out."""
    return call("gt_intersection", _col(a), _col(b))


def union(areas) -> Column:
    """An array of areas as one area without the borders between them."""
    return call("gt_union", _col(areas))


def difference(a, b) -> Column:
    """What ``a`` covers and ``b`` does not. A NULL area covers nothing."""
    return call("gt_difference", _col(a), _col(b))


def symmetric_difference(a, b) -> Column:
    """What just one of two areas covers. A NULL area covers nothing."""
    return call("gt_symmetric_difference", _col(a), _col(b))


def shares_border(a, b) -> Column:
    """Whether two boundaries have a line in common; a common corner is not enough."""
    return call("gt_shares_border", _col(a), _col(b))


def straight_pieces(line, tolerance: float, force: Column) -> Column:
    """A line cut at the vertices that Douglas-Peucker keeps; at least once where ``force`` holds."""
    return call("gt_straight_pieces", _col(line), F.lit(float(tolerance)), force)


def intersection_area(a, b) -> Column:
    return call("gt_intersection_area", _col(a), _col(b))


def distance(geom, x, y) -> Column:
    """Planar distance from an area to a point, 0 on its border and inside; NULL for an empty area."""
    return call("gt_distance", _col(geom), _col(x), _col(y))


def jts_area(geom) -> Column:
    """Planar area as JTS computes it (used where a ratio must match a JTS intersection area)."""
    return call("gt_area", _col(geom))


def simplify_preserve_topology(geom, tolerance: float) -> Column:
    return call("gt_simplify_preserve_topology", _col(geom), F.lit(float(tolerance)))


def reduce_precision(geom, grid: float) -> Column:
    return call("gt_reduce_precision", _col(geom), F.lit(float(grid)))


def is_valid(geom) -> Column:
    return call("gt_is_valid", _col(geom))
