"""Where a layer fails to tile its regions: areas that overlap, and gaps that no area covers."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions.jvm import ensure_functions
from geotally.operators.joins import unbounded
from geotally.operators.spatial import choose_grid, pairs_within, polygon_pairs
from geotally.session import saved

TILE = 16   # widths of a usual area in a tile
JOINED = 8  # tiles along each side of the next larger tile


def overlaps(layer: DataFrame, key: str = "gid") -> DataFrame:
    """``<key>, other_<key>, geom``: the region that two areas have in common, once for each pair."""
    pairs = pairs_within(layer.select(key, "geom"), key)
    # Exploded, or the filter would move into the join and intersect every pair there a second time.
    shared = F.explode(F.array(G.intersection("geom", "other_geom")))
    return pairs.select(key, f"other_{key}", shared.alias("geom")).where(F.size("geom") > 0)


def _corners(width: float) -> list[Column]:
    return [F.lit(width) * c for c in (F.col("_i"), F.col("_j"), F.col("_i") + 1, F.col("_j") + 1)]


def _polygons(tiles: DataFrame, key: str, shape: Column) -> DataFrame:
    return tiles.select(key, "_i", "_j", F.explode(shape).alias("_polygon")).select(key, "_i", "_j", F.array("_polygon").alias("geom"))


def gaps(layer: DataFrame, regions: DataFrame, key: str = "gid", tile: float | None = None) -> DataFrame:
    """``<key>, geom``: each connected part of a region that no area of the layer covers.

    Regions are worked on in square tiles, so no task sees more than a neighbourhood's areas.
    A gap that stays clear of its tile's edge is finished. The others are merged in ever larger
    tiles, which see nothing but the outlines of those gaps. Areas are subtracted whole and
    only the rest is cut to the tile, so cutting leaves no slivers between neighbours.
    Parts that touch at single points are separate gaps. The width of a ``tile`` does not change the result.
    """
    ensure_functions(layer.sparkSession)
    areas = layer.select(F.col("geom").alias("_area"))
    boxes = G.with_bbox(regions.select(key, "geom")).drop("geom")
    widest = boxes.agg(F.max(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")))).first()[0] or 0.0
    # A power of two, so that the edges of tiles are exact numbers at every size.
    width = 2.0 ** round(math.log2(tile or TILE * choose_grid(layer).cell))

    def numbers(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / width), F.floor(F.col(high) / width)))

    tiles = (boxes.withColumn("_i", numbers("xmin", "xmax")).withColumn("_j", numbers("ymin", "ymax"))
             .select(key, "_i", "_j", G.rectangle(*_corners(width)).alias("_tile")))
    near = (polygon_pairs(tiles, areas, left_geom="_tile", right_geom="_area")
            .groupBy(key, "_i", "_j").agg(F.collect_list("_area").alias("_areas")))
    filled = tiles.repartition(key, "_i", "_j").join(unbounded(near), [key, "_i", "_j"], "left").join(regions.select(key, "geom"), key)
    pieces = _polygons(filled, key, G.intersection(G.difference("geom", G.union("_areas")), "_tile"))

    finished = []
    while width * JOINED < widest:
        pieces = saved(pieces, "gap-pieces")
        (x0, y0, x1, y1), (xmin, ymin, xmax, ymax) = _corners(width), G.bbox("geom")
        clear = (xmin > x0) & (ymin > y0) & (xmax < x1) & (ymax < y1)
        finished.append(pieces.where(clear))
        larger = pieces.where(~clear).groupBy(key, *[F.floor(F.col(c) / JOINED).alias(c) for c in ("_i", "_j")])
        pieces = _polygons(larger.agg(F.collect_list("geom").alias("_open")), key, G.union("_open"))
        width *= JOINED
    whole = pieces.groupBy(key).agg(F.min("_i").alias("_i"), F.min("_j").alias("_j"), F.collect_list("geom").alias("_open"))
    return reduce(DataFrame.union, finished, _polygons(whole, key, G.union("_open"))).select(key, "geom")
