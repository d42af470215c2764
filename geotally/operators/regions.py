"""Merges small areas into their neighbours until each region is large enough."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.operators.graph import connected_components
from geotally.operators.spatial import choose_grid, polygon_pairs
from geotally.session import saved


def _merge_cluster(links: pd.DataFrame, least: int) -> pd.DataFrame:
    """``id, region`` for the areas of one cluster, from links ``a, size_a, b, size_b``."""
    size, beside, merged_into = {}, defaultdict(set), {}
    for a, size_a, b, size_b in zip(*(links[c].tolist() for c in ("a", "size_a", "b", "size_b")), strict=True):
        size[a], size[b] = size_a, size_b
        beside[a].add(b)
        beside[b].add(a)
    waiting = sorted((n, i) for i, n in size.items() if n < least)
    while waiting:
        n, small = heapq.heappop(waiting)
        if small in merged_into or n != size[small] or not beside[small]:
            continue
        stays, goes = sorted((small, min(beside[small], key=lambda i: (size[i], i))))
        merged_into[goes] = stays
        size[stays] += size[goes]
        for other in beside.pop(goes):
            beside[other].discard(goes)
            if other != stays:
                beside[other].add(stays)
                beside[stays].add(other)
        if size[stays] < least:
            heapq.heappush(waiting, (size[stays], stays))
    region = {}
    for i in sorted(size):
        region[i] = region[merged_into[i]] if i in merged_into else i
    return pd.DataFrame({"id": list(region), "region": list(region.values())})


def merge_small_areas(areas: DataFrame, key: str, size: str, least: int, within: Sequence[str] = ()) -> DataFrame:
    """``<key>, <size>, region, region_size`` for every area; a region is named by its smallest key.

    The smallest region under ``least`` is merged with its smallest neighbour, again and again; ties go
    to the smaller name. Neighbours share a line of border and the values of ``within``.
    Only a region without neighbours stays too small.

    Only borders of small areas ever decide a merge. They fall into clusters that cannot
    affect each other, so each cluster is merged by itself, from keys and sizes alone.
    """
    def side(x: str) -> DataFrame:
        return areas.select(F.col(key).alias(x), F.col(size).alias(f"size_{x}"), F.struct(F.lit(0), *within).alias(f"in_{x}"),
                            F.col("geom").alias(f"geom_{x}"))

    near = polygon_pairs(side("a").where(F.col("size_a") < least), side("b"), left_geom="geom_a", right_geom="geom_b", grid=choose_grid(areas))
    once = (F.col("a") < F.col("b")) | (F.col("size_b") >= least)
    links = saved(near.where(once & (F.col("in_a") == F.col("in_b"))).where(G.shares_border("geom_a", "geom_b"))
                  .select("a", "size_a", "b", "size_b"), "borders")
    clusters = connected_components(links.select("a", "b")).withColumnRenamed("id", "a")
    merged = links.join(clusters, "a").groupBy("component").applyInPandas(lambda rows: _merge_cluster(rows, least), "id long, region long")
    members = saved(areas.select(key, size).join(merged.withColumnRenamed("id", key), key, "left")
                    .withColumn("region", F.coalesce("region", key)), "regions")
    totals = members.groupBy("region").agg(F.sum(size).alias("region_size"))
    return members.join(totals, "region").select(key, size, "region", "region_size")
