"""Checks on a layer before it is used or replaced: what a new release changes, and where areas fail to tile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions.jvm import ensure_functions
from geotally.operators.coverage import gaps, overlaps
from geotally.session import saved
from geotally.sources.tables import Tables

TILING_LAYERS = ("block_groups", "zip_areas")


def compare_releases(old: DataFrame, new: DataFrame, code: str = "code") -> DataFrame:
    """``old_code, new_code, status, changed_area``: how a new release of a layer differs from the old one.

    Rows with equal codes are ``same`` or ``reshaped``. Of the rest, rows that cover the same points
    are ``renamed``, whatever the direction, start or number of their vertices; what is left was
    ``removed`` or ``added``. ``changed_area`` is what just one of the two shapes covers.
    A NULL code equals no other, and a NULL shape covers nothing.

    Shapes that cover the same points have the same box, so renamed areas are found by an equi-join.
    """
    ensure_functions(old.sparkSession)

    def release(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(code).cast("string").alias(f"{name}_code"), F.coalesce("geom", F.array()).alias(f"{name}_geom"))

    def report(rows: DataFrame, status: Column, changed: Column) -> DataFrame:
        return rows.select("old_code", "new_code", status.alias("status"), changed.alias("changed_area"))

    change = G.symmetric_difference("old_geom", "new_geom")
    matched = F.col("old_geom").isNotNull() & F.col("new_geom").isNotNull()
    joined = release(old, "old").join(release(new, "new"), F.col("old_code") == F.col("new_code"), "full")
    by_code = saved(joined.select("old_code", "new_code", F.when(matched, change).alias("change"),
                                  *[F.when(~matched, F.col(c)).alias(c) for c in ("old_geom", "new_geom")]), "releases")

    def left_over(name: str) -> DataFrame:
        geom = f"{name}_geom"
        return by_code.where(F.col(geom).isNotNull()).select(f"{name}_code", geom, F.array(*G.bbox(geom)).alias("box"))

    renamed = saved(left_over("old").join(left_over("new"), "box").where(F.size(change) == 0), "renamed")

    def alone(name: str, missing: str, status: str) -> DataFrame:
        same = [F.col(f"rest.{name}_{c}").eqNullSafe(F.col(f"renamed.{name}_{c}")) for c in ("code", "geom")]
        rest = left_over(name).alias("rest").join(renamed.alias("renamed"), same, "left_anti")
        return report(rest.withColumn(f"{missing}_code", F.lit(None).cast("string")), F.lit(status), G.area(f"{name}_geom"))

    return (report(by_code.where("change is not null"), F.when(F.size("change") == 0, "same").otherwise("reshaped"), G.area("change"))
            .union(report(renamed, F.lit("renamed"), F.lit(0.0)))
            .union(alone("old", "new", "removed")).union(alone("new", "old", "added")))


def tiling_faults(layer: DataFrame, regions: DataFrame) -> DataFrame:
    """``kind, gid, other_gid, area`` and the box of each gap inside a region and of each overlap of two areas.

    A gap has its region's ``gid``. Cases in a gap count for no area, those in an overlap for two.
    """
    found = (gaps(layer, regions).select(F.lit("gap").alias("kind"), "gid", F.lit(None).cast("long").alias("other_gid"), "geom")
             .union(overlaps(layer).select(F.lit("overlap"), "gid", "other_gid", "geom")))
    return G.with_bbox(found.withColumn("area", G.area("geom"))).drop("geom")


def layer_gaps_and_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the block groups and the ZIP areas, each by themselves, leave a gap in a state or overlap."""
    t = Tables(spark, tables_dir)
    first, second = (tiling_faults(getattr(t, name), t.states).select(F.lit(name).alias("layer"), "*") for name in TILING_LAYERS)
    return first.union(second)
