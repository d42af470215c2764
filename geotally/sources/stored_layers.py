"""Stored layers: Parquet folders in which each file covers its own part of the map.

Beside its rows a layer keeps the box around each of its files. A map window then
opens only the files near it, and Parquet's statistics on the features' boxes skip
most row groups of those.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions.jvm import ensure_functions

BOX = ("xmin", "ymin", "xmax", "ymax")


class Window(NamedTuple):
    """A closed rectangle on the map, in the layers' own coordinates."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def meets_box(self) -> Column:
        """Whether a box ``xmin, ymin, xmax, ymax`` shares a point with the window."""
        return ((F.col("xmin") <= self.xmax) & (F.col("xmax") >= self.xmin)
                & (F.col("ymin") <= self.ymax) & (F.col("ymax") >= self.ymin))

    def shape(self) -> Column:
        corners = [(self.xmin, self.ymin), (self.xmin, self.ymax), (self.xmax, self.ymax), (self.xmax, self.ymin), (self.xmin, self.ymin)]
        ring = F.array(*[F.array(F.lit(float(x)), F.lit(float(y))) for x, y in corners])
        return F.array(F.array(ring))


def index_files(spark: SparkSession, path: str) -> None:
    """Stores the box around each file of a layer. Only box columns are read."""
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        *[(F.min if c in BOX[:2] else F.max)(c).alias(c) for c in BOX])
    files.write.mode("overwrite").parquet(f"{path}/_boxes")


def read_window(spark: SparkSession, path: str, window: Window, geom: str = "geom") -> DataFrame:
    """The features of a stored layer that share at least one point with the window, whole.

    A feature that has the window inside a hole is left out, as are empty geometries.
    The driver learns the names of the files near the window, nothing else.
    """
    ensure_functions(spark)
    names = spark.read.parquet(f"{path}/_boxes").where(window.meets_box()).select("file").collect()
    layer = spark.read.parquet(path)
    if not names:
        return layer.where(F.lit(False))
    near = spark.read.schema(layer.schema).parquet(*[f"{path}/{r.file}" for r in names])
    return near.where(window.meets_box()).where(G.intersects(F.col(geom), window.shape()))
