"""Layer-level operators: read a stored layer, simplify or snap its geometry.

Each returns a DataFrame with the same columns as its input; the geometry
column is replaced in place. Simplification and snapping run per row in the
JVM (JTS), inside the same stage as the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions.jvm import ensure_functions


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """A stored layer or attribute table (Parquet); filters and projections reach the scan."""
    return spark.read.parquet(path)


def simplify_layer(layer: DataFrame, tolerance: float = 1e-4, geom: str = "geom") -> DataFrame:
    """Douglas-Peucker simplification that keeps every shape valid, one feature at a time.

    Neighbours are simplified independently, so shared borders may open small gaps.
    """
    ensure_functions(layer.sparkSession)
    return layer.withColumn(geom, G.simplify_preserve_topology(F.col(geom), tolerance))


def snap_layer(layer: DataFrame, grid: float = 1e-6, geom: str = "geom") -> DataFrame:
    """Snaps coordinates to a grid and repairs the result, so it stays a valid multipolygon;
    slivers thinner than the grid vanish."""
    ensure_functions(layer.sparkSession)
    return layer.withColumn(geom, G.reduce_precision(F.col(geom), grid))
