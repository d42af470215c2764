"""Map windows: what a web map has to draw for the rectangle on its screen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.plans.layers import LAYERS, store_layer
from geotally.plans.publish import publish
from geotally.session import fresh_output_dir
from geotally.sources import geojson as J
from geotally.sources.stored_layers import BOX, Window, read_window
from geotally.sources.tables import Tables

SHOWN = Window(-123.8, 25.6, -123.2, 25.9)


def features_in_window(spark: SparkSession, stored: str, window: Window) -> DataFrame:
    """``layer, gid``, box and GeoJSON ``feature`` from the stored layers under a folder.

    Each layer keeps its own attributes as properties.
    """
    found = []
    for name in LAYERS:
        layer = read_window(spark, f"{stored}/{name}", window)
        properties = [F.col(c) for c in layer.columns if c not in ("gid", "geom", *BOX)]
        feature = J.feature(F.col("gid").cast("string"), G.geojson_multipolygon("geom"), F.struct(F.lit(name).alias("layer"), *properties))
        found.append(layer.select(F.lit(name).alias("layer"), F.col("gid").cast("long").alias("gid"), *BOX, feature.alias("feature")))
    return reduce(DataFrame.unionByName, found)


def window_features(spark: SparkSession, tables_dir: str, window: Window = SHOWN, output: str | None = None) -> DataFrame:
    """Stores the four polygon layers, then selects and publishes what one map window shows of them."""
    t = Tables(spark, tables_dir)
    out = output or fresh_output_dir(spark, "window_features")
    for name in LAYERS:
        store_layer(getattr(t, name), f"{out}/stored/{name}")
    rows = publish(
        spark, "window_features", features_in_window(spark, f"{out}/stored", window),
        lambda s, path: J.write_feature_collection(s, path, single=True, order_by=["layer", "gid"]), f"{out}/window")
    return rows.select("layer", "gid", *BOX)
