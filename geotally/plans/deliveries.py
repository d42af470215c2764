"""Folders of delivered shapefiles, loaded layer by layer.

Each shapefile has its own attributes and a metadata document ``<name>.shp.iso.xml``
that states its SRID. A layer is stored with just its own columns.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions.jvm import ensure_functions
from geotally.plans.layers import IDENTITY_SOURCES, TARGET_SRID, srid_from_metadata, store_layer
from geotally.session import fresh_output_dir
from geotally.sources.shapefile import list_shapefiles, read_shapefile

METADATA = ".shp.iso.xml"
# Arrow tables reach Spark as they are; lists of rows would start more Python workers on every executor.
FEATURES = pa.schema({"layer": pa.string(), "gid": pa.int64(), "code": pa.string(), "source_srid": pa.int32(), "srid": pa.int32(),
                      "area": pa.float64()})
REJECTED = pa.schema({"layer": pa.string(), "srid": pa.int32(), "reason": pa.string()})


def documented_srids(spark: SparkSession, path: str) -> dict[str, int | None]:
    """SRID by layer name from the metadata documents of a folder. The documents are parsed by Spark."""
    documents = spark.read.text(path, wholetext=True, pathGlobFilter=f"*{METADATA}")
    found = documents.select(F.col("_metadata.file_name").alias("name"), srid_from_metadata("value").alias("srid")).collect()
    return {r["name"].removesuffix(METADATA): r["srid"] for r in found}


def load_shapefile_folder(spark: SparkSession, path: str, codes: Mapping[str, str], output: str | None = None) -> DataFrame:
    """Stores every layer of a folder as its own table and returns one row per feature.

    ``codes`` names the attribute that identifies an area, by layer; other layers get a
    NULL ``code``. Tables go to ``<output>/stored/<layer>``, reprojected to 4326, and
    replace those of an earlier load. A layer whose metadata document is missing, or
    states no SRID or one that cannot be converted, is not loaded; ``<output>/rejected``
    lists it with the reason. Features without a shape are kept, with a NULL area.
    """
    ensure_functions(spark)
    out = output or fresh_output_dir(spark, "load_shapefile_folder")
    srids = documented_srids(spark, path)
    loaded, rejected = [], []
    for file in list_shapefiles(path):
        name = os.path.basename(file)[: -len(".shp")]
        srid = srids.get(name)
        if srid not in IDENTITY_SOURCES:
            rejected.append({"layer": name, "srid": srid, "reason": "no srid in its metadata" if srid is None else "unsupported srid"})
            continue
        layer = read_shapefile(spark, file, srid=TARGET_SRID).drop("layer")
        stored = spark.read.parquet(store_layer(layer, f"{out}/stored/{name}", mode="overwrite"))
        code = F.col(codes[name]).cast("string") if name in codes else F.lit(None).cast("string")
        area = F.when(F.size("geom") > 0, G.area("geom"))
        loaded.append(stored.select(F.lit(name).alias("layer"), "gid", code.alias("code"), F.lit(srid).alias("source_srid"), "srid", area.alias("area")))
    spark.createDataFrame(pa.Table.from_pylist(rejected, REJECTED)).write.mode("overwrite").parquet(f"{out}/rejected")
    return reduce(DataFrame.unionByName, loaded, spark.createDataFrame(FEATURES.empty_table()))
