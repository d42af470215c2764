"""Folders of GeoJSON documents, loaded layer by layer.

Each subfolder is a layer with its own attributes, in one or more FeatureCollection documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.plans.layers import TARGET_SRID, store_layer
from geotally.session import fresh_output_dir, saved
from geotally.sources.files import files_by_subfolder
from geotally.sources.json_ranges import RANGE_BYTES, split_documents
from geotally.sources.stored_layers import BOX
from geotally.sources.versions import attempt, finished

FEATURES = "layer string, gid long, code string, n_vertices long, area double"
OWN_COLUMNS = ("gid", "feature_id", "geom", "point", "srid", *BOX)
LOADED = "rejected/_SUCCESS"    # written last


def parse_features(values: DataFrame) -> DataFrame:
    """``document, is_feature, id, geom, point, properties``, and the ``reason`` why a value spoils its document, if any."""
    def member(path: str, kind: str = "string") -> Column:
        return F.try_variant_get("value", f"$.{path}", kind)

    def coordinates(depth: int) -> Column:
        nested = "array<" * depth + "double" + ">" * depth
        return F.from_json("json", f"geometry struct<coordinates:{nested}>")["geometry"]["coordinates"]

    def position(v: Column) -> Column:
        return F.coalesce((F.size(v) >= 2) & F.forall(v, lambda c: c.isNotNull()), F.lit(False))

    def ring(r: Column) -> Column:
        return F.coalesce((F.size(r) >= 4) & F.forall(r, position) & (F.get(r, 0) == F.get(r, F.size(r) - 1)), F.lit(False))

    kind = F.col("kind")
    rows = values.withColumn("value", F.try_parse_json("json")).withColumn("kind", member("geometry.type")).withColumns({
        "geom": F.when(kind == "Polygon", F.array(coordinates(3))).when(kind == "MultiPolygon", coordinates(4)),
        "point": F.when(kind == "Point", coordinates(1)), "properties": member("properties", "map<string,variant>")})
    rings = F.forall("geom", lambda polygon: F.coalesce(F.forall(polygon, ring), F.lit(False)))
    reason = (F.when(F.col("value").isNull(), "not valid JSON").when(~F.col("is_feature"), None)
              .when(~member("type").eqNullSafe("Feature"), "not a Feature")
              .when(member("properties").isNotNull() & F.col("properties").isNull(), "properties are no object")
              .when(member("geometry").isNull(), None)
              .when(kind.isNull() | ~kind.isin("Polygon", "MultiPolygon", "Point"), "unsupported geometry type")
              .when(~F.coalesce(rings, position(F.col("point"))), "malformed coordinates"))
    flat = F.transform(F.filter("geom", lambda p: F.size(p) > 0), lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.slice(v, 1, 2))))
    typed = F.transform_values("properties", lambda _, v: F.struct(F.schema_of_variant(v).alias("kind"), v.try_cast("string").alias("text")))
    return rows.select("document", "is_feature", member("id").alias("id"), flat.alias("geom"), F.slice("point", 1, 2).alias("point"),
                       typed.alias("properties"), reason.alias("reason"))


def _column_type(kinds: set[str]) -> str:
    """The narrowest type that holds all values of an attribute; objects, lists and mixed values are kept as text."""
    kinds = {k.split("(")[0] for k in kinds} - {"VOID"}
    for name, holds in (("boolean", {"BOOLEAN"}), ("long", {"BIGINT"}), ("double", {"BIGINT", "DECIMAL", "DOUBLE"})):
        if kinds and kinds <= holds:
            return name
    return "string"


def layer_table(features: DataFrame) -> DataFrame:
    """One layer's features with a column for each of its attributes.

    A property whose name is taken, in any case of letters, gets ``property_`` before it.
    ``feature_id`` is there if some id is no whole number, ``point`` if some feature is a point.
    """
    gid = F.col("id").try_cast("long")
    named, points = features.agg(F.bool_or(F.col("id").isNotNull() & gid.isNull()), F.bool_or(F.col("point").isNotNull())).first()
    kinds = features.select(F.explode("properties")).groupBy("key").agg(F.collect_set("value.kind")).collect()
    columns, taken = [gid.alias("gid"), *([F.col("id").alias("feature_id")] if named else [])], set(OWN_COLUMNS)
    for key, found in sorted(kinds):
        name = key
        while not name or name.lower() in taken:
            name = f"property_{name}"
        taken.add(name.lower())
        columns.append(F.try_element_at("properties", F.lit(key))["text"].cast(_column_type(set(found))).alias(name))
    return features.select(*columns, "geom", *(["point"] if points else []), F.lit(TARGET_SRID).alias("srid"))


def latest_load(spark: SparkSession, output: str) -> str:
    """The folder of the last complete load: it holds ``stored/<layer>`` and ``rejected``."""
    return max(finished(spark, output, LOADED).items())[1]


def load_geojson_folder(spark: SparkSession, path: str, codes: Mapping[str, str], output: str | None = None,
                        range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Stores every subfolder as its own layer and returns one row per feature.

    ``codes`` names the property that identifies an area, by layer; other layers get a NULL
    ``code``. A document with any fault gives no features and is listed with the reason; the
    others still load. Each load replaces the one before as a whole, see ``latest_load``.
    Features without a polygon have a NULL area.
    """
    out = output or fresh_output_dir(spark, "load_geojson_folder")
    target = attempt(out, max(finished(spark, out, LOADED), default=0) + 1)
    files = spark.createDataFrame(files_by_subfolder(spark, path), "layer string, document string, size long")
    values, broken = split_documents(files, range_bytes)
    parsed = saved(parse_features(values).join(files.drop("size"), "document"), "features")
    rejected = saved(parsed.where("reason is not null").groupBy("document").agg(F.min("reason").alias("reason")).union(broken), "rejected")
    features = parsed.where("is_feature").join(rejected, "document", "left_anti")

    loaded = []
    for (name,) in files.join(rejected, "document", "left_anti").select("layer").distinct().collect():
        stored = spark.read.parquet(store_layer(layer_table(features.where(F.col("layer") == name)), f"{target}/stored/{name}"))
        code = stored[f"`{codes[name]}`"] if codes.get(name) in stored.columns else F.lit(None)
        loaded.append(stored.select(F.lit(name).alias("layer"), "gid", code.cast("string").alias("code"),
                                    F.size(G.vertices("geom")).cast("long").alias("n_vertices"), G.area("geom").alias("area")))
    rejected.join(files, "document").select("layer", "document", "reason").write.parquet(f"{target}/rejected")
    return reduce(DataFrame.unionByName, loaded, spark.createDataFrame([], FEATURES))
