"""Polygon layers: measures, validation, storage, reprojection and features."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.functions import geometry as G
from geotally.functions import rates as R
from geotally.functions.jvm import ensure_functions
from geotally.operators.spatial import choose_grid, finite
from geotally.session import fresh_output_dir
from geotally.sources import geojson as J
from geotally.sources.stored_layers import index_files
from geotally.sources.tables import Tables

LAYERS = ("states", "block_groups", "zip_areas", "council_districts")

# The one datum pair treated as the identity: NAD83 (4269) to WGS 84 (4326).
IDENTITY_SOURCES = (4269, 4326)
TARGET_SRID = 4326


def with_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar area of every block group in squared degrees, holes subtracted."""
    t = Tables(spark, tables_dir)
    return t.block_groups.select("gid", G.area("geom").alias("area"))


def centroid_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-weighted centroid of every block group."""
    t = Tables(spark, tables_dir)
    return G.with_centroid(t.block_groups.select("gid", "geom")).select("gid", "cx", "cy")


def with_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ZIP area's geometry as GeoJSON MultiPolygon text (at most nine decimals)."""
    t = Tables(spark, tables_dir)
    return t.zip_areas.select("gid", F.to_json(G.geojson_multipolygon("geom")).alias("geometry"))


def block_group_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short block-group ids, tract trimmed before joining and joined text trimmed after."""
    t = Tables(spark, tables_dir)
    return t.block_groups.select(
        "gid",
        R.block_group_id("tractce", "blkgrpce", trim_first=True).alias("id_trim_first"),
        R.block_group_id("tractce", "blkgrpce", trim_first=False).alias("id_trim_after"),
    )


def filter_county(spark: SparkSession, tables_dir: str, countyfp: str = "025") -> DataFrame:
    """Block groups of one county code in every state."""
    t = Tables(spark, tables_dir)
    return t.block_groups.where(F.col("countyfp") == F.lit(countyfp)).select("gid", "statefp", "countyfp", "geoid")


# --- validation -------------------------------------------------------------

def structure_checks(geom: str = "geom") -> list:
    """Structural checks of a geometry column, NULL for a NULL geometry."""
    g = F.col(geom)
    rings = F.flatten(g)

    def guard(c):
        return F.when(g.isNotNull(), c)

    closed = F.forall(rings, lambda r: (F.size(r) > 0) & (F.element_at(r, 1) == F.element_at(r, -1)))
    long_enough = F.forall(rings, lambda r: F.size(r) >= 4)
    all_finite = F.forall(
        rings, lambda r: F.forall(r, lambda v: (F.size(v) == 2) & F.forall(v, lambda c: finite(c)))
    )
    clockwise = F.size(F.filter(
        g, lambda p: (F.size(p) > 0) & (G.ring_signed_area2(F.element_at(p, 1)) < 0)))
    return [
        guard(F.size(g)).cast("int").alias("n_polygons"),
        guard(F.size(rings)).cast("int").alias("n_rings"),
        guard(F.aggregate(rings, F.lit(0).cast("long"), lambda a, r: a + F.size(r))).alias("n_vertices"),
        guard(closed).alias("all_closed"),
        guard(long_enough).alias("rings_long_enough"),
        guard(all_finite).alias("finite"),
        guard(clockwise).cast("int").alias("n_clockwise_shells"),
    ]


def validate_rows(layer: DataFrame, name: str) -> DataFrame:
    checked = layer.select(F.lit(name).alias("layer"), F.col("gid").cast("long").alias("gid"), "geom",
                           *structure_checks("geom"))
    sound = F.col("all_closed") & F.col("rings_long_enough") & F.col("finite")
    valid = F.when(F.col("geom").isNull(), F.lit(None).cast("boolean")).when(
        sound, G.is_valid("geom")).otherwise(F.lit(False))
    return checked.select("layer", "gid", "n_polygons", "n_rings", "n_vertices", "all_closed",
                          "rings_long_enough", "finite", "n_clockwise_shells", valid.alias("ogc_valid"))


def validate_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural and OGC validity checks for every feature of the four polygon layers."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    out = None
    for name in LAYERS:
        rows = validate_rows(getattr(t, name).select("gid", "geom"), name)
        out = rows if out is None else out.unionByName(rows)
    return out


# --- storage ----------------------------------------------------------------

def spatial_order(df: DataFrame, cell: float) -> DataFrame:
    """Adds ``_place``: the grid cell of each box's centre, numbered along a Z-order curve.

    The binary digits of the cell's column and row alternate in the number, so cells
    with close numbers lie in one compact block and not in a strip across the map.
    """
    def spread(low: str, high: str) -> F.Column:
        at = F.floor((F.col(low) + F.col(high)) / 2 / F.lit(cell)).cast("long") + F.lit(2**30)
        # Read in base 4, the binary digits stand two places apart.
        return F.conv(F.bin(at), 4, 10).cast("decimal(20,0)")

    return df.withColumn("_place", spread("xmin", "xmax") + spread("ymin", "ymax") * 2)


def store_layer(layer: DataFrame, path: str, geom: str = "geom", mode: str = "errorifexists",
                partitions: int | None = None) -> str:
    """Writes a layer with per-feature boxes, range-partitioned and sorted by location.

    Nearby features share files and row groups, and the box around each file is kept
    beside them, so a map window reads only what lies near it.
    """
    boxed = G.with_bbox(layer, geom)
    cell = choose_grid(layer, geom).cell
    keyed = spatial_order(boxed, cell)
    n = partitions or layer.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = keyed.repartitionByRange(int(n), "_place").sortWithinPartitions("_place", "xmin")
    ordered.drop("_place").write.mode(mode).parquet(path)
    index_files(layer.sparkSession, path)
    return path


def write_layer(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Stores the block-group layer with bounding boxes, clustered by location, and reads it back."""
    t = Tables(spark, tables_dir)
    path = output or fresh_output_dir(spark, "write_layer")
    store_layer(t.block_groups, path)
    return spark.read.parquet(path).select("gid", "geoid", "xmin", "ymin", "xmax", "ymax")


def reproject(layer: DataFrame, src: int = 4269, dst: int = 4326) -> tuple[DataFrame, DataFrame]:
    """Splits a layer into (reprojected, rejected) rows.

    Only NAD83 to WGS 84 is supported, and it is treated as the identity:
    coordinates are unchanged and ``srid`` becomes 4326. Rows already in 4326
    pass unchanged; any other or NULL srid is rejected.
    """
    if (src, dst) != (4269, 4326):
        raise ValueError(f"unsupported reprojection {src} -> {dst}; only 4269 -> 4326 is supported")
    ok = F.col("srid").isin(*IDENTITY_SOURCES)
    accepted = layer.where(ok).withColumn("srid", F.lit(TARGET_SRID))
    rejected = layer.where(~ok | F.col("srid").isNull())
    return accepted, rejected


def reproject_layer(spark: SparkSession, tables_dir: str, src: int = 4269, dst: int = 4326,
                    output: str | None = None) -> DataFrame:
    """Block groups reprojected from 4269 to 4326; rows with another srid are written as rejected."""
    t = Tables(spark, tables_dir)
    accepted, rejected = reproject(t.block_groups, src, dst)
    out = output or fresh_output_dir(spark, "reproject_layer")
    rejected.withColumn("reason", F.lit("unsupported srid")).write.mode("overwrite").parquet(f"{out}/rejected")
    return accepted.select("gid", "geom", "srid")


# --- layer metadata ---------------------------------------------------------

_EPSG = re.compile(r"urn:ogc:def:crs:EPSG::(\d+)")


def _srid_of(xml: str | None) -> int | None:
    import xml.etree.ElementTree as ET

    if xml is None:
        return None
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    for ident in root.iter():
        if not ident.tag.endswith("}referenceSystemIdentifier") and ident.tag != "referenceSystemIdentifier":
            continue
        for code in ident.iter():
            if code.tag.endswith("}code") or code.tag == "code":
                m = _EPSG.search("".join(code.itertext()))
                if m:
                    return int(m.group(1))
    return None


@F.pandas_udf(T.IntegerType())
def srid_from_metadata(xml: pd.Series) -> pd.Series:
    """EPSG code of the ``gmd:code`` under ``gmd:referenceSystemIdentifier``; NULL when
    absent or when the document is not well-formed XML."""
    return pd.Series([_srid_of(x) for x in xml], dtype="Int32")


def detect_srid_rows(layer_files: DataFrame) -> DataFrame:
    layer = F.regexp_extract(F.col("path"), r"([^/]+)\.shp\.iso\.xml$", 1)
    return layer_files.select("path", layer.alias("layer"), srid_from_metadata("xml").alias("srid"))


def detect_srid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each layer metadata document's EPSG code from its reference-system identifier."""
    t = Tables(spark, tables_dir)
    return detect_srid_rows(t.layer_files)


def ingest_layer(spark: SparkSession, layer: DataFrame, name: str, out: str, misplaced: DataFrame | None = None) -> DataFrame:
    """Checks one layer, stores its good rows (reprojected to 4326, boxed, clustered by
    location) under ``out/stored/name`` and its bad rows with a reason under
    ``out/quarantine/name``; returns one status row per feature.

    ``misplaced`` names in ``gid`` the features whose SRID their metadata contradicts.
    Both outputs are replaced, so rerunning never duplicates rows.
    """
    checks = layer.select("*", *structure_checks("geom"))
    if misplaced is None:
        checks = checks.withColumn("_misplaced", F.lit(None).cast("boolean"))
    else:
        checks = checks.join(misplaced.select("gid", F.lit(True).alias("_misplaced")).distinct(), "gid", "left")
    reason = (
        F.when(F.col("geom").isNull(), F.lit("null geometry"))
        .when(F.col("srid").isNull() | ~F.col("srid").isin(*IDENTITY_SOURCES), F.lit("unsupported srid"))
        .when(~F.col("all_closed"), F.lit("ring not closed"))
        .when(~F.col("rings_long_enough"), F.lit("ring with fewer than four vertices"))
        .when(F.col("_misplaced"), F.lit("srid differs from metadata"))
    )
    checks.withColumn("reason", reason).write.mode("overwrite").parquet(f"{out}/_checked/{name}")
    flagged = spark.read.parquet(f"{out}/_checked/{name}")
    good = flagged.where(F.col("reason").isNull()).select(*layer.columns).withColumn("srid", F.lit(TARGET_SRID))
    bad = flagged.where(F.col("reason").isNotNull()).select(*layer.columns, "reason")
    store_layer(good, f"{out}/stored/{name}", mode="overwrite")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
    xmin, ymin, xmax, ymax = G.bbox("geom")
    return flagged.select(
        F.lit(name).alias("layer"), F.col("gid").cast("long").alias("gid"),
        F.when(F.col("reason").isNull(), "stored").otherwise("quarantined").alias("status"),
        F.when(F.col("reason").isNull(), F.lit(TARGET_SRID)).alias("srid"),
        xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax"),
    )


def load_layers(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Ingests the four polygon layers: checks, reprojects to 4326, adds boxes, stores each
    layer clustered by location and quarantines bad rows with a reason.

    The sources of each layer, with the EPSG codes from their metadata documents, are
    stored beside the layers. A row whose SRID differs from its document's goes to quarantine.
    Outputs are replaced on every run, so rerunning never duplicates rows.
    """
    from geotally.plans import provenance

    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    out = output or fresh_output_dir(spark, "load_layers")
    provenance.documented_sources(t.layer_sources, t.layer_files).write.mode("overwrite").partitionBy("layer").parquet(f"{out}/metadata")
    sources = spark.read.parquet(f"{out}/metadata")
    misplaced = provenance.with_sources(provenance.layer_rows(t), sources).where(provenance.disagrees())
    reports = [ingest_layer(spark, getattr(t, name), name, out, misplaced.where(F.col("layer") == name)) for name in LAYERS]
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def load_shapefiles(spark: SparkSession, path: str, srid: int, output: str | None = None,
                    encoding: str | None = None) -> DataFrame:
    """Ingests a shapefile, or every shapefile of a folder, as stored layers.

    Each file becomes one layer named after the file, with the SRID given (the
    code found by :func:`detect_srid` for its metadata document), and goes
    through the same checks, reprojection, storage and quarantine as
    :func:`load_layers`.
    """
    from geotally.sources.shapefile import read_shapefile

    ensure_functions(spark)
    out = output or fresh_output_dir(spark, "load_shapefiles")
    # The files are parsed once, into a table partitioned by layer; each layer is then
    # ingested from its own partition folder.
    raw = f"{out}/_raw"
    read_shapefile(spark, path, encoding=encoding, srid=srid).write.mode("overwrite").partitionBy("layer").parquet(raw)
    shapes = spark.read.parquet(raw)
    names = [r["layer"] for r in shapes.select("layer").distinct().orderBy("layer").collect()]
    reports = [ingest_layer(spark, shapes.where(F.col("layer") == name).drop("layer"), name, out)
               for name in names]
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


# --- features ---------------------------------------------------------------

PROPERTY_COLS = ["geoid", "countyfp", "tractce", "blkgrpce", "namelsad", "aland", "awater"]


def block_group_features(block_groups: DataFrame, props: list[str]) -> DataFrame:
    return block_groups.select(
        F.col("gid").cast("string").alias("id"),
        J.feature(F.col("gid").cast("string"), G.geojson_multipolygon("geom"),
                  F.struct(*[F.col(c) for c in props])).alias("feature"),
    )


def to_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One GeoJSON Feature per block group, parsed back into its parts."""
    t = Tables(spark, tables_dir)
    feats = block_group_features(t.block_groups, PROPERTY_COLS)
    schema = ("type string, id string, geometry struct<type:string,coordinates:string>, properties "
              "struct<geoid:string,countyfp:string,tractce:string,blkgrpce:string,namelsad:string,"
              "aland:bigint,awater:bigint>")
    parsed = feats.select(F.from_json("feature", schema).alias("f"))
    return parsed.select("f.id", *[F.col(f"f.properties.{c}").alias(c) for c in PROPERTY_COLS])


def collect_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One FeatureCollection document per county, features ordered by id as text.

    Each county's features are gathered into one value because the output is
    one document per county; a county's block groups are a bounded set.
    """
    t = Tables(spark, tables_dir)
    feats = t.block_groups.select(
        "statefp", "countyfp",
        F.struct(
            F.col("gid").cast("string").alias("id"),
            J.feature(F.col("gid").cast("string"), G.geojson_multipolygon("geom"),
                      F.struct("geoid")).alias("json"),
        ).alias("f"),
    )
    grouped = feats.groupBy("statefp", "countyfp").agg(F.array_sort(F.collect_list("f")).alias("fs"))
    return grouped.select(
        "statefp", "countyfp",
        F.size("fs").cast("long").alias("n_features"),
        F.transform("fs", lambda f: f["id"]).alias("ids"),
        F.concat(F.lit(J.COLLECTION_HEADER), F.array_join(F.transform("fs", lambda f: f["json"]), ","),
                 F.lit(J.COLLECTION_FOOTER)).alias("collection"),
    )


def write_feature_collection(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publishes every block group as a feature in one FeatureCollection document per
    partition, then returns the features parsed back from all documents."""
    t = Tables(spark, tables_dir)
    path = output or fresh_output_dir(spark, "write_feature_collection")
    J.write_feature_collection(block_group_features(t.block_groups, ["geoid", "namelsad"]), path)
    back = J.read_features(spark, path)
    props = F.from_json("properties", "geoid string, namelsad string")
    return back.select("id", props["geoid"].alias("geoid"), props["namelsad"].alias("namelsad"), "geometry")


# Reference SQL (DuckDB, tables registered as views under their names).

BLOCK_GROUP_ID_SQL = """
SELECT gid, ltrim(tractce, '0') || blkgrpce AS id_trim_first,
       ltrim(tractce || blkgrpce, '0') AS id_trim_after
FROM block_groups
"""

FILTER_COUNTY_SQL = """
SELECT gid, statefp, countyfp, geoid FROM block_groups WHERE countyfp = '025'
"""

WRITE_LAYER_SQL = """
SELECT gid, geoid,
       list_min([v[1] FOR v IN flatten(flatten(geom))]) AS xmin,
       list_min([v[2] FOR v IN flatten(flatten(geom))]) AS ymin,
       list_max([v[1] FOR v IN flatten(flatten(geom))]) AS xmax,
       list_max([v[2] FOR v IN flatten(flatten(geom))]) AS ymax
FROM block_groups
"""

REPROJECT_LAYER_SQL = """
SELECT gid, geom, 4326 AS srid FROM block_groups WHERE srid IN (4269, 4326)
"""

TO_FEATURES_SQL = """
SELECT CAST(gid AS VARCHAR) AS id, geoid, countyfp, tractce, blkgrpce, namelsad, aland, awater
FROM block_groups
"""
