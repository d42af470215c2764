"""Area-to-area selections: intersection, clipping and share of overlap.

All pairs come from the grid join in :mod:`geotally.operators.spatial`; exact
tests and intersection areas use JTS. Block groups are deduplicated with a
semi-join on their id, so geometry is never shuffled for a GROUP BY.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions import rates as R
from geotally.functions.jvm import ensure_functions
from geotally.operators import census as C
from geotally.operators import keys as K
from geotally.operators.joins import unbounded
from geotally.operators.spatial import intersecting_pairs, shared_areas
from geotally.plans.publish import publish
from geotally.sources import geojson as J
from geotally.sources.tables import Tables

SNAP_GRID = 1e-6
SIMPLIFY_TOLERANCE = 1e-4


def _bg(t: Tables, *cols: str) -> DataFrame:
    return t.block_groups.select(F.col("gid").alias("bg_gid"), *cols, F.col("geom").alias("bg_geom"))


def _districts(t: Tables) -> DataFrame:
    return t.council_districts.select(
        F.col("gid").alias("district_gid"), "district", F.col("geom").alias("d_geom")
    )


def overlap_shares(block_groups: DataFrame, districts: DataFrame) -> DataFrame:
    """Per overlapping (block group, district): ``pct`` = shared area / block-group area · 100.

    Zero-area block groups are left out. Areas are planar, holes subtracted.
    """
    bg = block_groups.withColumn("bg_area", G.jts_area("bg_geom")).where(F.col("bg_area") > 0)
    pairs = shared_areas(bg, districts, left_geom="bg_geom", right_geom="d_geom")
    return pairs.withColumn("pct", F.col("shared_area") / F.col("bg_area") * 100.0)


def snapped_features(rows: DataFrame, id_col: str, props: list[str], geom: str = "geom") -> DataFrame:
    return rows.select(
        id_col,
        J.feature(F.col(id_col), G.geojson_multipolygon(geom),
                  F.struct(*[F.col(c) for c in props])).alias("feature"),
    )


def _geometry_text(geom: str) -> F.Column:
    return F.to_json(G.geojson_multipolygon(geom))


# --- jobs -------------------------------------------------------------------

def filter_intersects(spark: SparkSession, tables_dir: str, countyfp: str = "025") -> DataFrame:
    """Study-county block groups and council districts that share any point."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    bg = _bg(t, "countyfp")
    bg = bg.where(F.col("countyfp") == F.lit(countyfp)).drop("countyfp")
    pairs = intersecting_pairs(bg, _districts(t), left_geom="bg_geom", right_geom="d_geom")
    return pairs.select("bg_gid", "district_gid")


def intersects_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All (block group, ZIP area) pairs whose geometries share at least one point."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    z = t.zip_areas.select(F.col("gid").alias("zip_gid"), "zcta5ce20", F.col("geom").alias("z_geom"))
    pairs = intersecting_pairs(_bg(t), z, left_geom="bg_geom", right_geom="z_geom")
    return pairs.select("bg_gid", "zip_gid", "zcta5ce20")


def clip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area of the shared region of every block group and council district that overlap."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    pairs = shared_areas(_bg(t), _districts(t), left_geom="bg_geom", right_geom="d_geom")
    return pairs.select("bg_gid", "district_gid", "shared_area")


def overlap_join(spark: SparkSession, tables_dir: str, min_pct: float = 20.0) -> DataFrame:
    """(block group, district) pairs where the district covers more than ``min_pct``
    percent of the block group's area (strictly more)."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    shares = overlap_shares(_bg(t), _districts(t))
    return shares.where(F.col("pct") > F.lit(float(min_pct))).select("bg_gid", "district_gid", "pct")


def district_overlap_shares(spark: SparkSession, tables_dir: str, min_pct: float = 20.0) -> DataFrame:
    """Percentage of each block group inside each district it overlaps, and whether it qualifies."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    shares = overlap_shares(_bg(t), _districts(t))
    return shares.select("bg_gid", "district_gid", "district", "pct",
                         (F.col("pct") > F.lit(float(min_pct))).alias("qualifies"))


def zip_block_group_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared area of every overlapping ZIP area and block group, and its share of each side."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    z = t.zip_areas.select(F.col("gid").alias("zip_gid"), "zcta5ce20", F.col("geom").alias("z_geom"))
    z = z.withColumn("zip_area", G.jts_area("z_geom"))
    bg = _bg(t).withColumn("bg_area", G.jts_area("bg_geom"))
    pairs = shared_areas(bg, z, left_geom="bg_geom", right_geom="z_geom")
    return pairs.select(
        "zip_gid", "zcta5ce20", "bg_gid", "shared_area",
        F.least(F.col("shared_area") / F.col("bg_area"), F.lit(1.0)).alias("bg_share"),
        F.least(F.col("shared_area") / F.col("zip_area"), F.lit(1.0)).alias("zip_share"),
    )


def within_districts(t: Tables, min_pct: float = 20.0) -> DataFrame:
    """Block groups more than ``min_pct`` percent inside at least one district, each once."""
    shares = overlap_shares(_bg(t), _districts(t)).where(F.col("pct") > F.lit(float(min_pct)))
    return t.block_groups.join(unbounded(shares.select(F.col("bg_gid").alias("gid"))), "gid", "left_semi")


def block_groups_by_district(spark: SparkSession, tables_dir: str, min_pct: float = 20.0,
                             output: str | None = None) -> DataFrame:
    """Block groups more than ``min_pct`` percent inside at least one district, each once,
    published as snapped features with the short id and empty properties."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    rows = within_districts(t, min_pct).select(
        "gid",
        R.block_group_id("tractce", "blkgrpce", trim_first=False).alias("id"),
        G.reduce_precision("geom", SNAP_GRID).alias("shape"),
    )
    stored = publish(
        spark, "block_groups_by_district", rows,
        lambda s, path: J.write_feature_collection(snapped_features(s, "id", [], "shape"), path,
                                                   single=True, order_by=["id"]),
        None if output is None else output,
    )
    return stored.select("gid", "id", _geometry_text("shape").alias("geometry"))


def county_block_groups(spark: SparkSession, tables_dir: str, countyfp: str = "025",
                        tolerance: float = SIMPLIFY_TOLERANCE, output: str | None = None) -> DataFrame:
    """One county's block groups (every state) simplified per row, as features with empty properties."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    bg = t.block_groups.where(F.col("countyfp") == F.lit(countyfp))
    rows = bg.select(
        "gid",
        R.block_group_id("tractce", "blkgrpce", trim_first=False).alias("id"),
        G.simplify_preserve_topology("geom", tolerance).alias("shape"),
    )
    stored = publish(
        spark, "county_block_groups", rows,
        lambda s, path: J.write_feature_collection(snapped_features(s, "id", [], "shape"), path,
                                                   single=True, order_by=["id"]),
        output,
    )
    return stored.select("gid", "id", _geometry_text("shape").alias("geometry"))


def tenure_features(spark: SparkSession, tables_dir: str, countyfp: str = "025",
                    output: str | None = None) -> DataFrame:
    """One county's block groups with every census column, as snapped features keyed by geoid."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    census_cols = t.housing_census.columns
    bg = t.block_groups.where(F.col("countyfp") == F.lit(countyfp))
    joined = C.block_group_census(bg, t.tracts, t.housing_census)
    rows = joined.select(
        F.col("geoid").alias("id"), *census_cols, G.reduce_precision("geom", SNAP_GRID).alias("shape")
    )
    stored = publish(
        spark, "tenure_features", rows,
        lambda s, path: J.write_feature_collection(snapped_features(s, "id", census_cols, "shape"), path,
                                                   single=True, order_by=["id"]),
        output,
    )
    return stored.select("id", *census_cols)


def _zip_keys(t: Tables, list_name: str) -> DataFrame:
    return K.read_keys(t.key_lists, list_name)


def spatial_semi_join(spark: SparkSession, tables_dir: str, list_name: str = "zips_55") -> DataFrame:
    """Block groups intersecting at least one ZIP area of a key list, each once."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    zips = K.filter_by_keys(t.zip_areas, "zcta5ce20", _zip_keys(t, list_name))
    z = zips.select(F.col("gid").alias("zip_gid"), F.col("geom").alias("z_geom"))
    pairs = intersecting_pairs(_bg(t), z, left_geom="bg_geom", right_geom="z_geom")
    return t.block_groups.join(pairs.select(F.col("bg_gid").alias("gid")), "gid", "left_semi").select("gid", "geoid")


def block_groups_by_zip(spark: SparkSession, tables_dir: str, list_name: str = "zips_55",
                        output: str | None = None) -> DataFrame:
    """Block groups touching any listed ZIP area, each once, as snapped features named by label."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    zips = K.filter_by_keys(t.zip_areas, "zcta5ce20", _zip_keys(t, list_name))
    z = zips.select(F.col("gid").alias("zip_gid"), F.col("geom").alias("z_geom"))
    pairs = intersecting_pairs(_bg(t), z, left_geom="bg_geom", right_geom="z_geom")
    chosen = t.block_groups.join(unbounded(pairs.select(F.col("bg_gid").alias("gid"))), "gid", "left_semi")
    rows = chosen.select(
        F.col("gid").cast("string").alias("id"),
        F.col("namelsad").alias("name"),
        G.reduce_precision("geom", SNAP_GRID).alias("shape"),
    )
    stored = publish(
        spark, "block_groups_by_zip", rows,
        lambda s, path: J.write_feature_collection(snapped_features(s, "id", ["name"], "shape"), path,
                                                   single=True, order_by=["id"]),
        output,
    )
    return stored.select("id", "name", _geometry_text("shape").alias("geometry"))
