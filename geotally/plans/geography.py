"""The case table for dashboards: every eviction case with the areas that hold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.jvm import ensure_functions
from geotally.operators.spatial import locate_points
from geotally.plans.cases import ingest_eviction_cases
from geotally.plans.publish import publish
from geotally.session import fresh_output_dir
from geotally.sources.tables import Tables

# Layer, its identifying attribute, and the column that the case table gives it.
AREAS = (("states", "stusps", "stusps"), ("block_groups", "geoid", "bg_geoid"),
         ("zip_areas", "zcta5ce20", "zcta5ce20"), ("council_districts", "district", "district"))


def with_areas(places: DataFrame, t: Tables) -> DataFrame:
    """Distinct points ``x, y`` with one column for each layer: the area that strictly contains the point, or NULL.

    Of several areas of one layer the one with the smallest gid counts.
    """
    for layer, code, column in AREAS:
        areas = getattr(t, layer).select("gid", F.col(code).alias(column), "geom")
        found = locate_points(places.select("x", "y"), areas).groupBy("x", "y").agg(F.min_by(column, "gid").alias(column))
        places = places.join(found, ["x", "y"], "left")
    return places


def case_geography_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One row per case with its state, block group, ZIP area and council district.

    Each place is looked up once, however many cases it has. Cases without a usable point are kept, with NULLs.
    """
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    out = output or fresh_output_dir(spark, "case_geography_table")
    cases = ingest_eviction_cases(spark, tables_dir, f"{out}/ingest").select("case_no", "filing_date", "x", "y")
    placed = cases.where("x is not null and y is not null")
    columns = [column for _, _, column in AREAS]
    found = placed.join(with_areas(placed.select("x", "y").distinct(), t), ["x", "y"], "left").select("case_no", "filing_date", *columns)
    without = cases.where("x is null or y is null").select(
        "case_no", "filing_date", *[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in columns])
    return publish(spark, "case_geography_table", found.union(without), None, f"{out}/table")
