"""The spines of the rate jobs: every block group of an area once per year, whether or not anything was filed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import rates as R
from geotally.functions.jvm import ensure_functions
from geotally.operators.events import year_spine
from geotally.plans.evictions import FIRST_YEAR, LAST_YEAR
from geotally.plans.overlay import within_districts
from geotally.session import fresh_output_dir
from geotally.sources.tables import Tables


def build_year_spines(spark: SparkSession, tables_dir: str, countyfp: str = "025", first_year: int = FIRST_YEAR,
                      last_year: int = LAST_YEAR, output: str | None = None) -> DataFrame:
    """Stores the spine of a county and that of the city its council districts cover.

    The tables ``county_years`` and ``city_years`` hold ``gid`` as text, ``block_group_name, filing_year``
    and the unchanged shape, and replace those of an earlier run. Returns both spines without shapes.
    """
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    out = output or fresh_output_dir(spark, "build_year_spines")
    chosen = {"county_years": t.block_groups.where(F.col("countyfp") == F.lit(countyfp)), "city_years": within_districts(t)}
    for name, block_groups in chosen.items():
        areas = block_groups.select(F.col("gid").cast("string").alias("gid"), "geom",
                                    R.block_group_id("tractce", "blkgrpce", trim_first=True).alias("block_group_name"))
        year_spine(areas, ["gid", "block_group_name", "geom"], first_year, last_year).select(
            "gid", "block_group_name", "filing_year", "geom").write.mode("overwrite").parquet(f"{out}/{name}")
    return reduce(DataFrame.union, [
        spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("spine"), "gid", "block_group_name", "filing_year") for name in chosen])
