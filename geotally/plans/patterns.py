"""Patterns in eviction filings: hot spots on the map, rates of areas that cut or join block groups, repeated filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions import rates as R
from geotally.functions.jvm import ensure_functions
from geotally.operators import census as C
from geotally.operators import events as E
from geotally.operators.joins import unbounded
from geotally.operators.regions import merge_small_areas
from geotally.operators.spatial import locate_points, neighbours, shared_areas
from geotally.plans.addresses import address_key
from geotally.plans.cases import collapse_cases, split_quarantine
from geotally.plans.evictions import FIRST_YEAR, LAST_YEAR
from geotally.plans.publish import materialise
from geotally.session import fresh_output_dir
from geotally.sources.tables import Tables


def hot_spots(counts: DataFrame, near: DataFrame, key: str) -> DataFrame:
    """Getis-Ord Gi* scores: how far the filings around an area lie from what the whole map would suggest.

    ``counts`` has every area and year with ``n_filings``, ``near`` the neighbours of each
    area, itself included. The score is NULL in a year in which all areas are alike, and
    for an area that neighbours all others.
    """
    n_neighbours = near.groupBy(key).agg(F.count(F.lit(1)).alias("n_neighbours"))
    filed = counts.where("n_filings > 0").withColumnRenamed(key, "neighbour")
    sums = near.join(filed, "neighbour").groupBy(key, "filing_year").agg(F.sum("n_filings").alias("local_sum"))
    years = counts.groupBy("filing_year").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("n_filings").alias("_mean"), F.stddev_pop("n_filings").alias("_spread"),
        (F.min("n_filings") == F.max("n_filings")).alias("_alike"))
    rows = (counts.join(n_neighbours, key).join(sums, [key, "filing_year"], "left").join(years, "filing_year")
            .withColumn("local_sum", F.coalesce("local_sum", F.lit(0)).cast("long")))
    n, k = F.col("_n").cast("double"), F.col("n_neighbours").cast("double")
    score = (F.col("local_sum") - F.col("_mean") * k) / (F.col("_spread") * F.sqrt((n * k - k * k) / (n - 1)))
    return rows.select(key, F.col("filing_year").cast("int").alias("filing_year"), "n_filings", "n_neighbours", "local_sum",
                       F.when(~F.col("_alike") & (k < n), score).alias("z_score"))


def filing_hot_spots(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """A hot-spot score for every block group and year. Neighbours are found once, not once a year."""
    t = Tables(spark, tables_dir)
    areas = t.block_groups.select("gid", "geom")
    counts = E.counts_per_area_year(areas, t.eviction_cases, keys=["gid"], first_year=first_year, last_year=last_year)
    return hot_spots(counts, neighbours(areas, "gid"), "gid")


def shared_out(areas: DataFrame, parts: DataFrame, amount: str, keys: list[str]) -> DataFrame:
    """Each area's share of an amount that is known for ``parts``, by overlapping area.

    Parts with an unknown amount or without any area count nowhere; areas that overlap
    no known part have no row. Both sides carry ``geom``.
    """
    known = parts.where(F.col(amount).isNotNull()).select(amount, F.col("geom").alias("_part"), G.area("geom").alias("_whole")).where("_whole > 0")
    pairs = shared_areas(known, areas.select(*keys, "geom"), left_geom="_part", right_geom="geom")
    return pairs.groupBy(*keys).agg(F.sum(F.col(amount) * F.col("shared_area") / F.col("_whole")).alias(amount))


def block_group_renters(t: Tables) -> DataFrame:
    """``gid, renters``: renter households summed over a block group's census rows, for those that have any row."""
    census = C.block_group_census(t.block_groups.select("gid", *C.TRACT_KEYS, "blkgrpce"), t.tracts, t.housing_census, ["renter_count"])
    return census.groupBy("gid").agg(F.sum("renter_count").alias("renters"))


def apportioned_filing_rates(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR,
                             last_year: int = LAST_YEAR) -> DataFrame:
    """Filings per 100 renter households of council districts and ZIP areas, whose borders cut block groups.

    A block group's renters are shared out by area. Unknown renters stay unknown and do not count as zero.
    """
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    keys = ["layer", "gid"]
    areas = (t.council_districts.select(F.lit("council_districts").alias("layer"), "gid", "geom")
             .union(t.zip_areas.select(F.lit("zip_areas"), "gid", "geom")))
    shares = shared_out(areas, t.block_groups.select("gid", "geom").join(unbounded(block_group_renters(t)), "gid"), "renters", keys)
    counts = E.counts_per_area_year(areas, t.eviction_cases, keys=keys, first_year=first_year, last_year=last_year)
    rate = F.when((F.col("n_filings") == 0) | (F.col("renters") == 0), 0.0).otherwise(100 * F.col("n_filings") / F.col("renters"))
    return counts.join(unbounded(shares), keys, "left").select(
        *keys, F.col("filing_year").cast("int").alias("filing_year"), "n_filings", F.col("renters").cast("double").alias("renters"), rate.alias("filing_rate"))


def stable_rate_areas(spark: SparkSession, tables_dir: str, min_renters: int = 100, output: str | None = None) -> DataFrame:
    """Joins block groups within their county until each area has ``min_renters`` renter households.

    A rate over a handful of households jumps with every case. Returns each block group's
    area, and writes the filings and whole rate per area and year to ``<output>/rates``.
    Unknown renters count as none.
    """
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    out = output or fresh_output_dir(spark, "stable_rate_areas")
    groups = t.block_groups.select("gid", "statefp", "countyfp", "geom").join(block_group_renters(t), "gid", "left").fillna({"renters": 0})
    merged = merge_small_areas(groups, "gid", "renters", min_renters, within=["statefp", "countyfp"])
    members = materialise(spark, merged.toDF("gid", "renters", "area_id", "area_renters"), f"{out}/members")
    counts = E.counts_per_area_year(t.block_groups.select("gid", "geom"), t.eviction_cases, keys=["gid"], first_year=FIRST_YEAR, last_year=LAST_YEAR)
    rates = counts.join(members, "gid").groupBy("area_id", "area_renters", "filing_year").agg(F.sum("n_filings").alias("n_filings"))
    rates.withColumn("filing_rate", R.filing_rate_whole("n_filings", "area_renters")).write.parquet(f"{out}/rates")
    return members


def serial_filings(spark: SparkSession, tables_dir: str, window: int = 365) -> DataFrame:
    """Cases per block group and year that follow another filing at the same address within ``window`` days.

    The look-back runs over the distinct filing days of an address, so an address with very
    many cases is no longer than its calendar.
    """
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    good, _ = split_quarantine(t.eviction_cases)
    cases = collapse_cases(good).where(F.col(E.ADDRESS).isNotNull()).withColumn("address_key", address_key())
    days = cases.groupBy("address_key", "filing_date", "filing_year", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("filing_date").over(Window.partitionBy("address_key").orderBy("filing_date"))
    follows = (days.select("address_key", "filing_date").distinct()
               .select("address_key", "filing_date", (F.datediff("filing_date", before) <= window).alias("follows")))
    places = (days.join(follows, ["address_key", "filing_date"]).groupBy("address_key", "filing_year", "x", "y")
              .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("follows"), F.col("n")).otherwise(0)).alias("n_repeat")))
    located = locate_points(places, t.block_groups.select(F.col("gid").alias("bg_gid"), "geom"))
    by_address = located.groupBy("bg_gid", "filing_year", "address_key").agg(F.sum("n").alias("n"), F.sum("n_repeat").alias("n_repeat"))
    return by_address.groupBy("bg_gid", "filing_year").agg(
        F.sum("n").alias("n_cases"), F.sum("n_repeat").alias("n_repeat"), F.count(F.lit(1)).alias("n_addresses"))
