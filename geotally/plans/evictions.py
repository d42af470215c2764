"""Eviction filings per area and year: counts, rates, published tables and maps.

Every job here reads the case table whole. Case points are located in areas by
the grid join in :mod:`geotally.operators.spatial` after pre-aggregating cases
per distinct point and year, so the hot address costs one test per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions import rates as R
from geotally.operators import census as C
from geotally.operators import events as E
from geotally.operators.joins import may_be_among, unbounded
from geotally.operators.nearest import nearest_areas
from geotally.operators.spatial import locate_points
from geotally.plans.publish import publish
from geotally.session import saved, work_dir
from geotally.sources import geojson as J
from geotally.sources.tables import Tables

FIRST_YEAR = 2016
LAST_YEAR = 2023


# --- building blocks over DataFrames ---------------------------------------

def spine_census(spine: DataFrame, block_groups: DataFrame, tracts: DataFrame,
                 census: DataFrame) -> DataFrame:
    """Spine rows joined to their block group (text gid = numeric gid as text),
    its tract and every matching census row; rows without a match drop out."""
    bg = block_groups.select(
        F.col("gid").cast("string").alias("gid"), "statefp", "countyfp", "tractce", "blkgrpce"
    )
    s = spine.select("gid", "filing_year", "block_group_name")
    joined = s.join(unbounded(bg), "gid", "inner")
    return C.join_census(C.join_tracts(joined, tracts), census, ["owner_count", "renter_count"])


def rate_rows(spine: DataFrame, cases: DataFrame, block_groups: DataFrame, tracts: DataFrame,
              census: DataFrame) -> DataFrame:
    """Per spine row and census match: gid, filing_year, block_group_name, n_filings,
    owner_count, renter_count."""
    counts = E.count_events(spine, cases)
    return spine_census(spine, block_groups, tracts, census).join(unbounded(counts), ["gid", "filing_year"], "inner")


def eviction_rate_rows(city_years, cases, block_groups, tracts, census) -> DataFrame:
    r = rate_rows(city_years, cases, block_groups, tracts, census)
    return r.select(
        F.concat(F.col("filing_year").cast("string"), F.col("block_group_name")).alias("id"),
        F.col("block_group_name").alias("geog_name"),
        F.col("filing_year").cast("int").alias("filing_year"),
        F.col("n_filings").cast("long").alias("n_filings"),
        R.filing_rate_cents("n_filings", "renter_count").alias("filing_rate"),
        F.col("owner_count").cast("int").alias("owner_count"),
        F.col("renter_count").cast("int").alias("renter_count"),
    )


def eviction_point_rows(county_years, cases, block_groups, tracts, census) -> DataFrame:
    r = rate_rows(county_years, cases, block_groups, tracts, census)
    # A spine repeats its shapes year after year: one centroid serves all of a shape's years.
    shapes = county_years.groupBy("gid", "geom").agg(F.collect_set("filing_year").alias("years"))
    cent = G.with_centroid(shapes, x="centroid_x", y="centroid_y").select(
        "gid", F.explode("years").alias("filing_year"), "centroid_x", "centroid_y").dropDuplicates(["gid", "filing_year"])
    return r.join(unbounded(cent), ["gid", "filing_year"], "left").select(
        F.concat(F.col("filing_year").cast("string"), F.col("block_group_name")).alias("id"),
        F.concat(F.lit("Block Group "), F.col("block_group_name")).alias("geog_name"),
        F.col("filing_year").cast("string").alias("filing_year"),
        F.col("n_filings").cast("long").alias("n_filings"),
        R.filing_rate_whole("n_filings", "renter_count").alias("filing_rate"),
        F.col("owner_count").cast("int").alias("owner_count"),
        F.col("renter_count").cast("int").alias("renter_count"),
        "centroid_x",
        "centroid_y",
    )


def point_features(rows: DataFrame) -> DataFrame:
    props = [c for c in rows.columns if c not in ("centroid_x", "centroid_y")]
    return rows.select(
        "id",
        J.feature(
            F.col("id"),
            G.geojson_point("centroid_x", "centroid_y"),
            F.struct(*[F.col(c) for c in props]),
        ).alias("feature"),
    )


def yearly_counts_by_name(spine: DataFrame, cases: DataFrame) -> DataFrame:
    """Filings summed per (block_group_name, filing_year) over spine rows sharing them."""
    counts = E.count_events(spine, cases)
    names = spine.select("gid", "filing_year", "block_group_name").dropDuplicates(["gid", "filing_year"])
    return (
        names.join(unbounded(counts), ["gid", "filing_year"], "inner")
        .groupBy("block_group_name", "filing_year")
        .agg(F.sum("n_filings").cast("long").alias("n_filings"))
    )


def yearly_map_rows(spine: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per block_group_name: map from year text to filings, every spine year present."""
    per_year = yearly_counts_by_name(spine, cases)
    return per_year.groupBy("block_group_name").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col("filing_year").cast("string"), F.col("n_filings"))))
        ).alias("evictions")
    )


def combined_rows(county_years, cases, block_groups, tracts, census, countyfp: str = "025",
                  tolerance: float = 1e-4, grid: float = 1e-6) -> DataFrame:
    """Per populated block group of the county with a spine series: a demographic row
    ('d', simplified then snapped polygon) and an eviction row ('e', centroid point
    of the unsimplified shape, with the yearly series)."""
    b = C.join_census(
        C.join_tracts(block_groups.where(F.col("countyfp") == F.lit(countyfp)), tracts),
        census,
        ["owner_count", "renter_count"],
    ).select(
        R.block_group_id("tractce", "blkgrpce", trim_first=True).alias("bid"),
        "owner_count",
        "renter_count",
        "geom",
    )
    b = b.where(R.populated("owner_count", "renter_count"))
    series = yearly_counts_by_name(county_years, cases).groupBy("block_group_name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("filing_year").alias("y"), F.col("n_filings").alias("n"))))
        .alias("series")
    )
    joined = b.join(unbounded(series), b["bid"] == series["block_group_name"], "inner").drop("block_group_name")
    evictions = F.map_from_entries(
        F.transform(
            "series",
            lambda e: F.struct(
                e["y"].cast("string"),
                F.struct(
                    e["n"].cast("long").alias("n_filings"),
                    R.filing_rate_whole(e["n"], F.col("renter_count")).alias("filing_rate"),
                ),
            ),
        )
    )
    base = G.with_centroid(joined).select(
        "bid",
        F.lit("Block Group").alias("region"),
        R.households("owner_count", "renter_count").alias("n_households"),
        F.col("owner_count").cast("int").alias("owner_count"),
        F.col("renter_count").cast("int").alias("renter_count"),
        R.renter_rate("owner_count", "renter_count").alias("renter_rate"),
        evictions.alias("evictions"),
        G.reduce_precision(G.simplify_preserve_topology("geom", tolerance), grid).alias("shape"),
        "cx",
        "cy",
    )
    # Both features of a block group come from one row, so the joins above run once.
    shared = ["region", "n_households", "owner_count", "renter_count", "renter_rate"]

    def row(kind: str, own: list[str]) -> F.Column:
        rest = [F.col(c) if c in own else F.lit(None).cast(base.schema[c].dataType) for c in ("evictions", "shape", "cx", "cy")]
        return F.struct(F.lit(kind).alias("kind"), F.concat(F.lit(f"{kind}_"), "bid").alias("feature_id"), *shared,
                        *[c.alias(n) for c, n in zip(rest, ("evictions", "shape", "cx", "cy"), strict=True)])

    return base.select(F.inline(F.array(row("d", ["shape"]), row("e", ["evictions", "cx", "cy"]))))


def combined_features(rows: DataFrame) -> DataFrame:
    d_props = F.struct(
        F.col("region"), F.col("feature_id").alias("id"), F.col("n_households"),
        F.col("owner_count"), F.col("renter_count"), F.col("renter_rate"),
    )
    e_props = F.struct(F.col("feature_id").alias("id"), F.col("region"), F.col("evictions"))
    d = rows.where(F.col("kind") == "d").select(
        F.lit(1).alias("layer"), "feature_id",
        J.feature(F.col("feature_id"), G.geojson_multipolygon("shape"), d_props).alias("feature"),
    )
    e = rows.where(F.col("kind") == "e").select(
        F.lit(2).alias("layer"), "feature_id",
        J.feature(F.col("feature_id"), G.geojson_point("cx", "cy"), e_props).alias("feature"),
    )
    return d.unionByName(e)


def top_k_with_ties(rows: DataFrame, group: list[str], value: str, k: int) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``k``, where rank = 1 + number of
    rows with a strictly larger ``value``; ties at the boundary all stay.

    Ranks are computed over the distinct values of each group, not over the rows,
    so no task ever holds a whole group.
    """
    per_value = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_value.select(
        *group, value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    return rows.join(ranked, [*group, value], "inner")


# --- jobs over a tables folder ---------------------------------------------

def eviction_rate_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Filings and two-digit filing rate per city block group and year, with household
    counts; published as one JSON array of flat records."""
    t = Tables(spark, tables_dir)
    rows = eviction_rate_rows(t.city_years, t.eviction_cases, t.block_groups, t.tracts, t.housing_census)
    return publish(
        spark, "eviction_rate_table", rows,
        lambda stored, path: J.write_json_records(stored, path, single=True), output,
    )


def eviction_point_features(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Filings and whole filing rate per county block group and year, published as
    GeoJSON points at each block group's centroid."""
    t = Tables(spark, tables_dir)
    rows = eviction_point_rows(t.county_years, t.eviction_cases, t.block_groups, t.tracts, t.housing_census)
    return publish(
        spark, "eviction_point_features", rows,
        lambda stored, path: J.write_feature_collection(point_features(stored), path, single=True,
                                                         order_by=["id"]),
        output,
    )


def combined_map_features(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Demographic polygons and eviction points with a yearly series for every populated
    study-county block group, in one collection with all polygons first."""
    t = Tables(spark, tables_dir)
    rows = combined_rows(t.county_years, t.eviction_cases, t.block_groups, t.tracts, t.housing_census)
    stored = publish(
        spark, "combined_map_features", rows,
        lambda s, path: J.write_feature_collection(combined_features(s), path, single=True,
                                                   order_by=["layer", "feature_id"]),
        output,
    )
    return stored.select("kind", "feature_id", "region", "n_households", "owner_count",
                         "renter_count", "renter_rate", "evictions")


def filter_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each geocoded case row with the block group strictly containing its point."""
    t = Tables(spark, tables_dir)
    areas = t.block_groups.select(F.col("gid").alias("bg_gid"), "geom")
    located = locate_points(E.located_cases(t.eviction_cases), areas)
    return located.select("case_no", "filing_date", "bg_gid")


def assign_lost_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows whose point no block group strictly contains, each with the nearest block group.

    Cases on borders, in lakes and outside the layer are lost to strict containment;
    with this job and :func:`filter_contains` every located case has one block group.
    Each place is searched once, however many cases it has.
    """
    t = Tables(spark, tables_dir)
    areas = t.block_groups.select(F.col("gid").alias("bg_gid"), "geom")
    cases = E.located_cases(t.eviction_cases.select("case_no", "filing_date", E.POINT)).where("x <> 0 or y <> 0")
    places = cases.select("x", "y").distinct()
    lost = places.join(locate_points(places, areas), ["x", "y"], "left_anti")
    return cases.join(nearest_areas(lost, areas, key="bg_gid"), ["x", "y"]).select("case_no", "filing_date", "bg_gid", "distance")


def contains_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every county spine row with the case rows strictly inside its area in its year;
    spine rows without a case keep one row with NULL case columns."""
    t = Tables(spark, tables_dir)
    spine = t.county_years
    areas = spine.dropDuplicates(["gid", "filing_year"]).select("gid", "filing_year", "geom")
    located = locate_points(E.located_cases(t.eviction_cases), areas, on=["filing_year"])
    matches = located.select("gid", "filing_year", "case_no", "defendant_address")
    return spine.select("gid", "filing_year").join(matches, ["gid", "filing_year"], "left")


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per county spine row and year, zeros kept."""
    t = Tables(spark, tables_dir)
    return E.count_events(t.county_years, t.eviction_cases)


def yearly_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spine block-group name, its filings as a map keyed by year text."""
    t = Tables(spark, tables_dir)
    return yearly_map_rows(t.county_years, t.eviction_cases)


def filing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole and two-digit filing rates per county spine row and census match."""
    t = Tables(spark, tables_dir)
    r = rate_rows(t.county_years, t.eviction_cases, t.block_groups, t.tracts, t.housing_census)
    return r.select(
        "gid", F.col("filing_year").cast("int").alias("filing_year"), "n_filings",
        F.col("renter_count").cast("int").alias("renter_count"),
        R.filing_rate_whole("n_filings", "renter_count").alias("rate_whole"),
        R.filing_rate_cents("n_filings", "renter_count").alias("rate_cents"),
    )


def geocode_quality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing year: rows, missing addresses and points, [0, 0] points, and points
    placed or not placed inside a block group."""
    t = Tables(spark, tables_dir)
    pts = E.case_points(t.eviction_cases)
    pre = pts.groupBy("filing_year", "x", "y").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(E.ADDRESS).isNull(), 1)).alias("n_null_address"),
        F.count(F.when(F.col(E.POINT).isNull(), 1)).alias("n_null_point"),
        F.count(F.when(F.col(E.POINT).isNotNull() & F.col("x").isNull(), 1)).alias("n_malformed"),
    )
    # Read once more for the placed points; the saved table spares a second scan of all cases.
    work_dir(spark)
    pre = pre.checkpoint()
    places = pre.where(F.col("x").isNotNull()).select("x", "y").distinct()
    placed = (locate_points(places, t.block_groups.select("gid", "geom"))
              .select("x", "y").distinct().withColumn("placed", F.lit(True)))
    flagged = pre.join(placed, ["x", "y"], "left")
    zero = (F.col("x") == 0) & (F.col("y") == 0)
    is_placed = F.coalesce(F.col("placed"), F.lit(False))
    located_rows = F.col("n_rows") - F.col("n_null_point") - F.col("n_malformed")
    return flagged.groupBy("filing_year").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_null_address").cast("long").alias("n_null_address"),
        F.sum("n_null_point").cast("long").alias("n_null_point"),
        F.sum(F.when(zero, located_rows).otherwise(0)).cast("long").alias("n_zero_point"),
        F.sum(
            F.when(~is_placed & F.col("x").isNotNull() & ~zero, located_rows)
            .otherwise(0) + F.col("n_malformed")
        ).cast("long").alias("n_unplaced"),
        F.sum(F.when(is_placed, located_rows).otherwise(0)).cast("long").alias("n_placed"),
    ).select(F.col("filing_year").cast("int").alias("filing_year"), "n_rows", "n_null_address",
             "n_null_point", "n_zero_point", "n_unplaced", "n_placed")


def cases_on_borders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows whose point lies exactly on a block-group edge or vertex, with the
    number of block groups whose boundary holds it.

    Each place is tested once, however many cases it has. Rows at other places stay where they are read.
    """
    t = Tables(spark, tables_dir)
    rows = E.located_cases(t.eviction_cases.select("case_no", "filing_date", E.POINT)).select("case_no", "filing_date", "x", "y")
    touching = locate_points(rows.select("x", "y").distinct(), t.block_groups.select("gid", "geom"), where="boundary")
    places = saved(touching.groupBy("x", "y").agg(F.count(F.lit(1)).cast("int").alias("n_touching")), "border-places")
    near = may_be_among(rows, places, "x, y").where("maybe")
    return near.join(places.hint("shuffle_hash"), ["x", "y"]).select("case_no", "filing_date", "n_touching")


def county_year_totals(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR,
                       last_year: int = LAST_YEAR) -> DataFrame:
    """Per county and year: filings inside its block groups, its block groups, and
    those with any filing that year."""
    t = Tables(spark, tables_dir)
    bg = t.block_groups.select("gid", "statefp", "countyfp", "geom")
    per_bg = E.count_in_areas(t.eviction_cases, bg.select("gid", "geom"), keys=["gid"], by_year=False,
                              years=(first_year, last_year))
    per_bg = per_bg.join(bg.select("gid", "statefp", "countyfp"), "gid", "inner")
    filed = per_bg.groupBy("statefp", "countyfp", "filing_year").agg(
        F.sum("n_filings").cast("long").alias("n_filings"),
        F.count(F.when(F.col("n_filings") > 0, 1)).cast("long").alias("n_with_filings"),
    )
    counties = bg.groupBy("statefp", "countyfp").agg(F.count(F.lit(1)).cast("long").alias("n_block_groups"))
    spine = E.year_spine(counties, ["statefp", "countyfp", "n_block_groups"], first_year, last_year)
    return spine.join(filed, ["statefp", "countyfp", "filing_year"], "left").select(
        "statefp", "countyfp", F.col("filing_year").cast("int").alias("filing_year"),
        F.coalesce("n_filings", F.lit(0)).cast("long").alias("n_filings"),
        "n_block_groups",
        F.coalesce("n_with_filings", F.lit(0)).cast("long").alias("n_with_filings"),
    )


def district_filing_counts(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR,
                           last_year: int = LAST_YEAR) -> DataFrame:
    """Filings and distinct addresses per council district and year, by strict containment."""
    t = Tables(spark, tables_dir)
    districts = t.council_districts.select("gid", "district", "geom")
    pts = E.located_cases(t.eviction_cases).where(
        F.col(E.ADDRESS).isNotNull() & E.filed_between(first_year, last_year)
    )
    pre = pts.groupBy("x", "y", "filing_year", E.ADDRESS).agg(F.count(F.lit(1)).alias("n"))
    located = locate_points(pre, districts.select("gid", "geom"))
    counts = located.groupBy("gid", "filing_year").agg(
        F.sum("n").cast("long").alias("n_filings"),
        F.countDistinct(E.ADDRESS).cast("long").alias("n_addresses"),
    )
    spine = E.year_spine(districts, ["gid", "district"], first_year, last_year)
    return spine.join(counts, ["gid", "filing_year"], "left").select(
        "gid", "district", F.col("filing_year").cast("int").alias("filing_year"),
        F.coalesce("n_filings", F.lit(0)).cast("long").alias("n_filings"),
        F.coalesce("n_addresses", F.lit(0)).cast("long").alias("n_addresses"),
    )


def zip_filing_counts(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR,
                      last_year: int = LAST_YEAR) -> DataFrame:
    """Filings per ZIP area and year by strict containment; gaps between areas count nowhere."""
    t = Tables(spark, tables_dir)
    areas = t.zip_areas.select("gid", "zcta5ce20", "geom")
    out = E.counts_per_area_year(areas, t.eviction_cases, keys=["gid", "zcta5ce20"],
                                 first_year=first_year, last_year=last_year)
    return out.select("gid", "zcta5ce20", F.col("filing_year").cast("int").alias("filing_year"), "n_filings")


def state_filing_counts(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR,
                        last_year: int = LAST_YEAR) -> DataFrame:
    """Filings per state and year by strict containment in the state's shape."""
    t = Tables(spark, tables_dir)
    areas = t.states.select("gid", "stusps", "geom")
    out = E.counts_per_area_year(areas, t.eviction_cases, keys=["gid", "stusps"],
                                 first_year=first_year, last_year=last_year)
    return out.select("gid", "stusps", F.col("filing_year").cast("int").alias("filing_year"), "n_filings")


def tract_filing_rates(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR,
                       last_year: int = LAST_YEAR) -> DataFrame:
    """Filings, summed census renters and whole filing rate per tract and year."""
    t = Tables(spark, tables_dir)
    keys = C.TRACT_KEYS
    bg = t.block_groups.select("gid", *keys, "blkgrpce", "geom")
    per_bg = E.count_in_areas(t.eviction_cases, bg.select("gid", "geom"), keys=["gid"], by_year=False,
                              years=(first_year, last_year))
    per_tract = per_bg.join(bg.select("gid", *keys), "gid", "inner").groupBy(*keys, "filing_year").agg(
        F.sum("n_filings").cast("long").alias("n_filings")
    )
    renters = C.block_group_census(bg.drop("geom"), t.tracts, t.housing_census, ["renter_count"])
    renters = renters.groupBy(*keys).agg(F.sum("renter_count").cast("long").alias("renter_count"))
    spine = E.year_spine(t.tracts.select(*keys), keys, first_year, last_year)
    out = (
        spine.join(per_tract, [*keys, "filing_year"], "left")
        .join(renters, keys, "left")
        .withColumn("n_filings", F.coalesce("n_filings", F.lit(0)).cast("long"))
    )
    return out.select(
        *keys, F.col("filing_year").cast("int").alias("filing_year"), "n_filings", "renter_count",
        R.filing_rate_whole("n_filings", "renter_count").alias("filing_rate"),
    )


def _rated_point_rows(t: Tables) -> DataFrame:
    rows = eviction_point_rows(t.county_years, t.eviction_cases, t.block_groups, t.tracts, t.housing_census)
    return rows.where((F.col("renter_count") > 0) & F.col("filing_rate").isNotNull())


def top_rate_block_groups(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per year, the county block groups with the highest whole filing rate (ties kept)."""
    t = Tables(spark, tables_dir)
    rows = _rated_point_rows(t).select("id", "geog_name", "filing_year", "n_filings", "filing_rate",
                                       "renter_count")
    top = top_k_with_ties(rows, ["filing_year"], "filing_rate", k)
    return top.select("id", "geog_name", "filing_year", "n_filings", "filing_rate", "renter_count", "rank")


def approx_filing_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of block-group filing rates per year.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    that occur in the data, within 1/accuracy of the exact rank.
    """
    t = Tables(spark, tables_dir)
    rows = _rated_point_rows(t)
    q = F.percentile_approx("filing_rate", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("filing_year").agg(F.count(F.lit(1)).cast("long").alias("n_rows"), q.alias("q")).select(
        "filing_year", "n_rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
