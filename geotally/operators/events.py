"""Point events (eviction cases) counted per area and year.

Cases are pre-aggregated to one row per distinct (point, year) before any
spatial work. A single address can hold a large share of all rows; after the
map-side partial aggregation it is one row per year, so neither the shuffle nor
the geometry test sees the hot key more than once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.operators.joins import unbounded
from geotally.operators.spatial import Grid, choose_grid, finite, locate_points

ADDRESS = "defendant_address"
POINT = "defendant_address_point"


def case_points(cases: DataFrame) -> DataFrame:
    """Cases with ``x``, ``y`` (NULL unless the point holds two finite numbers) and ``filing_year``."""
    p = F.col(POINT)
    x = F.try_element_at(p, F.lit(1))
    y = F.try_element_at(p, F.lit(2))
    ok = (F.size(p) == 2) & finite(x) & finite(y)
    return cases.select(
        "*",
        F.when(ok, x).alias("x"),
        F.when(ok, y).alias("y"),
        F.year("filing_date").alias("filing_year"),
    )


def filed_between(first_year: int, last_year: int) -> Column:
    """Filing date within the years, as a date range the Parquet scan can use to skip row groups."""
    return F.col("filing_date").between(F.lit(dt.date(first_year, 1, 1)), F.lit(dt.date(last_year, 12, 31)))


def located_cases(cases: DataFrame) -> DataFrame:
    """Cases whose point holds two finite numbers, with ``x``, ``y`` and ``filing_year``.

    ``x`` and ``y`` are plain element reads, so filters that the optimizer
    pushes into the scan stay small expressions that compile with the stage.
    """
    p = F.col(POINT)
    return (
        cases.where(F.size(p) == 2)
        .select("*", F.get(p, 0).alias("x"), F.get(p, 1).alias("y"), F.year("filing_date").alias("filing_year"))
        .where(finite(F.col("x")) & finite(F.col("y")))
    )


def point_year_counts(cases: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """``(x, y, filing_year, n)``: case rows with a non-NULL address per located point and year.

    Repeated case rows all count. Rows with a NULL address or no usable point are left out.
    """
    pts = located_cases(cases).where(F.col(ADDRESS).isNotNull())
    if years is not None:
        pts = pts.where(filed_between(*years))
    return pts.groupBy("x", "y", "filing_year").agg(F.count(F.lit(1)).alias("n"))


def count_in_areas(
    cases: DataFrame,
    areas: DataFrame,
    *,
    keys: Sequence[str],
    by_year: bool,
    years: tuple[int, int] | None = None,
    grid: Grid | None = None,
) -> DataFrame:
    """Filings per area (and year when ``by_year``) by strict containment: ``(*keys[, filing_year], n_filings)``.

    Only areas/years that received a filing appear; join to a spine for zeros.
    ``areas`` must carry ``keys``, ``geom`` and, when ``by_year``, ``filing_year``.
    """
    pts = point_year_counts(cases, years)
    group = [*keys, "filing_year"]
    if not by_year:
        located = locate_points(pts, areas.select(*keys, "geom"), grid=grid)
        return located.groupBy(*group).agg(F.sum("n").cast("long").alias("n_filings"))
    located = locate_points(pts, areas.select(*keys, "filing_year", "geom"), on=["filing_year"], grid=grid)
    return located.groupBy(*group).agg(F.sum("n").cast("long").alias("n_filings"))


def count_events(spine: DataFrame, cases: DataFrame, *, grid: Grid | None = None) -> DataFrame:
    """Filings per spine row ``(gid, filing_year)``, zeros kept.

    Counts case rows with a non-NULL address whose point is strictly inside the
    spine row's area and whose filing year is the row's year. Spine copies
    (equal gid and year) are counted once and returned once.
    """
    areas = spine.dropDuplicates(["gid", "filing_year"])
    counts = count_in_areas(cases, areas, keys=["gid"], by_year=True, grid=grid or choose_grid(spine))
    return (
        areas.select("gid", "filing_year")
        .join(unbounded(counts), ["gid", "filing_year"], "left")
        .select("gid", "filing_year", F.coalesce("n_filings", F.lit(0)).cast("long").alias("n_filings"))
    )


def year_spine(areas: DataFrame, keys: Sequence[str], first_year: int, last_year: int) -> DataFrame:
    """Every area once per year of a fixed, small parameter range."""
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    return areas.select(*keys, F.explode(years).alias("filing_year"))


def counts_per_area_year(
    areas: DataFrame,
    cases: DataFrame,
    *,
    keys: Sequence[str],
    first_year: int = 2016,
    last_year: int = 2023,
    grid: Grid | None = None,
) -> DataFrame:
    """Filings per area and year for every area and every year of the range, zeros kept."""
    counts = count_in_areas(cases, areas, keys=keys, by_year=False,
                            years=(first_year, last_year), grid=grid)
    spine = year_spine(areas, keys, first_year, last_year)
    return spine.join(unbounded(counts), [*keys, "filing_year"], "left").withColumn(
        "n_filings", F.coalesce("n_filings", F.lit(0)).cast("long")
    )
