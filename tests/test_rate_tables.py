"""The published rate tables against a pandas rebuild of their joins and exact rational rates.

Filing counts come from ``count_events`` (itself checked against brute-force
point location); the census joins, the branch order of the rate and its
half-up rounding, and the centroid are recomputed here independently.
"""

import collections
import datetime as dt
import math
import os
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pyarrow.parquet as pq
import pytest

from geotally.operators import events
from geotally.plans import cases, evictions
from geotally.sources.case_table import YearTable
from geotally.sources.tables import Tables

from . import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def _rate(n, renters, digits):
    if n == 0:
        return 0
    if renters is None:
        return None
    if renters == 0:
        return 0
    q = math.floor(Fraction(100 * n, renters) * 10 ** digits + Fraction(1, 2))
    return Decimal(q) / 10 ** digits if digits else q


def _int(v):
    return None if pd.isna(v) else int(v)


def _expected(spark, folder, spine_name, digits):
    t = Tables(spark, folder)
    counts = events.count_events(getattr(t, spine_name), t.eviction_cases).toPandas()
    spine = _read(folder, spine_name)[["gid", "filing_year", "block_group_name"]].drop_duplicates()
    bg = _read(folder, "block_groups")
    bg["gid_text"] = bg.gid.astype(str)
    census = _read(folder, "housing_census")
    census["group_text"] = census.block_group.astype("Int64").astype(str)
    m = spine.merge(bg[["gid_text", "statefp", "countyfp", "tractce", "blkgrpce"]], left_on="gid", right_on="gid_text")
    m = m.merge(_read(folder, "tracts")[["statefp", "countyfp", "tractce", "name"]],
                on=["statefp", "countyfp", "tractce"])
    m = m.merge(census[["tract", "group_text", "owner_count", "renter_count"]],
                left_on=["name", "blkgrpce"], right_on=["tract", "group_text"])
    m = m.merge(counts, on=["gid", "filing_year"])
    out = collections.Counter()
    for r in m.itertuples():
        n, renters = int(r.n_filings), _int(r.renter_count)
        out[(str(r.filing_year) + r.block_group_name, int(r.filing_year), n, _rate(n, renters, digits),
             _int(r.owner_count), renters)] += 1
    return out


def test_eviction_rate_table(spark, folder, tmp_path):
    rows = evictions.eviction_rate_table(spark, folder, output=str(tmp_path / "rates")).collect()
    got = collections.Counter((r.id, r.filing_year, r.n_filings, r.filing_rate, r.owner_count, r.renter_count)
                              for r in rows)
    assert got == _expected(spark, folder, "city_years", 2)


def test_eviction_point_features(spark, folder, tmp_path):
    rows = evictions.eviction_point_features(spark, folder, output=str(tmp_path / "points")).collect()
    got = collections.Counter((r.id, int(r.filing_year), r.n_filings, r.filing_rate, r.owner_count, r.renter_count)
                              for r in rows)
    assert got == _expected(spark, folder, "county_years", 0)
    spine = _read(folder, "county_years")
    centroids = collections.defaultdict(list)
    for year, name, geom in zip(spine.filing_year, spine.block_group_name, spine.geom):
        centroids[f"{year}{name}"].append(brute.centroid([[[list(v) for v in r] for r in p] for p in geom]))
    for r in rows:
        assert any(abs(r.centroid_x - x) < 1e-9 and abs(r.centroid_y - y) < 1e-9 for x, y in centroids[r.id])
    assert all(r.geog_name == "Block Group " + r.id[4:] for r in rows)


def test_incremental_refresh_equals_full_rate_table(spark, folder, tmp_path):

    refreshed = cases.incremental_rate_refresh(spark, folder, output=str(tmp_path / "inc")).collect()
    full = evictions.eviction_rate_table(spark, folder, output=str(tmp_path / "full")).collect()
    assert collections.Counter(tuple(r) for r in refreshed) == collections.Counter(tuple(r) for r in full)


def _renter_rate(owners, renters):
    if owners == 0 and renters is not None and renters > 0:
        return 100
    if owners == 0 or renters == 0:
        return 0
    if owners is None or renters is None:
        return None
    return round(renters / (owners + renters) * 100)


def test_combined_map_rows(spark, folder, tmp_path):
    t = Tables(spark, folder)
    counts = events.count_events(t.county_years, t.eviction_cases).toPandas()
    spine = _read(folder, "county_years")[["gid", "filing_year", "block_group_name"]].drop_duplicates()
    per_name = collections.Counter()
    for r in spine.merge(counts, on=["gid", "filing_year"]).itertuples():
        per_name[(r.block_group_name, int(r.filing_year))] += int(r.n_filings)
    bg = _read(folder, "block_groups")
    bg = bg[bg.countyfp == "025"]
    census = _read(folder, "housing_census")
    census["group_text"] = census.block_group.astype("Int64").astype(str)
    b = bg.merge(_read(folder, "tracts")[["statefp", "countyfp", "tractce", "name"]],
                 on=["statefp", "countyfp", "tractce"])
    b = b.merge(census, left_on=["name", "blkgrpce"], right_on=["tract", "group_text"])
    expected = collections.Counter()
    for r in b.itertuples():
        owners, renters = _int(r.owner_count), _int(r.renter_count)
        if not ((owners or 0) > 0 or (renters or 0) > 0):
            continue
        bid = r.tractce.lstrip("0") + r.blkgrpce
        years = {y: n for (name, y), n in per_name.items() if name == bid}
        if not years:
            continue
        households = None if owners is None or renters is None else owners + renters
        common = ("Block Group", households, owners, renters, _renter_rate(owners, renters))
        expected[("d", "d_" + bid, *common, None)] += 1
        series = tuple(sorted((str(y), n, _rate(n, renters, 0)) for y, n in years.items()))
        expected[("e", "e_" + bid, *common, series)] += 1
    rows = evictions.combined_map_features(spark, folder, output=str(tmp_path / "combined")).collect()
    got = collections.Counter(
        (r.kind, r.feature_id, r.region, r.n_households, r.owner_count, r.renter_count, r.renter_rate,
         None if r.evictions is None else tuple(sorted((y, v.n_filings, v.filing_rate) for y, v in r.evictions.items())))
        for r in rows)
    assert got == expected


def test_top_rate_block_groups_keep_ties(spark, folder, tmp_path):
    points = evictions.eviction_point_features(spark, folder, output=str(tmp_path / "points")).collect()
    rated = [r for r in points if r.renter_count is not None and r.renter_count > 0 and r.filing_rate is not None]
    expected = collections.Counter()
    for r in rated:
        rank = 1 + sum(1 for o in rated if o.filing_year == r.filing_year and o.filing_rate > r.filing_rate)
        if rank <= 20:
            expected[(r.id, r.geog_name, r.filing_year, r.n_filings, r.filing_rate, r.renter_count, rank)] += 1
    got = collections.Counter(tuple(r) for r in evictions.top_rate_block_groups(spark, folder).collect())
    assert got == expected


def test_yearly_map_holds_every_spine_year(spark, folder):
    t = Tables(spark, folder)
    counts = events.count_events(t.county_years, t.eviction_cases).toPandas()
    spine = _read(folder, "county_years")[["gid", "filing_year", "block_group_name"]].drop_duplicates()
    expected = collections.defaultdict(dict)
    for r in spine.merge(counts, on=["gid", "filing_year"]).itertuples():
        year = str(r.filing_year)
        expected[r.block_group_name][year] = expected[r.block_group_name].get(year, 0) + int(r.n_filings)
    got = {r.block_group_name: dict(r.evictions) for r in evictions.yearly_map(spark, folder).collect()}
    assert got == dict(expected)


def test_a_refresh_leaves_the_files_of_other_years(spark, tmp_path):
    square = [[[[0.0, 0.0], [0.0, 9.0], [9.0, 9.0], [9.0, 0.0], [0.0, 0.0]]]]
    spine = spark.createDataFrame([("1", y, square) for y in (2016, 2017, 2018)], "gid string, filing_year int, geom array<array<array<array<double>>>>")
    rows = [("1", y, f"{y}a", "a", 4, Decimal("50.00"), 1, 8) for y in (2016, 2017, 2018)]
    table = YearTable(spark, str(tmp_path / "rates"), cases.RATE_SCHEMA)
    table.replace_all(spark.createDataFrame(rows, cases.RATE_SCHEMA))
    before = table.manifest()["parts"]
    batch = spark.createDataFrame([(dt.date(2017, 5, 1), "x", [1.0, 1.0])] * 2, "filing_date date, defendant_address string, defendant_address_point array<double>")
    assert cases.refresh_table(table, spine, batch) == [2017]
    after = table.manifest()["parts"]
    assert {y for y in before if before[y] != after[y]} == {"2017"}
    assert sorted((r.filing_year, r.n_filings, str(r.filing_rate)) for r in table.read().collect()) == [
        (2016, 4, "50.00"), (2017, 6, "75.00"), (2018, 4, "50.00")]
