"""Filings per state, ZIP area, district, county and tract against a plain-Python count.

Every case point is located by the brute-force geometry in ``brute.py`` (exact
orientation tests, edges and vertices outside), independently of the grid join
and the JVM point locator the jobs use. Both the regular and the odd tables
(NULL points and addresses, repeated rows, repeated keys) are checked.
"""

import collections
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from geotally.plans import evictions

from . import brute

YEARS = (2016, 2023)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


@pytest.fixture(scope="module")
def case_points(folder):
    cases = _read(folder, "eviction_cases")
    cases = cases[cases.defendant_address.notna()].copy()
    cases["year"] = pd.to_datetime(cases.filing_date).dt.year
    cases["pt"] = [brute.point_of(list(p)) if p is not None else None for p in cases.defendant_address_point]
    cases = cases[cases.pt.notna() & cases.year.between(*YEARS)]
    return list(zip(cases.pt, cases.year))


def _counts(case_points, layer, key):
    areas = []
    for k, g in zip(layer[key], layer.geom):
        if g is not None and len(g):
            g = [[[list(v) for v in ring] for ring in poly] for poly in g]
            areas.append((k, g, brute.bbox(g)))
    holders = {}
    out = collections.Counter()
    for pt, year in case_points:
        if pt not in holders:
            holders[pt] = [k for k, g, bb in areas
                           if bb[0] <= pt[0] <= bb[2] and bb[1] <= pt[1] <= bb[3]
                           and brute.locate(pt[0], pt[1], g) == 2]
        for k in holders[pt]:
            out[(k, year)] += 1
    return out


def _same(got, expected):
    keys = set(expected) | {k for k, v in got.items() if v}
    return {k: (got.get(k, 0), expected.get(k, 0)) for k in keys if got.get(k, 0) != expected.get(k, 0)}


@pytest.mark.parametrize("job,layer", [
    (evictions.state_filing_counts, "states"),
    (evictions.zip_filing_counts, "zip_areas"),
    (evictions.district_filing_counts, "council_districts"),
])
def test_filings_per_area_and_year(spark, folder, case_points, job, layer):
    rows = job(spark, folder).collect()
    expected = _counts(case_points, _read(folder, layer), "gid")
    assert _same({(r.gid, r.filing_year): r.n_filings for r in rows}, expected) == {}
    n_areas = _read(folder, layer).gid.nunique()
    assert len(rows) == n_areas * (YEARS[1] - YEARS[0] + 1)


def test_county_and_tract_totals(spark, folder, case_points):
    bg = _read(folder, "block_groups")
    per_bg = _counts(case_points, bg, "gid")
    codes = bg.set_index("gid")[["statefp", "countyfp", "tractce"]]
    county, tract, with_filings = collections.Counter(), collections.Counter(), collections.Counter()
    for (gid, year), n in per_bg.items():
        s, c, t = codes.loc[gid]
        county[(s, c, year)] += n
        tract[(s, c, t, year)] += n
        with_filings[(s, c, year)] += n > 0
    rows = evictions.county_year_totals(spark, folder).collect()
    assert _same({(r.statefp, r.countyfp, r.filing_year): r.n_filings for r in rows}, county) == {}
    assert _same({(r.statefp, r.countyfp, r.filing_year): r.n_with_filings for r in rows}, with_filings) == {}
    sizes = bg.groupby(["statefp", "countyfp"]).size().to_dict()
    assert all(r.n_block_groups == sizes[(r.statefp, r.countyfp)] for r in rows)
    rows = evictions.tract_filing_rates(spark, folder).collect()
    assert _same({(r.statefp, r.countyfp, r.tractce, r.filing_year): r.n_filings for r in rows}, tract) == {}
    assert len(rows) == len(_read(folder, "tracts")) * (YEARS[1] - YEARS[0] + 1)


def test_block_group_zip_pairs_equal_brute_force(spark, folder):
    from geotally.plans import overlay

    def shapes(name):
        layer = _read(folder, name)
        return [(k, [[[tuple(v) for v in r] for r in p] for p in g]) for k, g in zip(layer.gid, layer.geom)
                if g is not None and len(g)]

    zips = shapes("zip_areas")
    expected = {(b, z) for b, g in shapes("block_groups") for z, zg in zips if brute.intersects(g, zg)}
    got = {(r.bg_gid, r.zip_gid) for r in overlay.intersects_join(spark, folder).collect()}
    assert got == expected
