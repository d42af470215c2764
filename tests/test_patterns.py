"""Hot spots, shared-out rates and serial filings against plain Python over whole tables."""

import datetime as dt
import math
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from geotally.operators.spatial import neighbours
from geotally.plans import patterns

from . import brute

GEOM = "array<array<array<array<double>>>>"
YEARS = range(2016, 2024)


@pytest.fixture(scope="module", params=["sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def inside(point, areas, known={}):
    key = (*point, len(areas))
    if key not in known:
        known[key] = [gid for gid, geom in areas.items() if geom and brute.locate(*point, geom) == 2]
    return known[key]


def located(rows):
    for r in rows:
        p = r["defendant_address_point"]
        if p is not None and len(p) == 2 and all(map(math.isfinite, p)):
            yield r, tuple(p)


def counts(folder, areas):
    n = defaultdict(int)
    for r, point in located(table(folder, "eviction_cases")):
        if r["defendant_address"] is not None and r["filing_date"].year in YEARS:
            for gid in inside(point, areas):
                n[gid, r["filing_date"].year] += 1
    return n


def under(geom, base):
    """Edges of an area as x range, line and sign: the area is what lies under its signed edges."""
    out = []
    for polygon in geom or []:
        for i, ring in enumerate(polygon):
            turn = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))
            sign = (-1 if turn > 0 else 1) * (1 if i == 0 else -1)
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                if ax != bx:
                    slope = (by - ay) / (bx - ax)
                    out.append((min(ax, bx), max(ax, bx), slope, ay - base - slope * ax, sign * (1 if bx > ax else -1)))
    return np.array(out).reshape(-1, 5)


def shared_area(one, other, base=0.0):
    a, b = under(one, base)[:, None], under(other, base)[None]
    x0, x1 = np.maximum(a[..., 0], b[..., 0]), np.minimum(a[..., 1], b[..., 1])
    with np.errstate(divide="ignore", invalid="ignore"):
        cross = (b[..., 3] - a[..., 3]) / (a[..., 2] - b[..., 2])
    middle = np.where(np.isfinite(cross), np.clip(cross, x0, np.maximum(x0, x1)), x0)
    lower = lambda x: np.minimum(a[..., 2] * x + a[..., 3], b[..., 2] * x + b[..., 3])
    total = (lower(x0) + lower(middle)) * (middle - x0) / 2 + (lower(middle) + lower(x1)) * (x1 - middle) / 2
    return float(np.where(x1 > x0, total * a[..., 4] * b[..., 4], 0).sum())


def test_neighbours_touch_at_borders_and_corners(spark):
    square = lambda x, y: [[[[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]]]
    areas = {1: square(0.0, 0.0), 2: square(1.0, 0.0), 3: square(1.0, 1.0), 4: square(5.0, 5.0), 5: []}
    near = neighbours(spark.createDataFrame(list(areas.items()), f"gid long, geom {GEOM}"), "gid")
    assert sorted(map(tuple, near.collect())) == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (3, 3), (4, 4), (5, 5)]


def test_hot_spots(spark, folder):
    areas = {b["gid"]: b["geom"] for b in table(folder, "block_groups")}
    filed = counts(folder, areas)
    near = {a: [b for b in areas if a == b or (areas[a] and areas[b] and brute.intersects(areas[a], areas[b]))] for a in areas}
    found = {(r.gid, r.filing_year): tuple(r)[2:] for r in patterns.filing_hot_spots(spark, folder).collect()}
    assert len(found) == len(areas) * len(YEARS)
    n = len(areas)
    for year in YEARS:
        x = [filed[a, year] for a in areas]
        mean = sum(x) / n
        spread = math.sqrt(sum((v - mean) ** 2 for v in x) / n)
        for a in areas:
            k, local = len(near[a]), sum(filed[b, year] for b in near[a])
            score = None if len(set(x)) == 1 or k == n else (local - mean * k) / (spread * math.sqrt((n * k - k * k) / (n - 1)))
            assert found[a, year][:3] == (filed[a, year], k, local)
            assert found[a, year][3] == (None if score is None else pytest.approx(score, rel=1e-9, abs=1e-9))


def test_rates_of_areas_that_cut_block_groups(spark, folder):
    names = {(t["statefp"], t["countyfp"], t["tractce"]): t["name"] for t in table(folder, "tracts")}
    census = defaultdict(list)
    for c in table(folder, "housing_census"):
        census[c["tract"], str(c["block_group"])].append(c["renter_count"])
    known = []
    for b in table(folder, "block_groups"):
        here = [v for v in census[names.get((b["statefp"], b["countyfp"], b["tractce"])), b["blkgrpce"]] if v is not None]
        if here:
            known.append((sum(here), b["geom"], shared_area(b["geom"], b["geom"])))
    found = {(r.layer, r.gid, r.filing_year): r for r in patterns.apportioned_filing_rates(spark, folder).collect()}
    rows = 0
    for layer in ("council_districts", "zip_areas"):
        areas = {a["gid"]: a["geom"] for a in table(folder, layer)}
        filed = counts(folder, areas)
        for gid, geom in areas.items():
            shares = [n * part / whole for n, g, whole in known for part in [shared_area(g, geom)] if part > 1e-9]
            renters = sum(shares) if shares else None
            for year in YEARS:
                r, n, rows = found[layer, gid, year], filed[gid, year], rows + 1
                rate = 0 if n == 0 or renters == 0 else None if renters is None else 100 * n / renters
                assert r.n_filings == n
                assert r.renters == (None if renters is None else pytest.approx(renters, rel=1e-5))
                assert r.filing_rate == (None if rate is None else pytest.approx(rate, rel=1e-5))
    assert len(found) == rows


def address_key(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).lower()).strip()


def test_serial_filings(spark, folder):
    latest = {}
    for r in sorted(table(folder, "eviction_cases"), key=lambda r: r["recorded_at"]):
        latest[r["case_no"]] = r
    cases = [r for r in latest.values() if r["defendant_address"] is not None]
    days = defaultdict(set)
    for r in cases:
        days[address_key(r["defendant_address"])].add(r["filing_date"])
    areas = {b["gid"]: b["geom"] for b in table(folder, "block_groups")}
    want = defaultdict(lambda: [0, 0, set()])
    for r, point in located(cases):
        key, day = address_key(r["defendant_address"]), r["filing_date"]
        for gid in inside(point, areas):
            row = want[gid, day.year]
            row[0] += 1
            row[1] += any(day - dt.timedelta(days=365) <= d < day for d in days[key])
            row[2].add(key)
    found = {(r.bg_gid, r.filing_year): (r.n_cases, r.n_repeat, r.n_addresses) for r in patterns.serial_filings(spark, folder).collect()}
    assert found == {k: (n, again, len(keys)) for k, (n, again, keys) in want.items()}
    assert sum(v[1] for v in found.values())
