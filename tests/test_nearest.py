"""The nearest area of each point against a comparison with every border of every area."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from geotally.operators.nearest import nearest_areas
from geotally.plans import evictions

from . import brute

GEOM = "array<array<array<array<double>>>>"


def to_border(x, y, geom):
    best = math.inf
    for ring in (r for polygon in geom for r in polygon):
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            length = (bx - ax) ** 2 + (by - ay) ** 2
            t = max(0.0, min(1.0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length)) if length else 0.0
            best = min(best, math.hypot(x - ax - t * (bx - ax), y - ay - t * (by - ay)))
    return best


def nearest(x, y, areas):
    gaps = {gid: 0.0 if brute.locate(x, y, geom) else to_border(x, y, geom) for gid, geom in areas.items() if geom}
    least = min(gaps.values())
    return min(g for g, d in gaps.items() if d <= least + 1e-12), 0.0 if least < 1e-12 else least


def square(x, y, size, hole=0.0):
    ring = lambda a, b, s: [[a, b], [a + s, b], [a + s, b + s], [a, b + s], [a, b]]
    return [[ring(x, y, size)] + ([ring(x + hole, y + hole, size - 2 * hole)] if hole else [])]


def test_scattered_areas_with_holes_ties_and_far_points(spark):
    rng = random.Random(4)
    areas = {i: square(float(rng.randrange(60)), float(rng.randrange(30)), rng.choice([0.5, 1.0, 4.0]), rng.choice([0.0, 0.125])) for i in range(90)}
    areas |= {100: square(200.0, 0.0, 64.0, 16.0), 101: [], 102: None, 90: square(-50.0, 0.0, 1.0), 91: square(-48.0, 0.0, 1.0)}
    points = [(rng.uniform(-60, 300), rng.uniform(-40, 90)) for _ in range(300)] + [
        (-48.5, 0.5), (232.0, 32.0), (200.0, 10.0), (1e6, -1e6), (-180.0, 89.0), (float("nan"), 1.0)]
    found = nearest_areas(spark.createDataFrame(points + points[:5], "x double, y double"),
                          spark.createDataFrame(list(areas.items()), f"gid long, geom {GEOM}"), key="gid").collect()
    assert len(found) == len(points) - 1
    for r in found:
        gid, distance = nearest(r.x, r.y, areas)
        assert (r.gid, r.distance) == (gid, pytest.approx(distance, rel=1e-9, abs=1e-12))


def test_no_areas_give_no_rows(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert nearest_areas(points, spark.createDataFrame([(1, [])], f"gid long, geom {GEOM}"), key="gid").count() == 0


def test_lost_cases(spark, small):
    areas = {r["gid"]: r["geom"] for r in pq.read_table(f"{small}/block_groups.parquet", columns=["gid", "geom"]).to_pylist()}
    want, known = Counter(), {}
    for r in pq.read_table(f"{small}/eviction_cases.parquet").to_pylist():
        point = tuple(r["defendant_address_point"] or ())
        if len(point) != 2 or not all(map(math.isfinite, point)) or point == (0.0, 0.0):
            continue
        if point not in known:
            inside = any(brute.locate(*point, g) == 2 for g in areas.values() if g)
            known[point] = None if inside else nearest(*point, areas)
        if known[point]:
            want[r["case_no"], r["filing_date"], known[point][0], round(known[point][1], 9)] += 1
    found = Counter((r.case_no, r.filing_date, r.bg_gid, round(r.distance, 9)) for r in evictions.assign_lost_cases(spark, small).collect())
    assert want and found == want
