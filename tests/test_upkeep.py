"""Gaps, overlaps and changes between releases: made-up shapes against a flood fill and hand-computed results."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from geotally.operators.coverage import gaps, overlaps
from geotally.plans.upkeep import compare_releases, layer_gaps_and_overlaps, tiling_faults
from tests import brute
from tests.plans import plan
from tests.shapes import GEOM, area, box, closed, layer


def flood(free: set) -> list:
    found = []
    while free:
        cells = [free.pop()]
        for x, y in cells:
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & free
            free -= near
            cells += near
        found.append((len(cells), brute.bbox([[box(*c)] for c in cells])))
    return found


@pytest.mark.parametrize("tile", [2, 64])
def test_gaps_equal_a_flood_fill_whatever_the_tile(spark, tile):
    rng = random.Random(3)
    cells = {(x, y) for x in range(-9, 15) for y in range(-5, 7)}
    covered = {c for c in sorted(cells) if rng.random() < 0.5}
    areas = layer(spark, {i: [[box(*c)]] for i, c in enumerate(covered)} | {900: None, 901: []})
    found = gaps(areas, layer(spark, {1: [[box(-9, -5, 24, 12)]], 2: [[box(40, 0, 20, 3)]]}), tile=tile).collect()
    assert Counter((r.gid, area(r.geom), brute.bbox(r.geom)) for r in found) == Counter(
        [(1, *gap) for gap in flood(cells - covered)] + [(2, 60, (40, 0, 60, 3))])


def test_holes_slanted_borders_and_overlaps(spark):
    areas = {1: [[closed((0, 0), (0, 10), (7.3, 10), (3.1, 0)), box(1, 1, 2, 2)]], 2: [[closed((3.1, 0), (7.3, 10), (10, 10), (10, 0))]],
             3: [[box(1, 1, 1, 2)]], 4: [[box(9, 4, 3, 1)]]}
    found = tiling_faults(layer(spark, areas), layer(spark, {7: [[box(0, 0, 10, 10)]]})).collect()
    assert sorted(map(tuple, found)) == [("gap", 7, None, 2, 2, 1, 3, 3), ("overlap", 2, 4, 1, 9, 4, 10, 5)]


def test_gaps_and_areas_add_up_to_the_states(spark, small):
    found = layer_gaps_and_overlaps(spark, small).collect()
    total = lambda name: sum(map(area, pq.read_table(f"{small}/{name}.parquet")["geom"].to_pylist()))
    for name in ("block_groups", "zip_areas"):
        left = sum(r.area if r.kind == "gap" else -r.area for r in found if r.layer == name)
        assert left + total(name) == pytest.approx(total("states"), abs=1e-7)


def test_releases_match_by_code_then_by_covered_points(spark):
    more_vertices = closed((1, 1), (1, 0.5), (1, 0), (0, 0), (0, 1))
    old = [("same", [[box(0, 0)]]), ("moved", [[box(5, 0, 2, 2)]]), ("a", [[box(9, 0)]]), ("b", [[box(9, 0)]]),
           ("gone", [[box(20, 0, 3, 3)]]), ("void", []), (None, [[box(30, 0)]])]
    new = [("same", [[more_vertices]]), ("moved", [[box(6, 0, 2, 2)]]), ("c", [[box(9, 0)[::-1]]]),
           ("holed", [[box(20, 0, 3, 3), box(21, 1)]]), ("twin", [[box(0, 0)]]), ("nothing", None)]
    found = compare_releases(*(spark.createDataFrame(rows, f"code string, geom {GEOM}") for rows in (old, new))).collect()
    assert Counter(map(tuple, found)) == Counter([
        ("same", "same", "same", 0), ("moved", "moved", "reshaped", 4), ("a", "c", "renamed", 0), ("b", "c", "renamed", 0),
        ("gone", None, "removed", 9), (None, "holed", "added", 8), (None, "twin", "added", 1), ("void", "nothing", "renamed", 0),
        (None, None, "removed", 1)])


def test_shapes_and_cells_never_pass_through_the_driver(spark, tmp_path):
    layer(spark, {1: [[box(0, 0, 2, 2)]], 2: [[box(1, 1, 2, 2)]], 3: [[box(3, 1)]]}).write.parquet(f"{tmp_path}/areas")
    found = overlaps(spark.read.parquet(f"{tmp_path}/areas"))
    assert [(r.gid, r.other_gid, area(r.geom)) for r in found.collect()] == [(1, 2, 1)]
    assert "Broadcast" not in plan(found)
