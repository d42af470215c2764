
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions.jvm import ensure_functions

from . import brute

SQUARE_WITH_HOLE = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
                     [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]]
CONCAVE = [[[[0.0, 0.0], [3.0, 0.0], [3.0, 3.0], [2.0, 3.0], [2.0, 1.0], [1.0, 1.0], [1.0, 3.0], [0.0, 3.0],
             [0.0, 0.0]]]]
TWO_PARTS = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]],
             [[[3.0, 0.0], [5.0, 0.0], [5.0, 2.0], [3.0, 2.0], [3.0, 0.0]]]]


def _frame(spark, geoms):
    return spark.createDataFrame([(i, g) for i, g in enumerate(geoms)], "k int, geom array<array<array<array<double>>>>")


def test_area_and_centroid_hand_cases(spark):
    reversed_hole = [[SQUARE_WITH_HOLE[0][0][::-1], SQUARE_WITH_HOLE[0][1]]]
    df = _frame(spark, [SQUARE_WITH_HOLE, CONCAVE, TWO_PARTS, reversed_hole, [], None])
    cx, cy = G.centroid("geom")
    out = {r.k: r for r in df.select("k", G.area("geom").alias("a"), cx.alias("x"), cy.alias("y")).collect()}
    assert out[0].a == pytest.approx(15) and out[0].x == pytest.approx(61 / 30) and out[0].y == pytest.approx(61 / 30)
    assert out[1].a == pytest.approx(7) and out[1].x == pytest.approx(1.5) and out[1].y == pytest.approx(19 / 14)
    assert out[2].x == pytest.approx(3.3) and out[2].y == pytest.approx(0.9)
    assert out[3].a == pytest.approx(15) and out[3].x == pytest.approx(61 / 30)
    assert out[4].a == 0 and out[4].x is None
    assert out[5].a is None and out[5].x is None


def test_point_location_edges_vertices_and_holes(spark):
    ensure_functions(spark)
    pts = [(3.0, 3.0, 2), (4.0, 2.0, 1), (0.0, 0.0, 1), (1.5, 1.5, 0), (1.0, 1.5, 1), (5.0, 5.0, 0), (2.0, 4.0, 1)]
    df = spark.createDataFrame([(x, y, e, SQUARE_WITH_HOLE) for x, y, e in pts],
                               "x double, y double, e int, geom array<array<array<array<double>>>>")
    for r in df.select("e", G.locate_point("geom", "x", "y").alias("loc")).collect():
        assert r.loc == r.e


def test_jts_snap_and_simplify_hand_cases(spark):
    ensure_functions(spark)
    tilted = [[[[0.0000004, 0.0], [1.0000006, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0000004, 0.0]]]]
    sliver = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 0.0000004], [0.0, 0.0000004], [0.0, 0.0]]]]
    near = [[[[0.0, 0.0], [0.5, 0.00005], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
    far = [[[[0.0, 0.0], [0.5, 0.0002], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
    df = _frame(spark, [tilted, sliver, near, far])
    out = {r.k: r for r in df.select(
        "k", G.reduce_precision("geom", 1e-6).alias("snap"),
        G.simplify_preserve_topology("geom", 1e-4).alias("simple")).collect()}
    snapped = {tuple(v) for v in out[0].snap[0][0]}
    assert snapped == {(0.0, 1.0), (1.0, 1.0), (1.000001, 0.0), (0.0, 0.0)}
    assert out[1].snap == []
    assert [0.5, 0.00005] not in out[2].simple[0][0]
    assert [0.5, 0.0002] in out[3].simple[0][0]


def test_geojson_struct_is_an_object(spark):
    df = _frame(spark, [TWO_PARTS])
    text = df.select(F.to_json(G.geojson_multipolygon("geom")).alias("j")).first().j
    import json

    parsed = json.loads(text)
    assert parsed["type"] == "MultiPolygon" and parsed["coordinates"] == TWO_PARTS


coord = st.integers(min_value=-40, max_value=40).map(lambda v: v / 8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(coord, coord), min_size=1, max_size=30))
def test_locate_matches_brute_force_on_concave_shape(spark, points):
    ensure_functions(spark)
    shape = [[[[-3.0, -3.0], [3.0, -3.0], [3.0, 3.0], [1.0, 3.0], [1.0, -1.0], [-1.0, -1.0], [-1.0, 3.0],
               [-3.0, 3.0], [-3.0, -3.0]], [[-2.5, -2.5], [-2.0, -2.5], [-2.0, -2.0], [-2.5, -2.0], [-2.5, -2.5]]]]
    df = spark.createDataFrame([(x, y, shape) for x, y in points],
                               "x double, y double, geom array<array<array<array<double>>>>")
    for r in df.select("x", "y", G.locate_point("geom", "x", "y").alias("loc")).collect():
        assert r.loc == brute.locate(r.x, r.y, shape)
