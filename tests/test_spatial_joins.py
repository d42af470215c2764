from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geotally.operators.spatial import Grid, choose_grid, intersecting_pairs, locate_points, shape_boxes, shared_areas

from . import brute
from .plans import plan as planned


def rect(x, y, w, h):
    return [[[[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]]]


GEOM = "array<array<array<array<double>>>>"

rects = st.tuples(st.integers(0, 20), st.integers(0, 20), st.integers(1, 6), st.integers(1, 6))


@settings(max_examples=15, deadline=None)
@given(st.lists(rects, min_size=1, max_size=8), st.lists(rects, min_size=1, max_size=8),
       st.sampled_from([0.1, 0.5, 3.0, 7.0]), st.sampled_from([1, 2, 3]))
def test_grid_pairs_equal_all_pairs(spark, left, right, cell, levels):
    lrows = [(i, rect(*map(float, r))) for i, r in enumerate(left)]
    rrows = [(j, rect(*map(float, r))) for j, r in enumerate(right)]
    ldf = spark.createDataFrame(lrows, f"lid int, lg {GEOM}")
    rdf = spark.createDataFrame(rrows, f"rid int, rg {GEOM}")
    got = {(r.lid, r.rid) for r in intersecting_pairs(ldf, rdf, left_geom="lg", right_geom="rg", grid=Grid(cell, levels))
           .select("lid", "rid").collect()}
    want = set()
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            if a[0] <= b[0] + b[2] and b[0] <= a[0] + a[2] and a[1] <= b[1] + b[3] and b[1] <= a[1] + a[3]:
                want.add((i, j))
    assert got == want
    areas = {(r.lid, r.rid): r.shared_area for r in
             shared_areas(ldf, rdf, left_geom="lg", right_geom="rg", grid=Grid(cell, levels)).collect()}
    for (i, j), a in areas.items():
        l, r = left[i], right[j]
        w = min(l[0] + l[2], r[0] + r[2]) - max(l[0], r[0])
        h = min(l[1] + l[3], r[1] + r[3]) - max(l[1], r[1])
        assert abs(a - w * h) < 1e-9 and w > 0 and h > 0


@settings(max_examples=15, deadline=None)
@given(st.lists(rects, min_size=1, max_size=6),
       st.lists(st.tuples(st.integers(0, 52), st.integers(0, 52)), min_size=1, max_size=40),
       st.sampled_from([0.1, 2.0, 5.0]), st.sampled_from([1, 2, 3]))
def test_point_join_equals_brute_force(spark, areas, points, cell, levels):
    arows = [(i, rect(*map(float, r))) for i, r in enumerate(areas)]
    prows = [(k, x / 2, y / 2) for k, (x, y) in enumerate(points)]
    adf = spark.createDataFrame(arows, f"aid int, geom {GEOM}")
    pdf = spark.createDataFrame(prows, "pid int, x double, y double")
    for where, code in (("interior", 2), ("boundary", 1)):
        got = {(r.pid, r.aid) for r in locate_points(pdf, adf, grid=Grid(cell, levels), where=where).collect()}
        want = {(k, i) for k, x, y in prows for i, g in arows if brute.locate(x, y, g) == code}
        assert got == want


def test_an_area_as_wide_as_the_map_covers_few_cells(spark):
    areas = [(i, rect(float(i), 0.0, 1.0, 1.0)) for i in range(50)] + [(50, rect(-5000.0, -2.0, 10000.0, 4.0))]
    adf = spark.createDataFrame(areas, f"aid int, geom {GEOM}").repartition(2)
    grid = choose_grid(adf)
    assert grid.cell == 1.0 and grid.levels > 1
    keyed = adf.withColumn("key", F.xxhash64("geom"))
    levels = {r.key: r for r in shape_boxes(keyed, "geom", "key", grid).collect()}
    assert all((r.xmax - r.xmin) / grid.widths[r.level] <= 8 for r in levels.values())
    pts = spark.createDataFrame([(k, k + 0.5, y) for k in range(-3, 53) for y in (0.5, 1.5)], "pid int, x double, y double")
    got = {(r.pid, r.y, r.aid) for r in locate_points(pts, adf).collect()}
    assert got == {(k, y, 50) for k in range(-3, 53) for y in (0.5, 1.5)} | {(k, 0.5, k) for k in range(50)}
    pairs = intersecting_pairs(adf.toDF("lid", "lg"), adf.toDF("rid", "rg"), left_geom="lg", right_geom="rg")
    want = {(a, b) for a in range(51) for b in range(51) if abs(a - b) <= 1 or 50 in (a, b)}
    found = [(r.lid, r.rid) for r in pairs.collect()]
    assert set(found) == want and len(found) == len(want)


def test_repeated_rows_and_shapes_stay_apart(spark):
    one = rect(0.0, 0.0, 2.0, 2.0)
    adf = spark.createDataFrame([(1, one), (1, one), (2, one), (3, None), (4, [])], f"aid int, geom {GEOM}")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (1, 1.0, 1.0), (2, None, 1.0)], "pid int, x double, y double")
    assert sorted((r.pid, r.aid) for r in locate_points(pts, adf).collect()) == [(1, 1)] * 4 + [(1, 2)] * 2


def test_case_rows_are_read_once_and_not_shuffled(spark, small):
    from geotally.plans import evictions

    plan = evictions.filter_contains(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "case_no" in line for line in plan.splitlines()) == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_spatial_joins_plan_as_equi_joins(spark):
    a = spark.createDataFrame([(1, rect(0.0, 0.0, 2.0, 2.0))], f"lid int, lg {GEOM}")
    b = spark.createDataFrame([(1, rect(1.0, 1.0, 2.0, 2.0))], f"rid int, rg {GEOM}")
    pts = spark.createDataFrame([(1, 0.5, 0.5)], "pid int, x double, y double")
    for df in (intersecting_pairs(a, b, left_geom="lg", right_geom="rg", grid=Grid(1.0)),
               locate_points(pts, a.withColumnRenamed("lg", "geom"), grid=Grid(1.0))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_jobs_over_whole_tables_plan_no_pairwise_join(spark, small):
    from geotally.plans import evictions, overlay

    for job in (evictions.count_events, evictions.filter_contains, evictions.contains_join,
                evictions.state_filing_counts, overlay.zip_block_group_crosswalk):
        df = job(spark, small)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan, job.__name__


def test_points_stream_past_a_large_layer_unsorted(spark, tmp_path):
    spark.createDataFrame([(i, rect(float(i), 0.0, 1.0, 1.0)) for i in range(4100)], f"aid int, geom {GEOM}").write.parquet(f"{tmp_path}/areas")
    pts = spark.createDataFrame([(7.5, 0.5)] * 50 + [(4099.5, 0.5), (3.0, 0.5)], "x double, y double")
    found = locate_points(pts, spark.read.parquet(f"{tmp_path}/areas"))
    assert sorted(r.aid for r in found.collect()) == [7] * 50 + [4099]
    assert "Sort" not in planned(found) and "Broadcast" not in planned(found)


def test_cases_on_a_border_are_not_grouped_row_by_row(spark, tmp_path):
    from geotally.plans import evictions

    spark.createDataFrame([(i, rect(float(i), 0.0, 1.0, 1.0)) for i in range(2)], f"gid long, geom {GEOM}").write.parquet(f"{tmp_path}/block_groups.parquet")
    # Cases made up for the test.
    rows = [("a", None, [1.0, 0.5])] * 3 + [("b", None, [-0.0, 0.5]), ("c", None, [0.5, 0.5]), ("d", None, None)]
    spark.createDataFrame(rows, "case_no string, filing_date date, defendant_address_point array<double>").write.parquet(f"{tmp_path}/eviction_cases.parquet")
    found = evictions.cases_on_borders(spark, str(tmp_path))
    assert sorted((r.case_no, r.n_touching) for r in found.collect()) == [("a", 2)] * 3 + [("b", 1)]
    assert not any("Aggregate" in line and "case_no" in line for line in planned(found).splitlines())
