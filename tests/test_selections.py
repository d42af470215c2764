"""Selections of areas and their features against expectations made without library code."""

import json

import pyarrow.parquet as pq

from geotally.plans import keys, layers, overlay

from . import brute

GEOM = "array<array<array<array<double>>>>"


def rect(x, y, w, h):
    return [[[[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]]]


def rows(small, name):
    return pq.read_table(f"{small}/{name}.parquet").to_pylist()


def listed_zips(small, list_name="zips_55"):
    wanted = {k for r in rows(small, "key_lists") if r["list_name"] == list_name for k in (r["line"] or "").split()}
    return [z for z in rows(small, "zip_areas") if z["zcta5ce20"] in wanted]


def test_block_groups_and_districts_that_share_a_point(spark, small):
    districts = rows(small, "council_districts")
    want = {(b["gid"], d["gid"]) for b in rows(small, "block_groups") if b["countyfp"] == "025"
            for d in districts if brute.intersects(b["geom"], d["geom"])}
    assert want and {tuple(r) for r in overlay.filter_intersects(spark, small).collect()} == want


def test_block_groups_that_touch_a_listed_zip_area(spark, small):
    zips = listed_zips(small)
    want = {b["gid"] for b in rows(small, "block_groups") if any(brute.intersects(b["geom"], z["geom"]) for z in zips)}
    got = [r.gid for r in overlay.spatial_semi_join(spark, small).collect()]
    assert sorted(got) == sorted(want)
    assert {int(r.id) for r in overlay.block_groups_by_zip(spark, small).collect()} == want


def test_zip_features_hold_the_listed_areas(spark, small):
    want = {(str(z["gid"]), z["zcta5ce20"]) for z in listed_zips(small)}
    got = keys.zcta_features(spark, small, list_name="zips_55").select("id", "zipcode").collect()
    assert {tuple(r) for r in got} == want


def test_shares_at_the_limit_do_not_qualify(spark):
    groups = spark.createDataFrame([(1, rect(0.0, 0.0, 10.0, 10.0)), (2, rect(20.0, 0.0, 10.0, 10.0)),
                                    (3, rect(40.0, 0.0, 10.0, 10.0))], f"bg_gid int, bg_geom {GEOM}")
    # One district over exactly a fifth of group 1, two over 15 % of group 2 each, one over 21 % of
    # group 3, and one that only touches a corner of group 1.
    districts = spark.createDataFrame(
        [(1, rect(8.0, 0.0, 2.0, 10.0)), (2, rect(20.0, 0.0, 1.5, 10.0)), (3, rect(28.5, 0.0, 1.5, 10.0)),
         (4, rect(40.0, 0.0, 2.1, 10.0)), (5, rect(10.0, 10.0, 5.0, 5.0))], f"district_gid int, d_geom {GEOM}")
    shares = {(r.bg_gid, r.district_gid): r.pct for r in overlay.overlap_shares(groups, districts).collect()}
    assert set(shares) == {(1, 1), (2, 2), (2, 3), (3, 4)}
    assert {pair for pair, pct in shares.items() if pct > 20} == {(3, 4)}


def test_one_collection_for_each_county(spark, small):
    want = {}
    for b in rows(small, "block_groups"):
        want.setdefault((b["statefp"], b["countyfp"]), []).append(str(b["gid"]))
    got = layers.collect_features(spark, small).collect()
    assert len(got) == len(want)
    for r in got:
        ids = sorted(want[r.statefp, r.countyfp])
        assert [f["id"] for f in json.loads(r.collection)["features"]] == r.ids == ids and r.n_features == len(ids)


def test_county_features_keep_every_block_group_once(spark, small):
    want = sorted(b["gid"] for b in rows(small, "block_groups") if b["countyfp"] == "025")
    assert sorted(r.gid for r in overlay.county_block_groups(spark, small).collect()) == want
    assert layers.load_layers(spark, small).where("layer = 'block_groups'").count() == len(rows(small, "block_groups"))
