"""Whole-table checks of the jobs at the smallest scale against independent references."""

import collections
import glob
import json
import os
import unicodedata

import duckdb
import pytest

from geotally.plans import addresses, evictions, keys, layers, overlay

from . import brute


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for p in glob.glob(f"{small}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def _rows(con, table):
    cur = con.execute(f"SELECT * FROM {table}")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


@pytest.mark.parametrize("name,job,sql", [
    ("block_group_id", layers.block_group_id, layers.BLOCK_GROUP_ID_SQL),
    ("filter_county", layers.filter_county, layers.FILTER_COUNTY_SQL),
    ("write_layer", layers.write_layer, layers.WRITE_LAYER_SQL),
    ("reproject_layer", layers.reproject_layer, layers.REPROJECT_LAYER_SQL),
    ("to_features", layers.to_features, layers.TO_FEATURES_SQL),
    ("read_keys", keys.read_keys, keys.READ_KEYS_SQL),
    ("filter_by_keys", keys.filter_by_keys, keys.FILTER_BY_KEYS_SQL),
    ("unmatched_keys", keys.unmatched_keys, keys.UNMATCHED_KEYS_SQL),
])
def test_against_reference_sql(spark, small, duck, name, job, sql):
    df = job(spark, small)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=repr)
    assert got == want


def _case_points(duck):
    out = []
    for r in _rows(duck, "eviction_cases"):
        out.append((r, brute.point_of(r["defendant_address_point"])))
    return out


def _inside(point, geom, box):
    if point is None or box is None:
        return False
    x, y = point
    if not (box[0] <= x <= box[2] and box[1] <= y <= box[3]):
        return False
    return brute.locate(x, y, geom) == 2


def test_count_events_and_contains_join(spark, small, duck):
    spine = _rows(duck, "county_years")
    cases = _case_points(duck)
    want = {}
    matches = collections.Counter()
    for s in spine:
        box = brute.bbox(s["geom"])
        n = 0
        for r, p in cases:
            if r["filing_date"].year == s["filing_year"] and _inside(p, s["geom"], box):
                matches[(s["gid"], s["filing_year"])] += 1
                if r["defendant_address"] is not None:
                    n += 1
        want[(s["gid"], s["filing_year"])] = n
    got = {(r.gid, r.filing_year): r.n_filings for r in evictions.count_events(spark, small).collect()}
    assert got == want
    joined = evictions.contains_join(spark, small).collect()
    per = collections.Counter((r.gid, r.filing_year) for r in joined if r.case_no is not None)
    assert per == +matches
    empty = {(r.gid, r.filing_year) for r in joined if r.case_no is None}
    assert empty == {k for k in want if matches[k] == 0}


def test_filter_contains_and_borders(spark, small, duck):
    bgs = [(b["gid"], b["geom"], brute.bbox(b["geom"])) for b in _rows(duck, "block_groups")]
    cases = _case_points(duck)
    want_in = collections.Counter()
    want_border = collections.Counter()
    for r, p in cases:
        if p is None:
            continue
        touching = 0
        for gid, g, box in bgs:
            if not (box[0] <= p[0] <= box[2] and box[1] <= p[1] <= box[3]):
                continue
            loc = brute.locate(p[0], p[1], g)
            if loc == 2:
                want_in[(r["case_no"], gid)] += 1
            elif loc == 1:
                touching += 1
        if touching:
            want_border[(r["case_no"], touching)] += 1
    got_in = collections.Counter((r.case_no, r.bg_gid) for r in evictions.filter_contains(spark, small).collect())
    assert got_in == want_in
    got_border = collections.Counter((r.case_no, r.n_touching) for r in
                                     evictions.cases_on_borders(spark, small).collect())
    assert got_border == want_border


def test_geocode_quality_totals(spark, small, duck):
    out = evictions.geocode_quality_by_year(spark, small).collect()
    total = duck.execute("SELECT count(*), count(*) FILTER (WHERE defendant_address IS NULL), "
                         "count(*) FILTER (WHERE defendant_address_point IS NULL) FROM eviction_cases").fetchall()[0]
    assert sum(r.n_rows for r in out) == total[0]
    assert sum(r.n_null_address for r in out) == total[1]
    assert sum(r.n_null_point for r in out) == total[2]
    for r in out:
        assert r.n_null_point + r.n_zero_point + r.n_unplaced + r.n_placed >= r.n_rows - 0
        assert r.n_placed + r.n_unplaced + r.n_zero_point + r.n_null_point == r.n_rows or r.n_zero_point > 0


def _key(a):
    s = unicodedata.normalize("NFKC", a).lower()
    return " ".join(s.split())


def test_top_addresses_exact_and_heavy_hitters(spark, small, duck):
    rows = [r for r in _rows(duck, "eviction_cases") if r["defendant_address"] is not None]
    cases = collections.defaultdict(set)
    counts = collections.Counter()
    for r in rows:
        k = _key(r["defendant_address"])
        cases[k].add(r["case_no"])
        counts[k] += 1
    n_cases = {k: len(v) for k, v in cases.items()}
    got = {r.address_key: (r.n_cases, r.n_rows, r.rank) for r in addresses.top_filing_addresses(spark, small).collect()}
    for k, (nc, nr, rank) in got.items():
        assert nc == n_cases[k] and nr == counts[k]
        assert rank == 1 + sum(1 for v in n_cases.values() if v > nc)
        assert rank <= 100
    assert set(got) == {k for k, v in n_cases.items() if 1 + sum(1 for w in n_cases.values() if w > v) <= 100}
    total = sum(counts.values())
    heavy = {r.address_key: r.est_rows for r in addresses.approx_top_addresses(spark, small).collect()}
    for k, c in counts.items():
        if c > 0.001 * total:
            assert k in heavy
        if c < 0.0008 * total:
            assert k not in heavy
    for k, est in heavy.items():
        assert counts[k] - 0.0002 * total <= est <= counts[k] + 0.0002 * total


def test_area_centroid_and_geojson(spark, small, duck):
    bgs = {b["gid"]: b["geom"] for b in _rows(duck, "block_groups")}
    for r in layers.with_area(spark, small).collect():
        assert r.area == pytest.approx(brute.area(bgs[r.gid]), rel=1e-9, abs=1e-12)
    for r in layers.centroid_layer(spark, small).collect():
        cx, cy = brute.centroid(bgs[r.gid])
        assert r.cx == pytest.approx(cx, abs=1e-9) and r.cy == pytest.approx(cy, abs=1e-9)
    zips = {z["gid"]: z["geom"] for z in _rows(duck, "zip_areas")}
    for r in layers.with_geojson(spark, small).collect():
        g = json.loads(r.geometry)
        assert g["type"] == "MultiPolygon" and g["coordinates"] == zips[r.gid]


def test_feature_collection_documents_round_trip(spark, small, tmp_path):
    out = layers.write_feature_collection(spark, small, output=str(tmp_path / "fc"))
    ids = [r.id for r in out.collect()]
    n = spark.read.parquet(f"{small}/block_groups.parquet").count()
    assert len(ids) == n == len(set(ids))
    for path in glob.glob(str(tmp_path / "fc" / "part-*")):
        with open(path) as fh:
            doc = json.load(fh)
        assert doc["type"] == "FeatureCollection"
        for f in doc["features"]:
            assert isinstance(f["geometry"], dict) and "geometry" not in f["properties"]


def test_empty_selection_gives_empty_collection(spark, small, tmp_path):
    rows = keys.state_features(spark, small, list_name="no such list", output=str(tmp_path / "st"))
    assert rows.count() == 0
    docs = [p for p in glob.glob(str(tmp_path / "st" / "document" / "*")) if os.path.isfile(p)]
    parsed = [json.loads(open(p).read()) for p in docs if open(p).read().strip()]
    assert parsed == [{"type": "FeatureCollection", "features": []}]


def test_single_document_keeps_order_and_every_row(spark, tmp_path):
    from geotally.sources import geojson

    rows = spark.range(0, 5000, numPartitions=7).selectExpr(
        "cast(id as string) as key", "to_json(named_struct('n', id, 'half', id / 2)) as record")
    path = geojson.write_json_array(rows, str(tmp_path / "doc"), single=True, order_by=["key"])
    files = [p for p in glob.glob(f"{path}/*") if os.path.isfile(p)]
    assert [os.path.basename(p) for p in files] == ["document.json"]
    values = json.loads(open(files[0]).read())
    assert [v["n"] for v in values] == sorted(range(5000), key=str)
    assert not os.path.exists(f"{path}/_parts")


def test_overlap_rules(spark, small):
    shares = overlay.district_overlap_shares(spark, small).collect()
    per_bg = collections.defaultdict(float)
    for r in shares:
        assert r.pct > 0 and r.qualifies == (r.pct > 20)
        per_bg[r.bg_gid] += r.pct
    assert all(v <= 100 + 1e-6 for v in per_bg.values())
    chosen = {r.gid for r in overlay.block_groups_by_district(spark, small).collect()}
    assert chosen == {r.bg_gid for r in shares if r.qualifies}


def test_approximate_distinct_addresses_are_close(spark, small):
    from geotally.plans import addresses as A

    located = evictions.contains_join(spark, small).where("defendant_address IS NOT NULL").collect()
    exact = collections.defaultdict(set)
    for r in located:
        exact[(r.gid, r.filing_year)].add(_key(r.defendant_address))
    rows = A.approx_distinct_addresses(spark, small).collect()
    spine = {(r.gid, r.filing_year) for r in evictions.count_events(spark, small).collect()}
    assert {(r.gid, r.filing_year) for r in rows} == spine
    close = 0
    for r in rows:
        n = len(exact.get((r.gid, r.filing_year), ()))
        if n == 0:
            assert r.est_addresses == 0
        close += abs(r.est_addresses - n) <= max(2, 0.05 * n)
    assert close >= 0.99 * len(rows)
