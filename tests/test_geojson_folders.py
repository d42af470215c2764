"""Folders of GeoJSON documents. The documents are made up for the tests, and some are broken on purpose."""

import json

import pytest

from geotally.plans.geojson_folders import latest_load, load_geojson_folder
from geotally.sources.json_ranges import split_documents
from tests.shapes import box

AWKWARD = 'a "quote", {brace} ]] \\\\ é\\'


def feature(id, kind="Polygon", coordinates=None, **properties):
    geometry = kind and {"type": kind, "coordinates": [box(0, 0, 2, 2)] if coordinates is None else coordinates}
    return {"properties": properties, "geometry": geometry, "id": id, "type": "Feature"}


def collection(*features, **options) -> str:
    return json.dumps({"crs": {"properties": {"name": "[x"}}, "features": list(features), "bbox": [0, 0, 1, 1], "type": "FeatureCollection"},
                      ensure_ascii=False, **options)


@pytest.mark.parametrize("range_bytes", [7, 1 << 20])
def test_ranges_may_start_anywhere(spark, tmp_path, range_bytes):
    features = [feature(i, note=AWKWARD * i) for i in range(5)]
    for indent in (None, 2):
        (tmp_path / f"{indent}.json").write_text(collection(*features, indent=indent))
    files = spark.createDataFrame([(str(p), p.stat().st_size) for p in tmp_path.iterdir()], "document string, size long")
    values, broken = split_documents(files, range_bytes)
    assert broken.isEmpty()
    assert sorted((json.loads(r.json) for r in values.where("is_feature").collect()), key=lambda f: f["id"]) == [f for f in features for _ in range(2)]


def test_layers_keep_their_attributes_and_bad_documents_stay_out(spark, tmp_path):
    good = collection(feature("1", code="007", n=1, share=1), feature(2, "MultiPolygon", [[box(0, 0, 3, 3), box(1, 1)]], code=AWKWARD, n=None, share=0.5))
    documents = {
        "wards/a": good, "wards/b": collection(feature("3", "MultiPolygon", [], code=" É ")), "wards/none": collection(),
        "wards/cut": good[:200], "wards/empty": "", "wards/comma": good.replace('"Feature"}, {', '"Feature"} {'),
        "wards/word": good.replace("0.5", "half"), "wards/list": "[]", "wards/open": collection(feature(8), feature(9, coordinates=[box(0, 0)[:-1]])),
        "wards/line": collection(feature(9, "LineString", [[0, 0], [1, 1]])),
        "sites/a": collection(feature("e_1", "Point", [1.5, 2, 9], geom="x", tags=["a"]), feature("e_2", None))}
    for name, text in documents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    out = str(tmp_path / "out")
    found = load_geojson_folder(spark, str(tmp_path / "in"), {"wards": "code"}, out, range_bytes=100)
    assert sorted(map(tuple, found.where("layer = 'wards'").collect())) == [("wards", 1, "007", 5, 4), ("wards", 2, AWKWARD, 10, 8), ("wards", 3, " É ", 0, 0)]
    read = lambda name: spark.read.parquet(f"{latest_load(spark, out)}/{name}")
    assert read("stored/wards").dtypes[:4] == [("gid", "bigint"), ("code", "string"), ("n", "bigint"), ("share", "double")]
    assert sorted(map(tuple, read("stored/sites").select("feature_id", "property_geom", "tags", "point", "srid").collect())) == [
        ("e_1", "x", '["a"]', [1.5, 2], 4326), ("e_2", None, None, None, 4326)]
    assert {r.document.rsplit("/", 1)[1]: r.reason for r in read("rejected").collect()} == {
        "cut": "not valid JSON", "empty": "not valid JSON", "comma": "not valid JSON", "word": "not valid JSON",
        "list": "not a FeatureCollection", "open": "malformed coordinates", "line": "unsupported geometry type"}

    (tmp_path / "in/wards/a").write_text(collection())
    load_geojson_folder(spark, str(tmp_path / "in"), {}, out)
    assert [r.gid for r in read("stored/wards").collect()] == [3]
