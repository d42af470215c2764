"""Published features and detected SRIDs against plain Python over whole tables."""

import json
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from geotally.plans import keys, layers, overlay

from .test_nearest import to_border
from .test_selections import rows

CODE = "{http://www.isotc211.org/2005/gmd}referenceSystemIdentifier"


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.01"


def document(out):
    return json.load(open(out / "document/document.json"))["features"]


def test_detected_srids(spark, folder):
    want = {}
    for r in rows(folder, "layer_files"):
        try:
            codes = [re.search(r"EPSG::(\d+)", "".join(i.itertext())) for i in ET.fromstring(r["xml"]).iter(CODE)]
        except ET.ParseError:
            codes = []
        want[r["path"]] = next((int(c.group(1)) for c in codes if c), None)
    found = {r.path: r.srid for r in layers.detect_srid(spark, folder).collect()}
    assert found == want and {None, 4269} <= set(want.values())


def test_states_by_code(spark, folder, tmp_path):
    states = rows(folder, "states")
    wanted = {k for r in rows(folder, "key_lists") if r["list_name"] == "states" for k in r["line"].split()}
    want = {str(s["gid"]): (s["stusps"], s["name"], s["geom"]) for s in states if s["stusps"] in wanted}
    found = keys.state_features(spark, folder, output=str(tmp_path / "out")).collect()
    assert want and {r.id: (r.stusps, r.name) for r in found} == {k: v[:2] for k, v in want.items()}
    for f in document(tmp_path / "out"):
        code, name, geom = want.pop(f["id"])
        assert f["properties"] == {"stusps": code, "name": name}
        flat = lambda g: [c for p in g for r in p for v in r for c in v]
        assert flat(f["geometry"]["coordinates"]) == pytest.approx(flat(geom), abs=1e-9)
    assert not want


def test_states_come_before_zip_areas(spark, folder, tmp_path):
    want = [(1, str(r["gid"])) for r in rows(folder, "states")] + [(2, str(r["gid"])) for r in rows(folder, "zip_areas")]
    found = keys.concat_layers(spark, folder, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, found)) == sorted(want)
    written = [(1 if "stusps" in f["properties"] else 2, f["id"]) for f in document(tmp_path / "out")]
    assert sorted(written) == sorted(want) and [w[0] for w in written] == sorted(w[0] for w in want)


def test_tenure_features_keep_every_census_match(spark, folder, tmp_path):
    names, census = defaultdict(list), defaultdict(list)
    for t in rows(folder, "tracts"):
        names[t["statefp"], t["countyfp"], t["tractce"]].append(t["name"])
    for c in rows(folder, "housing_census"):
        census[c["tract"], str(c["block_group"])].append(c)
    want = Counter((b["geoid"], *c.values()) for b in rows(folder, "block_groups") if b["countyfp"] == "025"
                   for name in names[b["statefp"], b["countyfp"], b["tractce"]] for c in census[name, b["blkgrpce"]])
    assert want and Counter(map(tuple, overlay.tenure_features(spark, folder, output=str(tmp_path / "out")).collect())) == want
    assert Counter((f["id"], *f["properties"].values()) for f in document(tmp_path / "out")) == want


def test_simplified_block_groups_stay_close(spark, folder):
    areas = {b["gid"]: b for b in rows(folder, "block_groups") if b["countyfp"] == "025"}
    for r in overlay.county_block_groups(spark, folder).collect():
        b = areas.pop(r.gid)
        assert r.id == (b["tractce"] + b["blkgrpce"]).lstrip("0")
        before = {tuple(v) for p in b["geom"] for ring in p for v in ring}
        shape = json.loads(r.geometry)["coordinates"]
        after = {tuple(v) for p in shape for ring in p for v in ring}
        assert {tuple(round(c, 7) for c in v) for v in after} <= {tuple(round(c, 7) for c in v) for v in before}
        assert max(to_border(*v, shape) for v in before) <= 1e-4 + 1e-9
    assert not areas
