"""Stored layers by map window, and SRIDs against metadata documents, compared with plain Python."""

import glob
import json
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq
import pytest

from geotally.plans import layers, provenance, windows
from geotally.sources.stored_layers import Window, read_window

from . import brute

GEOM = "array<array<array<array<double>>>>"


def table(folder, name, columns=None):
    return pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()


def rect(x, y, w, h):
    x, y = float(x), float(y)
    return [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]


def box(geom):
    points = [v for polygon in geom for ring in polygon for v in ring]
    return min(p[0] for p in points), min(p[1] for p in points), max(p[0] for p in points), max(p[1] for p in points)


def test_windows_of_hand_made_areas(spark, tmp_path):
    frame = [rect(0, 0, 10, 10), rect(2, 2, 6, 6)]
    areas = {1: [frame], 2: [[rect(20, 0, 1, 1)]], 3: [], 4: None, 5: [[rect(3, 3, 1, 1)]]}
    layer = spark.createDataFrame([(k, g) for k, g in areas.items()], f"gid long, geom {GEOM}")
    layers.store_layer(layer, str(tmp_path / "layer"))

    def shown(*window):
        return sorted(r.gid for r in read_window(spark, str(tmp_path / "layer"), Window(*window)).collect())

    assert shown(5, 5, 6, 6) == []           # in the hole
    assert shown(4, 4, 5, 5) == [5]          # touches a corner
    assert shown(1, 1, 1.5, 1.5) == [1]      # inside the area
    assert shown(-1, -1, 30, 30) == [1, 2, 5]
    assert shown(21, 1, 22, 2) == [2]
    assert shown(50, 50, 60, 60) == []


def test_a_small_window_reads_few_files(spark, small, tmp_path):
    path = str(tmp_path / "bg")
    layers.store_layer(spark.read.parquet(f"{small}/block_groups.parquet"), path, partitions=6)
    every = {f.rsplit("/", 1)[1] for f in glob.glob(f"{path}/part-*.parquet")}
    x0, y0, x1, y1 = box(table(small, "block_groups")[0]["geom"])
    near = read_window(spark, path, Window(x0, y0, x1, y1))
    assert 0 < len(near.inputFiles()) < len(every) / 2
    assert "LessThanOrEqual(xmin" in near._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("window", [windows.SHOWN, Window(-124.0, 25.0, -123.9, 25.2)])
def test_window_features(spark, small, tmp_path, window):
    found = windows.window_features(spark, small, window, str(tmp_path / "out")).collect()
    shape = [[rect(window.xmin, window.ymin, window.xmax - window.xmin, window.ymax - window.ymin)]]
    want = {(name, r["gid"], *box(r["geom"])) for name in layers.LAYERS for r in table(small, name)
            if r["geom"] and brute.intersects(r["geom"], shape)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    document = json.load(open(tmp_path / "out/window/document/document.json"))
    assert sorted((f["properties"]["layer"], int(f["id"])) for f in document["features"]) == sorted(w[:2] for w in want)


def epsg(xml):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    codes = [m.group(1) for i in root.iter("{http://www.isotc211.org/2005/gmd}referenceSystemIdentifier")
             for m in [re.search(r"EPSG::(\d+)", "".join(i.itertext()))] if m]
    return int(codes[0]) if codes else None


def expected_report(folder):
    codes = {r["path"]: epsg(r["xml"]) for r in table(folder, "layer_files")}
    rows = {n: [(r["gid"], r["srid"]) for r in table(folder, n, ["gid", "srid"])] for n in layers.LAYERS}
    report, covered, wrong = [], {n: set() for n in rows}, set()
    for s in table(folder, "layer_sources"):
        code = codes.get(s["path"])
        here = [(g, srid) for g, srid in rows[s["layer"]] if s["first_gid"] <= g <= s["last_gid"]]
        bad = {g for g, srid in here if code is not None and srid != code}
        covered[s["layer"]] |= {g for g, _ in here}
        wrong |= {(s["layer"], g) for g in bad}
        report.append((s["source_id"], s["layer"], s["path"], code, len(here), len(bad),
                       "unknown" if code is None else "disagree" if bad else "ok"))
    for name, own in rows.items():
        rest = sum(g not in covered[name] for g, _ in own)
        report += [(None, name, None, None, rest, 0, "unknown")] if rest else []
    return report, wrong


@pytest.fixture(params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_srid_report(spark, folder):
    want, _ = expected_report(folder)
    assert Counter(tuple(r) for r in provenance.layer_srid_report(spark, folder).collect()) == Counter(want)


def test_loading_rejects_rows_that_their_metadata_contradict(spark, folder, tmp_path):
    _, wrong = expected_report(folder)
    assert wrong
    out = str(tmp_path / "out")
    status = {(r.layer, r.gid): r.status for r in layers.load_layers(spark, folder, out).collect()}
    assert {status[w] for w in wrong} == {"quarantined"}
    reasons = {r.gid for r in spark.read.parquet(f"{out}/quarantine/block_groups").where("reason = 'srid differs from metadata'").collect()}
    assert reasons <= {g for n, g in wrong if n == "block_groups"}
    sources = {r.source_id: r.metadata_srid for r in spark.read.parquet(f"{out}/metadata").collect()}
    assert sources == {r[0]: r[3] for r in expected_report(folder)[0] if r[0] is not None}
