"""Folders of key files and the documents published for them. The files are made up for the test."""

import json

from geotally.plans.keys import publish_key_files
from geotally.sources import geojson as J

GEOM = "array<array<array<array<double>>>>"


def test_one_document_for_each_key_file(spark, tmp_path):
    square = [[[[0.0, 0.0], [0.0, 1.0], [1.0, 1.0], [0.0, 0.0]]]]
    states = spark.createDataFrame([(i, c, f'The "{c}"', square) for i, c in enumerate(["WI", "IL", "il", "'MN'"])],
                                   f"gid long, stusps string, name string, geom {GEOM}")
    zips = spark.createDataFrame([(i, f"{i:05d}", square) for i in range(2000)], f"gid long, zcta5ce20 string, geom {GEOM}")
    folder = tmp_path / "keys"
    folder.mkdir()
    files = {"states.txt": "WI il\r\n\r\n WI\t'MN'\nXX", "zips_1.txt": "\n".join(f"{i:05d}" for i in range(0, 2000, 2)),
             "zips_none.txt": "99999 7", "zips_empty.txt": "", "notes.txt": "WI 00001"}
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())

    found = publish_key_files(spark, str(folder), states, zips, str(tmp_path / "out")).collect()
    want = {("states.txt", "0", "WI"), ("states.txt", "2", "il"), ("states.txt", "3", "'MN'"),
            *(("zips_1.txt", str(i), f"{i:05d}") for i in range(0, 2000, 2))}
    assert {tuple(r) for r in found} == want and len(found) == len(want)

    documents = {p.name.removeprefix("file="): list(p.glob("part-*")) for p in (tmp_path / "out/document").glob("file=*")}
    assert set(documents) == set(files) - {"notes.txt"}
    for name, parts in documents.items():
        assert len(parts) == 1
        features = json.loads(parts[0].read_text())["features"]
        assert [f["id"] for f in features] == sorted(i for n, i, _ in want if n == name)
    back = J.read_features(spark, str(tmp_path / "out/document"))
    assert sorted(r.id for r in back.collect()) == sorted(w[1] for w in want)
