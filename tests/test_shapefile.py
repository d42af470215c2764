"""Shapefile reading: hand-built files with holes, islands, null shapes, deleted
records, Z values and a declared code page, read back exactly.

All files here are made up for the test and written byte by byte.
"""

import datetime as dt
import struct
import tracemalloc

import pytest

from geotally.sources.shapefile import ShapefileDataSource, polygon_rings, read_shapefile

# Rings as [x, y] lists, closed. Shells run clockwise, holes counter-clockwise.
SQUARE = [[0, 0], [0, 10], [10, 10], [10, 0], [0, 0]]
HOLE = [[2, 2], [4, 2], [4, 4], [2, 4], [2, 2]]
ISLAND = [[2.5, 2.5], [2.5, 3.5], [3.5, 3.5], [3.5, 2.5], [2.5, 2.5]]
FAR = [[20, 0], [20, 1], [21, 1], [21, 0], [20, 0]]
FAR_HOLE = [[20.2, 0.2], [20.8, 0.2], [20.8, 0.8], [20.2, 0.8], [20.2, 0.2]]


def _record(shape_type, rings, with_z):
    if shape_type == 0:
        return struct.pack("<i", 0)
    pts = [p for r in rings for p in r]
    xs = [p[0] for p in pts]
    ys = [p[1] for p in pts]
    parts, at = [], 0
    for r in rings:
        parts.append(at)
        at += len(r)
    body = struct.pack("<i4d2i", shape_type, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    body += struct.pack(f"<{len(parts)}i", *parts)
    body += struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
    if with_z:
        body += struct.pack("<2d", 0.0, 1.0) + struct.pack(f"<{len(pts)}d", *[5.0] * len(pts))
    return body


def write_shapefile(stem, shapes, fields, rows, *, shape_type=5, deleted=(), cpg=None, encoding="utf-8"):
    """Writes stem.shp/.shx/.dbf (and .cpg): shapes are ring lists or None for a null shape."""
    contents = [_record(0 if s is None else shape_type, s, shape_type == 15) for s in shapes]
    shp_body, shx_body, offset = b"", b"", 50
    for i, c in enumerate(contents, start=1):
        shp_body += struct.pack(">2i", i, len(c) // 2) + c
        shx_body += struct.pack(">2i", offset, len(c) // 2)
        offset += 4 + len(c) // 2

    def header(total_len):
        return (struct.pack(">i5ii", 9994, 0, 0, 0, 0, 0, total_len // 2)
                + struct.pack("<2i8d", 1000, shape_type, 0, 0, 30, 30, 0, 0, 0, 0))

    (stem.parent / f"{stem.name}.shp").write_bytes(header(100 + len(shp_body)) + shp_body)
    (stem.parent / f"{stem.name}.shx").write_bytes(header(100 + len(shx_body)) + shx_body)
    record_len = 1 + sum(f[2] for f in fields)
    header_len = 32 + 32 * len(fields) + 1
    dbf = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(rows), header_len, record_len)
    for name, kind, width, decimals in fields:
        dbf += name.encode("ascii").ljust(11, b"\x00") + kind.encode() + b"\x00" * 4
        dbf += bytes([width, decimals]) + b"\x00" * 14
    dbf += b"\x0d"
    for i, row in enumerate(rows):
        rec = b"*" if i in deleted else b" "
        for (name, kind, width, _), value in zip(fields, row):
            raw = value.encode(encoding) if isinstance(value, str) else value
            rec += raw.ljust(width, b" ") if kind == "C" else raw.rjust(width, b" ")
        dbf += rec
    (stem.parent / f"{stem.name}.dbf").write_bytes(dbf + b"\x1a")
    if cpg:
        (stem.parent / f"{stem.name}.cpg").write_text(cpg)


FIELDS = [("NAME", "C", 12, 0), ("CODE", "N", 5, 0), ("SHARE", "N", 8, 3), ("DAY", "D", 8, 0),
          ("OK", "L", 1, 0)]


@pytest.fixture(scope="module")
def layer_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("shapes")
    write_shapefile(
        folder / "alpha",
        [
            [SQUARE, HOLE, ISLAND],              # shell with a hole, and an island inside the hole
            None,                                # null shape
            [FAR, SQUARE, HOLE],                 # two shells; the hole belongs to the square
            [FAR],                               # deleted in the .dbf
            [FAR_HOLE],                          # a lone counter-clockwise ring that no shell holds
        ],
        FIELDS,
        [
            ["Maple", b"12", b"0.500", b"20230115", b"T"],
            ["  Oak", b"", b"", b"", b"?"],
            ["Elm", b"-7", b"12.250", b"19991231", b"f"],
            ["Gone", b"1", b"1.000", b"20200101", b"T"],
            ["Ash", b"00042", b"*****", b"00000000", b"N"],
        ],
        deleted={3},
    )
    write_shapefile(
        folder / "beta",
        [[SQUARE]],
        FIELDS,
        [["Café", b"3", b"1.5", b"20240229", b"Y"]],
        shape_type=15,
        cpg="1252",
        encoding="cp1252",
    )
    return folder


def _canon(geom):
    return sorted(sorted(tuple(map(tuple, ring)) for ring in poly) for poly in geom) if geom else geom


def test_reads_every_record_with_typed_attributes(spark, layer_dir):
    df = read_shapefile(spark, str(layer_dir), records_per_split=2, srid=4269)
    assert df.columns == ["layer", "gid", "name", "code", "share", "day", "ok", "geom", "srid"]
    assert dict(df.dtypes)["code"] == "int" and dict(df.dtypes)["share"] == "double"
    rows = {(r.layer, r.gid): r for r in df.collect()}
    assert sorted(rows) == [("alpha", 1), ("alpha", 2), ("alpha", 3), ("alpha", 5), ("beta", 1)]
    a1 = rows[("alpha", 1)]
    assert (a1.name, a1.code, a1.share, a1.day, a1.ok, a1.srid) == ("Maple", 12, 0.5, dt.date(2023, 1, 15), True, 4269)
    a2 = rows[("alpha", 2)]
    assert (a2.name, a2.code, a2.share, a2.day, a2.ok, a2.geom) == ("  Oak", None, None, None, None, None)
    a3 = rows[("alpha", 3)]
    assert (a3.code, a3.share, a3.day, a3.ok) == (-7, 12.25, dt.date(1999, 12, 31), False)
    a5 = rows[("alpha", 5)]
    assert (a5.code, a5.share, a5.day, a5.ok) == (42, None, None, False)
    b1 = rows[("beta", 1)]
    assert (b1.name, b1.day, b1.ok) == ("Café", dt.date(2024, 2, 29), True)


def _floats(ring):
    return [[float(x), float(y)] for x, y in ring]


def test_rings_become_polygons_with_their_holes(spark, layer_dir):
    df = read_shapefile(spark, str(layer_dir / "alpha.shp"), records_per_split=1)
    geoms = {r.gid: r.geom for r in df.collect()}
    assert _canon(geoms[1]) == _canon([[_floats(SQUARE), _floats(HOLE)], [_floats(ISLAND)]])
    assert _canon(geoms[3]) == _canon([[_floats(FAR)], [_floats(SQUARE), _floats(HOLE)]])
    assert _canon(geoms[5]) == _canon([[_floats(FAR_HOLE)]])


def test_z_values_are_dropped(spark, layer_dir):
    geom = read_shapefile(spark, str(layer_dir / "beta.shp")).first().geom
    assert geom == [[_floats(SQUARE)]]


def test_record_ranges_split_the_work(spark, layer_dir):
    df = read_shapefile(spark, str(layer_dir), records_per_split=2)
    assert df.rdd.getNumPartitions() == 4  # alpha: 5 records in 3 ranges, beta: 1
    assert df.count() == 5


def test_orphan_hole_becomes_its_own_polygon():
    import numpy as np

    pts = np.array(HOLE, dtype=float)
    assert polygon_rings(np.array([0]), pts) == [[_floats(HOLE)]]


def test_mismatched_attributes_are_rejected(spark, tmp_path):
    write_shapefile(tmp_path / "a", [[SQUARE]], FIELDS, [["A", b"1", b"1", b"20200101", b"T"]])
    write_shapefile(tmp_path / "b", [[SQUARE]], FIELDS[:2], [["B", b"2"]])
    with pytest.raises(Exception, match="attribute columns"):
        read_shapefile(spark, str(tmp_path)).collect()


def test_shapefiles_load_as_stored_layers(spark, layer_dir, tmp_path):
    from geotally.plans.layers import load_shapefiles

    out = str(tmp_path / "loaded")
    report = {(r.layer, r.gid): r.status for r in load_shapefiles(spark, str(layer_dir), 4269, out).collect()}
    assert report == {("alpha", 1): "stored", ("alpha", 2): "quarantined", ("alpha", 3): "stored",
                      ("alpha", 5): "stored", ("beta", 1): "stored"}
    stored = spark.read.parquet(f"{out}/stored/alpha")
    assert sorted(r.gid for r in stored.collect()) == [1, 3, 5]
    assert {r.srid for r in stored.collect()} == {4326}
    assert {"xmin", "ymin", "xmax", "ymax"} <= set(stored.columns)
    quarantined = spark.read.parquet(f"{out}/quarantine/alpha").collect()
    assert [(r.gid, r.reason) for r in quarantined] == [(2, "null geometry")]


def _box(x0, y0, x1, y1, clockwise):
    ring = [[x0, y0], [x0, y1], [x1, y1], [x1, y0], [x0, y0]]
    return ring if clockwise else ring[::-1]


def test_generated_layers_read_back_intact(spark, tmp_path):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Each record: up to three shells in separate grid cells, each with an optional hole.
    shell = st.tuples(st.integers(0, 20), st.integers(0, 20), st.booleans())
    record = st.one_of(st.none(), st.lists(shell, min_size=1, max_size=3, unique_by=lambda s: (s[0], s[1])))
    runs = iter(range(1000))

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(record, min_size=1, max_size=12), st.integers(1, 5))
    def check(records, per_split):
        folder = tmp_path / f"gen{next(runs)}"
        folder.mkdir()
        shapes, expected = [], []
        for rec in records:
            if rec is None:
                shapes.append(None)
                expected.append(None)
                continue
            rings, polys = [], []
            for cx, cy, holed in rec:
                x0, y0 = cx * 10.0, cy * 10.0
                poly = [_box(x0, y0, x0 + 8, y0 + 8, True)]
                if holed:
                    poly.append(_box(x0 + 2, y0 + 2, x0 + 5, y0 + 5, False))
                rings += poly
                polys.append(poly)
            shapes.append(rings)
            expected.append(polys)
        rows = [[f"r{i}", str(i).encode(), b"1.0", b"20200101", b"T"] for i in range(len(records))]
        write_shapefile(folder / "layer", shapes, FIELDS, rows)
        back = {r.gid: r for r in read_shapefile(spark, str(folder), records_per_split=per_split).collect()}
        assert sorted(back) == list(range(1, len(records) + 1))
        for i, polys in enumerate(expected, start=1):
            got = back[i].geom
            if polys is None:
                assert got is None
            else:
                want = [[_floats(r) for r in p] for p in polys]
                assert _canon(got) == _canon(want)
            assert back[i].code == i - 1

    check()


def _comb(teeth):
    """A clockwise ring with two vertices for each tooth."""
    return [[0, 0], *([x, 1 + x % 2] for x in range(2 * teeth)), [2 * teeth, 0], [0, 0]]


@pytest.mark.parametrize("n, teeth, columns", [(150, 1000, 1), (600, 1, 60)], ids=["detailed shapes", "wide attributes"])
def test_a_task_holds_a_small_part_of_what_it_reads(tmp_path, n, teeth, columns):
    fields = [(f"TEXT{c}", "C", 250, 0) for c in range(columns)]
    write_shapefile(tmp_path / "large", [[_comb(teeth)]] * n, fields, [(str(i),) * columns for i in range(n)], deleted={n // 2})
    source = ShapefileDataSource({"path": str(tmp_path)})
    reader = source.reader(source.schema())
    (split,) = reader.partitions()
    assert next(reader.read(split))["geom"][0].as_py() == [[_comb(teeth)]]
    tracemalloc.start()
    found = [row for batch in reader.read(split) for row in zip(batch["gid"].to_pylist(), batch["text0"].to_pylist())]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(i + 1, str(i)) for i in range(n) if i != n // 2]
    assert peak < 3 << 20


def test_few_large_shapes_are_shared_among_tasks(spark, tmp_path):
    write_shapefile(tmp_path / "coasts", [[_comb(1000)], None] * 60, [("NAME", "C", 4, 0)], [(str(i),) for i in range(120)])
    layer = read_shapefile(spark, str(tmp_path))
    assert layer.rdd.getNumPartitions() >= min(4, spark.sparkContext.defaultParallelism)
    assert sorted((r.gid, r.name, r.geom) for r in layer.collect()) == [
        (i + 1, str(i), None if i % 2 else [[_comb(1000)]]) for i in range(120)]
