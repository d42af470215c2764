"""Folders of shapefiles with different attributes. All files are made up for the test."""

from geotally.plans.deliveries import load_shapefile_folder

from .test_shapefile import FAR, HOLE, SQUARE, write_shapefile


def metadata(code):
    return (f'<m xmlns:gmd="http://www.isotc211.org/2005/gmd">EPSG::9999<gmd:referenceSystemIdentifier>'
            f"<gmd:code>{code}</gmd:code></gmd:referenceSystemIdentifier></m>")


def test_layers_load_side_by_side_and_bad_ones_are_rejected(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    write_shapefile(folder / "towns", [[SQUARE, HOLE], None], [("GID", "N", 18, 0), ("CODE", "C", 6, 0)], [("70", "007"), ("71", "Ærø ")])
    write_shapefile(folder / "wards", [[FAR]], [("WARD", "N", 4, 0)], [("12",)])
    for name in ("silent", "broken", "mercator"):
        write_shapefile(folder / name, [[FAR]], [("WARD", "N", 4, 0)], [("1",)])
    documents = {"towns": metadata("urn:ogc:def:crs:EPSG::4269"), "wards": metadata("urn:ogc:def:crs:EPSG::4326"),
                 "mercator": metadata("urn:ogc:def:crs:EPSG::3857"), "broken": "<m><gmd:code>"}
    for name, text in documents.items():
        (folder / f"{name}.shp.iso.xml").write_text(text)

    for _ in range(2):  # the second load replaces the first
        found = load_shapefile_folder(spark, str(folder), {"towns": "code", "wards": "ward"}, out)
        assert sorted(map(tuple, found.collect())) == [
            ("towns", 70, "007", 4269, 4326, 96.0), ("towns", 71, "Ærø", 4269, 4326, None), ("wards", 1, "12", 4326, 4326, 1.0)]
    box = ["xmin", "ymin", "xmax", "ymax"]
    assert spark.read.parquet(f"{out}/stored/towns").columns == ["gid", "code", "geom", "srid", *box]
    assert spark.read.parquet(f"{out}/stored/wards").columns == ["gid", "ward", "geom", "srid", *box]
    rejected = {r.layer: (r.srid, r.reason) for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {"silent": (None, "no srid in its metadata"), "broken": (None, "no srid in its metadata"),
                        "mercator": (3857, "unsupported srid")}
