"""The built spines against the block groups, and against shares of overlap computed in plain Python."""

from geotally.plans import spines

from .test_patterns import shared_area
from .test_selections import rows


def test_spines_hold_every_block_group_once_a_year(spark, small, tmp_path):
    areas, districts = rows(small, "block_groups"), rows(small, "council_districts")
    county = [b for b in areas if b["countyfp"] == "025"]
    share = lambda b, d: 100 * shared_area(b["geom"], d["geom"]) / shared_area(b["geom"], b["geom"])
    city = [b for b in areas if any(share(b, d) > 20 for d in districts)]
    want = {(name, str(b["gid"]), (b["tractce"].lstrip("0") + b["blkgrpce"]), year)
            for name, some in (("county_years", county), ("city_years", city)) for b in some for year in range(2016, 2024)}
    for _ in range(2):  # the second run replaces the first
        found = spines.build_year_spines(spark, small, output=str(tmp_path / "out")).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
    shapes = {r.gid: r.geom for r in spark.read.parquet(str(tmp_path / "out/county_years")).collect()}
    assert shapes == {str(b["gid"]): b["geom"] for b in county}
