"""The areas of every case against point location in plain Python."""

import math

from geotally.plans import geography

from . import brute
from .test_selections import rows


def test_every_case_has_the_areas_that_hold_it(spark, small):
    latest = {}
    for r in sorted(rows(small, "eviction_cases"), key=lambda r: r["recorded_at"]):
        latest[r["case_no"]] = r
    layers = [sorted(((a["gid"], a[code], a["geom"]) for a in rows(small, layer) if a["geom"]), key=lambda a: a[0])
              for layer, code, _ in geography.AREAS]
    known = {}

    def areas(point):
        point = tuple(point or ())
        if len(point) != 2 or not all(map(math.isfinite, point)) or point == (0.0, 0.0):
            return (None,) * 4
        if point not in known:
            known[point] = tuple(next((code for _, code, geom in layer if brute.locate(*point, geom) == 2), None) for layer in layers)
        return known[point]

    found = geography.case_geography_table(spark, small).collect()
    assert len(found) == len(latest)
    assert {r.case_no: tuple(r)[1:] for r in found} == {
        c: (r["filing_date"], *areas(r["defendant_address_point"])) for c, r in latest.items()}
    assert all(any(a[i] is not None for a in known.values()) for i in range(4))
