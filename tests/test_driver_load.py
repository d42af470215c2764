"""Tables that grow with the map are joined on the executors; only a small layer is broadcast, to locate points."""

import re

from geotally.plans import evictions, overlay, patterns
from geotally.sources.tables import Tables
from tests.plans import plan


def broadcast_keys(df) -> set[str]:
    return set(re.findall(r"BroadcastHashJoin \[(?:\w+\()*(\w+)", plan(df)))


def test_apportioned_rates_broadcast_no_growing_table(spark, small):
    assert broadcast_keys(patterns.apportioned_filing_rates(spark, small)) <= {"_gl", "_gx", "_a_key"}


def test_published_rows_broadcast_no_growing_table(spark, small):
    t = Tables(spark, small)
    for rows in (evictions.eviction_rate_rows, evictions.eviction_point_rows, evictions.combined_rows):
        assert broadcast_keys(rows(t.county_years, t.eviction_cases, t.block_groups, t.tracts, t.housing_census)) <= {"_gl", "_gx", "_a_key"}
    assert not broadcast_keys(overlay.within_districts(t))
