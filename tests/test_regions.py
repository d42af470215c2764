"""Merged areas and connected components against step-by-step versions in plain Python."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from geotally.operators.graph import connected_components
from geotally.operators.regions import merge_small_areas
from geotally.plans.patterns import stable_rate_areas
from tests import brute
from tests.shapes import GEOM, box, segments


def merged_step_by_step(shapes, sizes, county, least):
    owners = defaultdict(set)
    for gid, geom in shapes.items():
        for edge in segments(geom):
            owners[edge, county[gid]].add(gid)
    borders = {(a, b) for gids in owners.values() for a in gids for b in gids}
    region = {gid: gid for gid in shapes}
    while True:
        total = Counter()
        for gid, n in sizes.items():
            total[region[gid]] += n
        options = [(total[region[a]], region[a], total[region[b]], region[b]) for a, b in borders
                   if region[a] != region[b] and total[region[a]] < least]
        if not options:
            return {gid: (r, total[r]) for gid, r in region.items()}
        _, a, _, b = min(options)
        region = {gid: min(a, b) if r in (a, b) else r for gid, r in region.items()}


def test_merges_follow_sizes_ties_and_counties(spark):
    rng = random.Random(5)
    places = [(x, y) for x in range(14) for y in range(9) if rng.random() < 0.85] + [(30, 30), (31, 31)]
    rng.shuffle(places)
    rows = [(gid, rng.choice([0, 0, 10, 10, 40, 100, 150]), x // 8, [[box(x, y)]]) for gid, (x, y) in enumerate(places)]
    areas = spark.createDataFrame(rows, f"gid long, n long, county long, geom {GEOM}")
    found = {r.gid: (r.region, r.region_size) for r in merge_small_areas(areas, "gid", "n", 100, ["county"]).collect()}
    assert found == merged_step_by_step(*({r[0]: r[i] for r in rows} for i in (3, 1, 2)), 100)


def test_block_groups_and_their_written_rates(spark, small, tmp_path):
    groups = pq.read_table(f"{small}/block_groups.parquet").to_pylist()
    found = stable_rate_areas(spark, small, min_renters=400, output=str(tmp_path)).collect()
    want = merged_step_by_step({g["gid"]: g["geom"] for g in groups}, {r.gid: r.renters for r in found},
                               {g["gid"]: (g["statefp"], g["countyfp"]) for g in groups}, 400)
    assert {r.gid: (r.area_id, r.area_renters) for r in found} == want and len(set(want.values())) < len(want)
    points = Counter((*c["defendant_address_point"], c["filing_date"].year) for c in pq.read_table(f"{small}/eviction_cases.parquet").to_pylist()
                     if c["defendant_address"] is not None and c["defendant_address_point"])
    filings = Counter()
    for g in groups:
        x0, y0, x1, y1 = brute.bbox(g["geom"])
        for (x, y, year), n in points.items():
            if x0 < x < x1 and y0 < y < y1 and brute.locate(x, y, g["geom"]) == 2:
                filings[want[g["gid"]][0], year] += n
    assert {(r.area_id, r.filing_year): (r.n_filings, r.filing_rate) for r in spark.read.parquet(f"{tmp_path}/rates").collect()} == {
        (a, y): (filings[a, y], (200 * filings[a, y] + n) // (2 * n) if n else 0) for a, n in set(want.values()) for y in range(2016, 2024)}


def test_components_that_span_tasks(spark):
    ids = list(range(600))
    random.Random(1).shuffle(ids)
    path, star = ids[:400], ids[400:]
    links = [*zip(path, path[1:]), *((star[0], i) for i in star[1:]), (None, 3), (900, 900)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = connected_components(session.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((i, min(group)) for group in (path, star) for i in group)
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
