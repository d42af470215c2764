"""Bursts from a stream that is stopped and restarted, against plain Python. All cases are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

from geotally.streaming.bursts import read_bursts, start_filing_bursts
from geotally.streaming.cases import RAW_CASE_SCHEMA, case_stream


def bursts_by_hand(rows):
    days = defaultdict(lambda: defaultdict(set))
    for case, day, address, *_ in rows:
        if address is not None:
            days[" ".join(address.lower().split())][day].add(case)
    found = []
    for address, cases in days.items():
        runs = []
        for day in sorted(cases):
            if not runs or (day - runs[-1][-1]).days > 7:
                runs.append([])
            runs[-1].append(day)
        found += [(address, run[0], run[-1], len(set().union(*(cases[d] for d in run)))) for run in runs]
    return sorted(b for b in found if b[3] >= 5)


def test_late_and_repeated_records_across_restarts(spark, tmp_path):
    rng = random.Random(2)
    addresses = ["1 Elm St", "1  ELM st ", "2 Oak Ave", "3 Fir Rd", None]
    source, output, checkpoint = (str(tmp_path / name) for name in ("source", "output", "checkpoint"))
    assert read_bursts(spark, output).isEmpty()
    seen = []
    for step in range(3):
        rows = [(f"c{rng.randrange(25)}", dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(300)), rng.choice(addresses[step:]), None, None)
                for _ in range(150)] + seen[:20]
        seen += rows
        spark.createDataFrame(rows, RAW_CASE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if step == 2:
            # As if the stream had died after writing its second batch but before noting so.
            for name in ("1", ".1.crc"):
                (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)
        start_filing_bursts(case_stream(spark, source), output, checkpoint).awaitTermination()
        assert sorted(map(tuple, read_bursts(spark, output).collect())) == bursts_by_hand(seen) != []


def test_late_days_of_known_cases_need_no_state_in_memory(spark, tmp_path):
    source, output, checkpoint = (str(tmp_path / name) for name in ("source", "output", "checkpoint"))
    rows = []
    for days in ((1, 15, 15), (8, 15, 28)):
        batch = [(f"c{i}", dt.date(2020, 1, day), "1 Elm St", None, None) for i in range(5) for day in days]
        spark.createDataFrame(batch, RAW_CASE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        rows += batch
    query = start_filing_bursts(case_stream(spark, source), output, checkpoint)
    query.awaitTermination()
    assert sorted(map(tuple, read_bursts(spark, output).collect())) == bursts_by_hand(rows) != []
    assert not query.lastProgress["stateOperators"]
