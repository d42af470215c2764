"""The stored case table keeps every case, whichever of several tied records a batch offers."""

import datetime as dt

from pyspark.sql import functions as F

from geotally.plans import cases
from geotally.sources import case_table
from geotally.sources.case_table import CaseTable
from geotally.streaming import cases as streams

RAW = streams.RAW_CASE_SCHEMA


def raw(spark, rows):
    """Case records made up for the test: number, filing date, day of recording."""
    return spark.createDataFrame(
        [(no, day, "1 Main St", [0.5, 0.5], dt.datetime(2024, 1, recorded)) for no, day, recorded in rows], RAW)


def stored(table):
    return {r.case_no: r.filing_year for r in table.read().collect()}


def test_a_tie_across_years_keeps_every_other_case(spark, tmp_path):
    table = CaseTable(spark, str(tmp_path / "cases"))
    old = [(f"a{y}", dt.date(y, 5, 1), 1) for y in (2019, 2020, 2021)]
    cases.ingest(raw(spark, old), table, str(tmp_path / "rejected"))
    tied = raw(spark, [("new", dt.date(2019, 3, 1), 2), ("new", dt.date(2020, 3, 1), 2)])
    unstable = cases.collapse_cases(tied).withColumn(
        "filing_year", F.when(F.rand() < 0.5, 2019).otherwise(2020).cast("int"))
    for i in range(4):
        table.merge(unstable, f"batch-{i}")
        assert {"a2019", "a2020", "a2021", "new"} == set(stored(table))


def test_rejected_rows_of_a_batch_are_kept(spark, tmp_path):
    table = CaseTable(spark, str(tmp_path / "cases"))
    cases.ingest(raw(spark, [("a", dt.date(2020, 1, 1), 1)]), table, str(tmp_path / "rejected"))
    assert cases.upsert(table, raw(spark, [(None, dt.date(2020, 1, 1), 2), ("b", dt.date(2020, 1, 2), 2)]))
    assert set(stored(table)) == {"a", "b"}
    assert spark.read.parquet(f"{table.root}-rejected").count() == 1


def test_a_restarted_stream_and_a_new_checkpoint_lose_nothing(spark, tmp_path):
    source, table = str(tmp_path / "in"), CaseTable(spark, str(tmp_path / "cases"))

    def run(checkpoint):
        streams.start_case_ingest(streams.case_stream(spark, source), table.root, str(tmp_path / checkpoint),
                                  str(tmp_path / "rejected")).awaitTermination()

    raw(spark, [("a", dt.date(2020, 1, 1), 1)]).coalesce(1).write.mode("append").parquet(source)
    run("first")
    raw(spark, [("b", dt.date(2021, 1, 1), 1)]).coalesce(1).write.mode("append").parquet(source)
    run("first")
    assert {r.case_no: r.copies for r in table.read().collect()} == {"a": 1, "b": 1}
    source = str(tmp_path / "other")
    raw(spark, [("c", dt.date(2022, 1, 1), 1)]).coalesce(1).write.parquet(source)
    run("second")
    assert set(stored(table)) == {"a", "b", "c"}


def test_large_counts_round_exactly(spark):
    from geotally.functions.rates import filing_rate_whole

    row = spark.range(1).select(filing_rate_whole(F.lit(15_000), F.lit(3_000_001)).alias("r")).first()
    assert row.r == 0


def test_appended_batches_rewrite_no_year_and_read_like_merged_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(case_table, "PENDING", 3)
    table = CaseTable(spark, str(tmp_path / "cases"))
    batches = [[("a", 2019, 5), ("b", 2019, 5), ("c", 2019, 5)], [("a", 2020, 5), ("b", 2020, 4)], [("c", 2021, 6)], [("a", 2022, 5), ("d", 2019, 1)]]
    for i, rows in enumerate(batches):
        batch = cases.collapse_cases(raw(spark, [(no, dt.date(year, 1, 1), day) for no, year, day in rows]))
        assert table.append(batch, f"batch-{i}") and not table.append(batch, f"batch-{i}")
        assert len(list(tmp_path.glob("cases/parts/*"))) == (i >= 2)
    assert {r.case_no: (r.filing_year, r.copies) for r in table.read().collect()} == {"a": (2022, 3), "b": (2019, 2), "c": (2021, 2), "d": (2019, 1)}
