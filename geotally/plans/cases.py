"""Case-table jobs: clean ingest, merging later batches and refreshing the rate table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import rates as R
from geotally.operators import events as E
from geotally.plans import evictions as EV
from geotally.plans.publish import materialise
from geotally.session import fresh_output_dir
from geotally.sources import geojson as J
from geotally.sources.case_table import CASE_COLUMNS, CaseTable, YearTable
from geotally.sources.tables import Tables

DEFAULT_CUTOFF = dt.datetime(2024, 1, 1)


def point_status(point: str = E.POINT):
    """'missing' (NULL), 'malformed' (not exactly two finite numbers), 'zero' ([0, 0]) or 'ok'."""
    p = F.col(point)
    two_finite = (F.size(p) == 2) & F.forall(p, lambda c: c.isNotNull() & ~F.isnan(c)
                                             & (F.abs(c) < F.lit(float("inf"))))
    return (
        F.when(p.isNull(), "missing")
        .when(~two_finite, "malformed")
        .when((p[0] == 0) & (p[1] == 0), "zero")
        .otherwise("ok")
    )


def collapse_cases(raw: DataFrame) -> DataFrame:
    """One row per case_no: the record with the latest recorded_at, and how many rows it had.

    Ties on recorded_at may pick any of the tied rows. Rows without a case_no or
    filing_date must be removed before (see :func:`split_quarantine`).
    """
    status = point_status()
    ok = status == "ok"
    rows = raw.select(
        "case_no", "filing_date", F.year("filing_date").alias("filing_year"), E.ADDRESS,
        F.when(ok, F.col(E.POINT)[0]).alias("x"), F.when(ok, F.col(E.POINT)[1]).alias("y"),
        status.alias("point_status"), "recorded_at",
    )
    latest = rows.groupBy("case_no").agg(
        F.max_by(F.struct(*[c for c in rows.columns if c != "case_no"]), "recorded_at").alias("r"),
        F.count(F.lit(1)).alias("copies"),
    )
    return latest.select("case_no", "r.*", F.col("copies").cast("long").alias("copies")).select(*CASE_COLUMNS)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with a reason) — a row needs a case_no and a filing_date."""
    reason = (
        F.when(F.col("case_no").isNull(), "missing case_no")
        .when(F.col("filing_date").isNull(), "missing filing_date")
    )
    flagged = raw.withColumn("reason", reason)
    return flagged.where(F.col("reason").isNull()).drop("reason"), flagged.where(F.col("reason").isNotNull())


def ingest(raw: DataFrame, table: CaseTable, quarantine_path: str) -> DataFrame:
    good, bad = split_quarantine(raw)
    bad.write.mode("overwrite").parquet(quarantine_path)
    table.replace_all(collapse_cases(good))
    return table.read()


def ingest_eviction_cases(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Loads raw case records into a clean case table partitioned by filing year: one row
    per case number (latest record wins), points checked, repeats counted, bad rows
    quarantined. Rerunning replaces the table with the same content."""
    t = Tables(spark, tables_dir)
    out = output or fresh_output_dir(spark, "ingest_eviction_cases")
    return ingest(t.eviction_cases, CaseTable(spark, f"{out}/cases"), f"{out}/quarantine")


def batch_fingerprint(batch: DataFrame) -> str:
    """A content id of a batch, so the same batch applied twice is recognised."""
    row = batch.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}"


def upsert(table: CaseTable, raw_batch: DataFrame) -> bool:
    """Merges a batch of raw records; rejected rows go to a folder beside the table, one for each batch."""
    good, bad = split_quarantine(raw_batch)
    batch_id = batch_fingerprint(raw_batch)
    bad.write.mode("overwrite").parquet(f"{table.root}-rejected/batch={batch_id}")
    return table.merge(collapse_cases(good), batch_id)


def upsert_eviction_cases(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                          output: str | None = None) -> DataFrame:
    """Stores the cases recorded before ``cutoff``, then merges the later batch into the
    stored table by case number and returns the table after the merge."""
    t = Tables(spark, tables_dir)
    out = output or fresh_output_dir(spark, "upsert_eviction_cases")
    table = CaseTable(spark, f"{out}/cases")
    raw = t.eviction_cases
    before = raw.where(F.col("recorded_at") < F.lit(cutoff))
    after = raw.where(F.col("recorded_at") >= F.lit(cutoff))
    ingest(before, table, f"{out}/quarantine")
    upsert(table, after)
    return table.read()


# --- incremental rate refresh -----------------------------------------------

RATE_SCHEMA = ("gid string, filing_year int, id string, geog_name string, n_filings bigint, filing_rate decimal(18,2), "
               "owner_count int, renter_count int")
RATE_COLUMNS = ["id", "geog_name", "filing_year", "n_filings", "filing_rate", "owner_count", "renter_count"]


def rate_table_with_keys(spine, cases, block_groups, tracts, census) -> DataFrame:
    r = EV.rate_rows(spine, cases, block_groups, tracts, census)
    return r.select(
        "gid", F.col("filing_year").cast("int").alias("filing_year"),
        F.concat(F.col("filing_year").cast("string"), F.col("block_group_name")).alias("id"),
        F.col("block_group_name").alias("geog_name"),
        F.col("n_filings").cast("long").alias("n_filings"),
        R.filing_rate_cents("n_filings", "renter_count").alias("filing_rate"),
        F.col("owner_count").cast("int").alias("owner_count"),
        F.col("renter_count").cast("int").alias("renter_count"),
    )


def refresh_table(table: YearTable, spine: DataFrame, batch_cases: DataFrame) -> list[int]:
    """Adds a batch of cases to a stored rate table and returns the years that were rewritten.

    Filing counts are additive, so only the area-years that receive a batch case
    are recomputed: their count grows by the batch's count and the rate follows.
    Years without a batch case keep their files.
    """
    areas = spine.dropDuplicates(["gid", "filing_year"]).select("gid", "filing_year", "geom")
    counts = E.count_in_areas(batch_cases, areas, keys=["gid"], by_year=True).withColumnRenamed("n_filings", "dn")
    delta = materialise(table.spark, counts, f"{table.root}/batches/{uuid.uuid4().hex}")
    years = [r["filing_year"] for r in delta.select("filing_year").distinct().collect()]
    if years:
        table.replace_years(with_batch(table.read().where(F.col("filing_year").isin(years)), delta), years)
    return years


def with_batch(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored rates with ``dn`` more filings where the batch has some; all other rows unchanged."""
    joined = stored.join(delta, ["gid", "filing_year"], "left")
    touched = F.col("dn").isNotNull()
    n = F.when(touched, F.col("n_filings") + F.col("dn")).otherwise(F.col("n_filings")).cast("long")
    rate = F.when(touched, R.filing_rate_cents(n, F.col("renter_count"))).otherwise(F.col("filing_rate"))
    return joined.select("gid", "filing_year", "id", "geog_name", n.alias("n_filings"),
                         rate.cast("decimal(18,2)").alias("filing_rate"), "owner_count", "renter_count")


def incremental_rate_refresh(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                             output: str | None = None) -> DataFrame:
    """Builds the city rate table from cases recorded before ``cutoff``, refreshes it with
    the later batch (recomputing only the area-years the batch touches, and rewriting only
    their years' files) and republishes the JSON array."""
    t = Tables(spark, tables_dir)
    out = output or fresh_output_dir(spark, "incremental_rate_refresh")
    before = t.eviction_cases.where(F.col("recorded_at") < F.lit(cutoff))
    after = t.eviction_cases.where(F.col("recorded_at") >= F.lit(cutoff))
    table = YearTable(spark, f"{out}/rates", RATE_SCHEMA)
    table.replace_all(rate_table_with_keys(t.city_years, before, t.block_groups, t.tracts, t.housing_census))
    refresh_table(table, t.city_years, after)
    J.write_json_records(table.read().select(*RATE_COLUMNS), f"{out}/document", single=True)
    return table.read().select(*RATE_COLUMNS)
