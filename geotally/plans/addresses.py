"""Defendant-address reports: exact top addresses, heavy hitters and distinct counts.

Addresses are folded to a key (Unicode NFKC, lower case, white-space runs made
one space, trimmed) by a JVM function, so the key costs no Python per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.jvm import call, ensure_functions
from geotally.operators import events as E
from geotally.operators.spatial import locate_points
from geotally.session import work_dir
from geotally.sources.tables import Tables


def address_key(col: str = E.ADDRESS):
    return call("gt_address_key", F.col(col))


def top_k_overall(rows: DataFrame, value: str, k: int) -> DataFrame:
    """Rows with rank <= k, rank = 1 + number of rows with a strictly larger ``value``.

    The k-th largest value comes from Spark's distributed top-k (each task keeps
    k rows); only rows at or above it are ranked, over their distinct values.
    """
    kth = rows.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("m")).first()["m"]
    if kth is None:
        return rows.withColumn("rank", F.lit(None).cast("int")).limit(0)
    cand = rows.where(F.col(value) >= F.lit(kth))
    per_value = cand.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_value.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return cand.join(ranked, value, "inner").where(F.col("rank") <= k)


def top_filing_addresses(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Addresses with the most distinct cases after folding spelling variants; ties at k all kept."""
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    keyed = t.eviction_cases.where(F.col(E.ADDRESS).isNotNull()).select(
        address_key().alias("address_key"), "case_no", "filing_date")
    per_key = keyed.groupBy("address_key").agg(
        F.count_distinct("case_no").cast("long").alias("n_cases"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("filing_date").alias("first_filing"),
        F.max("filing_date").alias("last_filing"),
    )
    # The per-key table is read twice (for the k-th value, then for the ranks); saving it
    # to the checkpoint folder keeps the scan and shuffle of every case row to one pass.
    work_dir(spark)
    top = top_k_overall(per_key.checkpoint(), "n_cases", k)
    return top.select("address_key", "n_cases", "n_rows", "first_filing", "last_filing", "rank")


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with ``capacity`` counters.

    Each estimate undercounts by at most (rows in the partition) / (capacity + 1).
    A row with a NULL key carries the partition's row count.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            keys = pdf["address_key"].dropna()
            total += len(keys)
            if len(keys) == 0:
                continue
            counts = counts.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"address_key": counts.index.astype(object), "est": counts.values.astype("int64")})
        tail = pd.DataFrame({"address_key": [None], "est": [total]})
        yield pd.concat([out, tail], ignore_index=True)

    return summarise


def approx_top_addresses(spark: SparkSession, tables_dir: str, phi: float = 0.001,
                         eps: float = 0.0002) -> DataFrame:
    """Heavy-hitter address keys (more than ``phi`` of all keyed rows) in one bounded-memory pass.

    Every partition keeps at most ceil(1/eps) counters; summaries are merged by
    summing, so an estimate is below the true count by at most eps·N. Keys with
    an estimate above (phi - eps)·N are reported.
    """
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    keyed = t.eviction_cases.select(address_key().alias("address_key"))
    capacity = int(-(-1 // eps))
    summaries = keyed.mapInPandas(_misra_gries(capacity), "address_key string, est long")
    work_dir(spark)
    merged = summaries.groupBy("address_key").agg(F.sum("est").alias("est")).checkpoint()
    total = merged.where(F.col("address_key").isNull()).first()
    keys = merged.where(F.col("address_key").isNotNull())
    return keys.where(F.col("est") > F.lit((phi - eps) * (total["est"] if total else 0))).select(
        "address_key", F.col("est").cast("long").alias("est_rows"))


def approx_distinct_addresses(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct address keys per county spine row (gid, filing_year), zeros kept.

    HyperLogLog++ sketches per group keep memory bounded however many cases an
    area holds.
    """
    ensure_functions(spark)
    t = Tables(spark, tables_dir)
    spine = t.county_years.dropDuplicates(["gid", "filing_year"])
    pts = E.located_cases(t.eviction_cases).where(F.col(E.ADDRESS).isNotNull())
    distinct = pts.select("x", "y", "filing_year", address_key().alias("address_key")).distinct()
    located = locate_points(distinct, spine.select("gid", "filing_year", "geom"), on=["filing_year"])
    est = located.groupBy("gid", "filing_year").agg(
        F.approx_count_distinct("address_key", rsd).cast("double").alias("est_addresses"))
    return spine.select("gid", "filing_year").join(est, ["gid", "filing_year"], "left").select(
        "gid", "filing_year", F.coalesce("est_addresses", F.lit(0.0)).alias("est_addresses"))
