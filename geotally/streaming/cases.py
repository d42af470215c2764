"""Structured Streaming jobs over arriving case records.

Case files land in a folder over time. Both jobs keep their progress (and, for
the counts, their operator state) in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch: nothing is lost and nothing is
counted twice. Lateness never drops a row; there is no watermark, because a
late case must still update its filing year.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.jvm import ensure_functions
from geotally.operators import events as E
from geotally.operators.spatial import choose_grid, locate_points
from geotally.plans.cases import collapse_cases, split_quarantine
from geotally.sources.case_table import CaseTable, FileStore

RAW_CASE_SCHEMA = (
    "case_no string, filing_date date, defendant_address string, "
    "defendant_address_point array<double>, recorded_at timestamp_ntz"
)


def case_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Case records as a stream from Parquet files arriving in ``source_dir`` (oldest first)."""
    return (
        spark.readStream.schema(RAW_CASE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def start_case_ingest(stream: DataFrame, table_root: str, checkpoint: str, quarantine: str,
                      available_now: bool = True):
    """Keeps a deduplicated case table current: every micro-batch is collapsed per case
    number and appended to the table (latest recorded_at wins, copies add up).
    A batch does not rewrite the years that its late records touch.

    A batch's id is the stream's own id, which its checkpoint keeps, and the
    number of the micro-batch. A batch replayed after a restart is recognised and not
    applied twice, while a stream with a new checkpoint starts afresh. Rejected rows
    have a folder for each batch. The table stays readable between batches: readers
    see the last committed version.
    """
    spark = stream.sparkSession
    table = CaseTable(spark, table_root)
    store = FileStore(spark, checkpoint)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        stream_id = json.loads(store.read_text(f"{checkpoint.rstrip('/')}/metadata"))["id"]
        good, bad = split_quarantine(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={stream_id}-{epoch_id}")
        table.append(collapse_cases(good), f"{stream_id}-{epoch_id}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_filing_counts(stream: DataFrame, spine: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True):
    """Keeps distinct-case filing counts per spine area and year current.

    Each arriving case with an address and a usable point is located in the
    spine's areas of its filing year (a stream-static grid join), deduplicated
    by case number in the query's state, and counted. After every micro-batch
    the full, updated count table is written to a new folder under ``output``, so
    readers always find the last complete one.
    """
    spark = stream.sparkSession
    ensure_functions(spark)
    areas = spine.dropDuplicates(["gid", "filing_year"]).select("gid", "filing_year", "geom")
    pts = E.located_cases(stream).where(F.col(E.ADDRESS).isNotNull())
    located = locate_points(pts.select("case_no", "x", "y", "filing_year"), areas, on=["filing_year"],
                            grid=choose_grid(spine))
    distinct = located.select("gid", "filing_year", "case_no").dropDuplicates(["gid", "filing_year", "case_no"])
    counts = distinct.groupBy("gid", "filing_year").agg(F.count(F.lit(1)).alias("n_cases"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/{epoch_id:012d}")

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def final_counts(spark: SparkSession, spine: DataFrame, output: str) -> DataFrame:
    """Every spine area-year once, with the streamed count or 0."""
    keys = spine.select("gid", "filing_year").distinct()
    store = FileStore(spark, output)
    done = [n for n in store.names(output) if store.exists(f"{output}/{n}/_SUCCESS")]
    if done:
        counts = spark.read.parquet(f"{output}/{max(done)}")
    else:
        counts = spark.createDataFrame([], "gid string, filing_year int, n_cases long")
    return keys.join(counts, ["gid", "filing_year"], "left").select(
        "gid", "filing_year", F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases"))
