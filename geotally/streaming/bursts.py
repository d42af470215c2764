"""Bursts of filings at one address, kept current while case records stream in.

A burst is a run of filing dates at an address with no pause longer than ``gap`` days. A late
record may lengthen a burst or join two, so nothing is ever closed and there is no watermark.

The stream's state is the filing dates of each case at each address. It is kept as Parquet in the
checkpoint, so it takes no executor memory, and is shuffled by address and case together, so a very
busy address is spread over all tasks. A micro-batch turns what changed there into
*tallies*: how many cases have a record on a day, by the day of their record before that.
A case counts for a burst at its first record in it, so tallies are enough to count distinct
cases, and an address has about as many of them as its calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotally.functions.jvm import ensure_functions
from geotally.operators.events import ADDRESS
from geotally.operators.joins import may_be_among, unbounded
from geotally.plans.addresses import address_key
from geotally.sources.versions import attempt, finished

RECORDS = "address_key string, case_no string, day date"
TALLIES = "address_key string, day date, previous date, n long"
BURSTS = "address_key string, batch long, bursts array<struct<first_filing:date,last_filing:date,n_cases:long>>"


def _tally_changes(records: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Takes back what each changed case counted for before this batch, and adds what it counts for now.

    Earlier records of cases that the batch does not repeat stay where they are read.
    """
    days = records.withColumn("known", F.lit(False))
    if earlier is not None:
        repeated = may_be_among(earlier, records, "address_key, case_no").where("maybe").drop("maybe")
        days = days.union(repeated.withColumn("known", F.lit(True)))
    order = Window.partitionBy("address_key", "case_no").orderBy("day", F.desc("known"))
    steps = days.select("address_key", "day", "known", F.lag("day").over(order).alias("now"),
                        F.max(F.when(F.col("known"), F.col("day"))).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    first_of_day = ~F.col("now").eqNullSafe(F.col("day"))
    changed = steps.where(first_of_day & ~(F.col("known") & F.col("now").eqNullSafe(F.col("before"))))
    changes = changed.select("address_key", "day", F.explode(F.when(F.col("known"), F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(1)))).alias("n"),
                             "now", "before").withColumn("previous", F.when(F.col("n") > 0, F.col("now")).otherwise(F.col("before")))
    return changes.groupBy("address_key", "day", "previous").agg(F.sum("n").alias("n")).where("n <> 0")


def bursts_of(tallies: DataFrame, gap: int, min_cases: int) -> DataFrame:
    """``address_key, bursts`` for every address of the tallies; the list is empty where no burst is large enough."""
    by_day = Window.partitionBy("address_key").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap, F.lit(True))
    dated = tallies.withColumn("starts", starts).withColumn("first_filing", F.max(F.when(F.col("starts"), F.col("day"))).over(by_day))
    first_here = F.col("previous").isNull() | (F.col("previous") < F.col("first_filing"))
    bursts = dated.groupBy("address_key", "first_filing").agg(
        F.max("day").alias("last_filing"), F.sum(F.when(first_here, F.col("n"))).alias("n_cases"))
    large = F.when(F.col("n_cases") >= min_cases, F.struct("first_filing", "last_filing", "n_cases"))
    return bursts.groupBy("address_key").agg(F.collect_list(large).alias("bursts"))


def start_filing_bursts(stream: DataFrame, output: str, checkpoint: str, gap: int = 7, min_cases: int = 5,
                        available_now: bool = True) -> StreamingQuery:
    """Keeps the bursts of at least ``min_cases`` distinct cases under ``output``; ``read_bursts`` returns them.

    Each micro-batch writes its changes to the tallies and the bursts of just the addresses that it
    touched. A batch that is replayed after a restart replaces its earlier attempt. ``output`` and
    ``checkpoint`` belong together. Rows without an address, a date or a case number are skipped.
    """
    spark = stream.sparkSession
    ensure_functions(spark)
    records = stream.dropna(subset=[ADDRESS, "filing_date", "case_no"]).select(
        address_key().alias("address_key"), "case_no", F.col("filing_date").alias("day"))
    state = f"{checkpoint.rstrip('/')}/records"

    def apply(batch: DataFrame, number: int) -> None:
        def before(root: str) -> list[str]:
            return [path for n, path in finished(spark, root).items() if n < number]

        arrived, changes = attempt(state, number), attempt(f"{output}/tallies", number)
        batch.write.parquet(arrived)
        read, earlier = spark.read.schema(RECORDS).parquet, before(state)
        _tally_changes(read(arrived), read(*earlier) if earlier else None).write.parquet(changes)
        read = spark.read.schema(TALLIES).parquet
        addresses = read(changes).select("address_key").distinct()
        touched = read(*before(f"{output}/tallies"), changes).join(unbounded(addresses), "address_key", "left_semi")
        bursts = bursts_of(touched, gap, min_cases).withColumn("batch", F.lit(number).cast("long"))
        bursts.write.parquet(attempt(f"{output}/bursts", number))

    writer = records.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """``address_key, first_filing, last_filing, n_cases`` as of the last finished batch, also while the stream runs."""
    batches = finished(spark, f"{output}/bursts").values()
    written = spark.read.schema(BURSTS).parquet(*batches) if batches else spark.createDataFrame([], BURSTS)
    return written.groupBy("address_key").agg(F.max_by("bursts", "batch").alias("bursts")).select("address_key", F.inline("bursts"))
