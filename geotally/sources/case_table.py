"""Stored tables by filing year that are changed all or nothing, and the case table among them.

Layout under the table folder::

    parts/<id>/year=<y>/...   immutable Parquet data, one folder per filing year
    batches/<id>/...          the collapsed rows of a merged or pending batch
    manifests/<n>.json        version n: the part folder of each year and the batches applied

A merge rewrites only the filing years it touches, then commits a new manifest
that reuses every untouched year's folder. The manifest is written under a
hidden name and renamed to the next version number in one step; the highest
number is the current version. Readers see the old version until that rename,
so a failed merge leaves the table as it was, and a rename that finds the
number taken (a concurrent writer) fails instead of overwriting. Nothing is
ever deleted.
A stream appends instead: its batches are listed in the manifest as pending, reads
fold them in, and they are merged into the years ever more rarely as the table grows.
Batch ids recorded in the manifest make re-applying a batch a no-op. The
``filing_year`` column is kept inside the files, so any set of part folders
reads back with the same schema.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.joins import may_be_among

CASE_SCHEMA = (
    "case_no string, filing_date date, filing_year int, defendant_address string, x double, "
    "y double, point_status string, recorded_at timestamp_ntz, copies bigint"
)
CASE_COLUMNS = ["case_no", "filing_date", "filing_year", "defendant_address", "x", "y",
                "point_status", "recorded_at", "copies"]
PENDING = 32  # appended batches that may wait before the first merge into the years


class FileStore:
    """Small wrapper over the Hadoop file system of a path (works for local and cluster stores)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._Path(path))

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._Path(path))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def rename_new(self, src: str, dst: str) -> None:
        """Renames ``src`` to ``dst``, failing when ``dst`` already exists."""
        d = self._Path(dst)
        if self.fs.exists(d) or not self.fs.rename(self._Path(src), d):
            raise OSError(f"could not move {src} to {dst}: the target exists")

    def names(self, folder: str) -> list[str]:
        p = self._Path(folder)
        if not self.fs.exists(p):
            return []
        return [st.getPath().getName() for st in self.fs.listStatus(p)]


class YearTable:
    """Rows with a ``filing_year``, one folder a year, of which a change replaces only some."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fs = FileStore(spark, self.root)

    # -- versions ----------------------------------------------------------
    def version(self) -> int | None:
        numbers = [int(n[:-5]) for n in self.fs.names(f"{self.root}/manifests")
                   if n.endswith(".json") and n[:-5].isdigit()]
        return max(numbers) if numbers else None

    def manifest(self, version: int | None = None) -> dict:
        v = self.version() if version is None else version
        if v is None:
            return {"version": 0, "parts": {}, "batches": []}
        return json.loads(self.fs.read_text(f"{self.root}/manifests/{v}.json"))

    def read(self) -> DataFrame:
        return self._rows(self.manifest()["parts"].values())

    def _rows(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{p}" for p in parts])

    def _commit(self, manifest: dict) -> None:
        v = manifest["version"]
        tmp = f"{self.root}/manifests/.{v}.{uuid.uuid4().hex}.tmp"
        self.fs.write_text(tmp, json.dumps(manifest, sort_keys=True))
        self.fs.rename_new(tmp, f"{self.root}/manifests/{v}.json")

    def _write_years(self, rows: DataFrame) -> dict[str, str]:
        """Writes rows partitioned by year into a fresh part folder; returns year -> folder."""
        part = f"parts/{uuid.uuid4().hex}"
        rows.withColumn("year", F.col("filing_year")).write.mode(
            "errorifexists").partitionBy("year").parquet(f"{self.root}/{part}")
        years = [r["year"] for r in self.spark.read.parquet(f"{self.root}/{part}").select("year").distinct().collect()]
        return {str(y): f"{part}/year={y}" for y in years}

    # -- operations ----------------------------------------------------------
    def replace_all(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Makes ``rows`` the whole table (used for the first load and full rebuilds)."""
        current = self.manifest()
        parts = self._write_years(rows)
        batches = [batch_id] if batch_id else []
        self._commit({"version": current["version"] + 1, "parts": parts, "batches": batches})

    def replace_years(self, rows: DataFrame, years: list[int], batch_id: str | None = None) -> None:
        """Makes ``rows`` the content of the given years; all other years keep their files."""
        current = self.manifest()
        kept = {y: part for y, part in current["parts"].items() if int(y) not in years}
        batches = current["batches"] + ([batch_id] if batch_id else [])
        self._commit({"version": current["version"] + 1, "parts": kept | self._write_years(rows), "batches": batches})


class CaseTable(YearTable):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, CASE_SCHEMA)

    def read(self) -> DataFrame:
        """One row per case, pending batches included. Of most cases only the number is shuffled."""
        current = self.manifest()
        if not current.get("pending"):
            return self._rows(current["parts"].values())
        layers = [current["parts"].values(), *([path] for path in current["pending"])]
        rows = reduce(DataFrame.union, [self._rows(paths).withColumn("turn", F.lit(i)) for i, paths in enumerate(layers) if paths])
        repeated = rows.groupBy(F.xxhash64("case_no").alias("number")).count().where("count > 1")
        marked = may_be_among(rows.withColumn("number", F.xxhash64("case_no")), repeated, "number")
        latest = marked.where("maybe").groupBy("case_no").agg(
            F.max_by(F.struct(*CASE_COLUMNS[1:-1]), F.struct("recorded_at", "turn")).alias("r"), F.sum("copies").alias("copies"))
        return marked.where("not maybe").select(*CASE_COLUMNS).union(latest.select("case_no", "r.*", "copies"))

    def append(self, batch: DataFrame, batch_id: str) -> bool:
        """``merge`` for many batches in a row: the same table, but only the batch is written.

        The years are rewritten when as many batches are pending as were merged before,
        so all rewrites together stay in proportion to the table.
        """
        current = self.manifest()
        if batch_id in current["batches"]:
            return False
        path = f"batches/{uuid.uuid4().hex}"
        batch.select(*CASE_COLUMNS).where(F.col("filing_year").isNotNull()).write.parquet(f"{self.root}/{path}")
        pending, batches = [*current.get("pending", []), path], [*current["batches"], batch_id]
        self._commit(current | {"version": current["version"] + 1, "pending": pending, "batches": batches})
        if len(pending) >= max(PENDING, len(batches) - len(pending)):
            self.settle()
        return True

    def settle(self) -> None:
        """Merges the pending batches into the years' folders; the rows read stay the same."""
        current = self.manifest()
        if current.get("pending"):
            self._commit({"version": current["version"] + 1, "parts": self._write_years(self.read()), "batches": current["batches"]})

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merges one batch of collapsed case rows (one per case_no, with ``copies``).

        A new case is inserted; a stored case is replaced when the batch row's
        recorded_at is later or equal, otherwise kept; ``copies`` always adds up.
        Returns False when the batch was applied before (nothing changes).
        """
        current = self.manifest()
        if batch_id in current["batches"]:
            return False
        self.settle()
        base = self.read()
        # Stored once: which of several tied records a case keeps must not change between the steps below.
        stored = f"{self.root}/batches/{uuid.uuid4().hex}"
        batch.select(*CASE_COLUMNS).write.parquet(stored)
        b = self.spark.read.schema(CASE_SCHEMA).parquet(stored).alias("b")
        # The years of stored cases that the batch repeats: only two columns of the table are read for them.
        hit = base.select("case_no", "filing_year").join(b.select("case_no"), "case_no", "left_semi").select("filing_year")
        touched = [r["filing_year"] for r in hit.union(b.select("filing_year")).distinct().collect()]
        s = base.where(F.col("filing_year").isin(touched)).alias("s")
        joined = s.join(b, F.col("s.case_no") == F.col("b.case_no"), "full_outer")
        take_batch = F.col("s.case_no").isNull() | (
            F.col("b.case_no").isNotNull() & (F.col("b.recorded_at") >= F.col("s.recorded_at")))
        merged = joined.select(*[
            F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
            for c in CASE_COLUMNS if c != "copies"
        ], (F.coalesce(F.col("s.copies"), F.lit(0)) + F.coalesce(F.col("b.copies"), F.lit(0))).alias("copies"))
        # Rows of touched years that the batch does not change are rewritten as they were.
        self.replace_years(merged.where(F.col("filing_year").isNotNull()), touched, batch_id)
        return True
