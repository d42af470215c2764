"""Materialise-then-publish: a job's rows are written once as Parquet, the
published document is built from that table, and the table is returned.

Writing the rows first cuts the lineage (a lost executor re-reads the table
instead of recomputing the spatial joins) and lets the document and the
returned rows share one computation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geotally.session import fresh_output_dir


def materialise(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    document: Callable[[DataFrame, str], object] | None,
    output: str | None = None,
) -> DataFrame:
    """Writes ``rows`` to ``<output>/rows``, then ``document(rows, <output>/document)``;
    returns the stored rows. ``output`` defaults to a fresh folder under the work folder."""
    out = output or fresh_output_dir(spark, name)
    stored = materialise(spark, rows, f"{out}/rows")
    if document is not None:
        document(stored, f"{out}/document")
    return stored
