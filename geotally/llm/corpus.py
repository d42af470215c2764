"""Shared pieces of the corpus operators: the documents table, words, and shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.joins import may_be_among, unbounded
from geotally.session import saved

__all__ = ["SPACE", "WORD", "count_words", "documents", "may_be_among", "milestone", "split_words", "stored", "text_of", "unbounded"]

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with a null text read as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def split_words(text: Column) -> Column:
    """All words of a text, in order."""
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes rows to the shared work folder and reads them back.

    Later steps start from the written table, so a lost executor repeats only the
    work after it, and a table used twice is computed once.
    """
    return saved(df, name)


def milestone(df: DataFrame, name: str) -> DataFrame:
    """``stored`` for jobs of many steps: also frees the plans, broadcasts and shuffle files of finished ones.

    Spark frees those only when the driver collects its garbage, which by itself may take half an hour.
    """
    table = stored(df, name)
    df.sparkSession._jvm.System.gc()
    return table
