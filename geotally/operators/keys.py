"""Key lists: raw lines of key files turned into keys, and key filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.sources.files import file_names

# Separators between keys: runs of space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]+"


def read_keys(key_lines: DataFrame, list_name: str | None = None) -> DataFrame:
    """``(list_name, key)``, one row per distinct key of each list.

    Lines are split on white-space runs and empty pieces dropped; keys keep
    their case, quotes and every other character.
    """
    lines = key_lines if list_name is None else key_lines.where(F.col("list_name") == F.lit(list_name))
    pieces = lines.select("list_name", F.explode(F.split(F.col("line"), WHITESPACE)).alias("key"))
    return pieces.where(F.length("key") > 0).distinct()


def read_key_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``file`` for every file of a folder, empty ones included, and ``file, key`` for their distinct keys."""
    files = spark.createDataFrame([(name,) for name in file_names(spark, path)], "file string")
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("list_name"), F.col("value").alias("line"))
    return files, read_keys(lines).withColumnRenamed("list_name", "file")


def filter_by_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals any key exactly; repeated keys do not repeat rows."""
    k = keys.select(F.col("key").alias("_key")).distinct()
    return df.join(k, df[column] == k["_key"], "left_semi")


def unmatched_keys(keys: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Keys equal to no value of ``codes[column]``."""
    c = codes.select(F.col(column).alias("key")).distinct()
    return keys.join(c, "key", "left_anti")
