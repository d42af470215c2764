"""Helpers for joins of tables that grow with the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20  # 64-bit words in a filter of keys: at most 16 MB with their numbers


def unbounded(df: DataFrame) -> DataFrame:
    """Marks a table that grows with the input, so that it is never broadcast and joins alike at every size."""
    return df.hint("merge")


def may_be_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Adds ``maybe``, which is true for all rows whose ``key`` is in ``keys`` and for some others.

    This is a Bloom filter of bounded size with one bit for a key. It lets rows that a join cannot
    match stay where they are read. The more keys, the more rows pass for nothing; none is lost.
    """
    word, bit = F.expr(f"pmod(shiftright(xxhash64({key}), 6), {FILTER_WORDS})"), F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bits = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (rows.join(F.broadcast(bits), word == F.col("_word"), "left")
            .select(*rows.columns, (F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) != 0).alias("maybe")))
