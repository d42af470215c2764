"""Attribute joins between block groups, tracts and census rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.joins import unbounded

TRACT_KEYS = ["statefp", "countyfp", "tractce"]


def join_tracts(block_groups: DataFrame, tracts: DataFrame) -> DataFrame:
    """Adds ``tract_name`` to block groups by (statefp, countyfp, tractce), inner.

    Tract codes repeat across counties and states, so the state is part of the key.
    """
    t = tracts.select(*TRACT_KEYS, F.col("name").alias("tract_name"))
    return block_groups.join(unbounded(t), TRACT_KEYS, "inner")


def join_census(areas: DataFrame, census: DataFrame, census_cols: list[str] | None = None) -> DataFrame:
    """Attaches census rows to areas carrying ``tract_name`` and ``blkgrpce``.

    The census has no county key: rows match on the exact tract name and on the
    block-group number written as text. Inner, so areas without a census row
    drop out; a tract name used in two counties matches both, and repeated
    census rows give repeated output rows.
    """
    cols = census_cols if census_cols is not None else census.columns
    c = census.select(
        *[F.col(n) for n in cols],
        F.col("tract").alias("_c_tract"),
        F.col("block_group").cast("string").alias("_c_bg"),
    )
    joined = areas.join(
        unbounded(c),
        (areas["tract_name"] == c["_c_tract"]) & (areas["blkgrpce"] == c["_c_bg"]),
        "inner",
    )
    return joined.drop("_c_tract", "_c_bg")


def block_group_census(block_groups: DataFrame, tracts: DataFrame, census: DataFrame,
                       census_cols: list[str] | None = None) -> DataFrame:
    """Block groups with their tract name and every matching census row."""
    return join_census(join_tracts(block_groups, tracts), census, census_cols)
