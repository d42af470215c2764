"""Where the rows of stored layers came from, and whether their SRID agrees with it.

A delivery lists ranges of feature ids with the metadata document that came with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.plans.layers import LAYERS, detect_srid_rows
from geotally.sources.tables import Tables

BLOCK = 1 << 16  # ids that share a join key


def documented_sources(layer_sources: DataFrame, layer_files: DataFrame) -> DataFrame:
    """Each source with ``metadata_srid``, the code in its metadata document; NULL without document or code."""
    codes = detect_srid_rows(layer_files).select("path", F.col("srid").alias("metadata_srid"))
    return layer_sources.join(codes, "path", "left")


def with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Every row ``layer, gid, srid`` with each source whose range of ids covers it, or with NULLs.

    Ranges are cut into blocks of ids, so that rows and ranges meet by equal keys.
    """
    blocks = sources.select("layer", "source_id", "metadata_srid", "first_gid", "last_gid", F.explode(F.sequence(
        F.floor(F.col("first_gid") / BLOCK), F.floor(F.greatest("first_gid", "last_gid") / BLOCK))).alias("block"))
    r, s = rows.withColumn("block", F.floor(F.col("gid") / BLOCK)).alias("r"), blocks.alias("s")
    covers = F.col("r.gid").between(F.col("s.first_gid"), F.col("s.last_gid"))
    same = (F.col("r.layer") == F.col("s.layer")) & (F.col("r.block") == F.col("s.block"))
    return r.join(s, same & covers, "left").select("r.layer", "r.gid", "r.srid", "s.source_id", "s.metadata_srid")


def disagrees() -> F.Column:
    return F.col("metadata_srid").isNotNull() & ~F.col("srid").eqNullSafe(F.col("metadata_srid"))


def layer_rows(t: Tables) -> DataFrame:
    return reduce(DataFrame.unionByName, [getattr(t, n).select(F.lit(n).alias("layer"), "gid", "srid") for n in LAYERS])


def layer_srid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, how many features it covers and how many have another SRID than its metadata document says.

    Rows that no source covers are counted in one more row for each layer.
    """
    t = Tables(spark, tables_dir)
    sources = documented_sources(t.layer_sources, t.layer_files)
    counts = with_sources(layer_rows(t), sources).groupBy("layer", "source_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(disagrees()).alias("wrong"))
    n_disagree = F.coalesce("wrong", F.lit(0)).cast("long")
    status = F.when(F.col("metadata_srid").isNull(), "unknown").when(n_disagree > 0, "disagree").otherwise("ok")
    return sources.join(counts, ["layer", "source_id"], "full").select(
        "source_id", "layer", "path", "metadata_srid", F.coalesce("n", F.lit(0)).cast("long").alias("n_features"),
        n_disagree.alias("n_disagree"), status.alias("status"))
