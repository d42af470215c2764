"""Key-list jobs: keys from raw lines, selections by key and published features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.operators import keys as K
from geotally.plans.publish import publish
from geotally.sources import geojson as J
from geotally.sources.tables import Tables


def read_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys of every key list."""
    t = Tables(spark, tables_dir)
    return K.read_keys(t.key_lists)


def filter_by_keys(spark: SparkSession, tables_dir: str, list_name: str = "zips_55") -> DataFrame:
    """ZIP areas whose code exactly matches a key of the list."""
    t = Tables(spark, tables_dir)
    keys = K.read_keys(t.key_lists, list_name)
    return K.filter_by_keys(t.zip_areas, "zcta5ce20", keys).select("gid", "zcta5ce20")


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that select nothing: the 'states' list against state codes, every 'zips_' list
    against ZIP codes."""
    t = Tables(spark, tables_dir)
    keys = K.read_keys(t.key_lists)
    states = K.unmatched_keys(keys.where(F.col("list_name") == "states"), t.states, "stusps")
    zips = K.unmatched_keys(keys.where(F.col("list_name").startswith("zips_")), t.zip_areas, "zcta5ce20")
    return states.unionByName(zips).select("list_name", "key")


def state_feature_rows(states: DataFrame) -> DataFrame:
    return states.select(
        F.col("gid").cast("string").alias("id"), "stusps", "name",
        G.geojson_multipolygon("geom").alias("geometry"),
    )


def zcta_feature_rows(zips: DataFrame) -> DataFrame:
    return zips.select(
        F.col("gid").cast("string").alias("id"), F.col("zcta5ce20").alias("zipcode"),
        G.geojson_multipolygon("geom").alias("geometry"),
    )


def _features(rows: DataFrame, props: list[str], key: str | None = None) -> DataFrame:
    """``id, feature``, and the column ``key`` under that name when one is given."""
    keyed = [F.col(key).alias("key")] if key else []
    return rows.select("id", *keyed, J.feature(F.col("id"), F.col("geometry"),
                                               F.struct(*[F.col(c) for c in props])).alias("feature"))


def state_features(spark: SparkSession, tables_dir: str, list_name: str = "states",
                   output: str | None = None) -> DataFrame:
    """States whose postal code is a key of the list, published as GeoJSON features."""
    t = Tables(spark, tables_dir)
    chosen = K.filter_by_keys(t.states, "stusps", K.read_keys(t.key_lists, list_name))
    stored = publish(
        spark, "state_features", state_feature_rows(chosen),
        lambda s, path: J.write_feature_collection(_features(s, ["stusps", "name"]), path, single=True,
                                                   order_by=["id"]),
        output,
    )
    return stored.select("id", "stusps", "name", F.to_json("geometry").alias("geometry"))


def zcta_features(spark: SparkSession, tables_dir: str, list_name: str = "zips_55",
                  output: str | None = None) -> DataFrame:
    """ZIP areas whose code is a key of the list, published as GeoJSON features."""
    t = Tables(spark, tables_dir)
    chosen = K.filter_by_keys(t.zip_areas, "zcta5ce20", K.read_keys(t.key_lists, list_name))
    stored = publish(
        spark, "zcta_features", zcta_feature_rows(chosen),
        lambda s, path: J.write_feature_collection(_features(s, ["zipcode"]), path, single=True,
                                                   order_by=["id"]),
        output,
    )
    return stored.select("id", "zipcode", F.to_json("geometry").alias("geometry"))


def publish_key_files(spark: SparkSession, path: str, states: DataFrame, zip_areas: DataFrame, output: str | None = None) -> DataFrame:
    """Publishes, for each key file of a folder, the areas that it selects as one FeatureCollection.

    ``states.txt`` selects states by postal code, files named ``zips_*`` select ZIP areas by
    code, other files are skipped. Returns ``file, id, code``, each area once a file. A file that selects
    nothing gives an empty collection.
    """
    files, keys = K.read_key_files(spark, path)
    of_states, of_zips = F.col("file") == "states.txt", F.col("file").startswith("zips_")
    by_state = keys.where(of_states).join(_features(state_feature_rows(states), ["stusps", "name"], "stusps"), "key")
    by_zip = keys.where(of_zips).join(_features(zcta_feature_rows(zip_areas), ["zipcode"], "zipcode"), "key")
    stored = publish(
        spark, "publish_key_files", by_state.unionByName(by_zip).select("file", "id", F.col("key").alias("code"), "feature"),
        lambda s, out: J.write_documents(s, files.where(of_states | of_zips), out, key="file", order_by=["id"]), output)
    return stored.select("file", "id", "code")


def concat_layers(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All state features and all ZIP features in one collection, every state first.

    The two sets keep their own property shapes; both are serialised before the
    union, so one column carries either shape.
    """
    t = Tables(spark, tables_dir)
    states = _features(state_feature_rows(t.states), ["stusps", "name"]).select(
        F.lit(1).alias("layer"), F.col("id").alias("feature_id"), "feature")
    zips = _features(zcta_feature_rows(t.zip_areas), ["zipcode"]).select(
        F.lit(2).alias("layer"), F.col("id").alias("feature_id"), "feature")
    stored = publish(
        spark, "concat_layers", states.unionByName(zips),
        lambda s, path: J.write_feature_collection(s, path, single=True, order_by=["layer", "feature_id"]),
        output,
    )
    return stored.select("layer", "feature_id")


# Reference SQL (DuckDB, tables registered as views under their names).

_KEYS_CTE = """
WITH pieces AS (
  SELECT list_name, unnest(regexp_split_to_array(line, '[ \\t\\n\\v\\f\\r]+')) AS key FROM key_lists
), keys AS (
  SELECT DISTINCT list_name, key FROM pieces WHERE key <> ''
)
"""

READ_KEYS_SQL = _KEYS_CTE + "SELECT list_name, key FROM keys"

FILTER_BY_KEYS_SQL = _KEYS_CTE + """
SELECT gid, zcta5ce20 FROM zip_areas
WHERE zcta5ce20 IN (SELECT key FROM keys WHERE list_name = 'zips_55')
"""

UNMATCHED_KEYS_SQL = _KEYS_CTE + """
SELECT list_name, key FROM keys
WHERE (list_name = 'states' AND key NOT IN (SELECT stusps FROM states))
   OR (list_name LIKE 'zips\\_%' ESCAPE '\\' AND key NOT IN (SELECT zcta5ce20 FROM zip_areas))
"""
