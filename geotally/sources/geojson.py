"""GeoJSON features and JSON documents: building, writing and reading back.

Features are built with ``to_json`` over structs in the JVM. Writers frame the
serialised rows of each partition into one complete document (header, one
feature per line with separating commas, footer) inside an Arrow batch
function, then write the lines with the text sink. Every part file is valid
JSON on its own, and no partition's rows are ever gathered into one value.
When exactly one document is wanted, the rows are sorted and written in
parallel as ordered fragments and one task joins the fragments' bytes.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.sources.files import filesystem

JSON_OPTIONS = {"ignoreNullFields": "false"}

COLLECTION_HEADER = '{"type":"FeatureCollection","features":['
COLLECTION_FOOTER = "]}"
ARRAY_HEADER = "["
ARRAY_FOOTER = "]"


def feature(id_col: Column, geometry: Column, properties: Column) -> Column:
    """A GeoJSON Feature as JSON text. ``geometry`` and ``properties`` are structs
    (serialised once here, so the geometry is an object, not a quoted string);
    NULL property values stay as ``null``."""
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            id_col.alias("id"),
            geometry.alias("geometry"),
            properties.alias("properties"),
        ),
        JSON_OPTIONS,
    )


def record(cols: Sequence[str]) -> Column:
    """One row as a flat JSON object, every column a key, NULLs kept."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def _framer(header: str, footer: str, always: bool):
    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started = False
        for batch in batches:
            values = batch.column(0)
            n = len(values)
            if n == 0:
                continue
            sep = pa.array([","] * n, pa.string())
            if not started:
                sep = pa.concat_arrays([pa.array([header], pa.string()), sep.slice(1)])
                started = True
            lines = pc.binary_join_element_wise(sep, values.cast(pa.string()), "")
            yield pa.RecordBatch.from_arrays([lines], names=["value"])
        if started:
            yield pa.RecordBatch.from_arrays([pa.array([footer], pa.string())], names=["value"])
        elif always:
            yield pa.RecordBatch.from_arrays([pa.array([header + footer], pa.string())], names=["value"])

    return frame


def _concatenate(parts: str, target: str, header: str, footer: str):
    """Streams the part files under ``parts``, in name order, into one document at
    ``target`` between ``header`` and ``footer``, dropping the separator that
    precedes the first entry. Bytes are copied as they are; nothing is parsed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            pass
        fs, root = filesystem(parts)
        listed = fs.get_file_info(pafs.FileSelector(root))
        files = sorted(i.path for i in listed
                       if i.type == pafs.FileType.File and posixpath.basename(i.path).startswith("part-"))
        out_fs, out_path = filesystem(target)
        size = 0
        first = True
        with out_fs.open_output_stream(out_path) as out:
            out.write(header.encode("utf-8"))
            for name in files:
                with fs.open_input_stream(name) as src:
                    while chunk := src.read(8 << 20):
                        if first:
                            chunk, first = chunk[1:], False
                        out.write(chunk)
                        size += len(chunk)
            out.write(footer.encode("utf-8"))
        yield pa.RecordBatch.from_pydict({"entry_bytes": [size]})

    return run


def _write_single(df: DataFrame, column: str, path: str, header: str, footer: str,
                  order_by: Sequence[str] | None) -> str:
    """One document from many tasks: the rows are sorted by a range-partitioned sort
    and written, each after a separator, as ordered part files in parallel; one
    task then streams those bytes into ``path/document.json``. Only byte copying
    is serial; serialising and sorting run on every core."""
    spark = df.sparkSession
    fs, _ = filesystem(path)
    docs = df.where(F.col(column).isNotNull())
    if order_by:
        docs = docs.orderBy(*order_by)
    parts = f"{path.rstrip('/')}/_parts"
    lines = docs.select(F.concat(F.lit(","), F.col(column)).alias("value"))
    lines.write.mode("errorifexists").option("compression", "none").text(parts)
    spark.range(1, numPartitions=1).mapInArrow(
        _concatenate(parts, f"{path.rstrip('/')}/document.json", header, footer), "entry_bytes long"
    ).collect()
    fs.delete_dir(filesystem(parts)[1])
    return path


def _write_framed(df: DataFrame, column: str, path: str, header: str, footer: str,
                  single: bool, order_by: Sequence[str] | None) -> str:
    spark = df.sparkSession
    docs = df.where(F.col(column).isNotNull())
    if single:
        try:
            filesystem(path)
        except (OSError, ValueError):
            # No Arrow access to this store: the document is written by one Spark task.
            docs = docs.repartition(1)
        else:
            return _write_single(df, column, path, header, footer, order_by)
        if order_by:
            docs = docs.sortWithinPartitions(*order_by)
    elif order_by:
        docs = docs.sortWithinPartitions(*order_by)
    lines = docs.select(column).mapInArrow(_framer(header, footer, always=True), "value string")
    lines.write.mode("errorifexists").text(path)
    if not _has_data(spark, path):
        spark.createDataFrame([(header + footer,)], "value string").coalesce(1).write.mode("append").text(path)
    return path


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")) and status.getLen() > 0:
            return True
    return False


def write_feature_collection(features: DataFrame, path: str, *, column: str = "feature",
                             single: bool = False, order_by: Sequence[str] | None = None) -> str:
    """Writes GeoJSON FeatureCollection documents under ``path``.

    ``single=False`` writes one document per partition (the scalable form);
    ``single=True`` writes exactly one document, ordered by ``order_by``. No
    features still give one document with an empty ``features`` array.
    """
    return _write_framed(features, column, path, COLLECTION_HEADER, COLLECTION_FOOTER, single, order_by)


def write_json_array(df: DataFrame, path: str, *, column: str = "record", single: bool = False,
                     order_by: Sequence[str] | None = None) -> str:
    """Writes JSON array documents of the serialised objects in ``column``."""
    return _write_framed(df, column, path, ARRAY_HEADER, ARRAY_FOOTER, single, order_by)


def write_json_records(df: DataFrame, path: str, *, single: bool = False) -> str:
    """Publishes every row as a flat JSON object in JSON array documents."""
    return write_json_array(df.select(record(df.columns).alias("record")), path, single=single)


def write_documents(features: DataFrame, keys: DataFrame, path: str, *, key: str, order_by: Sequence[str]) -> str:
    """Writes one FeatureCollection for each value of ``key`` in ``keys``, all in one job.

    ``features`` has ``key``, ``feature`` and the columns of ``order_by``. A key without features gets an
    empty collection. Each document is one file under ``<path>/<key>=<value>``; only
    sorting and writing a document's lines is one task's work.
    """
    order = F.struct(*order_by)
    name = F.coalesce(F.col(key), F.lit("")).alias(key)
    none = F.lit(None).cast(features.select(order.alias("at")).schema["at"].dataType)
    frame = keys.select(name).distinct().select(key, F.inline(F.array(
        F.struct(F.lit(0).alias("part"), none.alias("at"), F.lit(COLLECTION_HEADER).alias("value")),
        F.struct(F.lit(2).alias("part"), none.alias("at"), F.lit(COLLECTION_FOOTER).alias("value")))))
    lines = frame.union(features.select(name, F.lit(1), order, "feature"))
    place = F.row_number().over(Window.partitionBy(key).orderBy("part", "at"))
    comma = F.when((F.col("part") == 1) & (place > 2), ",").otherwise("")
    (lines.select(key, F.concat(comma, F.col("value")).alias("value"))
     .write.mode("errorifexists").option("compression", "none").partitionBy(key).text(path))
    return path


FEATURE = "struct<type:string,id:string,geometry:string,properties:string>"


def _entries(spark: SparkSession, path: str, header: str, footer: str) -> DataFrame:
    """``document, entry``: the serialised objects of all documents under ``path``, read line by line."""
    line = F.col("value")
    entry = (F.when(line.startswith(header), F.substring(line, len(header) + 1, 2**31 - 1))
             .when(line.startswith(","), F.substring(line, 2, 2**31 - 1)).otherwise(line))
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("document"), entry.alias("entry"))
    return lines.where(~F.col("entry").isin("", footer))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Features parsed back from every document that this module wrote under ``path``.

    Columns: ``document`` (file), ``id``, and ``geometry`` and ``properties`` as JSON text.
    """
    parsed = _entries(spark, path, COLLECTION_HEADER, COLLECTION_FOOTER).select("document", F.from_json("entry", FEATURE).alias("f"))
    return parsed.select("document", "f.id", "f.geometry", "f.properties")


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Objects parsed back from every JSON array document that this module wrote under ``path``.

    ``schema`` is a DDL column list such as ``"a string, b int"``.
    """
    return _entries(spark, path, ARRAY_HEADER, ARRAY_FOOTER).select(F.from_json("entry", schema).alias("r")).select("r.*")
