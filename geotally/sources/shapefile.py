"""Shapefile layers as a Spark data source.

``read_shapefile(spark, path)`` loads one ``.shp`` file or every ``.shp`` file of
a folder into the layer schema: ``layer`` (file name without extension), ``gid``
(the attribute of that name, else the 1-based record number in its file), the other
``.dbf`` attribute columns with lower-cased names, and ``geom`` as a multipolygon in nested arrays (polygons,
rings with the shell first, vertices, ``[x, y]``).

The work is split by record ranges read from the ``.shx`` index, so a large
file is read by many tasks at once; the driver only lists the files, reads one
``.dbf`` header for the schema and sizes the files. Each task reads its slice
of the ``.shx``, then the matching byte ranges of the ``.shp`` and the fixed-length
``.dbf`` records, one small Arrow batch at a time. Its memory therefore follows
the largest record, not the file. Files are opened through Arrow's file systems,
so local, HDFS and object-store paths work alike.

Record rules:

* Polygon, PolygonZ and PolygonM records are read (Z and M values are
  dropped). A null shape gives a NULL ``geom``. Other shape types are rejected.
* Clockwise rings are shells and counter-clockwise rings are holes; each hole
  goes to the smallest shell that holds its first vertex, and a hole that no
  shell holds becomes a polygon of its own.
* Records marked deleted in the ``.dbf`` are skipped, so ``gid`` keeps the
  record's position in the file and may have gaps.
* Text is decoded with the encoding named in the ``.cpg`` file, else with the
  ``encoding`` option (UTF-8 by default). Trailing blanks are removed; a blank
  number, date or logical value is NULL.
"""

from __future__ import annotations

import datetime as dt
import os
import struct
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (BooleanType, DataType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

from geotally.functions.geometry import POLY
from geotally.sources.files import filesystem

# Shape type codes of the ESRI shapefile specification that this reader accepts.
NULL_SHAPE = 0
POLYGON_TYPES = (5, 15, 25)  # Polygon, PolygonZ, PolygonM

DEFAULT_RECORDS_PER_SPLIT = 50_000
MIN_SPLIT_BYTES = 512 << 10
MAX_SPLIT_BYTES = 64 << 20
MAX_READ_BYTES = 512 << 10  # of shapes and attributes in one batch; a larger record is a batch of its own

_POLY_ARROW = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


def read_shapefile(spark: SparkSession, path: str, *, encoding: str | None = None,
                   records_per_split: int = DEFAULT_RECORDS_PER_SPLIT,
                   srid: int | None = None) -> DataFrame:
    """Reads a shapefile or a folder of shapefiles as a layer DataFrame.

    ``srid`` adds an ``srid`` column with that code (shapefiles carry their
    reference system only as ``.prj`` text, which is not parsed). A task reads at most
    ``records_per_split`` records, and fewer where they are large or cores would stay idle.
    """
    spark.dataSource.register(ShapefileDataSource)
    reader = spark.read.format(ShapefileDataSource.name()).options(
        recordsPerSplit=str(records_per_split), parallelism=str(spark.sparkContext.defaultParallelism))
    if encoding:
        reader = reader.option("encoding", encoding)
    df = reader.load(path)
    if srid is not None:
        from pyspark.sql import functions as F

        df = df.withColumn("srid", F.lit(int(srid)))
    return df


# --- files -------------------------------------------------------------------

def _sibling(fs: pafs.FileSystem, shp: str, ext: str) -> str | None:
    stem = shp[:-4]
    for candidate in (stem + ext, stem + ext.upper()):
        if fs.get_file_info(candidate).type == pafs.FileType.File:
            return candidate
    return None


def list_shapefiles(path: str) -> list[str]:
    fs, root = filesystem(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [root]
    if info.type != pafs.FileType.Directory:
        raise FileNotFoundError(path)
    found = fs.get_file_info(pafs.FileSelector(root, recursive=False))
    return sorted(f.path for f in found if f.type == pafs.FileType.File and f.path.lower().endswith(".shp"))


def _read_range(fs: pafs.FileSystem, path: str, offset: int, length: int) -> bytes:
    if length <= 0:
        return b""
    with fs.open_input_file(path) as f:
        return f.read_at(length, offset)


# --- dbf ---------------------------------------------------------------------

class DbfField:
    __slots__ = ("name", "kind", "width", "decimals", "offset")

    def __init__(self, name: str, kind: str, width: int, decimals: int, offset: int):
        self.name, self.kind, self.width, self.decimals, self.offset = name, kind, width, decimals, offset

    def spark_type(self) -> DataType:
        if self.kind in "NF":
            if self.decimals > 0 or self.width > 18:
                return DoubleType()
            return IntegerType() if self.width <= 9 else LongType()
        if self.kind == "D":
            return DateType()
        if self.kind == "L":
            return BooleanType()
        return StringType()


def _dbf_header(raw: bytes) -> tuple[int, int, int, list[DbfField]]:
    """(record count, header length, record length, fields) from the start of a .dbf file."""
    n_records, header_len, record_len = struct.unpack("<IHH", raw[4:12])
    fields = []
    offset = 1  # byte 0 of each record is the deletion flag
    pos = 32
    while pos + 32 <= header_len and raw[pos] != 0x0D:
        desc = raw[pos:pos + 32]
        name = desc[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip().lower()
        kind = chr(desc[11]).upper()
        width, decimals = desc[16], desc[17]
        if kind == "C":
            width = desc[16] | (desc[17] << 8)
            decimals = 0
        fields.append(DbfField(name, kind, width, decimals, offset))
        offset += width
        pos += 32
    return n_records, header_len, record_len, fields


def _read_dbf_header(fs: pafs.FileSystem, path: str) -> tuple[int, int, int, list[DbfField]]:
    with fs.open_input_file(path) as f:
        head = f.read_at(32, 0)
        header_len = struct.unpack("<H", head[8:10])[0]
        return _dbf_header(f.read_at(header_len, 0))


def _encoding(fs: pafs.FileSystem, shp: str, default: str) -> str:
    cpg = _sibling(fs, shp, ".cpg")
    if cpg is None:
        return default
    name = _read_range(fs, cpg, 0, fs.get_file_info(cpg).size).decode("ascii", "replace").strip()
    if not name:
        return default
    return f"cp{name}" if name.isdigit() else name


def _parse_value(field: DbfField, raw: bytes, encoding: str):
    if field.kind == "C":
        return raw.decode(encoding).rstrip(" \x00")
    text = raw.decode("ascii", "replace").strip(" \x00")
    if field.kind in "NF":
        if not text or set(text) <= {"*", "?"}:
            return None
        if isinstance(field.spark_type(), (IntegerType, LongType)):
            return int(text) if text.lstrip("+-").isdigit() else int(float(text))
        return float(text)
    if field.kind == "D":
        if not text.strip("0"):
            return None
        return dt.date(int(text[0:4]), int(text[4:6]), int(text[6:8]))
    if field.kind == "L":
        if text in ("T", "t", "Y", "y"):
            return True
        if text in ("F", "f", "N", "n"):
            return False
        return None
    return raw.decode(encoding).strip(" \x00")


def _schema_from_fields(fields: list[DbfField]) -> StructType:
    names = [f.name for f in fields]
    reserved = {"layer", "geom"}
    if len(set(names)) != len(names) or reserved & set(names):
        raise ValueError(f"attribute names clash after lower-casing: {names}")
    return StructType(
        [StructField("layer", StringType(), False), StructField("gid", LongType(), "gid" in names)]
        + [StructField(f.name, f.spark_type(), True) for f in fields if f.name != "gid"]
        + [StructField("geom", POLY, True)]
    )


# --- shp ---------------------------------------------------------------------

def _signed_area(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _ring_holds(ring: np.ndarray, px: float, py: float) -> bool:
    """Crossing-number test of a point against a closed ring."""
    x0, y0 = ring[:-1, 0], ring[:-1, 1]
    x1, y1 = ring[1:, 0], ring[1:, 1]
    crosses = (y0 > py) != (y1 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        at = x0 + (py - y0) * (x1 - x0) / (y1 - y0)
    return bool(np.count_nonzero(crosses & (px < at)) % 2)


def _polygons(parts: np.ndarray, points: np.ndarray) -> list[list[np.ndarray]]:
    """Groups shapefile rings into polygons: shells clockwise, holes counter-clockwise."""
    bounds = list(parts) + [len(points)]
    rings = [points[bounds[i]:bounds[i + 1]] for i in range(len(parts))]
    rings = [r for r in rings if len(r) > 0]
    shells, holes = [], []
    for r in rings:
        (holes if _signed_area(r) > 0 else shells).append(r)
    polygons = [[s] for s in shells]
    sizes = [abs(_signed_area(s)) for s in shells]
    for h in holes:
        px, py = float(h[0, 0]), float(h[0, 1])
        best = None
        for i, s in enumerate(shells):
            if (s[:, 0].min() <= px <= s[:, 0].max() and s[:, 1].min() <= py <= s[:, 1].max()
                    and _ring_holds(s, px, py) and (best is None or sizes[i] < sizes[best])):
                best = i
        if best is None:
            polygons.append([h])
        else:
            polygons[best].append(h)
    return polygons


def polygon_rings(parts: np.ndarray, points: np.ndarray) -> list:
    """The polygons that the rings of one shape form, as nested lists."""
    return [[ring.tolist() for ring in poly] for poly in _polygons(parts, points)]


def parse_shape(content: bytes) -> list[list[np.ndarray]] | None:
    """The polygons of one .shp record's content, each ring an array of vertices, or None for a null shape."""
    shape_type = struct.unpack_from("<i", content, 0)[0]
    if shape_type == NULL_SHAPE:
        return None
    if shape_type not in POLYGON_TYPES:
        raise ValueError(f"shape type {shape_type} is not a polygon type")
    n_parts, n_points = struct.unpack_from("<ii", content, 36)
    parts = np.frombuffer(content, dtype="<i4", count=n_parts, offset=44)
    points = np.frombuffer(content, dtype="<f8", count=2 * n_points,
                           offset=44 + 4 * n_parts).reshape(-1, 2)
    return _polygons(parts, points)


def _geometry_array(shapes: list[list[list[np.ndarray]] | None]) -> pa.Array:
    """Shapes as one Arrow column, built from their coordinates without a Python object for each vertex."""
    polygons = [polygon for shape in shapes for polygon in shape or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    coordinates = np.concatenate([np.empty((0, 2)), *rings]).ravel()

    def offsets(lists: list) -> np.ndarray:
        return np.cumsum([0, *map(len, lists)], dtype=np.int32)

    column = pa.ListArray.from_arrays(np.arange(0, len(coordinates) + 1, 2, dtype=np.int32), coordinates)
    for level in (rings, polygons):
        column = pa.ListArray.from_arrays(offsets(level), column)
    return pa.ListArray.from_arrays(offsets([shape or () for shape in shapes]), column,
                                    mask=pa.array([shape is None for shape in shapes], pa.bool_()))


def _batch_ranges(offsets: np.ndarray, ends: np.ndarray, record_len: int) -> Iterator[tuple[int, int]]:
    """Ranges of records that one read of the .shp and one of the .dbf cover within ``MAX_READ_BYTES``."""
    i = 0
    while i < len(offsets):
        j = i + 1
        while (j < len(offsets) and offsets[j] >= ends[j - 1]
               and ends[j] - offsets[i] + (j + 1 - i) * record_len <= MAX_READ_BYTES):
            j += 1
        yield i, j
        i = j


# --- the data source ---------------------------------------------------------

class ShapefileSplit(InputPartition):
    def __init__(self, shp: str, layer: str, start: int, stop: int):
        super().__init__((shp, start, stop))
        self.shp, self.layer, self.start, self.stop = shp, layer, start, stop


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").load(path)``; see the module docstring."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def _files(self) -> list[str]:
        path = self.options.get("path")
        if not path:
            raise ValueError("a shapefile path is required")
        files = list_shapefiles(path)
        if not files:
            raise FileNotFoundError(f"no .shp file under {path}")
        return files

    def schema(self) -> StructType:
        first = self._files()[0]
        fs, _ = filesystem(self.options["path"])
        dbf = _sibling(fs, first, ".dbf")
        fields = _read_dbf_header(fs, dbf)[3] if dbf else []
        return _schema_from_fields(fields)

    def reader(self, schema: StructType) -> DataSourceReader:
        return ShapefileReader(self.options, schema, self._files())


class ShapefileReader(DataSourceReader):
    def __init__(self, options, schema: StructType, files: list[str]):
        self.path = options["path"]
        self.encoding = options.get("encoding", "utf-8")
        self.per_split = max(1, int(options.get("recordsPerSplit", DEFAULT_RECORDS_PER_SPLIT)))
        self.parallelism = max(1, int(options.get("parallelism", 1)))
        self.schema = schema
        self.files = files

    def partitions(self) -> list[ShapefileSplit]:
        fs, _ = filesystem(self.path)
        sets = []
        for shp in self.files:
            shx, dbf = _sibling(fs, shp, ".shx"), _sibling(fs, shp, ".dbf")
            if shx is None:
                raise FileNotFoundError(f"{shp} has no .shx index")
            size = sum(fs.get_file_info(f).size for f in (shp, dbf) if f)
            sets.append((shp, (fs.get_file_info(shx).size - 100) // 8, size))
        split_bytes = min(MAX_SPLIT_BYTES, max(MIN_SPLIT_BYTES, sum(size for *_, size in sets) // self.parallelism))
        splits = []
        for shp, n, size in sets:
            step = max(1, min(self.per_split, n * split_bytes // max(1, size) + 1))
            layer = os.path.basename(shp)[:-4]
            splits += [ShapefileSplit(shp, layer, s, min(s + step, n)) for s in range(0, n, step)]
        return splits

    def read(self, split: ShapefileSplit) -> Iterator[pa.RecordBatch]:
        fs, _ = filesystem(self.path)
        shx = _sibling(fs, split.shp, ".shx")
        dbf = _sibling(fs, split.shp, ".dbf")
        count = split.stop - split.start
        index = np.frombuffer(_read_range(fs, shx, 100 + 8 * split.start, 8 * count), dtype=">i4")
        offsets = index[0::2].astype(np.int64) * 2
        ends = offsets + 8 + index[1::2].astype(np.int64) * 2

        fields: list[DbfField] = []
        header_len = record_len = 0
        if dbf is not None:
            _, header_len, record_len, fields = _read_dbf_header(fs, dbf)
            got = _schema_from_fields(fields)
            if got.fieldNames() != self.schema.fieldNames() or got != self.schema:
                raise ValueError(f"{dbf} has attribute columns {got.simpleString()}, "
                                 f"expected {self.schema.simpleString()}")
        elif len(self.schema.fields) != 3:
            raise ValueError(f"{split.shp} has no .dbf but the layer has attribute columns")
        encoding = _encoding(fs, split.shp, self.encoding)
        arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in self.schema.fields])

        numbered = any(f.name == "gid" for f in fields)
        with ExitStack() as stack:
            shp = stack.enter_context(fs.open_input_file(split.shp))
            table = stack.enter_context(fs.open_input_file(dbf)) if fields else None
            for i, j in _batch_ranges(offsets, ends, record_len):
                base = int(offsets[i])
                chunk = shp.read_at(int(ends[j - 1]) - base, base)
                records = table.read_at((j - i) * record_len, header_len + (split.start + i) * record_len) if fields else b""
                columns: dict[str, list] = {f.name: [] for f in self.schema.fields}
                for k in range(i, j):
                    rec = records[(k - i) * record_len:(k - i + 1) * record_len]
                    if rec[:1] == b"*":
                        continue
                    for f in fields:
                        columns[f.name].append(_parse_value(f, rec[f.offset:f.offset + f.width], encoding))
                    columns["geom"].append(parse_shape(chunk[int(offsets[k]) - base + 8:int(ends[k]) - base]))
                    columns["layer"].append(split.layer)
                    if not numbered:
                        columns["gid"].append(split.start + k + 1)
                yield pa.RecordBatch.from_pydict(columns | {"geom": _geometry_array(columns["geom"])}, schema=arrow_schema)


def _arrow_type(t: DataType) -> pa.DataType:
    if isinstance(t, StringType):
        return pa.string()
    if isinstance(t, IntegerType):
        return pa.int32()
    if isinstance(t, LongType):
        return pa.int64()
    if isinstance(t, DoubleType):
        return pa.float64()
    if isinstance(t, DateType):
        return pa.date32()
    if isinstance(t, BooleanType):
        return pa.bool_()
    return _POLY_ARROW
