"""Registers the JTS-backed SQL functions on a Spark session.

The functions live in ``geotally/jvm/GeoUdfs.java``. When the class is not
already on the session's class path (for example shipped with ``--jars``), the
source is compiled once per process against the jars that ship with Spark and
added to the session with ``ADD JAR``, which distributes it to every executor.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import subprocess
import tempfile
import threading
import zipfile
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T

_SOURCE = Path(__file__).resolve().parent.parent / "jvm" / "GeoUdfs.java"
_CLASS = "geotally.jvm.GeoUdfs"

POLY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

# SQL name -> (nested class, return type)
FUNCTIONS = {
    "gt_locate_point": ("LocatePoint", T.IntegerType()),
    "gt_pack": ("Pack", T.BinaryType()),
    "gt_locate_packed": ("LocatePacked", T.IntegerType()),
    "gt_intersects": ("Intersects", T.BooleanType()),
    "gt_intersection": ("Intersection", POLY),
    "gt_union": ("Union", POLY),
    "gt_difference": ("Difference", POLY),
    "gt_symmetric_difference": ("SymmetricDifference", POLY),
    "gt_shares_border": ("SharesBorder", T.BooleanType()),
    "gt_straight_pieces": ("StraightPieces", POLY.elementType),
    "gt_intersection_area": ("IntersectionArea", T.DoubleType()),
    "gt_area": ("Area", T.DoubleType()),
    "gt_distance": ("Distance", T.DoubleType()),
    "gt_simplify_preserve_topology": ("SimplifyPreserveTopology", POLY),
    "gt_reduce_precision": ("ReducePrecision", POLY),
    "gt_is_valid": ("IsValid", T.BooleanType()),
    "gt_address_key": ("AddressKey", T.StringType()),
}

_lock = threading.Lock()
_jar_path: str | None = None


def _spark_jars_dir() -> Path:
    import pyspark

    home = os.environ.get("SPARK_HOME")
    if home and (Path(home) / "jars").is_dir():
        return Path(home) / "jars"
    return Path(pyspark.__file__).resolve().parent / "jars"


def _cache_dir() -> Path:
    base = os.environ.get("GEOTALLY_JVM_CACHE") or os.path.join(
        os.environ.get("XDG_CACHE_HOME") or os.path.expanduser("~/.cache"), "geotally")
    return Path(base)


def build_jar() -> str:
    """Compiles the helper classes into a jar, cached by source hash, and returns its path."""
    global _jar_path
    with _lock:
        if _jar_path and os.path.exists(_jar_path):
            return _jar_path
        digest = hashlib.sha256(_SOURCE.read_bytes()).hexdigest()[:16]
        cache = _cache_dir()
        cached = cache / f"geotally-jvm-{digest}.jar"
        if cached.exists():
            _jar_path = str(cached)
            return _jar_path
        javac = shutil.which("javac")
        if javac is None:
            raise RuntimeError(
                "javac is not available; build geotally/jvm/GeoUdfs.java into a jar "
                "and pass it with --jars"
            )
        cache.mkdir(parents=True, exist_ok=True)
        work = Path(tempfile.mkdtemp(prefix="build-", dir=cache))
        classes = work / "classes"
        classes.mkdir()
        jars = _spark_jars_dir()
        needed = [p for p in jars.glob("*.jar")
                  if p.name.startswith(("spark-sql-api", "jts-core", "scala-library"))]
        classpath = os.pathsep.join(str(p) for p in needed) if len(needed) >= 3 else str(jars / "*")
        subprocess.run(
            [javac, "-nowarn", "-encoding", "UTF-8", "--release", "17", "-cp", classpath,
             "-d", str(classes), str(_SOURCE)],
            check=True,
            capture_output=True,
        )
        jar = work / cached.name
        with zipfile.ZipFile(jar, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("META-INF/MANIFEST.MF", "Manifest-Version: 1.0\n")
            for path in sorted(classes.rglob("*.class")):
                zf.write(path, path.relative_to(classes).as_posix())
        os.replace(jar, cached)
        _jar_path = str(cached)
        return _jar_path


def _class_loadable(spark: SparkSession) -> bool:
    try:
        loader = spark._jvm.Thread.currentThread().getContextClassLoader()
        spark._jvm.java.lang.Class.forName(_CLASS, False, loader)
        return True
    except Exception:
        return False


def call(name: str, *cols) -> Column:
    """A ``gt_*`` function applied to columns, registered on the active session first."""
    from pyspark.sql import functions as F

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ensure_functions(spark)
    return F.call_function(name, *cols)


def ensure_functions(spark: SparkSession) -> None:
    """Makes every ``gt_*`` SQL function available on this session (idempotent)."""
    if spark.catalog.functionExists(next(reversed(FUNCTIONS))):
        return
    if not _class_loadable(spark):
        spark.sql(f"ADD JAR '{build_jar()}'")
    for name, (nested, return_type) in FUNCTIONS.items():
        spark.udf.registerJavaFunction(name, f"{_CLASS}${nested}", return_type)
