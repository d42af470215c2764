"""Arrow file-system access for work that runs inside tasks (local, HDFS and object stores)."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of ``path`` and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), urlparse(path).path
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder, empty ones included, in any store that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().getName() for f in found if f.isFile() and not f.getPath().getName().startswith(("_", ".")))


def files_by_subfolder(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """Subfolder name, path and size of every file one level below a folder, hidden ones left out."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())

    def visible(parent) -> list:
        return [f for f in fs.listStatus(parent) if not f.getPath().getName().startswith(("_", "."))]

    return [(sub.getPath().getName(), f.getPath().toString(), f.getLen())
            for sub in visible(path) if sub.isDirectory() for f in visible(sub.getPath()) if f.isFile()]
