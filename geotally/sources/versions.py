"""Numbered outputs that are never overwritten.

Every attempt writes to a folder of its own and counts once its marker file exists. Readers
so never see half an output, and a repeated attempt does not have to remove anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from geotally.sources.case_table import FileStore


def attempt(root: str, number: int) -> str:
    """A new folder for writing output ``number``."""
    return f"{root.rstrip('/')}/{number:012d}-{uuid.uuid4().hex}"


def finished(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> dict[int, str]:
    """One complete folder for each number under ``root``."""
    root = root.rstrip("/")
    store = FileStore(spark, root)
    return {int(name[:12]): f"{root}/{name}" for name in sorted(store.names(root))
            if name[:12].isdigit() and store.exists(f"{root}/{name}/{marker}")}
