"""Outputs that readers see only when they are complete.

Each build of a warehouse or model goes to a folder of its own. A mark is set
last, which makes the build the current one; a build that breaks off has none,
and readers keep the one before. Earlier builds stay until the storage's own
retention removes them, so a reader that started on one can finish.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARKS = "complete"


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system as the JVM knows them."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete build below ``root``; None if there is none."""
    marks, fs = hadoop_path(spark, f"{root}/{MARKS}")
    if not fs.exists(marks):
        return None
    newest = max((status.getPath().getName() for status in fs.listStatus(marks)), default=None)
    return newest and f"{root}/{newest}"


def build(spark: SparkSession, root: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder below ``root``, make it the current one and return it."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(f"{root}/{name}")
    mark, fs = hadoop_path(spark, f"{root}/{MARKS}/{name}")
    fs.create(mark).close()
    return f"{root}/{name}"
