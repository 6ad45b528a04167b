"""Written tables that later jobs find again.

Each run writes to a folder of its own below the table's place.  So runs at the same
time do not meet, and results of earlier runs stay readable.  Spark marks a folder when
its write has ended; the newest marked folder holds the table.  ``stamp`` says what the
table was made from: only a table of the same stamp is used again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def newest(spark: SparkSession, place: str, stamp: str = "any") -> str | None:
    """The folder of the newest complete run for ``stamp``, ``None`` if there is none."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{place}/{stamp}/*/_SUCCESS")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    runs = [str(mark.getPath().getParent().getName()) for mark in marks or []]
    return f"{place}/{stamp}/{max(runs)}" if runs else None


def write_run(place: str, write: Callable[[str], object], stamp: str = "any") -> str:
    """Let ``write(path)`` write the table to a new folder; returns its path."""
    path = f"{place}/{stamp}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(path)
    return path
