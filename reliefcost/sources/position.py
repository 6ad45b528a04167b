"""The row position of a scanned table.

Several rules of the pipeline say "the first row in the table": the first
summary of a disaster, and the tie-break among declaration rows of the same
date.  Spark tables carry no order, so every scan that needs one attaches
``_position``, a ``bigint`` equal to ``file ordinal * 2^40 + row in the file``.
The ordinal is the file's rank among the table's files sorted by path, so a table
written by Spark as ``part-00000``, ``part-00001``, ... keeps its write order.  A
single number keeps the "first row" aggregations cheap: no path string is compared
per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefcost.session import sent_if_small

POSITION = "_position"
_ROW_BITS = 40
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def normalized(path: str) -> str:
    """A file URI without scheme and authority, the same however the URI was spelled."""
    return re.sub(_SCHEME, "", path)


def parquet_row() -> Column:
    """The row's index in its Parquet file."""
    return F.col("_metadata.row_index")


def unsplit_row() -> Column:
    """A number that rises along each file, for formats whose files are read whole by one task."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def with_position(df: DataFrame, row: Column | None = None) -> DataFrame:
    """``df`` (a file scan) with ``_position``; ``row`` orders the rows of a file (default: Parquet's index)."""
    row = parquet_row() if row is None else row
    files = sorted(df.inputFiles(), key=normalized)
    if len(files) <= 1:
        return df.select("*", row.alias(POSITION))
    ordinals = df.sparkSession.createDataFrame([(normalized(f), i) for i, f in enumerate(files)], "_file string, _ord bigint")
    keyed = df.select("*", F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, "").alias("_file"), row.alias("_row"))
    # A left join never drops a row, whatever the path spelling.
    joined = keyed.join(sent_if_small(ordinals), "_file", "left")
    position = F.shiftleft(F.coalesce(F.col("_ord"), F.lit(0).cast("long")), _ROW_BITS) + F.col("_row")
    return joined.select(*df.columns, position.alias(POSITION))
