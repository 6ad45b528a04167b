"""Reading the raw tables, as Parquet or CSV, with their row position where it matters."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reliefcost.presets import RAW_NUMBER_TYPES, RAW_TABLES
from reliefcost.sources.csv import read_csv
from reliefcost.sources.position import POSITION, with_position

HIDDEN_COLUMNS = (POSITION,)


def table_path(root: str, name: str, form: str = "parquet") -> str:
    """``<root>/<name>.<form>`` if it exists locally or remotely, else ``<root>/<name>``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.{form}"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root}/{name}"


def files_stamp(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes when a file below ``paths`` is added, removed or rewritten.

    Names, sizes and times are compared; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    seen = files.agg(F.count("path").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{seen['n']}:{seen['h']}"


def read_table(spark: SparkSession, path: str, position: bool = True) -> DataFrame:
    """Read a Parquet table (one file or a folder of parts), types kept."""
    df = spark.read.parquet(path)
    return with_position(df) if position else df


# Tables whose row order matters: the first summary row and the roll-up's tie-break.
ORDERED_TABLES = ("declarations", "disaster_summaries")


def load_raw_tables(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = RAW_TABLES,
    with_position: bool = True,
    form: str = "parquet",
) -> dict[str, DataFrame]:
    """Load the named raw tables from ``root``; the first missing one raises ``FileNotFoundError``.

    ``form`` is ``parquet`` or ``csv``.  With ``with_position`` the tables whose
    row order matters get ``_position``.
    """
    tables: dict[str, DataFrame] = {}
    for name in names:
        path = table_path(root, name, form)
        ordered = with_position and name in ORDERED_TABLES
        try:
            if form == "csv":
                tables[name] = read_csv(spark, path, RAW_NUMBER_TYPES, position=ordered)
            else:
                tables[name] = read_table(spark, path, ordered)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(f"raw table {name!r} not found at {path}") from exc
            raise
    return tables


def visible_columns(df: DataFrame) -> list[str]:
    """Column names without the hidden position column."""
    return [c for c in df.columns if c not in HIDDEN_COLUMNS]
