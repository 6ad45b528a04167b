"""Sinks: Parquet and CSV, always replacing earlier output.

CSV is written with text kept exactly: Spark's CSV writer trims white space
and cuts times to milliseconds by default, so both are switched off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "emptyValue": '""',
}


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> str:
    """Write ``df`` as Snappy Parquet at ``path``, replacing it; return the path."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV parts at ``path`` (no index), replacing it; return the path."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


# Reading back what ``write_csv`` wrote: an unquoted empty field is null and a
# quoted one the empty string, text is not trimmed, and quoted fields may span lines.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "\u0000",
    "emptyValue": "",
}


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table written by ``write_csv`` with its known schema, values exactly as written."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
