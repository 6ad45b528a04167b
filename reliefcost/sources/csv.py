"""Reading headed CSV files as a bulk download lands them.

Quoted fields may hold line breaks and doubled quotes, and any of pandas'
default null tokens (``NA``, ``null``, the empty string, ...) means missing.
Spark accepts one null token, so every column is read as text, the tokens
are turned into nulls, and types are inferred afterwards in one aggregate:
a column becomes ``bigint``, ``double`` or ``boolean`` only if every
non-null value reads as that type.  Date-like text stays text until the
cleaning parses it.  Spark reads a multi-line CSV file in one task, so tables
with larger files than ``WHOLE_FILE_BYTES`` are first cut into records by many
tasks (see ``records``); the rows are the same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcost.sources.position import POSITION, unsplit_row, with_position
from reliefcost.sources.records import largest_file, read_records

# The largest file that one task reads whole: the size of Spark's usual blocks.
WHOLE_FILE_BYTES = 128 << 20

FIELD_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
}

# The null tokens of pandas' CSV reader, in its own order.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_WHOLE = r"^[+-]?\d+$"
_DOUBLE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool = True,
    position: bool = False,
) -> DataFrame:
    """Read a headed CSV file or folder; null tokens become null.

    ``types`` names the columns that are not text; without it types are inferred.
    A field that its type can't hold is null.  ``position`` adds ``_position``.
    """
    multiline = multiline or position
    raw = spark.read.options(header="true", inferSchema="false", multiLine=multiline, **FIELD_OPTIONS).csv(path)
    names = raw.columns
    hidden = [POSITION] if position else []
    if multiline and largest_file(spark, path) > WHOLE_FILE_BYTES:
        fields = F.from_csv("text", raw.schema.toDDL(), FIELD_OPTIONS)
        raw = read_records(spark, path).select(fields.alias("fields"), POSITION).select("fields.*", *hidden)
    elif position:  # a multi-line file is never split here, so its rows are numbered in order
        raw = with_position(raw, unsplit_row())
    cleaned = raw.select(*[F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)).alias(c) for c in names], *hidden)
    types = infer_types(cleaned.select(*names)) if types is None else types
    return cleaned.select(*[_typed(c, types.get(c, "string")) for c in names], *hidden)


def _typed(name: str, dtype: str) -> Column:
    text = F.col(name)
    if dtype == "string":
        return text
    if dtype == "bigint":  # whole numbers also as 4001.0, the way a column with gaps is often saved
        text = text.try_cast("decimal(20, 1)")
    return text.try_cast(dtype).alias(name)


def infer_types(df: DataFrame) -> dict[str, str]:
    """The narrowest of bigint, double, boolean or string that reads every non-null value of each column.

    Whole numbers too long for bigint make their column text: as doubles, different ids could become equal.
    One aggregate job; one small row comes back.
    """
    aggs = []
    for c in df.columns:
        s = F.col(c)
        whole, fits = s.rlike(_WHOLE), s.try_cast("bigint").isNotNull()
        aggs += [
            F.count(s).alias(f"n_{c}"),
            F.count_if(whole & fits).alias(f"l_{c}"),
            F.count_if(s.rlike(_DOUBLE) & (~whole | fits)).alias(f"d_{c}"),
            F.count_if(F.lower(s).isin("true", "false")).alias(f"b_{c}"),
        ]
    row = df.agg(*aggs).first()
    types = {}
    for c in df.columns:
        n = row[f"n_{c}"]
        if n and row[f"l_{c}"] == n:
            types[c] = "bigint"
        elif n and row[f"d_{c}"] == n:
            types[c] = "double"
        elif n and row[f"b_{c}"] == n:
            types[c] = "boolean"
        else:
            types[c] = "string"
    return types
