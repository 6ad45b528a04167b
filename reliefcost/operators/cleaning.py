"""Record-cleaning operators: projections, parsing, deduplication and gap filling.

Every operator takes and returns a DataFrame, resolves its columns from the
schema on the driver (no Spark job) and skips listed columns that are absent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampNTZType, TimestampType

from reliefcost.functions.parsing import iso_timestamp, money, strict_flag
from reliefcost.sources.tables import HIDDEN_COLUMNS, POSITION


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The listed names that exist in ``df``, in the listed order."""
    cols = set(df.columns)
    return [n for n in names if n in cols]


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop whichever of ``names`` exist."""
    return df.drop(*present(df, names))


def _replace(df: DataFrame, new: dict) -> DataFrame:
    """Replace columns in place, keeping column order, in one projection."""
    if not new:
        return df
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def parse_timestamps(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse ISO 8601 text columns to UTC ``timestamp_ntz``; unreadable text becomes null."""
    new = {}
    for c in present(df, cols):
        field = df.schema[c].dataType
        if isinstance(field, TimestampNTZType):
            continue
        if isinstance(field, TimestampType):
            # An instant: its wall clock in the session zone, moved to UTC.
            zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
            new[c] = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(c).cast("timestamp_ntz"))
            continue
        new[c] = iso_timestamp(c)
    return _replace(df, new)


def parse_booleans(
    df: DataFrame, cols: Iterable[str], true_values: tuple[str, ...] = ("true",), false_values: tuple[str, ...] = ("false",)
) -> DataFrame:
    """Text flags to booleans: only ``true``/``false`` after lower-casing map; others are null.

    ``true_values``/``false_values`` widen the accepted tokens (compared lower-cased).
    """
    new = {}
    for c in present(df, cols):
        if isinstance(df.schema[c].dataType, BooleanType):
            continue
        new[c] = strict_flag(c, tuple(true_values), tuple(false_values))
    return _replace(df, new)


def money_columns(df: DataFrame, keywords: Iterable[str]) -> list[str]:
    """Columns whose lower-cased name contains any keyword."""
    kws = tuple(k.lower() for k in keywords)
    return [c for c in df.columns if c not in HIDDEN_COLUMNS and any(k in c.lower() for k in kws)]


def coerce_money(df: DataFrame, keywords: Iterable[str] = (), cols: Iterable[str] | None = None) -> DataFrame:
    """Money columns become double; unreadable text, null and NaN become 0."""
    targets = present(df, cols) if cols is not None else money_columns(df, keywords)
    return _replace(df, {c: money(c, df.schema[c].dataType) for c in targets})


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: str | None = POSITION) -> DataFrame:
    """Keep the first whole row per key; null keys form one group.

    "First" is the smallest ``order_by`` value (the table position by
    default).  Without an order column the smallest row is kept, which is
    deterministic and, for already-unique keys, the only row.  This is one
    partial aggregation on the key, so a hot key is reduced map-side.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    if order_by and order_by in df.columns:
        picked = F.min_by(row, F.col(order_by))
    else:
        picked = F.min(row)
    out = df.groupBy(*keys).agg(picked.alias("_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col("_row")[c].alias(c) for c in rest]).select(
        *df.columns
    )


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill nulls with 0 in the listed columns that exist."""
    cols = present(df, cols)
    return df.fillna(0, subset=cols) if cols else df


def fill_from(df: DataFrame, col: str, fallback: str) -> DataFrame:
    """A null ``col`` takes ``fallback``'s value; needs both columns."""
    if col not in df.columns or fallback not in df.columns:
        return df
    return _replace(df, {col: F.coalesce(F.col(col), F.col(fallback))})


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows whose key is null."""
    return df.dropna(subset=list(keys))


def filter_flag(df: DataFrame, col: str) -> DataFrame:
    """Keep rows where ``col`` is true; false and null go.  No-op if absent."""
    if col not in df.columns:
        return df
    return df.where(F.col(col) == F.lit(True))
