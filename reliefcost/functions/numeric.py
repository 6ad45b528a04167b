"""Numeric and text column expressions shared by the feature and profile jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefcost.functions.parsing import ident


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log1p_clip_sql(s: str) -> str:
    """SQL text of ``ln(1 + max(x, 0))``; null stays null (``greatest`` would turn it to 0)."""
    x = f"CAST({s} AS DOUBLE)"
    return f"log1p(CASE WHEN {x} < 0 THEN 0D ELSE {x} END)"


def log1p_clip(c: Column | str) -> Column:
    """``ln(1 + max(x, 0))`` as double; null stays null."""
    if isinstance(c, str):
        return F.expr(log1p_clip_sql(ident(c)))
    x = c.cast("double")
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))


def normalize_category(c: Column | str) -> Column:
    """Stringify, strip Unicode white space at both ends and upper-case; null becomes ``NAN``.

    ``trim`` only removes spaces, so tabs, no-break spaces and other Unicode
    white space are stripped with a Unicode-aware pattern.
    """
    if isinstance(c, str):
        return F.expr(f"upper(regexp_replace(coalesce(CAST({ident(c)} AS STRING), 'nan'), r'(?U)^\\s+|\\s+$', ''))")
    s = F.coalesce(c.cast("string"), F.lit("nan"))
    return F.upper(F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, clipped at 0; null if either is null."""
    # The difference of two times without zone; timestampdiff would go through the session time zone.
    d = F.extract(F.lit("DAY"), _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")).cast("long")
    return F.when(d < 0, F.lit(0).cast("long")).otherwise(d)


def monday_weekday(c: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(c))
