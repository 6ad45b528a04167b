r"""Column expressions that read the text a bulk CSV download leaves behind.

Raw disaster tables carry dates, programme flags and money as text.  Each rule
here is one JVM-side expression, so it runs inside whole-stage codegen and
never leaves the executor.  None of them depends on the session time zone.

Every rule is written once, as SQL text over a named column, and wrapped as a
``Column`` with a single ``F.expr`` call: building wide projections then costs
one round trip to the JVM per column instead of one per function call.
Patterns end in ``\z``, as ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# ISO 8601: a date, or a date-time with optional seconds, fraction and zone.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

# A plain decimal: optional sign, digits with optional fraction, optional exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A raw SQL string literal: backslashes are kept as written."""
    return "r'" + text.replace("'", "\\'") + "'"


def text_literal(text: str) -> str:
    """A SQL string literal with quotes and backslashes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def iso_timestamp_sql(s: str) -> str:
    """SQL text: ISO 8601 text to a UTC wall-clock ``timestamp_ntz``, else null."""
    zoned = f"timestampadd(MICROSECOND, unix_micros(try_cast({s} AS TIMESTAMP)), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return (
        f"CASE WHEN {s} RLIKE {sql_string(ISO_TIMESTAMP_PATTERN)} THEN "
        f"CASE WHEN {s} RLIKE {sql_string(_ZONE_SUFFIX)} THEN {zoned} ELSE try_cast({s} AS TIMESTAMP_NTZ) END END"
    )


def iso_timestamp(c: str) -> Column:
    """Parse ISO 8601 text to a UTC wall-clock ``timestamp_ntz``.

    An offset (``Z``, ``+hh:mm``, ``-hh:mm``) is applied, so the result is the
    UTC time without zone; text without a zone is taken as UTC.  Anything
    else, including impossible dates such as ``0000-00-00`` or ``2020-02-30``,
    becomes null.  Zoned text goes through its epoch microseconds, which do
    not depend on the session time zone.
    """
    return F.expr(iso_timestamp_sql(f"CAST({ident(c)} AS STRING)"))


def is_iso_timestamp(c: str) -> Column:
    """True where the text is a readable ISO 8601 time, null where it is null."""
    s = ident(c)
    return F.expr(f"CASE WHEN {s} IS NULL THEN NULL ELSE ({iso_timestamp_sql(f'CAST({s} AS STRING)')}) IS NOT NULL END")


def strict_flag(c: str, true_values: tuple[str, ...] = ("true",), false_values: tuple[str, ...] = ("false",)) -> Column:
    """``true``/``false`` after lower-casing; anything else (``1``, `` true``) is null.

    ``true_values``/``false_values`` widen the rule, e.g. ``("true", "1")``.
    """
    trues = ", ".join(text_literal(v.lower()) for v in true_values)
    falses = ", ".join(text_literal(v.lower()) for v in false_values)
    low = f"lower(CAST({ident(c)} AS STRING))"
    return F.expr(f"CASE WHEN {low} IN ({trues}) THEN true WHEN {low} IN ({falses}) THEN false END")


def flag_readable(c: str) -> Column:
    """True where a non-null flag reads as true or false under the strict rule."""
    s = ident(c)
    return F.expr(f"CASE WHEN {s} IS NULL THEN NULL ELSE lower(CAST({s} AS STRING)) IN ('true', 'false') END")


def _readable_money_sql(c: str, dtype: DataType | None) -> str:
    """SQL text: the money value, or null if it can't be read, is NaN or too large for a double."""
    s = ident(c)
    if isinstance(dtype, NumericType):
        value = f"CAST({s} AS DOUBLE)"
    else:
        t = f"CAST({s} AS STRING)"
        value = f"CASE WHEN {t} RLIKE {sql_string(PLAIN_DECIMAL_PATTERN)} THEN try_cast({t} AS DOUBLE) END"
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def money(c: str, dtype: DataType | None = None) -> Column:
    """Read money as double; text that is not a plain decimal, null, NaN and infinity give 0.

    ``dtype`` is the column's type when known.  Text must match the
    plain-decimal pattern first, so ``1,234.50``, ``$5,000``, ``NA``, ``1d``
    and ``Infinity`` all become 0, as does ``1e999``, which no double holds.
    """
    return F.expr(f"coalesce({_readable_money_sql(c, dtype)}, 0D)")


def money_readable(c: str, dtype: DataType | None = None) -> Column:
    """True where a non-null value passes the money rule; null stays null."""
    return F.expr(f"CASE WHEN {ident(c)} IS NULL THEN NULL ELSE ({_readable_money_sql(c, dtype)}) IS NOT NULL END")


def whole_code(name: str) -> Column:
    """Text of digits as a whole number, so that ``007`` equals 7; other text is null."""
    return F.when(F.col(name).rlike(r"^[0-9]+\z"), F.col(name).try_cast("bigint"))
