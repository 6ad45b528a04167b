"""JVM-side column expressions: parsing rules and numeric helpers."""

from reliefcost.functions.numeric import (
    elapsed_days,
    log1p_clip,
    monday_weekday,
    normalize_category,
)
from reliefcost.functions.parsing import (
    ISO_TIMESTAMP_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    flag_readable,
    is_iso_timestamp,
    iso_timestamp,
    money,
    money_readable,
    strict_flag,
)

__all__ = [
    "ISO_TIMESTAMP_PATTERN",
    "PLAIN_DECIMAL_PATTERN",
    "elapsed_days",
    "flag_readable",
    "is_iso_timestamp",
    "iso_timestamp",
    "log1p_clip",
    "monday_weekday",
    "money",
    "money_readable",
    "normalize_category",
    "strict_flag",
]
