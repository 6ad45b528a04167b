"""Feature preparation: date parts, category codes, imputation and column pruning.

Operators that must know something about the data before they can fix their
output schema (which columns have nulls, which are constant) run one global
aggregate and bring back a single row with one value per column; that row is
bounded by the column count, never by the data.  Category dictionaries are
built with Spark (distinct values, then a dense ranking) and joined back,
letting adaptive execution broadcast them once it has measured their size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from reliefcost.functions.numeric import elapsed_days, monday_weekday, normalize_category
from reliefcost.operators.cleaning import present
from reliefcost.operators.quantiles import exact_quantile_columns
from reliefcost.session import materialize


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns; booleans, timestamps and text excluded."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType) and not f.name.startswith("_")
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Text columns, hidden (underscore) columns excluded."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and not f.name.startswith("_")]


def calendar_features(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_month``, ``_quarter``, ``_year`` and ``_dayofweek`` (Monday = 0)."""
    if col not in df.columns:
        return df
    c = F.col(col)
    return df.withColumns(
        {
            f"{prefix}_month": F.month(c),
            f"{prefix}_quarter": F.quarter(c),
            f"{prefix}_year": F.year(c),
            f"{prefix}_dayofweek": monday_weekday(c),
        }
    )


def add_elapsed_days(df: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """Add ``out``: whole days from ``start`` to ``end``, clipped at 0, null if either is null."""
    if start not in df.columns or end not in df.columns:
        return df
    return df.withColumn(out, elapsed_days(start, end))


def drop_date_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose name contains ``Date`` or ``date`` (hidden columns stay)."""
    return df.drop(*[c for c in df.columns if ("Date" in c or "date" in c) and not c.startswith("_")])


def normalize_categories(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip, upper-case and stringify category columns; null becomes ``NAN``."""
    cols = present(df, cols)
    return df.withColumns({c: normalize_category(c) for c in cols}) if cols else df


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, category, code, rows)``: each normalised value's dense code by code-point order.

    The inputs must already be normalised.  The ranking window is partitioned
    by column and holds one row per distinct category of that column, which
    stays small for category columns however large the table is.
    """
    cols = present(df, cols)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in cols])
        ).alias("_e")
    ).select("_e.*")
    counts = long.groupBy("column", "category").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column").orderBy("category")
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("long")).select(
        "column", "category", "code", "rows"
    )


def label_encode(df: DataFrame, cols: Sequence[str], dictionary: DataFrame | None = None) -> DataFrame:
    """Replace each normalised category by its code from ``dictionary`` (built here if absent)."""
    cols = present(df, cols)
    if not cols:
        return df
    dictionary = materialize(category_dictionary(df, cols) if dictionary is None else dictionary, "category-codes")
    out = df
    for c in cols:
        codes = dictionary.where(F.col("column") == c).select(
            F.col("category").alias(f"_cat_{c}"), F.col("code").alias(f"_code_{c}")
        )
        out = out.join(codes, out[c] == codes[f"_cat_{c}"], "left")
    return out.select(*[F.col(f"_code_{c}").alias(c) if c in cols else F.col(c) for c in df.columns])


def flags_to_int(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Boolean flags to 1/0 as bigint; null becomes 0."""
    cols = present(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")) for c in cols}) if cols else df


def column_stats_row(df: DataFrame) -> dict[str, tuple[int, int, bool]]:
    """``(nulls, non-null count, min == max)`` of every visible column, from one aggregate.

    One small row comes back; it serves both imputation (which columns have
    nulls) and pruning (which columns hold at most one distinct value).
    """
    cols = [c for c in df.columns if not c.startswith("_")]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"z{i}"),
            F.count(F.col(c)).alias(f"n{i}"),
            (F.min(c) == F.max(c)).alias(f"e{i}"),
        ]
    row = df.agg(*aggs).first()
    return {c: (int(row[f"z{i}"]), int(row[f"n{i}"]), bool(row[f"e{i}"])) for i, c in enumerate(cols)}


def constant_from_stats(stats: dict[str, tuple[int, int, bool]]) -> list[tuple[str, int]]:
    """``(column, distinct non-null values)`` for columns with at most one distinct value.

    Median imputation never changes this: a column with one distinct value
    is filled with that value, an all-null column stays null, and a column
    with two or more distinct values keeps them.
    """
    return [(c, 0 if n == 0 else 1) for c, (_, n, same) in stats.items() if n == 0 or same]


def null_counts_row(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Null counts of ``cols`` in one aggregate; one small row comes back."""
    if not cols:
        return {}
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, nulls, median)`` for ``cols``: exact medians computed together in long form."""
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, nulls bigint, median double")
    long = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]
            )
        ).alias("_e")
    ).select("_e.*")
    med = exact_quantile_columns(
        long, "value", {"median": 0.5}, ["column"], extra={"nulls": F.count_if(F.col("value").isNull())}
    )
    return med.select("column", "nulls", "median")


def impute_median(
    df: DataFrame, cols: Sequence[str] | None = None, as_double: Iterable[str] = (), nulls: dict[str, int] | None = None
) -> DataFrame:
    """Fill nulls of numeric columns with their exact median.

    An all-null column stays null.  Columns in ``as_double`` become double
    whether or not they had nulls; any other integral column that has nulls
    becomes double too, so a fractional median is never truncated.  ``nulls``
    passes null counts already computed, saving a pass.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    nulls = nulls if nulls is not None else null_counts_row(df, cols)
    with_nulls = [c for c in cols if nulls[c] > 0]
    medians = {}
    if with_nulls:
        for r in column_medians(df, with_nulls).collect():
            medians[r["column"]] = r["median"]
    as_double = set(as_double)
    new = {}
    for c in cols:
        if c in as_double or c in medians:
            x = F.col(c).cast("double")
            if medians.get(c) is not None:
                x = F.coalesce(x, F.lit(float(medians[c])))
            new[c] = x
    return df.withColumns(new) if new else df


def impute_text(df: DataFrame, value: str) -> DataFrame:
    """Fill nulls in text columns with ``value``."""
    cols = text_columns(df)
    return df.fillna(value, subset=cols) if cols else df


def constant_columns(df: DataFrame) -> list[tuple[str, int]]:
    """``(column, distinct non-null values)`` for columns with at most one distinct value.

    One aggregate over all columns: a column is constant when it has no
    non-null value or its minimum equals its maximum, so no distinct count
    is needed.
    """
    cols = [c for c in df.columns if not c.startswith("_")]
    if not cols:
        return []
    aggs = []
    for c in cols:
        aggs += [F.count(F.col(c)).alias(f"n{len(aggs)}"), (F.min(c) == F.max(c)).alias(f"n{len(aggs) + 1}")]
    row = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        n, same = row[2 * i], row[2 * i + 1]
        if n == 0:
            out.append((c, 0))
        elif same:
            out.append((c, 1))
    return out


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop columns with at most one distinct non-null value (all-null columns too)."""
    return df.drop(*[c for c, _ in constant_columns(df)])


def drop_id_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named identifier columns, matching names ignoring case."""
    lowered = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in lowered])
