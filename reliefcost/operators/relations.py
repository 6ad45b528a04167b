"""Relations between columns: category medians, line fits, correlations and pivots.

Correlations of all pairs come from one pass that merges small tables of
co-moments (see ``comoments``).  A correlation or slope is only reported when
both sides vary over the complete pairs, because merged partial co-moments of
a constant column can carry rounding noise instead of an exact zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isnan

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefcost.functions.numeric import log1p_clip
from reliefcost.operators.cleaning import present
from reliefcost.operators.comoments import correlations
from reliefcost.operators.comoments import pair_table as pair_table_of
from reliefcost.operators.profile import _ranked, long_form
from reliefcost.operators.quantiles import exact_median


def median_by_category(df: DataFrame, cols: Sequence[str], target: str, k: int | None = 20) -> DataFrame:
    """``column, value, median_cost, disasters, rank``: exact median target per category value.

    Values are compared as text; null values form no group.  With ``k`` only
    the ``k`` groups with the highest median per column are kept (ties by
    value); ``k=None`` keeps every group.
    """
    cols = present(df, cols)
    long = long_form(df, cols, lambda c: F.col(c).cast("string"), keep=[target]).where(F.col("value").isNotNull())
    med = exact_median(long, target, ["column", "value"], name="median_cost", extra={"disasters": F.count(F.lit(1))})
    ranked = _ranked(med, [F.desc_nulls_last("median_cost"), F.asc("value")], ["column"])
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("column", "value", "median_cost", "disasters", "rank")


def log_trend(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Least-squares line of log target on each log feature over complete pairs.

    ``feature, pairs, slope, intercept``; the fit needs more than two pairs
    and at least two distinct x values.
    """
    features = present(df, features)
    y = log1p_clip(target)
    long = df.select(
        y.alias("y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), log1p_clip(c).alias("x")) for c in features])).alias("_e"),
    ).select("_e.feature", "_e.x", "y")
    complete = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = complete.groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_icpt"),
        F.min("x").alias("_lo"),
        F.max("x").alias("_hi"),
    )
    ok = (F.col("pairs") > 2) & (F.col("_lo") < F.col("_hi"))
    names = df.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    out = names.join(fit, "feature", "left")
    return out.select(
        "feature",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"),
    )


def yearly_stats(df: DataFrame, ts: str, target: str) -> DataFrame:
    """``year, median_cost, total_cost, disasters`` per calendar year of ``ts``."""
    rows = df.where(F.col(ts).isNotNull()).withColumn("year", F.year(ts))
    med = exact_median(
        rows,
        target,
        ["year"],
        name="median_cost",
        extra={"total_cost": F.coalesce(F.sum(target).cast("double"), F.lit(0.0)), "disasters": F.count(target)},
    )
    return med.select("year", "median_cost", "total_cost", "disasters")


def _correlated(df: DataFrame, left: Sequence[str], right: Sequence[str], transform) -> list[tuple]:
    """``(a, b, pairs, r)`` of every column in ``left`` with every one in ``right``."""
    table = pair_table_of(df.select(*[transform(c).alias(f"_v{i}") for i, c in enumerate((*left, *right))]), len(left))
    r = correlations(table)
    return [
        (a, b, int(table[0, i, j]), None if isnan(r[i, j]) else float(r[i, j])) for i, a in enumerate(left) for j, b in enumerate(right)
    ]


_CORRELATIONS = "col_a string, col_b string, pairs bigint, r double"


def corr_matrix(df: DataFrame, cols: Sequence[str], transform=log1p_clip, lower_only: bool = False) -> DataFrame:
    """``col_a, col_b, pairs, r`` for every ordered pair, the diagonal included.

    With ``lower_only`` only the strict lower triangle (``col_a`` listed after
    ``col_b``) is returned, as a heat map draws it.

    ``r`` is Pearson's correlation of the transformed values over rows where
    both are non-null; null with fewer than two such rows or when either side
    is constant on them.
    """
    place = {c: i for i, c in enumerate(cols)}
    half = [row for row in _correlated(df, cols, cols, transform) if place[row[0]] >= place[row[1]]]
    lower = [row for row in half if row[0] != row[1]]
    rows = lower if lower_only else half + [(b, a, pairs, r) for a, b, pairs, r in lower]
    return df.sparkSession.createDataFrame(rows, _CORRELATIONS)


def correlations_with(df: DataFrame, target: str, cols: Sequence[str], transform=log1p_clip) -> DataFrame:
    """The rows of ``corr_matrix`` for ``target`` with each of the other ``cols``, from these pairs alone."""
    return df.sparkSession.createDataFrame(_correlated(df, [target], [c for c in cols if c != target], transform), _CORRELATIONS)


def top_correlations(matrix: DataFrame, target: str, k: int | None = 15) -> DataFrame:
    """Columns ranked by |r| with ``target`` (undefined last, ties by name): ``column, r, abs_r, rank``."""
    t = matrix.where((F.col("col_a") == target) & (F.col("col_b") != target)).select(
        F.col("col_b").alias("column"), "r", F.abs("r").alias("abs_r")
    )
    ranked = _ranked(t, [F.desc_nulls_last("abs_r"), F.asc("column")])
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("column", "r", "abs_r", "rank")


def median_pivot(
    df: DataFrame, row: str, flag: str, target: str, labels: tuple[str, str], k: int | None = 15
) -> DataFrame:
    """Exact median target by ``row`` × boolean ``flag``; both flag columns always present.

    Rows are ranked by the true side, nulls last, ties by ``row``.
    """
    rows = df.where(F.col(row).isNotNull() & F.col(flag).isNotNull())
    med = exact_median(rows, target, [row, flag], name="_m")
    wide = med.groupBy(row).agg(
        F.max(F.when(~F.col(flag), F.col("_m"))).alias(labels[0]),
        F.max(F.when(F.col(flag), F.col("_m"))).alias(labels[1]),
    )
    ranked = _ranked(wide, [F.desc_nulls_last(labels[1]), F.asc(row)])
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(row, labels[0], labels[1], "rank")


def pair_label(name: str) -> str:
    """A short label: ``total`` removed, then ``Amount`` shortened to ``Amt``."""
    return name.replace("total", "").replace("Amount", "Amt")


def pair_table(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Log values of ``columns`` over rows where all are non-null, long form ``key, column, value``."""
    logged = df.select(key, *[log1p_clip(c).alias(c) for c in columns]).dropna(subset=list(columns))
    items = [F.struct(F.lit(pair_label(c)).alias("column"), F.col(c).alias("value")) for c in columns]
    return logged.select(key, F.explode(F.array(*items)).alias("_e")).select(key, "_e.column", "_e.value")
