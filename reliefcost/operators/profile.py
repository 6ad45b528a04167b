"""Column profiles: counts, summaries, top values, histograms, box plots, skew and density.

Every profile over several columns first turns the table into long form
(``column, value``) with one ``explode`` of an array of structs, then runs
a single ``groupBy("column")``.  That keeps the aggregate small however many
columns there are, and each column's work is spread over all tasks.
Results are small labelled tables; ranked outputs carry ``rank`` and break
ties by label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType, StringType, TimestampNTZType, TimestampType

from reliefcost.functions.numeric import log1p_clip
from reliefcost.functions.parsing import ident, text_literal
from reliefcost.operators.cleaning import present
from reliefcost.operators.features import numeric_columns
from reliefcost.operators.quantiles import exact_quantile_columns
from reliefcost.session import materialize, sent_if_small

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def explode_structs(fields: Sequence[str], rows: Sequence[Sequence[str]]) -> Column:
    """One ``explode(array(named_struct(...), ...))`` expression built as SQL text.

    ``rows`` holds SQL text per field; sending one expression keeps building
    a wide long-form table to a single call into the JVM.
    """
    structs = ", ".join(
        "named_struct(" + ", ".join(f"{text_literal(f)}, {v}" for f, v in zip(fields, r)) + ")" for r in rows
    )
    return F.expr(f"explode(array({structs}))")


def long_form(df: DataFrame, cols: Sequence[str], value: callable = None, keep: Sequence[str] = ()) -> DataFrame:
    """``*keep, column, value``: one row per input row and listed column.

    ``value`` maps a column name to the expression stored (the column cast
    to double by default).
    """
    cols = list(cols)
    value = value or (lambda c: F.col(c).cast("double"))
    vals = df.select(*keep, *[value(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    items = explode_structs(["column", "value"], [(text_literal(c), f"_v{i}") for i, c in enumerate(cols)])
    return vals.select(*keep, items.alias("_e")).select(*keep, "_e.column", "_e.value")


def _ranked(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = (), name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def table_overview(df: DataFrame) -> DataFrame:
    """``column, position, data_type, rows, columns`` for every column."""
    spark = df.sparkSession
    fields = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(fields, "column string, position int, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    return meta.crossJoin(F.broadcast(rows)).withColumn("columns", F.lit(len(fields))).select(
        "column", "position", "data_type", "rows", "columns"
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def null_counts(df: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """``column, nulls`` for every column, in one aggregate."""

    def missing(f) -> str:
        c = ident(f.name)
        if nan_as_null and isinstance(f.dataType, (DoubleType, FloatType)):
            return f"count_if({c} IS NULL OR isnan({c}))"
        return f"count_if({c} IS NULL)"

    fields = [f for f in df.schema.fields if not f.name.startswith("_")]
    row = df.selectExpr(*[f"{missing(f)} AS c{i}" for i, f in enumerate(fields)])
    items = explode_structs(["column", "nulls"], [(text_literal(f.name), f"c{i}") for i, f in enumerate(fields)])
    return row.select(items.alias("_e")).select("_e.*")


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with nulls, most first; ties by column name."""
    counts = null_counts(df).where(F.col("nulls") > 0)
    return _ranked(counts, [F.desc("nulls"), F.asc("column")]).select("column", "nulls", "rank")


def _numeric_summary(long: DataFrame, with_std: bool = True) -> DataFrame:
    extra = {
        "count": F.count("value"),
        "mean": F.avg("value"),
        "std": F.stddev_samp("value") if with_std else F.lit(None).cast("double"),
        "min": F.min("value"),
        "max": F.max("value"),
    }
    out = exact_quantile_columns(long, "value", QUARTILES, ["column"], extra=extra)
    return out.select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    return _numeric_summary(long_form(df, cols))


def epoch_micros(df: DataFrame, col: str) -> Column:
    """Microseconds since the UTC epoch; a ``timestamp_ntz`` is read as a UTC wall clock."""
    if isinstance(df.schema[col].dataType, TimestampNTZType):
        since = f"CAST({ident(col)} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND)"
        return F.expr(f"CAST(CAST({since} AS DECIMAL(20, 6)) * 1000000 AS DOUBLE)")
    return F.unix_micros(F.col(col)).cast("double")


def describe_all(df: DataFrame) -> DataFrame:
    """P5 for numbers; unique/top/freq for text and flags; statistics of epoch micros for times."""
    fields = [f for f in df.schema.fields if not f.name.startswith("_")]
    nums = [f.name for f in fields if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)]
    texts = [f.name for f in fields if isinstance(f.dataType, (StringType, BooleanType))]
    times = [f.name for f in fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    parts = []
    if nums or times:
        # Numbers and times share one quantile pass; times have no std.
        long = long_form(df, nums + times, lambda c: epoch_micros(df, c) if c in times else F.col(c).cast("double"))
        summary = _numeric_summary(long)
        if times:
            summary = summary.withColumn("std", F.when(~F.col("column").isin(*times), F.col("std")))
        parts.append(summary)
    if texts:
        long = long_form(df, texts, lambda c: F.col(c).cast("string")).where(F.col("value").isNotNull())
        counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
        per_col = counts.groupBy("column").agg(
            F.sum("freq").alias("count"), F.count(F.lit(1)).alias("unique"), F.max("freq").alias("_max")
        )
        top = (
            counts.join(per_col, "column")
            .where(F.col("freq") == F.col("_max"))
            .groupBy("column", "count", "unique", "freq")
            .agg(F.min("value").alias("top"))
        )
        parts.append(top)
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p, allowMissingColumns=True)
    # Columns with no values at all still get a row with count 0.
    names = df.sparkSession.createDataFrame([(f.name, i) for i, f in enumerate(fields)], "column string, _pos int")
    out = names.join(out, "column", "left").orderBy("_pos")
    return out.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        F.col("unique").cast("long").alias("unique"),
        F.col("top").cast("string").alias("top"),
        F.col("freq").cast("long").alias("freq"),
    )


def top_values(df: DataFrame, cols: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values per column (as text), ties by value."""
    cols = present(df, cols)
    long = long_form(df, cols, lambda c: F.col(c).cast("string")).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = _ranked(counts, [F.desc("count"), F.asc("value")], ["column"])
    return ranked.where(F.col("rank") <= k).select("column", "value", "count", "rank")


def histograms(long: DataFrame, bins: int, group: str = "column") -> DataFrame:
    """Equal-width histograms per group of a long ``(group, value)`` table.

    Bins split [min, max] of the non-null values; bin i holds values from its
    lower edge up to but not including its upper edge, the last bin also
    holds max.  Equal min and max widen the range to ±0.5.  Every bin
    appears, empty ones with count 0.
    """
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = vals.groupBy(group).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    stats = stats.select(
        group,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    stats = materialize(stats, "histogram-ranges")

    def edge(i: Column) -> Column:
        # Edges as NumPy's linspace builds them; the last one is max exactly.
        return F.when(i >= bins, F.col("_hi")).otherwise(i.cast("double") * F.col("_w") + F.col("_lo"))

    raw = F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Correct rounding at the edges so a value on an edge lands in the upper bin.
    fixed = F.when((F.col("value") < edge(raw)) & (raw > 0), raw - 1).otherwise(
        F.when((F.col("value") >= edge(raw + 1)) & (raw < bins - 1), raw + 1).otherwise(raw)
    )
    counts = vals.join(sent_if_small(stats), group).select(group, fixed.alias("bin")).groupBy(group, "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = stats.select(group, "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select(group, "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"))
    return grid.join(counts, [group, "bin"], "left").select(
        group, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def histogram(df: DataFrame, col: str, bins: int = 60) -> DataFrame:
    """``bin, lower, upper, count`` of one column."""
    return histograms(long_form(df, [col]), bins).drop("column")


def log_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``ln(1 + max(x, 0))`` of each listed column as double; null stays null."""
    cols = present(df, cols)
    return df.select(*keep, *[log1p_clip(c).alias(c) for c in cols])


def box_stats(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of one column, as a box plot draws them."""
    q = exact_quantile_columns(df, col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    v = F.col(col).cast("double")
    iqr = F.col("q3") - F.col("q1")
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # One row of quartiles, joined to every value.
    reach = vals.crossJoin(F.broadcast(q)).agg(
        F.min(F.when(F.col("_v") >= F.col("q1") - whis * iqr, F.col("_v"))).alias("_lw"),
        F.max(F.when(F.col("_v") <= F.col("q3") + whis * iqr, F.col("_v"))).alias("_uw"),
    )
    fences = q.crossJoin(reach).select(
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("_lw"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_uw"), F.col("q3")).alias("upper_whisker"),
    )
    outside = vals.crossJoin(F.broadcast(fences)).agg(
        F.count_if(F.col("_v") < F.col("lower_whisker")).alias("outliers_low"),
        F.count_if(F.col("_v") > F.col("upper_whisker")).alias("outliers_high"),
    )
    return fences.crossJoin(outside).select(
        F.col("n").alias("count"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers_low", "outliers_high"
    )


def zero_null_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows equal to zero, null rows and all rows of one column."""
    c = F.col(col)
    return df.agg(
        F.count_if(c == 0).alias("zero_rows"), F.count_if(c.isNull()).alias("null_rows"), F.count(F.lit(1)).alias("rows")
    )


def count_by_year(df: DataFrame, ts: str, name: str = "rows") -> DataFrame:
    """Rows per calendar year of ``ts``; null times left out, empty years absent."""
    return df.where(F.col(ts).isNotNull()).groupBy(F.year(ts).alias("year")).agg(F.count(F.lit(1)).alias(name))


def skewness_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column, n, skew``: bias-corrected sample skewness, null below 3 values, 0 for a constant."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = long_form(df, cols).where(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = long.groupBy("column").agg(
        F.count("value").alias("n"), F.skewness("value").alias("_g"), F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    n = F.col("n").cast("double")
    corrected = F.col("_g") * F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when(F.col("n") < 3, F.lit(None).cast("double")).when(F.col("_lo") == F.col("_hi"), F.lit(0.0)).otherwise(
        corrected
    )
    # Columns without any value still appear, with a null skew.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(stats.select("column", "n", skew.alias("skew")), "column", "left")


def high_skew(df: DataFrame, threshold: float = 1.0, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns with |skew| above ``threshold``, by signed skew descending."""
    t = skewness_table(df, cols).where(F.abs("skew") > threshold)
    return _ranked(t, [F.desc("skew"), F.asc("column")]).select("column", "skew", "rank")


def std_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = long_form(df, cols).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.groupBy("column").agg(F.count("value").alias("n"), F.stddev_samp("value").alias("std"))


def low_variance(df: DataFrame, threshold: float = 1.0, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns whose sample standard deviation is below ``threshold`` (needs two values)."""
    return std_table(df, cols).where((F.col("n") >= 2) & (F.col("std") < threshold)).select("column", "std")


#: Bins of one bandwidth, terms of the series in a bin, and bandwidths beyond which a kernel is 0 as a double.
DENSITY_BINS, DENSITY_TERMS, DENSITY_REACH = 64, 9, 39


def density_curves(long: DataFrame, points: int = 200, group: str = "column") -> DataFrame:
    """Gaussian kernel density per group of a long ``(group, value)`` table.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, s the sample std); the grid
    runs from ``min - 3h`` to ``max + 3h``.  Values are summed up in bins of
    ``h / 64``, and only bins meet grid points, so the cost of the curves does not
    grow with the distinct values.  A bin keeps enough moments of its values that
    each density is right to about ten digits.
    """
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = vals.groupBy(group).agg(
        F.count("value").alias("_n"), F.stddev_samp("value").alias("_s"), F.min("value").alias("_lo"), F.max("value").alias("_hi")
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = materialize(
        stats.withColumn("_h", F.expr("_s * pow(CAST(_n AS DOUBLE), -0.2D)")).selectExpr(
            ident(group), "_n", "_h", "_lo", "_lo - 3 * _h AS _from", "_hi + 3 * _h AS _to", f"(_hi - _lo + 6 * _h) / {points - 1} AS _step"
        ),
        "density-stats",
    )
    # With u the distance from the bin's middle and z that of a grid point, in bandwidths, the kernel
    # exp(-(z - u)^2 / 2) is exp(-z^2 / 2) times the sum over k of z^k / k! * u^k * exp(-u^2 / 2).
    in_bins = vals.join(sent_if_small(stats), group).selectExpr(
        ident(group), f"floor((value - _lo) / _h * {DENSITY_BINS}) AS _bin", "(value - _lo) / _h AS _at"
    ).selectExpr(ident(group), "_bin", f"_at - (_bin + 0.5D) / {DENSITY_BINS} AS _u")
    bins = in_bins.groupBy(group, "_bin").agg(*[F.expr(f"sum(pow(_u, {k}) * exp(-_u * _u / 2))").alias(f"_m{k}") for k in range(DENSITY_TERMS)])
    middle = f"(_lo + (_bin + 0.5D) / {DENSITY_BINS} * _h)"
    first, last = (f"({middle} {sign} {DENSITY_REACH} * _h - _from) / _step" for sign in "-+")
    near = f"explode(sequence(CAST(greatest(ceil({first}), 0) AS INT), CAST(least(floor({last}), {points - 1}) AS INT)))"
    x = f"CASE WHEN point = {points - 1} THEN _to ELSE _from + point * _step END"
    series = "0D"
    for k in reversed(range(DENSITY_TERMS)):
        series = f"_m{k} + _z / {k + 1} * ({series})"
    sums = (
        bins.join(sent_if_small(stats), group)
        .selectExpr("*", f"{near} AS point")
        .selectExpr("*", f"(({x}) - {middle}) / _h AS _z")
        .groupBy(group, "point")
        .agg(F.expr(f"sum(exp(-_z * _z / 2) * ({series}))").alias("_k"))
    )
    grid = stats.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
    density = f"coalesce(_k, 0D) / _n / (_h * {math.sqrt(2 * math.pi)!r}D) AS density"
    return grid.join(sums, [group, "point"], "left").selectExpr(ident(group), "point", f"{x} AS x", density)
