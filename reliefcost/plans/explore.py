"""Exploratory profile of the merged disaster table.

Quality checks, distributions of the cost target, category medians, yearly
trends and log-scale correlations, each returned as the small table a chart
would be drawn from.  All jobs start from the merged table that the cleaning
wrote (see ``plans.cleaning.merged_table``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcost import presets as P
from reliefcost.functions.numeric import log1p_clip
from reliefcost.functions.parsing import text_literal
from reliefcost.operators import profile as Pr
from reliefcost.operators import relations as R
from reliefcost.operators.features import numeric_columns
from reliefcost.operators.quantiles import approx_quantile_columns
from reliefcost.plans.cleaning import MERGED_DISASTERS_SQL, histogram_sql, merged_table

# Reference SQL (DuckDB) over views named after the raw tables, used by the tests.
DISASTERS_PER_YEAR_SQL = f"""
SELECT CAST(year(declarationDate) AS INTEGER) AS year, count(*) AS disasters
FROM ({MERGED_DISASTERS_SQL}) AS merged
WHERE declarationDate IS NOT NULL
GROUP BY 1
"""

TARGET_ZERO_NULL_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE totalObligatedAmountPa = 0) AS zero_rows,
       count(*) FILTER (WHERE totalObligatedAmountPa IS NULL) AS null_rows,
       count(*) AS rows
FROM ({MERGED_DISASTERS_SQL}) AS merged
"""

def _unpivot_sql(cols, value_sql: str, extra: str = "") -> str:
    """``column, value`` rows of the merged table for ``cols`` (plus ``extra`` columns)."""
    parts = [f"SELECT {text_literal(c)} AS \"column\", {value_sql.format(c=c)} AS value{extra} FROM merged" for c in cols]
    return " UNION ALL ".join(parts)


NULL_COUNTS_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL})
{" UNION ALL ".join(f"SELECT {text_literal(c)} AS column, count(*) - count({c}) AS nulls FROM merged" for c in P.MERGED_COLUMNS)}
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}), long AS ({_unpivot_sql(P.MERGED_NUMERIC_COLUMNS, "CAST({c} AS DOUBLE)")})
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY "column"
"""

TOP_CATEGORY_VALUES_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}), long AS ({_unpivot_sql(P.PROFILE_CATEGORIES, "CAST({c} AS VARCHAR)")})
SELECT "column", value, count, CAST(rank AS INTEGER) AS rank FROM (
    SELECT "column", value, count(*) AS count,
           row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) AS rank
    FROM long WHERE value IS NOT NULL GROUP BY "column", value
) AS ranked WHERE rank <= 20
"""

MEDIAN_COST_BY_CATEGORY_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}),
     long AS ({_unpivot_sql(P.MEDIAN_CATEGORIES, "CAST({c} AS VARCHAR)", ", totalObligatedAmountPa")})
SELECT "column", value, median_cost, disasters, CAST(rank AS INTEGER) AS rank FROM (
    SELECT "column", value, quantile_cont(totalObligatedAmountPa, 0.5) AS median_cost, count(*) AS disasters,
           row_number() OVER (PARTITION BY "column" ORDER BY quantile_cont(totalObligatedAmountPa, 0.5) DESC NULLS LAST, value) AS rank
    FROM long WHERE value IS NOT NULL GROUP BY "column", value
) AS ranked WHERE rank <= 20
"""

HIGH_SKEW_COLUMNS_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}), long AS ({_unpivot_sql(P.MERGED_NUMERIC_COLUMNS, "CAST({c} AS DOUBLE)")}),
     skews AS (
        SELECT "column", CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skew
        FROM long WHERE value IS NOT NULL GROUP BY "column"
     )
SELECT "column", skew, CAST(row_number() OVER (ORDER BY skew DESC, "column") AS INTEGER) AS rank
FROM skews WHERE abs(skew) > 1
"""

LOW_VARIANCE_COLUMNS_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}), long AS ({_unpivot_sql(P.MERGED_NUMERIC_COLUMNS, "CAST({c} AS DOUBLE)")})
SELECT "column", stddev_samp(value) AS std FROM long WHERE value IS NOT NULL
GROUP BY "column" HAVING count(value) >= 2 AND stddev_samp(value) < 1
"""

LOG_TREND_FITS_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}),
     long AS ({_unpivot_sql(P.TREND_FEATURES, "ln(1 + CASE WHEN {c} < 0 THEN 0 ELSE {c} END)", ", ln(1 + CASE WHEN totalObligatedAmountPa < 0 THEN 0 ELSE totalObligatedAmountPa END) AS y")})
SELECT "column" AS feature, count(*) AS pairs,
       CASE WHEN count(*) > 2 AND min(value) < max(value) THEN regr_slope(y, value) END AS slope,
       CASE WHEN count(*) > 2 AND min(value) < max(value) THEN regr_intercept(y, value) END AS intercept
FROM long WHERE value IS NOT NULL AND y IS NOT NULL GROUP BY "column"
"""

TARGET_BOX_STATS_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}),
     v AS (SELECT totalObligatedAmountPa AS x FROM merged WHERE totalObligatedAmountPa IS NOT NULL),
     q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v),
     w AS (
        SELECT n, q1, median, q3,
               least(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
               greatest(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker
        FROM v, q GROUP BY n, q1, median, q3
     )
SELECT n AS count, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM v WHERE x < lower_whisker) AS outliers_low,
       (SELECT count(*) FROM v WHERE x > upper_whisker) AS outliers_high
FROM w
"""

HM_MEDIAN_PIVOT_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}),
     pivoted AS (
        SELECT incidentType,
               quantile_cont(totalObligatedAmountPa, 0.5) FILTER (WHERE NOT hmProgramDeclared) AS hm_not_declared,
               quantile_cont(totalObligatedAmountPa, 0.5) FILTER (WHERE hmProgramDeclared) AS hm_declared
        FROM merged WHERE incidentType IS NOT NULL AND hmProgramDeclared IS NOT NULL GROUP BY incidentType
     )
SELECT incidentType, hm_not_declared, hm_declared, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY hm_declared DESC NULLS LAST, incidentType) AS rank FROM pivoted
) AS ranked WHERE rank <= 15
"""

_LN_SQL = "ln(1 + CASE WHEN CAST({c} AS DOUBLE) < 0 THEN 0 ELSE CAST({c} AS DOUBLE) END)"
MISSING_REPORT_SQL_BODY = f"""
SELECT "column", nulls, CAST(row_number() OVER (ORDER BY nulls DESC, "column") AS INTEGER) AS rank
FROM ({NULL_COUNTS_SQL}) AS counts WHERE nulls > 0
"""

TARGET_OUTLIERS_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}), box AS ({TARGET_BOX_STATS_SQL})
SELECT disasterNumber, totalObligatedAmountPa,
       CASE WHEN totalObligatedAmountPa < lower_whisker THEN 'low' ELSE 'high' END AS side
FROM merged, box
WHERE totalObligatedAmountPa < lower_whisker OR totalObligatedAmountPa > upper_whisker
"""

LOG_CORRELATION_MATRIX_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}),
     long AS ({_unpivot_sql(P.MERGED_NUMERIC_COLUMNS, "ln(1 + CASE WHEN CAST({c} AS DOUBLE) < 0 THEN 0 ELSE CAST({c} AS DOUBLE) END)", ", disasterNumber AS rid")}),
     pairs AS (
        SELECT a."column" AS col_a, b."column" AS col_b, a.value AS x, b.value AS y
        FROM long AS a JOIN long AS b ON a.rid = b.rid
        WHERE a.value IS NOT NULL AND b.value IS NOT NULL
     ),
     names AS (SELECT DISTINCT "column" FROM long)
SELECT na."column" AS col_a, nb."column" AS col_b, coalesce(s.pairs, 0) AS pairs, s.r
FROM names AS na CROSS JOIN names AS nb
LEFT JOIN (
    SELECT col_a, col_b, count(*) AS pairs,
           CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
                THEN greatest(-1.0, least(1.0, corr(x, y))) END AS r
    FROM pairs GROUP BY col_a, col_b
) AS s ON s.col_a = na."column" AND s.col_b = nb."column"
"""

TOP_TARGET_CORRELATIONS_SQL = f"""
SELECT "column", r, abs_r, CAST(rank AS INTEGER) AS rank FROM (
    SELECT col_b AS "column", r, abs(r) AS abs_r,
           row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, col_b) AS rank
    FROM ({LOG_CORRELATION_MATRIX_SQL}) AS m
    WHERE col_a = 'totalObligatedAmountPa' AND col_b <> 'totalObligatedAmountPa'
) AS ranked WHERE rank <= 15
"""

_LN = "ln(1 + CASE WHEN CAST({c} AS DOUBLE) < 0 THEN 0 ELSE CAST({c} AS DOUBLE) END)"
TARGET_HISTOGRAM_SQL = histogram_sql(
    f"""WITH merged AS ({MERGED_DISASTERS_SQL})
        SELECT 'raw' AS scale, CAST(totalObligatedAmountPa AS DOUBLE) AS value FROM merged
        UNION ALL SELECT 'log' AS scale, {_LN.format(c="totalObligatedAmountPa")} AS value FROM merged""",
    60,
    group="scale",
)

LOG_COST_HISTOGRAMS_SQL = histogram_sql(
    f"WITH merged AS ({MERGED_DISASTERS_SQL}) " + _unpivot_sql(P.LOG_COLUMNS, _LN),
    50,
)

FEATURE_RECOMMENDATIONS_SQL = f"""
SELECT 'high_skew' AS section, "column", skew AS value, rank FROM ({HIGH_SKEW_COLUMNS_SQL}) AS s
UNION ALL SELECT 'missing', "column", CAST(nulls AS DOUBLE), rank FROM ({MISSING_REPORT_SQL_BODY}) AS m
UNION ALL SELECT 'low_variance', "column", std, CAST(row_number() OVER (ORDER BY "column") AS INTEGER)
          FROM ({LOW_VARIANCE_COLUMNS_SQL}) AS l
UNION ALL SELECT 'target_correlation', "column", abs_r, rank FROM ({TOP_TARGET_CORRELATIONS_SQL}) AS t WHERE rank <= 10
"""

PAIR_PLOT_TABLE_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}),
     top AS (SELECT "column" FROM ({TOP_TARGET_CORRELATIONS_SQL}) AS t WHERE rank <= 4
             UNION ALL SELECT 'totalObligatedAmountPa'),
     long AS ({_unpivot_sql(P.MERGED_NUMERIC_COLUMNS, _LN_SQL, ", disasterNumber AS rid")}),
     chosen AS (SELECT rid, "column", value FROM long WHERE "column" IN (SELECT "column" FROM top)),
     complete AS (SELECT rid FROM chosen GROUP BY rid HAVING count(value) = (SELECT count(*) FROM top))
SELECT c.rid AS disasterNumber, replace(replace(c."column", 'total', ''), 'Amount', 'Amt') AS "column", c.value
FROM chosen AS c JOIN complete USING (rid)
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({MERGED_DISASTERS_SQL}) AS merged ORDER BY disasterNumber LIMIT 5
"""

MISSING_REPORT_SQL = MISSING_REPORT_SQL_BODY

LOG_COST_VALUES_SQL = f"""
SELECT disasterNumber,
    {", ".join(f"ln(1 + CASE WHEN {c} < 0 THEN 0 ELSE {c} END) AS {c}" for c in P.LOG_COLUMNS)}
FROM ({MERGED_DISASTERS_SQL}) AS merged
"""

YEARLY_COST_STATS_SQL = f"""
SELECT CAST(year(declarationDate) AS INTEGER) AS year,
       quantile_cont(totalObligatedAmountPa, 0.5) AS median_cost,
       coalesce(sum(totalObligatedAmountPa), 0) AS total_cost,
       count(totalObligatedAmountPa) AS disasters
FROM ({MERGED_DISASTERS_SQL}) AS merged
WHERE declarationDate IS NOT NULL
GROUP BY 1
"""


def _merged(spark: SparkSession, raw_root: str) -> DataFrame:
    return merged_table(spark, raw_root)


def table_overview(spark: SparkSession, raw_root: str) -> DataFrame:
    """Row count, column count and each column's position and type."""
    return Pr.table_overview(_merged(spark, raw_root))


def preview_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """The five rows with the smallest disaster number."""
    return Pr.preview(_merged(spark, raw_root), [P.KEY], 5)


def null_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Null count of every merged column."""
    return Pr.null_counts(_merged(spark, raw_root))


def missing_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Merged columns with nulls, most first."""
    return Pr.missing_report(_merged(spark, raw_root))


def describe_numeric(spark: SparkSession, raw_root: str) -> DataFrame:
    """Summary statistics of every numeric merged column."""
    return Pr.describe_numeric(_merged(spark, raw_root))


def describe_all(spark: SparkSession, raw_root: str) -> DataFrame:
    """Summary of every merged column by its type."""
    return Pr.describe_all(_merged(spark, raw_root))


def top_category_values(spark: SparkSession, raw_root: str) -> DataFrame:
    """The 20 most frequent values of each category column."""
    return Pr.top_values(_merged(spark, raw_root), P.PROFILE_CATEGORIES, 20)


def target_histogram(spark: SparkSession, raw_root: str) -> DataFrame:
    """60-bin histograms of the cost target on raw and log scale."""
    m = _merged(spark, raw_root)
    items = F.array(
        F.struct(F.lit("raw").alias("scale"), F.col(P.TARGET).cast("double").alias("value")),
        F.struct(F.lit("log").alias("scale"), log1p_clip(P.TARGET).alias("value")),
    )
    long = m.select(F.explode(items).alias("_e")).select("_e.*")
    return Pr.histograms(long, 60, group="scale")


def log_cost_values(spark: SparkSession, raw_root: str) -> DataFrame:
    """Log-scale copies of the cost and count columns, keyed by disaster."""
    return Pr.log_values(_merged(spark, raw_root), P.LOG_COLUMNS, keep=[P.KEY])


def log_cost_histograms(spark: SparkSession, raw_root: str) -> DataFrame:
    """50-bin histograms of each log-scale cost and count column."""
    m = _merged(spark, raw_root)
    cols = [c for c in P.LOG_COLUMNS if c in m.columns]
    return Pr.histograms(Pr.long_form(m, cols, lambda c: log1p_clip(c)), 50)


def target_box_stats(spark: SparkSession, raw_root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the cost target."""
    return Pr.box_stats(_merged(spark, raw_root), P.TARGET)


def target_outliers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Disasters whose cost target lies outside the whiskers."""
    m = _merged(spark, raw_root)
    box = Pr.box_stats(m, P.TARGET).select("lower_whisker", "upper_whisker")
    t = F.col(P.TARGET)
    side = F.when(t < F.col("lower_whisker"), "low").when(t > F.col("upper_whisker"), "high")
    # The whiskers are one row.
    return (
        m.select(P.KEY, P.TARGET)
        .crossJoin(F.broadcast(box))
        .select(P.KEY, P.TARGET, side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def target_zero_null_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Zero and missing cost targets against all rows."""
    return Pr.zero_null_counts(_merged(spark, raw_root), P.TARGET)


def disasters_per_year(spark: SparkSession, raw_root: str) -> DataFrame:
    """Merged disasters per calendar year of declaration."""
    return Pr.count_by_year(_merged(spark, raw_root), "declarationDate", "disasters")


def high_skew_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """Numeric columns with |skew| > 1."""
    return Pr.high_skew(_merged(spark, raw_root), 1.0)


def low_variance_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """Numeric columns with standard deviation below 1."""
    return Pr.low_variance(_merged(spark, raw_root), 1.0)


def median_cost_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Top 20 category values per column by exact median cost target."""
    return R.median_by_category(_merged(spark, raw_root), P.MEDIAN_CATEGORIES, P.TARGET, 20)


def log_trend_fits(spark: SparkSession, raw_root: str) -> DataFrame:
    """Line of log target on each of six log features."""
    return R.log_trend(_merged(spark, raw_root), P.TREND_FEATURES, P.TARGET)


def yearly_cost_stats(spark: SparkSession, raw_root: str) -> DataFrame:
    """Median, total and count of the cost target per declaration year."""
    return R.yearly_stats(_merged(spark, raw_root), "declarationDate", P.TARGET)


def _target_correlations(m: DataFrame, k: int | None) -> DataFrame:
    return R.top_correlations(R.correlations_with(m, P.TARGET, numeric_columns(m)), P.TARGET, k)


def log_correlation_matrix(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pearson correlations of all numeric columns on log scale, pairwise complete."""
    m = _merged(spark, raw_root)
    return R.corr_matrix(m, numeric_columns(m))


def top_target_correlations(spark: SparkSession, raw_root: str) -> DataFrame:
    """The 15 columns most correlated with the log cost target."""
    return _target_correlations(_merged(spark, raw_root), 15)


def hm_median_pivot(spark: SparkSession, raw_root: str) -> DataFrame:
    """Median cost target by incident type and hazard-mitigation flag, top 15."""
    return R.median_pivot(_merged(spark, raw_root), P.PIVOT_ROW, P.PIVOT_FLAG, P.TARGET, P.PIVOT_LABELS, 15)


def pair_columns(m: DataFrame, k: int = 4) -> list[str]:
    """The ``k`` columns most correlated with the target, then the target (k names come back)."""
    top = _target_correlations(m, k).orderBy("rank").select("column").collect()
    return [r["column"] for r in top] + [P.TARGET]


def pair_plot_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """Log values of the target and its four most correlated columns over complete rows."""
    m = _merged(spark, raw_root)
    return R.pair_table(m, pair_columns(m, 4), P.KEY)


def density_curves(spark: SparkSession, raw_root: str) -> DataFrame:
    """Kernel density curves of the pair-plot columns."""
    pairs = pair_plot_table(spark, raw_root)
    return Pr.density_curves(pairs, 200)


def feature_recommendations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Skewed, missing and low-variance columns and the top ten target correlations in one table."""
    m = _merged(spark, raw_root)
    skew = Pr.high_skew(m, 1.0).select(F.lit("high_skew").alias("section"), "column", F.col("skew").alias("value"), "rank")
    missing = Pr.missing_report(m).select(
        F.lit("missing").alias("section"), "column", F.col("nulls").cast("double").alias("value"), "rank"
    )
    low = Pr.low_variance(m, 1.0)
    low = Pr._ranked(low, [F.asc("column")]).select(
        F.lit("low_variance").alias("section"), "column", F.col("std").alias("value"), "rank"
    )
    corr = _target_correlations(m, 10).select(
        F.lit("target_correlation").alias("section"), "column", F.col("abs_r").alias("value"), "rank"
    )
    return skew.unionByName(missing).unionByName(low).unionByName(corr).select(
        "section", "column", "value", F.col("rank").cast("int").alias("rank")
    )


def exploratory_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """The whole exploratory profile as one long table ``section, column, item, statistic, value``.

    ``item`` tells a column's rows of a section apart: a category value, a histogram's bin or a year.

    Sections: quality (nulls, numeric, skew, low_variance), distributions (top_values, histogram,
    log_histogram, target_box), medians (median_cost), trends (yearly_cost, log_trend) and
    correlations with the target (target_correlation).
    """
    m = _merged(spark, raw_root)
    target = F.lit(P.TARGET)

    def section(name: str, found: DataFrame, stats: list[str], column: Column | None = None, item: str | None = None) -> DataFrame:
        values = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])
        column = F.col("column") if column is None else column
        labels = [F.lit(name).alias("section"), column.alias("column"), (F.col(item) if item else F.lit(None)).cast("string").alias("item")]
        return found.select(*labels, F.explode(values).alias("_e")).select("section", "column", "item", "_e.*")

    logs = Pr.histograms(Pr.long_form(m, [c for c in P.LOG_COLUMNS if c in m.columns], lambda c: log1p_clip(c)), 50)
    raw = Pr.histograms(Pr.long_form(m, [P.TARGET]), 60)
    bins = ["lower", "upper", "count"]
    box = ["count", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers_low", "outliers_high"]
    parts = [
        section("nulls", Pr.null_counts(m), ["nulls"]),
        section("numeric", Pr.describe_numeric(m), ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        section("skew", Pr.skewness_table(m), ["skew"]),
        section("low_variance", Pr.low_variance(m), ["std"]),
        section("top_values", Pr.top_values(m, P.PROFILE_CATEGORIES, 20), ["count", "rank"], item="value"),
        section("histogram", raw, bins, item="bin"),
        section("log_histogram", logs, bins, item="bin"),
        section("target_box", Pr.box_stats(m, P.TARGET), box, target),
        section("median_cost", R.median_by_category(m, P.MEDIAN_CATEGORIES, P.TARGET, 20), ["median_cost", "rank"], item="value"),
        section("yearly_cost", R.yearly_stats(m, "declarationDate", P.TARGET), ["median_cost", "total_cost", "disasters"], target, "year"),
        section("log_trend", R.log_trend(m, P.TREND_FEATURES, P.TARGET), ["slope", "intercept", "pairs"], F.col("feature")),
        section("target_correlation", _target_correlations(m, None), ["r", "rank"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# -- Approximate versions for very large merged tables ---------------------------


def approx_describe_numeric(spark: SparkSession, raw_root: str) -> DataFrame:
    """``describe_numeric`` with sketch quartiles (rank error at most 1% of n)."""
    m = _merged(spark, raw_root)
    long = Pr.long_form(m, numeric_columns(m))
    exact = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = approx_quantile_columns(long, "value", Pr.QUARTILES, ["column"])
    return exact.join(q.drop("n"), "column").select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_median_cost_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sketch median of the cost target for every value of each category column, all groups kept."""
    m = _merged(spark, raw_root)
    cols = [c for c in P.MEDIAN_CATEGORIES if c in m.columns]
    long = Pr.long_form(m, cols, lambda c: F.col(c).cast("string"), keep=[P.TARGET]).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("disasters"))
    med = approx_quantile_columns(long, P.TARGET, {"median_cost": 0.5}, ["column", "value"])
    return counts.join(med.drop("n"), ["column", "value"], "left").select("column", "value", "disasters", "median_cost")
