"""Profiles of the raw tables before any reduction.

These jobs read every raw row, repeats and republished versions included,
and apply the same parsing rules as the cleaning, so they show what the
cleaning will see: money distributions, category frequencies, values the
rules cannot read, disasters whose projects have no declaration and
disasters whose summaries disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reliefcost import presets as P
from reliefcost.functions.numeric import log1p_clip
from reliefcost.functions.parsing import (
    flag_readable,
    ident,
    is_iso_timestamp,
    iso_timestamp,
    money,
    money_readable,
    strict_flag,
)
from reliefcost.operators import profile as Pr
from reliefcost.operators.cleaning import present
from reliefcost.operators.quantiles import approx_quantile_columns, exact_median
from reliefcost.plans.cleaning import DOUBLE_MONEY_SQL, ISO_TIME_SQL, clean_public_assistance, histogram_sql
from reliefcost.plans.cleaning import TEXT_MONEY_SQL
from reliefcost.sources.tables import POSITION, load_raw_tables, visible_columns


# Reference SQL (DuckDB) over views named after the raw tables, used by the tests.
DAMAGE_CATEGORY_COSTS_SQL = f"""
SELECT damageCategoryCode, count(*) AS projects,
       sum({TEXT_MONEY_SQL.format(c="projectAmount")}) AS total_amount,
       quantile_cont({TEXT_MONEY_SQL.format(c="projectAmount")}, 0.5) AS median_amount
FROM public_assistance
WHERE damageCategoryCode IS NOT NULL
GROUP BY damageCategoryCode
"""

PROJECT_AMOUNT_PROFILE_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {TEXT_MONEY_SQL.format(c=c) if c == 'projectAmount' else DOUBLE_MONEY_SQL.format(c=c)} AS value "
    "FROM public_assistance"
    for c in P.PROJECT_MONEY_COLUMNS
) + """)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY "column"
"""

PROJECT_AMOUNT_HISTOGRAMS_SQL = histogram_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", ln(1 + CASE WHEN m < 0 THEN 0 ELSE m END) AS value FROM "
        f"(SELECT {TEXT_MONEY_SQL.format(c=c) if c == 'projectAmount' else DOUBLE_MONEY_SQL.format(c=c)} AS m FROM public_assistance) AS t"
        for c in P.PROJECT_MONEY_COLUMNS
    ),
    50,
)

PROJECT_TOP_VALUES_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM public_assistance" for c in P.PROJECT_CATEGORIES
) + """)
SELECT "column", value, count, CAST(rank AS INTEGER) AS rank FROM (
    SELECT "column", value, count(*) AS count,
           row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) AS rank
    FROM long WHERE value IS NOT NULL GROUP BY "column", value
) AS ranked WHERE rank <= 20
"""

SUMMARY_CONFLICTS_SQL = f"""
WITH positioned AS (SELECT *, row_number() OVER () AS pos FROM disaster_summaries)
SELECT disasterNumber, count(*) AS summary_rows,
       count(DISTINCT (id, totalNumberIaApproved, totalAmountIhpApproved, totalAmountHaApproved, totalAmountOnaApproved,
                       totalObligatedAmountPa, totalObligatedAmountCatAb, totalObligatedAmountCatC2g, totalObligatedAmountHmgp,
                       paLoadDate, iaLoadDate, lastRefresh, hash)) AS distinct_rows,
       arg_min(id, pos) AS kept_id,
       {TEXT_MONEY_SQL.format(c="arg_min(totalObligatedAmountPa, pos)")} AS kept_target
FROM positioned WHERE disasterNumber IS NOT NULL
GROUP BY disasterNumber
HAVING distinct_rows >= 2
"""

_DATE_FAIL = "count(*) FILTER (WHERE {c} IS NOT NULL AND (" + ISO_TIME_SQL + ") IS NULL)"
_FLAG_FAIL = "count(*) FILTER (WHERE {c} IS NOT NULL AND lower({c}) NOT IN ('true', 'false'))"
_TEXT_MONEY_FAIL = (
    "count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce(regexp_full_match({c}, "
    "'[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') AND NOT isnan(TRY_CAST({c} AS DOUBLE)), false))"
)
_DOUBLE_MONEY_FAIL = "count(*) FILTER (WHERE isnan({c}))"


def _failures_sql(table: str, checks: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS dataset, '{c}' AS \"column\", count({c}) AS nonnull, {rule.format(c=c)} AS failed FROM {table}"
        for c, rule in checks
    )


COERCION_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    [
        _failures_sql("declarations", [(c, _DATE_FAIL) for c in P.DATE_COLUMNS["declarations"]]
                      + [(c, _FLAG_FAIL) for c in P.FLAG_COLUMNS]),
        _failures_sql("public_assistance", [("declarationDate", _DATE_FAIL), ("projectAmount", _TEXT_MONEY_FAIL)]
                      + [(c, _DOUBLE_MONEY_FAIL) for c in P.PROJECT_MONEY_COLUMNS[1:]]),
        _failures_sql("disaster_summaries", [(c, _TEXT_MONEY_FAIL if c == P.TARGET else _DOUBLE_MONEY_FAIL)
                                             for c in P.SUMMARY_MONEY_COLUMNS]),
    ]
)

DESIGNATIONS_PER_YEAR_SQL = f"""
SELECT CAST(year({ISO_TIME_SQL.format(c="declarationDate")}) AS INTEGER) AS year,
       count(*) AS designations, count(DISTINCT disasterNumber) AS disasters
FROM declarations
WHERE ({ISO_TIME_SQL.format(c="declarationDate")}) IS NOT NULL
GROUP BY 1
"""

YEARLY_PROJECT_OBLIGATIONS_SQL = f"""
SELECT CAST(year({ISO_TIME_SQL.format(c="declarationDate")}) AS INTEGER) AS year,
       count(*) AS projects, count(DISTINCT disasterNumber) AS disasters,
       sum({DOUBLE_MONEY_SQL.format(c="totalObligated")}) AS total_obligated
FROM public_assistance
WHERE ({ISO_TIME_SQL.format(c="declarationDate")}) IS NOT NULL
GROUP BY 1
"""

ORPHAN_PROJECT_DISASTERS_SQL = f"""
SELECT disasterNumber, count(*) AS project_rows, count(pwNumber) AS numProjects,
       sum({DOUBLE_MONEY_SQL.format(c="totalObligated")}) AS totalObligated
FROM public_assistance
WHERE disasterNumber IS NOT NULL
  AND disasterNumber NOT IN (SELECT disasterNumber FROM declarations WHERE disasterNumber IS NOT NULL)
GROUP BY disasterNumber
"""

TOP_DISASTERS_BY_OBLIGATION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY totalObligated DESC, disasterNumber) AS INTEGER) AS rank,
       disasterNumber, totalObligated, numProjects
FROM (
    SELECT disasterNumber, sum({DOUBLE_MONEY_SQL.format(c="totalObligated")}) AS totalObligated, count(pwNumber) AS numProjects
    FROM public_assistance WHERE disasterNumber IS NOT NULL GROUP BY disasterNumber
) AS totals
QUALIFY rank <= 20
"""


def _table(spark: SparkSession, raw_root: str, name: str, with_position: bool = False) -> DataFrame:
    return load_raw_tables(spark, raw_root, [name], with_position=with_position)[name]


def _project_money(df: DataFrame) -> DataFrame:
    cols = present(df, P.PROJECT_MONEY_COLUMNS)
    return df.select(*[c for c in df.columns if c not in cols], *[money(c, df.schema[c].dataType).alias(c) for c in cols])


def project_amount_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each money column over all raw projects."""
    pa = _project_money(_table(spark, raw_root, "public_assistance"))
    return Pr.describe_numeric(pa, present(pa, P.PROJECT_MONEY_COLUMNS))


def project_top_values(spark: SparkSession, raw_root: str) -> DataFrame:
    """The 20 most frequent values of the project category columns."""
    return Pr.top_values(_table(spark, raw_root, "public_assistance"), P.PROJECT_CATEGORIES, 20)


def project_amount_histograms(spark: SparkSession, raw_root: str) -> DataFrame:
    """50-bin log-scale histograms of the money columns over all raw projects."""
    pa = _project_money(_table(spark, raw_root, "public_assistance"))
    cols = present(pa, P.PROJECT_MONEY_COLUMNS)
    return Pr.histograms(Pr.long_form(pa, cols, lambda c: log1p_clip(c)), 50)


def damage_category_costs(spark: SparkSession, raw_root: str) -> DataFrame:
    """Projects, total and exact median project amount per damage category."""
    pa = _project_money(_table(spark, raw_root, "public_assistance")).where(F.col("damageCategoryCode").isNotNull())
    med = exact_median(
        pa,
        "projectAmount",
        ["damageCategoryCode"],
        name="median_amount",
        extra={"projects": F.count(F.lit(1)), "total_amount": F.sum("projectAmount")},
    )
    return med.select("damageCategoryCode", "projects", "total_amount", "median_amount")


def project_size_costs(spark: SparkSession, raw_root: str) -> DataFrame:
    """Projects and their exact median amount per project size and damage category, as written; rows without either are left out."""
    by = ["projectSize", "damageCategoryCode"]
    pa = _project_money(_table(spark, raw_root, "public_assistance")).dropna(subset=by)
    med = exact_median(pa, "projectAmount", by, name="median_amount", extra={"projects": F.count(F.lit(1))})
    return med.select(*by, "projects", "median_amount")


def yearly_project_obligations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Projects, distinct disasters and obligations per year of the disaster's declaration."""
    pa = _project_money(_table(spark, raw_root, "public_assistance"))
    dated = pa.select(F.year(iso_timestamp("declarationDate")).alias("year"), P.KEY, "totalObligated").where(
        F.col("year").isNotNull()
    )
    return dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_distinct(P.KEY).alias("disasters"),
        F.sum("totalObligated").alias("total_obligated"),
    )


def designations_per_year(spark: SparkSession, raw_root: str) -> DataFrame:
    """Designated-area rows and distinct disasters per year of declaration."""
    d = _table(spark, raw_root, "declarations")
    dated = d.select(F.year(iso_timestamp("declarationDate")).alias("year"), P.KEY).where(F.col("year").isNotNull())
    return dated.groupBy("year").agg(F.count(F.lit(1)).alias("designations"), F.count_distinct(P.KEY).alias("disasters"))


def coercion_failure_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per parsed raw column: non-null values and those the cleaning rules cannot read."""
    t = load_raw_tables(spark, raw_root, with_position=False)
    checks = {
        "declarations": [(c, is_iso_timestamp) for c in P.DATE_COLUMNS["declarations"]]
        + [(c, flag_readable) for c in P.FLAG_COLUMNS],
        "public_assistance": [("declarationDate", is_iso_timestamp)]
        + [(c, None) for c in P.PROJECT_MONEY_COLUMNS],
        "disaster_summaries": [(c, None) for c in P.SUMMARY_MONEY_COLUMNS],
    }
    parts = []
    for name, cols in checks.items():
        df = t[name]
        aggs, labels = [], []
        for c, rule in cols:
            if c not in df.columns:
                continue
            ok = rule(c) if rule is not None else money_readable(c, df.schema[c].dataType)
            aggs += [F.count(F.col(c)), F.count_if(ok == F.lit(False))]
            labels.append(c)
        if not labels:
            continue
        row = df.agg(*[a.alias(f"a{i}") for i, a in enumerate(aggs)])
        items = [
            F.struct(F.lit(c).alias("column"), F.col(f"a{2 * i}").alias("nonnull"), F.col(f"a{2 * i + 1}").alias("failed"))
            for i, c in enumerate(labels)
        ]
        parts.append(row.select(F.lit(name).alias("dataset"), F.explode(F.array(*items)).alias("_e")).select("dataset", "_e.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_table_overview(spark: SparkSession, raw_root: str) -> DataFrame:
    """Row count and every column's position and type, per raw table."""
    t = load_raw_tables(spark, raw_root, with_position=False)
    parts = [Pr.table_overview(df).select(F.lit(name).alias("dataset"), "column", "position", "data_type", "rows") for name, df in t.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_null_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Null (or NaN in double columns) count of every raw column, with the table's row count."""
    t = load_raw_tables(spark, raw_root, with_position=False)
    parts = []
    for name, df in t.items():
        counts = Pr.null_counts(df, nan_as_null=True)
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.crossJoin(rows).select(F.lit(name).alias("dataset"), "column", "nulls", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_project_disasters(spark: SparkSession, raw_root: str) -> DataFrame:
    """Disasters with funded projects but no declaration: rows, counted projects and obligations.

    Projects are reduced to one row per disaster first (partially aggregated
    on each task), so the anti-join compares one row per key on each side and
    a disaster holding a large share of the projects never meets the join whole.
    """
    pa = _project_money(_table(spark, raw_root, "public_assistance")).where(F.col(P.KEY).isNotNull())
    per_disaster = pa.groupBy(P.KEY).agg(
        F.count(F.lit(1)).alias("project_rows"),
        F.count(P.PROJECT_COUNTED).alias("numProjects"),
        F.sum("totalObligated").alias("totalObligated"),
    )
    declared = _table(spark, raw_root, "declarations").select(P.KEY).where(F.col(P.KEY).isNotNull()).distinct()
    return per_disaster.join(declared, P.KEY, "left_anti")


def summary_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Disasters whose summary rows differ, with the first row's id and its target as money."""
    s = _table(spark, raw_root, "disaster_summaries", with_position=True).where(F.col(P.KEY).isNotNull())
    cols = visible_columns(s)
    # Grouping by every column collapses exact repeats map-side; the second
    # aggregation then sees one row per distinct summary row.
    distinct_rows = s.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"), F.min(POSITION).alias("_p"))
    first = F.min_by(F.struct(F.col("id"), F.col(P.TARGET)), F.col("_p"))
    per = distinct_rows.groupBy(P.KEY).agg(
        F.sum("_c").alias("summary_rows"), F.count(F.lit(1)).alias("distinct_rows"), first.alias("_first")
    )
    target_type = s.schema[P.TARGET].dataType if P.TARGET in s.columns else StringType()
    kept = per.where(F.col("distinct_rows") >= 2).withColumn(P.TARGET, F.col("_first")[P.TARGET])
    return kept.select(
        P.KEY,
        F.col("summary_rows").cast("long").alias("summary_rows"),
        "distinct_rows",
        F.col("_first.id").alias("kept_id"),
        money(P.TARGET, target_type).alias("kept_target"),
    )


def top_disasters_by_obligation(spark: SparkSession, raw_root: str) -> DataFrame:
    """The 20 disasters with the largest total obligations (ties by smaller number)."""
    totals = clean_public_assistance(_table(spark, raw_root, "public_assistance"))
    top = totals.orderBy(F.desc("totalObligated"), F.asc(P.KEY)).limit(20)
    ranked = Pr._ranked(top, [F.desc("totalObligated"), F.asc(P.KEY)])
    return ranked.select(F.col("rank").cast("int").alias("rank"), P.KEY, "totalObligated", P.PROJECT_COUNT)


# -- Approximate versions for very large inputs ----------------------------------


def approx_distinct_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per raw project column (2% relative error).

    Each value is hashed once (``xxhash64`` of its typed value, so text and
    numbers compare exactly) and the table goes to long form, one sketch per
    column group.  One aggregate holding a sketch per column would carry
    hundreds of buffer fields per column and lose code generation.
    """
    pa = _table(spark, raw_root, "public_assistance")
    cols = [c for c in pa.columns if not c.startswith("_")]
    hashed = Pr.long_form(
        pa, cols, lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c)))
    ).where(F.col("value").isNotNull())
    counts = hashed.groupBy("column").agg(F.approx_count_distinct("value", 0.02).alias("approx_distinct"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _i int")
    return names.join(counts, "column", "left").orderBy("_i").select(
        "column", F.coalesce(F.col("approx_distinct"), F.lit(0).cast("long")).alias("approx_distinct")
    )


def approx_disaster_amount_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate median and 90th percentile of project amount per disaster, one mergeable sketch each."""
    pa = _project_money(_table(spark, raw_root, "public_assistance")).where(F.col(P.KEY).isNotNull())
    q = approx_quantile_columns(pa, "projectAmount", {"p50": 0.5, "p90": 0.9}, [P.KEY])
    return q.select(P.KEY, F.col("n").alias("projects"), "p50", "p90")


# -- Roll-up audit ---------------------------------------------------------------


def declaration_attribute_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Disasters whose designated-area rows disagree on an attribute the roll-up collapses.

    One row per disaster and attribute (state, declaration type, fiscal year,
    incident type, region and the four flags as read by the flag rule) with
    at least two distinct non-null values: ``disasterNumber, column,
    distinct_values, rows`` (rows with a non-null value) and ``kept``, the
    value the roll-up keeps, as text.  Values are grouped per disaster and
    attribute first, so a disaster with very many areas is reduced map-side.
    """
    from reliefcost.plans.cleaning import clean_declarations

    decl = load_raw_tables(spark, raw_root, ["declarations"])["declarations"]
    flags = [c for c in P.ROLLUP_FIRST if c in P.FLAG_COLUMNS]
    cols = [c for c in P.ROLLUP_FIRST if c in decl.columns]

    def as_text(c: str):
        return strict_flag(c).cast("string") if c in flags else F.col(c).cast("string")

    long = Pr.long_form(decl.where(F.col(P.KEY).isNotNull()), cols, as_text, keep=[P.KEY]).where(F.col("value").isNotNull())
    per_value = long.groupBy(P.KEY, "column", "value").agg(F.count(F.lit(1)).alias("_c"))
    per_column = per_value.groupBy(P.KEY, "column").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum("_c").alias("rows")
    ).where(F.col("distinct_values") >= 2)
    rolled = clean_declarations(decl)
    kept = Pr.long_form(rolled, cols, lambda c: F.col(c).cast("string"), keep=[P.KEY]).withColumnRenamed("value", "kept")
    return per_column.join(kept, [P.KEY, "column"], "left").select(
        P.KEY, "column", "distinct_values", F.col("rows").cast("long").alias("rows"), "kept"
    )
