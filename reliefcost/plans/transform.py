"""The merged disaster table to an all-numeric feature table.

Four steps in a fixed order: date features replace the dates, categories
and flags become integers, missing numbers take their column's exact median,
and constant and identifier columns are dropped.  Imputation comes before the
constant test, so a column that is constant apart from nulls is dropped.
The cleaning writes Parquet and this job reads it, so the two stages connect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefcost import presets as P
from reliefcost.operators import cleaning as C
from reliefcost.operators import features as Fe
from reliefcost.plans.cleaning import MERGED_DISASTERS_SQL, clean_merge_disasters, merged_table
from reliefcost.session import materialize, place_of
from reliefcost.sources import runs
from reliefcost.sources.csv import read_csv
from reliefcost.sources.tables import table_path
from reliefcost.sources.writers import read_written_csv, write_csv

DATE_FEATURES = (
    "declaration_month",
    "declaration_quarter",
    "declaration_year",
    "declaration_dayofweek",
    "incident_duration_days",
    "days_to_declaration",
)
# Columns that are always fractional after imputation: the six date
# features and the two year/region identifiers, which may hold nulls.
ALWAYS_DOUBLE = ("fyDeclared", "region", *DATE_FEATURES)


# Reference SQL (DuckDB) over views named after the raw tables, used by the tests.
_MERGED_NON_DATES = [c for c in P.MERGED_COLUMNS if "Date" not in c and "date" not in c]
_WHOLE_DAYS = "CASE WHEN ({e} - {s}) < 0 THEN 0 ELSE ({e} - {s}) // 86400000000 END"
DATE_FEATURES_SQL = f"""
SELECT {", ".join(_MERGED_NON_DATES)},
    CAST(month(declarationDate) AS INTEGER) AS declaration_month,
    CAST(quarter(declarationDate) AS INTEGER) AS declaration_quarter,
    CAST(year(declarationDate) AS INTEGER) AS declaration_year,
    CAST(isodow(declarationDate) - 1 AS INTEGER) AS declaration_dayofweek,
    {_WHOLE_DAYS.format(s="epoch_us(incidentBeginDate)", e="epoch_us(incidentEndDate)")} AS incident_duration_days,
    {_WHOLE_DAYS.format(s="epoch_us(incidentBeginDate)", e="epoch_us(declarationDate)")} AS days_to_declaration
FROM ({MERGED_DISASTERS_SQL}) AS merged
"""

_NORMALIZED = r"upper(regexp_replace(coalesce(CAST({c} AS VARCHAR), 'nan'), '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))"
CATEGORY_CODE_DICTIONARY_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}),
     long AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {_NORMALIZED.format(c=c)} AS category FROM merged" for c in P.CATEGORY_COLUMNS)})
SELECT "column", category, CAST(dense_rank() OVER (PARTITION BY "column" ORDER BY category) - 1 AS BIGINT) AS code,
       count(*) AS disasters
FROM long GROUP BY "column", category
"""


ENCODE_CATEGORIES_SQL = f"""
WITH merged AS ({MERGED_DISASTERS_SQL}), codes AS ({CATEGORY_CODE_DICTIONARY_SQL})
SELECT disasterNumber,
    (SELECT code FROM codes WHERE "column" = 'state' AND category = {_NORMALIZED.format(c="m.state")}) AS state,
    (SELECT code FROM codes WHERE "column" = 'declarationType' AND category = {_NORMALIZED.format(c="m.declarationType")}) AS declarationType,
    declarationDate, fyDeclared,
    (SELECT code FROM codes WHERE "column" = 'incidentType' AND category = {_NORMALIZED.format(c="m.incidentType")}) AS incidentType,
    incidentBeginDate, incidentEndDate, region,
    {", ".join(f"CAST(coalesce(CAST({c} AS INTEGER), 0) AS BIGINT) AS {c}" for c in P.INT_FLAG_COLUMNS)},
    {", ".join(c for c in P.MERGED_COLUMNS[P.MERGED_COLUMNS.index("numDesignatedAreas"):])}
FROM merged AS m
"""


_ENCODED_NUMERIC = (
    "disasterNumber", "state", "declarationType", "fyDeclared", "incidentType", "region",
    *P.INT_FLAG_COLUMNS, "numDesignatedAreas", *P.SUMMARY_MONEY_COLUMNS, *P.PROJECT_MONEY_COLUMNS, "numProjects",
    *DATE_FEATURES,
)
IMPUTATION_MEDIANS_SQL = f"""
WITH encoded AS (
    SELECT e.* EXCLUDE (declarationDate, incidentBeginDate, incidentEndDate),
           d.declaration_month, d.declaration_quarter, d.declaration_year, d.declaration_dayofweek,
           d.incident_duration_days, d.days_to_declaration
    FROM ({ENCODE_CATEGORIES_SQL}) AS e JOIN ({DATE_FEATURES_SQL}) AS d ON e.disasterNumber = d.disasterNumber
),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM encoded" for c in _ENCODED_NUMERIC)})
SELECT "column", count(*) - count(value) AS nulls, quantile_cont(value, 0.5) AS median
FROM long GROUP BY "column" HAVING count(*) > count(value)
"""


def extract_date_features(df: DataFrame) -> DataFrame:
    """Six numeric date features replace the dates; text dates are parsed first."""
    df = C.parse_timestamps(df, ("declarationDate", "incidentBeginDate", "incidentEndDate"))
    df = Fe.calendar_features(df, "declarationDate", "declaration")
    df = Fe.add_elapsed_days(df, "incidentBeginDate", "incidentEndDate", "incident_duration_days")
    df = Fe.add_elapsed_days(df, "incidentBeginDate", "declarationDate", "days_to_declaration")
    return Fe.drop_date_columns(df)


def encode_categoricals(df: DataFrame) -> DataFrame:
    """Normalised categories to dense codes; programme flags to 1/0."""
    df = Fe.normalize_categories(df, P.CATEGORY_COLUMNS)
    df = Fe.label_encode(df, P.CATEGORY_COLUMNS)
    return Fe.flags_to_int(df, P.INT_FLAG_COLUMNS)


def handle_missing(df: DataFrame, nulls: dict[str, int] | None = None) -> DataFrame:
    """Numbers take their exact median; text takes ``UNKNOWN``."""
    df = Fe.impute_median(df, as_double=[c for c in ALWAYS_DOUBLE if c in df.columns], nulls=nulls)
    return Fe.impute_text(df, P.TEXT_FILL)


def drop_low_value_columns(df: DataFrame) -> DataFrame:
    """Constant columns first, then identifiers."""
    return Fe.drop_id_columns(Fe.drop_constant_columns(df), P.ID_COLUMNS)


def encoded_table(merged: DataFrame) -> DataFrame:
    """Date features and codes, written once: imputation and pruning each run actions over it."""
    return materialize(encode_categoricals(extract_date_features(merged)), "encoded")


def build_features(merged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The feature table from a merged table.

    The key and other identifiers are dropped; ``keep`` names merged columns
    carried along untouched in front (for example the key, to join back).
    They travel under hidden names, which no step of the job touches.
    """
    keep = list(keep)
    tagged = merged.select(*merged.columns, *[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)])
    encoded = encoded_table(tagged)
    # One pass gives the null counts for imputation and the constant columns,
    # which imputation cannot change.
    stats = Fe.column_stats_row(encoded)
    imputed = handle_missing(encoded, nulls={c: z for c, (z, _, _) in stats.items()})
    constants = [c for c, _ in Fe.constant_from_stats(stats)]
    features = Fe.drop_id_columns(imputed.drop(*constants), P.ID_COLUMNS)
    visible = [c for c in features.columns if not c.startswith("_keep")]
    return features.select(*[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], *visible)


def run_transform(
    spark: SparkSession, merged_path: str, out_path: str, keep: Sequence[str] = (), form: str = "parquet"
) -> DataFrame:
    """Read the merged table (``form``: parquet or csv), write its features as CSV (replacing), return them typed."""
    merged = read_csv(spark, merged_path, P.MERGED_TYPES) if form == "csv" else spark.read.parquet(merged_path)
    features = build_features(merged, keep)
    write_csv(features, out_path)
    return read_written_csv(spark, out_path, features.schema)


def write_features(spark: SparkSession, raw_root: str, merged: DataFrame) -> DataFrame:
    """Write the feature table of ``merged`` as CSV to a folder of this run, and read it back."""
    features = build_features(merged)
    path = runs.write_run(place_of(spark, raw_root, "features"), lambda to: write_csv(features, to))
    return read_written_csv(spark, path, features.schema)


# -- Queries -------------------------------------------------------------------


def date_features(spark: SparkSession, raw_root: str) -> DataFrame:
    """The merged table with six date features in place of its dates."""
    return extract_date_features(merged_table(spark, raw_root))


def encode_categories(spark: SparkSession, raw_root: str) -> DataFrame:
    """The merged table with categories and flags as integers."""
    return encode_categoricals(merged_table(spark, raw_root))


def _encoded(spark: SparkSession, raw_root: str) -> DataFrame:
    return encoded_table(merged_table(spark, raw_root))


def impute_missing(spark: SparkSession, raw_root: str) -> DataFrame:
    """Date features, encoding, then exact-median imputation."""
    return handle_missing(_encoded(spark, raw_root))


def prune_low_value_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """The imputed table without constant and identifier columns."""
    return drop_low_value_columns(handle_missing(_encoded(spark, raw_root)))


def build_disaster_features(spark: SparkSession, raw_root: str) -> DataFrame:
    """The feature table, written as CSV, from the merged table that the cleaning job wrote."""
    return write_features(spark, raw_root, merged_table(spark, raw_root))


def raw_to_features(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cleaning and feature building as one job: the merged table is always built anew."""
    return write_features(spark, raw_root, clean_merge_disasters(spark, raw_root))


def category_code_dictionary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every normalised category value with its code and the merged rows that have it."""
    normalized = Fe.normalize_categories(merged_table(spark, raw_root), P.CATEGORY_COLUMNS)
    d = Fe.category_dictionary(normalized, P.CATEGORY_COLUMNS)
    return d.select("column", "category", "code", F.col("rows").alias("disasters"))


def imputation_medians(spark: SparkSession, raw_root: str) -> DataFrame:
    """The fill value of each numeric column that has nulls before imputation."""
    df = _encoded(spark, raw_root)
    cols = Fe.numeric_columns(df)
    nulls = Fe.null_counts_row(df, cols)
    with_nulls = [c for c in cols if nulls[c] > 0]
    return Fe.column_medians(df, with_nulls)


def constant_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """Columns of the imputed table with at most one distinct non-null value.

    Imputation cannot change which columns these are, so they are read from
    one statistics pass over the encoded table; the list is one row per column.
    """
    found = Fe.constant_from_stats(Fe.column_stats_row(_encoded(spark, raw_root)))
    return spark.createDataFrame(found, "column string, distinct_values bigint")


def features_with_key(merged: DataFrame) -> DataFrame:
    """The feature table with ``disasterNumber`` kept aside for splitting, not as a feature."""
    return build_features(merged, keep=[P.KEY])


def new_category_codes(normalized: DataFrame, saved: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Categories of ``cols`` that ``saved`` (column, category, code) lacks, with codes after its largest ones.

    New categories are numbered in code-point order; saved ones keep their codes, and gaps stay open.
    """
    found = Fe.category_dictionary(normalized, cols).select("column", "category", F.col("rows").alias("disasters"))
    new = found.join(saved, ["column", "category"], "left_anti")
    top = saved.groupBy("column").agg(F.max("code").alias("_top"))
    place = F.row_number().over(Window.partitionBy("column").orderBy("category"))
    code = (F.coalesce(F.col("_top"), F.lit(-1)) + place).cast("long")
    return new.join(top, "column", "left").select("column", "category", code.alias("code"), "disasters")


def category_code_drift(spark: SparkSession, raw_root: str) -> DataFrame:
    """Categories of the merged table that the saved code dictionary lacks, with codes that extend it."""
    saved = spark.read.parquet(table_path(raw_root, "saved_category_codes"))
    normalized = Fe.normalize_categories(merged_table(spark, raw_root), P.CATEGORY_COLUMNS)
    return new_category_codes(normalized, saved, P.CATEGORY_COLUMNS)
