"""Raw disaster tables to one analysis row per declared disaster.

The job reduces each raw table to one row per ``disasterNumber`` (three
keyed aggregations, each partially aggregated before its shuffle), joins the
three reductions with left joins on that key, repairs the gaps the joins
leave and keeps keyed, unique disasters that declared public assistance.

The reductions all hash-partition on the key, so the joins reuse that
partitioning; adaptive execution turns a join into a broadcast only when it
has measured the smaller side at run time.  The validation filter stays after
the roll-up on purpose: moving it earlier would change which rows are first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcost import presets as P
from reliefcost.operators import cleaning as C
from reliefcost.operators import entity as E
from reliefcost.operators.quantiles import exact_median
from reliefcost.session import materialize, place_of
from reliefcost.sources import runs
from reliefcost.sources.tables import files_stamp, load_raw_tables, table_path
from reliefcost.sources.writers import write_parquet


# Reference SQL (DuckDB) over views named after the raw tables, used by the tests.
# Row position is the scan order of each view.
ISO_TIME_SQL = (
    r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}(T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?(Z|[+-]\d{{2}}:\d{{2}})?)?') "
    r"THEN CASE WHEN regexp_matches({c}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN TRY_CAST({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
    r"ELSE TRY_CAST({c} AS TIMESTAMP) END END"
)
_FLAG_SQL = "CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"
TEXT_MONEY_SQL = r"coalesce(CASE WHEN regexp_full_match({c}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST({c} AS DOUBLE) END, 0)"
DOUBLE_MONEY_SQL = "coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0)"
_FIRST_SQL = "arg_min({c}, (dnull, dus, pos)) FILTER (WHERE {c} IS NOT NULL) AS {c}"

ROLLUP_DECLARATIONS_SQL = f"""
SELECT disasterNumber,
    {_FIRST_SQL.format(c="state")}, {_FIRST_SQL.format(c="declarationType")},
    min(declarationDate) AS declarationDate, {_FIRST_SQL.format(c="fyDeclared")},
    {_FIRST_SQL.format(c="incidentType")}, min(incidentBeginDate) AS incidentBeginDate,
    max(incidentEndDate) AS incidentEndDate, {_FIRST_SQL.format(c="region")},
    {_FIRST_SQL.format(c="paProgramDeclared")}, {_FIRST_SQL.format(c="iaProgramDeclared")},
    {_FIRST_SQL.format(c="hmProgramDeclared")}, {_FIRST_SQL.format(c="tribalRequest")},
    count(designatedArea) AS numDesignatedAreas
FROM (
    SELECT *, CASE WHEN declarationDate IS NULL THEN 1 ELSE 0 END AS dnull, coalesce(epoch_us(declarationDate), 0) AS dus
    FROM (
        SELECT disasterNumber, state, declarationType, fyDeclared, incidentType, region, designatedArea,
            row_number() OVER () AS pos,
            {ISO_TIME_SQL.format(c="declarationDate")} AS declarationDate,
            {ISO_TIME_SQL.format(c="incidentBeginDate")} AS incidentBeginDate,
            {ISO_TIME_SQL.format(c="incidentEndDate")} AS incidentEndDate,
            {_FLAG_SQL.format(c="paProgramDeclared")} AS paProgramDeclared,
            {_FLAG_SQL.format(c="iaProgramDeclared")} AS iaProgramDeclared,
            {_FLAG_SQL.format(c="hmProgramDeclared")} AS hmProgramDeclared,
            {_FLAG_SQL.format(c="tribalRequest")} AS tribalRequest
        FROM declarations
    ) AS parsed
    WHERE disasterNumber IS NOT NULL
) AS ordered
GROUP BY disasterNumber
"""

DEDUPE_DISASTER_SUMMARIES_SQL = f"""
SELECT disasterNumber,
    {DOUBLE_MONEY_SQL.format(c="totalNumberIaApproved")} AS totalNumberIaApproved,
    {DOUBLE_MONEY_SQL.format(c="totalAmountIhpApproved")} AS totalAmountIhpApproved,
    {DOUBLE_MONEY_SQL.format(c="totalAmountHaApproved")} AS totalAmountHaApproved,
    {DOUBLE_MONEY_SQL.format(c="totalAmountOnaApproved")} AS totalAmountOnaApproved,
    {TEXT_MONEY_SQL.format(c="totalObligatedAmountPa")} AS totalObligatedAmountPa,
    {DOUBLE_MONEY_SQL.format(c="totalObligatedAmountCatAb")} AS totalObligatedAmountCatAb,
    {DOUBLE_MONEY_SQL.format(c="totalObligatedAmountCatC2g")} AS totalObligatedAmountCatC2g,
    {DOUBLE_MONEY_SQL.format(c="totalObligatedAmountHmgp")} AS totalObligatedAmountHmgp,
    paLoadDate, iaLoadDate
FROM (SELECT *, row_number() OVER () AS pos FROM disaster_summaries) AS positioned
QUALIFY row_number() OVER (PARTITION BY disasterNumber ORDER BY pos) = 1
"""

PROJECT_COST_TOTALS_SQL = f"""
SELECT disasterNumber,
    sum({TEXT_MONEY_SQL.format(c="projectAmount")}) AS projectAmount,
    sum({DOUBLE_MONEY_SQL.format(c="federalShareObligated")}) AS federalShareObligated,
    sum({DOUBLE_MONEY_SQL.format(c="totalObligated")}) AS totalObligated,
    sum({DOUBLE_MONEY_SQL.format(c="mitigationAmount")}) AS mitigationAmount,
    count(pwNumber) AS numProjects
FROM public_assistance
WHERE disasterNumber IS NOT NULL
GROUP BY disasterNumber
"""

JOIN_DISASTER_TABLES_SQL = f"""
SELECT r.*, s.* EXCLUDE (disasterNumber), p.* EXCLUDE (disasterNumber)
FROM ({ROLLUP_DECLARATIONS_SQL}) AS r
LEFT JOIN ({DEDUPE_DISASTER_SUMMARIES_SQL}) AS s ON r.disasterNumber = s.disasterNumber
LEFT JOIN ({PROJECT_COST_TOTALS_SQL}) AS p ON r.disasterNumber = p.disasterNumber
"""

_FILLED = (
    "totalNumberIaApproved", "totalAmountIhpApproved", "totalAmountHaApproved", "totalAmountOnaApproved",
    "totalObligatedAmountPa", "totalObligatedAmountCatAb", "totalObligatedAmountCatC2g", "totalObligatedAmountHmgp",
    "projectAmount", "federalShareObligated", "totalObligated", "mitigationAmount", "numProjects",
)
REPAIR_MERGED_GAPS_SQL = f"""
SELECT disasterNumber, state, declarationType, declarationDate, fyDeclared, incidentType, incidentBeginDate,
    coalesce(incidentEndDate, incidentBeginDate) AS incidentEndDate, region, paProgramDeclared, iaProgramDeclared,
    hmProgramDeclared, tribalRequest, numDesignatedAreas,
    {", ".join(f"coalesce({c}, 0) AS {c}" for c in _FILLED)}
FROM ({JOIN_DISASTER_TABLES_SQL}) AS joined
"""

MERGED_DISASTERS_SQL = f"""
SELECT * FROM ({REPAIR_MERGED_GAPS_SQL}) AS repaired
WHERE disasterNumber IS NOT NULL AND paProgramDeclared
"""

def histogram_sql(long_sql: str, bins: int, group: str = "column") -> str:
    """Reference SQL: equal-width bins per group of ``long_sql`` (``group, value``), empty bins kept.

    Bin i holds values from its lower edge up to but not including its upper
    edge; the last bin also holds the maximum; equal min and max widen to ±0.5.
    Edges are ``i * width + min`` and the last edge is the maximum itself.
    """
    edge = "CASE WHEN {i} >= {bins} THEN hi ELSE CAST({i} AS DOUBLE) * w + lo END"
    return f"""
WITH long AS ({long_sql}),
     vals AS (SELECT "{group}" AS g, value FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
     stats AS (
        SELECT g, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                  CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
        FROM vals GROUP BY g
     ),
     sized AS (SELECT g, lo, hi, (hi - lo) / {float(bins)!r} AS w FROM stats),
     raw AS (
        SELECT v.g, v.value, s.lo, s.hi, s.w,
               least(greatest(CAST(floor((v.value - s.lo) / s.w) AS INTEGER), 0), {bins - 1}) AS b
        FROM vals AS v JOIN sized AS s ON v.g = s.g
     ),
     fixed AS (
        SELECT g, CASE WHEN value < {edge.format(i="b", bins=bins)} AND b > 0 THEN b - 1
                       WHEN value >= {edge.format(i="b + 1", bins=bins)} AND b < {bins - 1} THEN b + 1
                       ELSE b END AS bin
        FROM raw
     ),
     counts AS (SELECT g, bin, count(*) AS count FROM fixed GROUP BY g, bin),
     grid AS (SELECT g, lo, hi, w, CAST(i AS INTEGER) AS bin FROM sized, range({bins}) AS t(i))
SELECT grid.g AS "{group}", grid.bin, {edge.format(i="grid.bin", bins=bins)} AS lower,
       {edge.format(i="grid.bin + 1", bins=bins)} AS upper, coalesce(counts.count, 0) AS count
FROM grid LEFT JOIN counts ON grid.g = counts.g AND grid.bin = counts.bin
"""


CLEANING_STAGE_COUNTS_SQL = f"""
SELECT 'declarations_loaded' AS stage, count(*) AS rows FROM declarations
UNION ALL SELECT 'public_assistance_loaded', count(*) FROM public_assistance
UNION ALL SELECT 'disaster_summaries_loaded', count(*) FROM disaster_summaries
UNION ALL SELECT 'declarations_rolled', count(DISTINCT disasterNumber) FROM declarations
UNION ALL SELECT 'public_assistance_rolled', count(DISTINCT disasterNumber) FROM public_assistance
UNION ALL SELECT 'disaster_summaries_deduped', count(*) FROM (SELECT DISTINCT disasterNumber FROM disaster_summaries) AS k
UNION ALL SELECT 'merged_joined', count(*) FROM ({JOIN_DISASTER_TABLES_SQL}) AS j
UNION ALL SELECT 'merged_valid', count(*) FROM ({MERGED_DISASTERS_SQL}) AS m
"""

MEDIAN_COST_BY_INCIDENT_TYPE_SQL = f"""
SELECT incidentType, count(*) AS disasters, quantile_cont(totalObligatedAmountPa, 0.5) AS median_cost
FROM ({MERGED_DISASTERS_SQL}) AS merged
WHERE incidentType IS NOT NULL
GROUP BY incidentType
"""




# -- Per-table cleaning -----------------------------------------------------


def clean_declarations(df: DataFrame) -> DataFrame:
    """Designated-area rows to one row per disaster with its first attributes, date span and area count."""
    df = C.drop_columns(df, P.META_COLUMNS)
    df = C.parse_timestamps(df, P.DATE_COLUMNS["declarations"])
    df = C.parse_booleans(df, P.FLAG_COLUMNS)
    return E.collapse_by_key(
        df,
        P.KEY,
        P.ROLLUP_ORDER,
        first=P.ROLLUP_FIRST,
        minimum=P.ROLLUP_MIN,
        maximum=P.ROLLUP_MAX,
        count=P.ROLLUP_COUNT,
        columns=P.ROLLUP_COLUMNS,
    )


def clean_public_assistance(df: DataFrame) -> DataFrame:
    """Funded-project rows to per-disaster money sums and a project count."""
    df = C.drop_columns(df, P.META_COLUMNS)
    df = C.parse_timestamps(df, P.DATE_COLUMNS["public_assistance"])
    df = C.coerce_money(df, P.PROJECT_MONEY_KEYWORDS)
    money = C.money_columns(df, P.PROJECT_MONEY_KEYWORDS)
    return E.sum_by_key(df, P.KEY, money, P.PROJECT_COUNTED, P.PROJECT_COUNT)


def clean_disaster_summaries(df: DataFrame) -> DataFrame:
    """One typed summary row per disaster: the first row met, money read as double.

    Deduplication comes before money coercion, so the kept row is chosen on
    the raw values.
    """
    df = C.drop_columns(df, P.META_COLUMNS)
    df = C.parse_timestamps(df, P.DATE_COLUMNS["disaster_summaries"])
    df = C.dedupe_first(df, [P.KEY])
    df = C.coerce_money(df, P.SUMMARY_MONEY_KEYWORDS)
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def merge_datasets(declarations: DataFrame, public_assistance: DataFrame, disaster_summaries: DataFrame) -> DataFrame:
    """Left-join each rolled-up disaster to its summary, then to its project totals."""
    merged = E.left_join_excluding(declarations, disaster_summaries, P.KEY, P.SUMMARY_EXCLUDED_PREFIXES)
    return E.left_join_suffixed(merged, public_assistance, P.KEY, "_pa")


def post_merge_clean(df: DataFrame) -> DataFrame:
    """Missing costs and project counts become 0; a missing end date takes the begin date."""
    df = C.fill_zero(df, (*P.COST_COLUMNS, P.PROJECT_COUNT))
    df = C.fill_from(df, "incidentEndDate", "incidentBeginDate")
    return C.drop_columns(df, P.LOAD_DATE_COLUMNS)


def validate(df: DataFrame) -> DataFrame:
    """Keyed, unique rows whose public-assistance flag is true; dedupe before the flag filter."""
    df = C.drop_null_keys(df, [P.KEY])
    df = C.dedupe_first(df, [P.KEY], order_by=None)
    return C.filter_flag(df, P.VALID_FLAG)


def build_merged(tables: dict[str, DataFrame]) -> DataFrame:
    """The merged table from the three loaded raw tables (lazy)."""
    decl = clean_declarations(tables["declarations"])
    pa = clean_public_assistance(tables["public_assistance"])
    summ = clean_disaster_summaries(tables["disaster_summaries"])
    return validate(post_merge_clean(merge_datasets(decl, pa, summ)))


def merged_stamp(spark: SparkSession, raw_root: str, merged: DataFrame, form: str = "parquet") -> str:
    """A name that changes with the raw tables' files and with the plan of ``merged``, so with the cleaning rules."""
    files = files_stamp(spark, [table_path(raw_root, name, form) for name in P.RAW_TABLES])
    return f"{files}_{merged.semanticHash()}".replace("-", "m").replace(":", "_")


def raw_stamp(spark: SparkSession, raw_root: str) -> str:
    """The stamp of the merged table that the raw tables give now."""
    return merged_stamp(spark, raw_root, build_merged(load_raw_tables(spark, raw_root)))


def merged_table(spark: SparkSession, raw_root: str, form: str = "parquet") -> DataFrame:
    """The merged table that ``clean_merge_disasters`` wrote, written anew if raw files or cleaning rules changed since.

    Profiling and feature jobs all start from it: their plans begin with a
    Parquet scan instead of the whole cleaning, and a lost executor never
    forces the cleaning to run again.
    """
    merged = build_merged(load_raw_tables(spark, raw_root, form=form))
    stamp = merged_stamp(spark, raw_root, merged, form)
    written = runs.newest(spark, place_of(spark, raw_root, "merged"), stamp)
    return spark.read.parquet(written or _write_merged(spark, raw_root, merged, stamp))


def _write_merged(spark: SparkSession, raw_root: str, merged: DataFrame, stamp: str) -> str:
    return runs.write_run(place_of(spark, raw_root, "merged"), lambda to: write_parquet(merged, to), stamp)


# -- Queries over the raw folder ----------------------------------------------


def rollup_declarations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Declaration rows collapsed to one row per disaster."""
    return clean_declarations(load_raw_tables(spark, raw_root, ["declarations"])["declarations"])


def project_cost_totals(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per-disaster sums of project money and the project count."""
    tables = load_raw_tables(spark, raw_root, ["public_assistance"], with_position=False)
    return clean_public_assistance(tables["public_assistance"])


def dedupe_disaster_summaries(spark: SparkSession, raw_root: str) -> DataFrame:
    """The first summary row of each disaster, money typed."""
    tables = load_raw_tables(spark, raw_root, ["disaster_summaries"])
    return clean_disaster_summaries(tables["disaster_summaries"])


def _joined(spark: SparkSession, raw_root: str) -> DataFrame:
    t = load_raw_tables(spark, raw_root)
    return merge_datasets(
        clean_declarations(t["declarations"]),
        clean_public_assistance(t["public_assistance"]),
        clean_disaster_summaries(t["disaster_summaries"]),
    )


def join_disaster_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rolled-up disasters left-joined to summaries and project totals, unfilled."""
    return _joined(spark, raw_root)


def repair_merged_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    """The joined table with its gaps filled."""
    return post_merge_clean(_joined(spark, raw_root))


def validate_merged(spark: SparkSession, raw_root: str) -> DataFrame:
    """The repaired table reduced to keyed, unique, public-assistance disasters."""
    return validate(post_merge_clean(_joined(spark, raw_root)))


def clean_merge_disasters(spark: SparkSession, raw_root: str, form: str = "parquet") -> DataFrame:
    """Build the merged table, write it as Parquet to a folder of this run, and read it back.

    ``form`` says how the raw tables are kept: ``parquet`` or ``csv``.
    """
    merged = build_merged(load_raw_tables(spark, raw_root, form=form))
    return spark.read.parquet(_write_merged(spark, raw_root, merged, merged_stamp(spark, raw_root, merged, form)))


def median_cost_by_incident_type(spark: SparkSession, raw_root: str) -> DataFrame:
    """Exact median public-assistance obligation and disaster count per incident type."""
    merged = merged_table(spark, raw_root)
    return median_cost_by(merged, P.PIVOT_ROW)


def median_cost_by(merged: DataFrame, category: str) -> DataFrame:
    """Disasters and exact median target per non-null value of ``category``."""
    rows = merged.where(F.col(category).isNotNull())
    med = exact_median(rows, P.TARGET, [category], name="median_cost", extra={"disasters": F.count(F.lit(1))})
    return med.select(category, "disasters", "median_cost")


def stage_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts of named stages as a ``(stage, rows)`` table, one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_stage_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Row counts after each load, reduction, join and validation stage of the cleaning."""
    t = load_raw_tables(spark, raw_root)
    # Each reduced table is written once and counted from there, so the raw rows are read once.
    # Counting a raw table itself reads no column, only the row counts in its files.
    raw = load_raw_tables(spark, raw_root, with_position=False)
    decl = materialize(clean_declarations(t["declarations"]), "stages")
    pa = materialize(clean_public_assistance(t["public_assistance"]), "stages")
    summ = materialize(clean_disaster_summaries(t["disaster_summaries"]), "stages")
    joined = merge_datasets(decl, pa, summ)
    return stage_counts(
        [
            ("declarations_loaded", raw["declarations"]),
            ("public_assistance_loaded", raw["public_assistance"]),
            ("disaster_summaries_loaded", raw["disaster_summaries"]),
            ("declarations_rolled", decl),
            ("public_assistance_rolled", pa),
            ("disaster_summaries_deduped", summ),
            ("merged_joined", joined),
            ("merged_valid", validate(post_merge_clean(joined))),
        ]
    )
