"""Where the money of funded projects went: by county, by year, and against what disasters report.

Publications repeat a project under the same ``id`` whenever it changes.  The
jobs here say for each figure whether it counts every published row or only the
version of a project that stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefcost import presets as P
from reliefcost.functions.parsing import iso_timestamp, whole_code
from reliefcost.plans.cleaning import ISO_TIME_SQL, MERGED_DISASTERS_SQL, merged_table
from reliefcost.sources.tables import load_raw_tables
from reliefcost.sources.versions import latest_versions

COUNTY_RECOVERY_COSTS_SQL = r"""
WITH d AS (
    SELECT CASE WHEN regexp_full_match(fipsStateCode, '[0-9]+') THEN TRY_CAST(fipsStateCode AS BIGINT) END AS s,
           CASE WHEN regexp_full_match(fipsCountyCode, '[0-9]+') THEN TRY_CAST(fipsCountyCode AS BIGINT) END AS c,
           disasterNumber
    FROM declarations
),
both_tables AS (
    SELECT s, c, count(DISTINCT disasterNumber) AS disasters, 0 AS projects, 0.0::DOUBLE AS total
    FROM d GROUP BY s, c
    UNION ALL
    SELECT stateNumberCode, countyCode, 0, count(*), sum(CASE WHEN isnan(totalObligated) THEN 0 ELSE coalesce(totalObligated, 0) END)
    FROM public_assistance GROUP BY 1, 2
)
SELECT s AS "stateCode", c AS "countyCode", CAST(sum(disasters) AS BIGINT) AS disasters,
       CAST(sum(projects) AS BIGINT) AS projects, sum(total) AS total_obligated
FROM both_tables WHERE s IS NOT NULL AND c IS NOT NULL GROUP BY s, c
"""

_PUBLISHED_SQL = f"""
SELECT DISTINCT id, disasterNumber, left(damageCategoryCode, 1) AS category, {ISO_TIME_SQL.format(c="lastRefresh")} AS published_at,
       CASE WHEN isnan(totalObligated) THEN 0 ELSE coalesce(totalObligated, 0) END AS amount
FROM public_assistance
"""

RECONCILE_DISASTER_COSTS_SQL = f"""
WITH standing AS (
    SELECT * FROM ({_PUBLISHED_SQL}) AS p QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC NULLS LAST) = 1
),
sums AS (
    SELECT disasterNumber, sum(amount) AS total, sum(amount) FILTER (category IN ('A', 'B')) AS ab,
           sum(amount) FILTER (category BETWEEN 'C' AND 'G') AS c2g
    FROM standing GROUP BY disasterNumber
)
SELECT m.disasterNumber, totalObligatedAmountPa AS reported, totalObligatedAmountCatAb AS reported_ab,
       totalObligatedAmountCatC2g AS reported_c2g, totalObligated AS counted, coalesce(total, 0) AS current,
       coalesce(ab, 0) AS current_ab, coalesce(c2g, 0) AS current_c2g,
       round(totalObligatedAmountPa - coalesce(total, 0), 2) AS gap
FROM ({MERGED_DISASTERS_SQL}) AS m LEFT JOIN sums ON m.disasterNumber = sums.disasterNumber
"""

COST_DEVELOPMENT_SQL = f"""
WITH published AS (SELECT * FROM ({_PUBLISHED_SQL}) AS p WHERE published_at IS NOT NULL),
years AS (SELECT unnest(range(min(year(published_at)), max(year(published_at)) + 1)) AS year FROM published),
standing AS (
    SELECT years.year, published.* FROM years JOIN published ON year(published_at) <= years.year
    QUALIFY row_number() OVER (PARTITION BY years.year, id ORDER BY published_at DESC) = 1
)
SELECT disasterNumber, CAST(year AS INTEGER) AS year, count(*) AS projects, sum(amount) AS total_obligated
FROM standing WHERE disasterNumber IS NOT NULL GROUP BY disasterNumber, year
"""

REPEATED_PROJECT_WORK_SQL = rf"""
WITH standing AS (
    SELECT DISTINCT * FROM (
        SELECT id, disasterNumber, stateNumberCode, countyCode, damageCategoryCode, applicationTitle,
               CASE WHEN isnan(totalObligated) THEN 0 ELSE coalesce(totalObligated, 0) END AS amount,
               {ISO_TIME_SQL.format(c="lastRefresh")} AS published_at
        FROM public_assistance
    ) AS p QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC NULLS LAST) = 1
),
worded AS (
    SELECT *, array_to_string(list_sort(list_distinct(list_filter(
        regexp_split_to_array(lower(applicationTitle), '[\s\x0b\x85\p{{Z}}]+'), lambda w: w <> ''))), ' ') AS words
    FROM standing
)
SELECT disasterNumber, stateNumberCode, countyCode, damageCategoryCode, words, count(*) AS projects, sum(amount) AS total_obligated
FROM worded
WHERE words <> '' AND disasterNumber IS NOT NULL AND stateNumberCode IS NOT NULL AND countyCode IS NOT NULL AND damageCategoryCode IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""


def _amount(name: str = "totalObligated") -> Column:
    """The amount; 0 where it is null or NaN."""
    return F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0))


def county_recovery_costs(spark: SparkSession, raw_root: str) -> DataFrame:
    """Declared disasters, published project rows and their money for every county of either table.

    County 0 is the state as a whole.  Each table is reduced to counties before
    the two meet.
    """
    t = load_raw_tables(spark, raw_root, ["declarations", "public_assistance"], with_position=False)
    county = ["stateCode", "countyCode"]
    declared = t["declarations"].select(
        whole_code("fipsStateCode").alias("stateCode"), whole_code("fipsCountyCode").alias("countyCode"), P.KEY
    )
    declared = declared.dropna(subset=county).groupBy(*county).agg(F.count_distinct(P.KEY).alias("disasters"))
    funded = t["public_assistance"].select(
        F.col("stateNumberCode").alias("stateCode"), "countyCode", _amount().alias("amount")
    )
    funded = funded.dropna(subset=county).groupBy(*county).agg(
        F.count(F.lit(1)).alias("projects"), F.sum("amount").alias("total_obligated")
    )
    return declared.join(funded, county, "full").fillna(0, ["disasters", "projects", "total_obligated"])


def reconcile_disaster_costs(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reported cost of each merged disaster beside its projects' money, each project counted once.

    ``counted`` sums every published project row, ``current`` only the version
    of a project that stands; ``gap`` is what the report has beyond the latter.
    """
    projects = load_raw_tables(spark, raw_root, ["public_assistance"], with_position=False)["public_assistance"]
    standing = latest_versions(projects.select("id", "lastRefresh", P.KEY, "damageCategoryCode", "totalObligated"))
    category = F.substring("damageCategoryCode", 1, 1)
    sums = standing.where(F.col(P.KEY).isNotNull()).groupBy(P.KEY).agg(
        F.sum(_amount()).alias("current"),
        F.sum(F.when(category.isin("A", "B"), _amount())).alias("current_ab"),
        F.sum(F.when(category.isin("C", "D", "E", "F", "G"), _amount())).alias("current_c2g"),
    )
    reported = merged_table(spark, raw_root).select(
        P.KEY,
        F.col(P.TARGET).alias("reported"),
        F.col("totalObligatedAmountCatAb").alias("reported_ab"),
        F.col("totalObligatedAmountCatC2g").alias("reported_c2g"),
        F.col("totalObligated").alias("counted"),
    )
    both = reported.join(sums, P.KEY, "left").fillna(0.0, ["current", "current_ab", "current_c2g"])
    return both.withColumn("gap", F.round(F.col("reported") - F.col("current"), 2))


def cost_development(spark: SparkSession, raw_root: str) -> DataFrame:
    """Projects and obligated money of each disaster as they stood at the end of every year.

    A project counts with its last version published by then, for the disaster
    which that version names.  Rows without a readable publication time are left out.
    """
    projects = load_raw_tables(spark, raw_root, ["public_assistance"], with_position=False)["public_assistance"]
    published = projects.select(
        "id", P.KEY, _amount().alias("amount"), iso_timestamp("lastRefresh").alias("at")
    ).where("at IS NOT NULL").withColumn("year", F.year("at"))
    # The last version of each project and year stands until the next year that has
    # one.  Rows of one id and time are copies, so both columns come from one version.
    yearly = published.groupBy("id", "year").agg(*[F.max_by(c, "at").alias(c) for c in (P.KEY, "amount")])
    following = F.lead("year").over(Window.partitionBy("id").orderBy("year"))
    last = published.agg(F.max("year").alias("last"))
    standing = yearly.withColumn("next", following).crossJoin(F.broadcast(last))  # one row
    years = F.sequence("year", F.coalesce(F.col("next") - 1, F.col("last")))
    return (
        standing.select(P.KEY, "amount", F.explode(years).alias("year"))
        .where(F.col(P.KEY).isNotNull())
        .groupBy(P.KEY, "year")
        .agg(F.count(F.lit(1)).alias("projects"), F.sum("amount").alias("total_obligated"))
    )


def repeated_project_work(spark: SparkSession, raw_root: str) -> DataFrame:
    """Projects of one disaster, county and damage category whose titles have the same words, under different ids.

    Each project counts with its current version, so its own republished rows are no
    repetition.  Case, order and repetition of words make no difference.
    """
    place = [P.KEY, "stateNumberCode", "countyCode", "damageCategoryCode"]
    projects = load_raw_tables(spark, raw_root, ["public_assistance"], with_position=False)["public_assistance"]
    standing = latest_versions(projects.select("id", "lastRefresh", *place, "applicationTitle", "totalObligated"))
    words = F.array_distinct(F.split(F.lower("applicationTitle"), r"(?U)\s+"))
    words = F.array_join(F.array_sort(F.array_remove(words, "")), " ")
    worded = standing.dropna(subset=place).withColumn("words", words).where("words <> ''")
    alike = worded.groupBy(*place, "words").agg(F.count(F.lit(1)).alias("projects"), F.sum(_amount()).alias("total_obligated"))
    return alike.where("projects > 1")
