"""Figures for planning: how long counties are under disasters, and what a state's next year may cost."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefcost import presets as P
from reliefcost.functions.numeric import normalize_category
from reliefcost.functions.parsing import whole_code
from reliefcost.plans.cleaning import ROLLUP_DECLARATIONS_SQL, clean_declarations, merged_table
from reliefcost.session import materialize, sent_if_small
from reliefcost.sources.tables import load_raw_tables

#: Simulated years for each state: the share of years below a quantile is then off by 0.002 (0.5) or 0.0004 (0.99).
SIMULATED_YEARS = 100_000
#: Costs that one task draws from; a state with more is split.
COSTS_PER_PIECE = 100_000
#: Costs drawn at once.
_DRAWS = 1_000_000

COUNTY_DISASTER_DAYS_SQL = f"""
WITH d AS (
    SELECT CASE WHEN regexp_full_match(fipsStateCode, '[0-9]+') THEN TRY_CAST(fipsStateCode AS BIGINT) END AS s,
           CASE WHEN regexp_full_match(fipsCountyCode, '[0-9]+') THEN TRY_CAST(fipsCountyCode AS BIGINT) END AS c,
           disasterNumber
    FROM declarations
),
counties AS (SELECT DISTINCT s, c FROM d WHERE s IS NOT NULL AND c <> 0),
periods AS (
    SELECT disasterNumber, CAST(incidentBeginDate AS DATE) AS first,
           greatest(CAST(incidentBeginDate AS DATE), CAST(incidentEndDate AS DATE)) AS last
    FROM ({ROLLUP_DECLARATIONS_SQL}) AS r WHERE incidentBeginDate IS NOT NULL
),
struck AS (
    SELECT DISTINCT k.s, k.c, p.disasterNumber, p.first, p.last
    FROM counties AS k JOIN d ON d.s = k.s AND d.c IN (0, k.c) JOIN periods AS p ON p.disasterNumber = d.disasterNumber
),
days AS (
    SELECT s, c, day, count(*) AS n
    FROM (SELECT s, c, unnest(generate_series(first, last, INTERVAL 1 DAY)) AS day FROM struck) AS each_day GROUP BY s, c, day
),
by_day AS (SELECT s, c, count(*) AS days, count(*) FILTER (n > 1) AS overlap, max(n) AS most FROM days GROUP BY s, c),
numbers AS (SELECT s, c, count(*) AS disasters FROM struck GROUP BY s, c)
SELECT k.s AS "stateCode", k.c AS "countyCode", coalesce(disasters, 0) AS disasters, coalesce(days, 0) AS disaster_days,
       coalesce(overlap, 0) AS overlap_days, coalesce(most, 0) AS most_at_once
FROM counties AS k LEFT JOIN by_day AS b ON b.s = k.s AND b.c = k.c LEFT JOIN numbers AS n ON n.s = k.s AND n.c = k.c
"""


def county_disaster_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Days that every declared county spent under one disaster, under several, and the most at once.

    A declaration for county 0 holds for all counties of its state.  Periods become steps up and
    down, summed by day before a state's steps go to its counties, so no county has more rows
    than the calendar has days.
    """
    declarations = load_raw_tables(spark, raw_root, ["declarations"])["declarations"]
    begin, end = F.to_date("incidentBeginDate"), F.to_date("incidentEndDate")
    periods = clean_declarations(declarations).where("incidentBeginDate IS NOT NULL").select(
        P.KEY, begin.alias("first"), F.date_add(F.greatest(begin, end), 1).alias("after")
    )
    places = declarations.select(whole_code("fipsStateCode").alias("stateCode"), whole_code("fipsCountyCode").alias("countyCode"), P.KEY)
    counties = places.where("stateCode IS NOT NULL AND countyCode <> 0").select("stateCode", "countyCode").distinct()
    # A disaster of the whole state counts once in a county that it names as well.
    named = places.dropna().groupBy("stateCode", P.KEY).agg(F.collect_set("countyCode").alias("named"))
    whole_state = F.array_contains("named", F.lit(0))
    struck = named.select("stateCode", P.KEY, F.explode(F.when(whole_state, F.array(F.lit(0).cast("long"))).otherwise(F.col("named"))).alias("countyCode"))

    steps = F.inline(F.expr("array(struct(first AS day, 1L AS step, 1L AS begun), struct(after AS day, -1L AS step, 0L AS begun))"))
    day = ["stateCode", "countyCode", "day"]
    sums = [F.sum(c).alias(c) for c in ("step", "begun")]
    changes = struck.join(periods, P.KEY).select("stateCode", "countyCode", steps).groupBy(*day).agg(*sums)
    of_state = changes.where("countyCode = 0").drop("countyCode").join(counties, "stateCode")
    untouched = counties.selectExpr("stateCode", "countyCode", "CAST(NULL AS DATE) AS day", "0L AS step", "0L AS begun")
    changes = changes.where("countyCode <> 0").unionByName(of_state).unionByName(untouched).groupBy(*day).agg(*sums)

    order = Window.partitionBy("stateCode", "countyCode").orderBy("day")
    at_once = changes.select(
        *day[:2], "begun", F.sum("step").over(order).alias("running"), F.date_diff(F.lead("day").over(order), "day").cast("long").alias("days")
    )
    return at_once.groupBy("stateCode", "countyCode").agg(
        F.sum("begun").alias("disasters"),
        F.coalesce(F.sum(F.when(F.col("running") > 0, F.col("days"))), F.lit(0)).alias("disaster_days"),
        F.coalesce(F.sum(F.when(F.col("running") > 1, F.col("days"))), F.lit(0)).alias("overlap_days"),
        F.max("running").alias("most_at_once"),
    )


def yearly_cost_risk(spark: SparkSession, raw_root: str) -> DataFrame:
    """Expected cost of every state's next year, and what an ordinary, a bad and a very bad year cost."""
    merged = merged_table(spark, raw_root).where("declarationDate IS NOT NULL")
    return cost_risk(merged.select(P.KEY, normalize_category("state").alias("state"), F.year("declarationDate").alias("year"), F.col(P.TARGET).alias("cost")))


def cost_risk(rows: DataFrame, simulated: int = SIMULATED_YEARS, piece_size: int = COSTS_PER_PIECE) -> DataFrame:
    """state, disasters, mean_total, p50, p90 and p99 of a year's total cost, from ``rows`` (disasterNumber, state, year, cost).

    A year has as many disasters as the state had in one of the years on record (those without
    any included), each with the cost of one of the state's disasters, all equally likely.  Such
    years are simulated; the mean is exact.  A simulated year shares its draws out among the
    pieces of a large state, in proportion to their sizes, and adds up what they return.  Equal
    rows give equal results.  Quantiles are whole cents.
    """
    per_year = materialize(rows.groupBy("state", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("cost").alias("cost")), "risk-years")
    first, last = per_year.agg(F.min("year"), F.max("year")).first()
    years = 1 if first is None else last - first + 1
    repeats = -(-simulated // years)
    states = per_year.groupBy("state").agg(
        F.sum("n").alias("disasters"), (F.sum("cost") / years).alias("mean_total"), F.sort_array(F.collect_list("n")).alias("counts")
    )
    states = materialize(states, "risk-states")

    piece = F.pmod(F.xxhash64(P.KEY), F.ceil(F.col("disasters") / piece_size)).alias("piece")
    costs = rows.join(sent_if_small(states.select("state", "disasters")), "state").select("state", piece, "cost")
    sizes = costs.groupBy("state", "piece").agg(F.count(F.lit(1)).alias("n"))
    all_sizes = sizes.groupBy("state").agg(F.sort_array(F.collect_list(F.struct("piece", "n"))).alias("sizes"))
    plans = sizes.select("state", "piece").join(all_sizes, "state").join(states.select("state", "counts"), "state")
    plans = plans.select("state", "piece", "counts", F.col("sizes.piece").alias("pieces"), F.col("sizes.n").alias("sizes"))
    plans = materialize(plans, "risk-plans")

    def draw(costs: pd.DataFrame, plan: pd.DataFrame) -> pd.DataFrame:
        plan = plan.iloc[0]
        seed = crc32(plan["state"].encode())
        shared, own = np.random.default_rng(seed), np.random.default_rng([seed, int(plan["piece"])])
        counts = np.zeros(years, "int64")
        counts[: len(plan["counts"])] = plan["counts"]
        open_draws, open_rows = np.repeat(counts, repeats), int(sum(plan["sizes"]))
        # Every piece repeats the same sharing out, up to its own part.
        for piece, size in zip(plan["pieces"], plan["sizes"]):
            taken = shared.binomial(open_draws, size / open_rows)
            if piece == plan["piece"]:
                break
            open_draws, open_rows = open_draws - taken, open_rows - int(size)
        values, ends = np.sort(costs["cost"].to_numpy("float64")), np.cumsum(taken)
        totals, start = np.zeros(len(taken)), 0
        while start < len(taken):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + _DRAWS, "right")))
            part = taken[start:stop]
            drawn = values[own.integers(len(values), size=int(part.sum()))]
            totals[start:stop] = np.bincount(np.repeat(np.arange(len(part)), part), drawn, len(part))
            start = stop
        return pd.DataFrame({"state": plan["state"], "draw": np.arange(len(totals)), "total": totals})

    keys = ["state", "piece"]
    parts = costs.groupBy(*keys).cogroup(plans.groupBy(*keys)).applyInPandas(draw, "state string, draw bigint, total double")
    totals = parts.groupBy("state", "draw").agg(F.sum("total").alias("total"))
    quantiles = [
        F.expr(f"round(percentile_disc({q}) WITHIN GROUP (ORDER BY total), 2)").alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
    ]
    found = totals.groupBy("state").agg(*quantiles)
    return states.select("state", "disasters", "mean_total").join(found, "state")
