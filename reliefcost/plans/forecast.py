"""Forecasts of a disaster's public-assistance cost from what is known when it is declared.

The model is linear on the scale ln(1 + cost): an effect for every state, declaration type
and incident type, and for programme flags, month, year and days until the declaration.
Money that is reported or obligated later is no input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefcost import presets as P
from reliefcost.functions.numeric import elapsed_days, log1p_clip, normalize_category
from reliefcost.operators import moments as M
from reliefcost.operators.features import column_medians
from reliefcost.operators.model import metric_columns
from reliefcost.plans.cleaning import merged_table, raw_stamp
from reliefcost.plans.model import TEST_EVERY
from reliefcost.session import place_of, sent_if_small
from reliefcost.sources import runs

CATEGORIES = ("state", "declarationType", "incidentType")
FLAGS = ("iaProgramDeclared", "hmProgramDeclared", "tribalRequest")
#: The year counts from 2000: small numbers keep the sums of products exact.
DATE_NUMBERS = ("declaration_month", "declaration_year", "days_to_declaration")
NUMBERS = (*FLAGS, *DATE_NUMBERS)


def early_facts(merged: DataFrame) -> DataFrame:
    """disasterNumber, year, y (the log cost) and the model's inputs for every merged disaster."""
    date = F.col("declarationDate")
    return merged.select(
        P.KEY,
        F.year(date).alias("year"),
        log1p_clip(P.TARGET).alias("y"),
        *[normalize_category(c).alias(c) for c in CATEGORIES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FLAGS],
        F.month(date).cast("double").alias("declaration_month"),
        (F.year(date) - 2000).cast("double").alias("declaration_year"),
        elapsed_days("incidentBeginDate", "declarationDate").cast("double").alias("days_to_declaration"),
    )


def _products(rows: DataFrame, by: tuple[str, ...] = ()) -> dict[tuple, M.Products]:
    """Sums of products by the values of ``by``: a number of cells bounded by the categories."""
    found: dict[tuple, M.Products] = {}
    for *group, a, b, total in M.product_sums(rows, CATEGORIES, NUMBERS, F.col("y"), by).collect():
        found.setdefault(tuple(group), {})[a, b] = total
    return found


def fit_forecast(rows: DataFrame) -> dict[str, float]:
    """The model of ``rows`` (see ``early_facts``): term to coefficient.

    A missing month, year or number of days counts as the exact median of ``rows``, 0 if all are missing.
    """
    products = _products(rows)
    if not products:
        raise ValueError("no rows to fit")
    medians = {r["column"]: r["median"] or 0.0 for r in column_medians(rows, DATE_NUMBERS).collect()}
    return M.fit_products(products[()], {**dict.fromkeys(FLAGS, 0.0), **medians})


def with_forecast(rows: DataFrame, model: Mapping[str, float]) -> DataFrame:
    """``rows`` (see ``early_facts``) with ``predicted``; a category that the model does not know has no effect."""
    return rows.withColumn("predicted", M.predicted(M.effects_of(model), CATEGORIES, NUMBERS))


def fit_saved_forecast(spark: SparkSession, raw_root: str, facts: DataFrame) -> dict[str, float]:
    """Fit on three of four disasters and save the model for scoring new ones."""
    model = fit_forecast(facts.where(F.coalesce(F.col(P.KEY) % TEST_EVERY != 0, F.lit(True))))
    runs.write_run(place_of(spark, raw_root, "forecast"), lambda to: M.save_terms(spark, model, to), raw_stamp(spark, raw_root))
    return model


def forecast_disasters(spark: SparkSession, raw_root: str, merged: DataFrame) -> DataFrame:
    """disasterNumber and predicted log cost of disasters in the merged table's form, new ones too, by the saved model."""
    saved = runs.newest(spark, place_of(spark, raw_root, "forecast"), raw_stamp(spark, raw_root))
    model = M.load_terms(spark, saved) if saved else fit_saved_forecast(spark, raw_root, early_facts(merged_table(spark, raw_root)))
    return with_forecast(early_facts(merged), model).select(P.KEY, "predicted")


# -- Queries -------------------------------------------------------------------


def early_cost_forecast(spark: SparkSession, raw_root: str) -> DataFrame:
    """Actual and forecast log cost of every fourth disaster, by a model of the others."""
    facts = early_facts(merged_table(spark, raw_root))
    model = fit_saved_forecast(spark, raw_root, facts)
    return with_forecast(facts.where(F.col(P.KEY) % TEST_EVERY == 0), model).select(P.KEY, F.col("y").alias("actual"), "predicted")


def medians_before(rows: DataFrame, years: list[int]) -> dict[int, dict[str, float]]:
    """For each of ``years``, the exact median of every date number over the rows of earlier years, 0 if there is none.

    The numbers are whole and few, so their counts by year and value stand for the rows.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in DATE_NUMBERS]))
    counts = rows.select("year", pairs.alias("_p")).select("year", "_p.*").where("value is not null").groupBy("year", "name", "value").count()
    later = F.filter(F.array(*[F.lit(y) for y in years]), lambda y: y > F.col("year"))
    before = counts.select(F.explode(later).alias("before"), "name", "value", "count").groupBy("before", "name", "value").agg(F.sum("count").alias("n"))
    group = Window.partitionBy("before", "name")
    ends = before.select("before", "name", "value", F.sum("n").over(group.orderBy("value")).alias("end"), F.sum("n").over(group).alias("all"))
    # The middle rows, one or two, are the first values whose running count reaches them.
    middle = ends.groupBy("before", "name").agg(*[F.min(F.when(F.col("end") >= at, F.col("value"))).alias(n) for n, at in (("low", F.ceil(F.col("all") / 2)), ("high", F.floor(F.col("all") / 2) + 1))])
    found = {y: dict.fromkeys(DATE_NUMBERS, 0.0) for y in years}
    for r in middle.collect():  # three rows for each year
        found[r["before"]][r["name"]] = (r["low"] + r["high"]) / 2
    return found


def forecast_backtest(spark: SparkSession, raw_root: str) -> DataFrame:
    """How good the early forecast would have been in each year, by a model of all earlier years' disasters."""
    return backtest(early_facts(merged_table(spark, raw_root)).where("year is not null"))


def backtest(facts: DataFrame) -> DataFrame:
    """year, train_rows, test_rows, mse, mae and r2 for every year that has an earlier one.

    One pass sums up every year; the model of a year is fitted from the sums of the years before it.
    """
    by_year = {year: p for (year,), p in sorted(_products(facts, ("year",)).items())}
    years = list(by_year)[1:]
    medians = medians_before(facts, years)
    models, before = [], {}
    for year, latest in zip(years, by_year.values()):
        before = M.added([before, latest])
        model = M.fit_products(before, {**dict.fromkeys(FLAGS, 0.0), **medians[year]})
        models.append((year, int(before[M.ONE, M.ONE]), model))
    table = facts.sparkSession.createDataFrame(models, "year int, train_rows bigint, effects map<string, double>")
    scored = facts.join(sent_if_small(table), "year").withColumn("predicted", M.predicted(F.col("effects"), CATEGORIES, NUMBERS))
    return scored.groupBy("year", "train_rows").agg(*metric_columns("y", "predicted"))


def scenario_costs(spark: SparkSession, raw_root: str) -> DataFrame:
    """For every state and incident type, what the state's disasters would cost if they were of that type."""
    facts = early_facts(merged_table(spark, raw_root))
    return scenarios(facts, fit_forecast(facts))


def scenarios(facts: DataFrame, model: Mapping[str, float]) -> DataFrame:
    """state, incidentType, disasters and the mean prediction with the incident type replaced.

    A disaster's forecast is its incident type's effect and a rest, so the mean of the rest
    over a state serves every incident type.
    """
    kind = "incidentType"
    prefix = M.indicator(kind, "")
    effects = {term.removeprefix(prefix): value for term, value in model.items() if term.startswith(prefix)}
    rest = M.predicted(M.effects_of(model), [c for c in CATEGORIES if c != kind], NUMBERS)
    types: Column = F.create_map(*[F.lit(x) for pair in effects.items() for x in pair]) if effects else F.lit(None).cast("map<string,double>")
    states = facts.groupBy("state").agg(F.avg(rest).alias("_rest")).select("state", "_rest", F.explode(types).alias(kind, "_effect"))
    seen = facts.groupBy("state", kind).agg(F.count(F.lit(1)).alias("disasters"))
    pairs = states.join(seen, ["state", kind], "left")
    return pairs.select("state", kind, F.coalesce("disasters", F.lit(0)).alias("disasters"), (F.col("_rest") + F.col("_effect")).alias("predicted"))
