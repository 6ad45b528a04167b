"""A linear forecast of a disaster's log public-assistance cost from its feature row.

The feature table keeps ``disasterNumber`` aside for splitting only: every
fourth disaster (number divisible by 4) is held out for testing, so the
split is stable across runs and needs no random seed.  Columns that are
parts of the target are left out of the inputs.  The fitted model is saved
as a small table, which scoring uses until the raw tables change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcost import presets as P
from reliefcost.functions.numeric import log1p_clip
from reliefcost.operators.model import LinearModel, fit_ols, regression_metrics
from reliefcost.plans.cleaning import merged_table, raw_stamp
from reliefcost.plans.transform import features_with_key
from reliefcost.session import place_of
from reliefcost.sources import runs

TEST_EVERY = 4


def model_rows(merged: DataFrame) -> tuple[DataFrame, list[str]]:
    """Feature rows with ``disasterNumber``, the label ``y`` and the list of input columns."""
    feats = features_with_key(merged)
    inputs = [c for c in feats.columns if c != P.KEY and c not in P.TARGET_PARTS]
    rows = feats.withColumn("y", log1p_clip(P.TARGET)).withColumn(
        "_test", (F.col(P.KEY) % TEST_EVERY) == 0
    )
    return rows, inputs


def fit_cost_model(spark: SparkSession, raw_root: str) -> LinearModel:
    """Fit on the training disasters and save the model."""
    rows, inputs = model_rows(merged_table(spark, raw_root))
    model = fit_ols(rows.where(~F.col("_test")), inputs, "y")
    runs.write_run(place_of(spark, raw_root, "cost_model"), lambda to: model.save(spark, to), raw_stamp(spark, raw_root))
    return model


def saved_cost_model(spark: SparkSession, raw_root: str) -> LinearModel:
    """The saved model; fitted anew if there is none for the raw tables as they are."""
    saved = runs.newest(spark, place_of(spark, raw_root, "cost_model"), raw_stamp(spark, raw_root))
    return LinearModel.load(spark, saved) if saved else fit_cost_model(spark, raw_root)


def cost_model_fit(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per term of the fitted cost regression: intercept and each feature's coefficient."""
    return fit_cost_model(spark, raw_root).to_frame(spark)


def cost_model_predictions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Actual and predicted log cost of every held-out disaster, by the saved model."""
    model = saved_cost_model(spark, raw_root)
    held_out = model_rows(merged_table(spark, raw_root))[0].where("_test")
    return held_out.select(P.KEY, F.col("y").alias("actual"), model.prediction().alias("predicted"))


def cost_model_evaluation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Squared error, absolute error and R squared on the held-out disasters."""
    return regression_metrics(cost_model_predictions(spark, raw_root))
