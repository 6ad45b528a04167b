"""Forecasts from sums of products against NumPy on the whole wide table of indicators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reliefcost.plans import forecast
from reliefcost.plans.cleaning import merged_table


def fit_by_hand(train):
    """A function that scores rows by the minimum-norm least-squares fit on ``train``."""
    medians = {c: (0.0 if train[c].isna().all() else train[c].median()) for c in forecast.DATE_NUMBERS}
    kinds = {c: sorted(train[c].unique()) for c in forecast.CATEGORIES}

    def design(rows):
        numbers = rows[list(forecast.NUMBERS)].fillna(medians)
        return np.hstack([numbers, *[(rows[c].to_numpy()[:, None] == np.array(k)[None, :]) for c, k in kinds.items()]]).astype(float)

    x, y = design(train), train["y"].to_numpy()
    beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-11)[0]
    return lambda rows: y.mean() + (design(rows) - x.mean(0)) @ beta


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    facts = forecast.early_facts(merged_table(spark, root))
    return root, facts, facts.toPandas()


def test_early_forecast(spark, case):
    root, _, rows = case
    test = rows["disasterNumber"] % 4 == 0
    expected = pd.Series(fit_by_hand(rows[~test])(rows[test]), rows[test]["disasterNumber"])
    got = forecast.early_cost_forecast(spark, root).toPandas().set_index("disasterNumber")
    assert len(got) == test.sum()
    np.testing.assert_allclose(got["predicted"], expected[got.index], rtol=1e-8)
    np.testing.assert_allclose(got["actual"], rows.set_index("disasterNumber")["y"][got.index])
    # The saved model scores disasters that the raw tables lack.
    new = merged_table(spark, root).limit(1).withColumns({"state": F.lit("Atlantis"), "declarationDate": F.lit(None).cast("timestamp_ntz")})
    score = forecast.forecast_disasters(spark, root, new).first()["predicted"]
    assert score == pytest.approx(fit_by_hand(rows[~test])(forecast.early_facts(new).toPandas())[0], rel=1e-8)


def test_backtest(spark, case):
    root, facts, rows = case
    rows = rows.dropna(subset=["year"])
    got = {r["year"]: r for r in forecast.forecast_backtest(spark, root).collect()}
    years = sorted(rows["year"].unique())
    assert sorted(got) == years[1:]
    for year in years[1:]:
        train, test = rows[rows["year"] < year], rows[rows["year"] == year]
        error = test["y"] - fit_by_hand(train)(test)
        r = got[year]
        assert (r["train_rows"], r["test_rows"]) == (len(train), len(test))
        assert (r["mse"], r["mae"]) == pytest.approx(((error**2).mean(), error.abs().mean()), rel=1e-7)
        spread = ((test["y"] - test["y"].mean()) ** 2).sum()
        assert r["r2"] is None if test["y"].nunique() == 1 else r["r2"] == pytest.approx(1 - (error**2).sum() / spread, rel=1e-6, abs=1e-9)


def test_later_disasters_change_no_earlier_forecast(spark, case):
    _, facts, rows = case
    year = int(rows["year"].quantile(0.6))
    known = facts.where("year is not null")
    changed = known.withColumns({"y": F.when(F.col("year") > year, F.col("y") * 3 + 5).otherwise(F.col("y")), "state": F.when(F.col("year") > year, "ZZ").otherwise(F.col("state"))})
    before, after = ({r["year"]: [-1.0 if v is None else v for v in r] for r in forecast.backtest(f).where(F.col("year") <= year).collect()} for f in (known, changed))
    assert before.keys() == after.keys() and before
    for y, values in before.items():
        assert after[y] == pytest.approx(values, rel=1e-9)


def test_scenarios(spark, case):
    root, _, rows = case
    score = fit_by_hand(rows)
    got = {(r["state"], r["incidentType"]): r for r in forecast.scenario_costs(spark, root).collect()}
    states, kinds = rows["state"].unique(), rows["incidentType"].unique()
    assert len(got) == len(states) * len(kinds)
    for state in states:
        own = rows[rows["state"] == state]
        for kind in kinds:
            r = got[state, kind]
            assert r["disasters"] == (own["incidentType"] == kind).sum()
            assert r["predicted"] == pytest.approx(score(own.assign(incidentType=kind)).mean(), rel=1e-8)
