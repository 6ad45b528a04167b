"""The distributed least-squares fit against NumPy's minimum-norm solution."""

import numpy as np
import pandas as pd
import pytest

from reliefcost.operators.model import fit_ols, regression_metrics


def test_full_rank_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3)) * [1, 1e6, 0.01]
    y = 2 + x @ [0.5, 3e-6, 40] + rng.normal(scale=0.1, size=500)
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(y=y)
    model = fit_ols(spark.createDataFrame(pdf).repartition(5), ["a", "b", "c"], "y")
    xm = x.mean(0)
    beta = np.linalg.lstsq(x - xm, y - y.mean(), rcond=None)[0]
    assert [model.coefficients[k] for k in "abc"] == pytest.approx(beta, rel=1e-9)
    assert model.intercept == pytest.approx(y.mean() - xm @ beta, rel=1e-9)


def test_rank_deficient_takes_minimum_norm(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=200)
    pdf = pd.DataFrame({"a": a, "a2": a, "k": 7.0, "y": 1 + 4 * a})
    model = fit_ols(spark.createDataFrame(pdf).repartition(3), ["a", "a2", "k"], "y")
    assert model.coefficients["a"] == pytest.approx(2.0, rel=1e-9)
    assert model.coefficients["a2"] == pytest.approx(2.0, rel=1e-9)
    assert model.coefficients["k"] == pytest.approx(0.0, abs=1e-9)
    assert model.intercept == pytest.approx(1.0, rel=1e-9)


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0)], "actual double, predicted double")
    row = regression_metrics(df).first()
    assert row["test_rows"] == 3
    assert row["mse"] == pytest.approx((0.25 + 0 + 1) / 3)
    assert row["mae"] == pytest.approx(1.5 / 3)
    assert row["r2"] == pytest.approx(1 - 1.25 / 2)
    same = spark.createDataFrame([(1.0, 1.5), (1.0, 2.0)], "actual double, predicted double")
    assert regression_metrics(same).first()["r2"] is None
