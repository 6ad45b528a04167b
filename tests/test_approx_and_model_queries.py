"""Approximate summaries within their rank bound; model queries consistent with each other."""

import numpy as np
import pytest

from reliefcost import presets as P
from reliefcost.plans import cleaning as L
from reliefcost.plans import explore as X
from reliefcost.plans import model as M
from reliefcost.plans import raw_profile as R


def _within_rank(values, q, p):
    """``q`` is an input value whose rank is within 1% of n of p * n.

    In small groups (n = 15, p = 0.5) no rank may be so near; then a neighbouring one will do.
    """
    vals = np.sort(np.asarray(values, dtype=float))
    n = len(vals)
    ranks = np.nonzero(vals == q)[0] + 1
    nearest = np.min(np.abs(np.arange(1, n + 1) - p * n))
    return len(ranks) > 0 and np.min(np.abs(ranks - p * n)) <= (0.01 * n if nearest <= 0.01 * n else 1) + 1e-9


def test_approx_describe_numeric(spark, sf001):
    merged = L.merged_table(spark, sf001).toPandas()
    got = X.approx_describe_numeric(spark, sf001).toPandas().set_index("column")
    for c in got.index:
        v = merged[c].dropna().astype(float)
        assert got.loc[c, "count"] == len(v)
        assert got.loc[c, "mean"] == pytest.approx(v.mean(), rel=1e-9)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _within_rank(v, got.loc[c, name], p), (c, name)


def test_approx_median_by_category(spark, sf001):
    merged = L.merged_table(spark, sf001).toPandas()
    got = X.approx_median_cost_by_category(spark, sf001).toPandas()
    for row in got.itertuples():
        col = merged[row.column]
        text = col.dropna().astype("Int64").astype(str) if row.column == "region" else col.dropna()
        idx = text[text == row.value].index
        vals = merged.loc[idx, P.TARGET]
        assert row.disasters == len(vals)
        assert _within_rank(vals, row.median_cost, 0.5), (row.column, row.value)


def test_approx_amount_quantiles_per_disaster(spark, sf001):
    got = R.approx_disaster_amount_quantiles(spark, sf001).toPandas().set_index("disasterNumber")
    raw = spark.read.parquet(f"{sf001}/public_assistance.parquet").toPandas()
    raw = raw[raw["disasterNumber"].notna()]

    import re

    plain = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
    raw["amt"] = raw["projectAmount"].map(lambda v: float(v) if v is not None and plain.match(v) and not np.isnan(float(v)) else 0.0)
    for k, part in raw.groupby("disasterNumber"):
        assert got.loc[k, "projects"] == len(part)
        assert _within_rank(part["amt"], got.loc[k, "p50"], 0.5) and _within_rank(part["amt"], got.loc[k, "p90"], 0.9), k


def test_model_queries_agree(spark, sf001):
    preds = M.cost_model_predictions(spark, sf001).toPandas()
    ev = M.cost_model_evaluation(spark, sf001).first()
    assert (preds["disasterNumber"] % 4 == 0).all()
    assert ev["test_rows"] == len(preds)
    err = preds["actual"] - preds["predicted"]
    assert ev["mse"] == pytest.approx((err**2).mean(), rel=1e-9)
    assert ev["mae"] == pytest.approx(err.abs().mean(), rel=1e-9)
    fit = M.cost_model_fit(spark, sf001).toPandas()
    assert fit["term"].iloc[0] == "intercept"
    assert not set(P.TARGET_PARTS) & set(fit["term"])
