"""Distributed exact quantiles against NumPy's linear interpolation."""

import numpy as np
import pandas as pd
import pytest

from reliefcost import session
from reliefcost.operators.quantiles import approx_quantile_columns, exact_quantile_columns


def _frame(spark, n_hot=25_000, seed=7):
    rng = np.random.default_rng(seed)
    hot = rng.lognormal(10, 2, n_hot)
    hot[: n_hot // 5] = 0.0  # many ties, like costs filled with zero
    rows = [("hot", float(v)) for v in hot]
    rows += [("small", float(v)) for v in [1, 2, 4, 10]]
    rows += [("one", 3.5), ("nulls", None), ("nan", float("nan")), ("nan", 2.0), ("even", 1.0), ("even", 3.0)]
    rows += [("neg", float(v)) for v in rng.normal(-50, 10, 999)]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["g", "v"])).repartition(6)


def _expected(values, p):
    vals = np.array([v for v in values if v is not None and not np.isnan(v)])
    return None if len(vals) == 0 else float(np.quantile(vals, p))


@pytest.mark.parametrize("p", [0.25, 0.5, 0.75, 0.9])
def test_exact_quantiles_match_numpy(spark, p):
    df = _frame(spark)
    got = {r["g"]: r["q"] for r in exact_quantile_columns(df, "v", {"q": p}, ["g"]).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        exp = _expected(part["v"].tolist(), p)
        if exp is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(exp, rel=1e-12, abs=1e-9), g


def test_global_quantiles_and_extras(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 10]] + [(None,)], "v double")
    row = exact_quantile_columns(df, "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, extra={"rows": __import__("pyspark.sql.functions", fromlist=["count"]).count("*")}).first()
    assert (row["p25"], row["p50"], row["p75"], row["n"], row["rows"]) == (1.75, 3.0, 5.5, 4, 5)


def test_approx_quantiles_within_rank_bound(spark):
    df = _frame(spark)
    got = {r["g"]: r for r in approx_quantile_columns(df, "v", {"p50": 0.5, "p90": 0.9}, ["g"], accuracy=1000).collect()}
    vals = np.sort(df.where("g = 'hot'").toPandas()["v"].to_numpy())
    n = len(vals)
    for name, p in (("p50", 0.5), ("p90", 0.9)):
        q = got["hot"][name]
        ranks = np.nonzero(vals == q)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 10, 11, 101, 2501, 30_000])
def test_one_rule_for_groups_of_every_size(spark, n):
    values = np.random.default_rng(n).permutation(n).astype(float) ** 2
    df = spark.createDataFrame(pd.DataFrame({"v": values})).repartition(3)
    levels = {f"p{i}": p for i, p in enumerate([0.0, 0.01, 0.25, 0.5, 0.75, 0.9, 1.0])}
    row = exact_quantile_columns(df, "v", levels).first()
    for name, p in levels.items():
        assert row[name] == pytest.approx(np.quantile(values, p), rel=1e-12, abs=1e-9), (n, p)


def test_null_group_and_more_groups_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    df = spark.createDataFrame([(None, 1.0), (None, 4.0), ("a", 3.0), ("b", None)], "g string, v double")
    got = {r["g"]: (r["n"], r["q"]) for r in exact_quantile_columns(df, "v", {"q": 0.5}, ["g"]).collect()}
    assert got == {None: (2, 2.5), "a": (1, 3.0), "b": (0, None)}


def test_data_rows_stay_where_they_are(spark, tmp_path):
    """With planned broadcasts off, the data still meets its brackets without a shuffle before the count."""
    _frame(spark).write.parquet(str(tmp_path / "values"))
    data = spark.read.parquet(str(tmp_path / "values"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = exact_quantile_columns(data, "v", {"q": 0.5}, ["g"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    below = "\n".join(lines[join + 1 :])
    assert "hashpartitioning" not in below
