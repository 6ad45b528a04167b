"""Profile and relation jobs against pandas computations on the same merged table."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reliefcost import presets as P
from reliefcost.operators import profile as Pr
from reliefcost.operators import relations as R
from reliefcost.plans import cleaning as L
from reliefcost.plans import explore as X


@pytest.fixture(scope="module")
def merged(spark, sf001):
    return L.merged_table(spark, sf001).toPandas()


def _num(m):
    return [c for c in m.columns if m[c].dtype.kind in "if" and m[c].dtype != bool]


def _log(s):
    return np.log1p(s.astype(float).clip(lower=0))


def test_median_cost_by_incident_type(spark, sf001, merged):
    got = L.median_cost_by(L.merged_table(spark, sf001), "incidentType").toPandas().set_index("incidentType")
    exp = merged.groupby("incidentType")[P.TARGET].agg(["median", "size"])
    assert sorted(got.index) == sorted(exp.index)
    for k, row in exp.iterrows():
        assert got.loc[k, "disasters"] == row["size"]
        assert got.loc[k, "median_cost"] == pytest.approx(row["median"], rel=1e-12)


def test_describe_numeric(spark, sf001, merged):
    got = X.describe_numeric(spark, sf001).toPandas().set_index("column")
    cols = _num(merged)
    assert sorted(got.index) == sorted(cols) and len(cols) == 17
    d = merged[cols].astype(float).describe().T
    for c in cols:
        for a, b in (("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"), ("p50", "50%"), ("p75", "75%"), ("max", "max")):
            assert got.loc[c, a] == pytest.approx(d.loc[c, b], rel=1e-9, abs=1e-9), (c, a)


def test_null_counts_and_missing(spark, sf001, merged):
    got = X.null_counts(spark, sf001).toPandas().set_index("column")["nulls"]
    exp = merged.isnull().sum()
    assert got.to_dict() == exp.to_dict()
    rep = X.missing_report(spark, sf001).toPandas()
    exp_rep = exp[exp > 0].sort_values(ascending=False)
    assert set(rep["column"]) == set(exp_rep.index)
    assert list(rep.sort_values("rank")["nulls"]) == sorted(exp_rep.tolist(), reverse=True)


def test_top_category_values(spark, sf001, merged):
    got = X.top_category_values(spark, sf001).toPandas()
    for c in P.PROFILE_CATEGORIES:
        vc = merged[c].dropna()
        vc = (vc.astype("Int64").astype(str) if c == "region" else vc).value_counts()
        exp = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        part = got[got.column == c].sort_values("rank")
        assert list(zip(part["value"], part["count"])) == exp


def test_box_stats_and_outliers(spark, sf001, merged):
    row = X.target_box_stats(spark, sf001).first()
    v = merged[P.TARGET].dropna().to_numpy(float)
    q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    lw = min(v[v >= q1 - 1.5 * iqr].min(), q1)
    uw = max(v[v <= q3 + 1.5 * iqr].max(), q3)
    assert (row["q1"], row["median"], row["q3"]) == pytest.approx((q1, med, q3), rel=1e-12)
    assert (row["lower_whisker"], row["upper_whisker"]) == pytest.approx((lw, uw), rel=1e-12)
    assert (row["outliers_low"], row["outliers_high"], row["count"]) == ((v < lw).sum(), (v > uw).sum(), len(v))
    outl = X.target_outliers(spark, sf001).toPandas()
    assert len(outl) == (v < lw).sum() + (v > uw).sum()


def test_histograms(spark, sf001, merged):
    got = X.target_histogram(spark, sf001).toPandas()
    for scale, vals in (("raw", merged[P.TARGET].astype(float)), ("log", _log(merged[P.TARGET]))):
        counts, edges = np.histogram(vals.dropna(), bins=60)
        part = got[got.scale == scale].sort_values("bin")
        assert part["count"].tolist() == counts.tolist()
        assert np.allclose(part["lower"], edges[:-1]) and np.allclose(part["upper"], edges[1:])
    logs = X.log_cost_histograms(spark, sf001).toPandas()
    for c in P.LOG_COLUMNS:
        counts, _ = np.histogram(_log(merged[c]).dropna(), bins=50)
        assert logs[logs.column == c].sort_values("bin")["count"].tolist() == counts.tolist(), c


def test_skew_and_variance(spark, sf001, merged):
    cols = _num(merged)
    skew = merged[cols].astype(float).skew()
    got = X.high_skew_columns(spark, sf001).toPandas().set_index("column")["skew"]
    exp = skew[skew.abs() > 1]
    assert sorted(got.index) == sorted(exp.index)
    for c in exp.index:
        assert got[c] == pytest.approx(exp[c], rel=1e-9)
    std = merged[cols].astype(float).std()
    low = X.low_variance_columns(spark, sf001).toPandas()
    assert sorted(low["column"]) == sorted(std[std < 1].index)


def test_correlations(spark, sf001, merged):
    cols = _num(merged)
    logs = merged[cols].apply(_log)
    exp = logs.corr()
    got = X.log_correlation_matrix(spark, sf001).toPandas()
    assert len(got) == len(cols) ** 2
    for r in got.itertuples():
        e = exp.loc[r.col_a, r.col_b]
        if np.isnan(e) or logs[r.col_a].nunique() < 2 or logs[r.col_b].nunique() < 2:
            assert r.r is None or np.isnan(r.r)
        else:
            assert r.r == pytest.approx(e, rel=1e-9, abs=1e-12), (r.col_a, r.col_b)
    top = X.top_target_correlations(spark, sf001).toPandas().sort_values("rank")
    t = exp[P.TARGET].drop(P.TARGET).abs()
    order = sorted(t.index, key=lambda c: (np.isnan(t[c]), -np.nan_to_num(t[c]), c))[:15]
    assert top["column"].tolist() == order


def test_category_medians_and_pivot(spark, sf001, merged):
    got = X.median_cost_by_category(spark, sf001).toPandas()
    for c in P.MEDIAN_CATEGORIES:
        key = merged[c].dropna().astype("Int64").astype(str) if c == "region" else merged[c]
        med = merged.assign(_k=key).dropna(subset=["_k"]).groupby("_k")[P.TARGET].median()
        exp = sorted(med.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        part = got[got.column == c].sort_values("rank")
        assert part["value"].tolist() == [k for k, _ in exp]
        assert np.allclose(part["median_cost"], [v for _, v in exp], rtol=1e-12)
    piv = X.hm_median_pivot(spark, sf001).toPandas().sort_values("rank")
    sub = merged.dropna(subset=["incidentType", "hmProgramDeclared"])
    m = sub.groupby(["incidentType", "hmProgramDeclared"])[P.TARGET].median().unstack()
    for flag in (False, True):
        if flag not in m.columns:
            m[flag] = np.nan
    order = sorted(m.index, key=lambda k: (np.isnan(m.loc[k, True]), -np.nan_to_num(m.loc[k, True]), k))[:15]
    assert piv["incidentType"].tolist() == order


def test_yearly_and_trends(spark, sf001, merged):
    got = X.yearly_cost_stats(spark, sf001).toPandas().set_index("year")
    yr = merged.dropna(subset=["declarationDate"]).groupby(merged["declarationDate"].dt.year)[P.TARGET]
    exp = yr.agg(["median", "sum", "count"])
    for y, row in exp.iterrows():
        assert got.loc[y, "median_cost"] == pytest.approx(row["median"], rel=1e-12)
        assert got.loc[y, "total_cost"] == pytest.approx(row["sum"], rel=1e-9)
        assert got.loc[y, "disasters"] == row["count"]
    fits = X.log_trend_fits(spark, sf001).toPandas().set_index("feature")
    y = _log(merged[P.TARGET])
    for f in P.TREND_FEATURES:
        x = _log(merged[f])
        ok = x.notna() & y.notna()
        slope, icpt = np.polyfit(x[ok], y[ok], 1)
        assert fits.loc[f, "pairs"] == ok.sum()
        assert fits.loc[f, "slope"] == pytest.approx(slope, rel=1e-7, abs=1e-9)
        assert fits.loc[f, "intercept"] == pytest.approx(icpt, rel=1e-7, abs=1e-9)


def test_pair_table_and_density(spark, sf001, merged):
    pairs = X.pair_plot_table(spark, sf001).toPandas()
    assert "ObligatedAmtPa" in set(pairs["column"])
    dens = X.density_curves(spark, sf001).toPandas()
    for label, part in pairs.groupby("column"):
        v = part["value"].to_numpy(float)
        if len(v) < 2 or v.std(ddof=1) == 0:
            continue
        h = v.std(ddof=1) * len(v) ** (-0.2)
        grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        exp = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
        got = dens[dens.column == label].sort_values("point")
        assert np.allclose(got["x"], grid) and np.allclose(got["density"], exp, rtol=1e-9)


def test_density_of_wide_gaps_and_many_values(spark):
    rng = np.random.default_rng(2)
    values = {"gap": np.r_[rng.normal(0, 0.01, 3000), 25.0], "two": np.array([1.0, 2.0]), "same": np.ones(5), "many": rng.gamma(2, 3, 20_000)}
    rows = pd.DataFrame([(k, float(v)) for k, vs in values.items() for v in vs], columns=["column", "value"])
    found = Pr.density_curves(spark.createDataFrame(rows), 50).toPandas()
    assert set(found["column"]) == {"gap", "two", "many"}
    for name, part in found.groupby("column"):
        v, part = values[name], part.sort_values("point")
        h = v.std(ddof=1) * len(v) ** (-0.2)
        z = (np.linspace(v.min() - 3 * h, v.max() + 3 * h, 50)[:, None] - v[None, :]) / h
        exact = np.exp(-0.5 * z * z).mean(axis=1) / (h * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(part["density"], exact, rtol=1e-9, atol=1e-280)


def test_correlations_over_complete_pairs(spark):
    rng = np.random.default_rng(4)
    table = pd.DataFrame(rng.normal(1e6, 1, (3000, 4)), columns=list("abcd"))
    table["b"] += table["a"]
    table["year"] = 2000.0 + np.arange(3000) % 2 * 1e-3
    table = table.mask(rng.random(table.shape) < 0.3).assign(none=np.nan, one=7.0)
    table.loc[table["c"].notna(), "d"] = 3.0  # constant where c is known
    rows = spark.createDataFrame(table.astype(object).where(table.notna(), None).values.tolist(), ", ".join(f"{c} double" for c in table)).repartition(7)
    found = R.corr_matrix(rows, table.columns, transform=F.col).toPandas().set_index(["col_a", "col_b"])
    for a in table:
        for b in table:
            both = table[[a, b]].dropna().to_numpy()
            pairs, r = found.loc[(a, b)]
            assert pairs == len(both)
            if len(both) < 2 or (both.min(0) == both.max(0)).any():
                assert np.isnan(r)
            else:
                assert r == pytest.approx(np.corrcoef(both[:, 0], both[:, -1])[0, 1], abs=1e-9)
    some = R.correlations_with(rows, "a", list("abc"), transform=F.col).toPandas().set_index("col_b")
    assert list(some.index) == ["b", "c"] and some.loc["b", "r"] == pytest.approx(found.loc[("a", "b"), "r"], abs=1e-9)


def test_describe_all(spark, sf001, merged):
    got = X.describe_all(spark, sf001).toPandas().set_index("column")
    assert list(got.index) == list(merged.columns)
    for c in merged.columns:
        s = merged[c].dropna()
        row = got.loc[c]
        assert row["count"] == len(s), c
        kind = merged[c].dtype.kind
        if kind in "O" or merged[c].dtype == bool:
            text = s.map(lambda v: ("true" if v else "false") if isinstance(v, (bool, np.bool_)) else str(v))
            vc = text.value_counts()
            top = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            assert (row["unique"], row["top"], row["freq"]) == (len(vc), top[0], top[1]), c
            assert np.isnan(row["mean"]) or row["mean"] is None
        elif kind == "M":
            us = (s - pd.Timestamp("1970-01-01")) // pd.Timedelta(microseconds=1)
            us = us.astype(float)
            assert row["mean"] == pytest.approx(us.mean(), rel=1e-12)
            assert (row["min"], row["max"]) == (us.min(), us.max())
            assert row["p50"] == pytest.approx(np.quantile(us, 0.5), rel=1e-12)
            assert row["std"] is None or np.isnan(row["std"])
        else:
            v = s.astype(float)
            assert row["mean"] == pytest.approx(v.mean(), rel=1e-9)
            assert row["p75"] == pytest.approx(np.quantile(v, 0.75), rel=1e-12)
            assert row["std"] == pytest.approx(v.std(), rel=1e-9)


def test_box_stats_without_values(spark):
    from reliefcost.operators.profile import box_stats

    rows = box_stats(spark.createDataFrame([(None,)], "v double"), "v").collect()
    assert len(rows) == 1 and rows[0]["count"] == 0 and rows[0]["median"] is None and rows[0]["outliers_low"] == 0
