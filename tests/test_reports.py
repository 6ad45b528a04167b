"""Overviews, the exploratory report and the feature steps against pandas on the same tables."""

import numpy as np
import pandas as pd
import pytest

from reliefcost import presets as P
from reliefcost.plans import cleaning, explore, raw_profile, transform


@pytest.fixture(scope="module")
def merged(spark, odd_dir):
    return cleaning.merged_table(spark, odd_dir)


def test_overviews(spark, odd_dir, merged):
    rows = [tuple(r) for r in explore.table_overview(spark, odd_dir).orderBy("position").collect()]
    assert rows == [(c, i, t, merged.count(), 27) for i, (c, t) in enumerate(merged.dtypes, start=1)]
    raw = {(r["dataset"], r["position"]): r for r in raw_profile.raw_table_overview(spark, odd_dir).collect()}
    for name in P.RAW_TABLES:
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        for i, (column, kind) in enumerate(table.dtypes, start=1):
            r = raw.pop((name, i))
            assert (r["column"], r["data_type"], r["rows"]) == (column, kind, table.count())
    assert not raw


def test_exploratory_report(spark, odd_dir, merged):
    m = merged.toPandas()
    report = explore.exploratory_report(spark, odd_dir).toPandas()
    assert not report.duplicated(["section", "column", "item", "statistic"]).any()
    value = report.set_index(["section", "column", "item", "statistic"])["value"]

    def one(section, column, statistic, item=None):
        found = report[(report.section == section) & (report.column == column) & (report.statistic == statistic)]
        return (found if item is None else found[found["item"] == item])["value"].item()

    target = m[P.TARGET]
    assert one("nulls", "declarationDate", "nulls") == m["declarationDate"].isna().sum()
    assert one("numeric", P.TARGET, "p50") == pytest.approx(target.median())
    assert one("target_box", P.TARGET, "q3") == pytest.approx(target.quantile(0.75))
    assert one("top_values", "state", "count", m["state"].value_counts().index[0]) == m["state"].value_counts().iloc[0]
    for section, bins in (("histogram", 60), ("log_histogram", 50)):
        counts = value[section, P.TARGET, :, "count"]
        assert len(counts) == bins and counts.sum() == len(m)
    kind = m.groupby("incidentType")[P.TARGET].median().idxmax()
    assert one("median_cost", "incidentType", "median_cost", kind) == pytest.approx(target[m["incidentType"] == kind].median())
    years = m.groupby(m["declarationDate"].dt.year)[P.TARGET].sum()
    for year, total in years.items():
        assert one("yearly_cost", P.TARGET, "total_cost", str(int(year))) == pytest.approx(total)
    x, y = (np.log1p(m[c].astype(float).clip(lower=0)) for c in ("numProjects", P.TARGET))
    assert one("log_trend", "numProjects", "slope") == pytest.approx(np.polyfit(x, y, 1)[0], rel=1e-6)
    assert one("target_correlation", "numProjects", "r") == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def test_feature_steps(spark, odd_dir):
    encoded = transform.encode_categories(spark, odd_dir).toPandas().set_index(P.KEY).sort_index()
    dates = transform.date_features(spark, odd_dir).toPandas().set_index(P.KEY).sort_index()
    want = pd.concat([encoded.drop(columns=[c for c in encoded if "Date" in c]), dates[list(transform.DATE_FEATURES)]], axis=1).astype(float)
    want = want.fillna(want.median())
    imputed = transform.impute_missing(spark, odd_dir)
    got = imputed.toPandas().set_index(P.KEY).sort_index().astype(float)
    pd.testing.assert_frame_equal(got[want.columns], want, check_names=False)
    kept = [c for c in want if want[c].nunique() > 1 and c not in P.ID_COLUMNS]
    pruned = transform.prune_low_value_columns(spark, odd_dir)
    assert pruned.columns == [c for c in imputed.columns if c in kept]
    # The whole job gives the same rows, whatever their order.
    for table in (pruned, transform.raw_to_features(spark, odd_dir)):
        rows = table.toPandas().astype(float)[kept]
        pd.testing.assert_frame_equal(
            rows.sort_values(kept, ignore_index=True).round(2), want[kept].sort_values(kept, ignore_index=True).round(2), check_names=False
        )
