"""Raw-table profiles against DuckDB and pandas over the same tables."""

import numpy as np
import pytest

from reliefcost.plans import raw_profile as R
from tests.conftest import duck

MONEY = "coalesce(CASE WHEN regexp_full_match({c}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({c} AS DOUBLE) END, 0)"


def test_project_totals_and_top(spark, sf001):
    con = duck(sf001)
    exp = con.sql(
        f"""SELECT disasterNumber, sum({MONEY.format(c='projectAmount')}) pa, sum(coalesce(CASE WHEN isnan(totalObligated) THEN NULL ELSE totalObligated END, 0)) tot,
                   count(pwNumber) n FROM public_assistance WHERE disasterNumber IS NOT NULL GROUP BY 1"""
    ).df().set_index("disasterNumber")
    from reliefcost.plans import cleaning as L

    got = L.project_cost_totals(spark, sf001).toPandas().set_index("disasterNumber")
    assert sorted(got.index) == sorted(exp.index)
    assert np.allclose(got.loc[exp.index, "projectAmount"], exp["pa"], rtol=1e-9)
    assert (got.loc[exp.index, "numProjects"] == exp["n"]).all()
    top = R.top_disasters_by_obligation(spark, sf001).toPandas()
    order = exp.sort_values(["tot"], ascending=False)
    order = sorted(exp.index, key=lambda k: (-exp.loc[k, "tot"], k))[:20]
    assert top.sort_values("rank")["disasterNumber"].tolist() == order


def test_damage_categories(spark, sf001):
    con = duck(sf001)
    exp = con.sql(
        f"""SELECT damageCategoryCode, count(*) n, sum({MONEY.format(c='projectAmount')}) s,
                   quantile_cont({MONEY.format(c='projectAmount')}, 0.5) m
            FROM public_assistance WHERE damageCategoryCode IS NOT NULL GROUP BY 1"""
    ).df().set_index("damageCategoryCode")
    got = R.damage_category_costs(spark, sf001).toPandas().set_index("damageCategoryCode")
    for k, row in exp.iterrows():
        assert got.loc[k, "projects"] == row["n"]
        assert got.loc[k, "total_amount"] == pytest.approx(row["s"], rel=1e-9)
        assert got.loc[k, "median_amount"] == pytest.approx(row["m"], rel=1e-12)


def test_orphans_and_conflicts(spark, data_root):
    import os

    root = os.path.join(data_root, "sf0.1")
    con = duck(root)
    exp = con.sql(
        """SELECT disasterNumber, count(*) r FROM public_assistance p WHERE disasterNumber IS NOT NULL
           AND disasterNumber NOT IN (SELECT disasterNumber FROM declarations WHERE disasterNumber IS NOT NULL) GROUP BY 1"""
    ).df().set_index("disasterNumber")
    got = R.orphan_project_disasters(spark, root).toPandas().set_index("disasterNumber")
    assert sorted(got.index) == sorted(exp.index)
    assert (got.loc[exp.index, "project_rows"] == exp["r"]).all()
    conf = R.summary_conflicts(spark, root).toPandas()
    exp_n = con.sql(
        """SELECT count(*) FROM (SELECT disasterNumber, count(DISTINCT (id, hash, lastRefresh, totalObligatedAmountPa,
           totalNumberIaApproved, totalAmountIhpApproved, totalAmountHaApproved, totalAmountOnaApproved,
           totalObligatedAmountCatAb, totalObligatedAmountCatC2g, totalObligatedAmountHmgp, paLoadDate, iaLoadDate)) d
           FROM disaster_summaries WHERE disasterNumber IS NOT NULL GROUP BY 1) WHERE d >= 2"""
    ).fetchall()[0][0]
    assert len(conf) == exp_n and exp_n > 0
    assert (conf["distinct_rows"] >= 2).all() and (conf["summary_rows"] >= conf["distinct_rows"]).all()


def test_coercion_and_nulls(spark, odd_dir):
    con = duck(odd_dir)
    got = R.coercion_failure_counts(spark, odd_dir).toPandas().set_index(["dataset", "column"])
    nonnull, bad = con.sql(
        f"""SELECT count(projectAmount), count(*) FILTER (WHERE projectAmount IS NOT NULL AND NOT
            (regexp_full_match(projectAmount, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') AND NOT isnan(TRY_CAST(projectAmount AS DOUBLE))))
            FROM public_assistance"""
    ).fetchall()[0]
    assert tuple(got.loc[("public_assistance", "projectAmount")]) == (nonnull, bad)
    flags = con.sql("SELECT count(paProgramDeclared), count(*) FILTER (WHERE lower(paProgramDeclared) NOT IN ('true', 'false')) FROM declarations").fetchall()[0]
    assert tuple(got.loc[("declarations", "paProgramDeclared")]) == flags
    nulls = R.raw_null_counts(spark, odd_dir).toPandas().set_index(["dataset", "column"])
    n_nan = con.sql("SELECT count(*) FILTER (WHERE federalShareObligated IS NULL OR isnan(federalShareObligated)) FROM public_assistance").fetchall()[0][0]
    assert nulls.loc[("public_assistance", "federalShareObligated"), "nulls"] == n_nan


def test_yearly_counts(spark, sf001):
    got = R.designations_per_year(spark, sf001).toPandas().set_index("year")
    con = duck(sf001)
    exp = con.sql(
        """SELECT year(CASE WHEN regexp_full_match(declarationDate, '\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:\\d{2})?)?')
                 THEN CASE WHEN regexp_matches(declarationDate, '(Z|[+-]\\d{2}:\\d{2})$') THEN TRY_CAST(declarationDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                 ELSE TRY_CAST(declarationDate AS TIMESTAMP) END END) y, count(*) n, count(DISTINCT disasterNumber) d
           FROM declarations GROUP BY 1 HAVING y IS NOT NULL"""
    ).df().set_index("y")
    assert sorted(got.index) == sorted(exp.index)
    assert (got.loc[exp.index, "designations"].values == exp["n"].values).all()
    assert (got.loc[exp.index, "disasters"].values == exp["d"].values).all()


def test_approx_distinct_within_bound(spark, sf001):
    got = R.approx_distinct_counts(spark, sf001).toPandas().set_index("column")["approx_distinct"]
    pdf = spark.read.parquet(f"{sf001}/public_assistance.parquet").toPandas()
    for c in pdf.columns:
        exact = pdf[c].dropna().nunique()
        assert abs(got[c] - exact) <= (1 if exact < 10 else 0.1 * exact), c


def _text(v):
    """A value as Spark renders it as text; pandas turns nullable integers into floats."""
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_declaration_conflicts_brute_force(spark, data_root, which):
    import os

    from reliefcost import presets as P
    from reliefcost.plans import cleaning as L

    root = os.path.join(data_root, which)
    got = R.declaration_attribute_conflicts(spark, root).toPandas()
    raw = spark.read.parquet(os.path.join(root, "declarations.parquet")).toPandas()
    raw = raw[raw["disasterNumber"].notna()]
    rolled = L.rollup_declarations(spark, root).toPandas().set_index("disasterNumber")
    expected = {}
    for c in P.ROLLUP_FIRST:
        vals = raw[c]
        if c in P.FLAG_COLUMNS:
            vals = vals.map(lambda v: {"true": "true", "false": "false"}.get(str(v).lower()) if v is not None else None)
        else:
            vals = vals.map(_text)
        frame = raw.assign(_v=vals).dropna(subset=["_v"])
        for k, part in frame.groupby("disasterNumber"):
            if part["_v"].nunique() >= 2:
                kept = rolled.loc[k, c]
                kept = str(kept).lower() if isinstance(kept, (bool, np.bool_)) else _text(kept)
                expected[(int(k), c)] = (part["_v"].nunique(), len(part), kept)
    actual = {(int(r.disasterNumber), r.column): (r.distinct_values, r.rows, r.kept) for r in got.itertuples()}
    assert actual == expected


def test_project_size_costs(spark, tmp_path):
    # Made-up projects: sizes and categories count as written, unreadable money as 0.
    rows = [("Large", "A", "5"), ("Large", "A", "$9"), ("Large", "A", "2"), ("Large", "A", "4"), ("large", "A", "7"), (None, "A", "1"), ("Small", None, "1")]
    projects = spark.createDataFrame(rows, "projectSize string, damageCategoryCode string, projectAmount string")
    projects.write.parquet(f"{tmp_path}/public_assistance.parquet")
    got = {tuple(r) for r in R.project_size_costs(spark, str(tmp_path)).collect()}
    assert got == {("Large", "A", 4, 3.0), ("large", "A", 1, 7.0)}
