"""Feature jobs: a hand-worked table, and laws on the generated ones."""

import datetime as dt

from reliefcost.plans import cleaning as L
from reliefcost.plans import transform as T


def _merged(spark, sf001, rows):
    """Made-up merged rows: what a row does not name is null."""
    schema = L.merged_table(spark, sf001).schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_features_of_a_hand_worked_table(spark, sf001):
    rows = [
        dict(disasterNumber=1, declarationDate=dt.datetime(2020, 3, 2, 12), incidentBeginDate=dt.datetime(2020, 3, 1, 13),
             incidentEndDate=dt.datetime(2020, 3, 4, 13), state=" tx ", incidentType="Flood", totalNumberIaApproved=10.0, iaProgramDeclared=True),
        dict(disasterNumber=2, declarationDate=dt.datetime(2021, 12, 5), incidentBeginDate=dt.datetime(2021, 12, 25),
             incidentEndDate=dt.datetime(2021, 12, 24), state="AL", incidentType="fire", totalNumberIaApproved=40.0, iaProgramDeclared=False),
        dict(disasterNumber=3, declarationDate=dt.datetime(2022, 8, 10), incidentBeginDate=dt.datetime(2022, 8, 1),
             incidentEndDate=dt.datetime(2022, 8, 1), state=None, incidentType="Flood"),
    ]
    got = T.features_with_key(_merged(spark, sf001, rows)).toPandas().sort_values("disasterNumber")
    expected = {
        "declaration_month": [3, 12, 8],
        "declaration_quarter": [1, 4, 3],
        "declaration_year": [2020, 2021, 2022],
        "declaration_dayofweek": [0, 6, 2],  # Monday, Sunday, Wednesday
        "incident_duration_days": [3, 0, 0],  # an end before the begin counts as 0
        "days_to_declaration": [0, 0, 9],  # 23 hours are no whole day
        "state": [2, 0, 1],  # AL, NAN, TX
        "incidentType": [1, 0, 1],  # FIRE, FLOOD
        "totalNumberIaApproved": [10.0, 40.0, 25.0],  # the median fills the gap
        "iaProgramDeclared": [1, 0, 0],
    }
    for column, values in expected.items():
        assert got[column].tolist() == values, column
    # All other columns hold one value at most and are dropped.
    assert set(got.columns) == {"disasterNumber", *expected}


def test_feature_job_writes_csv(spark, sf001):
    out = T.build_disaster_features(spark, sf001)
    direct = T.features_with_key(L.merged_table(spark, sf001)).drop("disasterNumber")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in direct.schema]
    assert out.exceptAll(direct).count() == 0 and direct.exceptAll(out).count() == 0
    assert "paProgramDeclared" not in out.columns


def test_dictionary_and_medians(spark, sf001):
    d = T.category_code_dictionary(spark, sf001).toPandas()
    for c, part in d.groupby("column"):
        assert sorted(part["code"]) == list(range(len(part)))
        assert part.sort_values("code")["category"].tolist() == sorted(part["category"])
    consts = T.constant_columns(spark, sf001).toPandas()
    assert "paProgramDeclared" in set(consts["column"])
    med = T.imputation_medians(spark, sf001).toPandas()
    assert (med["nulls"] > 0).all()


def test_keep_columns_for_joining_back(spark, sf001):
    merged = L.merged_table(spark, sf001)
    with_key = T.build_features(merged, keep=["disasterNumber", "declarationDate"])
    plain = T.build_features(merged)
    assert with_key.columns[:2] == ["disasterNumber", "declarationDate"]
    assert with_key.columns[2:] == plain.columns
    assert with_key.drop("disasterNumber", "declarationDate").exceptAll(plain).count() == 0
    assert with_key.select("disasterNumber").distinct().count() == merged.count()


def test_corr_lower_triangle(spark, sf001):
    from reliefcost.operators.relations import corr_matrix

    m = L.merged_table(spark, sf001)
    cols = ["totalObligated", "projectAmount", "numProjects"]
    lower = corr_matrix(m, cols, lower_only=True).toPandas()
    assert sorted(zip(lower.col_a, lower.col_b)) == sorted(
        [("projectAmount", "totalObligated"), ("numProjects", "totalObligated"), ("numProjects", "projectAmount")]
    )


def test_constant_columns_same_before_and_after_imputation(spark, data_root):
    import os

    from reliefcost.operators import features as Fe

    for which in ("sf0.01", "odd"):
        encoded = T.encoded_table(L.merged_table(spark, os.path.join(data_root, which)))
        after = sorted(Fe.constant_columns(T.handle_missing(encoded)))
        before = sorted(Fe.constant_from_stats(Fe.column_stats_row(encoded)))
        assert before == after, which
