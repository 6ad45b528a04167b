"""The cleaning and feature jobs on a small hand-worked case.

The rows are made up for the test; they carry the dirt the jobs must handle:
a late-declared area, a padded lower-case state, an offset time, an
unreadable date, a `1` and a `maybe` flag, money with a thousands separator,
a row without a key, an undeclared disaster and two summaries of one disaster.
"""

import datetime as dt

import pytest

from reliefcost.plans import cleaning as L
from reliefcost.plans import transform as T

DECL = [
    # id, disasterNumber, state, declarationType, declarationDate, fyDeclared, incidentType,
    # incidentBeginDate, incidentEndDate, region, pa, ia, hm, tribal, designatedArea
    ("a", 1, "LA", "DR", "2020-03-03T00:00:00.000Z", 2020, "Flood", "2020-02-28T00:00:00.000Z", "2020-03-05T00:00:00.000Z", 6, "True", "False", "True", "False", "North"),
    ("b", 1, None, "DR", "2020-03-02T00:00:00.000Z", 2020, "Storm", "2020-02-27T00:00:00.000Z", "2020-03-04T00:00:00.000Z", 6, "True", "True", "True", "False", "North"),
    ("c", 2, " tx ", "EM", "2021-08-03T23:30:00.000-05:00", 2021, "Fire", "2021-08-03T12:00:00.000Z", None, 6, "TRUE", "False", "False", "False", None),
    ("d", 3, None, "DR", "bad", 2022, "Flood", "2022-01-10T00:00:00.000Z", "2022-01-08T00:00:00.000Z", 4, "true", "False", "maybe", "False", "South"),
    ("e", 4, "FL", "FM", "2022-05-01T00:00:00.000Z", 2022, "Fire", "2022-04-30T00:00:00.000Z", None, 4, "1", "False", "False", "False", "East"),
    ("f", None, "FL", "DR", "2022-06-01T00:00:00.000Z", 2022, "Fire", "2022-05-30T00:00:00.000Z", None, 4, "True", "False", "False", "False", "West"),
]
DECL_SCHEMA = (
    "id string, disasterNumber bigint, state string, declarationType string, declarationDate string, "
    "fyDeclared bigint, incidentType string, incidentBeginDate string, incidentEndDate string, region bigint, "
    "paProgramDeclared string, iaProgramDeclared string, hmProgramDeclared string, tribalRequest string, designatedArea string"
)
PA = [(1, 10, "100.5", 90.0), (1, None, "1,234", -10.0), (2, 11, "40", 30.0), (9, 12, "7", 7.0)]
PA_SCHEMA = "disasterNumber bigint, pwNumber bigint, projectAmount string, totalObligated double"
SUMM = [(1, "x", "1000", "2020-04-01"), (1, "x", "9999", "2020-05-01"), (3, "x", "NA", "2022-02-01")]
SUMM_SCHEMA = "disasterNumber bigint, stateName string, totalObligatedAmountPa string, paLoadDate string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    for name, rows, schema in (
        ("declarations", DECL, DECL_SCHEMA),
        ("public_assistance", PA, PA_SCHEMA),
        ("disaster_summaries", SUMM, SUMM_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_merged_table(spark, tables):
    rows = {r["disasterNumber"]: r for r in L.merged_table(spark, tables).collect()}
    assert sorted(rows) == [1, 2, 3]
    one, two, three = rows[1], rows[2], rows[3]
    assert (one.state, two.state, three.state) == ("LA", " tx ", None)
    assert one.declarationDate == dt.datetime(2020, 3, 2)
    assert two.declarationDate == dt.datetime(2021, 8, 4, 4, 30)
    assert three.declarationDate is None
    assert (one.incidentType, two.incidentType, three.incidentType) == ("Storm", "Fire", "Flood")
    assert one.incidentEndDate == dt.datetime(2020, 3, 5)
    assert two.incidentEndDate == dt.datetime(2021, 8, 3, 12)
    assert three.incidentEndDate == dt.datetime(2022, 1, 8)
    assert (one.iaProgramDeclared, two.iaProgramDeclared, three.iaProgramDeclared) == (True, False, False)
    assert (one.hmProgramDeclared, two.hmProgramDeclared, three.hmProgramDeclared) == (True, False, None)
    assert (one.numDesignatedAreas, two.numDesignatedAreas, three.numDesignatedAreas) == (2, 0, 1)
    assert (one.totalObligatedAmountPa, two.totalObligatedAmountPa, three.totalObligatedAmountPa) == (1000.0, 0.0, 0.0)
    assert (one.projectAmount, two.projectAmount, three.projectAmount) == (100.5, 40.0, 0.0)
    assert (one.totalObligated, two.totalObligated, three.totalObligated) == (80.0, 30.0, 0.0)
    assert (one.numProjects, two.numProjects, three.numProjects) == (1, 1, 0)


def test_feature_table(spark, tables):
    feats = T.features_with_key(L.merged_table(spark, tables))
    rows = {r["disasterNumber"]: r.asDict() for r in feats.collect()}
    assert "paProgramDeclared" not in feats.columns and "tribalRequest" not in feats.columns
    expected = {
        "state": (0, 2, 1),
        "declarationType": (0, 1, 0),
        "incidentType": (2, 0, 1),
        "iaProgramDeclared": (1, 0, 0),
        "hmProgramDeclared": (1, 0, 0),
        "declaration_month": (3, 8, 5.5),
        "declaration_quarter": (1, 3, 2),
        "declaration_year": (2020, 2021, 2020.5),
        "declaration_dayofweek": (0, 2, 1),
        "incident_duration_days": (7, 0, 0),
        "days_to_declaration": (4, 0, 2),
    }
    for col, values in expected.items():
        assert tuple(rows[k][col] for k in (1, 2, 3)) == values, col


def test_stage_counts(spark, tables):
    counts = {r["stage"]: r["rows"] for r in L.cleaning_stage_counts(spark, tables).collect()}
    assert counts == {
        "declarations_loaded": 6,
        "public_assistance_loaded": 4,
        "disaster_summaries_loaded": 3,
        "declarations_rolled": 4,
        "public_assistance_rolled": 3,
        "disaster_summaries_deduped": 2,
        "merged_joined": 4,
        "merged_valid": 3,
    }
