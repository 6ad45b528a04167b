"""Physical plans: no Python in the hot path, pushed-down scans, partial aggregation."""

import contextlib
import io

from reliefcost.plans import cleaning as L
from reliefcost.plans import explore as X
from reliefcost.plans import raw_profile as R
from reliefcost.sources.tables import load_raw_tables


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cleaning_runs_without_python(spark, sf001):
    plan = _plan(L.build_merged(load_raw_tables(spark, sf001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_project_scan_prunes_columns(spark, sf001):
    plan = _plan(L.project_cost_totals(spark, sf001))
    assert "ReadSchema: struct<disasterNumber:bigint,pwNumber:bigint,projectAmount:string,federalShareObligated:double,totalObligated:double,mitigationAmount:double>" in plan
    assert "PushedFilters: [IsNotNull(disasterNumber)]" in plan
    # The money sums are aggregated partially before the shuffle.
    assert "partial_sum" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = _plan(R.top_disasters_by_obligation(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    plan = _plan(X.top_category_values(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_merged_plan_shuffles_once_per_raw_table(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(L.build_merged(load_raw_tables(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Three keyed reductions shuffle on disasterNumber; both joins and the
    # validation reuse that partitioning instead of shuffling again.
    assert plan.count("Arguments: hashpartitioning(disasterNumber") == 3
    assert plan.count("Arguments: hashpartitioning(") == 3
    assert "Arguments: SinglePartition" not in plan


def test_stage_counts_read_raw_columns_once(spark, sf001, monkeypatch):
    written = []
    keep = L.materialize
    monkeypatch.setattr(L, "materialize", lambda df, *parts: written.append(_plan(df)) or keep(df, *parts))
    rest = _plan(L.cleaning_stage_counts(spark, sf001))
    for name in ("declarations", "public_assistance", "disaster_summaries"):
        assert sum(plan.count(f"{name}.parquet]") for plan in written) == 1
        scans = rest.split(f"{name}.parquet]")[1:]
        assert len(scans) == 1 and scans[0].split("ReadSchema: ")[1].startswith("struct<>")
