"""Properties that must hold whatever the data: partitioning, row counts, sums, symmetry."""

import os

import numpy as np
from pyspark.sql import functions as F

from reliefcost import presets as P
from reliefcost.plans import cleaning as L
from reliefcost.plans import explore as X
from reliefcost.sources.tables import load_raw_tables


def _rounded(df):
    return df.select(*[F.round(c, 4).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_merged_survives_repartitioning(spark, odd_dir):
    tables = load_raw_tables(spark, odd_dir)
    shuffled = {name: df.repartition(7, F.rand(seed=3)) for name, df in tables.items()}
    a, b = L.build_merged(tables), L.build_merged(shuffled)
    assert _rounded(a).exceptAll(_rounded(b)).count() == 0 and _rounded(b).exceptAll(_rounded(a)).count() == 0


def test_joins_keep_left_rows_and_keys_unique(spark, odd_dir):
    rolled = L.rollup_declarations(spark, odd_dir)
    joined = L.join_disaster_tables(spark, odd_dir)
    assert joined.count() == rolled.count()
    merged = L.merged_table(spark, odd_dir)
    assert merged.select(P.KEY).distinct().count() == merged.count()
    assert merged.where(~F.col(P.VALID_FLAG)).count() == 0


def test_histogram_counts_sum_to_values(spark, odd_dir):
    merged = L.merged_table(spark, odd_dir)
    hist = X.log_cost_histograms(spark, odd_dir).groupBy("column").agg(F.sum("count").alias("n")).toPandas()
    nonnull = merged.select(*[F.count(c).alias(c) for c in P.LOG_COLUMNS]).first().asDict()
    assert {r.column: r.n for r in hist.itertuples()} == nonnull
    raw = X.target_histogram(spark, odd_dir).groupBy("scale").agg(F.sum("count").alias("n")).collect()
    assert {r["n"] for r in raw} == {merged.where(F.col(P.TARGET).isNotNull()).count()}


def test_correlation_matrix_symmetric(spark, odd_dir):
    m = X.log_correlation_matrix(spark, odd_dir).toPandas().set_index(["col_a", "col_b"])
    for (a, b), row in m.iterrows():
        other = m.loc[(b, a)]
        assert row["pairs"] == other["pairs"]
        assert (row["r"] is None and other["r"] is None) or np.isclose(row["r"], other["r"], equal_nan=True)
    diag = [m.loc[(c, c), "r"] for c in {a for a, _ in m.index}]
    assert all(np.isnan(v) or np.isclose(v, 1.0) for v in diag)


def test_stage_counts_agree_with_tables(spark, odd_dir):
    counts = {r["stage"]: r["rows"] for r in L.cleaning_stage_counts(spark, odd_dir).collect()}
    raw = {n: spark.read.parquet(os.path.join(odd_dir, f"{n}.parquet")) for n in P.RAW_TABLES}
    assert counts["declarations_loaded"] == raw["declarations"].count()
    assert counts["declarations_rolled"] == raw["declarations"].where(F.col(P.KEY).isNotNull()).select(P.KEY).distinct().count()
    assert counts["disaster_summaries_deduped"] == raw["disaster_summaries"].select(P.KEY).distinct().count()
    assert counts["merged_joined"] == counts["declarations_rolled"]
    assert counts["merged_valid"] == L.merged_table(spark, odd_dir).count()


def test_results_do_not_depend_on_session_time_zone(spark, odd_dir):
    tables = load_raw_tables(spark, odd_dir)
    utc = _rounded(L.build_merged(tables)).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = _rounded(L.build_merged(load_raw_tables(spark, odd_dir))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(str, utc)) == sorted(map(str, local))
