"""Queries against their reference SQL, run in DuckDB over the same raw tables."""

import os

import numpy as np
import pytest

from reliefcost.plans import cleaning as L
from reliefcost.plans import costs as K
from reliefcost.plans import explore as X
from reliefcost.plans import ingestion as I
from reliefcost.plans import planning as N
from reliefcost.plans import raw_profile as R
from reliefcost.plans import transform as T
from tests.conftest import duck

CASES = {
    "rollup_declarations": (L.rollup_declarations, L.ROLLUP_DECLARATIONS_SQL),
    "dedupe_disaster_summaries": (L.dedupe_disaster_summaries, L.DEDUPE_DISASTER_SUMMARIES_SQL),
    "join_disaster_tables": (L.join_disaster_tables, L.JOIN_DISASTER_TABLES_SQL),
    "repair_merged_gaps": (L.repair_merged_gaps, L.REPAIR_MERGED_GAPS_SQL),
    "validate_merged": (L.validate_merged, L.MERGED_DISASTERS_SQL),
    "median_cost_by_incident_type": (L.median_cost_by_incident_type, L.MEDIAN_COST_BY_INCIDENT_TYPE_SQL),
    "project_cost_totals": (L.project_cost_totals, L.PROJECT_COST_TOTALS_SQL),
    "disasters_per_year": (X.disasters_per_year, X.DISASTERS_PER_YEAR_SQL),
    "target_zero_null_counts": (X.target_zero_null_counts, X.TARGET_ZERO_NULL_COUNTS_SQL),
    "yearly_cost_stats": (X.yearly_cost_stats, X.YEARLY_COST_STATS_SQL),
    "null_counts": (X.null_counts, X.NULL_COUNTS_SQL),
    "preview_rows": (X.preview_rows, X.PREVIEW_ROWS_SQL),
    "imputation_medians": (T.imputation_medians, T.IMPUTATION_MEDIANS_SQL),
    "feature_recommendations": (X.feature_recommendations, X.FEATURE_RECOMMENDATIONS_SQL),
    "pair_plot_table": (X.pair_plot_table, X.PAIR_PLOT_TABLE_SQL),
    "target_histogram": (X.target_histogram, X.TARGET_HISTOGRAM_SQL),
    "log_cost_histograms": (X.log_cost_histograms, X.LOG_COST_HISTOGRAMS_SQL),
    "project_amount_histograms": (R.project_amount_histograms, R.PROJECT_AMOUNT_HISTOGRAMS_SQL),
    "cleaning_stage_counts": (L.cleaning_stage_counts, L.CLEANING_STAGE_COUNTS_SQL),
    "encode_categories": (T.encode_categories, T.ENCODE_CATEGORIES_SQL),
    "target_outliers": (X.target_outliers, X.TARGET_OUTLIERS_SQL),
    "log_correlation_matrix": (X.log_correlation_matrix, X.LOG_CORRELATION_MATRIX_SQL),
    "top_target_correlations": (X.top_target_correlations, X.TOP_TARGET_CORRELATIONS_SQL),
    "date_features": (T.date_features, T.DATE_FEATURES_SQL),
    "category_code_dictionary": (T.category_code_dictionary, T.CATEGORY_CODE_DICTIONARY_SQL),
    "summary_conflicts": (R.summary_conflicts, R.SUMMARY_CONFLICTS_SQL),
    "coercion_failure_counts": (R.coercion_failure_counts, R.COERCION_FAILURE_COUNTS_SQL),
    "missing_report": (X.missing_report, X.MISSING_REPORT_SQL),
    "log_cost_values": (X.log_cost_values, X.LOG_COST_VALUES_SQL),
    "project_amount_profile": (R.project_amount_profile, R.PROJECT_AMOUNT_PROFILE_SQL),
    "project_top_values": (R.project_top_values, R.PROJECT_TOP_VALUES_SQL),
    "upsert_project_versions": (I.upsert_project_versions, I.LATEST_PROJECT_VERSIONS_SQL),
    "upsert_declaration_versions": (I.upsert_declaration_versions, I.LATEST_DECLARATION_VERSIONS_SQL),
    "describe_numeric": (X.describe_numeric, X.DESCRIBE_NUMERIC_SQL),
    "top_category_values": (X.top_category_values, X.TOP_CATEGORY_VALUES_SQL),
    "median_cost_by_category": (X.median_cost_by_category, X.MEDIAN_COST_BY_CATEGORY_SQL),
    "high_skew_columns": (X.high_skew_columns, X.HIGH_SKEW_COLUMNS_SQL),
    "low_variance_columns": (X.low_variance_columns, X.LOW_VARIANCE_COLUMNS_SQL),
    "log_trend_fits": (X.log_trend_fits, X.LOG_TREND_FITS_SQL),
    "target_box_stats": (X.target_box_stats, X.TARGET_BOX_STATS_SQL),
    "hm_median_pivot": (X.hm_median_pivot, X.HM_MEDIAN_PIVOT_SQL),
    "damage_category_costs": (R.damage_category_costs, R.DAMAGE_CATEGORY_COSTS_SQL),
    "designations_per_year": (R.designations_per_year, R.DESIGNATIONS_PER_YEAR_SQL),
    "yearly_project_obligations": (R.yearly_project_obligations, R.YEARLY_PROJECT_OBLIGATIONS_SQL),
    "county_recovery_costs": (K.county_recovery_costs, K.COUNTY_RECOVERY_COSTS_SQL),
    "reconcile_disaster_costs": (K.reconcile_disaster_costs, K.RECONCILE_DISASTER_COSTS_SQL),
    "cost_development": (K.cost_development, K.COST_DEVELOPMENT_SQL),
    "repeated_project_work": (K.repeated_project_work, K.REPEATED_PROJECT_WORK_SQL),
    "county_disaster_days": (N.county_disaster_days, N.COUNTY_DISASTER_DAYS_SQL),
    "orphan_project_disasters": (R.orphan_project_disasters, R.ORPHAN_PROJECT_DISASTERS_SQL),
    "top_disasters_by_obligation": (R.top_disasters_by_obligation, R.TOP_DISASTERS_BY_OBLIGATION_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, which, name):
    root = os.path.join(data_root, which)
    fn, sql = CASES[name]
    got = fn(spark, root).toPandas()
    ref = duck(root).sql(sql).df()
    assert list(got.columns) == list(ref.columns)
    assert len(got) == len(ref)
    key = list(got.columns)
    pairs = {"value", "col_b", "category", "bin"} & set(got.columns)
    pairs |= {"countyCode", "year"} & set(got.columns[1:2])
    two_part = got.columns[0] in ("column", "col_a", "dataset", "scale", "section", "stateCode", "disasterNumber") and (pairs or got.columns[0] in ("dataset", "section"))
    order = key[:2] if two_part or name == "pair_plot_table" else key[:1]
    order = key[:5] if name == "repeated_project_work" else order
    got = got.sort_values(order, na_position="first").reset_index(drop=True)
    ref = ref.sort_values(order, na_position="first").reset_index(drop=True)
    for c in key:
        a, b = got[c], ref[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, equal_nan=True), c
        elif a.dtype.kind == "M" or b.dtype.kind == "M":
            assert ((a == b) | (a.isna() & b.isna())).all(), c
        else:
            assert (a.astype(str) == b.astype(str)).all(), c
