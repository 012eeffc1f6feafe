"""Check that every query expressible in SQL matches its reference SQL on the sample and edge-case tables."""

import pytest

from rebuy.queries import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    models,
    profiles,
    profiles_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    ingest.clean_invoice_lines: ingest_sql.CLEANED_LINES,
    ingest.cleaning_audit: ingest_sql.CLEANING_AUDIT,
    ingest.derive_legacy_measures: ingest_sql.LEGACY_MEASURES,
    ingest.merge_invoice_changes: ingest_sql.MERGED_LINES,
    features.cutoff_calendar: features_sql.CUTOFF_CALENDAR,
    features.feature_panel: features_sql.FEATURE_PANEL,
    features.legacy_feature_panel: features_sql.LEGACY_FEATURE_PANEL,
    features.refresh_panel: features_sql.REFRESHED_PANEL,
    features.rfm_features: features_sql.RFM_FEATURES,
    features.basket_features: features_sql.BASKET_FEATURES,
    features.tenure_features: features_sql.TENURE_FEATURES,
    features.purchase_gaps: features_sql.PURCHASE_GAPS,
    features.purchase_cadence: features_sql.PURCHASE_CADENCE,
    features.trailing_activity: features_sql.TRAILING_ACTIVITY,
    features.customer_returns: features_sql.CUSTOMER_RETURNS,
    features.customer_segments: features_sql.CUSTOMER_SEGMENTS,
    features.repurchase_labels: features_sql.REPURCHASE_LABELS,
    features.label_conflicts: features_sql.LABEL_CONFLICTS,
    features.horizon_labels: features_sql.HORIZON_LABELS,
    features.repurchase_survival: features_sql.REPURCHASE_SURVIVAL,
    features.cohort_repeat_rates: features_sql.COHORT_REPEAT_RATES,
    features.planned_snapshots: features_sql.PLANNED_SNAPSHOTS,
    features.current_features: features_sql.CURRENT_FEATURES,
    features.weekly_rfm_panel: features_sql.WEEKLY_RFM_PANEL,
    features.request_time_features: features_sql.REQUEST_TIME_FEATURES,
    profiles.cutoff_profile: profiles_sql.CUTOFF_PROFILE,
    profiles.segment_transitions: profiles_sql.SEGMENT_TRANSITIONS,
    profiles.baseline_rules: profiles_sql.BASELINE_RULES,
    profiles.baseline_summary: profiles_sql.BASELINE_SUMMARY,
    profiles.walk_forward_folds: profiles_sql.WALK_FORWARD_FOLDS,
    profiles.standardized_inputs: profiles_sql.STANDARDIZED_INPUTS,
    profiles.feature_correlations: profiles_sql.FEATURE_CORRELATIONS,
    profiles.feature_auc: profiles_sql.FEATURE_AUC,
    profiles.feature_drift: profiles_sql.FEATURE_DRIFT,
    scores.binary_metrics: scores_sql.BINARY_METRICS,
    scores.roc_auc: scores_sql.ROC_AUC,
    scores.threshold_curve: scores_sql.THRESHOLD_CURVE,
    scores.tuned_thresholds: scores_sql.TUNED_THRESHOLDS,
    scores.threshold_predictions: scores_sql.THRESHOLD_PREDICTIONS,
    scores.top_fraction_lift: scores_sql.TOP_FRACTION_LIFT,
    scores.fold_metrics: scores_sql.FOLD_METRICS,
    scores.model_summary: scores_sql.MODEL_SUMMARY,
    scores.score_reliability: scores_sql.SCORE_RELIABILITY,
    scores.label_scores: scores_sql.LABELLED_SCORES,
    scores.customer_scorecard: scores_sql.CUSTOMER_SCORECARD,
    scores.outside_score_segments: scores_sql.OUTSIDE_SCORE_SEGMENTS,
    scores.models_versus_baselines: scores_sql.MODELS_VERSUS_BASELINES,
    scores.campaign_target_list: scores_sql.CAMPAIGN_TARGET_LIST,
    models.baseline_comparison: profiles_sql.BASELINE_METRICS,
    streams.stream_clean_lines: ingest_sql.CLEANED_LINES,
    streams.stream_customer_state: streams_sql.CUSTOMER_STATE,
    streams.stream_month_end_rfm: streams_sql.MONTH_END_RFM,
    streams.stream_lapse_alerts: streams_sql.LAPSE_ALERTS,
    streams.stream_score_conversions: streams_sql.SCORE_CONVERSIONS,
    streams.stream_score_monitor: streams_sql.SCORE_MONITOR,
    streams.stream_invoice_upserts: ingest_sql.MERGED_LINES,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_many_partitions(
    spark, odd_dir, many_slices, query
):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
