"""Pre-training queries that profile the panel and its features and evaluate the rule-based baselines."""

from pyspark.sql import DataFrame, SparkSession

from rebuy.learning.folds import describe_folds
from rebuy.learning.inputs import MODEL_INPUTS, standardize_folds
from rebuy.operators import baselines, profiling, segments, sketches
from rebuy.operators.features import build_customer_features
from rebuy.operators.panel import build_panel
from rebuy.queries import inputs
from rebuy.queries.features import repurchase_labels
from rebuy.schemas import FEATURES


def cutoff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count, repurchase rate and customer turnover at each cutoff."""
    return profiling.profile_cutoffs(
        build_customer_features(
            *inputs.load_lines_and_calendar(spark, data_dir), labelled=True
        )
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between consecutive cutoffs, with the repurchase rate of each transition."""
    lines, calendar = inputs.load_lines_and_calendar(spark, data_dir)
    cutoff_dates = [cutoff.day for cutoff in calendar.cutoffs]
    return segments.segment_transitions(build_panel(lines, calendar), cutoff_dates)


def baseline_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency rank and the predictions of the five baseline rules per customer and cutoff."""
    return baselines.apply_rules(inputs.panel(spark, data_dir))


def baseline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five baseline rules by mean macro-F1 across all cutoffs."""
    return baselines.baseline_summary(
        baselines.baseline_metrics(inputs.panel(spark, data_dir))
    )


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sizes, class weights and look-ahead row counts per expanding fold, with and without an embargo."""
    return describe_folds(repurchase_labels(spark, data_dir))


def standardized_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the 15 model inputs per fold, using only that fold's training statistics."""
    return standardize_folds(inputs.materialize_panel(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all candidate features and the label."""
    return profiling.compute_correlations(
        inputs.materialize_panel(spark, data_dir), [*FEATURES.names, "target"]
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each candidate feature at each cutoff."""
    return profiling.compute_feature_auc(inputs.panel(spark, data_dir), FEATURES.names)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's population stability index (PSI) relative to the first cutoff."""
    feature_cols = [name for name in MODEL_INPUTS if name != "cutoff_month"]
    return profiling.compute_feature_drift(
        inputs.materialize_panel(spark, data_dir), feature_cols
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the skewed feature distributions at each cutoff."""
    feature_cols = [name for name in FEATURES.names if name != "cutoff_month"]
    return sketches.estimate_feature_quantiles(
        inputs.panel(spark, data_dir), feature_cols
    )


def approx_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, invoices and products over a trailing 120-day window for each day."""
    return sketches.estimate_daily_window_counts(inputs.cleaned_lines(spark, data_dir))
