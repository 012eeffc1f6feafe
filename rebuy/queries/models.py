"""Queries that fit models: experiment stages and supplementary analyses."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.clock import HORIZON_DAYS
from rebuy.learning import backtest, clusters, forecast, logistic
from rebuy.learning.folds import PanelSizes
from rebuy.learning.learners import BoostingLearner, ForestLearner, Learner, Logistic
from rebuy.learning.models import model_name, score
from rebuy.operators.panel import build_current_features
from rebuy.plans import experiment, exports, modelling, reports, serving
from rebuy.plans.ingest import merge_changes
from rebuy.plans.panel import refresh_panel, stored_panel
from rebuy.plans.workspace import InsufficientHistoryError, Settings
from rebuy.queries import inputs
from rebuy.schemas import FEATURES, LABELLED_SCORES, PROMOTION
from rebuy.sources.tables import create_literal_df, read_table


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the workbooks, save the best model and all reports, and return the model summary."""
    return experiment.run_experiment(inputs.get_workbook_workspace(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three classifiers on the stored panel, save the best model and return the fold metrics."""
    return modelling.run_backtest(inputs.get_shop_workspace(spark, data_dir))


def final_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and save the best model from the backtest, then reload it and score the full panel."""
    workspace = inputs.get_shop_workspace(spark, data_dir)
    model = modelling.refit_winner(workspace)
    scored = score(model, stored_panel(workspace)).withColumn(
        "model", F.lit(model_name(model))
    )
    return scored.select(*LABELLED_SCORES.names)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return metrics for the five rule-based marketing baselines at each cutoff of the stored panel."""
    return reports.report_baselines(inputs.get_shop_workspace(spark, data_dir))


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature importances of the saved best model."""
    return reports.report_importance(inputs.get_shop_workspace(spark, data_dir))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-segment metrics for the best model's out-of-time predictions."""
    return reports.report_segments(inputs.get_shop_workspace(spark, data_dir))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline, feature importance and segment reports and return their summary metrics."""
    return reports.run_reports(inputs.get_shop_workspace(spark, data_dir))


def export_outputs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the lines and panel, merge invoice changes, backtest, then export all outputs; return control totals."""
    workspace = inputs.create_workspace(spark, data_dir)
    paths = {
        name: f"{folder or workspace.folder + '/exports'}/{name}"
        for name in exports.OUTPUTS
    }
    stored_panel(workspace)
    exports.export_outputs(
        workspace, {name: paths[name] for name in ("cleaned_lines", "panel")}
    )
    merge_changes(workspace, read_table(spark, data_dir, "invoice_changes"))
    refresh_panel(workspace)
    modelling.run_backtest(workspace)
    exports.export_outputs(workspace, paths)
    return reduce(
        DataFrame.unionByName,
        [exports.describe_export(spark, *export) for export in paths.items()],
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a random forest, merge invoice changes and promote the best of three challengers if it scores higher."""
    workspace = inputs.create_workspace(spark, data_dir)
    try:
        serving.bootstrap_serving_model(workspace)
        merge_changes(workspace, read_table(spark, data_dir, "invoice_changes"))
        refresh_panel(workspace)
        return serving.retrain_and_promote(workspace)
    except InsufficientHistoryError:
        return create_literal_df(spark, [], PROMOTION)


def _compute_walk_forward_scores(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    panel = inputs.materialize_panel(spark, data_dir)
    return backtest.backtest(
        panel, PanelSizes(panel).fittable_folds(), [learner]
    ).predictions


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward probabilities and predictions from the class-balanced logistic regression."""
    return _compute_walk_forward_scores(spark, data_dir, Logistic())


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward probabilities and predictions from the class-balanced random forest."""
    return _compute_walk_forward_scores(spark, data_dir, ForestLearner())


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward probabilities and predictions from the gradient-boosted trees."""
    return _compute_walk_forward_scores(spark, data_dir, BoostingLearner())


def embargoed_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest without look-ahead bias: each fold trains only on labels complete as of its test cutoff."""
    workspace = inputs.create_workspace(
        spark, data_dir, Settings(embargo_days=HORIZON_DAYS)
    )
    return modelling.evaluate_learners(
        workspace, inputs.materialize_panel(spark, data_dir)
    )


def lookahead_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the logistic regression's look-ahead bias when training label windows extend past the test cutoff."""
    return backtest.measure_lookahead_bias(inputs.materialize_panel(spark, data_dir))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three classifiers on the latest month-end, training on labels available as of that date."""
    report, _ = modelling.run_holdout(
        inputs.create_workspace(spark, data_dir),
        inputs.materialize_panel(spark, data_dir),
    )
    return report


def score_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each active customer's purchase probability for the next 90 days."""
    lines = inputs.cleaned_lines(spark, data_dir)
    panel = inputs.materialize_panel(spark, data_dir)
    return modelling.run_forecast(
        inputs.create_workspace(spark, data_dir), lines, panel
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each active customer's logistic regression score."""
    current_features = build_current_features(inputs.cleaned_lines(spark, data_dir))
    return forecast.explain_scores(
        inputs.materialize_panel(spark, data_dir), current_features
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's odds ratio from a logistic regression fitted on the full panel."""
    return logistic.odds_ratios(inputs.materialize_panel(spark, data_dir))


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five least useful of the twenty logistic regression features by backward elimination."""
    return logistic.eliminate_features(
        inputs.materialize_panel(spark, data_dir), FEATURES.names
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest depth and leaf size settings on the out-of-time holdout."""
    return backtest.tune_forest(inputs.materialize_panel(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current customers into four segments by recency, frequency and monetary value."""
    return clusters.cluster_by_rfm(
        build_current_features(inputs.cleaned_lines(spark, data_dir))
    )
