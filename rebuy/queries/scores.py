"""Queries that evaluate and apply scores from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.metrics import CONFUSION_COLUMNS, predicts_purchase
from rebuy.operators import (
    baselines,
    bootstrap,
    calibration,
    campaigns,
    evaluation,
    segments,
    sketches,
    thresholds,
)
from rebuy.operators.labels import with_target
from rebuy.operators.scores import get_latest_scores, build_scorecard
from rebuy.operators.thresholds import FOLD_KEY
from rebuy.queries import inputs
from rebuy.schemas import DECISION_METRICS, PANEL_KEY
from rebuy.sources.folders import materialize
from rebuy.sources.tables import read_table

# External models included as columns in the scorecard.
SCORECARD_MODELS = ("agency_v2", "crm grade", "Prévu-Net")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and the five decision metrics per model and cutoff at a threshold of 0.5."""
    metrics = evaluation.evaluate_decisions(
        inputs.score_history(spark, data_dir), FOLD_KEY, predicts_purchase()
    )
    return metrics.select(*FOLD_KEY, *CONFUSION_COLUMNS, *DECISION_METRICS.names)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model and cutoff."""
    return evaluation.roc_auc(inputs.score_history(spark, data_dir), FOLD_KEY)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics at all 91 candidate thresholds."""
    return thresholds.compute_threshold_curve(
        inputs.score_history(spark, data_dir), ["model"]
    )


def tuned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a threshold per model and cutoff on that model's earlier scores and labels."""
    fold_thresholds = thresholds.tune_on_earlier_cutoffs(
        inputs.score_history(spark, data_dir)
    )
    return fold_thresholds.withColumnRenamed("cutoff_date", "test_cutoff").drop(
        "train_cutoffs"
    )


def _tune_and_predict(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores = inputs.score_history(spark, data_dir)
    fold_thresholds = materialize(thresholds.tune_on_earlier_cutoffs(scores))
    return thresholds.apply_thresholds(scores, fold_thresholds), fold_thresholds


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each fold's tuned threshold to its scores and write the binary predictions."""
    predictions, _ = _tune_and_predict(spark, data_dir)
    return inputs.create_workspace(spark, data_dir).predictions.write(predictions)


def top_fraction_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, lift and recall for each cumulative score decile (top 10%, top 20% and so on)."""
    return evaluation.top_fraction_lift(inputs.score_history(spark, data_dir), FOLD_KEY)


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full walk-forward metrics table for external models."""
    return evaluation.fold_metrics(*_tune_and_predict(spark, data_dir))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each external model's metrics aggregated across folds, flagging the best model."""
    summary = evaluation.model_summary(fold_metrics(spark, data_dir))
    return inputs.create_workspace(spark, data_dir).model_summary.write(summary)


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed repurchase rates per probability bin."""
    return calibration.compute_reliability(inputs.score_history(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from each model's raw scores to observed repurchase rates."""
    return calibration.calibrate(inputs.score_history(spark, data_dir))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's overall AUC to within 0.002 in a single pass, without ranking."""
    return sketches.estimate_auc(inputs.score_history(spark, data_dir), ["model"])


def approx_top_fraction_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top-decile score threshold and the resulting lift per model and cutoff."""
    return sketches.estimate_top_fraction_threshold(
        inputs.score_history(spark, data_dir), FOLD_KEY
    )


def macro_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's macro-F1 to separate real differences from noise."""
    return bootstrap.macro_f1_intervals(inputs.score_history(spark, data_dir))


def _load_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_scores(read_table(spark, data_dir, "customer_scores"))


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest scores, labelled once the 90-day horizon has elapsed."""
    return with_target(
        _load_latest_scores(spark, data_dir), inputs.cleaned_lines(spark, data_dir)
    )


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one row per customer and cutoff with the label and a probability column for each model."""
    pivoted_scores = build_scorecard(
        _load_latest_scores(spark, data_dir), PANEL_KEY.names, SCORECARD_MODELS
    )
    labelled_scores = with_target(pivoted_scores, inputs.cleaned_lines(spark, data_dir))
    probability_cols = pivoted_scores.drop(*PANEL_KEY.names).columns
    scorecard = labelled_scores.select(
        *PANEL_KEY.names, F.col("target").alias("actual_target"), *probability_cols
    )
    return inputs.create_workspace(spark, data_dir).export(
        "customer_scorecard", scorecard
    )


def outside_score_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the best external model on each customer segment."""
    labelled_scores = materialize(label_scores(spark, data_dir)).filter(
        F.col("target").isNotNull()
    )
    return segments.best_model_segments(labelled_scores, inputs.panel(spark, data_dir))


def models_versus_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each external model with each baseline rule on the same customers and cutoffs."""
    return baselines.models_versus_baselines(
        _load_latest_scores(spark, data_dir), inputs.panel(spark, data_dir)
    )


def campaign_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 10% of customers by purchase probability per model and cutoff."""
    return campaigns.select_top_customers(
        read_table(spark, data_dir, "customer_scores")
    )


def campaign_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each budget to scored customers and segments by expected value (probability times value)."""
    budgets = campaigns.filter_valid_budgets(
        read_table(spark, data_dir, "campaign_budgets")
    )
    scores = read_table(spark, data_dir, "customer_scores")
    lines = inputs.cleaned_lines(spark, data_dir)
    customers = campaigns.compute_expected_values(
        scores, lines, {budget.cutoff_date for budget in budgets}
    )
    return campaigns.allocate_budgets(customers, budgets)
