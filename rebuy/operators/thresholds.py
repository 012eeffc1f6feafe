"""Tune decision thresholds in a single pass over the scores.

Scores are bucketed by how many of the 91 candidate thresholds they meet. The resulting histogram has at
most 92 rows per group, is additive across cutoffs or micro-batches, and gives exact confusion counts at
every threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions import metrics
from rebuy.functions.lines import total
from rebuy.operators.joins import lookup_join

FOLD_KEY = ["model", "cutoff_date"]


def build_threshold_histogram(
    scores: DataFrame, by: Sequence[Column | str]
) -> DataFrame:
    """Count ``positives`` and ``negatives`` by group and number of thresholds ``reached``."""
    thresholds_reached = metrics.count_thresholds_reached(F.col("purchase_probability"))
    return scores.groupBy(*by, thresholds_reached.alias("reached")).agg(
        *metrics.class_counts()
    )


def histogram_confusion_aggregates(predicted: Column) -> list[Column]:
    """Return aggregate expressions that compute confusion counts from histogram rows."""
    cells = (
        (predicted, "positives"),
        (predicted, "negatives"),
        (~predicted, "positives"),
        (~predicted, "negatives"),
    )
    return [
        total(F.when(condition, F.col(count_col))).alias(name)
        for name, (condition, count_col) in zip(metrics.CONFUSION_COLUMNS, cells)
    ]


def compute_confusion_curve(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group, ``grid_index`` and ``threshold``."""
    grid_index = F.col("grid_index")
    return (
        histogram.withColumn(
            "grid_index", F.explode(F.sequence(F.lit(0), F.lit(metrics.GRID_STEPS)))
        )
        .groupBy(*by, "grid_index")
        .agg(
            metrics.grid_threshold(grid_index).alias("threshold"),
            *histogram_confusion_aggregates(F.col("reached") > grid_index)
        )
    )


def compute_threshold_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and decision metrics at every candidate threshold."""
    return compute_confusion_curve(
        build_threshold_histogram(scores, by), by
    ).withColumns(metrics.decision_metrics())


def select_best_thresholds(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the lowest threshold that maximizes macro-F1 per group, along with its macro-F1 and row count."""
    return (
        curve.withColumn("macro_f1", metrics.macro_f1())
        .withColumn("highest", F.max("macro_f1").over(Window.partitionBy(*by)))
        .filter(F.col("macro_f1") >= F.col("highest") - metrics.TIE_TOLERANCE)
        .groupBy(*by)
        .agg(
            F.max(sum(map(F.col, metrics.CONFUSION_COLUMNS))).alias("scored_rows"),
            F.min("threshold").alias("best_threshold"),
            F.min_by("macro_f1", "threshold").alias("best_macro_f1"),
        )
    )


def _rename_tuning_columns(best_thresholds: DataFrame) -> DataFrame:
    return best_thresholds.withColumnsRenamed(
        {
            "scored_rows": "train_customers",
            "best_threshold": "selected_threshold",
            "best_macro_f1": "train_macro_f1",
        }
    )


def tune_thresholds(training_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's tuned ``selected_threshold``, with its ``train_macro_f1`` and ``train_customers``."""
    return tune_on_histogram(build_threshold_histogram(training_scores, by), by)


def tune_on_histogram(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``tune_thresholds``, but use a histogram precomputed by ``build_threshold_histogram``."""
    return _rename_tuning_columns(
        select_best_thresholds(compute_confusion_curve(histogram, by), by)
    )


def tune_on_earlier_cutoffs(scores: DataFrame) -> DataFrame:
    """Tune each model's threshold per cutoff on the ``train_cutoffs`` preceding cutoffs, skipping its first cutoff."""
    cutoff_window = Window.partitionBy("model", "grid_index").orderBy("cutoff_date")
    preceding_cutoffs = cutoff_window.rowsBetween(Window.unboundedPreceding, -1)
    training_curves = (
        compute_confusion_curve(build_threshold_histogram(scores, FOLD_KEY), FOLD_KEY)
        .withColumns(
            {
                name: F.sum(name).over(preceding_cutoffs)
                for name in metrics.CONFUSION_COLUMNS
            }
        )
        .withColumn("train_cutoffs", F.count("*").over(preceding_cutoffs))
        .filter(F.col("train_cutoffs") > 0)
    )
    return _rename_tuning_columns(
        select_best_thresholds(training_curves, [*FOLD_KEY, "train_cutoffs"])
    )


def apply_thresholds(
    scores: DataFrame, thresholds: DataFrame, by: Sequence[str] = tuple(FOLD_KEY)
) -> DataFrame:
    """Add ``selected_threshold`` and a 0/1 ``prediction``, dropping scores that have no tuned threshold."""
    joined = lookup_join(
        scores, thresholds.select(*by, "selected_threshold"), by, "inner"
    )
    prediction = metrics.predicts_purchase(F.col("selected_threshold")).cast("int")
    return joined.select(
        *scores.columns, "selected_threshold", prediction.alias("prediction")
    )
