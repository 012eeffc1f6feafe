"""Classification metrics as expressions over the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
DEFAULT_THRESHOLD = 0.5
# Metric values within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-12

# The candidate decision thresholds: 91 evenly spaced values from 0.05 to 0.95.
GRID_LOW = 0.05
GRID_HIGH = 0.95
GRID_STEPS = 90
_GRID_STEP = (GRID_HIGH - GRID_LOW) / GRID_STEPS


def predicts_purchase(threshold: float | Column = DEFAULT_THRESHOLD) -> Column:
    """Check whether ``purchase_probability`` is at or above the threshold."""
    return F.col("purchase_probability") >= threshold


def confusion_aggregates(predicted: Column) -> list[Column]:
    """Return the four confusion matrix aggregates for a boolean prediction against ``target``."""
    actual = F.col("target") == 1
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return list(map(F.count_if, conditions))


def confusion_counts(predicted: Column) -> list[Column]:
    """Return ``confusion_aggregates`` aliased as ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        agg.alias(name)
        for name, agg in zip(CONFUSION_COLUMNS, confusion_aggregates(predicted))
    ]


def class_counts() -> list[Column]:
    """Return aggregates that count the positive and negative labels in ``target``."""
    target = F.col("target")
    return [
        F.count_if(target == 1).alias("positives"),
        F.count_if(target == 0).alias("negatives"),
    ]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _mean_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce((left + right) / 2, left, right)


def _class_f1(true_positives: Column, errors: Column) -> Column:
    return F.try_divide(2 * true_positives, 2 * true_positives + errors)


def positive_class_f1() -> Column:
    """Return the F1 score of class 1, or 0 if it is undefined."""
    return F.coalesce(_class_f1(F.col("tp"), F.col("fp") + F.col("fn")), F.lit(0.0))


def macro_f1(counts: Sequence[Column] | None = None) -> Column:
    """Return the mean F1 score over the classes present in the labels or predictions."""
    tp, fp, fn, tn = counts or map(F.col, CONFUSION_COLUMNS)
    return _mean_ignoring_nulls(_class_f1(tp, fp + fn), _class_f1(tn, fp + fn))


def decision_metrics() -> dict[str, Column]:
    """Return the five metrics used to compare models, rules and segments."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return {
        "macro_f1": macro_f1(),
        "balanced_accuracy": _mean_ignoring_nulls(
            F.try_divide(tp, tp + fn), F.try_divide(tn, tn + fp)
        ),
        "recall_class_0": ratio_or_zero(tn, tn + fp),
        "recall_class_1": ratio_or_zero(tp, tp + fn),
        "precision_class_1": ratio_or_zero(tp, tp + fp),
    }


def grid_threshold(index: Column) -> Column:
    """Return the candidate threshold at ``index``. Values are unrounded, so many fall just below a multiple of 0.01."""
    return F.when(index == GRID_STEPS, GRID_HIGH).otherwise(
        index * _GRID_STEP + GRID_LOW
    )


def count_thresholds_reached(probability: Column) -> Column:
    """Count the candidate thresholds at or below a probability (0 to 91)."""
    nearest_index = F.floor((probability - GRID_LOW) / _GRID_STEP + 0.5)
    nearest_index = F.least(F.greatest(nearest_index, F.lit(0)), F.lit(GRID_STEPS))
    return (
        nearest_index + (probability >= grid_threshold(nearest_index)).cast("int")
    ).cast("int")
