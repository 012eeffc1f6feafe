"""Exact per-group evaluation metrics for any DataFrame with ``target`` and ``purchase_probability``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions import metrics
from rebuy.operators.ranking import ceil_percent_of, with_running_totals
from rebuy.operators.thresholds import FOLD_KEY
from rebuy.schemas import FOLD_METRICS

DECILES = tuple(range(10, 101, 10))


def evaluate_decisions(
    df: DataFrame, group_cols: Sequence[str], predicted: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute ``customers``, ``target_rate``, confusion counts, decision metrics and ``extra_aggs`` per group."""
    return (
        df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("customers"),
            F.avg("target").alias("target_rate"),
            *metrics.confusion_counts(predicted),
            *extra_aggs,
        )
        .withColumns(metrics.decision_metrics())
    )


def auc_from_score_counts() -> Column:
    """Build the AUC aggregate over one row per score, where ``negatives_before`` counts higher-scored negatives."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    discordant_pairs = F.sum(positives * (F.col("negatives_before") + negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return F.try_divide(total_pairs - discordant_pairs, total_pairs)


def roc_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str = "purchase_probability"
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact ``auc``. Ties count as 0.5; single-class groups get a null AUC."""
    score_counts = df.groupBy(*group_cols, score_col).agg(*metrics.class_counts())
    return (
        with_running_totals(
            score_counts,
            group_cols,
            [F.desc(score_col)],
            {"negatives": F.col("negatives")},
        )
        .groupBy(*group_cols)
        .agg(
            *_sum_columns("positives", "negatives"),
            auc_from_score_counts().alias("auc"),
        )
    )


def _rank_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collapse duplicate scored rows into counts and add running totals over the higher-ranked rows."""
    order_cols = ["purchase_probability", "customer_id", "target"]
    row_counts = scores.groupBy(*group_cols, *order_cols).agg(
        F.count("*").alias("rows")
    )
    negatives = F.col("rows") * (1 - F.col("target"))
    sum_exprs = {"rows": F.col("rows"), "negatives": negatives}
    ranked = with_running_totals(
        row_counts, group_cols, list(map(F.desc, order_cols)), sum_exprs
    )
    return ranked.withColumns(
        {"negatives": negatives, "positives": F.col("rows") - negatives}
    )


def _buyers_in_top(percent: int) -> Column:
    """Count buyers in the top ``percent`` of ``_rank_by_score`` output; the boundary may split duplicate rows."""
    remaining_rows = ceil_percent_of(F.col("rows_total"), percent) - F.col(
        "rows_before"
    )
    return F.sum(F.greatest(F.least("positives", remaining_rows), F.lit(0))).alias(
        f"buyers_top_{percent}"
    )


def _top_percent_metrics(percent: int) -> dict[str, Column]:
    top_buyers = F.col(f"buyers_top_{percent}")
    total_rows = F.col("rows")
    positives = F.col("positives")
    top_rows = ceil_percent_of(total_rows, percent)
    return {
        "top_percent": F.lit(percent),
        "top_rows": top_rows,
        "precision_top": top_buyers / top_rows,
        "lift_top": metrics.ratio_or_zero(
            top_buyers / top_rows, positives / total_rows
        ),
        "buyers_reached": metrics.ratio_or_zero(top_buyers, positives),
    }


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def top_fraction_lift(
    scores: DataFrame, group_cols: Sequence[str], percents: Sequence[int] = DECILES
) -> DataFrame:
    """Compute precision, lift and recall for the top-scored rows, per group and percentage.

    The row count is rounded up, and ties are broken by descending ``customer_id``.
    """
    structs = [
        F.struct(
            *(expr.alias(name) for name, expr in _top_percent_metrics(percent).items())
        )
        for percent in percents
    ]
    return (
        _rank_by_score(scores, group_cols)
        .groupBy(*group_cols)
        .agg(*_sum_columns("rows", "positives"), *map(_buyers_in_top, percents))
        .select(*group_cols, F.inline(F.array(*structs)))
    )


def compute_ranking_metrics(
    scores: DataFrame, group_cols: Sequence[str], percents: Sequence[int] = (10,)
) -> DataFrame:
    """Compute ``auc``, ``precision_top_<n>pct`` and ``lift_top_<n>pct`` per group from a single ranking."""
    top_metrics = [
        _top_percent_metrics(percent)[name].alias(f"{name}_{percent}pct")
        for percent in percents
        for name in ("precision_top", "lift_top")
    ]
    return (
        _rank_by_score(scores, group_cols)
        .groupBy(*group_cols, "purchase_probability")
        .agg(
            F.min("negatives_before").alias("negatives_before"),
            *_sum_columns("rows", "positives", "negatives"),
            *map(_buyers_in_top, percents),
        )
        .groupBy(*group_cols)
        .agg(
            auc_from_score_counts().alias("auc"),
            *_sum_columns("rows", "positives", *(f"buyers_top_{n}" for n in percents)),
        )
        .select(*group_cols, "auc", *top_metrics)
    )


def fold_metrics(predictions: DataFrame, tuned_thresholds: DataFrame) -> DataFrame:
    """Build the backtest table: training-set threshold tuning results and test metrics per model and test cutoff."""
    column_mapping = {
        "cutoff_date": "test_cutoff",
        "customers": "test_customers",
        "selected_threshold": "train_selected_threshold",
        "train_macro_f1": "train_macro_f1_at_threshold",
    }
    return (
        evaluate_decisions(predictions, FOLD_KEY, F.col("prediction") == 1)
        .join(compute_ranking_metrics(predictions, FOLD_KEY), FOLD_KEY)
        .join(tuned_thresholds, FOLD_KEY)
        .withColumnsRenamed(column_mapping)
        .select(*FOLD_METRICS.names)
    )


def with_rank(
    report: DataFrame, metric_col: str, *tie_breakers: Column | str
) -> DataFrame:
    """Sort and rank a small report by descending ``metric_col``, treating near-equal values as ties."""
    rank_window = Window.orderBy(F.desc(metric_col))
    exceeds_tolerance = (
        F.lag(metric_col).over(rank_window) - F.col(metric_col) > metrics.TIE_TOLERANCE
    )
    return (
        report.withColumn("steps_down", exceeds_tolerance)
        .withColumn("level", F.count_if("steps_down").over(rank_window))
        .withColumn(
            "place", F.row_number().over(Window.orderBy("level", *tie_breakers))
        )
        .drop("steps_down", "level")
        .orderBy("place")
    )


def model_summary(folds: DataFrame) -> DataFrame:
    """Compute unweighted means and sample standard deviations over each model's folds, best mean macro-F1 first."""
    mean_cols = (
        "balanced_accuracy",
        "recall_class_0",
        "recall_class_1",
        "lift_top_10pct",
    )
    summary = folds.groupBy("model").agg(
        F.count("test_cutoff").alias("folds"),
        F.avg("auc").alias("mean_auc"),
        F.stddev_samp("auc").alias("std_auc"),
        F.avg("macro_f1").alias("mean_macro_f1"),
        F.stddev_samp("macro_f1").alias("std_macro_f1"),
        *(F.avg(name).alias(f"mean_{name}") for name in mean_cols),
    )
    return (
        with_rank(summary, "mean_macro_f1", "model")
        .withColumn("is_best", F.col("place") == 1)
        .drop("place")
    )
