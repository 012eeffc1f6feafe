"""Model input features and their standardization using training set statistics."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rebuy.learning.folds import PanelSizes, TrainingSet
from rebuy.operators.joins import join_literal
from rebuy.schemas import DATE, DOUBLE, FEATURES, PANEL_KEY, build_schema

# Panel features excluded from the models because they are nearly redundant with other features.
EXCLUDED_FEATURES = (
    "recency",
    "mean_quantity_per_invoice",
    "freq_last_60d",
    "spend_last_60d",
    "lifetime_days",
)
MODEL_INPUTS = tuple(name for name in FEATURES.names if name not in EXCLUDED_FEATURES)


@dataclass(frozen=True)
class ScalingStats:
    """Mean and population standard deviation per feature. Constant features use a deviation of 1 and scale to 0."""

    means: np.ndarray
    deviations: np.ndarray


def fit_scaling_stats(
    panel_df: DataFrame,
    training_sets: Iterable[TrainingSet],
    features: Sequence[str] = MODEL_INPUTS,
) -> dict[TrainingSet, ScalingStats]:
    """Compute scaling statistics for all training sets in one pass by pooling per-cutoff moments."""
    vectors_df = VectorAssembler(
        inputCols=list(features), outputCol="inputs"
    ).transform(panel_df)
    moments = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        F.col("inputs")
    )
    stats_by_cutoff = dict(vectors_df.groupBy("cutoff_date").agg(moments).collect())

    def pool_stats(training: TrainingSet) -> ScalingStats:
        stats = [
            stats_by_cutoff[cutoff]
            for cutoff in sorted(stats_by_cutoff)
            if cutoff <= training.last_cutoff
        ]
        counts, means, sample_variances, mins, maxs = map(np.array, zip(*stats))
        mean = counts @ means / counts.sum()
        stddev = np.sqrt(
            ((counts - 1) @ sample_variances + counts @ (means - mean) ** 2)
            / counts.sum()
        )
        is_constant = mins.min(axis=0) == maxs.max(axis=0)
        return ScalingStats(
            np.where(is_constant, mins[0], mean), np.where(is_constant, 1.0, stddev)
        )

    return {training: pool_stats(training) for training in training_sets}


def standardize_folds(
    panel_df: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Standardize each fold's training and test rows using that fold's training statistics."""
    folds = PanelSizes(panel_df).folds()
    scaling_stats = fit_scaling_stats(
        panel_df, [fold.training for fold in folds], features
    )
    cutoff_dates = {
        cutoff
        for fold in folds
        for cutoff in (fold.training.last_cutoff, fold.test_cutoff)
    }
    lookup_rows = [
        (
            cutoff,
            fold.test_cutoff,
            scaling_stats[fold.training].means,
            scaling_stats[fold.training].deviations,
        )
        for fold in folds
        for cutoff in cutoff_dates
        if cutoff <= fold.test_cutoff
    ]
    schema = build_schema(
        cutoff_date=DATE,
        test_cutoff=DATE,
        means=ArrayType(DOUBLE),
        deviations=ArrayType(DOUBLE),
    )
    scaled_columns = [
        (
            (F.col(name) - F.col("means")[feature_idx])
            / F.col("deviations")[feature_idx]
        ).alias(name)
        for feature_idx, name in enumerate(features)
    ]
    is_test = (F.col("cutoff_date") == F.col("test_cutoff")).alias("is_test")
    return join_literal(panel_df, lookup_rows, schema).select(
        "test_cutoff", *PANEL_KEY.names, is_test, "target", *scaled_columns
    )
