"""Class-balanced logistic regression with an L2 penalty, solved to its unique optimum.

The objective is the weighted sum of log losses plus half the sum of squared coefficients. A wholesale
account makes the monetary features almost collinear, so gradient methods need hundreds of passes over the
panel for each fit. Newton's method needs about ten, and any number of fits can share a pass: tasks sum
each fit's loss, gradient and Hessian over their partitions, and Spark aggregates these small matrices.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.learning.folds import PanelSizes, TrainingSet
from rebuy.learning.inputs import MODEL_INPUTS, ScalingStats, fit_scaling_stats
from rebuy.learning.models import LogisticModel
from rebuy.schemas import DOUBLE, INT, STRING, build_schema
from rebuy.session import pickle_modules_by_value
from rebuy.sources.tables import create_literal_df

MAX_PASSES = 100
# Newton's method converges quadratically, so a step this small leaves an error of about 1e-10.
STEP_TOLERANCE = 1e-5
# Convergence threshold for the predicted relative loss reduction from another step.
LOSS_TOLERANCE = 1e-10
# Relative loss increase tolerated as floating-point rounding error.
_LOSS_NOISE = 1e-12

pickle_modules_by_value(__name__)


@dataclass
class _Fit:
    """Optimizer state for one fit. ``terms`` holds one coefficient per feature, followed by the intercept."""

    training: TrainingSet
    free: np.ndarray
    terms: np.ndarray
    loss: float = np.inf
    step: np.ndarray | None = None
    hessian: np.ndarray | None = None
    converged: bool = False
    loss_only: bool = False

    @classmethod
    def start(cls, training: TrainingSet, features: Sequence[str]) -> "_Fit":
        return cls(
            training,
            np.ones(len(features) + 1, dtype=bool),
            np.zeros(len(features) + 1),
        )

    def without(self, feature_idx: int) -> "_Fit":
        """Return a fit with one more coefficient fixed at 0, warm-started at the optimum predicted by the Hessian."""
        free_mask = self.free & (np.arange(len(self.free)) != feature_idx)
        coefs = np.where(free_mask, self.terms, 0.0)
        adjustments = np.linalg.solve(
            self.hessian[np.ix_(free_mask, free_mask)],
            self.hessian[free_mask, feature_idx],
        )
        coefs[free_mask] += adjustments * self.terms[feature_idx]
        return _Fit(self.training, free_mask, coefs, loss_only=True)

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the sums at the current coefficients, or backtrack by half if the loss increased."""
        size = len(self.terms)
        penalty_mask = np.arange(size) < size - 1
        loss = sums[0] + np.sum(self.terms[penalty_mask] ** 2) / 2
        if not np.isfinite(loss):
            raise ValueError("The model inputs hold infinite or undefined values.")
        if loss > self.loss * (1 + _LOSS_NOISE):
            self.step /= 2
            self.terms = self.terms - self.step
            return
        gradient = sums[1 : size + 1] + self.terms * penalty_mask
        self.hessian = sums[size + 1 :].reshape(size, size) + np.diag(penalty_mask)
        self.step = np.zeros(size)
        self.step[self.free] = -np.linalg.solve(
            self.hessian[np.ix_(self.free, self.free)], gradient[self.free]
        )
        self.loss, self.terms = loss, self.terms + self.step
        loss_converged = -gradient @ self.step < LOSS_TOLERANCE * loss
        self.converged = loss_converged and (
            self.loss_only or np.abs(self.step).max() < STEP_TOLERANCE
        )


def _compute_batch_sums(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Return the weighted loss, gradient and Hessian at ``coefs``, flattened. ``design`` has one column per sample."""
    margin = coefs @ design
    softplus = np.logaddexp(0, margin)
    probability = np.exp(margin - softplus)
    weighted_design = design * np.sqrt(weights * probability * (1 - probability))
    loss = weights @ (softplus - labels * margin)
    gradient = design @ (weights * (probability - labels))
    return np.concatenate(
        [[loss], gradient, (weighted_design @ weighted_design.T).ravel()]
    )


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch], problems: list[tuple]
) -> Iterator[pa.RecordBatch]:
    """Sum each fit's loss, gradient and Hessian over one partition, concatenating the results in fit order."""
    totals = 0.0
    for batch in batches:
        cutoff_date, target, *features = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        values = np.array([*features, np.ones(len(batch))], dtype=float)
        sums = []
        for last_cutoff, class_weights, means, stddevs, coefs_per_fit in problems:
            train_mask = cutoff_date <= np.datetime64(last_cutoff)
            design, labels = values.compress(train_mask, axis=1), target[train_mask]
            design[:-1] -= means[:, None]
            design[:-1] /= stddevs[:, None]
            sums += [
                _compute_batch_sums(
                    design, labels, np.take(class_weights, labels), coefs
                )
                for coefs in coefs_per_fit
            ]
        totals = totals + np.concatenate(sums)
    if np.ndim(totals):
        yield pa.record_batch({"position": np.arange(len(totals)), "value": totals})


def _minimize(
    panel_df: DataFrame,
    features: Sequence[str],
    scaling_stats: dict[TrainingSet, ScalingStats],
    fits: Sequence[_Fit],
) -> None:
    """Run all fits to convergence, with one pass over the panel per iteration."""
    input_df = panel_df.select("cutoff_date", "target", *features)
    for _ in range(MAX_PASSES):
        pending = [fit for fit in fits if not fit.converged]
        if not pending:
            return
        problems = [
            (
                training.last_cutoff,
                [training.class_weight(0), training.class_weight(1)],
                scaling_stats[training].means,
                scaling_stats[training].deviations,
                [fit.terms for fit in fit_group],
            )
            for training, fit_group in groupby(pending, key=lambda fit: fit.training)
        ]
        partial_sums_df = input_df.mapInArrow(
            partial(_compute_partition_sums, problems=problems),
            "position bigint, value double",
        )
        sums = (
            partial_sums_df.groupBy("position")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("position")
        )
        for fit, fit_sums in zip(
            pending, sums["value"].to_numpy().reshape(len(pending), -1)
        ):
            fit.advance(fit_sums)
    raise ArithmeticError(
        f"The logistic regression did not converge in {MAX_PASSES} passes."
    )


def fit_logistic(
    panel_df: DataFrame,
    training_sets: Sequence[TrainingSet],
    features: Sequence[str] = MODEL_INPUTS,
) -> list[PipelineModel]:
    """Fit one model per training set in shared passes, standardizing each set with only its own statistics."""
    scaling_stats = fit_scaling_stats(panel_df, training_sets, features)
    fits = [_Fit.start(training, features) for training in training_sets]
    _minimize(panel_df, features, scaling_stats, fits)
    return [
        PipelineModel(
            [LogisticModel.of(features, scaling_stats[fit.training], fit.terms)]
        )
        for fit in fits
    ]


def odds_ratios(
    panel_df: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Fit on the full panel and return the purchase odds ratio per standard deviation of each feature."""
    training = PanelSizes(panel_df).whole()
    coefs = (
        fit_logistic(panel_df, [training], features)[0].stages[0].terms
        if training.has_both_classes
        else {}
    )
    ratios = [(name, float(np.exp(value))) for name, value in coefs.items()]
    return create_literal_df(
        panel_df.sparkSession, ratios, build_schema(term=STRING, odds_ratio=DOUBLE)
    )


def eliminate_features(
    panel_df: DataFrame, features: Sequence[str], num_to_drop: int = 5
) -> DataFrame:
    """Drop ``num_to_drop`` features by backward elimination, each time choosing the lowest resulting loss per row.

    All candidates in a round are fitted together, warm-started near the previous round's optimum.
    """
    training = PanelSizes(panel_df).whole()
    dropped = []
    if training.has_both_classes:
        scaling_stats = fit_scaling_stats(panel_df, [training], features)
        best_fit = _Fit.start(training, features)
        _minimize(panel_df, features, scaling_stats, [best_fit])
        for round_no in range(1, min(num_to_drop, len(features)) + 1):
            candidates = {
                feature_idx: best_fit.without(feature_idx)
                for feature_idx in np.flatnonzero(best_fit.free[:-1])
            }
            _minimize(panel_df, features, scaling_stats, list(candidates.values()))
            feature_idx, best_fit = min(
                candidates.items(), key=lambda candidate: candidate[1].loss
            )
            dropped.append(
                (
                    round_no,
                    features[feature_idx],
                    len(features) - round_no,
                    best_fit.loss / training.rows,
                )
            )
    schema = build_schema(
        round_no=INT, dropped_feature=STRING, features_left=INT, loss=DOUBLE
    )
    return create_literal_df(panel_df.sparkSession, dropped, schema)
