"""Brute-force, single-machine reference implementations of the library's distributed algorithms."""

import numpy as np
import pandas as pd

THRESHOLD_GRID = np.linspace(0.05, 0.95, 91)


def auc(target, score) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    target = np.asarray(target)
    score = np.asarray(score, dtype=float)
    differences = score[target == 1][:, None] - score[target == 0]
    return (np.sign(differences).mean() + 1) / 2 if differences.size else np.nan


def macro_f1(target, predicted, weight=1) -> float:
    """Compute the mean F1 over the classes present in the targets or predictions."""
    target, predicted = np.asarray(target), np.asarray(predicted)
    errors = np.sum((target != predicted) * weight)
    true_positives = [
        np.sum(((target == label) & (predicted == label)) * weight) for label in (0, 1)
    ]
    return np.mean([2 * tp / (2 * tp + errors) for tp in true_positives if tp + errors])


def find_best_threshold(target, probability) -> float:
    """Return the lowest grid threshold that maximizes macro-F1."""
    scores = np.array(
        [macro_f1(target, probability >= threshold) for threshold in THRESHOLD_GRID]
    )
    return THRESHOLD_GRID[np.argmax(scores >= scores.max() - 1e-12)]


def fit_isotonic(totals: np.ndarray, positives: np.ndarray) -> list[float]:
    """Fit an isotonic regression to sorted points using the max-min formula."""
    totals, positives = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (totals, positives)
    )
    fitted = []
    for split in range(1, len(totals)):
        rates = (positives[split:] - positives[:split, None]) / (
            totals[split:] - totals[:split, None]
        )
        fitted.append(rates.min(axis=1).max())
    return fitted


class BalancedLogistic:
    """L2-regularized, class-balanced logistic regression, fitted to convergence with damped Newton steps."""

    def __init__(self, training: pd.DataFrame, inputs):
        self.inputs = list(inputs)
        features = training[self.inputs].astype(float)
        target = training["target"].to_numpy()
        self.means = features.mean()
        self.deviations = features.std(ddof=0).where(features.nunique() > 1, 1.0)
        design = self._design(training)
        weight = len(target) / (2 * np.bincount(target)[target])
        penalty = np.diag([1.0] * len(self.inputs) + [0.0])
        self.terms = np.zeros(design.shape[1])
        for _ in range(500):
            probability = _sigmoid(design @ self.terms)
            gradient = (
                design.T @ (weight * (probability - target)) + penalty @ self.terms
            )
            if np.abs(gradient).max() < 1e-9:
                break
            hessian = (
                design.T * (weight * probability * (1 - probability)) @ design + penalty
            )
            self.terms -= 0.8 * np.linalg.solve(hessian, gradient)
        else:
            raise AssertionError("no convergence")
        margin = design @ self.terms
        losses = np.logaddexp(0, np.where(target == 1, -margin, margin))
        self.loss = (weight @ losses + self.terms @ penalty @ self.terms / 2) / len(
            target
        )

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        scaled = (
            df[self.inputs].to_numpy(float) - self.means.to_numpy()
        ) / self.deviations.to_numpy()
        return np.column_stack([scaled, np.ones(len(df))])

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        """Predict purchase probabilities. Each distinct input is scored once, so equal inputs tie on any CPU."""
        unique_rows, inverse_indices = np.unique(
            self._design(df), axis=0, return_inverse=True
        )
        return _sigmoid(unique_rows @ self.terms)[inverse_indices]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
