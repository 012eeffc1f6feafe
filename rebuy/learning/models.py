"""Fitted logistic regression, random forest and gradient-boosted tree models, with scoring and feature importance."""

from base64 import b64decode, b64encode
from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.learning.inputs import ScalingStats
from rebuy.learning.trees import NODE_DTYPE, bin_columns, sum_leaf_values
from rebuy.schemas import FEATURE_IMPORTANCE
from rebuy.sources.tables import create_literal_df

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosted Trees"


class LogisticModel(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Pipeline stage that standardizes features and applies logistic regression in one native Spark expression."""

    means = Param(
        Params._dummy(), "means", "training mean per input", TypeConverters.toListFloat
    )
    deviations = Param(
        Params._dummy(),
        "deviations",
        "training deviation per input",
        TypeConverters.toListFloat,
    )
    weights = Param(
        Params._dummy(),
        "weights",
        "coefficients, then the intercept",
        TypeConverters.toListFloat,
    )

    @classmethod
    def of(
        cls, input_cols: Sequence[str], scaling: ScalingStats, weights: np.ndarray
    ) -> "LogisticModel":
        """Create a model from fitted weights and scaling statistics."""
        return cls()._set(
            inputCols=list(input_cols),
            means=scaling.means,
            deviations=scaling.deviations,
            weights=weights,
        )

    @property
    def terms(self) -> dict[str, float]:
        """The coefficient of each standardized feature, plus the ``intercept``."""
        return dict(
            zip([*self.getInputCols(), "intercept"], self.getOrDefault(self.weights))
        )

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution to the log odds, relative to the training mean."""
        terms = self.terms
        scaling = zip(
            self.getInputCols(),
            self.getOrDefault(self.means),
            self.getOrDefault(self.deviations),
        )
        return {
            name: (F.col(name) - mean) * (terms[name] / stddev)
            for name, mean, stddev in scaling
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_odds = sum(self.contributions().values()) + self.terms["intercept"]
        return dataset.withColumn("purchase_probability", 1 / (1 + F.exp(-log_odds)))


class _TreeEnsembleModel(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Base pipeline stage that bins features and sums each row's leaf values across trees."""

    edges = Param(
        Params._dummy(), "edges", "bin edges per input", TypeConverters.toListListFloat
    )
    nodes = Param(
        Params._dummy(),
        "nodes",
        "each tree's nodes in base 64",
        TypeConverters.toListString,
    )

    @classmethod
    def of(
        cls,
        input_cols: Sequence[str],
        edges: list[list[float]],
        trees: Sequence[np.ndarray],
    ) -> Self:
        """Create a model from trained trees and their bin edges."""
        encoded_trees = [b64encode(tree.tobytes()).decode() for tree in trees]
        return cls()._set(inputCols=list(input_cols), edges=edges, nodes=encoded_trees)

    @property
    def trees(self) -> list[np.ndarray]:
        """The decoded node array of each tree."""
        return [
            np.frombuffer(b64decode(encoded), NODE_DTYPE)
            for encoded in self.getOrDefault(self.nodes)
        ]

    def _gains(self) -> list[np.ndarray]:
        return [
            np.bincount(tree["input"], tree["gain"], len(self.getInputCols()))
            for tree in self.trees
        ]

    def _total(self) -> Column:
        trees = self.trees
        edges = self.getOrDefault(self.edges)

        @F.arrow_udf("double")
        def sum_leaves(*columns: pa.Array) -> pa.Array:
            return pa.array(
                sum_leaf_values(
                    trees, bin_columns(columns, edges), np.zeros(len(columns[0]))
                )
            )

        return sum_leaves(*(F.col(name).cast("double") for name in self.getInputCols()))


class ForestModel(_TreeEnsembleModel):
    """Random forest that averages leaf probabilities across trees."""

    def importances(self) -> np.ndarray:
        """Return each feature's split gain, normalized per tree and averaged across trees."""
        return _normalize(sum(map(_normalize, self._gains())))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "purchase_probability", self._total() / len(self.getOrDefault(self.nodes))
        )


class BoostedModel(_TreeEnsembleModel):
    """Gradient-boosted trees whose leaf values sum to half the log odds."""

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain across all trees."""
        return _normalize(sum(self._gains()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "purchase_probability", 1 / (1 + F.exp(-2 * self._total()))
        )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)


_MODEL_NAMES = {LogisticModel: LOGISTIC, ForestModel: FOREST, BoostedModel: BOOSTING}


def model_name(model: PipelineModel) -> str:
    """Return the display name of the model type."""
    return _MODEL_NAMES[type(model.stages[-1])]


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``purchase_probability`` to a DataFrame containing the model's input columns."""
    return model.transform(df)


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank features by normalized split gain or absolute standardized coefficient, most important first."""
    input_cols = model.stages[0].getInputCols()
    classifier = model.stages[-1]
    if model_name(model) == LOGISTIC:
        importance = {name: abs(classifier.terms[name]) for name in input_cols}
    else:
        importance = dict(zip(input_cols, classifier.importances().tolist()))
    ranking = sorted(input_cols, key=lambda name: (-importance[name], name))
    rows = [
        (name, model_name(model), importance[name], rank)
        for rank, name in enumerate(ranking, 1)
    ]
    return create_literal_df(spark, rows, FEATURE_IMPORTANCE).orderBy("place")
