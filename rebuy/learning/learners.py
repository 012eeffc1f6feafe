"""The three candidate classifiers and their hyperparameters."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import ClassVar, Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.learning.ensembles import (
    BinEdges,
    bin_edges,
    build_binned_blocks,
    fit_boosting,
    fit_forests,
)
from rebuy.learning.folds import TrainingSet
from rebuy.learning.inputs import MODEL_INPUTS
from rebuy.learning.logistic import fit_logistic
from rebuy.learning.models import BOOSTING, FOREST, LOGISTIC
from rebuy.schemas import PANEL_KEY
from rebuy.session import run_concurrently, get_shuffle_partitions

# Tree training makes many passes, so it uses at most one task per core until each task has this many rows.
TASK_ROWS = 4_000_000


@dataclass(frozen=True)
class Learner(ABC):
    """Base class for a named algorithm that fits models on the panel."""

    name: str
    inputs: Sequence[str] = MODEL_INPUTS

    # Whether multiple training sets are fitted in the same passes over the panel.
    shares_passes: ClassVar[bool] = False

    @abstractmethod
    def fit(
        self, panel_df: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[PipelineModel]:
        """Fit one model per training set."""

    def family(self) -> Self:
        """Return a grouping key shared by learners that can be fitted together at the cost of a single fit."""
        return self

    def on_cores(self, core_share: float) -> Self:
        """Return this learner configured to use a fraction of the cores, for running alongside other fits."""
        return self

    def fit_family(
        self,
        panel_df: DataFrame,
        training_sets: Sequence[TrainingSet],
        learners: Sequence[Self],
    ) -> list[list[PipelineModel]]:
        """Fit one model per training set for each of the given learners in this family."""
        return [learner.fit(panel_df, training_sets) for learner in learners]


@dataclass(frozen=True)
class Logistic(Learner):
    """Class-balanced, L2-penalized logistic regression on standardized features."""

    name: str = LOGISTIC
    shares_passes: ClassVar[bool] = True

    def fit(
        self, panel_df: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[PipelineModel]:
        return fit_logistic(panel_df, training_sets, self.inputs)


@dataclass(frozen=True)
class _TreeEnsembleLearner(Learner):
    """Base class for tree ensembles trained on unscaled features.

    ``partitions`` caps the number of tasks per pass. It defaults to the session's shuffle partition count,
    or its core count if unset, and the default is raised if a task would exceed ``TASK_ROWS`` rows. Rows are
    sampled by key, so partitioning does not affect the trees.
    """

    seed: int = 42
    partitions: int | None = None
    core_share: float = field(default=1.0, compare=False, kw_only=True)

    def on_cores(self, core_share: float) -> Self:
        """Return a copy configured to use a fraction of the cores.

        Each task builds and sends its own histograms, so more tasks than can run concurrently only add overhead.
        """
        return replace(self, core_share=core_share)

    @abstractmethod
    def _classifier(self) -> Estimator:
        """Return the equivalent MLlib estimator, used to hold the hyperparameters."""

    def _input_rows(self, panel_df: DataFrame) -> DataFrame:
        """Select the cutoff date, target, seeded row hash and features."""
        row_hash = F.xxhash64(*PANEL_KEY.names, F.lit(self.seed)).alias("row_hash")
        return panel_df.select(
            "cutoff_date",
            "target",
            row_hash,
            *(F.col(name).cast("double") for name in self.inputs),
        )

    def _edges(
        self, panel_df: DataFrame, *training_sets: TrainingSet
    ) -> list[BinEdges]:
        """Compute bin edges for each training set using only its own rows."""
        input_df = self._input_rows(panel_df)
        return run_concurrently(
            panel_df.sparkSession,
            [partial(bin_edges, input_df, training) for training in training_sets],
        )

    def _training_rows(
        self,
        panel_df: DataFrame,
        *training_sets: TrainingSet,
        edges: Sequence[BinEdges] = (),
        most_tasks: float = math.inf,
    ) -> DataFrame:
        """Bin, pack and evenly partition each training set's rows, computing ``edges`` if not provided."""
        largest_set = max(training_sets, key=lambda training: training.last_cutoff)
        num_tasks = self.partitions or get_shuffle_partitions(panel_df.sparkSession)
        input_df = self._input_rows(panel_df.filter(largest_set.holds_row()))
        return build_binned_blocks(
            input_df,
            training_sets,
            edges or self._edges(panel_df, *training_sets),
            min(num_tasks, most_tasks),
        )

    def _in_tasks(
        self,
        panel_df: DataFrame,
        *training_sets: TrainingSet,
        edges: Sequence[BinEdges] = (),
    ) -> DataFrame:
        """Partition the training rows into as few full waves of tasks as the row count allows."""
        num_cores = math.ceil(
            panel_df.sparkSession.sparkContext.defaultParallelism * self.core_share
        )
        num_rows = sum(training.rows for training in training_sets)
        num_tasks = (num_rows // (num_cores * TASK_ROWS) + 1) * num_cores
        needs_more_partitions = (
            self.partitions is None
            and num_rows > get_shuffle_partitions(panel_df.sparkSession) * TASK_ROWS
        )
        learner = replace(self, partitions=num_tasks) if needs_more_partitions else self
        return learner._training_rows(
            panel_df, *training_sets, edges=edges, most_tasks=num_tasks
        )


@dataclass(frozen=True)
class ForestLearner(_TreeEnsembleLearner):
    """Class-balanced random forest on bootstrap samples."""

    name: str = FOREST
    trees: int = 300
    max_depth: int = 8
    min_leaf_rows: int = 10
    inputs_per_split: int = 3

    def fit(
        self, panel_df: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[PipelineModel]:
        return self.fit_family(panel_df, training_sets, [self])[0]

    def family(self) -> Self:
        """Return a grouping key that ignores name and depth, since a shallower forest is a snapshot of a deeper one."""
        return replace(self, name=FOREST, max_depth=0)

    def fit_family(
        self,
        panel_df: DataFrame,
        training_sets: Sequence[TrainingSet],
        learners: Sequence[Self],
    ) -> list[list[PipelineModel]]:
        estimator = self._classifier()
        depths = [learner._classifier().getMaxDepth() for learner in learners]
        forests_per_set = [
            fit_forests(
                self._in_tasks(panel_df, training, edges=[edges]),
                training,
                self.inputs,
                edges,
                estimator,
                depths,
            )
            for training, edges in zip(
                training_sets, self._edges(panel_df, *training_sets)
            )
        ]
        return [
            [PipelineModel([forests[learner_idx]]) for forests in forests_per_set]
            for learner_idx in range(len(learners))
        ]

    def _classifier(self) -> Estimator:
        return RandomForestClassifier(
            labelCol="target",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(self.inputs_per_split),
            seed=self.seed,
        )


@dataclass(frozen=True)
class BoostingLearner(_TreeEnsembleLearner):
    """Gradient-boosted trees with unweighted log loss."""

    name: str = BOOSTING
    trees: int = 250
    learning_rate: float = 0.04
    max_depth: int = 3
    row_share: float = 0.85
    input_share: float = 0.85
    shares_passes: ClassVar[bool] = True

    def fit(
        self, panel_df: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[PipelineModel]:
        if not training_sets:
            return []
        edges = self._edges(panel_df, *training_sets)
        packed_df = self._in_tasks(panel_df, *training_sets, edges=edges)
        models = fit_boosting(
            packed_df, training_sets, self.inputs, edges, self._classifier()
        )
        return [PipelineModel([model]) for model in models]

    def _classifier(self) -> Estimator:
        return GBTClassifier(
            labelCol="target",
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(self.input_share),
            seed=self.seed,
        )


# Start the slowest learner first so the faster ones overlap with it.
CANDIDATE_LEARNERS = (BoostingLearner(), ForestLearner(), Logistic())
