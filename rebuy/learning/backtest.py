"""Out-of-time evaluation: fit and tune on each fold's training rows, then evaluate on its test cutoff."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import groupby

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions import metrics
from rebuy.functions.clock import HORIZON_DAYS
from rebuy.learning.folds import Fold, PanelSizes, TrainingSet
from rebuy.learning.learners import CANDIDATE_LEARNERS, ForestLearner, Learner, Logistic
from rebuy.learning.models import score
from rebuy.operators import evaluation
from rebuy.operators.thresholds import (
    build_threshold_histogram,
    tune_on_histogram,
    apply_thresholds,
)
from rebuy.schemas import (
    DATE,
    HOLDOUT_REPORT,
    INT,
    LABELLED_SCORES,
    LONG,
    STRING,
    build_schema,
)
from rebuy.session import MAX_CONCURRENT_JOBS, run_concurrently
from rebuy.sources.folders import materialize
from rebuy.sources.tables import create_literal_df

_FIT_KEY_SCHEMA = build_schema(model=STRING, test_cutoff=DATE, train_cutoffs=LONG)
_HISTOGRAM_SCHEMA = build_schema(
    _FIT_KEY_SCHEMA, reached=INT, positives=LONG, negatives=LONG
)
# Total tasks per core across concurrent fits, so that cores do not sit idle between stages.
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class FoldModel:
    """A named model and the fold that it was fitted for."""

    name: str
    model: PipelineModel
    fold: Fold

    def test_scores(self, panel: DataFrame) -> DataFrame:
        """Score the fold's test rows."""
        scored_df = score(
            self.model, panel.filter(F.col("cutoff_date") == self.fold.test_cutoff)
        )
        return scored_df.withColumn("model", F.lit(self.name)).select(
            *LABELLED_SCORES.names
        )

    def training_histogram(self, panel: DataFrame) -> DataFrame:
        """Score the training rows and aggregate them into a threshold histogram, without storing row-level scores."""
        scored_df = score(self.model, panel.filter(self.fold.training.holds_row()))
        key = (self.name, self.fold.test_cutoff, self.fold.training.cutoffs)
        return (
            build_threshold_histogram(scored_df, [])
            .withColumns(dict(zip(_FIT_KEY_SCHEMA.names, map(F.lit, key))))
            .to(_HISTOGRAM_SCHEMA)
        )


@dataclass(frozen=True)
class Backtest:
    """Backtest results per model and fold: test ``predictions`` and thresholds ``tuned`` on the training rows.

    ``final_models`` maps names to the models fitted on the final training set alongside the folds.
    """

    predictions: DataFrame
    tuned: DataFrame
    final_models: Mapping[str, PipelineModel] = field(default_factory=dict)

    @classmethod
    def of(cls, test_scores: DataFrame, training_histograms: DataFrame) -> "Backtest":
        """Tune a threshold per model and fold on its training histogram and apply it to the test scores."""
        thresholds_df = tune_on_histogram(training_histograms, _FIT_KEY_SCHEMA.names)
        thresholds_df = materialize(
            thresholds_df.withColumnRenamed("test_cutoff", "cutoff_date")
        )
        return cls(apply_thresholds(test_scores, thresholds_df), thresholds_df)

    def fold_metrics(self) -> DataFrame:
        """Return one row of training and test metrics per model and fold."""
        return evaluation.fold_metrics(self.predictions, self.tuned)


def backtest(
    panel: DataFrame,
    folds: Sequence[Fold],
    learners: Sequence[Learner] = CANDIDATE_LEARNERS,
    final_set: TrainingSet | None = None,
) -> Backtest:
    """Fit every learner on every fold. Fits run concurrently and rescan ``panel``, so materialize it first.

    Learners are also fitted on the final training set, ``final_set``, if that needs no extra pass over the data.
    """
    spark = panel.sparkSession
    sorted_folds = sorted(folds, key=lambda fold: -fold.training.rows)
    fold_groups = [
        list(group)
        for _, group in groupby(sorted_folds, key=lambda fold: fold.training)
    ]
    shared_batches = [(sorted_folds, final_set, 1.0)]
    separate_batches = [
        (batch, None, share)
        for batch, share in zip(fold_groups, _compute_core_shares(fold_groups))
    ]
    jobs = [
        partial(
            _fit_and_score,
            panel,
            [learner.on_cores(share) for learner in family],
            batch,
            batch_final_set,
        )
        for family in _group_learners(learners)
        for batch, batch_final_set, share in (
            shared_batches if family[0].shares_passes else separate_batches
        )
        if batch
    ]
    empty_results = [
        (
            create_literal_df(spark, [], LABELLED_SCORES),
            create_literal_df(spark, [], _HISTOGRAM_SCHEMA),
            {},
        )
    ]
    *df_groups, final_models = zip(*empty_results, *run_concurrently(spark, jobs))
    result = Backtest.of(*(reduce(DataFrame.unionByName, dfs) for dfs in df_groups))
    return replace(
        result,
        final_models={
            name: model for models in final_models for name, model in models.items()
        },
    )


def _compute_core_shares(fold_groups: Sequence[Sequence[Fold]]) -> list[float]:
    """Compute each training set's share of the cores during concurrent fits, proportional to its row count."""
    row_counts = [folds[0].training.rows for folds in fold_groups]
    concurrency = min(len(row_counts), MAX_CONCURRENT_JOBS)
    return [
        min(
            _TASKS_PER_CORE * n * len(row_counts) / (sum(row_counts) * concurrency), 1.0
        )
        for n in row_counts
    ]


def _group_learners(learners: Sequence[Learner]) -> list[list[Learner]]:
    """Group learners into families that can be fitted together."""
    keys = [learner.family() for learner in learners]
    families = {}
    for key, learner in zip(keys, learners):
        families.setdefault(keys.index(key), []).append(learner)
    return list(families.values())


def _fit_and_score(
    panel: DataFrame,
    family: Sequence[Learner],
    folds: Sequence[Fold],
    final_set: TrainingSet | None,
) -> tuple[DataFrame, DataFrame, dict[str, PipelineModel]]:
    """Fit a learner family and return materialized test scores, training histograms and only the ``final_set`` models.

    With an embargo, nearby test cutoffs can have the same training set, in which case they share a model.
    """
    training_sets = list(
        dict.fromkeys(
            [fold.training for fold in folds] + ([final_set] if final_set else [])
        )
    )
    learner_models = [
        (learner.name, dict(zip(training_sets, models)))
        for learner, models in zip(
            family, family[0].fit_family(panel, training_sets, family)
        )
    ]
    fold_models = [
        FoldModel(name, models[fold.training], fold)
        for name, models in learner_models
        for fold in folds
    ]
    return (
        materialize(
            reduce(
                DataFrame.unionByName,
                [model.test_scores(panel) for model in fold_models],
            )
        ),
        materialize(
            reduce(
                DataFrame.unionByName,
                [model.training_histogram(panel) for model in fold_models],
            )
        ),
        {name: models[final_set] for name, models in learner_models if final_set},
    )


def holdout_report(holdout: Backtest) -> DataFrame:
    """Evaluate each model of a single-fold backtest at the default and tuned thresholds, with top-decile lifts."""
    predictions_df = holdout.predictions
    default_metrics_df = evaluation.evaluate_decisions(
        predictions_df, ["model"], metrics.predicts_purchase()
    ).select(
        "model",
        metrics.positive_class_f1().alias("f1_default_0_50"),
        F.col("macro_f1").alias("macro_f1_default_0_50"),
        F.col("balanced_accuracy").alias("balanced_accuracy_0_50"),
    )
    column_mapping = {
        "cutoff_date": "test_cutoff",
        "customers": "test_customers",
        "macro_f1": "selected_macro_f1",
        "balanced_accuracy": "selected_balanced_accuracy",
    }
    return (
        evaluation.evaluate_decisions(
            predictions_df, ["model"], F.col("prediction") == 1
        )
        .join(default_metrics_df, "model")
        .join(
            evaluation.compute_ranking_metrics(
                predictions_df, ["model"], percents=(10, 20)
            ),
            "model",
        )
        .join(holdout.tuned, "model")
        .withColumnsRenamed(column_mapping)
        .select(*HOLDOUT_REPORT.names)
        .orderBy(F.desc("auc"), "model")
    )


def measure_lookahead_bias(
    panel: DataFrame, learner: Learner = Logistic(), embargo_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compare a learner's metrics with and without an embargo on the test cutoffs common to both."""
    sizes = PanelSizes(panel)
    embargoed_folds = sizes.fittable_folds(embargo_days)
    test_cutoffs = {fold.test_cutoff for fold in embargoed_folds}
    baseline_folds = [
        fold for fold in sizes.fittable_folds() if fold.test_cutoff in test_cutoffs
    ]
    jobs = [
        partial(backtest, panel, folds, [learner])
        for folds in (baseline_folds, embargoed_folds)
    ]
    metric_cols = ("train_cutoffs", "auc", "macro_f1")
    baseline_df, embargoed_df = (
        result.fold_metrics().select("model", "test_cutoff", *metric_cols)
        for result in run_concurrently(panel.sparkSession, jobs)
    )
    embargoed_df = embargoed_df.withColumnsRenamed(
        {name: f"embargoed_{name}" for name in metric_cols}
    )
    gap_cols = {
        f"{name}_gap": F.col(name) - F.col(f"embargoed_{name}")
        for name in ("auc", "macro_f1")
    }
    return baseline_df.join(embargoed_df, ["model", "test_cutoff"]).withColumns(
        gap_cols
    )


def tune_forest(
    panel: DataFrame,
    forest: ForestLearner = ForestLearner(),
    depths: Sequence[int] = (4, 8, 12),
    leaf_sizes: Sequence[int] = (10, 50),
) -> DataFrame:
    """Grid-search forest depth and leaf size on the holdout, breaking ties in favour of the simpler model."""
    grid = [
        (f"{depth}/{leaf}", depth, leaf)
        for depth in sorted(depths, reverse=True)
        for leaf in leaf_sizes
    ]
    candidates = [
        replace(forest, name=name, max_depth=depth, min_leaf_rows=leaf)
        for name, depth, leaf in grid
    ]
    params_df = create_literal_df(
        panel.sparkSession,
        grid,
        build_schema(model=STRING, max_depth=INT, min_leaf_rows=INT),
    )
    metrics_df = (
        backtest(panel, PanelSizes(panel).holdout(), candidates)
        .fold_metrics()
        .join(params_df, "model")
    )
    return evaluation.with_rank(
        metrics_df, "macro_f1", "max_depth", F.desc("min_leaf_rows")
    ).select(
        "max_depth",
        "min_leaf_rows",
        "train_customers",
        "test_customers",
        F.col("train_selected_threshold").alias("selected_threshold"),
        "auc",
        "macro_f1",
        (F.col("place") == 1).alias("is_best"),
    )
