"""Recurring job: retrain, promote a challenger only if it beats the serving model out of time, and rescore."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.learning.backtest import Backtest, FoldModel
from rebuy.learning.folds import Fold, PanelSizes, materialize_by_cutoff
from rebuy.learning.forecast import predict_purchases
from rebuy.learning.learners import ForestLearner, Learner
from rebuy.operators import evaluation
from rebuy.operators.calendar import Timeline
from rebuy.operators.panel import build_current_features
from rebuy.operators.thresholds import apply_thresholds
from rebuy.plans.ingest import load_or_build_clean_lines
from rebuy.plans.modelling import store_forecast
from rebuy.plans.panel import stored_panel
from rebuy.plans.workspace import InsufficientHistoryError, Workspace
from rebuy.schemas import MODEL_CARD, PROMOTION
from rebuy.session import run_concurrently

INCUMBENT, CHALLENGER = "incumbent", "challenger"


def bootstrap_serving_model(
    workspace: Workspace, learner: Learner = ForestLearner()
) -> None:
    """Train and save the initial serving model, using labels complete as of the panel's latest cutoff."""
    panel = materialize_by_cutoff(stored_panel(workspace))
    [fold_model], backtest = _train(
        panel, _get_latest_fold(workspace, panel), [learner]
    )
    workspace.serving_model.write(fold_model.model, backtest.tuned)


def retrain_and_promote(workspace: Workspace) -> DataFrame:
    """Evaluate the saved serving model against newly trained challengers at the stored panel's latest cutoff.

    The model with the best macro-F1 becomes the serving model; ties go to the incumbent. Writes the comparison,
    all test predictions and the serving model's forecast for current customers, and returns the comparison.
    """
    panel = materialize_by_cutoff(stored_panel(workspace))
    fold = _get_latest_fold(workspace, panel)
    model_card = workspace.serving_model.card()
    incumbent = FoldModel(
        model_card.first().model, workspace.serving_model.read(), fold
    )
    challengers, backtest = _train(panel, fold, workspace.settings.learners)

    model_keys = ["role", "model"]
    incumbent_preds = apply_thresholds(
        incumbent.test_scores(panel), model_card, ["model"]
    )
    predictions = workspace.export(
        "promotion_predictions", _union_with_role(incumbent_preds, backtest.predictions)
    )
    metrics = (
        evaluation.evaluate_decisions(predictions, model_keys, F.col("prediction") == 1)
        .join(evaluation.roc_auc(predictions, model_keys), model_keys)
        .join(
            _union_with_role(model_card, backtest.tuned.select(*MODEL_CARD.names)),
            model_keys,
        )
    )
    ranked = (
        evaluation.with_rank(metrics, "macro_f1", F.col("role") != INCUMBENT, "model")
        .withColumns(
            {"test_cutoff": F.lit(fold.test_cutoff), "is_serving": F.col("place") == 1}
        )
        .withColumnRenamed("customers", "test_customers")
    )
    comparison = workspace.export("promotion", ranked.select(*PROMOTION.names))

    best = comparison.filter("is_serving").first()
    for challenger in challengers:
        if (CHALLENGER, challenger.name) == (best.role, best.model):
            workspace.serving_model.write(
                challenger.model,
                backtest.tuned.filter(F.col("model") == challenger.name),
            )
    serve_forecast(workspace)
    return comparison


def serve_forecast(workspace: Workspace) -> DataFrame:
    """Score active customers with the saved serving model and its threshold, and write the forecast."""
    lines = load_or_build_clean_lines(workspace)
    timeline = Timeline.of(lines)
    features = build_current_features(
        lines, timeline, workspace.settings.observation_days
    )
    threshold = workspace.serving_model.card().first().selected_threshold
    return store_forecast(
        workspace,
        timeline,
        predict_purchases(workspace.serving_model.read(), threshold, features),
    )


def _get_latest_fold(workspace: Workspace, panel: DataFrame) -> Fold:
    folds = PanelSizes(panel).fittable_folds(workspace.settings.horizon_days)
    if not folds:
        raise InsufficientHistoryError(
            "The labels that were complete at the latest cutoff do not hold both classes."
        )
    return folds[-1]


def _train(
    panel: DataFrame, fold: Fold, learners: Sequence[Learner]
) -> tuple[list[FoldModel], Backtest]:
    jobs = [partial(learner.fit, panel, [fold.training]) for learner in learners]
    models = run_concurrently(panel.sparkSession, jobs)
    fits = [
        FoldModel(learner.name, model, fold)
        for learner, [model] in zip(learners, models)
    ]
    scores = reduce(DataFrame.unionByName, [fit.test_scores(panel) for fit in fits])
    return fits, Backtest.of(
        scores,
        reduce(DataFrame.unionByName, [fit.training_histogram(panel) for fit in fits]),
    )


def _union_with_role(incumbent: DataFrame, challengers: DataFrame) -> DataFrame:
    return incumbent.withColumn("role", F.lit(INCUMBENT)).unionByName(
        challengers.withColumn("role", F.lit(CHALLENGER))
    )
