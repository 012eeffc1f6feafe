"""Test the model queries end to end. One backtest uses full-size ensembles; the others use fewer trees."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from rebuy.learning.inputs import MODEL_INPUTS
from rebuy.learning.learners import BoostingLearner, ForestLearner, Logistic
from rebuy.learning.models import BOOSTING, FOREST, LOGISTIC, model_name
from rebuy.plans import serving
from rebuy.plans.workspace import Settings
from rebuy.queries import features, features_sql, ingest_sql, inputs, models
from rebuy.schemas import PANEL_KEY
from rebuy.sources.folders import materialize_with_counts
from tests import brute_force
from tests.brute_force import BalancedLogistic
from tests.builders import make_line, collect_sorted_rows, write_tables
from tests.compare import assert_same_rows, run_sql, to_pandas

EMBARGO = timedelta(days=90)


@pytest.fixture(scope="module")
def session(spark):
    """Create an isolated session with one workspace for all stages and few shuffle partitions for small tables.

    The session has observed metrics, so a model that references it can no longer be serialized for tasks.
    """
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "2")
    materialize_with_counts(isolated_session.range(1))
    return isolated_session


@pytest.fixture(scope="module")
def panel_rows(panel):
    return to_pandas(panel)


@pytest.fixture(scope="module")
def folds(session, data_dir):
    return to_pandas(models.walk_forward_backtest(session, data_dir))


@pytest.fixture
def fitted(monkeypatch):
    """Record the tree learners that a query requests and patch each to fit only five trees."""
    requested_learners = set()

    def limit_trees(build_classifier):
        def wrapper(learner):
            requested_learners.add(learner)
            return build_classifier(replace(learner, trees=5))

        return wrapper

    for learner_cls in (ForestLearner, BoostingLearner):
        monkeypatch.setattr(
            learner_cls, "_classifier", limit_trees(learner_cls._classifier)
        )
    return requested_learners


def _select_best_model(fold_metrics: pd.DataFrame) -> str:
    return fold_metrics.groupby("model").macro_f1.mean().idxmax()


def test_ensembles_use_documented_hyperparameters(spark):
    forest = ForestLearner()._classifier()
    boosting = BoostingLearner()._classifier()
    assert (
        forest.getNumTrees(),
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (300, 8, 10)
    assert (boosting.getMaxIter(), boosting.getMaxDepth(), boosting.getStepSize()) == (
        250,
        3,
        0.04,
    )


def test_full_backtest_covers_every_fold_and_beats_frequency_baseline(
    folds, panel_rows
):
    test_sets = panel_rows[
        panel_rows.cutoff_date > panel_rows.cutoff_date.min()
    ].groupby("cutoff_date")
    expected_sizes = [
        (cutoff, sum(panel_rows.cutoff_date < cutoff), len(rows))
        for cutoff, rows in test_sets
    ]
    baseline_auc = np.mean(
        [brute_force.auc(rows.target, rows.frequency) for _, rows in test_sets]
    )
    assert set(folds.model) == {BOOSTING, FOREST, LOGISTIC}
    for _, model_folds in folds.groupby("model"):
        assert (
            sorted(
                zip(
                    model_folds.test_cutoff,
                    model_folds.train_customers,
                    model_folds.test_customers,
                )
            )
            == expected_sizes
        )
        assert model_folds.auc.mean() > baseline_auc > 0.6


def test_refitted_best_model_scores_every_panel_row(
    session, data_dir, folds, panel_rows
):
    predictions = to_pandas(models.final_model_refit(session, data_dir))
    assert_same_rows(
        predictions[[*PANEL_KEY.names, "target"]],
        panel_rows[[*PANEL_KEY.names, "target"]],
    )
    assert set(predictions.model) == {_select_best_model(folds)}
    assert (
        brute_force.auc(predictions.target, predictions.purchase_probability)
        > folds[folds.model == _select_best_model(folds)].auc.mean()
    )


def test_importance_report_ranks_best_model_features(session, data_dir, folds):
    report = to_pandas(models.feature_importance_report(session, data_dir)).sort_values(
        "place"
    )
    assert set(report.model) == {_select_best_model(folds)} and sorted(
        report.feature
    ) == sorted(MODEL_INPUTS)
    assert report.importance.is_monotonic_decreasing and report.importance.iloc[0] > 0


def test_segment_report_aggregates_best_model_test_rows(session, data_dir, folds):
    report = to_pandas(models.segment_report(session, data_dir))
    model_folds = folds[folds.model == _select_best_model(folds)]
    assert (
        set(report.model) == {_select_best_model(folds)}
        and report.customers.sum() == model_folds.test_customers.sum()
    )
    true_positives = (
        report.customers * report.target_rate * report.recall_class_1
    ).sum()
    assert true_positives == pytest.approx(
        (
            model_folds.test_customers
            * model_folds.target_rate
            * model_folds.recall_class_1
        ).sum()
    )


@pytest.mark.parametrize(
    ("query", "learner"),
    [
        (models.forest_scores, ForestLearner()),
        (models.boosted_scores, BoostingLearner()),
    ],
)
def test_tree_score_queries_use_expected_learner(
    session, data_dir, panel_rows, fitted, query, learner
):
    predictions = to_pandas(query(session, data_dir))
    test_rows = panel_rows[panel_rows.cutoff_date > panel_rows.cutoff_date.min()]
    assert fitted == {learner} and set(predictions.model) == {learner.name}
    assert_same_rows(
        predictions[[*PANEL_KEY.names, "target"]],
        test_rows[[*PANEL_KEY.names, "target"]],
    )
    assert (
        predictions.prediction
        == (predictions.purchase_probability >= predictions.selected_threshold)
    ).all()


def test_embargoed_backtest_trains_on_complete_labels_only(
    session, data_dir, panel_rows, fitted
):
    train_counts = {
        cutoff: sum(panel_rows.cutoff_date <= cutoff - EMBARGO)
        for cutoff in set(panel_rows.cutoff_date)
    }
    expected = [
        (name, cutoff, count)
        for name in (BOOSTING, FOREST, LOGISTIC)
        for cutoff, count in train_counts.items()
        if count
    ]
    actual = collect_sorted_rows(
        models.embargoed_backtest(session, data_dir),
        "model",
        "test_cutoff",
        "train_customers",
    )
    assert sorted(actual) == sorted(expected) and fitted == {
        ForestLearner(),
        BoostingLearner(),
    }


def test_holdout_report_compares_all_models_on_latest_month_end(
    session, data_dir, fitted
):
    actual = collect_sorted_rows(
        models.holdout_report(session, data_dir),
        "model",
        "train_cutoffs",
        "test_cutoff",
    )
    assert actual == [
        (name, 3, date(2024, 8, 31)) for name in (BOOSTING, LOGISTIC, FOREST)
    ]
    assert fitted == {ForestLearner(), BoostingLearner()}


def test_forest_scores_every_current_customer(session, data_dir, fitted):
    predictions = models.score_current_customers(session, data_dir)
    assert fitted == {ForestLearner()}
    assert collect_sorted_rows(predictions, *PANEL_KEY.names) == collect_sorted_rows(
        features.current_features(session, data_dir), *PANEL_KEY.names
    )


def test_feature_contributions_sum_to_customer_log_odds(session, data_dir, panel_rows):
    model = BalancedLogistic(panel_rows, MODEL_INPUTS)
    current_features = (
        to_pandas(features.current_features(session, data_dir))
        .set_index("customer_id")
        .sort_index()
    )
    explanations = to_pandas(models.score_reasons(session, data_dir)).sort_values(
        ["customer_id", "place"]
    )
    expected = (
        (current_features[model.inputs] - model.means)
        / model.deviations
        * model.terms[:-1]
    )
    pivoted = explanations.pivot(index="customer_id", columns="feature")
    assert np.allclose(pivoted.contribution[model.inputs], expected)
    assert np.allclose(
        pivoted.feature_value[model.inputs], current_features[model.inputs]
    )
    assert np.allclose(
        pivoted.purchase_probability, model.predict(current_features)[:, None]
    )
    assert list(explanations.place) == list(range(1, 16)) * len(current_features)
    assert (
        np.diff(explanations.contribution.abs().to_numpy().reshape(-1, 15)) <= 0
    ).all()


def test_exports_are_readable_without_spark_and_exclude_stale_rows(
    spark, odd_dir, tmp_path, fitted, many_slices
):
    (tmp_path / "predictions").mkdir()
    # Write dummy data to simulate partial output from an interrupted export.
    (tmp_path / "predictions" / "part-00000.csv").write_text(
        "customer_id,cutoff_date\n1,2000-01-"
    )
    totals = to_pandas(models.export_outputs(spark, odd_dir, str(tmp_path))).set_index(
        ["output_name", "period"]
    )

    def read_csv_export(name: str) -> pd.DataFrame:
        return pd.concat(
            map(pd.read_csv, sorted((tmp_path / name).glob("*.csv"))), ignore_index=True
        )

    lines = pd.read_parquet(tmp_path / "cleaned_lines")
    panel = read_csv_export("panel")
    assert_same_rows(lines, run_sql(ingest_sql.MERGED_LINES, odd_dir))
    refreshed_panel = to_pandas(run_sql(features_sql.REFRESHED_PANEL, odd_dir))
    expected_keys = sorted(
        zip(map(str, refreshed_panel.cutoff_date), refreshed_panel.customer_id)
    )
    assert list(zip(panel.cutoff_date, panel.customer_id)) == expected_keys
    assert len(read_csv_export("predictions")) == 3 * sum(
        panel.cutoff_date > panel.cutoff_date.min()
    )

    first_row_numbers = {
        cutoff: indices[0] + 1
        for cutoff, indices in panel.groupby("cutoff_date").groups.items()
    }
    assert totals.first_row_no["panel"].to_dict() == first_row_numbers
    undated_lines = lines[lines.invoice_date.isna()]
    assert totals.gross_amount["cleaned_lines", "undated"] == pytest.approx(
        undated_lines.gross_spend.sum()
    )
    row_counts = {
        name: len(read_csv_export(name))
        for name in ("panel", "predictions", "fold_metrics", "model_summary")
    }
    assert totals.row_count.groupby("output_name").sum().to_dict() == row_counts | {
        "cleaned_lines": len(lines)
    }


def test_retraining_evaluates_incumbent_forest_and_three_challengers(
    session, data_dir, panel_rows, fitted, tmp_path
):
    comparison = to_pandas(models.retrain_and_promote(session, data_dir))
    refreshed_cutoffs = to_pandas(
        run_sql(features_sql.REFRESHED_PANEL, data_dir)
    ).cutoff_date
    old_train_count, new_train_count = (
        sum(cutoffs <= cutoffs.max() - EMBARGO)
        for cutoffs in (panel_rows.cutoff_date, refreshed_cutoffs)
    )
    expected = [
        ("challenger", name, new_train_count) for name in (BOOSTING, LOGISTIC, FOREST)
    ] + [("incumbent", FOREST, old_train_count)]
    assert (
        sorted(zip(comparison.role, comparison.model, comparison.train_customers))
        == expected
    )
    assert set(comparison.test_cutoff) == {refreshed_cutoffs.max()}
    assert set(comparison.test_customers) == {
        sum(refreshed_cutoffs == refreshed_cutoffs.max())
    }
    assert list(comparison.macro_f1[comparison.is_serving]) == [
        comparison.macro_f1.max()
    ]
    short_history_dir = write_tables(
        tmp_path, invoice_lines=[make_line("1", "2024-01-01")]
    )
    assert models.retrain_and_promote(session, short_history_dir).isEmpty()


def test_challenger_is_promoted_only_when_strictly_better(session, data_dir):
    workspace = inputs.create_workspace(
        session, data_dir, Settings(learners=[Logistic()])
    )
    serving.bootstrap_serving_model(
        workspace,
        ForestLearner(
            inputs=["cutoff_month", "diversity_score"], trees=1, inputs_per_split=1
        ),
    )
    serving_row = serving.retrain_and_promote(workspace).where("is_serving").first()
    promoted_path = workspace.serving_model.latest_path()
    assert (
        serving_row.role == "challenger"
        and model_name(workspace.serving_model.read()) == LOGISTIC
    )
    assert set(
        collect_sorted_rows(serving.serve_forecast(workspace), "selected_threshold")
    ) == {(serving_row.selected_threshold,)}
    assert (
        serving.retrain_and_promote(workspace).where("is_serving").first().role
        == "incumbent"
    )
    assert workspace.serving_model.latest_path() == promoted_path


def test_experiment_runs_from_workbooks_in_session_with_observed_metrics(
    session, data_dir, fitted
):
    materialize_with_counts(session.range(1))
    summary = models.run_experiment(session, data_dir)
    workspace = inputs.get_workbook_workspace(session, data_dir)
    assert collect_sorted_rows(summary, "model") == [
        (BOOSTING,),
        (LOGISTIC,),
        (FOREST,),
    ] and fitted == {ForestLearner(), BoostingLearner()}
    assert collect_sorted_rows(summary.where("is_best"), "model") == [
        (model_name(workspace.final_model.read()),)
    ]


def test_summary_metrics_cover_all_three_reports(session, data_dir, folds):
    summary = to_pandas(models.run_reports(session, data_dir))
    assert summary.report.value_counts().to_dict() == {
        "baseline": 5,
        "importance": 12,
        "segment": 4,
    }
    assert (summary.figure >= 0).all()
