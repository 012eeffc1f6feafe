"""Test the learners against reference implementations and check their holdout performance."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.functions.customers import segment
from rebuy.learning import logistic
from rebuy.learning.backtest import backtest, tune_forest
from rebuy.learning.clusters import cluster_by_rfm
from rebuy.learning.folds import PanelSizes
from rebuy.learning.forecast import forecast
from rebuy.learning.inputs import MODEL_INPUTS
from rebuy.learning.learners import BoostingLearner, ForestLearner
from rebuy.learning.models import feature_importance, model_name, score
from rebuy.queries import inputs, models
from rebuy.schemas import DOUBLE, FEATURES, LONG, build_schema
from rebuy.sources.folders import materialize, materialize_with_counts
from rebuy.sources.stored import StoredModel
from rebuy.sources.tables import create_literal_df
from tests import brute_force
from tests.brute_force import BalancedLogistic
from tests.builders import FAST_LEARNERS, collect_sorted_rows
from tests.compare import assert_same_rows, to_pandas


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_logistic_scores_match_reference_model_per_fold(spark, folder):
    panel = to_pandas(inputs.panel(spark, folder))
    predictions = to_pandas(models.logistic_scores(spark, folder)).merge(panel)
    assert len(predictions) == sum(panel.cutoff_date > panel.cutoff_date.min())
    for cutoff, test in predictions.groupby("cutoff_date"):
        train = panel[panel.cutoff_date < cutoff]
        model = BalancedLogistic(train, MODEL_INPUTS)
        assert np.allclose(
            test.purchase_probability, model.predict(test), rtol=0, atol=1e-8
        )
        assert set(test.selected_threshold) == {
            brute_force.find_best_threshold(train.target, model.predict(train))
        }
        assert (
            test.prediction == (test.purchase_probability >= test.selected_threshold)
        ).all()


def test_odds_ratios(spark, folder):
    model = BalancedLogistic(to_pandas(inputs.panel(spark, folder)), MODEL_INPUTS)
    expected = dict(zip([*MODEL_INPUTS, "intercept"], np.exp(model.terms)))
    assert dict(models.logistic_coefficients(spark, folder).collect()) == pytest.approx(
        expected, rel=1e-8
    )


def test_logistic_converges_with_perfect_separation_and_constant_feature(panel):
    separable_panel = panel.withColumns(
        {"target": (F.col("frequency") > 2).cast("int"), "diversity_score": F.lit(0.1)}
    )
    ratios = dict(logistic.odds_ratios(separable_panel).collect())
    assert ratios["diversity_score"] == 1
    assert list(ratios.values()) == pytest.approx(
        np.exp(BalancedLogistic(to_pandas(separable_panel), MODEL_INPUTS).terms)
    )


def test_backward_elimination_drops_feature_with_smallest_loss_increase(spark, folder):
    panel = to_pandas(inputs.panel(spark, folder))
    remaining_features = set(FEATURES.names)
    steps = sorted(models.backward_feature_elimination(spark, folder).collect())
    assert [(step.round_no, step.features_left) for step in steps] == [
        (i, 20 - i) for i in range(1, 6)
    ]
    for step in steps:
        losses = {
            name: BalancedLogistic(panel, remaining_features - {name}).loss
            for name in remaining_features
        }
        assert step.loss == pytest.approx(losses[step.dropped_feature], rel=1e-8)
        assert step.loss == pytest.approx(min(losses.values()), rel=1e-8)
        remaining_features.remove(step.dropped_feature)


def test_lookahead_bias_is_measured_on_same_test_rows(spark, odd_dir):
    panel = to_pandas(inputs.panel(spark, odd_dir))
    bias_rows = models.lookahead_effect(spark, odd_dir).collect()
    min_test_cutoff = panel.cutoff_date.min() + timedelta(days=90)
    assert sorted(row.test_cutoff for row in bias_rows) == sorted(
        set(panel.cutoff_date[panel.cutoff_date >= min_test_cutoff])
    )
    for row in bias_rows:
        test = panel[panel.cutoff_date == row.test_cutoff]
        train_sets = [
            panel[panel.cutoff_date <= row.test_cutoff - timedelta(days=gap)]
            for gap in (1, 90)
        ]
        aucs = [
            brute_force.auc(
                test.target, BalancedLogistic(train, MODEL_INPUTS).predict(test)
            )
            for train in train_sets
        ]
        assert (row.auc, row.embargoed_auc, row.auc_gap) == pytest.approx(
            (*aucs, aucs[0] - aucs[1])
        )


def test_full_size_ensembles_meet_frequency_baseline_auc_on_holdout(panel):
    [fold] = PanelSizes(panel).holdout()
    learners = [BoostingLearner(partitions=2), ForestLearner()]
    predictions = to_pandas(backtest(panel, [fold], learners).predictions).merge(
        to_pandas(panel)
    )
    assert (
        len(predictions) == 2 * fold.test_rows
        and predictions.purchase_probability.between(0, 1).all()
    )
    for _, test in predictions.groupby("model"):
        min_auc = brute_force.auc(test.target, test.frequency) - 0.03
        assert brute_force.auc(test.target, test.purchase_probability) >= min_auc > 0.6


def test_forest_scores_in_session_with_observed_metrics(panel):
    observed_panel, row_count = materialize_with_counts(panel)
    [model] = ForestLearner(trees=3).fit(
        observed_panel, [PanelSizes(observed_panel).whole()]
    )
    assert (
        score(model, observed_panel)
        .where(F.col("purchase_probability").between(0, 1))
        .count()
        == row_count
    )


def test_training_partition_count_depends_on_config_not_data_size(panel):
    sizes = PanelSizes(panel)
    for train_set in (
        sizes.folds()[0].training,
        sizes.whole(),
        replace(sizes.whole(), rows=10**9),
    ):
        train_dfs = [
            learner._training_rows(panel, train_set)
            for learner in (
                BoostingLearner(),
                ForestLearner(),
                ForestLearner(partitions=3),
            )
        ]
        assert [df.rdd.getNumPartitions() for df in train_dfs] == [8, 8, 3]


def test_fit_is_independent_of_test_rows_and_partitioning(panel):
    fold = PanelSizes(panel).fittable_folds()[1]
    is_held_out = F.col("cutoff_date") >= fold.test_cutoff
    flipped_panel = panel.withColumn(
        "target", F.when(is_held_out, 1 - F.col("target")).otherwise(F.col("target"))
    )
    is_sampled = F.col("customer_id") % 2 == 0
    sampled_panel = flipped_panel.where(~is_held_out | is_sampled).repartition(5)
    original_predictions, perturbed_predictions = (
        backtest(df, [fold], FAST_LEARNERS).predictions.drop("target")
        for df in (panel, sampled_panel)
    )
    assert_same_rows(perturbed_predictions, original_predictions.where(is_sampled))


@pytest.mark.parametrize("learner", FAST_LEARNERS, ids=lambda learner: learner.name)
def test_reloaded_model_preserves_scores_and_feature_importance(
    spark, panel, tmp_path, learner
):
    [model] = learner.fit(panel, [PanelSizes(panel).folds()[0].training])
    stored_model = StoredModel(spark, str(tmp_path))
    stored_model.write(model)
    reloaded_model = stored_model.read()
    assert model_name(reloaded_model) == learner.name
    reordered_panel = panel.select(*reversed(panel.columns))
    assert_same_rows(
        score(reloaded_model, reordered_panel).select(
            *panel.columns, "purchase_probability"
        ),
        score(model, panel),
        0,
    )

    importance = to_pandas(feature_importance(spark, reloaded_model)).set_index(
        "feature"
    )
    assert sorted(importance.index) == sorted(MODEL_INPUTS) and list(
        importance.place
    ) == list(range(1, 16))
    assert (
        importance.importance.is_monotonic_decreasing
        and importance.importance["cutoff_month"] == 0
    )
    assert learner.shares_passes or importance.importance.sum() == pytest.approx(1)


def test_holdout_uses_latest_month_end_with_embargo(panel):
    sizes = PanelSizes(panel)
    [fold] = sizes.holdout()
    assert (fold.training.last_cutoff, fold.test_cutoff) == (
        date(2024, 5, 31),
        date(2024, 8, 31),
    )
    assert [fold.training.cutoffs for fold in sizes.folds(min_train_cutoffs=5)] == [
        5,
        6,
    ]


def test_forest_grid_search_flags_best_hyperparameters(panel):
    forest = ForestLearner(trees=10)
    grid = to_pandas(tune_forest(panel, forest)).set_index(
        ["max_depth", "min_leaf_rows"]
    )
    assert sorted(grid.index) == [
        (depth, leaf_size) for depth in (4, 8, 12) for leaf_size in (10, 50)
    ]
    assert list(grid[grid.is_best].macro_f1) == [grid.macro_f1.max()]
    standalone_backtest = backtest(
        panel,
        PanelSizes(panel).holdout(),
        [replace(forest, max_depth=4, min_leaf_rows=50)],
    )
    test = to_pandas(standalone_backtest.predictions)
    assert grid.auc[4, 50] == pytest.approx(
        brute_force.auc(test.target, test.purchase_probability)
    )
    assert grid.macro_f1[4, 50] == pytest.approx(
        brute_force.macro_f1(test.target, test.prediction)
    )


def test_two_training_rows_with_identical_features_yield_valid_probabilities(panel):
    customer = (
        panel.orderBy("cutoff_date", "customer_id")
        .limit(1)
        .drop("customer_id", "cutoff_date", "target")
    )
    constant_panel = materialize(
        customer.selectExpr("*", "explode(sequence(0, 3)) AS customer_id").selectExpr(
            "*",
            "date_add(date '2024-01-31', int(customer_id > 1)) AS cutoff_date",
            "customer_id % 2 AS target",
        )
    )
    learners = [BoostingLearner(trees=60), *FAST_LEARNERS[1:]]
    predictions = to_pandas(
        backtest(
            constant_panel, PanelSizes(constant_panel).fittable_folds(), learners
        ).predictions
    )
    assert (
        len(predictions) == 6 and predictions.purchase_probability.between(0, 1).all()
    )


def test_single_class_panel_returns_empty_results(panel):
    positives = panel.where("target = 1")
    assert (
        backtest(positives, PanelSizes(positives).fittable_folds())
        .fold_metrics()
        .isEmpty()
    )
    assert (
        logistic.odds_ratios(positives).isEmpty()
        and logistic.eliminate_features(positives, MODEL_INPUTS).isEmpty()
    )
    assert tune_forest(positives).isEmpty() and forecast(positives, positives).isEmpty()


def test_clusters_converge_with_lower_inertia_than_rule_based_segments(spark, folder):
    customers = to_pandas(
        models.rfm_clusters(spark, folder).withColumn("segment", segment())
    )
    points = np.log1p(customers[["frequency", "gross_monetary"]]).assign(
        recency=customers.recency
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(customers.cluster_no).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.recency.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(
        customers.squared_distance,
        distances[np.arange(len(points)), customers.cluster_no - 1],
    )
    assert np.mean(distances.argmin(axis=1) + 1 == customers.cluster_no) >= 0.99
    segment_inertia = (
        ((points - points.groupby(customers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert customers.squared_distance.sum() <= segment_inertia


@pytest.mark.parametrize(
    "recencies", [[], [5], [5, 5], [5, 5, 9], [0] * 500 + [1, 2, 150]]
)
def test_low_cardinality_input_yields_one_cluster_per_distinct_point(spark, recencies):
    schema = build_schema(
        customer_id=LONG, recency=LONG, frequency=LONG, gross_monetary=DOUBLE
    )
    customers = create_literal_df(
        spark, [(i, recency, 1, 0.1) for i, recency in enumerate(recencies)], schema
    )
    clusters = set(
        collect_sorted_rows(cluster_by_rfm(customers), "cluster_no", "recency")
    )
    assert clusters == set(enumerate(sorted(set(recencies)), 1))
