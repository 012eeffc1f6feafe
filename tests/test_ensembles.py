"""Tests for random forests and gradient-boosted trees: parity with MLlib and resource usage during training."""

import gc
import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rebuy.learning import ensembles
from rebuy.learning.backtest import backtest
from rebuy.learning.folds import PanelSizes
from rebuy.learning.learners import BoostingLearner, ForestLearner
from rebuy.learning.models import score
from rebuy.learning.trees import (
    NUM_BINS,
    find_leaf_indices,
    make_leaves,
    split_outcomes,
    sum_leaf_values,
)
from rebuy.sources.folders import materialize
from rebuy.sources.stored import StoredModel

INPUTS = ("a", "b", "c", "constant")
FOREST = ForestLearner(inputs=INPUTS, trees=40, max_depth=7, inputs_per_split=3)
BOOSTING = BoostingLearner(inputs=INPUTS, trees=5)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a panel with three cutoff dates and low-cardinality features, so each value gets its own bin."""
    features_df = spark.range(0, 6000, 1, 2).selectExpr(
        "id AS customer_id",
        "date_add(date '2024-01-31', int(id % 3)) AS cutoff_date",
        *(f"pmod(xxhash64(id, '{name}'), 20) AS {name}" for name in "abc"),
        "1D AS constant",
    )
    return materialize(
        features_df.selectExpr(
            "*", "int(pmod(xxhash64(customer_id), 500) < a * b + 6 * c) AS target"
        )
    )


@pytest.fixture
def binned_sets(monkeypatch):
    """Record the training sets that trees are fitted on."""
    training_sets = []
    original_blocks = ensembles._blocks
    monkeypatch.setattr(
        ensembles,
        "_blocks",
        lambda *args: training_sets.extend(args[1]) or original_blocks(*args),
    )
    return training_sets


def _collect_probabilities(scored_df):
    return (
        scored_df.select("customer_id", "purchase_probability")
        .toArrow()
        .sort_by("customer_id")[1]
        .to_numpy()
    )


def _run_mllib_reference(classifier, df):
    """Fit an MLlib classifier and return its predicted probabilities and feature importances."""
    assembled_df = VectorAssembler(
        inputCols=list(INPUTS), outputCol="features"
    ).transform(df)
    model = classifier.fit(assembled_df).copy()
    scored_df = model.transform(assembled_df).withColumn(
        "purchase_probability", vector_to_array(F.col("probability"))[1]
    )
    return _collect_probabilities(scored_df), model.featureImportances.toArray()


def _serialize_trees(model):
    return [tree.tobytes() for tree in model.stages[0].trees]


def test_boosting_without_sampling_matches_mllib(rows, monkeypatch):
    monkeypatch.setattr(ensembles, "CACHE_ROUNDS", 2)
    monkeypatch.setattr(ensembles, "CHECKPOINT_ROUNDS", 4)
    learner = replace(BOOSTING, trees=6, row_share=1.0, input_share=1.0, partitions=2)
    [model] = learner.fit(rows, [PanelSizes(rows).whole()])
    mllib_probs, mllib_importances = _run_mllib_reference(learner._classifier(), rows)
    assert _collect_probabilities(score(model, rows)) == pytest.approx(
        mllib_probs, abs=1e-5
    )
    assert model.stages[0].importances() == pytest.approx(mllib_importances, abs=1e-5)


def test_forest_matches_mllib_within_sampling_noise(rows):
    training_set = PanelSizes(rows).whole()
    [model] = replace(FOREST, partitions=2).fit(rows, [training_set])
    weight_col = F.when(F.col("target") == 1, training_set.class_weight(1)).otherwise(
        training_set.class_weight(0)
    )
    classifier = FOREST._classifier().setWeightCol("weight")
    weighted_df = rows.withColumn("weight", weight_col)
    (mllib_probs, mllib_importances), (reseeded_probs, _) = (
        _run_mllib_reference(classifier.setSeed(seed), weighted_df) for seed in (42, 43)
    )
    assert (
        np.abs(_collect_probabilities(score(model, rows)) - mllib_probs).mean()
        < 1.2 * np.abs(reseeded_probs - mllib_probs).mean()
    )
    assert model.stages[0].importances() == pytest.approx(mllib_importances, abs=0.03)

    bins = np.random.default_rng(1).integers(0, 20, (4, 200), np.uint8)
    for tree in model.stages[0].trees:
        assert tree["depth"].max() == 7
        node_indices = np.zeros(200, int)
        for _ in range(7):
            node_indices = tree["left"][node_indices] + (
                bins[tree["input"][node_indices], np.arange(200)]
                > tree["cut"][node_indices]
            )
        assert (find_leaf_indices(tree, bins) == node_indices).all()


def test_bootstrap_samples_are_poisson_and_differ_between_trees():
    rng = np.random.default_rng(2)
    block = (
        0,
        np.arange(NUM_BINS, dtype=np.uint8)[None],
        np.zeros(NUM_BINS, np.uint8),
        rng.integers(0, 2**32, NUM_BINS, "u4"),
        0,
    )
    class_counts = ensembles._compute_class_counts(
        [block],
        dict.fromkeys(range(2000), make_leaves([0])),
        seed=42,
        inputs=1,
        tried=1,
    )
    sample_counts = np.array(
        [histogram[0, 0, 0] for _, histogram in class_counts], float
    )
    assert (
        sample_counts.mean(),
        sample_counts.var(),
        np.mean(sample_counts == 0),
    ) == pytest.approx((1, 1, 1 / np.e), abs=0.03)
    assert np.abs(np.corrcoef(sample_counts.T) - np.eye(NUM_BINS)).max() < 0.15


def test_forest_caches_few_bytes_per_row_regardless_of_tree_count(rows, monkeypatch):
    block_rdds = []
    original_blocks = ensembles._blocks
    monkeypatch.setattr(
        ensembles,
        "_blocks",
        lambda *args: block_rdds.append(original_blocks(*args)) or block_rdds[-1],
    )
    replace(FOREST, trees=300, max_depth=1, partitions=2).fit(
        rows, [PanelSizes(rows).whole()]
    )
    assert (
        not block_rdds[0].is_cached
        and len(pickle.dumps(block_rdds[0].collect())) < 10 * 6000
    )


def test_boosting_shares_passes_across_folds_and_matches_standalone_fit(
    rows, monkeypatch
):
    sizes = PanelSizes(rows)
    learner = replace(BOOSTING, trees=3, partitions=2)
    training_sets = [*(fold.training for fold in sizes.folds()), sizes.whole()]
    reduce_calls = []
    original_tree_reduce = ensembles.RDD.treeReduce
    monkeypatch.setattr(
        ensembles.RDD,
        "treeReduce",
        lambda *args: reduce_calls.append(1) or original_tree_reduce(*args),
    )
    models = learner.fit(rows, training_sets)
    assert len(reduce_calls) == 3 * 3
    assert _serialize_trees(models[1]) == _serialize_trees(
        replace(learner, partitions=3).fit(rows, training_sets[1:2])[0]
    )


@pytest.mark.parametrize(
    "learner", [FOREST, BOOSTING], ids=lambda learner: learner.name
)
def test_saved_trees_do_not_depend_on_partitions_or_blocks(
    spark, rows, learner, monkeypatch, tmp_path
):
    learner = replace(learner, trees=2, max_depth=2)
    training_sets = [PanelSizes(rows).whole()]
    stored_model = StoredModel(spark, str(tmp_path))
    stored_model.write(*replace(learner, partitions=1).fit(rows, training_sets))
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 300)
    monkeypatch.setattr(ensembles, "BLOCKS_HELD", 2)
    reloaded_model = stored_model.read()
    assert _serialize_trees(reloaded_model) == _serialize_trees(
        *replace(learner, partitions=3).fit(rows, training_sets)
    )
    importances = reloaded_model.stages[0].importances()
    assert importances.sum() == pytest.approx(1) and importances[-1] == 0


def test_partition_count_starts_at_core_count_and_scales_with_row_count(spark, rows):
    num_cores = spark.sparkContext.defaultParallelism
    training_set = PanelSizes(rows).whole()
    learner = replace(BOOSTING, partitions=5 * num_cores)
    partitioned_dfs = [
        learner._in_tasks(rows, replace(training_set, rows=row_count))
        for row_count in (6000, 10_000_000 * num_cores)
    ]
    assert [df.rdd.getNumPartitions() for df in partitioned_dfs] == [
        num_cores,
        3 * num_cores,
    ]


def test_boosting_builds_histograms_only_for_smaller_child_of_each_split(
    rows, monkeypatch
):
    pass_histograms = []
    original_tree_reduce = ensembles.RDD.treeReduce
    monkeypatch.setattr(
        ensembles.RDD,
        "treeReduce",
        lambda *args: pass_histograms.append(original_tree_reduce(*args))
        or pass_histograms[-1],
    )
    learner = replace(
        BOOSTING,
        inputs=INPUTS[:3],
        trees=1,
        max_depth=4,
        row_share=1.0,
        input_share=1.0,
        partitions=2,
    )
    [model] = learner.fit(rows, [PanelSizes(rows).whole()])
    row_counts = [histograms[0][0, :, 0].sum() for histograms in pass_histograms]
    assert (
        len(row_counts) == 4 and row_counts[0] == 6000 and max(row_counts[1:]) <= 3000
    )
    assert _collect_probabilities(score(model, rows)) == pytest.approx(
        _run_mllib_reference(learner._classifier(), rows)[0], abs=1e-5
    )


def test_boosting_task_leaves_few_gc_tracked_objects(spark):
    compute_histograms = ensembles._compute_residual_histograms

    def count_gc_objects_after_task(_):
        list(compute_histograms([], trees={}, rounds=[], seed=(1, 1), row_share=1.0))
        return len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_gc_objects_after_task).max()
        < 20_000
    )


def test_forest_leaves_no_histogram_shuffle_files(spark, rows):
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc().env().blockManager().getLocalDiskDirs()
    ]
    training_sets = [PanelSizes(rows).whole()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    replace(FOREST, trees=4, partitions=2).fit(rows, training_sets)
    # Only two shuffles may remain: the rows used to compute bin edges and the training rows.
    assert (
        len({path.name.split("_")[1] for path in list_shuffle_files() - existing_files})
        <= 2
    )


@pytest.mark.parametrize(
    "learner", [FOREST, BOOSTING], ids=lambda learner: learner.name
)
def test_folds_with_same_training_set_share_one_fit(rows, learner, binned_sets):
    learner = replace(learner, trees=2, max_depth=2, partitions=2)
    first_fold, second_fold = PanelSizes(rows).folds()
    result = backtest(
        rows,
        [first_fold, replace(second_fold, training=first_fold.training)],
        [learner],
    )
    assert binned_sets == [first_fold.training] and result.tuned.count() == 2
    [standalone_model] = learner.fit(rows, [first_fold.training])
    assert (
        _collect_probabilities(result.predictions)
        == _collect_probabilities(
            score(standalone_model, rows[~first_fold.training.holds_row()])
        )
    ).all()


def test_forests_differing_only_in_depth_share_one_fit_and_match_standalone_fits(
    rows, binned_sets
):
    fold = PanelSizes(rows).folds()[-1]
    forest = replace(FOREST, trees=3, partitions=2)
    param_grid = [(2, 10), (5, 10), (3, 400), (0, 10), (9, 400)]
    variants = [
        replace(
            forest,
            name=f"{depth}/{leaf_size}",
            max_depth=depth,
            min_leaf_rows=leaf_size,
        )
        for depth, leaf_size in param_grid
    ]
    predictions_df = backtest(rows, [fold], variants).predictions
    assert len(binned_sets) == 2
    for variant in variants:
        expected_df = score(
            *variant.fit(rows, [fold.training]),
            rows.filter(F.col("cutoff_date") == fold.test_cutoff),
        )
        assert (
            _collect_probabilities(
                predictions_df.filter(F.col("model") == variant.name)
            )
            == _collect_probabilities(expected_df)
        ).all()


def test_bootstrap_count_equals_number_of_poisson_bounds_reached():
    bounds = ensembles._POISSON_BOUNDS
    draws = np.concatenate([bounds - 1, bounds, np.array([0, 2**32 - 1], np.uint32)])
    row_indices, sample_counts = ensembles._bootstrap_sample(draws)
    assert (
        sample_counts.all()
        and (
            np.bincount(row_indices, sample_counts)
            == (draws[:, None] >= bounds).sum(axis=1)
        ).all()
    )


@pytest.mark.parametrize(
    "learner", [FOREST, BOOSTING], ids=lambda learner: learner.name
)
def test_training_rows_are_shuffled_as_one_byte_per_feature(
    spark, learner, monkeypatch
):
    feature_names = [f"input_{i}" for i in range(15)]
    base_exprs = (
        "id AS customer_id",
        "date '2024-01-31' AS cutoff_date",
        "int(id % 2) AS target",
    )
    feature_exprs = [
        f"rand({seed}) AS {name}" for seed, name in enumerate(feature_names)
    ]
    wide_df = materialize(
        spark.range(0, 20_000, 1, 2).selectExpr(*base_exprs, *feature_exprs)
    )
    training_sets = [PanelSizes(wide_df).whole()]
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc().env().blockManager().getLocalDiskDirs()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    # Keep references to the block RDDs so Spark does not clean up their shuffle files.
    existing_files = list_shuffle_files()
    block_rdds = []
    original_blocks = ensembles._blocks
    monkeypatch.setattr(
        ensembles,
        "_blocks",
        lambda *args: block_rdds.append(original_blocks(*args)) or block_rdds[-1],
    )
    replace(learner, inputs=feature_names, trees=1, max_depth=1, partitions=2).fit(
        wide_df, training_sets
    )
    assert (
        0
        < sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        < 24 * 20_000
    )


def _random_tree(rng, depth):
    tree = make_leaves(rng.random(1))
    for level in range(depth):
        nodes = np.flatnonzero(tree["depth"] == level)
        split_nodes = nodes[(rng.random(len(nodes)) < 0.8) | (nodes == nodes[0])]
        tree["left"][split_nodes] = len(tree) + 2 * np.arange(len(split_nodes))
        tree["input"][split_nodes], tree["cut"][split_nodes] = rng.integers(
            0, 15, len(split_nodes)
        ), rng.integers(0, NUM_BINS, len(split_nodes))
        tree = np.concatenate(
            [tree, make_leaves(rng.random(2 * len(split_nodes)), len(tree), level + 1)]
        )
    return tree


@pytest.mark.parametrize("size", [0, 1, 1003])
def test_bitwise_leaf_lookup_matches_naive_traversal(size):
    rng = np.random.default_rng(3)
    trees = [_random_tree(rng, depth) for depth in range(13)]
    bins = rng.integers(0, NUM_BINS, (15, size), np.uint8)
    outcomes = split_outcomes(trees, bins)
    row_indices = np.arange(size)
    expected_sums = np.zeros(size)
    for tree in trees:
        node_indices = np.zeros(size, int)
        for _ in range(12):
            node_indices = tree["left"][node_indices] + (
                bins[tree["input"][node_indices], row_indices]
                > tree["cut"][node_indices]
            )
        assert (
            find_leaf_indices(tree, bins, row_indices[::3], outcomes)
            == node_indices[::3]
        ).all()
        expected_sums += tree["value"][node_indices]
    assert (sum_leaf_values(trees, bins, np.zeros(size)) == expected_sums).all()


def test_splits_are_evaluated_once_per_block_for_all_trees_that_fit_in_memory(
    monkeypatch,
):
    rng, split_calls = np.random.default_rng(4), []
    trees = {tree_id: _random_tree(rng, 6) for tree_id in range(5)}
    array_specs = (NUM_BINS, (15, 500), "u1"), (2, 500, "u1"), (2**32, 500, "u4")
    blocks = [
        (0, *(rng.integers(0, *spec) for spec in array_specs), 0) for _ in range(2)
    ]
    monkeypatch.setattr(
        ensembles,
        "split_outcomes",
        lambda *args: split_calls.append(1) or split_outcomes(*args),
    )
    batched_counts = dict(
        ensembles._compute_class_counts(blocks, trees, seed=42, inputs=15, tried=3)
    )
    assert len(split_calls) == len(blocks)
    monkeypatch.setattr(ensembles, "split_outcomes", lambda *_: split_calls.append(1))
    monkeypatch.setattr(ensembles, "CELLS_HELD", 1)
    unbatched_counts = dict(
        ensembles._compute_class_counts(blocks, trees, seed=42, inputs=15, tried=3)
    )
    assert len(split_calls) == len(blocks) * (1 + len(trees))
    assert all(
        np.array_equal(batched_counts[tree_id], unbatched_counts[tree_id])
        for tree_id in trees
    )


def test_concurrent_forest_fits_share_cores_in_proportion_to_row_count(
    spark, rows, monkeypatch
):
    panel_df = rows.withColumn(
        "cutoff_date", F.expr("date_add(date '2024-01-31', int(customer_id % 5))")
    )
    partitions_by_row_count = {}
    original_blocks = ensembles._blocks

    def record_partition_count(packed_df, training_sets):
        partitions_by_row_count[training_sets[0].rows] = (
            packed_df.rdd.getNumPartitions()
        )
        return original_blocks(packed_df, training_sets)

    monkeypatch.setattr(ensembles, "_blocks", record_partition_count)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    backtest(
        panel_df, PanelSizes(panel_df).folds(), [replace(FOREST, trees=1, max_depth=1)]
    )
    assert partitions_by_row_count == {1200: 2, 2400: 4, 3600: 5, 4800: 7}


def test_training_rows_are_cached_deserialized_to_avoid_decompression(
    rows, monkeypatch
):
    storage_levels = []
    original_persist = ensembles.RDD.persist
    monkeypatch.setattr(
        ensembles.RDD,
        "persist",
        lambda rdd, level: storage_levels.append(level) or original_persist(rdd, level),
    )
    monkeypatch.setattr(ensembles, "CACHE_ROUNDS", 1)
    replace(BOOSTING, trees=2, max_depth=1, partitions=2).fit(
        rows, [PanelSizes(rows).whole()]
    )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2


def test_rows_per_task_stay_bounded_with_few_shuffle_partitions(
    spark, rows, monkeypatch
):
    monkeypatch.setattr("rebuy.learning.learners.TASK_ROWS", 500)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    training_set = PanelSizes(rows).whole()
    partition_sizes = (
        FOREST._in_tasks(rows, training_set)
        .rdd.map(lambda batch: len(batch.bought))
        .glom()
        .map(sum)
        .collect()
    )
    assert sum(partition_sizes) == 6000 and max(partition_sizes) <= 500
    assert (
        replace(FOREST, partitions=3)
        ._in_tasks(rows, training_set)
        .rdd.getNumPartitions()
        == 3
    )


def test_holdout_backtest_scales_partitions_with_row_count_for_both_ensembles(
    spark, rows, monkeypatch
):
    learners = [
        replace(learner, trees=1, max_depth=2) for learner in (FOREST, BOOSTING)
    ]
    holdout = PanelSizes(rows).folds()[-1:]
    expected = sorted(backtest(rows, holdout, learners).predictions.collect())
    block_rdds = []
    original_blocks = ensembles._blocks
    monkeypatch.setattr(
        ensembles,
        "_blocks",
        lambda *args: block_rdds.append(rdd := original_blocks(*args)) or rdd,
    )
    monkeypatch.setattr("rebuy.learning.learners.TASK_ROWS", 400)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    assert sorted(backtest(rows, holdout, learners).predictions.collect()) == expected
    assert [rdd.getNumPartitions() for rdd in block_rdds] == [12, 12]
