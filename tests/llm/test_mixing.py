"""Tests for budget allocation against hand-computed and recursive water-filling, and for sampling to those budgets."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rebuy.llm.mixing import MixtureLevel, Mixture, compute_leaf_budgets, sample_mixture
from tests.llm.support import uses_python_worker, table, with_conflicting_columns

DOCS_SCHEMA = (
    "doc_id long, text string, domain string, lang string, source string, size long"
)


def _allocate_by_water_filling(capacities, weights, budget, path=()):
    """Recursively allocate the budget by weight, redistributing any excess from children at capacity."""
    if path in capacities:
        return {path: budget}
    child_capacities = Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacities[leaf[len(path)]] += capacity
    shares = dict.fromkeys(child_capacities, 0.0)
    while (
        unsaturated := [
            name for name in child_capacities if shares[name] < child_capacities[name]
        ]
    ) and budget - sum(shares.values()) > 1e-6:
        rate = (budget - sum(shares.values())) / sum(
            weights.get(name, 1) for name in unsaturated
        )
        shares |= {
            name: min(
                child_capacities[name], shares[name] + rate * weights.get(name, 1)
            )
            for name in unsaturated
        }
    child_allocations = [
        _allocate_by_water_filling(capacities, weights, share, (*path, name))
        for name, share in shares.items()
    ]
    return {
        leaf: share
        for allocation in child_allocations
        for leaf, share in allocation.items()
    }


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    source_sizes = [
        ("a", "small", 10),
        ("a", "large", 900),
        ("b", "only", 900),
        ("c", "tiny", 20),
        ("c", "off", 900),
    ]
    docs_df = table(
        spark, source_sizes, "domain string, source string, size long"
    ).selectExpr("*", "1 doc_id", "'' text")
    mixture = Mixture(
        (
            MixtureLevel("domain", "domain"),
            MixtureLevel("source", "source", {("c", "off"): 0}),
        ),
        600,
        max_epochs=2,
    )
    budgets = {
        row.source: row.budget
        for row in compute_leaf_budgets(docs_df, mixture, "size").collect()
    }
    assert budgets == {"small": 20, "large": 260, "only": 280, "tiny": 40}


def test_each_leaf_samples_shortest_prefix_of_shuffled_epochs_that_meets_budget(
    spark, many_slices, no_broadcasts
):
    rng = random.Random(1)
    weights = {"web": 1, "books": 3, "en": 2, "de": 1, "s0": 0.5}
    level_values = [("web", "books"), ("en", "de"), ("s0", "s1", "s2")]
    paths = [
        [rng.choices(values, (12, 2, 1)[: len(values)])[0] for values in level_values]
        for _ in range(900)
    ]
    rows = [
        (doc_id, None, *path, rng.randint(1, 40)) for doc_id, path in enumerate(paths)
    ]
    available_tokens = Counter()
    for row in rows:
        available_tokens[row[2:5]] += row[5]
    budgets = _allocate_by_water_filling(
        {leaf: 3 * token_count for leaf, token_count in available_tokens.items()},
        weights,
        9000,
    )
    levels = tuple(
        MixtureLevel(name, name, weights) for name in ("domain", "lang", "source")
    )

    samples_by_leaf = defaultdict(list)
    sampled_df = sample_mixture(
        table(spark, rows, DOCS_SCHEMA), Mixture(levels, 9000, 3), "size"
    )
    for row in sampled_df.orderBy("epoch", "shuffle_key").collect():
        samples_by_leaf[row[2:5]].append(row)
    assert samples_by_leaf.keys() == budgets.keys()
    for leaf, sample in samples_by_leaf.items():
        token_count = sum(row.n_tokens for row in sample)
        assert token_count - sample[-1].n_tokens < round(budgets[leaf]) <= token_count
        assert len({(row.doc_id, row.epoch) for row in sample}) == len(sample)
        assert (
            sum(row.n_tokens for row in sample if row.epoch < sample[-1].epoch)
            == sample[-1].epoch * available_tokens[leaf]
        )


def test_larger_budget_extends_sample_and_different_seed_changes_it(spark):
    docs_df = spark.range(400).selectExpr("id AS doc_id", "'two words' AS text")

    def sample_doc_ids(df, budget, seed):
        return {
            row.doc_id
            for row in sample_mixture(
                df, Mixture((MixtureLevel("all", F.lit("all")),), budget, seed=seed)
            ).collect()
        }

    baseline_ids = sample_doc_ids(docs_df, 100, 0)
    assert (
        len(baseline_ids) == 50
        and baseline_ids < sample_doc_ids(docs_df.repartition(5), 300, 0)
        and baseline_ids != sample_doc_ids(docs_df, 100, 1)
    )


def test_handles_edge_case_rows_and_budget_exceeding_max_epochs(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "word " * 100_000, "s"),
        (2, None, "s"),
        (3, " ", "empty"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string"),
        "epoch",
        "unit",
        "path",
    )
    sampled_df = sample_mixture(
        docs_df, Mixture((MixtureLevel("source", "source"),), 10**9, max_epochs=2)
    )
    assert not uses_python_worker(sampled_df) and sampled_df.columns == [
        *docs_df.columns,
        "n_tokens",
        "shuffle_key",
    ]
    actual = Counter(
        (row.doc_id, row.n_tokens, row.epoch) for row in sampled_df.collect()
    )
    assert actual == {
        (1, 2, 0): 2,
        (1, 2, 1): 2,
        (None, 100_000, 0): 1,
        (None, 100_000, 1): 1,
    }


def test_handles_empty_input_and_rejects_negative_weight(spark):
    assert (
        sample_mixture(
            table(spark, [], DOCS_SCHEMA), Mixture((MixtureLevel("source", "source"),))
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        Mixture((MixtureLevel("source", "source", {"s": -1}),))
