"""Corpus sampling to target mixture weights over a tree of domains, languages and sources.

A token budget is allocated from the root to the leaves in proportion to the weights. Each node is capped at the
tokens its documents supply in the allowed epochs. Any shortfall is redistributed to its siblings, and moves up
to the parent's siblings only when all of them are at capacity. Each leaf then fills its budget with the first
documents from a sequence of seeded shuffles, one per epoch.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.expressions import document_key, null_to_empty, pack_rows, unpack_rows
from rebuy.operators.joins import lookup_join
from rebuy.operators.ranking import with_running_totals
from rebuy.sources.folders import materialize, materialize_with_counts

UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that identifies its nodes, and their weights relative to their siblings.

    Each key of ``weights`` is a node name, or a tuple giving the full path from the top level to a specific node.
    """

    name: str
    column: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0


@dataclass(frozen=True)
class Mixture:
    """Mixture settings: the tree levels, total token budget (the corpus size by default) and epoch limit per leaf."""

    levels: tuple[MixtureLevel, ...]
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in self.levels
            for weight in (level.default_weight, *level.weights.values())
        ]
        if (
            not self.levels
            or self.max_epochs < 1
            or not all(0 <= weight < math.inf for weight in weights)
        ):
            raise ValueError(
                "A mixture needs a level, an epoch, and finite weights that are not negative."
            )


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words as an approximation of the token count."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+"))


def sample_mixture(
    docs: DataFrame, mixture: Mixture, token_count: Column | str | None = None
) -> DataFrame:
    """Return each sampled row once per ``epoch`` it is in, with ``n_tokens`` and a ``shuffle_key`` for training order.

    ``token_count`` gives each row's size and defaults to its word count. A document is included in full if it
    starts within its leaf's budget, so a leaf overshoots by less than its last document. Sampling is
    deterministic for the same rows and seed.

    A null node name at any level becomes ``unknown``. Rows with a null, zero or negative token count are never
    selected. Duplicate rows each count towards the budget and are selected together, and ids may be null.
    Other columns pass through unless they share a name with a result column.
    """
    keyed = _with_sampling_keys(docs, mixture, token_count)
    units = materialize(
        keyed.groupBy("unit", "path")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    budget = F.col("budget")
    available_tokens = F.col("tokens")
    leaves, count = materialize_with_counts(
        _allocate_leaf_budgets(units, mixture).select(
            F.xxhash64("path").alias("leaf"),
            F.call_function("div", budget, available_tokens).alias("epochs"),
            (budget % available_tokens).alias("remainder"),
        )
    )
    units = units.select("unit", "n_tokens", F.xxhash64("path").alias("leaf"))
    budgeted_units = lookup_join(units, leaves, ["leaf"], "inner", lookup_rows=count)
    budgeted_units = budgeted_units.withColumn(
        "lot", _shuffle_key(mixture, F.col("epochs"))
    )
    ranked = with_running_totals(
        budgeted_units, ["leaf"], ["lot", "unit"], {"tokens": F.col("n_tokens")}
    )
    epochs = F.col("epochs") + (F.col("tokens_before") < F.col("remainder")).cast(
        "long"
    )
    sampled_units, count = materialize_with_counts(
        ranked.filter(epochs > 0).select("unit", epochs.alias("epochs"))
    )

    sampled_rows = (
        lookup_join(keyed, sampled_units, ["unit"], "inner", lookup_rows=count)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("shuffle_key", _shuffle_key(mixture, F.col("epoch")))
    )
    return unpack_rows(sampled_rows, ["n_tokens", "epoch", "shuffle_key"])


def compute_leaf_budgets(
    docs: DataFrame, mixture: Mixture, token_count: Column | str | None = None
) -> DataFrame:
    """Return the allocation ``sample_mixture`` uses: each leaf's name per level, available ``tokens`` and ``budget``."""
    level_columns = [
        F.col("path")[i].alias(level.name) for i, level in enumerate(mixture.levels)
    ]
    return _allocate_leaf_budgets(
        _with_sampling_keys(docs, mixture, token_count), mixture
    ).select(*level_columns, "tokens", "budget")


def _with_sampling_keys(
    docs: DataFrame, mixture: Mixture, token_count: Column | str | None
) -> DataFrame:
    """Pack the rows and add their tree ``path``, ``n_tokens`` and a sampling ``unit`` key shared by duplicate rows."""
    columns = [
        F.col(level.column) if isinstance(level.column, str) else level.column
        for level in mixture.levels
    ]
    path = F.array(
        *(F.coalesce(column.cast("string"), F.lit(UNKNOWN)) for column in columns)
    )
    n_tokens = F.greatest(
        word_count() if token_count is None else token_count, F.lit(0)
    ).cast("long")
    packed = pack_rows(docs, path=path, n_tokens=n_tokens, doc_key=document_key())
    return packed.withColumn("unit", F.xxhash64("doc_key", "path", "n_tokens"))


def _shuffle_key(mixture: Mixture, epoch: Column) -> Column:
    return F.xxhash64(F.lit(mixture.seed), epoch, "unit")


def _allocate_leaf_budgets(df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``path``, ``tokens`` and an integer ``budget`` for each non-empty leaf with no zero weight on its path."""
    leaf_tokens = materialize(df.groupBy("path").agg(F.sum("n_tokens").alias("tokens")))
    num_leaves, corpus_tokens = leaf_tokens.agg(F.count("*"), F.sum("tokens")).first()
    weights = [
        _node_weight(level, depth) for depth, level in enumerate(mixture.levels, 1)
    ]
    total_budget = (
        (corpus_tokens or 0) if mixture.total_tokens is None else mixture.total_tokens
    )
    leaves = leaf_tokens.filter(F.least("tokens", *weights) > 0).withColumn(
        "budget", F.lit(float(total_budget))
    )
    for depth, weight in enumerate(weights, 1):
        leaves = leaves.withColumn("node", F.xxhash64(F.slice("path", 1, depth)))
        nodes = leaves.groupBy(
            F.xxhash64(F.slice("path", 1, depth - 1)).alias("parent"),
            "node",
            weight.alias("weight"),
            "budget",
        ).agg((F.sum("tokens") * mixture.max_epochs).alias("capacity"))
        node_budgets = _split_parent_budgets(nodes, num_leaves)
        leaves = materialize(
            lookup_join(
                leaves.drop("budget"),
                node_budgets,
                ["node"],
                "inner",
                lookup_rows=num_leaves,
            )
        )
    return leaves.select(
        "path", "tokens", F.round("budget").cast("long").alias("budget")
    )


def _node_weight(level: MixtureLevel, depth: int) -> Column:
    path = F.slice("path", 1, depth)
    weights = level.weights.items()
    by_path = [
        F.when(path == F.lit(list(key)), value)
        for key, value in weights
        if isinstance(key, tuple)
    ]
    by_name = [
        F.when(path[depth - 1] == key, value)
        for key, value in weights
        if isinstance(key, str)
    ]
    return F.coalesce(*by_path, *by_name, F.lit(level.default_weight)).cast("double")


def _split_parent_budgets(nodes: DataFrame, num_leaves: int) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, capped at their capacity (water-filling).

    Nodes saturate in ascending order of capacity per unit weight. For each node, assuming all earlier nodes are
    saturated gives a candidate rate of tokens per unit weight for the rest. The actual rate is the maximum of these.
    """
    weight = F.col("weight")
    capacity = F.col("capacity")
    sum_columns = {"weight": weight, "capacity": capacity}
    ranked = with_running_totals(
        nodes, ["parent"], [capacity / weight, "node"], sum_columns
    )
    remaining_budget = F.col("budget") - F.col("capacity_before")
    remaining_weight = F.greatest(
        F.col("weight_total") - F.col("weight_before"), weight
    )
    rates = ranked.groupBy("parent").agg(
        F.max(remaining_budget / remaining_weight).alias("rate")
    )
    nodes_with_rate = lookup_join(
        nodes, rates, ["parent"], "inner", lookup_rows=num_leaves
    )
    return nodes_with_rate.select(
        "node", F.least(capacity, F.col("rate") * weight).alias("budget")
    )
