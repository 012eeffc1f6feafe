"""Distributed union-find and connected components for similarity graphs with bucketed candidate pairs."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.operators.joins import lookup_join
from rebuy.sources.folders import materialize, materialize_with_counts

# Initial number of pivots per bucket, and its growth factor per iteration.
_FIRST_PIVOTS, _PIVOT_GROWTH = 1, 48
_SAMPLING_RANGE = 1 << 40


class Components(NamedTuple):
    """Materialized mapping from each non-root ``node`` to its ``component``, identified by its smallest node."""

    table: DataFrame | None = None
    size: int = 0

    def label(
        self, df: DataFrame, node_col: str = "node", output_col: str = "component"
    ) -> DataFrame:
        """Add the component id of each row's node. An isolated node is its own component."""
        if not self.size:
            return df.withColumn(output_col, F.col(node_col))
        roots = self.table.select(
            F.col("node").alias(node_col), F.col("component").alias(output_col)
        )
        labelled = lookup_join(
            df.drop(output_col), roots, [node_col], "left", lookup_rows=self.size
        )
        return labelled.withColumn(output_col, F.coalesce(output_col, node_col))

    def union(self, new_edges: DataFrame, num_edges: int) -> "Components":
        """Return the components after adding at most ``num_edges`` materialized (``left``, ``right``) edges.

        Each iteration hooks every node to its smallest neighbour, applies path halving and rewires the other edges
        to their endpoints' parents. The number of iterations is therefore logarithmic in the longest path.
        """
        if not num_edges:
            return self
        edges = _orient_edges(new_edges, F.col("left"), F.col("right"))
        edges = edges.unionByName(self.table) if self.size else edges
        size = num_edges + self.size
        num_changed = num_edges
        while num_changed:
            edges, size, num_changed = materialize_with_counts(
                _hook_and_halve(edges, size), F.col("moved")
            )
            edges = edges.drop("moved")
        return Components(edges, size)


def filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Drop singleton buckets, then apply ``deduplicate_buckets``. The postings are scanned twice."""
    shared_buckets, num_buckets = materialize_with_counts(
        postings.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return deduplicate_buckets(
        lookup_join(
            postings, shared_buckets, ["bucket"], "left_semi", lookup_rows=num_buckets
        )
    )


def deduplicate_buckets(postings: DataFrame) -> DataFrame:
    """Keep the postings of one bucket per distinct set of nodes, and add ``bucket_size``."""
    postings = materialize(postings)
    unique_buckets, num_buckets = materialize_with_counts(
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("bucket_size"),
            F.bit_xor(F.xxhash64("node")).alias("nodes"),
        )
        .groupBy("bucket_size", "nodes")
        .agg(F.min("bucket").alias("bucket"))
        .drop("nodes")
    )
    return lookup_join(
        postings, unique_buckets, ["bucket"], "inner", lookup_rows=num_buckets
    )


def connect_buckets(
    postings: DataFrame,
    is_compatible: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame, int], DataFrame] | None = None,
) -> tuple[Components, DataFrame]:
    """Link matching nodes within buckets. Return the connected components and the pairs rejected by ``verify``.

    ``postings`` must contain ``bucket``, ``node``, ``rank`` (lower for nodes with a high expected degree) and
    any columns needed by ``is_compatible``, a cheap prefilter that takes two postings as structs. ``verify``
    takes a materialized DataFrame of distinct (``left``, ``right``) pairs and its row count, and adds ``linked``.
    If it is omitted, all compatible pairs are linked.

    Pivots avoid an all-pairs comparison within each bucket. In each iteration, a few pivots are compared with
    the members of other components and then removed from the bucket. The pivots are its best-ranked member and
    a growing sample from outside its largest component. A bucket is resolved once one component remains in it.
    Every pair is therefore either compared or already connected, and a cluster of duplicates needs a roughly
    linear number of comparisons.
    """
    members, num_members = materialize_with_counts(postings)
    columns = members.columns
    components = Components()
    rejected = []
    num_pivots = _FIRST_PIVOTS
    while True:
        members, num_members, num_unresolved = materialize_with_counts(
            _with_pivots(components.label(members), num_pivots, num_members),
            F.col("outsiders") > num_pivots,
        )
        edges, num_edges = materialize_with_counts(
            _generate_pivot_pairs(members, is_compatible)
        )
        rejected.append(edges.limit(0))
        if verify and num_edges:
            checked_pairs = verify(edges, num_edges).select("left", "right", "linked")
            checked_pairs, _, num_edges = materialize_with_counts(
                checked_pairs, F.col("linked")
            )
            edges, rejected[-1] = checked_pairs.filter("linked"), checked_pairs.filter(
                "not linked"
            ).drop("linked")
        components = components.union(edges, num_edges)
        if not num_unresolved:
            return components, reduce(DataFrame.unionByName, rejected)
        members = members.filter(
            ~F.col("pivot") & (F.col("outsiders") > num_pivots)
        ).select(*columns)
        num_members = num_unresolved
        num_pivots = num_pivots * _PIVOT_GROWTH


def join_pair_members(
    pairs: DataFrame, num_pairs: int, members: DataFrame
) -> DataFrame:
    """Join ``num_pairs`` materialized pairs to the rows of both nodes, added as the structs ``one`` and ``other``.

    Only referenced rows are shuffled. Spark splits the skewed partition of a node that appears in many pairs.
    """
    pair_nodes = pairs.select(
        F.explode(F.array("left", "right")).alias("node")
    ).distinct()
    node_rows = lookup_join(
        members, pair_nodes, ["node"], "left_semi", lookup_rows=2 * num_pairs
    ).select("node", F.struct("*"))
    return pairs.join(node_rows.toDF("left", "one"), "left").join(
        node_rows.toDF("right", "other"), "right"
    )


def with_group_min(
    df: DataFrame, group_col: str, value: Column, output_col: str = "first"
) -> DataFrame:
    """Add the minimum ``value`` within each ``group_col`` group. Scales to arbitrarily large groups."""
    groups = df.groupBy(group_col).agg(
        F.min(value).alias(output_col), F.count("*").alias("rows")
    )
    group_mins, num_groups = materialize_with_counts(
        groups.filter(F.col("rows") > 1).drop("rows")
    )
    return lookup_join(
        df, group_mins, [group_col], "left", lookup_rows=num_groups
    ).withColumn(output_col, F.coalesce(output_col, value))


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    return edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("component"),
        *extra_cols
    )


def _hook_and_halve(edges: DataFrame, num_edges: int) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("component").alias("parent"))
    hooked = lookup_join(edges, parents, ["node"], "left", lookup_rows=num_edges)
    hooked = lookup_join(
        hooked,
        parents.toDF("component", "above"),
        ["component"],
        "left",
        lookup_rows=num_edges,
    )
    is_tree_edge = F.col("component") == F.col("parent")
    changed = (~is_tree_edge | F.col("above").isNotNull()).alias("moved")
    src = F.when(is_tree_edge, F.col("node")).otherwise(F.col("parent"))
    rewired = _orient_edges(hooked, src, F.coalesce("above", "component"), changed)
    return rewired.groupBy("node", "component").agg(F.max("moved").alias("moved"))


def _with_pivots(members: DataFrame, num_pivots: int, num_members: int) -> DataFrame:
    """Keep multi-component buckets, adding ``pivot`` and ``outsiders`` (node count outside the largest component)."""
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("nodes"), F.min(F.struct("rank", "node")).alias("best"))
        .groupBy("bucket")
        .agg(
            F.min("best")["node"].alias("leader"),
            F.max(F.struct("nodes", "component"))["component"].alias("core"),
            (F.sum("nodes") - F.max("nodes")).alias("outsiders"),
        )
        .filter(F.col("outsiders") > 0)
    )
    # A node has the same sampling hash in every bucket, so its buckets generate the same few candidate pairs.
    is_sampled = (
        F.pmod(F.xxhash64("node", F.lit(num_pivots)), F.lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
        * F.col("outsiders")
        < num_pivots
    )
    is_pivot = (F.col("node") == F.col("leader")) | (
        (F.col("component") != F.col("core")) & is_sampled
    )
    joined = lookup_join(
        members, unresolved_buckets, ["bucket"], "inner", lookup_rows=num_members // 2
    )
    return joined.withColumn("pivot", is_pivot).drop("leader", "core")


def _generate_pivot_pairs(
    members: DataFrame, is_compatible: Callable[[Column, Column], Column]
) -> DataFrame:
    """Generate candidate pairs from pivots. Both join sides are plain shuffles, so Spark can split skewed partitions."""
    pivots = members.filter("pivot").select("bucket", F.struct("*").alias("one"))
    candidates = members.select("bucket", F.struct("*").alias("other"))
    pivot, candidate = F.col("one"), F.col("other")
    return (
        pivots.join(candidates, "bucket")
        .filter(
            (pivot.component != candidate.component)
            & (~candidate.pivot | (pivot.node < candidate.node))
            & is_compatible(pivot, candidate)
        )
        .select(
            F.least(pivot.node, candidate.node).alias("left"),
            F.greatest(pivot.node, candidate.node).alias("right"),
        )
        .distinct()
    )
