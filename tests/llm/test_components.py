"""Tests that union-find and the pivot passes find the same connected components as an all-pairs comparison."""

import random

from pyspark.sql import functions as F

from rebuy.llm.components import Components, connect_buckets
from tests.llm.support import brute_force_components, table


def _collect_labels(spark, components, nodes):
    return dict(
        components.label(
            table(spark, [(node,) for node in nodes], "node long")
        ).collect()
    )


def test_union_handles_long_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
        (2000, 1000),
    ]
    components = Components().union(
        table(spark, edges, "left long, right long"), len(edges)
    )
    expected = (
        dict.fromkeys(chain, -150)
        | dict.fromkeys([2000, *range(1000, 1100)], 1000)
        | {5000: 5000}
    )
    assert _collect_labels(spark, components, expected) == expected


def test_sparsely_connected_bucket_matches_brute_force(spark):
    nodes = random.Random(2).sample(range(3000), 200)
    postings = table(
        spark, [(0, node, 0) for node in nodes], "bucket long, node long, rank long"
    )
    components, _ = connect_buckets(
        postings, lambda left, right: F.abs(left.node - right.node) <= 6
    )
    assert _collect_labels(spark, components, nodes) == brute_force_components(
        nodes, lambda left, right: abs(left - right) <= 6
    )


def test_comparison_count_is_linear_for_duplicate_group(spark):
    postings = spark.range(5000).selectExpr(
        "explode(array(1L, 2L, 3L)) AS bucket", "id AS node", "id AS rank"
    )
    comparison_counts = []

    def verify(pairs, count):
        comparison_counts.append(count)
        return pairs.withColumn("linked", F.lit(True))

    components, rejected_pairs = connect_buckets(
        postings, lambda left, right: F.lit(True), verify
    )
    assert components.table.groupBy("component").count().collect() == [(0, 4999)]
    assert sum(comparison_counts) < 8 * 5000 and rejected_pairs.isEmpty()
