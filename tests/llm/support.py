"""Synthetic text generators, DataFrame builders and reference implementations for the corpus tests."""

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rebuy.sources.tables import create_literal_df

TEXTS_SCHEMA = "doc_id long, text string"


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows distributed across three partitions."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and with names that operators use internally."""
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*names, "row", "doc_key", "node", "a.b")),
    )


def random_words(rng: random.Random, words: int) -> list[str]:
    """Generate the given number of random lowercase words."""
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], random_words(rng, 1), [*random_words(rng, 1), words[index]]]
        )
    return words


def brute_force_components(
    items: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each item to the smallest item in its connected component by comparing all pairs."""
    labels = {item: item for item in items}
    for left, right in combinations(list(labels), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                item: low if label == high else label for item, label in labels.items()
            }
    return labels


def meets_jaccard_threshold(left: set, right: set, threshold_percent: int) -> bool:
    """Return whether both sets are non-empty and their Jaccard similarity meets the threshold."""
    return bool(left and right) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
