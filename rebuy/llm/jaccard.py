"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles ordered by ascending frequency, two similar sets must share a shingle in their prefixes. Texts
with the same size and prefix are grouped, so the prefix, length and position filters run on pairs of groups.
Only the pairs that pass are expanded into their members and verified against the full sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.components import connect_buckets, join_pair_members, with_group_min
from rebuy.llm.expressions import (
    document_key,
    pack_rows,
    document_sort_key,
    unpack_rows,
)
from rebuy.llm.footprint import small_footprint
from rebuy.llm.shingles import find_shared_shingles
from rebuy.operators.joins import lookup_join
from rebuy.sources.folders import materialize, materialize_with_counts


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity lies between 1 and 100 percent."
            )

    def prefix(self, size: Column, tokens: Column) -> Column:
        """Return the shared tokens in a set's prefix. Unshared shingles are rarest and occupy the first positions."""
        min_overlap = F.call_function("div", size * self.percent + 99, F.lit(100))
        return F.slice(
            tokens,
            1,
            F.greatest(F.size(tokens) - min_overlap + 1, F.lit(0)).cast("int"),
        )

    def reach(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that can match a set of ``size`` with the given ``overlap``."""
        return (
            F.call_function(
                "div", overlap.cast("long") * (100 + self.percent), F.lit(self.percent)
            )
            - size
        )

    def links(self, one: Column, other: Column) -> Column:
        """Return whether two structs of ``size`` and ``tokens`` meet the similarity threshold."""
        return other.size <= self.reach(
            one.size, F.size(F.array_intersect(one.tokens, other.tokens))
        )


def jaccard_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text that is null or has no words matches nothing, not even its duplicates. A text shorter than a shingle
    counts as one shingle. Texts are not truncated, and the threshold is inclusive. Repeated rows are treated
    as exact duplicates. Rows with a null id are matched like any other. Other columns are ignored.
    """
    return _with_representatives(docs, config).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single copy of the row with the smallest ``doc_id`` in each connected component.

    Rows without words are always kept, and null ids sort last. The schema is unchanged.
    """
    rows = _with_representatives(docs, config).filter(F.col("size") > 0)
    keep_flags = rows.groupBy(
        "doc_key", (F.col("doc_key") == F.col("first.doc_key")).alias("stays")
    ).count()
    affected, count, repeated_count = materialize_with_counts(
        keep_flags.filter("not stays or count > 1"), F.col("stays")
    )
    flagged = lookup_join(
        pack_rows(docs, doc_key=document_key()),
        affected,
        ["doc_key"],
        "left",
        lookup_rows=count,
    )
    unaffected = flagged.filter(F.col("stays").isNull())
    return unpack_rows(
        unaffected.unionByName(flagged.filter("stays").dropDuplicates(["doc_key"]))
        if repeated_count
        else unaffected
    )


def jaccard_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts (``left``, ``right``, ``jaccard``) and a membership table.

    The membership table maps each ``doc_id`` to its ``text_key``, which the pairs reference, and ``n_links``, the
    number of other rows it matches. Edge cases are handled as in ``jaccard_components``. The number of pairs is
    quadratic in the size of a near-duplicate cluster, so prefer that function if you only need the components.
    """
    rows, members = _group_texts(docs, config)
    postings = materialize(_prefix_postings(members, config))
    one, other = F.col("one"), F.col("other")
    cross_group_pairs = (
        _as_join_side(postings, "bucket", "one")
        .join(_as_join_side(postings, "bucket", "other"), "bucket")
        .filter((one.node < other.node) & _passes_size_filter(one, other))
        .select(one.node.alias("left"), other.node.alias("right"))
    )
    same_group_pairs = members.select(
        F.col("node").alias("left"), F.col("node").alias("right")
    )
    overlap = F.size(F.array_intersect(one.tokens, other.tokens))
    edges = materialize(
        join_pair_members(
            *materialize_with_counts(
                cross_group_pairs.union(same_group_pairs).distinct()
            ),
            members
        )
        .filter(
            ((one.node != other.node) | (one.text_key < other.text_key))
            & config.links(one, other)
        )
        .select(
            one.text_key, other.text_key, overlap / (one.size + other.size - overlap)
        )
        .toDF("left", "right", "jaccard")
    )
    copy_counts = (
        rows.filter(F.col("size") > 0)
        .groupBy(F.col("text_key").alias("partner"))
        .count()
    )
    neighbors = (
        edges.select("left", "right")
        .union(edges.select("right", "left"))
        .toDF("text_key", "partner")
    )
    match_counts = (
        neighbors.join(copy_counts, "partner")
        .select("text_key", "count")
        .union(copy_counts)
    )
    degrees = materialize(
        match_counts.groupBy("text_key").agg((F.sum("count") - 1).alias("n_links"))
    )
    membership = lookup_join(rows, degrees, ["text_key"], "left").fillna({"n_links": 0})
    return edges, membership.select("doc_id", "text_key", "n_links")


def _with_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row with its component's representative in the ``first`` column.

    Two groups are first compared by their representatives. They are expanded into member pairs only if the
    representatives do not match and no other edge has already connected the groups.
    """
    rows, members = _group_texts(docs, config)
    representatives = members.filter(F.col("text_key") == F.col("node"))
    is_match = config.links(F.col("one"), F.col("other"))

    def verify(pairs: DataFrame, count: int) -> DataFrame:
        return join_pair_members(pairs, count, representatives).withColumn(
            "linked", is_match
        )

    components, rejected_pairs = connect_buckets(
        _prefix_postings(members, config), _passes_size_filter, verify
    )
    rejected_pairs = components.label(
        components.label(rejected_pairs, "left", "left_root"), "right", "right_root"
    )
    disconnected_pairs, count = materialize_with_counts(
        rejected_pairs.filter("left_root != right_root").select("left", "right")
    )
    if count:
        new_edges = (
            join_pair_members(disconnected_pairs, count, members)
            .filter(is_match)
            .select("left", "right")
            .distinct()
        )
        components = components.union(*materialize_with_counts(new_edges))

    text_components, count = materialize_with_counts(
        components.label(members).select("text_key", "component")
    )
    labelled = lookup_join(
        rows, text_components, ["text_key"], "left", lookup_rows=count
    )
    component = F.when(
        F.col("size") > 0, F.coalesce("component", "text_key")
    ).otherwise(F.col("doc_key"))
    return with_group_min(
        labelled.withColumn("component", component), "component", document_sort_key()
    )


def _group_texts(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and the distinct candidate texts, the latter with their group's representative as ``node``.

    A text that does not match its representative becomes a singleton group, so every group is connected.
    """
    prefix = config.prefix(F.col("size"), F.col("tokens"))
    with small_footprint(docs.sparkSession):
        rows, tokens = find_shared_shingles(docs, config.words)
        tokens_with_size = tokens.join(
            rows.groupBy("text_key").agg(F.max("size").alias("size")), "text_key"
        )
        shingle_sets = materialize(
            tokens_with_size.filter(F.size(prefix) > 0).withColumn(
                "prefix_key", F.xxhash64("size", prefix)
            )
        )
    grouped = with_group_min(
        shingle_sets, "prefix_key", F.col("text_key"), "node"
    ).drop("prefix_key")
    is_representative = F.col("text_key") == F.col("node")
    one, other = F.col("one"), F.col("other")
    pairs = _as_join_side(grouped.filter(~is_representative), "node", "one").join(
        _as_join_side(grouped.filter(is_representative), "node", "other"), "node"
    )
    node = (
        F.when(config.links(one, other), F.col("node"))
        .otherwise(one.text_key)
        .alias("node")
    )
    other_members = pairs.select("one.text_key", "one.tokens", "one.size", node)
    return rows, materialize(
        grouped.filter(is_representative).unionByName(other_members)
    )


def _prefix_postings(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one posting per group and prefix token.

    ``reach`` is the maximum size of a matching set if that token is the first one shared. The smaller set of a
    matching pair has ``reach >= size`` at that token, so postings that cannot match any such set are dropped.
    """
    size = F.col("size")
    tokens = F.col("tokens")
    position = F.col("place")
    postings = (
        members.filter(F.col("text_key") == F.col("node"))
        .select(
            "node",
            "size",
            F.size(tokens).alias("shared"),
            config.prefix(size, tokens).alias("prefix"),
        )
        .select(
            "node", "size", "shared", F.posexplode("prefix").alias("place", "bucket")
        )
        .withColumn("reach", config.reach(size, F.col("shared") - position))
        .select(
            "bucket", "node", "size", "reach", (size - F.col("reach")).alias("rank")
        )
    )
    buckets, count = materialize_with_counts(
        postings.groupBy("bucket")
        .agg(
            F.min(F.when(F.col("reach") >= size, size)).alias("smallest"),
            F.count("*").alias("groups"),
        )
        .filter((F.col("groups") > 1) & F.col("smallest").isNotNull())
    )
    joined = lookup_join(postings, buckets, ["bucket"], "inner", lookup_rows=count)
    return joined.filter(F.col("reach") >= F.col("smallest")).select(*postings.columns)


def _passes_size_filter(one: Column, other: Column) -> Column:
    return (one.size <= other.reach) & (other.size <= one.reach)


def _as_join_side(df: DataFrame, join_key: str, alias: str) -> DataFrame:
    return df.select(join_key, F.struct("*").alias(alias))
