"""SimHash text fingerprinting and near-duplicate search within a Hamming radius."""

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.components import connect_buckets, filter_shared_buckets, with_group_min
from rebuy.llm.expressions import null_to_empty, pack_rows, unpack_rows
from rebuy.sources.folders import materialize

FINGERPRINT_BITS = 64
# Words are weighted by length, up to this cap, because long words are rarer and more informative.
_MAX_WORD_WEIGHT = 16
# Each sum accumulates the weights for two bits, in its low and high lanes. The total weight is below 2 ** 31.
_LANE_BITS = 32


def fingerprint_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` with its 64-bit SimHash ``fingerprint``.

    Each distinct lowercased word adds its weight to the bits set in its hash and subtracts it from the others.
    The weight is the word's capped length times ``1 + floor(log2(count))``. A bit is set if its total is positive,
    so a tie gives 0, as does a text that is null or has no words. Texts are not truncated.

    The other columns identify the row and may be null; duplicate rows are removed. Any existing ``fingerprint`` is replaced.
    """
    id_cols = [
        name
        for name in df.columns
        if name.lower() not in (text_col.lower(), "fingerprint")
    ]
    key_cols = [f"key_{i}" for i in range(len(id_cols))]
    words = F.col("words")
    ends = F.col("ends")
    run = F.col("run")
    end = F.col("end")
    run_ends = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda i: ~words[i].eqNullSafe(F.get(words, i + 1)),
    )
    term_freq = end - F.coalesce(F.get(ends, run - 1), F.lit(-1))
    weight = F.least(F.length(words[end]), F.lit(_MAX_WORD_WEIGHT)) * (
        1 + F.floor(F.log2(term_freq + 0.5))
    )
    terms_df = (
        pack_rows(df, text=null_to_empty(text_col))
        .select(
            *(F.col("row")[name].alias(key) for name, key in zip(id_cols, key_cols)),
            F.xxhash64("text").alias("text_key"),
            F.sort_array(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+")).alias(
                "words"
            ),
        )
        .withColumn("ends", run_ends)
        .select("*", F.posexplode_outer(ends).alias("run", "end"))
        .select(
            *key_cols,
            "text_key",
            F.xxhash64(words[end]).alias("term"),
            weight.alias("weight"),
        )
    )
    bit_weights = [
        F.shiftright("term", bit).bitwiseAND(1 << _LANE_BITS | 1) * F.col("weight")
        for bit in range(_LANE_BITS)
    ]
    weight_sums_df = terms_df.groupBy(*key_cols, "text_key").agg(
        F.array(*map(F.sum, bit_weights)).alias("ayes"),
        F.sum("weight").alias("all_votes"),
    )
    return weight_sums_df.select(
        *key_cols, _majority_bits(F.col("ayes"), F.col("all_votes"))
    ).toDF(*id_cols, "fingerprint")


def _majority_bits(bit_weights: Column, total_weight: Column) -> Column:
    def compute_bit(weight: Column, bit: Column) -> Column:
        return F.call_function(
            "shiftleft", (2 * weight > total_weight).cast("long"), bit
        )

    def compute_lane_bits(packed: Column, bit: Column) -> Column:
        return compute_bit(packed.bitwiseAND((1 << _LANE_BITS) - 1), bit) + compute_bit(
            F.shiftright(packed, _LANE_BITS), bit + _LANE_BITS
        )

    return F.aggregate(
        F.transform(bit_weights, compute_lane_bits),
        F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseOR(x),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical fingerprints and about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def table_keys(fingerprint: Column, radius: int, key_blocks: int) -> Column:
    """Return the fingerprint's bucket key in each permuted block table.

    The bits are split into ``radius + key_blocks`` blocks, and each combination of ``key_blocks`` blocks forms one
    table's key. Two fingerprints within the radius match on at least that many blocks, so they collide in some table.
    More key blocks give more tables with smaller buckets; the key should have about log2(row count) bits.
    """
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"The radius and at least one key block have to fit into {FINGERPRINT_BITS} blocks."
        )
    bounds = [FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1)]
    # The last block includes the sign bit, so its mask is negative.
    block_masks = [
        ((1 << high) if high < FINGERPRINT_BITS else 0) - (1 << low)
        for low, high in pairwise(bounds)
    ]
    table_masks = [
        reduce(int.__or__, masks) for masks in combinations(block_masks, key_blocks)
    ]
    return F.array(
        *(
            F.xxhash64(F.lit(i), fingerprint.bitwiseAND(mask))
            for i, mask in enumerate(table_masks)
        )
    )


def find_within_radius(
    queries_df: DataFrame, corpus_df: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Find every distinct ``fingerprint`` in ``corpus_df`` within the radius of each distinct one in ``queries_df``.

    Returns the columns ``query``, ``fingerprint`` and ``distance``. Null fingerprints never match.
    """

    def explode_buckets(df: DataFrame, alias: str) -> DataFrame:
        distinct_df = df.select(F.col("fingerprint").alias(alias)).dropna().distinct()
        return distinct_df.withColumn(
            "bucket", F.explode(table_keys(F.col(alias), radius, key_blocks))
        )

    distance = hamming_distance(F.col("query"), F.col("fingerprint"))
    candidates_df = explode_buckets(queries_df, "query").join(
        explode_buckets(corpus_df, "fingerprint"), "bucket"
    )
    return (
        candidates_df.filter(distance <= radius)
        .select("query", "fingerprint", distance.alias("distance"))
        .distinct()
    )


def cluster_fingerprints(
    df: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Add ``cluster_id``, the minimum ``doc_id`` in each connected component of fingerprints within the radius.

    Each input row is returned once. A null ``fingerprint`` is a singleton, and a cluster with no ids gets a null id.
    ``df`` is evaluated several times. Other columns pass through; any existing ``cluster_id`` is replaced.
    """
    nodes_df = materialize(
        df.groupBy(F.col("fingerprint").alias("node"))
        .agg((-F.count("*")).alias("rank"))
        .dropna()
    )
    postings_df = nodes_df.withColumn(
        "bucket", F.explode(table_keys(F.col("node"), radius, key_blocks))
    )
    components, _ = connect_buckets(
        filter_shared_buckets(postings_df),
        lambda left, right: hamming_distance(left.node, right.node) <= radius,
    )
    labelled_df = components.label(pack_rows(df, node=F.col("fingerprint")))
    return unpack_rows(
        with_group_min(labelled_df, "component", F.col("row.doc_id"), "cluster_id"),
        ["cluster_id"],
    )
