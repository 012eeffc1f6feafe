"""Corpus-wide removal of exact and near-duplicate lines, using MinHash LSH on character shingles.

Identical lines are deduplicated first. Each distinct line gets a signature whose bands are its LSH buckets.
Candidate pairs are verified by exact Jaccard similarity, and union-find merges matches into connected components.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, islice
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.components import (
    Components,
    connect_buckets,
    filter_shared_buckets,
    join_pair_members,
    with_group_min,
)
from rebuy.llm.expressions import (
    document_key,
    let,
    pack_rows,
    document_sort_key,
    unpack_rows,
)
from rebuy.llm.footprint import (
    HIGH_CARDINALITY_SETTINGS,
    PLAIN_ENCODING,
    small_footprint,
)
from rebuy.operators.joins import lookup_join
from rebuy.sources.folders import materialize, materialize_with_counts

_WHITESPACE_CHARS = " \t\r"
_CHAR_BYTES = 2
# Number of MinHash values per signature; must be a power of two.
_MINHASH_BINS = 32
# Parity bitmaps are computed only for members of buckets larger than this.
_SMALL_BUCKET = 3
_PARITY_WORDS = [f"parity_{i}" for i in range(16)]
# This many line numbers use about as much memory as one row of a narrow lookup table.
_NUMBERS_PER_ROW = 16


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if their ``shingle_chars``-character shingles have a Jaccard similarity of at least ``percent``.

    The default bands give about 99 percent candidate recall at a similarity of 0.8, and more above it.
    Lines shorter than ``min_chars`` characters are never removed. Shingles are measured in UTF-16 code units,
    so a character outside the Basic Multilingual Plane counts as two.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 12
    band_rows: int = 4
    min_chars: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_chars, self.percent, self.bands, self.band_rows) < 1
            or self.band_rows > _MINHASH_BINS
        ):
            raise ValueError(
                f"All sizes have to be positive, and a band has at most {_MINHASH_BINS} rows."
            )


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping each component's first line by ``doc_id`` and position.

    Lines are split on line feeds, trimmed and compared in full; a line shorter than a shingle counts as one
    shingle. Blank lines and null or empty texts are preserved. Every row is returned, even if all its lines
    are removed. Null ids sort last, and rows with the same id and text count as one document and get the same
    result. Adds or replaces ``lines_removed``; other columns pass through.
    """
    with small_footprint(docs.sparkSession, PLAIN_ENCODING):
        positions = _find_duplicate_positions(_explode_lines(docs, config), config)
    sort_key = document_sort_key("line_no")
    duplicates = with_group_min(positions, "component", sort_key).filter(
        F.col("first") != sort_key
    )
    removals = materialize(
        duplicates.groupBy("doc_key").agg(F.collect_set("line_no").alias("removed"))
    )
    effective_rows = (
        removals.agg(F.sum(1 + F.size("removed") / _NUMBERS_PER_ROW)).first()[0] or 0
    )

    def drop_removed_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")
        )
        return F.array_join(
            F.transform(kept_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    is_unchanged = F.col("removed").isNull()
    joined = lookup_join(
        pack_rows(docs, doc_key=document_key()),
        removals,
        ["doc_key"],
        "left",
        lookup_rows=int(effective_rows),
    )
    result_columns = {
        "text": F.when(is_unchanged, text).otherwise(
            let(F.split(text, "\n"), drop_removed_lines)
        ),
        "lines_removed": F.when(is_unchanged, 0)
        .otherwise(F.size("removed"))
        .cast("long"),
    }
    return unpack_rows(joined.withColumns(result_columns), list(result_columns))


def _find_duplicate_positions(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the position and ``component`` of every line that has an exact duplicate or an LSH candidate."""
    signatures = materialize(_compute_minhash_bands(_count_line_copies(lines), config))
    # The most frequent variant of a line is likely the original, which makes it the best first pivot.
    rank = (-F.col("copies")).alias("rank")
    with small_footprint(lines.sparkSession, HIGH_CARDINALITY_SETTINGS):
        postings = filter_shared_buckets(
            signatures.select("node", rank, F.explode("bands").alias("bucket"))
        )
    possible_duplicates, count = materialize_with_counts(
        postings.select("node", F.lit(True).alias("candidate"))
        .union(signatures.filter("copies > 1").select("node", F.lit(False)))
        .groupBy("node")
        .agg(F.max("candidate").alias("candidate"))
    )
    positions = lookup_join(
        lines, possible_duplicates, ["node"], "inner", lookup_rows=count
    )
    positions = materialize(
        positions.withColumn("line", F.when(F.col("candidate"), F.col("line")))
    )
    texts = materialize(
        _count_line_copies(positions.filter("candidate")).drop("copies")
    )
    return _cluster_similar_lines(postings, texts, count, config).label(
        positions.drop("line", "candidate")
    )


def _cluster_similar_lines(
    postings: DataFrame, texts: DataFrame, max_candidates: int, config: LineMatchConfig
) -> Components:
    """Return the connected components of the candidate lines, of which there are at most ``max_candidates``."""

    def passes_parity_filter(one: Column, other: Column) -> Column:
        hamming_distance = reduce(
            add,
            (F.bit_count(one[word].bitwiseXOR(other[word])) for word in _PARITY_WORDS),
        )
        min_difference = F.greatest(hamming_distance, F.abs(one.size - other.size))
        may_match = min_difference * (100 + config.percent) <= (
            one.size + other.size
        ) * (100 - config.percent)
        return F.coalesce(may_match, F.lit(True))

    def verify(pairs: DataFrame, count: int) -> DataFrame:
        return _verify_pairs(join_pair_members(pairs, count, texts), config)

    large_bucket_nodes = (
        postings.filter(F.col("bucket_size") > _SMALL_BUCKET).select("node").distinct()
    )
    large_bucket_texts = lookup_join(
        texts, large_bucket_nodes, ["node"], "left_semi", lookup_rows=max_candidates
    )
    return connect_buckets(
        postings.join(
            _compute_parity_bitmaps(large_bucket_texts, config), "node", "left"
        ),
        passes_parity_filter,
        verify,
    )[0]


def _verify_pairs(pairs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Flag a pair as ``linked`` if the exact Jaccard similarity of lines ``one`` and ``other`` meets the threshold.

    Counting repeated shingles gives an upper bound on the union size. If a pair meets the threshold against
    that bound, its exact union does not need to be computed.
    """
    overlap = F.col("common")
    max_union_size = F.size("one") - overlap + F.size("other")
    union_size = F.size(F.array_union("one", "other")).cast("long")
    is_match = (overlap * 100 >= max_union_size * config.percent) | (
        overlap * 100 >= union_size * config.percent
    )
    return (
        pairs.select(
            "left",
            "right",
            *(
                _shingle_hashes(f"{side}.line", config).alias(side)
                for side in ("one", "other")
            ),
        )
        .withColumn("common", F.size(F.array_intersect("one", "other")).cast("long"))
        .select("left", "right", is_match.alias("linked"))
    )


def _explode_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    return (
        docs.select("doc_id", document_key().alias("doc_key"), "text")
        .select(
            "doc_id",
            "doc_key",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", _trim_line(F.col("line")))
        .filter(F.substring("line", max(config.min_chars, 1), 1) != "")
        .withColumn("node", F.xxhash64("line"))
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. ``btrim`` with a character set scans the whole line, so unpadded lines skip it."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE_CHARS)
    )
    return F.when(is_padded, F.btrim(line, F.lit(_WHITESPACE_CHARS))).otherwise(line)


def _count_line_copies(lines: DataFrame) -> DataFrame:
    return lines.groupBy("node").agg(
        F.first("line").alias("line"), F.count("*").alias("copies")
    )


def _encode_fixed_width(line: str) -> Column:
    """Encode a line as two-byte UTF-16 code units, so a shingle can be sliced at any offset in constant time."""
    return F.encode(line, "UTF-16BE")


def _shingle_offsets(encoded: Column, config: LineMatchConfig) -> Column:
    last_offset = (
        F.greatest(F.length(encoded) - config.shingle_chars * _CHAR_BYTES, F.lit(0)) + 1
    )
    return F.sequence(F.lit(1), last_offset, F.lit(_CHAR_BYTES))


def _shingle_hash(encoded: Column, start: Column, config: LineMatchConfig) -> Column:
    return F.xxhash64(
        F.substring(encoded, start, F.lit(config.shingle_chars * _CHAR_BYTES))
    )


def _shingle_hashes(line: str, config: LineMatchConfig) -> Column:
    """Return the shingle hash at each position of a line, including duplicates."""

    def hash_shingles(encoded: Column) -> Column:
        return F.transform(
            _shingle_offsets(encoded, config),
            lambda start: _shingle_hash(encoded, start, config),
        )

    return let(_encode_fixed_width(line), hash_shingles)


def _compute_minhash_bands(
    distinct_lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Compute each line's LSH ``bands`` with one-permutation MinHash: hash shingles once and keep each bin's minimum.

    Empty bins are filled from the nearest non-empty bin (densification). Shingles are aggregated into the
    minima in generated code and are never shuffled.
    """
    encoded, minima = F.col("wide"), F.col("minima")

    def densify(bin_min: Column, bin_idx: Column) -> Column:
        return F.coalesce(
            bin_min,
            *(
                minima[bin_idx.bitwiseXOR(distance)]
                for distance in range(1, _MINHASH_BINS)
            ),
        )

    has_empty_bin = reduce(or_, (minima[i].isNull() for i in range(_MINHASH_BINS)))
    min_exprs = [
        F.expr(f"min(shingle) FILTER (WHERE bin_no = {i})")
        for i in range(_MINHASH_BINS)
    ]
    bands = [
        F.xxhash64(F.lit(i), *(minima[bin_idx] for bin_idx in bins))
        for i, bins in enumerate(islice(_band_bins(config), config.bands))
    ]
    return (
        distinct_lines.select(
            "node", "copies", _encode_fixed_width("line").alias("wide")
        )
        .withColumn("start", F.explode(_shingle_offsets(encoded, config)))
        .withColumn("shingle", _shingle_hash(encoded, F.col("start"), config))
        .withColumn("bin_no", F.col("shingle").bitwiseAND(_MINHASH_BINS - 1))
        .groupBy("node")
        .agg(
            F.expr("max(copies) FILTER (WHERE start = 1)").alias("copies"),
            F.array(*min_exprs).alias("minima"),
        )
        .withColumn(
            "minima",
            F.when(has_empty_bin, F.transform(minima, densify)).otherwise(minima),
        )
        .select("node", "copies", F.array(*bands).alias("bands"))
    )


def _band_bins(config: LineMatchConfig) -> Iterator[tuple[int, ...]]:
    """Yield each band's bin indices indefinitely, taken from successive seeded permutations of the bins."""
    rng = random.Random(config.seed)
    while True:
        yield from batched(
            rng.sample(
                range(_MINHASH_BINS), _MINHASH_BINS - _MINHASH_BINS % config.band_rows
            ),
            config.band_rows,
        )


def _compute_parity_bitmaps(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Compute each line's shingle set ``size`` and a parity bitmap in which every shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance of two bitmaps is a lower bound on the number of differing
    shingles. This prunes most false positives, with no false negatives, before any text is shuffled.
    """
    word_idx = F.pmod(F.shiftright("shingle", 6), F.lit(len(_PARITY_WORDS)))
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    masks = [
        (F.col("word_no") == i).cast("long") * F.col("bit")
        for i in range(len(_PARITY_WORDS))
    ]
    # Shingle sets are never empty. explode_outer avoids the implicit non-empty filter, which would recompute each set.
    return (
        texts.repartition("node")
        .select(
            "node", F.array_distinct(_shingle_hashes("line", config)).alias("shingles")
        )
        .select("node", F.explode_outer("shingles").alias("shingle"))
        .select("node", word_idx.alias("word_no"), bit.alias("bit"))
        .groupBy("node")
        .agg(
            F.count("*").alias("size"),
            *(F.bit_xor(mask).alias(word) for mask, word in zip(masks, _PARITY_WORDS)),
        )
    )
