"""Tests for SimHash against a reference implementation, and for block-table search against brute force."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from rebuy.llm.simhash import (
    cluster_fingerprints,
    find_within_radius,
    fingerprint_texts,
)
from tests.llm.support import (
    brute_force_components,
    apply_random_edits,
    random_words,
    uses_python_worker,
    table,
    with_conflicting_columns,
)

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"
SPARK_HASH_SEED = 42


def _to_signed_int64(unsigned):
    return unsigned - (unsigned >> 63 << 64)


def _hamming_distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def _simhash(text):
    word_counts = Counter(re.findall(r"[^\W_]+", (text or "").lower()))
    weighted_hashes = [
        (
            xxh64_intdigest(word.encode(), SPARK_HASH_SEED),
            min(len(word), 16) * count.bit_length(),
        )
        for word, count in word_counts.items()
    ]
    set_bits = [
        bit
        for bit in range(64)
        if sum(
            weight if word_hash >> bit & 1 else -weight
            for word_hash, weight in weighted_hashes
        )
        > 0
    ]
    return _to_signed_int64(sum(1 << bit for bit in set_bits))


def _random_fingerprints(seed):
    rng = random.Random(seed)
    cluster_centres = [rng.getrandbits(64) for _ in range(25)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(400)
    ]
    return {
        doc_id: _to_signed_int64(rng.choice(cluster_centres) ^ mask)
        for doc_id, mask in enumerate(flip_masks)
    }


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    texts = [None, "", "?!", "one two", "Été, été; ÉTÉ 漢字", "a " * 8 + "bb " * 7]
    texts.append(" ".join(random_words(rng, 20_000)))
    rows = [*enumerate(texts), (3, "one two"), (3, "another text"), (None, "no id")]
    fingerprints_df = fingerprint_texts(
        with_conflicting_columns(table(spark, rows), "fingerprint", "words", "key_0")
    )
    assert not uses_python_worker(fingerprints_df) and fingerprints_df.columns[:3] == [
        "doc_id",
        "words",
        "key_0",
    ]
    actual = [(row.doc_id, row.fingerprint) for row in fingerprints_df.collect()]
    assert Counter(actual) == Counter(
        (doc_id, _simhash(text)) for doc_id, text in set(rows)
    )


def test_hamming_distance_increases_with_edit_count(spark):
    rng = random.Random(2)
    words = random_words(rng, 1000)
    texts = [
        words,
        apply_random_edits(rng, words, 3),
        words[:500] + random_words(rng, 500),
        random_words(rng, 1000),
    ]
    fingerprints = dict(
        fingerprint_texts(table(spark, enumerate(map(" ".join, texts)))).collect()
    )
    near_duplicate_dist, half_overlap_dist, unrelated_dist = (
        _hamming_distance(fingerprints[0], fingerprints[doc_id]) for doc_id in (1, 2, 3)
    )
    assert near_duplicate_dist <= 3 < half_overlap_dist < unrelated_dist


@pytest.mark.parametrize("radius, key_blocks", [(0, 1), (3, 3), (6, 2)])
def test_radius_search_matches_brute_force(spark, radius, key_blocks):
    fingerprints = _random_fingerprints(3)
    fingerprints_df = table(
        spark, [*fingerprints.items(), (1000, None)], FINGERPRINTS_SCHEMA
    )
    actual = find_within_radius(
        fingerprints_df.filter("doc_id % 20 = 0"), fingerprints_df, radius, key_blocks
    ).collect()
    pairs = {
        (
            fingerprints[doc_id],
            candidate,
            _hamming_distance(fingerprints[doc_id], candidate),
        )
        for doc_id in range(0, 400, 20)
        for candidate in fingerprints.values()
    }
    assert sorted(actual) == sorted(pair for pair in pairs if pair[2] <= radius)


def test_clusters_match_brute_force_components(spark):
    fingerprints = _random_fingerprints(4)
    expected = brute_force_components(
        fingerprints,
        lambda left, right: _hamming_distance(fingerprints[left], fingerprints[right])
        <= 3,
    )
    fingerprints_df = table(
        spark,
        [
            *fingerprints.items(),
            (5, fingerprints[5]),
            (None, fingerprints[9]),
            (900, None),
            (901, None),
        ],
        FINGERPRINTS_SCHEMA,
    )
    actual = (
        cluster_fingerprints(
            with_conflicting_columns(fingerprints_df, "cluster_id", "component")
        )
        .select("doc_id", "cluster_id")
        .collect()
    )
    assert len(actual) == 404 and dict(actual) == expected | {
        None: expected[9],
        900: 900,
        901: 901,
    }


def test_handles_empty_input(spark):
    assert cluster_fingerprints(fingerprint_texts(table(spark, []))).collect() == []
