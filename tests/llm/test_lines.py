"""Tests for fuzzy line deduplication against a brute-force pairwise reference."""

import random

from rebuy.llm.lines import LineMatchConfig, _verify_pairs, dedup_lines
from tests.llm.support import (
    brute_force_components,
    apply_random_edits,
    random_words,
    uses_python_worker,
    meets_jaccard_threshold,
    table,
    with_conflicting_columns,
)


def _shingles(line):
    encoded = line.encode("utf-16-be")
    return {
        encoded[offset : offset + 16]
        for offset in range(0, max(len(encoded) - 15, 1), 2)
    }


def _expected_texts(texts):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
    }
    shingle_sets = {
        line_key: _shingles(line.strip())
        for line_key, line in lines.items()
        if line.strip()
    }
    components = brute_force_components(
        shingle_sets,
        lambda left, right: meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], 80
        ),
    )
    retained_lines = {doc_id: [] for doc_id in texts}
    for line_key, line in lines.items():
        retained_lines[line_key[0]] += [line] * (
            components.get(line_key, line_key) == line_key
        )
    return {
        doc_id: text and "\n".join(retained_lines[doc_id])
        for doc_id, text in texts.items()
    }


def test_keeps_first_line_of_each_connected_component(spark, no_broadcasts):
    rng = random.Random(1)
    lines = [
        "Hi",
        " Hi\r",
        "Ho",
        "",
        "",
        "  ",
        "é😀" * 30,
        "é😀" * 40,
        "漢字かな交じり文" * 3,
    ]
    for word_count in (8, 25, 60):
        original = random_words(rng, word_count)
        lines += [
            " ".join(
                apply_random_edits(rng, original, rng.randint(0, 1 + word_count // 10))
            )
            for _ in range(60)
        ]
    long_line_words = random_words(rng, 20_000)
    lines += [
        " ".join(long_line_words),
        " ".join(long_line_words[300:]),
        " ".join(long_line_words[:10_000] + random_words(rng, 10_000)),
    ]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::30]) for doc_id in range(30)} | {
        -1: None,
        -2: "",
    }
    deduped_df = dedup_lines(
        table(spark, texts.items()), LineMatchConfig(bands=20, band_rows=2)
    )
    assert not uses_python_worker(deduped_df)
    assert {row.doc_id: row.text for row in deduped_df.collect()} == _expected_texts(
        texts
    )


def test_default_bands_have_high_recall_near_threshold_and_no_false_positives(spark):
    rng = random.Random(2)
    originals = [random_words(rng, rng.randint(15, 80)) for _ in range(1500)]
    pairs = [
        (
            " ".join(words),
            " ".join(apply_random_edits(rng, words, 1 + len(words) // 22)),
        )
        for words in originals
    ]
    deduped_df = dedup_lines(
        table(spark, [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)])
    )
    matched_ids = {
        row.doc_id for row in deduped_df.filter("lines_removed = 1").collect()
    }
    shingle_pairs = [list(map(_shingles, pair)) for pair in pairs]
    ids_by_threshold = {
        percent: {
            doc_id
            for doc_id, pair in enumerate(shingle_pairs)
            if meets_jaccard_threshold(*pair, percent)
        }
        for percent in (80, 84)
    }
    borderline_ids = ids_by_threshold[80] - ids_by_threshold[84]
    assert matched_ids <= ids_by_threshold[80] and len(borderline_ids) > 200
    assert len(matched_ids & borderline_ids) >= 0.98 * len(borderline_ids)


def test_verification_is_exact_for_lines_with_repeated_shingles(spark):
    rng = random.Random(3)
    originals = [random_words(rng, rng.randint(2, 30)) for _ in range(400)]
    versions = [(words, apply_random_edits(rng, words, 1)) for words in originals]
    pairs = [
        tuple(" ".join(words * rng.randint(1, 3)) for words in pair)
        for pair in versions
    ]
    pairs += [("abcdefghijk", "abcdefghijkl"), ("abcdefghij", "abcdefghijk")]
    pairs_df = table(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "no long, one string, other string",
    )
    struct_exprs = (
        f"named_struct('line', {side}) AS {side}" for side in ("one", "other")
    )
    verified_df = _verify_pairs(
        pairs_df.selectExpr("no AS left", "no AS right", *struct_exprs),
        LineMatchConfig(),
    )
    expected = [meets_jaccard_threshold(*map(_shingles, pair), 80) for pair in pairs]
    assert [row.linked for row in sorted(verified_df.collect())] == expected
    assert expected[-2:] == [True, False] and 50 < sum(expected) < 350


def test_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    dedup_lines(table(spark, [(1, "same\nsame")]))
    assert spark.conf.getAll == original_conf


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (2, "same\nown\nsame"),
        (2, "same\nown\nsame"),
        (None, "same\nunnamed"),
        (3, "same"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "removed", "LINES_REMOVED")
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.columns == [name.lower() for name in docs_df.columns]
    assert sorted((row[:4] for row in deduped_df.collect()), key=str) == [
        (2, "same\nown", "mine", 1),
        (2, "same\nown", "mine", 1),
        (3, "", "mine", 1),
        (None, "unnamed", "mine", 1),
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(table(spark, [])).collect() == []
