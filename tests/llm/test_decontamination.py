"""Tests for pigeonhole matching against a dynamic programming edit distance reference."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rebuy.llm.decontamination import (
    PieceIndex,
    EditTolerance,
    decontaminate,
    find_leaks,
    min_substring_edit_distance,
    mark_contaminated,
)
from tests.llm.support import (
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
SMALL_VOCAB_WORDS = st.sampled_from(["a", "b", "ab"])


def _reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@settings(deadline=None, database=None)
@given(
    st.lists(SMALL_VOCAB_WORDS, min_size=1, max_size=80),
    st.lists(SMALL_VOCAB_WORDS, max_size=100),
)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == _reference_edit_distance(
        pattern, text
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(SMALL_VOCAB_WORDS, min_size=1, max_size=14),
    st.lists(SMALL_VOCAB_WORDS, max_size=60),
)
def test_piece_index_finds_all_matches_in_repetitive_text(pattern, text):
    tolerance = EditTolerance(percent=30, piece_words=2)
    distance = _reference_edit_distance(pattern, text)
    actual = list(
        PieceIndex([(7, " ".join(pattern))], tolerance).matches(" ".join(text))
    )
    assert actual == (
        [(7, distance)] if distance <= tolerance.edits(len(pattern)) else []
    )


def test_finds_exactly_the_matches_within_tolerance_across_item_blocks(spark):
    rng = random.Random(1)
    items = [random_words(rng, num_words) for num_words in (5, 12, 20, 35, 70)]
    docs = [
        random_words(rng, rng.randint(0, 30))
        + apply_random_edits(rng, item, rng.randint(0, len(item) // 3))
        for item in items * 12
    ]
    corpus, benchmark = (enumerate(map(" ".join, texts)) for texts in (docs, items))
    leaks = find_leaks(
        table(spark, corpus), table(spark, benchmark, ITEMS_SCHEMA), block_chars=500
    )
    distances = [
        (doc_id, item_id, _reference_edit_distance(item, doc))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    ]
    expected = [
        match
        for match in distances
        if match[2] <= EditTolerance().edits(len(items[match[1]]))
    ]
    assert (
        20 < len(expected) < 60 and sorted(leaks.drop("doc_key").collect()) == expected
    )


def test_flags_and_drops_only_contaminated_rows_in_edge_case_input(spark):
    # The questions are synthetic.
    question = "Which river flows past the old mill before it joins the lake?"
    cjk_question = "古い水車の横を流れる川はどれですか"
    items = table(
        spark,
        [
            (2, question),
            (1, question),
            (1, question),
            (None, cjk_question),
            (3, None),
            (4, "?"),
        ],
        ITEMS_SCHEMA,
    )
    filler = " ".join(random_words(random.Random(2), 50_000))
    contaminated_rows = [
        (1, f"{filler}\nWHICH river flows, past the new mill\nbefore it joins the lake")
    ]
    contaminated_rows += [(None, f"問{cjk_question}。")]
    clean_rows = [
        (1, "same id, other text"),
        (2, None),
        (3, ""),
        (4, filler),
        (4, filler),
    ]
    docs = with_conflicting_columns(
        table(spark, contaminated_rows + clean_rows), "distance", "closest"
    )

    marked_rows = mark_contaminated(docs, items).collect()
    actual = {
        row.doc_id: (row.n_items, row.closest_item, row.distance)
        for row in marked_rows
        if row.contaminated
    }
    assert len(marked_rows) == 7 and actual == {1: (2, 1, 1), None: (1, None, 0)}
    clean_df = decontaminate(docs, items)
    assert (
        clean_df.columns == docs.columns
        and sorted(row[:2] for row in clean_df.collect()) == clean_rows
    )


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            table(spark, [(1, "text")]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        mark_contaminated(
            table(spark, []), table(spark, [(1, "text")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
