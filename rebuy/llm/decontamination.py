"""Detect benchmark contamination in a corpus using approximate string matching.

An item allowed k edits is split into k + 1 pieces, so any match contains at least one piece unchanged. One
Aho-Corasick pass finds exact piece matches, and Myers' bit-parallel algorithm computes the edit distance around
them. Edits are word insertions, deletions or substitutions; case, punctuation and whitespace are ignored.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.batches import map_rows
from rebuy.llm.expressions import document_key, pack_rows, unpack_rows
from rebuy.llm.footprint import small_footprint
from rebuy.operators.joins import lookup_join
from rebuy.session import pickle_modules_by_value
from rebuy.sources.folders import materialize, materialize_with_counts

pickle_modules_by_value(__name__)

# Kana and Han are written without spaces, so each character is tokenized as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
# Memory overhead per item, excluding its text, measured in characters.
_ITEM_OVERHEAD = 50


@dataclass(frozen=True)
class EditTolerance:
    """Allows edits to ``percent`` percent of an item's words, provided each piece has at least ``piece_words`` words."""

    percent: int = 20
    piece_words: int = 4

    def edits(self, words: int) -> int:
        """Return the maximum edit distance allowed for an item with this word count."""
        return max(0, min(words * self.percent // 100, words // self.piece_words - 1))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return the ``doc_id``, ``item_id`` and minimum edit ``distance`` for each benchmark item found in a document.

    Items are broadcast in blocks of about ``block_chars`` characters. Each block takes one full corpus scan,
    with no shuffle. Documents and items whose text is null or has no words never match.
    Ids may be null, so ``doc_key`` is included to identify the row. Items are deduplicated, but duplicate
    documents produce duplicate matches. Other columns are ignored.
    """
    items = materialize(
        items.select("item_id", "text").dropna(subset="text").distinct()
    )
    num_blocks = (
        items.agg(F.sum(F.length("text") + _ITEM_OVERHEAD)).first()[0] or 0
    ) // block_chars + 1
    texts = docs.filter(F.col("text").isNotNull()).select(
        "doc_id", document_key(), F.make_valid_utf8("text")
    )

    def search_block(block_idx: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            [tuple(item) for item in block.collect()]
        )
        search = partial(_search_partition, items=broadcast_items, tolerance=tolerance)
        with small_footprint(docs.sparkSession):
            matches = materialize(
                map_rows(
                    texts,
                    search,
                    "doc_id long, doc_key long, item_id long, distance long",
                )
            )
        broadcast_items.destroy()
        return matches

    return reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))


def mark_contaminated(
    docs: DataFrame, items: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched item count ``n_items``, and the ``closest_item`` with its ``distance``.

    Ties on distance are broken by the smallest item id. Each input row is returned exactly once, and other
    columns pass through unless their names collide with an output column.
    """
    leaks, num_contaminated = materialize_with_counts(
        find_leaks(docs, items, tolerance)
        .groupBy("doc_key", "item_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy("doc_key")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct("distance", "item_id")).alias("closest"),
        )
    )
    output_cols = {
        "contaminated": F.col("n_items").isNotNull(),
        "n_items": F.coalesce("n_items", F.lit(0)),
        "closest_item": F.col("closest.item_id"),
        "distance": F.col("closest.distance"),
    }
    joined = lookup_join(
        pack_rows(docs, doc_key=document_key()),
        leaks,
        ["doc_key"],
        "left",
        lookup_rows=num_contaminated,
    )
    return unpack_rows(joined.withColumns(output_cols), list(output_cols))


def decontaminate(
    docs: DataFrame, items: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the columns unchanged."""
    leaks = find_leaks(docs, items, tolerance).select("doc_key").distinct()
    return unpack_rows(
        lookup_join(
            pack_rows(docs, doc_key=document_key()), leaks, ["doc_key"], "left_anti"
        )
    )


def tokenize_words(text: str) -> list[str]:
    """Split text into alphanumeric tokens after NFKC normalization and case folding."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def min_substring_edit_distance(pattern: Sequence[str], text: Iterable[str]) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text, using Myers (1999).

    Each column of the distance matrix is encoded as two bit vectors marking its positive and negative vertical deltas.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = word_masks.get(word, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class PieceIndex:
    """Aho-Corasick index over the pieces of a block of benchmark items."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], tolerance: EditTolerance
    ):
        self.items = [
            (item_id, words)
            for item_id, text in items
            if (words := tokenize_words(text))
        ]
        self.tolerance = tolerance
        postings_by_piece = defaultdict(list)
        for item_idx, (_, words) in enumerate(self.items):
            max_edits = tolerance.edits(len(words))
            for start, end in pairwise(
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                postings_by_piece[_join_and_pad(words[start:end])].append(
                    (item_idx, end + max_edits, len(words) - end + max_edits)
                )
        self.automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self.automaton.add_word(piece, postings)
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int | None, int]]:
        """Yield the id and edit distance of each item found in the text within its edit tolerance."""
        words = tokenize_words(text)
        for item_idx, windows in self._windows(words).items():
            item_id, pattern = self.items[item_idx]
            distance = min(
                min_substring_edit_distance(pattern, words[start:end])
                for start, end in windows
            )
            if distance <= self.tolerance.edits(len(pattern)):
                yield item_id, distance

    def _windows(self, words: list[str]) -> dict[int, list[tuple[int, int]]]:
        """Return each item's windows around its piece matches, merging overlaps so no word is verified twice."""
        windows = defaultdict(list)
        padded_text = _join_and_pad(words)
        char_offset = 0
        word_idx = 0
        for match_end, postings in (
            self.automaton.iter(padded_text) if self.items else ()
        ):
            word_idx = word_idx + padded_text.count(" ", char_offset, match_end)
            char_offset = match_end
            for item_idx, words_before, words_after in postings:
                start = max(0, word_idx - words_before)
                end = word_idx + words_after
                item_windows = windows[item_idx]
                while item_windows and item_windows[-1][1] >= start:
                    start = min(start, item_windows[-1][0])
                    end = max(end, item_windows.pop()[1])
                item_windows.append((start, end))
        return windows


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _search_partition(
    texts: Iterable[tuple], items: Broadcast, tolerance: EditTolerance
) -> Iterator[tuple]:
    index = PieceIndex(items.value, tolerance)
    for doc_id, doc_key, text in texts:
        yield from ((doc_id, doc_key, *match) for match in index.matches(text))
