"""Extract word shingles from each text, count them across the corpus and order them by ascending frequency.

Shingles are shuffled for counting, and back to their texts, as packed arrays: one per task and hash block.
Shingles unique to one text can never match and are dropped during counting, which keeps the second shuffle small.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

from rebuy.llm.batches import map_rows
from rebuy.llm.expressions import document_key, null_to_empty
from rebuy.schemas import BINARY, LONG, build_schema
from rebuy.session import pickle_modules_by_value
from rebuy.sources.folders import materialize

pickle_modules_by_value(__name__)

# Approximate number of shingles a task holds in memory when reading texts and when counting a block, respectively.
LOAD_SHINGLES, BLOCK_SHINGLES = 500_000, 1_500_000
# A shingle is hot if it exceeds this fraction of all shingles, so there are fewer than 1 / HOT_SHARE hot shingles.
HOT_SHARE = 1e-6
# Minimum count within one task's batch for a shingle to be a hot shingle candidate.
_LOCAL_REPEATS = 3
# Token layout: the shingle count in the high bits (the maximum for hot shingles), a serial number in the low bits.
_SERIAL_BITS, _HOT_COUNT = 48, (1 << 15) - 1
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKED_BLOCK_SCHEMA = build_schema(
    block=LONG, owners=BINARY, lengths=BINARY, values=BINARY
)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles. A text shorter than ``words`` is one shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = (
            shingles ^ shingles >> np.uint64(29)
        ) * _ODD_MULTIPLIER + word_hashes[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[_run_starts(shingles)]


def find_shared_shingles(docs_df: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id``, ``doc_key``, ``text_key`` hash and set ``size``, and each text's shared ``tokens``.

    A token identifies a shingle that may also occur in other texts. Tokens are sorted ascending, rarest first.
    """
    spark = docs_df.sparkSession
    body = null_to_empty("text").cast("binary")
    texts_df = docs_df.select(
        "doc_id", document_key(), F.xxhash64(body).alias("text_key"), body.alias("body")
    )
    schema = "doc_id long, doc_key long, text_key long, shingle long, size long"
    counts_df = materialize(
        map_rows(texts_df, partial(_count_shingles, words=words), schema)
    )
    doc_sizes_df = counts_df.where(F.col("shingle").isNull()).drop("shingle")
    total_shingles = doc_sizes_df.agg(F.sum("size")).first()[0] or 0
    frequent_df = (
        counts_df.dropna(subset="shingle")
        .groupBy("shingle")
        .agg(F.sum("size").alias("texts"))
    )
    hot = spark.sparkContext.broadcast(
        _hot_tokens(
            frequent_df.where(F.col("texts") > total_shingles * HOT_SHARE).toArrow()
        )
    )
    blocks = max(
        spark.sparkContext.defaultParallelism, -(-total_shingles // BLOCK_SHINGLES)
    )

    def count_block(packed_rows: pa.Table) -> pa.Table:
        return _emit_shared_tokens(packed_rows, blocks, hot)

    partition_fn = partial(_partition_shingles, words=words, blocks=blocks, hot=hot)
    tokens_df = (
        map_rows(
            texts_df.select("text_key", "body"),
            partition_fn,
            _PACKED_BLOCK_SCHEMA.toDDL(),
        )
        .groupBy("block")
        .applyInArrow(count_block, _PACKED_BLOCK_SCHEMA)
        .groupBy("block")
        .applyInArrow(_collect_token_lists, "text_key long, tokens array<long>")
    )
    return doc_sizes_df, tokens_df


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of values that are constant in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _iter_shingle_batches(
    texts: Iterable[tuple], words: int
) -> Iterator[tuple[list[tuple], dict[int, np.ndarray]]]:
    """Yield memory-bounded batches of rows without their bodies, each with the shingle sets of its distinct texts."""
    rows, shingle_sets, num_shingles = [], {}, 0
    for *ids, text_key, body in texts:
        rows.append((*ids, text_key))
        if text_key not in shingle_sets:
            shingle_sets[text_key] = shingle_set(body, words)
            num_shingles += len(shingle_sets[text_key])
        # A row's Python objects take about as much memory as twenty shingles.
        if num_shingles + 20 * len(rows) >= LOAD_SHINGLES:
            yield rows, shingle_sets
            rows, shingle_sets, num_shingles = [], {}, 0
    if rows:
        yield rows, shingle_sets


def _count_shingles(texts: Iterable[tuple], words: int) -> Iterator[tuple]:
    """Yield one row per text with its shingle set size, and one per frequent shingle with its count in the batch."""
    for rows, shingle_sets in _iter_shingle_batches(texts, words):
        yield from (
            (doc_id, doc_key, text_key, None, len(shingle_sets[text_key]))
            for doc_id, doc_key, text_key in rows
        )
        shingles, counts = np.unique(
            np.concatenate(list(shingle_sets.values())).view(np.int64),
            return_counts=True,
        )
        is_frequent = counts >= _LOCAL_REPEATS
        yield from (
            (None, None, None, *pair)
            for pair in zip(
                shingles[is_frequent].tolist(), counts[is_frequent].tolist()
            )
        )


def _hot_tokens(hot: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot shingles and their corresponding tokens."""
    shingles = (
        hot.sort_by([("texts", "ascending"), ("shingle", "ascending")])["shingle"]
        .to_numpy()
        .view(np.uint64)
    )
    order = np.argsort(shingles)
    return shingles[order], order | _HOT_COUNT << _SERIAL_BITS


def _lookup_hot_tokens(
    shingles: np.ndarray, hot: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask of the hot shingles, along with their tokens."""
    hot_shingles, tokens = hot.value
    if not len(hot_shingles):
        return np.zeros(len(shingles), bool), tokens
    indices = np.searchsorted(hot_shingles[:-1], shingles)
    is_hot = hot_shingles[indices] == shingles
    return is_hot, tokens[indices[is_hot]]


def _pack_blocks(
    text_keys: np.ndarray, values: np.ndarray, partition_keys: np.ndarray, blocks: int
) -> Iterator[tuple]:
    """Yield one row per block with its values and run-length encoded text keys. A text's values must be contiguous."""
    block_ids = (partition_keys.view(np.uint64) % np.uint64(blocks)).astype(
        np.min_scalar_type(blocks)
    )
    order = np.argsort(block_ids, kind="stable")
    for indices in np.split(order, _run_starts(block_ids[order]))[1:]:
        offsets = _run_starts(text_keys[indices])
        lengths = np.diff(offsets, append=len(indices)).astype(np.int32)
        yield int(block_ids[indices[0]]), text_keys[
            indices[offsets]
        ].tobytes(), lengths.tobytes(), values[indices].tobytes()


def _unpack_column(packed_rows: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.concatenate(
        [np.frombuffer(cell.as_buffer(), dtype) for cell in packed_rows[name]]
    )


def _partition_shingles(
    texts: Iterable[tuple], words: int, blocks: int, hot: Broadcast
) -> Iterator[tuple]:
    """Partition shingles into blocks by hash; hot shingles are partitioned by text key to avoid skew."""
    for _, shingle_sets in _iter_shingle_batches(texts, words):
        shingles = np.concatenate(list(shingle_sets.values()))
        text_keys = np.repeat(
            np.fromiter(shingle_sets, np.int64), list(map(len, shingle_sets.values()))
        )
        partition_keys = np.where(
            _lookup_hot_tokens(shingles, hot)[0], text_keys.view(np.uint64), shingles
        )
        yield from _pack_blocks(text_keys, shingles, partition_keys, blocks)


def _emit_shared_tokens(packed_rows: pa.Table, blocks: int, hot: Broadcast) -> pa.Table:
    """Count one block's shingles across distinct texts and emit tokens for shared ones, partitioned by text key."""
    text_keys = _unpack_column(packed_rows, "owners", np.int64)
    lengths = _unpack_column(packed_rows, "lengths", np.int32)
    is_first_copy = np.zeros(len(text_keys), bool)
    is_first_copy[np.unique(text_keys, return_index=True)[1]] = True
    shingles = _unpack_column(packed_rows, "values", np.uint64)[
        np.repeat(is_first_copy, lengths)
    ]

    order = np.argsort(shingles)
    shingles = shingles[order]
    is_shared = _lookup_hot_tokens(shingles, hot)[0]
    is_duplicate = shingles[1:] == shingles[:-1]
    is_shared[1:] |= is_duplicate
    is_shared[:-1] |= is_duplicate
    distinct_shingles, counts = np.unique(shingles[is_shared], return_counts=True)
    serials = (
        np.arange(len(distinct_shingles)) * blocks + packed_rows["block"][0].as_py()
    )
    tokens = np.minimum(counts, _HOT_COUNT - 1) << _SERIAL_BITS | serials
    is_hot, hot_tokens = _lookup_hot_tokens(distinct_shingles, hot)
    tokens[is_hot] = hot_tokens

    indices = order[is_shared]
    text_order = np.argsort(indices)
    text_keys = text_keys[is_first_copy][
        np.searchsorted(
            np.cumsum(lengths[is_first_copy]), indices[text_order], side="right"
        )
    ]
    output_rows = _pack_blocks(
        text_keys, np.repeat(tokens, counts)[text_order], text_keys, blocks
    )
    return pa.Table.from_pylist(
        [dict(zip(_PACKED_BLOCK_SCHEMA.names, row)) for row in output_rows],
        to_arrow_schema(_PACKED_BLOCK_SCHEMA),
    )


def _collect_token_lists(packed_rows: pa.Table) -> pa.Table:
    """Collect a sorted token list for each text in a block."""
    text_keys = np.repeat(
        _unpack_column(packed_rows, "owners", np.int64),
        _unpack_column(packed_rows, "lengths", np.int32),
    )
    tokens = _unpack_column(packed_rows, "values", np.int64)
    order = np.lexsort((tokens, text_keys))
    offsets = _run_starts(text_keys[order])
    token_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(order)), tokens[order]
    )
    return pa.table({"text_key": text_keys[order[offsets]], "tokens": token_lists})
