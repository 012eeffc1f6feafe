"""Random forests and gradient-boosted trees, grown level-wise from histograms aggregated over all training rows.

The algorithm follows MLlib, whose estimators supply the hyperparameters. However, MLlib stores a sample count and
a node ID per row and tree, which takes kilobytes per row for a large forest, and it scans the data separately for
each fit. Here each row is shuffled and cached as one byte per feature plus a hash of its key, which determines its
membership in every sample. All sums are integers, so the trees do not depend on how the rows are partitioned.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rebuy.learning.folds import TrainingSet
from rebuy.learning.models import BoostedModel, ForestModel
from rebuy.learning.trees import (
    NUM_BINS,
    bin_columns,
    split_frontier,
    get_frontier,
    find_leaf_indices,
    make_leaves,
    prune_tree,
    split_outcomes,
    sum_leaf_values,
    sample_split_features,
)
from rebuy.session import pickle_modules_by_value
from rebuy.sources.folders import enable_checkpoints

pickle_modules_by_value(__name__)

# Approximate sample size for computing bin edges, as in MLlib. The histograms still use all rows.
EDGE_SAMPLE_ROWS = 10_000
# Target rows per block, sized for the CPU cache, and the maximum number of blocks a task holds at once.
BLOCK_ROWS, BLOCKS_HELD = 30_000, 128
# Histogram cell budget for the batch of forest trees updated while a block is in the CPU cache.
CELLS_HELD = 8_000_000
# Intervals, in boosting rounds, for re-caching the margins and for checkpointing to truncate their lineage.
CACHE_ROUNDS, CHECKPOINT_ROUNDS = 10, 250
# Blocks are already bytes when cached. Serializing them again would add decompression to every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Maximum number of partitions whose histograms are merged by one reducer.
_FAN_IN = 64
# The garbage collector can scan this many objects in a few milliseconds.
_GC_FREEZE_THRESHOLD = 10_000
# Poisson(1) CDF scaled to 32 bits: the number of bounds at or below a uniform draw is Poisson-distributed.
_POISSON_BOUNDS = (
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]) * 2**32
).astype(np.uint32)
# Scale factors that pack a block's quantized residual sum and row count into one double without rounding.
_STEPS, _ONE_ROW = 2.0**18, 2.0**36

# Fit index, followed by per-row bins, labels, 32-bit hashes and margins (used only for boosting).
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Bin edges for each feature.
BinEdges = list[list[float]]

_PACKED_BLOCK_COLUMNS = {
    "task_no": "long",
    "fit_no": "long",
    "bins": "binary",
    "bought": "binary",
    "hashes": "binary",
}


def fit_forests(
    packed_df: DataFrame,
    training: TrainingSet,
    inputs: Sequence[str],
    edges: BinEdges,
    estimator: RandomForestClassifier,
    depths: Sequence[int],
) -> list[ForestModel]:
    """Fit a class-balanced random forest on bootstrap samples and return a snapshot at each requested depth.

    Each level takes one pass and one shuffle, shared by all trees.
    """
    blocks = _blocks(packed_df, [training])
    sampling_args = {"seed": estimator.getSeed() % 2**64, "inputs": len(inputs)}
    sampling_args["tried"] = min(int(estimator.getFeatureSubsetStrategy()), len(inputs))
    weights = [training.class_weight(0), training.class_weight(1)]
    split_args = {
        "class_weights": weights,
        "min_leaf_rows": estimator.getMinInstancesPerNode(),
    }
    trees = dict.fromkeys(range(estimator.getNumTrees()), make_leaves([0]))
    forests = {}
    try:
        for depth in range(max(*depths, 1)):
            if active_trees := {
                tree_idx: tree
                for tree_idx, tree in trees.items()
                if tree["depth"][-1] == depth
            }:
                counts = blocks.mapPartitions(
                    partial(_compute_class_counts, trees=active_trees, **sampling_args)
                )
                by_tree = counts.partitionBy(
                    min(blocks.getNumPartitions(), len(trees)), int
                )
                trees.update(
                    by_tree.mapPartitions(
                        partial(
                            _split_trees,
                            trees=active_trees,
                            **sampling_args,
                            **split_args,
                        )
                    ).collect()
                )
                by_tree.cleanShuffleDependencies(blocking=True)
            for max_depth in {
                requested for requested in depths if max(requested, 1) == depth + 1
            }:
                forests[max_depth] = ForestModel.of(
                    inputs,
                    edges,
                    [
                        prune_tree(_limit_depth(tree, max_depth))
                        for tree in trees.values()
                    ],
                )
    finally:
        blocks.unpersist()
    return [forests[depth] for depth in depths]


def fit_boosting(
    packed_df: DataFrame,
    training_sets: Sequence[TrainingSet],
    inputs: Sequence[str],
    edges: Sequence[BinEdges],
    estimator: GBTClassifier,
) -> list[BoostedModel]:
    """Fit gradient-boosted trees with log loss for each training set, sharing one pass per level of each round.

    The first tree fits the labels encoded as -1 and 1. Later trees fit the negative gradient, scaled by the step size.
    """
    features_per_split = math.ceil(
        float(estimator.getFeatureSubsetStrategy()) * len(inputs)
    )
    cached_rdds = [_blocks(packed_df, training_sets)]
    reduce_depth = max(
        1, math.ceil(math.log(cached_rdds[0].getNumPartitions(), _FAN_IN))
    )
    rounds, pending_rounds = [], []
    try:
        for round_idx in range(estimator.getMaxIter()):
            if len(pending_rounds) == CACHE_ROUNDS:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_update_margins, rounds=pending_rounds))
                    .persist(_STORAGE_LEVEL)
                )
                pending_rounds = []
                if round_idx % CHECKPOINT_ROUNDS == 0:
                    enable_checkpoints(packed_df.sparkSession)
                    cached_rdds[-1].checkpoint()
            seed, trees = (estimator.getSeed() % 2**64, round_idx), [
                make_leaves([0])
            ] * len(training_sets)
            sampling_args = {"seed": seed, "row_share": estimator.getSubsamplingRate()}
            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
            nodes_by_fit, parents = dict.fromkeys(range(len(trees)), [0]), {}
            for depth in range(max(estimator.getMaxDepth(), 1)):
                active_trees = {
                    fit_idx: (trees[fit_idx], nodes)
                    for fit_idx, nodes in nodes_by_fit.items()
                    if nodes
                }
                if not active_trees:
                    break
                sums = cached_rdds[-1].mapPartitions(
                    partial(
                        _compute_residual_histograms,
                        trees=active_trees,
                        rounds=pending_rounds,
                        **sampling_args,
                    )
                )
                for fit_idx, level_sums in sums.treeReduce(
                    _merge_histograms, reduce_depth
                ).items():
                    tree, nodes = active_trees[fit_idx]
                    counts, residuals = level_sums = (
                        _derive_sibling_histograms(level_sums, nodes, parents[fit_idx])
                        if depth
                        else level_sums
                    )
                    split_features = sample_split_features(
                        tree, seed, len(inputs), features_per_split
                    )
                    indices = np.arange(len(split_features))[:, None], split_features
                    histograms = (
                        counts[indices],
                        counts[indices],
                        residuals[indices] / _STEPS,
                    )
                    trees[fit_idx] = split_frontier(
                        tree,
                        split_features,
                        histograms,
                        estimator.getMinInstancesPerNode(),
                    )
                    nodes_by_fit[fit_idx], parents[fit_idx] = _select_smaller_children(
                        trees[fit_idx][get_frontier(tree)], level_sums
                    )
            trees = [_limit_depth(tree, estimator.getMaxDepth()) for tree in trees]
            for tree in trees:
                # The -1/1 labels are twice the initial residuals; the negative gradient is four times the later ones.
                tree["value"] *= 4 * estimator.getStepSize() if round_idx else 2
                tree["gain"] *= 4**2 if round_idx else 2**2
            rounds.append(trees)
            pending_rounds.append(trees)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return [
        BoostedModel.of(inputs, fit_edges, [trees[fit_idx] for trees in rounds])
        for fit_idx, fit_edges in enumerate(edges)
    ]


def _limit_depth(tree: np.ndarray, max_depth: int) -> np.ndarray:
    """Collapse the tree to its root if ``max_depth`` is 0; otherwise return it unchanged."""
    return tree if max_depth else make_leaves(tree["value"][:1])


def bin_edges(rows: DataFrame, training: TrainingSet) -> BinEdges:
    """Compute equal-frequency bin edges per feature from a sample; low-cardinality features use every midpoint."""
    is_sampled = F.pmod(F.xxhash64("row_hash"), F.lit(training.rows)) < EDGE_SAMPLE_ROWS
    edges = []
    for column in rows.filter(training.holds_row() & is_sampled).toArrow().columns[3:]:
        values, counts = np.unique(column.to_numpy().astype(float), return_counts=True)
        cum_counts, cuts = counts.cumsum(), [-1]
        for remaining_bins in range(min(NUM_BINS, len(values)), 1, -1):
            binned_count = cum_counts[cuts[-1]] if len(cuts) > 1 else 0
            quantile_idx = np.abs(
                cum_counts
                - binned_count
                - (cum_counts[-1] - binned_count) / remaining_bins
            ).argmin()
            cuts.append(
                min(max(quantile_idx, cuts[-1] + 1), len(values) - remaining_bins)
            )
        edges.append([float(values[cut] / 2 + values[cut + 1] / 2) for cut in cuts[1:]])
    return edges


def build_binned_blocks(
    rows: DataFrame,
    training_sets: Sequence[TrainingSet],
    edges: Sequence[BinEdges],
    tasks: int,
) -> DataFrame:
    """Bin each training set's rows map-side, then hash-partition them into ``tasks`` partitions.

    ``rows`` must contain the cutoff date, target, row hash and features, in that order.
    """
    fits = [
        (training.last_cutoff, fit_edges)
        for training, fit_edges in zip(training_sets, edges)
    ]
    schema = ", ".join(map(" ".join, _PACKED_BLOCK_COLUMNS.items()))
    packed_df = rows.mapInArrow(partial(_pack_blocks, fits=fits, tasks=tasks), schema)
    return packed_df.repartitionById(tasks, F.col("task_no").cast("int"))


def _blocks(packed_df: DataFrame, training_sets: Sequence[TrainingSet]) -> RDD:
    """Unpack each training set's rows into blocks and persist the resulting RDD."""
    return packed_df.rdd.mapPartitions(
        partial(_unpack_blocks, fits=len(training_sets))
    ).persist(_STORAGE_LEVEL)


def _concat_into_blocks(chunks: Iterable[tuple], fits: int) -> Iterator[tuple]:
    """Buffer (fit index, bins, labels, hashes) chunks per fit and concatenate them into blocks."""
    buffers = [[] for _ in range(fits)]
    sizes = [0] * fits

    def flush_buffer(fit_idx: int) -> tuple:
        buffered, buffers[fit_idx], sizes[fit_idx] = buffers[fit_idx], [], 0
        return fit_idx, *(np.concatenate(arrays, axis=-1) for arrays in zip(*buffered))

    for fit_idx, *columns in chunks:
        buffers[fit_idx].append(columns)
        sizes[fit_idx] += len(columns[-1])
        if sizes[fit_idx] >= BLOCK_ROWS:
            yield flush_buffer(fit_idx)
    yield from (flush_buffer(fit_idx) for fit_idx in range(fits) if sizes[fit_idx])


def _bin_batches(
    batches: Iterable[pa.RecordBatch], fits: Sequence[tuple]
) -> Iterator[tuple]:
    for batch in (
        source.slice(start, BLOCK_ROWS)
        for source in batches
        for start in range(0, len(source), BLOCK_ROWS)
    ):
        for fit_idx, (last_cutoff, edges) in enumerate(fits):
            if len(
                train_batch := batch.filter(
                    batch[0].to_numpy(zero_copy_only=False)
                    <= np.datetime64(last_cutoff)
                )
            ):
                labels = train_batch[1].to_numpy().astype(np.uint8)
                hashes = train_batch[2].to_numpy().astype(np.uint32)
                yield fit_idx, bin_columns(
                    train_batch.columns[3:], edges
                ), labels, hashes


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], fits: Sequence[tuple], tasks: int
) -> Iterator[pa.RecordBatch]:
    for fit_idx, *columns in _concat_into_blocks(
        _bin_batches(batches, fits), len(fits)
    ):
        partition_ids = columns[-1] % tasks
        order = partition_ids.argsort()
        unique_ids, offsets = np.unique(partition_ids[order], return_index=True)
        packed_rows = [
            (
                partition_id,
                fit_idx,
                *(column.take(row_indices, axis=-1).tobytes() for column in columns),
            )
            for partition_id, row_indices in zip(
                unique_ids.tolist(), np.split(order, offsets[1:])
            )
        ]
        yield pa.record_batch(list(zip(*packed_rows)), list(_PACKED_BLOCK_COLUMNS))


def _unpack_blocks(packed_rows: Iterable[Row], fits: int) -> Iterator[Block]:
    def deserialize(row: Row) -> tuple:
        bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(row.bought))
        return (
            row.fit_no,
            bins,
            np.frombuffer(row.bought, np.uint8),
            np.frombuffer(row.hashes, np.uint32),
        )

    return (
        (*block, np.float32(0))
        for block in _concat_into_blocks(map(deserialize, packed_rows), fits)
    )


def _make_sampler(seed: Sequence[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps row hashes to uniform 32-bit draws, deterministically for the given seed."""
    mask, factor = np.random.SeedSequence(seed).generate_state(2)
    return lambda hashes: (hashes ^ mask) * (factor | 1)


def _bootstrap_sample(draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert uniform draws into the row indices and per-row counts of a Poisson bootstrap sample."""
    row_indices = np.flatnonzero(draws >= _POISSON_BOUNDS[0])
    draws = draws.take(row_indices)
    sample_counts = sum(
        ((draws >= bound).view(np.uint8) for bound in _POISSON_BOUNDS[1:4]), 1
    ).astype(np.int32)
    tail_indices = np.flatnonzero(draws >= _POISSON_BOUNDS[4])
    sample_counts[tail_indices] = _POISSON_BOUNDS.searchsorted(
        draws.take(tail_indices), "right"
    )
    return row_indices, sample_counts


def _compute_class_counts(
    blocks: Iterable[Block], trees: dict, seed: int, inputs: int, tried: int
) -> Iterator[tuple]:
    """Count each tree's bootstrap sample by class, frontier node, candidate feature and bin."""
    max_cells = (
        tried
        * (max(len(get_frontier(tree)) for tree in trees.values()) + 1)
        * 2
        * NUM_BINS
    )
    for block_batch in batched(blocks, BLOCKS_HELD):
        for tree_indices in batched(trees, max(CELLS_HELD // max_cells, 1)):
            counters = {
                tree_idx: _make_class_counter(
                    trees[tree_idx], (seed, tree_idx), inputs, tried
                )
                for tree_idx in tree_indices
            }
            for _, bins, labels, hashes, _ in block_batch:
                outcomes = split_outcomes(trees.values(), bins)
                class_offsets = labels.astype(np.intp) * NUM_BINS
                for _, add_block in counters.values():
                    add_block(bins, outcomes, class_offsets, hashes)
            for tree_idx, (counts, _) in counters.items():
                counts = counts.reshape(tried, -1, 2, NUM_BINS)[:, 1:].swapaxes(0, 2)
                yield tree_idx, counts.astype(
                    np.min_scalar_type(int(counts.max())), order="C"
                )


def _make_class_counter(
    tree: np.ndarray, seed: Sequence[int], inputs: int, tried: int
) -> tuple[np.ndarray, Callable]:
    """Return a tree's zeroed counts by candidate feature and cell, and a function that adds a block's sample."""
    nodes = get_frontier(tree)
    sampler = _make_sampler(seed)
    split_features = np.zeros((tried, len(tree)), np.intp)
    split_features[:, nodes.start :] = sample_split_features(
        tree, seed, inputs, tried
    ).T
    counts = np.zeros((tried, (len(nodes) + 1) * 2 * NUM_BINS), np.int32)
    # Rows in leaves from earlier levels map to the leading cells, which are discarded afterwards.
    node_offsets = (np.arange(len(tree)) - nodes.start + 1).clip(0) * 2 * NUM_BINS

    def add_block(
        bins: np.ndarray,
        outcomes: np.ndarray | None,
        class_offsets: np.ndarray,
        hashes: np.ndarray,
    ) -> None:
        row_indices, sample_counts = _bootstrap_sample(sampler(hashes))
        leaf_indices = (
            find_leaf_indices(tree, bins, row_indices, outcomes).astype(
                np.intp, copy=False
            )
            if len(tree) > 1
            else 0
        )
        cell_offsets = class_offsets.take(row_indices)
        cell_offsets += node_offsets.take(leaf_indices)
        for histogram, feature_offsets in zip(counts, split_features * len(hashes)):
            np.add.at(
                histogram,
                cell_offsets
                + bins.take(feature_offsets.take(leaf_indices) + row_indices),
                sample_counts,
            )

    return counts, add_block


def _split_trees(
    counts: Iterable[tuple],
    trees: dict,
    seed: int,
    inputs: int,
    tried: int,
    class_weights: list,
    min_leaf_rows: int,
) -> Iterator[tuple]:
    """Merge the class counts from all partitions and grow each tree by one level."""
    totals = {}
    for tree_idx, partial_counts in counts:
        total = np.add(
            totals.get(tree_idx, 0), partial_counts, dtype=np.int64, casting="unsafe"
        )
        totals[tree_idx] = total.astype(np.min_scalar_type(total.max()))
    for tree_idx, total in totals.items():
        negatives, positives = (
            weight * class_counts for weight, class_counts in zip(class_weights, total)
        )
        split_features = sample_split_features(
            trees[tree_idx], (seed, tree_idx), inputs, tried
        )
        yield tree_idx, split_frontier(
            trees[tree_idx],
            split_features,
            (total.sum(axis=0), negatives + positives, positives),
            min_leaf_rows,
        )


def _freeze_gc() -> None:
    """Exclude existing objects, mainly loaded libraries, from garbage collection.

    Python workers run the collector after every task, and scanning these objects takes longer than a short task.
    """
    if TaskContext.get() and len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _update_margins(block: Block, rounds: Sequence[list]) -> Block:
    """Return the block with the predictions from the given rounds added to its margins."""
    fit_idx, bins, labels, hashes, margins = block
    return (
        fit_idx,
        bins,
        labels,
        hashes,
        sum_leaf_values([trees[fit_idx] for trees in rounds], bins, margins),
    )


def _compute_residual_histograms(
    blocks: Iterable[Block],
    trees: dict,
    rounds: Sequence[list],
    seed: Sequence[int],
    row_share: float,
) -> Iterator[dict]:
    """Compute each fit's row counts and residual sums by node, feature and bin over this round's subsample.

    ``trees`` maps each fit index to its tree and the nodes to aggregate.
    """
    _freeze_gc()
    totals, sampler = {}, _make_sampler(seed)
    for fit_idx, bins, labels, hashes, margins in (
        block for block in blocks if block[0] in trees
    ):
        tree, nodes = trees[fit_idx]
        leaf_indices = find_leaf_indices(tree, bins)
        if len(tree) > 1:
            row_indices = np.flatnonzero(
                np.any([leaf_indices == node for node in nodes], axis=0)
            )
            columns = (
                bins,
                labels,
                hashes,
                np.broadcast_to(margins, len(leaf_indices)),
                leaf_indices,
            )
            bins, labels, hashes, margins, leaf_indices = (
                column.take(row_indices, axis=-1) for column in columns
            )
        margins = sum_leaf_values(
            [round_trees[fit_idx] for round_trees in rounds], bins, margins
        )
        quantized_residuals = np.rint(
            (labels - (1 + np.tanh(margins)) / 2) * _STEPS
        ).astype(float)
        packed_weights = (quantized_residuals + _ONE_ROW) * (
            sampler(hashes) < int(row_share * 2**32)
        )
        sums = _build_histograms(bins, packed_weights, leaf_indices, nodes)
        counts = np.rint(sums / _ONE_ROW)
        totals[fit_idx] = totals.get(fit_idx, 0) + np.array(
            [counts, sums - counts * _ONE_ROW], np.int64
        )
    yield totals


def _build_histograms(
    bins: np.ndarray,
    weights: np.ndarray,
    leaf_indices: np.ndarray,
    nodes: Sequence[int],
) -> np.ndarray:
    """Sum weights by node, feature and bin, two features per scan. ``nodes`` must be ascending and cover all rows."""
    size = len(nodes) * NUM_BINS**2
    node_offsets = (
        sum(
            (leaf_indices >= node for node in nodes[1:]),
            np.zeros(len(leaf_indices), np.min_scalar_type(size)),
        )
        * NUM_BINS
    )
    sums = []
    for pair in batched(bins, 2):
        joint = np.bincount(
            (node_offsets + pair[0]) * NUM_BINS + pair[-1], weights, size
        ).reshape(-1, NUM_BINS, NUM_BINS)
        sums += [joint.sum(axis=2), joint.sum(axis=1)]
    return np.stack(sums[: len(bins)], axis=1)


def _select_smaller_children(
    nodes: np.ndarray, sums: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return the child with fewer rows for each split node in a level, along with the parent histograms."""
    split_indices = np.flatnonzero(nodes["cut"] < NUM_BINS)
    cum_counts = sums[0, split_indices, nodes["input"][split_indices]].cumsum(axis=1)
    left_counts = cum_counts[np.arange(len(split_indices)), nodes["cut"][split_indices]]
    return (
        nodes["left"][split_indices] + (2 * left_counts > cum_counts[:, -1])
    ).tolist(), sums[:, split_indices]


def _derive_sibling_histograms(
    sums: np.ndarray, nodes: Sequence[int], parents: np.ndarray
) -> np.ndarray:
    """Complete a level's histograms by subtracting each known child from its parent. Left children have odd indices."""
    left_sums = np.where(np.reshape(nodes, (-1, 1, 1)) % 2, sums, parents - sums)
    return np.stack([left_sums, parents - left_sums], axis=2).reshape(
        2, -1, *sums.shape[2:]
    )


def _merge_histograms(one: dict, other: dict) -> dict:
    return {
        fit_idx: one.get(fit_idx, 0) + other.get(fit_idx, 0) for fit_idx in one | other
    }
