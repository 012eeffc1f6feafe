"""Decision trees over binned features: traversal, histogram-based splitting and pruning.

A tree is an array of nodes in level order. A row moves to node ``left``, or to ``left + 1`` if its bin for
feature ``input`` exceeds ``cut``. A leaf points to itself. ``bins`` always has shape (features, rows).
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from rebuy.session import pickle_modules_by_value

pickle_modules_by_value(__name__)

NUM_BINS = 32
NODE_DTYPE = np.dtype(
    [
        ("value", "<f4"),
        ("gain", "<f4"),
        ("left", "<i4"),
        ("input", "<u2"),
        ("cut", "u1"),
        ("depth", "u1"),
    ]
)
# Up to this depth, evaluating every node on whole columns is faster than looking up each row's node.
_COLUMN_LEVELS = 4
# With bit-packed split outcomes, the same holds up to this depth, where a row's path fills one byte.
_BIT_LEVELS = 8
# Differences between child means below this threshold are treated as rounding error.
_MIN_DIFFERENCE = 1e-9


def bin_columns(
    columns: Sequence[pa.Array], edges: Sequence[Sequence[float]]
) -> np.ndarray:
    """Map each value to its bin index, the number of that feature's bin edges below it."""
    values = [column.to_numpy(zero_copy_only=False) for column in columns]
    if any(np.isnan(column).any() for column in values):
        raise ValueError("The model inputs hold missing or undefined values.")
    return np.array(
        [
            np.searchsorted(col_edges, column).astype(np.uint8)
            for col_edges, column in zip(edges, values)
        ]
    )


def make_leaves(
    values: Sequence[float], start_idx: int = 0, depth: int = 0
) -> np.ndarray:
    """Create leaf nodes with consecutive indices from ``start_idx``."""
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["value"], nodes["left"], nodes["cut"], nodes["depth"] = (
        values,
        start_idx + np.arange(len(values)),
        NUM_BINS,
        depth,
    )
    return nodes


def get_frontier(tree: np.ndarray) -> range:
    """Return the node indices of the deepest level."""
    return range(int(tree["depth"].argmax()), len(tree))


def split_outcomes(trees: Iterable[np.ndarray], bins: np.ndarray) -> np.ndarray | None:
    """Precompute a row bitmask of ``bin > cut`` for each feature and cut. Return None if all trees are shallow."""
    if all(tree["depth"][-1] < _COLUMN_LEVELS for tree in trees):
        return None
    thresholds = np.arange(NUM_BINS + 1, dtype=np.uint8)[:, None]
    return np.concatenate(
        [np.packbits(feature_bins > thresholds, axis=1) for feature_bins in bins]
    )


def _traverse_column_levels(
    tree: np.ndarray, bins: np.ndarray, node: int = 0
) -> np.ndarray:
    """Return each row's node index after the first ``_COLUMN_LEVELS`` levels."""
    *_, left, feature_idx, threshold, depth = tree.item(node)
    if left == node or depth == _COLUMN_LEVELS:
        return np.uint8(node)
    left_nodes = _traverse_column_levels(tree, bins, left)
    right_nodes = _traverse_column_levels(tree, bins, left + 1)
    goes_right = (bins[feature_idx] > threshold).view(np.uint8)
    return (
        left_nodes ^ goes_right * (left_nodes ^ right_nodes)
        if left_nodes.ndim or right_nodes.ndim
        else goes_right + left_nodes
    )


def _traverse_bit_levels(
    tree: np.ndarray, outcomes: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's path through the first ``_BIT_LEVELS`` levels as a byte, and a path-to-node lookup table."""
    splits = tree["input"].astype(np.intp) * (NUM_BINS + 1) + tree["cut"]
    children = np.array(
        [tree["left"], tree["left"] + (tree["cut"] < NUM_BINS)], np.intp
    )
    nodes = children[:, 0]
    node_masks = ~np.zeros_like(outcomes[:1])
    goes_right = outcomes[splits[:1]]
    paths = np.unpackbits(goes_right, count=num_rows)
    for depth in range(1, min(tree["depth"][-1], _BIT_LEVELS)):
        node_masks = np.concatenate([node_masks ^ goes_right, goes_right])
        goes_right = outcomes.take(splits.take(nodes), axis=0)
        goes_right &= node_masks
        paths += (
            np.unpackbits(np.bitwise_or.reduce(goes_right), count=num_rows) * 2**depth
        )
        nodes = children.take(nodes, axis=1).ravel()
    return paths, nodes


def find_leaf_indices(
    tree: np.ndarray,
    bins: np.ndarray,
    row_indices: np.ndarray | None = None,
    outcomes: np.ndarray | None = None,
) -> np.ndarray:
    """Return the leaf index of each row, or of ``row_indices`` only. Use ``split_outcomes`` to speed up deep trees."""
    num_rows = bins.shape[1]

    def select_rows(column: np.ndarray) -> np.ndarray:
        return column if row_indices is None else column.take(row_indices)

    if outcomes is None:
        start_depth = _COLUMN_LEVELS
        nodes = select_rows(
            _traverse_column_levels(tree, bins)
            if tree["left"][0]
            else np.zeros(num_rows, np.uint8)
        )
    else:
        paths, path_to_node = _traverse_bit_levels(tree, outcomes, num_rows)
        start_depth = _BIT_LEVELS
        nodes = path_to_node.take(select_rows(paths))
    if remaining_levels := range(start_depth, tree["depth"][-1]):
        # A bin above the threshold overflows the low byte, and the carry increments the left child index.
        offsets = tree["input"].astype(np.intp) * num_rows
        transitions = (tree["left"].astype(np.intp) << 8) + (255 - tree["cut"])
        nodes, row_indices = nodes.astype(np.intp), (
            np.arange(num_rows) if row_indices is None else row_indices
        )
        for _ in remaining_levels:
            nodes = (
                transitions.take(nodes) + bins.take(offsets.take(nodes) + row_indices)
            ) >> 8
    return nodes


def sum_leaf_values(
    trees: Sequence[np.ndarray], bins: np.ndarray, base_scores: np.ndarray
) -> np.ndarray:
    """Return ``base_scores`` plus the sum of each row's leaf values across all trees."""
    outcomes = split_outcomes(trees, bins)
    return sum(
        (
            tree["value"].take(find_leaf_indices(tree, bins, outcomes=outcomes))
            for tree in trees
        ),
        base_scores,
    )


def sample_split_features(
    tree: np.ndarray, seed: Sequence[int], num_features: int, max_features: int
) -> np.ndarray:
    """Sample candidate split features for each frontier node."""
    nodes = get_frontier(tree)
    return (
        np.random.default_rng([*seed, nodes.stop])
        .random((len(nodes), num_features))
        .argsort(axis=1)[:, :max_features]
    )


def split_frontier(
    tree: np.ndarray,
    candidate_features: np.ndarray,
    histograms: Sequence[np.ndarray],
    min_leaf_rows: int,
) -> np.ndarray:
    """Return the tree with its frontier split to maximize variance reduction (equivalent to Gini for binary labels).

    The histograms hold row counts, weights and weighted labels, indexed by frontier node, candidate feature and bin.
    """
    left_counts, left_weights, left_labels = (
        histogram.cumsum(axis=2, dtype=float) for histogram in histograms
    )
    right_counts, right_weights, right_labels = (
        left[..., -1:] - left for left in (left_counts, left_weights, left_labels)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = left_labels / left_weights
        right_mean = right_labels / right_weights
        difference = np.abs(left_mean - right_mean)
        is_valid = (np.minimum(left_counts, right_counts) >= min_leaf_rows) & (
            difference > _MIN_DIFFERENCE
        )
        gains = np.where(
            is_valid,
            difference**2 * left_weights * right_weights / left_weights[..., -1:],
            0,
        ).reshape(len(left_counts), -1)
    split_nodes = np.flatnonzero(gains.max(axis=1))
    best_candidate, threshold = np.divmod(gains.argmax(axis=1)[split_nodes], NUM_BINS)
    means = np.column_stack(
        [
            left_mean[split_nodes, best_candidate, threshold],
            right_mean[split_nodes, best_candidate, threshold],
        ]
    ).ravel()
    new_tree = np.concatenate(
        [tree, make_leaves(means, len(tree), tree["depth"][-1] + 1)]
    )
    parents = get_frontier(tree).start + split_nodes
    new_tree["value"][get_frontier(tree)] = np.nan_to_num(left_mean[:, 0, -1])
    new_tree["input"][parents], new_tree["cut"][parents] = (
        candidate_features[split_nodes, best_candidate],
        threshold,
    )
    new_tree["left"][parents], new_tree["gain"][parents] = (
        len(tree) + 2 * np.arange(len(split_nodes)),
        gains.max(axis=1)[split_nodes],
    )
    return new_tree


def prune_tree(tree: np.ndarray) -> np.ndarray:
    """Return a copy in which each subtree whose leaves all predict the same class is collapsed into a leaf."""
    tree = tree.copy()
    is_positive = tree["value"] > 0.5
    for depth in reversed(range(tree["depth"][-1])):
        parents = np.flatnonzero((tree["depth"] == depth) & (tree["cut"] < NUM_BINS))
        left = tree["left"][parents]
        is_leaf = tree["cut"] == NUM_BINS
        prunable = parents[
            is_leaf[left]
            & is_leaf[left + 1]
            & (is_positive[left] == is_positive[left + 1])
        ]
        tree["left"][prunable], tree["cut"][prunable], tree["gain"][prunable] = (
            prunable,
            NUM_BINS,
            0,
        )
    return tree
