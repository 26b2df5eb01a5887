"""Isolation forest (Liu, Ting and Zhou, 2008), implemented in NumPy for use inside Spark tasks.

A forest is three flat node arrays with the trees stored consecutively. Within a tree, node 1 is the root and node
``n`` has children ``2n`` and ``2n + 1``. A leaf above the maximum depth has an infinite threshold and propagates its
path length to its left child, so every row takes the same number of steps through every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NUM_TREES = 100
SAMPLES_PER_TREE = 256

Forest = tuple[np.ndarray, np.ndarray, np.ndarray]


def expected_depth(num_rows: np.ndarray | int) -> np.ndarray:
    """Return the average number of splits needed to isolate one of ``num_rows`` rows."""
    harmonic = np.log(np.maximum(num_rows - 1, 1)) + np.euler_gamma
    return np.where(
        num_rows > 2, 2 * harmonic - 2 * (num_rows - 1) / num_rows, num_rows - 1
    )


def sample_row_indices(population_size: int, rng: np.random.Generator) -> np.ndarray:
    """Draw an independent sample for each tree, as indices into the randomly ordered population.

    Indices are drawn from the full population, then densely remapped to the first positions. Because the order is
    random, this has the same distribution as looking up the original indices, without having to index every row.
    """
    indices = np.stack(
        [
            rng.choice(
                population_size, min(SAMPLES_PER_TREE, population_size), replace=False
            )
            for _ in range(NUM_TREES)
        ]
    )
    return np.unique(indices, return_inverse=True)[1].reshape(indices.shape)


def fit_forest(sample_pool: np.ndarray, population_size: int, seed: int) -> Forest:
    """Fit all trees level by level. ``sample_pool`` holds the first rows of the randomly ordered population.

    Returns each node's split feature, threshold and expected path length.
    """
    rng = np.random.default_rng(seed)
    sample_size = min(SAMPLES_PER_TREE, population_size)
    max_depth = (sample_size - 1).bit_length()
    nodes_per_tree = 2 << max_depth
    feature = np.zeros(NUM_TREES * nodes_per_tree, np.int8)
    threshold = np.full(NUM_TREES * nodes_per_tree, np.inf)
    path_length = np.zeros(NUM_TREES * nodes_per_tree)

    rows = sample_pool[sample_row_indices(population_size, rng).ravel()]
    node = (np.arange(NUM_TREES) * nodes_per_tree + 1).repeat(sample_size)
    path_length[node] = expected_depth(sample_size)
    for level in range(1, max_depth + 1):
        active_nodes, starts = np.unique(node, return_index=True)
        low, high = np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts)
        feature[active_nodes] = np.where(high > low, rng.random(low.shape), -1).argmax(
            axis=1
        )
        low, high = (
            bound[np.arange(len(active_nodes)), feature[active_nodes]]
            for bound in (low, high)
        )
        threshold[active_nodes] = np.where(
            high > low,
            np.minimum(rng.uniform(low, high), np.nextafter(high, low)),
            np.inf,
        )

        child = (
            node
            + node % nodes_per_tree
            + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        )
        child_path_length = level + expected_depth(np.bincount(child)[child])
        path_length[child] = np.where(
            np.isfinite(threshold[node]), child_path_length, path_length[node]
        )
        order = np.argsort(child, kind="stable")
        rows, node = rows[order], child[order]
    return feature, threshold, path_length


def outlier_score(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Return each row's anomaly score in (0, 1]. Rows isolated in fewer splits score higher."""
    path_length = forest[2]
    *_, (_, leaf) = _traverse_forest(forest, rows)
    return 2 ** (-path_length[leaf].mean(axis=1) / path_length[1])


def splits_saved(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Return how much each feature reduces each row's mean path length, as an array shaped like ``rows``.

    A split's contribution is the decrease in expected path length from its node to the child the row enters. A
    row's contributions sum exactly to the expected path length at the root minus the row's mean path length.
    """
    feature, _, path_length = forest
    row_offsets = np.arange(len(rows))[:, None] * rows.shape[1]
    contributions = np.zeros(rows.size)
    for node, child in _traverse_forest(forest, rows):
        contributions += np.bincount(
            (row_offsets + feature[node]).ravel(),
            (path_length[node] - path_length[child]).ravel(),
            rows.size,
        )
    return contributions.reshape(rows.shape) / NUM_TREES


def _traverse_forest(
    forest: Forest, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (parent, child) node indices for every row and tree, one level at a time."""
    feature, threshold, _ = forest
    nodes_per_tree = len(feature) // NUM_TREES
    tree_offsets = np.arange(NUM_TREES, dtype=np.int32) * nodes_per_tree
    node = np.tile(tree_offsets + 1, (len(rows), 1))
    for _ in range(nodes_per_tree.bit_length() - 2):
        child = (
            2 * node
            - tree_offsets
            + (np.take_along_axis(rows, feature[node], axis=1) > threshold[node])
        )
        yield node, child
        node = child
