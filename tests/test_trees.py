"""Tests for log-odds and feature contributions on synthetic tree ensembles."""

import tracemalloc

import numpy as np

from cartcast.models.trees import TreeEnsemble


def random_trees(
    rng: np.random.Generator, num_trees: int, features: int
) -> TreeEnsemble:
    """Build an ensemble of unbalanced trees with a maximum depth of five, including single-leaf trees."""
    nodes = []

    def build_subtree(max_depth: int) -> int:
        node_id = len(nodes)
        nodes.append([node_id, node_id, 0, -np.inf, rng.integers(-99, 99) / 64])
        if max_depth and rng.random() < 0.85:
            nodes[node_id][:4] = (
                build_subtree(max_depth - 1),
                build_subtree(max_depth - 1),
                rng.integers(features),
                float(rng.integers(8)),
            )
        return node_id

    roots = np.array([build_subtree(tree_index % 6) for tree_index in range(num_trees)])
    return TreeEnsemble(roots, *map(np.array, zip(*nodes)))


def path(trees: TreeEnsemble, root: int, row: np.ndarray) -> list[int]:
    """Return the node IDs on a row's decision path, from root to leaf."""
    child = (
        trees.left if row[trees.feature[root]] <= trees.threshold[root] else trees.right
    )[root]
    return [root] if child == root else [root, *path(trees, child, row)]


def test_staged_log_odds_avoids_allocating_row_by_tree_matrix():
    num_stumps, rng = 200, np.random.default_rng(1)
    nodes = np.arange(3 * num_stumps)
    encoded = rng.integers(9, size=(5000, 2)).astype(float)
    is_split = nodes % 3 == 0
    thresholds = (nodes % 7).astype(float)
    values = nodes.astype(float)
    trees = TreeEnsemble(
        nodes[is_split],
        nodes + is_split,
        nodes + 2 * is_split,
        nodes % 2,
        thresholds,
        values,
    )
    leaf_values = np.transpose(
        [
            np.where(encoded[:, root % 2] <= root % 7, root + 1.0, root + 2.0)
            for root in trees.roots
        ]
    )

    tracemalloc.start()
    actual = trees.staged_log_odds(encoded, step=30)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(actual, leaf_values.cumsum(axis=1)[:, 29::30])
    assert peak_bytes < leaf_values.nbytes / 4


def test_swapped_log_odds_matches_brute_force_traversal():
    rng = np.random.default_rng(2)
    trees, (encoded, replacements) = random_trees(rng, 40, features=4), rng.integers(
        9, size=(2, 50, 5)
    ).astype(float)
    variants = [
        np.where(np.arange(5) == feature, replacements, encoded)
        for feature in range(-1, 5)
    ]
    leaves = [
        [[path(trees, root, row)[-1] for root in trees.roots] for row in rows]
        for rows in variants
    ]
    assert np.array_equal(
        trees.swapped_log_odds(encoded, replacements), trees.value[leaves].sum(axis=2).T
    )


def test_contributions_avoid_allocating_row_by_tree_matrix():
    rng = np.random.default_rng(3)
    trees = random_trees(rng, 120, features=4)
    encoded = rng.integers(9, size=(5000, 5)).astype(float)
    expected = np.zeros((50, 5))
    for row, row_contributions in zip(encoded, expected):
        for nodes in (path(trees, root, row) for root in trees.roots):
            np.add.at(
                row_contributions,
                trees.feature[nodes[:-1]],
                np.diff(trees.value[nodes]),
            )

    tracemalloc.start()
    actual = trees.contributions(encoded)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(actual[:50], expected)
    assert peak_bytes < 8 * len(encoded) * len(trees.roots) / 2
