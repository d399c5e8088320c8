"""Tree ensemble operations that MLlib lacks: staged predictions, feature swaps, attributions and factorized scoring."""

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

# Node values are rounded to multiples of this, so sums are exact in any order and equal inputs tie exactly.
_RESOLUTION = 2.0**-42

# Matches a split or a leaf in MLlib's ``toDebugString`` output, which prints numbers at full precision.
_DEBUG_NODE_PATTERN = re.compile(
    r"^ *(?:If \(feature (\d+) <= (\S+)\)|Predict: (\S+))$", re.MULTILINE
)

# The conditions a row must satisfy to reach a leaf, as (split node, goes left) pairs.
DecisionPath = frozenset[tuple[int, bool]]

# Variant key for a row with no feature swapped. Other variants are keyed by the index of the swapped feature.
NO_SWAP = -1


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees as parallel arrays. A leaf is its own child, and ``value`` is in log-odds."""

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(cls, saved_nodes: DataFrame, weights: Sequence[float]) -> Self:
        """Load a saved model's node table. Its size depends on the hyperparameters, not on the data volume."""
        fields = ("treeID", "id", "prediction", "leftChild", "rightChild", "split.*")
        nodes = sorted(
            saved_nodes.select("treeID", "nodeData.*").select(*fields).collect()
        )
        tree_id, node_id, prediction, left, right, feature = (
            np.array(column) for column in list(zip(*nodes))[:6]
        )
        threshold = np.array(
            [
                node.leftCategoriesOrThreshold[0] if node.leftChild >= 0 else -np.inf
                for node in nodes
            ]
        )
        roots = np.flatnonzero(node_id == 0)
        left, right = (
            roots[tree_id] + np.where(child < 0, node_id, child)
            for child in (left, right)
        )
        return cls(
            roots,
            left,
            right,
            feature.clip(0),
            threshold,
            _as_log_odds(np.array(weights)[tree_id], prediction),
        )

    @classmethod
    def from_classifier(cls, classifier: GBTClassificationModel) -> Self:
        """Parse an in-memory model. MLlib exposes only leaf values, so the result does not support ``contributions``."""
        matches = _DEBUG_NODE_PATTERN.findall(classifier.toDebugString)
        if len(matches) != classifier.totalNumNodes:
            raise ValueError(
                "Only trees that split every feature as a number can be read"
            )
        nodes, match_iter = [], iter(matches)

        def parse_subtree(weight: float) -> int:
            node, (feature, threshold, prediction) = len(nodes), next(match_iter)
            nodes.append(
                [
                    node,
                    node,
                    0,
                    -np.inf,
                    _as_log_odds(weight, float(prediction or "nan")),
                ]
            )
            if feature:
                nodes[node][:4] = (
                    parse_subtree(weight),
                    parse_subtree(weight),
                    int(feature),
                    float(threshold),
                )
            return node

        roots = np.array([parse_subtree(weight) for weight in classifier.treeWeights])
        return cls(roots, *map(np.array, zip(*nodes)))

    def log_odds(self, encoded: np.ndarray) -> np.ndarray:
        """Return each row's log-odds from the full ensemble."""
        return self.staged_log_odds(encoded, step=len(self.roots))[:, 0]

    def staged_log_odds(self, encoded: np.ndarray, step: int = 1) -> np.ndarray:
        """Return each row's cumulative log-odds after every ``step`` trees."""
        total = np.zeros(len(encoded))
        stages = np.empty((len(encoded), len(self.roots) // step))
        for num_trees, leaves in enumerate(self._leaves(encoded), start=1):
            total += self.value.take(leaves[NO_SWAP])
            if num_trees % step == 0:
                stages[:, num_trees // step - 1] = total
        return stages

    def swapped_log_odds(
        self, encoded: np.ndarray, replacements: np.ndarray
    ) -> np.ndarray:
        """Return each row's original log-odds, then its log-odds with each feature in turn taken from ``replacements``."""
        total = np.zeros(len(encoded))
        deltas = np.zeros(encoded.T.shape)
        for leaves in self._leaves(encoded, replacements):
            original_values = self.value.take(leaves.pop(NO_SWAP))
            total += original_values
            for feature, leaf_ids in leaves.items():
                deltas[feature] += self.value.take(leaf_ids) - original_values
        return np.vstack([total, total + deltas]).T

    def contributions(self, encoded: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each row's log-odds (Saabas attribution).

        A row's contributions plus ``baseline`` equal its log-odds. All rows in a leaf share a decision path, so the
        contributions along each path are summed only once.
        """
        path_contributions = np.zeros((len(self.value), encoded.shape[1]))
        for node, children in enumerate(zip(self.left.tolist(), self.right.tolist())):
            for child in {*children} - {node}:
                path_contributions[child] = path_contributions[node]
                path_contributions[child, self.feature[node]] += (
                    self.value[child] - self.value[node]
                )
        row_contributions = np.zeros(encoded.shape)
        for leaves in self._leaves(encoded):
            row_contributions += path_contributions.take(leaves[NO_SWAP], axis=0)
        return row_contributions

    @property
    def baseline(self) -> float:
        """The log-odds before any split."""
        return float(self.value[self.roots].sum())

    def factored(
        self, customer_features: Collection[int]
    ) -> dict[DecisionPath, dict[DecisionPath, float]]:
        """Factorize the leaves into ``{customer rule: {product rule: value}}``.

        A pair reaches a leaf if its customer satisfies the splits on customer features and its product satisfies
        the rest. Its log-odds are therefore the dot product of a customer vector and a product vector, with one
        entry per customer rule.
        """
        factors, first_node_by_split = {}, {}
        stack = [(root, ()) for root in self.roots.tolist()]
        while stack:
            node, path = stack.pop()
            if self.left[node] == node:
                customer_rule = frozenset(
                    step for step in path if self.feature[step[0]] in customer_features
                )
                product_rule = frozenset(path) - customer_rule
                values = factors.setdefault(customer_rule, {})
                values[product_rule] = values.get(product_rule, 0.0) + float(
                    self.value[node]
                )
                continue
            canonical_node = first_node_by_split.setdefault(
                (self.feature[node], self.threshold[node]), node
            )
            stack.append((int(self.left[node]), (*path, (canonical_node, True))))
            stack.append((int(self.right[node]), (*path, (canonical_node, False))))
        return factors

    def meets(self, rules: Sequence[DecisionPath], encoded: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of shape (rules, rows) marking which rows satisfy each rule."""
        nodes = np.array(sorted({node for rule in rules for node, _ in rule}), int)
        goes_left = encoded.T[self.feature[nodes]] <= self.threshold[nodes, np.newaxis]
        split_masks = {
            is_left: dict(zip(nodes.tolist(), goes_left == is_left))
            for is_left in (True, False)
        }
        satisfied = np.ones((len(rules), len(encoded)), bool)
        for rule_mask, rule in zip(satisfied, rules):
            for node, is_left in rule:
                rule_mask &= split_masks[is_left][node]
        return satisfied

    def _leaves(
        self, encoded: np.ndarray, replacements: np.ndarray | None = None
    ) -> Iterator[dict[int, np.ndarray]]:
        """Yield each tree's leaf index per row, keyed by variant. ``replacements`` adds a variant per feature in the tree.

        Comparisons are vectorized and cached across trees that share a split, which is far cheaper than traversing
        row by row. A variant adds no work in subtrees that never split on its feature.
        """
        feature_columns = [
            np.ascontiguousarray(rows.T)
            for rows in (encoded, replacements)
            if rows is not None
        ]
        goes_left = cache(
            lambda swapped, feature, threshold: (
                feature_columns[swapped][feature] <= threshold
            ).view(np.uint8)
        )
        for root, end in pairwise([*self.roots.tolist(), len(self.value)]):
            # Root-relative node indices take one byte per row for trees of up to seven levels.
            index_type, leaves, tree_slice = (
                np.min_scalar_type(end - root).type,
                {},
                slice(root, end),
            )
            columns = (
                self.left[tree_slice] - root,
                self.right[tree_slice] - root,
                self.feature[tree_slice],
                self.threshold[tree_slice],
            )
            nodes = list(enumerate(zip(*(column.tolist() for column in columns))))
            # Children are numbered after their parent, so reverse order traverses the tree bottom-up.
            for node, (left_child, right_child, feature, threshold) in reversed(nodes):
                leaves[node] = {NO_SWAP: index_type(node)}
                if left_child == node:
                    continue
                branches = leaves.pop(left_child), leaves.pop(right_child)
                for variant in {NO_SWAP if replacements is None else feature}.union(
                    *branches
                ):
                    left, right = (
                        branch.get(variant, branch[NO_SWAP]) for branch in branches
                    )
                    leaves[node][variant] = right ^ (
                        goes_left(variant == feature, feature, threshold)
                        * (left ^ right)
                    )
            yield {
                variant: leaf_ids.astype(np.intp) + root
                for variant, leaf_ids in leaves[0].items()
            }


def _as_log_odds(
    weight: np.ndarray | float, prediction: np.ndarray | float
) -> np.ndarray | float:
    """Convert a node's weighted prediction to log-odds (twice MLlib's margin), rounded to ``_RESOLUTION``."""
    return np.rint(2 * weight * prediction / _RESOLUTION) * _RESOLUTION
