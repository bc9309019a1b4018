"""Small decision trees, trained in memory on a bounded labelled dataset."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Condition(NamedTuple):
    """A split predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: int
    threshold: float
    above: bool

    def holds(self, features):
        """Evaluate the predicate. ``features`` contains one array or Spark column per feature."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Tree:
    """A tree node with the mean target of its training rows and its child branches (empty for a leaf)."""

    mean: float
    branches: tuple[tuple[Condition, "Tree"], ...] = ()

    def predict(self, rows: np.ndarray) -> np.ndarray:
        predictions = np.full(len(rows), self.mean)
        for condition, subtree in self.branches:
            mask = condition.holds(rows.T)
            predictions[mask] = subtree.predict(rows[mask])
        return predictions

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path from this node to each of its descendants."""
        for condition, subtree in self.branches:
            yield (condition,)
            yield from ((condition, *subpath) for subpath in subtree.paths())


def grow_tree(
    rows: np.ndarray,
    targets: np.ndarray,
    depth: int,
    min_leaf: int = 1,
    features: np.ndarray | None = None,
) -> Tree:
    """Fit a tree by greedily minimizing squared error, which is equivalent to Gini impurity for 0/1 targets.

    If ``features`` is given, only those features are considered. Ties are broken in favour of the first feature.
    """
    mean = float(targets.mean())
    if depth == 0 or np.ptp(targets) == 0:
        return Tree(mean)
    candidates = range(rows.shape[1]) if features is None else features
    splits = {
        int(feature): _find_best_split(rows[:, feature], targets - mean, min_leaf)
        for feature in candidates
    }
    feature = max(splits, key=lambda candidate: round(splits[candidate][0], 9))
    gain, threshold = splits[feature]
    if gain < 1e-9:
        return Tree(mean)

    def build_branch(condition: Condition) -> tuple[Condition, Tree]:
        mask = condition.holds(rows.T)
        return condition, grow_tree(
            rows[mask], targets[mask], depth - 1, min_leaf, features
        )

    return Tree(
        mean,
        tuple(
            build_branch(Condition(feature, threshold, above))
            for above in (False, True)
        ),
    )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the largest reduction in squared error and the threshold that achieves it."""
    order = np.argsort(values)
    values = values[order]
    left_counts = np.arange(1, len(values))
    right_counts = len(values) - left_counts
    gains = np.cumsum(residuals[order])[:-1] ** 2 * (1 / left_counts + 1 / right_counts)
    gains[
        (values[1:] == values[:-1]) | (np.minimum(left_counts, right_counts) < min_leaf)
    ] = 0
    best_index = gains.argmax()
    return (
        float(gains[best_index]),
        float(values[best_index] + values[best_index + 1]) / 2,
    )
