"""A fitted ensemble of fixed-depth binary trees, stored as arrays for vectorised scoring of Arrow batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from walletlens.models.passes import as_matrix


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


@dataclass(frozen=True)
class FeatureColumns:
    """Encoded rows in columnar layout: ``dense`` features first, then one-hot indicators computed on demand.

    ``levels`` has one row per categorical column, holding the index of the active one-hot feature.
    """

    dense: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, features: pa.Array, levels: pa.Array) -> FeatureColumns:
        return cls(
            np.ascontiguousarray(as_matrix(features).T),
            np.ascontiguousarray(as_matrix(levels).T),
        )

    @property
    def shape(self) -> tuple[int, ...]:
        return self.dense.shape

    def __getitem__(self, features: np.ndarray) -> np.ndarray:
        values = self.dense.take(features, axis=0, mode="clip")
        for i in np.flatnonzero(features >= len(self.dense)):
            values[i] = (self.levels == features[i]).any(axis=0)
        return values


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with level-order splits in ``feature`` and ``threshold``, and leaves in ``value`` and ``rows``.

    A row goes right when its feature value exceeds the threshold. Unsplit nodes have a threshold
    that no value can exceed. Methods accept ``FeatureColumns`` or a matrix with one row per feature.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length()

    def turns(self, columns: FeatureColumns | np.ndarray, tree: int) -> np.ndarray:
        """Return a boolean mask of the rows that would go right at each of a tree's splits."""
        return columns[self.feature[tree]] > self.threshold[tree][:, None]

    def positions(
        self, columns: FeatureColumns | np.ndarray, tree: int, level: int
    ) -> np.ndarray:
        """Return each row's node index among the ``2 ** level`` nodes at a tree level.

        Split decisions are selected with bit masks, which is much faster than indexing row by row.
        """
        decisions = self.turns(columns, tree)
        node_ids = np.zeros(columns.shape[1], np.uint8)
        path = []
        for depth in range(level):
            candidates = decisions[2**depth - 1 : 2 ** (depth + 1) - 1]
            for went_right in path:
                half = len(candidates) // 2
                candidates = (candidates[:half] & ~went_right) | (
                    candidates[half:] & went_right
                )
            path.append(candidates[0])
            node_ids += node_ids + candidates[0]
        return node_ids.astype(np.intp)

    def log_odds(
        self, columns: FeatureColumns | np.ndarray, num_trees: int | None = None
    ) -> np.ndarray:
        """Predict log-odds using the first ``num_trees`` trees, or all trees by default."""
        return self.advance(
            np.full(columns.shape[1], self.base),
            columns,
            range(len(self.value))[:num_trees],
        )

    def advance(
        self, log_odds: np.ndarray, columns: FeatureColumns | np.ndarray, trees: range
    ) -> np.ndarray:
        """Return ``log_odds`` plus the contributions of the given trees."""
        total = log_odds.copy()
        for tree in trees:
            total += self.value[tree].take(self.positions(columns, tree, self.depth))
        return total

    def score(self) -> Column:
        """Return a column of positive-class probabilities computed from the encoded ``features`` and ``levels``."""

        def predict(features: pa.Array, levels: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.log_odds(FeatureColumns.of(features, levels))))

        return F.arrow_udf(predict, "double")("features", "levels")
