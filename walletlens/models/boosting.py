"""Second-order gradient boosting using histograms aggregated across Spark partitions.

Growing one tree level per job, as MLlib does, takes 1,200 jobs for 300 trees of depth 4. Here tree
construction is pipelined: each pass adds one level to each of several batches of trees and computes
the leaf values of the oldest batch, so 34 passes do the same amount of aggregation. Splits are
therefore chosen a few passes before their tree is added to the model, but every tree's leaves are
fitted to the residuals of all earlier trees, at the configured learning rate.

Log-odds are checkpointed with the rows every few passes, so a pass only scores the newest trees.
Passes keep no state on the executors. Gradients are summed without rounding error and rows are
sampled by key, so the model is independent of partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletlens.models.binning import (
    Block,
    compute_bin_edges,
    find_frequent_levels,
    read_blocks,
    store_blocks,
    store_log_odds,
)
from walletlens.models.forest import Forest, sigmoid
from walletlens.models.passes import Sums, merge_sums, sum_batches
from walletlens.session import run_in_parallel
from walletlens.settings import BoostingSettings

_NO_SPLIT = np.iinfo(np.uint8).max
_MIN_GAIN = 1e-6
# Gradients are quantised to multiples of 1 / _RESOLUTION, so float64 sums are exact for up to 2 ** 37 rows.
_RESOLUTION = 2.0**16
_MAX_HESSIAN_PER_ROW = 0.25
_PASSES_PER_STORED_LOG_ODDS = 8


def fit_boosted_trees(
    encoded_df: DataFrame,
    label_col: str,
    num_rows: int,
    num_positives: int,
    settings: BoostingSettings,
    seed: int,
    key: str = "customer_id",
) -> Forest:
    """Fit gradient-boosted trees with log loss.

    The input needs ``key``, ``features`` and a 0/1 label containing both classes. ``levels`` is optional.
    """
    if "levels" not in encoded_df.columns:
        encoded_df = encoded_df.selectExpr("*", "CAST(array() AS array<int>) AS levels")
    # Category levels with too few rows to reach min_child_weight do not need a histogram.
    bin_edges, frequent_levels = run_in_parallel(
        encoded_df.sparkSession,
        lambda: compute_bin_edges(encoded_df, settings.bins),
        lambda: find_frequent_levels(
            encoded_df, settings.min_child_weight / _MAX_HESSIAN_PER_ROW
        ),
    )
    forest = _init_forest(
        math.log(num_positives / (num_rows - num_positives)), settings
    )
    blocks_df = store_blocks(
        encoded_df, key, label_col, num_rows, bin_edges, forest.base, seed
    )
    stored_trees = 0
    subsamples = _TreeSubsamples.make(bin_edges, frequent_levels, settings, seed)

    num_passes = math.ceil(settings.trees / settings.trees_per_pass) + settings.depth
    for pass_index in range(num_passes):
        current_pass = _BoostingPass(
            pass_index, stored_trees, forest, subsamples, settings
        )
        if (
            pass_index % _PASSES_PER_STORED_LOG_ODDS == settings.depth
            and current_pass.newer_trees
        ):
            blocks_df = store_log_odds(blocks_df, current_pass.log_odds)
            stored_trees = current_pass.newer_trees.stop
            current_pass = replace(current_pass, stored_trees=stored_trees)
        current_pass.update_forest(sum_batches(blocks_df, current_pass.summarize))

    all_edges = [*bin_edges, np.zeros(1)]
    bin_to_value = np.array(
        [
            np.pad(e, (0, _NO_SPLIT + 1 - len(e)), constant_values=np.inf)
            for e in all_edges
        ]
    )
    return replace(
        forest,
        threshold=bin_to_value[
            np.minimum(forest.feature, len(bin_edges)), forest.threshold
        ],
    )


def _init_forest(base: float, settings: BoostingSettings) -> Forest:
    """Allocate an empty forest. Its thresholds are bin indices until training finishes."""
    split_shape = (settings.trees, 2**settings.depth - 1)
    leaf_shape = (settings.trees, 2**settings.depth)
    return Forest(
        base,
        np.zeros(split_shape, int),
        np.full(split_shape, _NO_SPLIT, np.uint8),
        np.zeros(leaf_shape),
        np.zeros(leaf_shape),
    )


@dataclass(frozen=True)
class _TreeSubsamples:
    """The features and category levels sampled for each tree, and the hash multiplier used to sample its rows."""

    bin_counts: np.ndarray
    features: np.ndarray
    levels: np.ndarray
    may_use_level: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def make(
        cls,
        bin_edges: list[np.ndarray],
        levels: np.ndarray,
        settings: BoostingSettings,
        seed: int,
    ) -> _TreeSubsamples:
        rng = np.random.default_rng(seed)
        features_per_tree = max(1, int(settings.column_fraction * len(bin_edges)))
        features = np.sort(
            [
                rng.permutation(len(bin_edges))[:features_per_tree]
                for _ in range(settings.trees)
            ]
        )
        multipliers = rng.integers(2**64, size=settings.trees, dtype=np.uint64) | 1
        may_use_level = (
            rng.random((settings.trees, len(levels))) < settings.column_fraction
        )
        return cls(
            np.array([len(edges) + 1 for edges in bin_edges]),
            features,
            levels,
            may_use_level,
            multipliers,
        )


@dataclass(frozen=True)
class _BoostingPass:
    """One training pass: tasks run ``summarize`` on their blocks, and the merged sums update the forest."""

    number: int
    stored_trees: int
    forest: Forest
    draws: _TreeSubsamples
    settings: BoostingSettings

    @property
    def newer_trees(self) -> range:
        """The completed trees not yet included in the blocks' stored log-odds."""
        return range(self.stored_trees, self._trees_at(self.settings.depth).start)

    def log_odds(self, block: Block) -> np.ndarray:
        return self.forest.advance(block.log_odds, block.columns, self.newer_trees)

    def summarize(self, batch: pa.RecordBatch) -> Sums:
        return merge_sums(map(self._block_sums, read_blocks(batch)))

    def update_forest(self, sums: Sums) -> None:
        for level in range(self.settings.depth):
            for tree in self._trees_at(level):
                self._choose_splits(
                    tree, level, sums["histograms", tree], sums["levels", tree]
                )

        # Apply Newton steps sequentially, adjusting each tree's gradient for the earlier trees in its batch.
        full_depth_trees = self._trees_at(self.settings.depth)
        for tree in full_depth_trees:
            row_counts, gradient, hessian = sums["leaves", tree]
            for prev_tree in range(full_depth_trees.start, tree):
                gradient = (
                    gradient
                    + sums["shared curvature", tree, prev_tree]
                    @ self.forest.value[prev_tree]
                )
            self.forest.value[tree] = (
                -self.settings.learning_rate
                * gradient
                / (hessian + self.settings.leaf_penalty)
            )
            self.forest.rows[tree] = row_counts

    def _trees_at(self, level: int) -> range:
        """Return the batch of trees that have ``level`` levels of splits at the start of this pass."""
        batch_index = self.number - level
        batch_size = self.settings.trees_per_pass
        return range(self.settings.trees)[
            max(batch_index, 0) * batch_size : max(batch_index + 1, 0) * batch_size
        ]

    def _block_sums(self, block: Block) -> Sums:
        depth, sums = self.settings.depth, {}
        full_depth_trees = self._trees_at(depth)
        probabilities = sigmoid(self.log_odds(block))
        derivatives = np.array(
            [probabilities - block.labels, probabilities * (1 - probabilities)]
        )
        gradients, hessians = np.rint(derivatives * _RESOLUTION) / _RESOLUTION
        # Pack gradients and Hessians into complex numbers to sum both in a single scan.
        grad_hess = gradients + 1j * hessians

        bins = block.columns.dense.astype(np.intp)
        levels = block.columns.levels
        frequent_levels = self.draws.levels
        # Each frequent category level gets its own bin; all other levels share one extra bin.
        level_bins = np.where(
            np.isin(levels, frequent_levels),
            frequent_levels.searchsorted(levels),
            len(frequent_levels),
        )

        def compute_sample_mask(tree: int) -> np.ndarray:
            row_hashes = (block.draws * self.draws.multipliers[tree]) >> 32
            return row_hashes < self.settings.row_fraction * 2**32

        for level in range(depth):
            for tree in self._trees_at(level):
                node_ids = self.forest.positions(block.columns, tree, level)
                weights = grad_hess * compute_sample_mask(tree)
                features = self.draws.features[tree]
                *offsets, num_bins = np.cumsum([0, *self.draws.bin_counts[features]])
                dense_columns = [
                    (offset, bins[feature])
                    for offset, feature in zip(offsets, features, strict=True)
                ]
                sums["histograms", tree] = _build_histograms(
                    node_ids, 2**level, dense_columns, num_bins, weights
                )
                level_columns = [(0, row) for row in level_bins]
                sums["levels", tree] = _build_histograms(
                    node_ids, 2**level, level_columns, len(frequent_levels) + 1, weights
                )[..., :-1]

        leaf_ids = {
            tree: self.forest.positions(block.columns, tree, depth)
            for tree in full_depth_trees
        }
        num_leaves = 2**depth
        for tree in full_depth_trees:
            sample_mask = compute_sample_mask(tree)
            leaf_offsets = leaf_ids[tree] * num_leaves
            gradient, hessian = gradients * sample_mask, hessians * sample_mask
            sums["leaves", tree] = np.array(
                [
                    np.bincount(leaf_ids[tree], w, num_leaves)
                    for w in (None, gradient, hessian)
                ]
            )
            for prev_tree in range(full_depth_trees.start, tree):
                cross_hessian = np.bincount(
                    leaf_offsets + leaf_ids[prev_tree], hessian, num_leaves * num_leaves
                )
                sums["shared curvature", tree, prev_tree] = cross_hessian.reshape(
                    num_leaves, num_leaves
                )
        return sums

    def _choose_splits(
        self,
        tree: int,
        level: int,
        histograms: np.ndarray,
        category_histograms: np.ndarray,
    ) -> None:
        """Choose the highest-gain split for each node at a tree level.

        Both arrays hold gradient and Hessian sums per node: ``histograms`` over the concatenated
        feature bins, and ``category_histograms`` over the category levels.
        """
        features = self.draws.features[tree]
        bin_counts = self.draws.bin_counts[features]
        parent = histograms[:, :, : bin_counts[0]].sum(axis=2, keepdims=True)
        # Each feature's bins sum to the parent total, so one cumulative sum covers all features.
        left = histograms.cumsum(axis=2) - parent * np.repeat(
            np.arange(len(features)), bin_counts
        )
        category_mask = self.draws.may_use_level[tree]
        left = np.dstack([left, parent - category_histograms[..., category_mask]])
        right = parent - left

        def score_node(node_sums: np.ndarray) -> np.ndarray:
            gradient, hessian = node_sums
            return np.square(gradient) / (hessian + self.settings.leaf_penalty)

        meets_min_weight = (
            np.minimum(left[1], right[1]) >= self.settings.min_child_weight
        )
        gain = np.where(
            meets_min_weight,
            score_node(left) + score_node(right) - score_node(parent),
            0,
        )
        best_splits = gain.argmax(axis=1)
        split_features = np.concatenate(
            [np.repeat(features, bin_counts), self.draws.levels[category_mask]]
        )
        split_bins = np.concatenate(
            [*map(np.arange, bin_counts), np.zeros(category_mask.sum(), int)]
        )
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        should_split = gain.max(axis=1) > _MIN_GAIN
        self.forest.feature[tree, nodes] = np.where(
            should_split, split_features[best_splits], 0
        )
        self.forest.threshold[tree, nodes] = np.where(
            should_split, split_bins[best_splits], _NO_SPLIT
        )


def _build_histograms(
    node_ids: np.ndarray,
    num_nodes: int,
    columns: Sequence[tuple[int, np.ndarray]],
    num_bins: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum the real and imaginary parts of ``weights`` by node and bin. ``columns`` holds ``(offset, bins)`` pairs."""
    totals = np.zeros(num_nodes * num_bins, complex)
    node_offsets = node_ids * num_bins
    for offset, bins in columns:
        np.add.at(totals[offset:], node_offsets + bins, weights)
    return np.array([totals.real, totals.imag]).reshape(2, num_nodes, num_bins)
