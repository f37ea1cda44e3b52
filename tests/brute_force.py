"""Reference implementations for testing the distributed models, written for clarity rather than speed."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd


def auc(labels, scores) -> float:
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]) / 2 + 0.5).mean())


def z_scores(df: pd.DataFrame) -> np.ndarray:
    values = np.nan_to_num(df.to_numpy(float), nan=0, posinf=0, neginf=0)
    has_variance = np.ptp(values, axis=0) > 0
    return np.where(
        has_variance,
        (values - values.mean(axis=0)) / np.where(has_variance, values.std(axis=0), 1),
        0,
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(axis=2)


def best_inertia(points: np.ndarray, k: int, n_init: int = 50) -> float:
    rng, inertias = np.random.default_rng(7), []
    for _ in range(n_init):
        centroids = rng.choice(points, k, replace=False)
        prev_centroids = None
        while not np.array_equal(centroids, prev_centroids):
            distances = squared_distances(points, centroids)
            labels, prev_centroids = distances.argmin(axis=1), centroids
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores, clusters = [], np.unique(labels)
    for point, label in zip(points, labels):
        distances, n_peers = (
            np.linalg.norm(points - point, axis=1),
            (labels == label).sum() - 1,
        )
        intra = distances[labels == label].sum() / max(n_peers, 1)
        inter = min(
            distances[labels == other].mean() for other in clusters if other != label
        )
        scores.append(
            (inter - intra) / max(intra, inter) if n_peers and max(intra, inter) else 0
        )
    return float(np.mean(scores))


def boosted_log_odds(
    features: np.ndarray, labels: np.ndarray, is_train: np.ndarray, n_trees: int = 300
) -> np.ndarray:
    """Fit boosted trees sequentially with exact greedy splits and default settings; return each row's log-odds."""
    rng = np.random.default_rng(7)
    log_odds = np.full(
        len(labels), math.log(labels[is_train].mean() / (1 - labels[is_train].mean()))
    )
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        is_sampled = is_train & (rng.random(len(labels)) < 0.85)
        columns = rng.permutation(features.shape[1])[: int(0.85 * features.shape[1])]
        gradient = (probs - labels) * is_sampled
        hessian = probs * (1 - probs) * is_sampled
        log_odds += 0.05 * _fit_predict_tree(
            features[:, columns], gradient, hessian, depth=4
        )
    return log_odds


def _fit_predict_tree(
    features: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    g, h = gradient.sum(), hessian.sum()
    output = np.full(len(features), -g / (h + 1))
    if depth == 0 or len(features) < 2:
        return output
    order = features.argsort(axis=0)
    values = np.take_along_axis(features, order, axis=0)
    left_g = gradient[order].cumsum(axis=0)[:-1]
    left_h = hessian[order].cumsum(axis=0)[:-1]
    gain = (
        left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
    )
    gain[(values[:-1] == values[1:]) | (left_h < 3) | (h - left_h < 3)] = 0
    if gain.max() > 1e-6:
        row, column = np.unravel_index(gain.argmax(), gain.shape)
        left_mask = features[:, column] <= values[row, column]
        for mask in (left_mask, ~left_mask):
            output[mask] = _fit_predict_tree(
                features[mask], gradient[mask], hessian[mask], depth - 1
            )
    return output


def coalition_value(
    forest, row: np.ndarray, coalition: set[int], train_rows: np.ndarray
) -> float:
    """Return the expected output with coalition features fixed to ``row`` and other splits weighted by training rows."""

    def traverse(tree: int, node: int, node_rows: np.ndarray) -> float:
        if node >= forest.feature.shape[1]:
            return forest.value[tree, node - forest.feature.shape[1]]
        feature = forest.feature[tree, node]
        threshold = forest.threshold[tree, node]
        child_rows = [
            node_rows[node_rows[:, feature] <= threshold],
            node_rows[node_rows[:, feature] > threshold],
        ]
        right_weight = (
            float(row[feature] > threshold)
            if feature in coalition
            else len(child_rows[1]) / len(node_rows)
        )
        branches = zip(
            (2 * node + 1, 2 * node + 2), child_rows, (1 - right_weight, right_weight)
        )
        return sum(
            weight * traverse(tree, child, rows)
            for child, rows, weight in branches
            if weight
        )

    return forest.base + sum(
        traverse(tree, 0, train_rows) for tree in range(len(forest.value))
    )


def shapley_values(forest, row: np.ndarray, train_rows: np.ndarray) -> np.ndarray:
    features = range(len(row))
    subsets = [
        frozenset(s)
        for size in range(len(row) + 1)
        for s in itertools.combinations(features, size)
    ]
    coalition_values = {
        subset: coalition_value(forest, row, subset, train_rows) for subset in subsets
    }
    values = np.zeros(len(row))
    for order in itertools.permutations(features):
        for i, feature in enumerate(order):
            values[feature] += (
                coalition_values[frozenset(order[: i + 1])]
                - coalition_values[frozenset(order[:i])]
            )
    return values / math.factorial(len(row))


def logistic_objectives(
    design: np.ndarray, labels: np.ndarray, coefs: np.ndarray
) -> tuple[float, float]:
    """Return the class-balanced, L2-penalised loss at ``coefs`` and at the Newton optimum. The intercept is last."""
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * (len(coefs) - 1) + [0.0])

    def objective(parameters: np.ndarray) -> float:
        log_odds = design @ parameters
        return (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + parameters @ penalty @ parameters / 2
        )

    optimum = np.zeros(len(coefs))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ optimum))
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + penalty
        optimum = optimum - np.linalg.solve(
            hessian, (weights * (probs - labels)) @ design + penalty @ optimum
        )
    return objective(coefs), objective(optimum)
