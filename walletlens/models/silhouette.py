"""Euclidean silhouette scores on a fixed-size sample. MLlib's evaluator only offers the squared form of this distance."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from walletlens.models.passes import Sums, sum_batches

_ROWS_PER_CHUNK = 100
# Squared distances below this fraction of the squared norms are rounding error between identical points.
_ROUNDING_TOLERANCE = 1e-14


def mean_silhouettes(
    spark: SparkSession, sample: np.ndarray, labelings: Sequence[np.ndarray]
) -> list[float]:
    """Return the mean silhouette coefficient, ``(b - a) / max(a, b)``, for each labelling of the sample.

    ``a`` is a point's mean intra-cluster distance and ``b`` its mean distance to the nearest other
    cluster. A point scores 0 if either is undefined or both are 0. Each task computes row chunks of
    the distance matrix, reuses them across all labellings and returns only sums.
    """
    if not labelings:
        return []
    encoded_labelings = [
        np.unique(labels, return_inverse=True)[1] for labels in labelings
    ]
    sq_norms = np.square(sample).sum(axis=1)

    def score_chunks(batch: pa.RecordBatch) -> Sums:
        totals = np.zeros(len(encoded_labelings))
        for offset in batch["id"].to_pylist():
            chunk = slice(offset, offset + _ROWS_PER_CHUNK)
            sq_norm_sums = sq_norms[chunk, None] + sq_norms
            sq_distances = sq_norm_sums - 2 * sample[chunk] @ sample.T
            distances = np.sqrt(
                np.where(
                    sq_distances > _ROUNDING_TOLERANCE * sq_norm_sums, sq_distances, 0
                )
            )
            totals += [
                _silhouettes(distances, labels[chunk], labels).sum()
                for labels in encoded_labelings
            ]
        return {"silhouettes": totals}

    num_partitions = min(
        math.ceil(len(sample) / _ROWS_PER_CHUNK), spark.sparkContext.defaultParallelism
    )
    offsets_df = spark.range(
        0, len(sample), _ROWS_PER_CHUNK, numPartitions=num_partitions
    )
    return (sum_batches(offsets_df, score_chunks)["silhouettes"] / len(sample)).tolist()


def _silhouettes(
    distances: np.ndarray, chunk_labels: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    cluster_sizes = np.bincount(labels)
    distance_sums = np.array([np.bincount(labels, row) for row in distances])
    is_own_cluster = chunk_labels[:, None] == np.arange(len(cluster_sizes))
    intra_distance = distance_sums[is_own_cluster] / np.maximum(
        cluster_sizes[chunk_labels] - 1, 1
    )
    inter_distance = np.where(
        is_own_cluster, np.inf, distance_sums / cluster_sizes
    ).min(axis=1)
    denominator = np.maximum(intra_distance, inter_distance)
    is_defined = (
        (cluster_sizes[chunk_labels] > 1) & (denominator > 0) & np.isfinite(denominator)
    )
    return np.divide(
        inter_distance - intra_distance,
        denominator,
        out=np.zeros(len(chunk_labels)),
        where=is_defined,
    )
