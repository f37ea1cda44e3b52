"""K-means for multiple values of k and random initialisations, with all runs sharing each pass over the data.

Fitting each run separately would scan the table thousands of times. Instead, one pass samples the next
k-means++ seed for every run, and one pass performs a Lloyd iteration for every unconverged run.
Every pass reads all rows, and sampling depends only on row keys, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.models.passes import (
    Sums,
    merge_sums,
    as_matrix,
    as_vectors,
    sum_batches,
)
from walletlens.operators.sampling import build_sampling_hash
from walletlens.settings import ClusteringSettings
from walletlens.sources.scratch import checkpoint

# A run has converged once an iteration reduces its inertia by at most this fraction.
_GAIN_TOLERANCE = 5e-4
# The best run for each k is refined until at most this fraction of rows would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.002
# Keeps the upper bound on a squared distance valid despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Clustering:
    """A k-means solution. Points are assigned to the nearest of ``anchors``; ``centres`` are the resulting means."""

    anchors: np.ndarray
    centres: np.ndarray
    inertia: float

    def labels(self, points: np.ndarray) -> np.ndarray:
        return _compute_membership_mask(points.T, self.anchors).argmax(axis=0)

    def membership(self, point_col: Column | str) -> Column:
        """Return a struct column with each point's ``cluster_id`` and ``squared_distance`` to that cluster's centre."""

        def assign(vectors: pa.Array) -> pa.Array:
            points = as_matrix(vectors)
            labels = self.labels(points)
            sq_distances = np.square(points - self.centres[labels]).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels, sq_distances], ["cluster_id", "squared_distance"]
            )

        return F.arrow_udf(assign, "cluster_id bigint, squared_distance double")(
            point_col
        )


def fit_kmeans(
    points_df: DataFrame, settings: ClusteringSettings, seed: int
) -> dict[int, Clustering]:
    """Fit k-means for each candidate k below the number of distinct points.

    ``points_df`` is a materialised DataFrame with ``customer_id`` and ``point`` columns.
    """
    seeds = _init_kmeans_plus_plus(
        points_df, settings.starts, max(settings.candidate_ks) + 1, seed
    )
    ks = [k for k in settings.candidate_ks if k < len(seeds)]
    if not ks:
        return {}
    blocks_df = _store_blocks(points_df)
    active = [
        Clustering(run_seeds[:k], run_seeds[:k], np.inf)
        for run_seeds in map(np.array, zip(*seeds))
        for k in ks
    ]
    converged: list[Clustering] = []
    for _ in range(settings.max_iterations):
        if not active:
            break
        steps, active = (
            zip(
                active,
                _lloyd_pass(blocks_df, [run.centres for run in active]),
                strict=True,
            ),
            [],
        )
        for previous, (updated, _) in steps:
            if updated.inertia < previous.inertia * (1 - _GAIN_TOLERANCE):
                active.append(updated)
            else:
                converged.append(min(previous, updated, key=_inertia))

    best_by_k = {
        k: min((c for c in converged + active if len(c.centres) == k), key=_inertia)
        for k in ks
    }
    return {
        k: _sort_clusters(clustering)
        for k, clustering in _refine(
            blocks_df, best_by_k, settings.max_iterations
        ).items()
    }


def _init_kmeans_plus_plus(
    points_df: DataFrame, num_runs: int, max_seeds: int, seed: int
) -> list[np.ndarray]:
    """Return up to ``max_seeds`` matrices, each holding the next seed per run. Stop early if distinct points run out.

    Uses weighted sampling with exponential keys: each row draws a key with a rate equal to its squared
    distance to the nearest seed. Taking the smallest key samples in proportion to that squared distance.
    """
    seeds: list[np.ndarray] = []

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, hashes = (
                as_matrix(batch["point"]),
                as_matrix(batch["numbers"]).T.copy(),
            )
            exp_draws, norms = -np.log(
                ((hashes.view(np.uint64) >> 11) + 1) / 2**53
            ), np.linalg.norm(points, axis=1)
            seeds_by_run = list(zip(*seeds)) or [()] * num_runs
            indices, keys = zip(
                *(
                    _sample_next_seed(points, norms, *run_args)
                    for run_args in zip(exp_draws, seeds_by_run)
                )
            )
            candidates = as_vectors(points[list(indices)])
            yield pa.record_batch(
                {
                    "start": np.arange(num_runs),
                    "time": np.array(keys),
                    "point": candidates,
                }
            )

    while len(seeds) < max_seeds:
        hash_exprs = (
            build_sampling_hash(f"seed {len(seeds)}", seed, f"customer_id, {n + 1}")
            for n in range(num_runs)
        )
        candidates_df = points_df.selectExpr(
            "point", f"array({', '.join(hash_exprs)}) AS numbers"
        ).mapInArrow(sample_candidates, "start long, time double, point array<double>")
        sampled_rows = (
            candidates_df.filter("time < double('inf')")
            .groupBy("start")
            .agg(F.min_by("point", "time"))
            .collect()
        )
        if not sampled_rows:
            break
        seeds.append(np.array([point for _, point in sorted(sampled_rows)]))
    return seeds


def _sample_next_seed(
    points: np.ndarray,
    norms: np.ndarray,
    exp_draws: np.ndarray,
    seeds: Sequence[np.ndarray],
) -> tuple[int, float]:
    """Return the row index and value of the smallest key: exponential draw / squared distance to the nearest seed.

    The triangle inequality bounds a distance by the sum of the two norms, giving a lower bound on each key.
    Exact distances are computed only for the few rows that could beat the row with the smallest bound.
    """
    if not seeds:
        return exp_draws.argmin(), exp_draws.min()

    def compute_keys(indices: Sequence[int]) -> np.ndarray:
        sq_distances = np.min(
            [
                np.einsum("ij,ij->i", diff := points[indices] - point, diff)
                for point in seeds
            ],
            axis=0,
        )
        return np.divide(
            exp_draws[indices],
            sq_distances,
            out=np.full(len(sq_distances), np.inf),
            where=sq_distances > 0,
        )

    lower_bounds = exp_draws / (
        np.square(norms + np.linalg.norm(seeds[0])) * (1 + _ROUNDING_TOLERANCE)
        + _ROUNDING_TOLERANCE
    )
    candidates = np.flatnonzero(lower_bounds <= compute_keys([lower_bounds.argmin()]))
    keys = compute_keys(candidates)
    return candidates[keys.argmin()], keys.min()


def _store_blocks(points_df: DataFrame) -> DataFrame:
    """Checkpoint the points as one serialised matrix per Arrow batch to avoid per-value conversion on each pass."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"matrix": [as_matrix(batch["point"]).astype(float).tobytes()]}
            )

    return checkpoint(
        points_df.select("point").mapInArrow(serialize_batches, "matrix binary")
    )


def _refine(
    blocks_df: DataFrame, clusterings: dict[int, Clustering], max_passes: int
) -> dict[int, Clustering]:
    """Refine each clustering until the next Lloyd iteration would reassign very few rows or not reduce inertia."""
    refined, active = dict(clusterings), clusterings
    for _ in range(max_passes):
        if not active:
            break
        steps = _lloyd_pass(
            blocks_df,
            [c.centres for c in active.values()],
            [c.anchors for c in active.values()],
        )
        active = {
            k: step.clustering
            for k, step in zip(active, steps, strict=True)
            if step.moved_share > _REASSIGNMENT_TOLERANCE
            and step.clustering.inertia < refined[k].inertia
        }
        refined |= active
    return refined


class _LloydStep(NamedTuple):
    clustering: Clustering
    moved_share: float


def _lloyd_pass(
    blocks_df: DataFrame,
    centre_sets: list[np.ndarray],
    prev_centre_sets: Sequence[np.ndarray] = (),
) -> list[_LloydStep]:
    """Run one Lloyd iteration per set of centres, reporting the fraction of rows reassigned since ``prev_centre_sets``.

    A clustering with an empty cluster gets infinite inertia so that it is never selected.
    """

    def summarize(block: pa.BinaryScalar) -> Sums:
        points = np.frombuffer(block.as_buffer()).reshape(-1, centre_sets[0].shape[1])
        columns = np.ascontiguousarray(points.T)
        sums = {"squares": np.square(points).sum()}
        for i, centres in enumerate(centre_sets):
            membership = _compute_membership_mask(columns, centres)
            sums["rows", i] = np.array(
                [np.count_nonzero(cluster_mask) for cluster_mask in membership]
            )
            sums["points", i] = membership.astype(float) @ points
            sums["moved", i] = (
                (
                    membership & ~_compute_membership_mask(columns, prev_centre_sets[i])
                ).sum()
                if prev_centre_sets
                else 0
            )
        return sums

    totals = sum_batches(
        blocks_df, lambda batch: merge_sums(map(summarize, batch["matrix"]))
    )
    steps = []
    for i, centres in enumerate(centre_sets):
        counts = totals["rows", i]
        new_centres = totals["points", i] / np.maximum(counts, 1)[:, None]
        inertia = (
            max(totals["squares"] - counts @ np.square(new_centres).sum(axis=1), 0)
            if counts.all()
            else np.inf
        )
        steps.append(
            _LloydStep(
                Clustering(centres, new_centres, float(inertia)),
                totals["moved", i] / counts.sum(),
            )
        )
    return steps


def _compute_membership_mask(columns: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a nearest-centre mask with one row per centre and one column per point. Ties go to the first centre."""
    scores = centres @ columns
    scores -= np.square(centres).sum(axis=1, keepdims=True) / 2
    membership = scores == scores.max(axis=0)
    is_assigned = np.zeros(columns.shape[1], bool)
    for cluster_mask in membership:
        cluster_mask &= ~is_assigned
        is_assigned |= cluster_mask
    return membership


def _inertia(clustering: Clustering) -> float:
    return clustering.inertia


def _sort_clusters(clustering: Clustering) -> Clustering:
    """Sort clusters by centre so that equivalent clusterings get the same cluster IDs."""
    order = np.lexsort(clustering.centres.round(9).T[::-1])
    return Clustering(
        clustering.anchors[order], clustering.centres[order], clustering.inertia
    )
