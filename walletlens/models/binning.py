"""Bin training rows into the compact format that boosting reads on every pass: one byte per value."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.models.forest import FeatureColumns
from walletlens.models.passes import repartition_evenly
from walletlens.operators.sampling import build_sampling_hash
from walletlens.sources.scratch import checkpoint

_CELLS_PER_OCTAVE = 512
_OCTAVES_BELOW_ONE = 1075
_BLOCK_SCHEMA = (
    "bins binary, levels binary, labels binary, draws binary, log_odds binary"
)


class Block(NamedTuple):
    """One Arrow batch of rows: feature bins, categorical levels, labels, sampling hashes and current log-odds."""

    columns: FeatureColumns
    labels: np.ndarray
    draws: np.ndarray
    log_odds: np.ndarray

    def packed(self) -> pa.RecordBatch:
        arrays = {"bins": self.columns.dense, "levels": self.columns.levels} | dict(
            zip(self._fields[1:], self[1:])
        )
        return pa.record_batch(
            {name: [values.tobytes()] for name, values in arrays.items()}
        )


def compute_bin_edges(encoded: DataFrame, num_bins: int) -> list[np.ndarray]:
    """Return the upper bounds of approximate quantile bins for each feature. Larger values go in an overflow bin.

    All rows are counted in the cells of a fixed logarithmic grid, so the edges do not depend on partitioning.
    A feature with fewer occupied cells than ``num_bins`` gets one bin per cell.
    """
    cell_expr = f"sign(value) * floor((log2(abs(value)) + {_OCTAVES_BELOW_ONE}) * {_CELLS_PER_OCTAVE}) AS cell"
    values = encoded.selectExpr("posexplode(features) AS (feature, value)")
    histogram = values.groupBy("feature", F.expr(cell_expr)).agg(
        F.count("*").alias("rows"), F.max("value").alias("top")
    )

    feature_window = "OVER (PARTITION BY feature)"
    running_window = "OVER (PARTITION BY feature ORDER BY top)"
    quantile_bin = f"(sum(rows) {running_window} - rows) * {num_bins - 1} div sum(rows) {feature_window}"
    binned = histogram.selectExpr(
        "*",
        f"if(count(*) {feature_window} < {num_bins}, row_number() {running_window}, {quantile_bin}) AS bin",
    )
    upper_bounds = binned.groupBy("feature", "bin").agg(F.max("top").alias("top"))
    return [
        np.sort(edges)
        for _, edges in sorted(
            upper_bounds.groupBy("feature").agg(F.collect_list("top")).collect()
        )
    ]


def find_frequent_levels(encoded: DataFrame, min_rows: float) -> np.ndarray:
    """Return the sorted indices of the categorical levels that occur in at least ``min_rows`` rows."""
    level_counts = (
        encoded.selectExpr("explode(array_remove(levels, -1)) AS level")
        .groupBy("level")
        .count()
    )
    return np.sort(
        level_counts.filter(F.col("count") >= min_rows).toArrow()["level"].to_numpy()
    )


def store_blocks(
    encoded: DataFrame,
    key: str,
    label: str,
    num_rows: int,
    edges: list[np.ndarray],
    base_log_odds: float,
    seed: int,
) -> DataFrame:
    """Bin all rows and checkpoint them as one ``Block`` per output row, initialised with ``base_log_odds``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, labels = (
                FeatureColumns.of(batch["features"], batch["levels"]),
                batch["label"].to_numpy(),
            )
            bins = np.array(
                [
                    np.searchsorted(*feature)
                    for feature in zip(edges, columns.dense, strict=True)
                ],
                np.uint8,
            )
            sampling_hashes = batch["draw"].to_numpy()
            log_odds = np.full(len(labels), base_log_odds)
            yield Block(
                FeatureColumns(bins, columns.levels),
                labels.astype(np.uint8),
                sampling_hashes,
                log_odds,
            ).packed()

    hash_expr = build_sampling_hash("rows", seed, key)
    hashed = encoded.selectExpr(
        "features", "levels", f"{label} AS label", f"{hash_expr} AS draw"
    )
    return checkpoint(
        repartition_evenly(hashed, num_rows, "draw").mapInArrow(
            pack_batches, _BLOCK_SCHEMA
        )
    )


def store_log_odds(
    blocks: DataFrame, compute_log_odds: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Update each block's log-odds with ``compute_log_odds`` and checkpoint the result."""

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in read_blocks(batch)):
            yield block._replace(log_odds=compute_log_odds(block)).packed()

    return checkpoint(blocks.mapInArrow(update_batches, _BLOCK_SCHEMA))


def read_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    dtypes = np.uint8, np.int32, np.uint8, np.uint64, np.float64
    for row in zip(*batch.columns, strict=True):
        bins, levels, labels, *rest = (
            np.frombuffer(cell.as_buffer(), dtype) for cell, dtype in zip(row, dtypes)
        )
        feature_matrices = (
            values.reshape(len(values) // len(labels), len(labels))
            for values in (bins, levels)
        )
        yield Block(FeatureColumns(*feature_matrices), labels, *rest)
