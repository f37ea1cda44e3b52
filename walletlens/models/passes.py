"""Aggregation helpers for iterative training: each pass computes partial sums per partition and merges them."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Keyed arrays that are merged by element-wise addition.
Sums = dict[Hashable, np.ndarray]

# Maximum number of partial sums merged per task (on average) or collected to the driver.
FAN_IN = 32
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 1_000_000


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = combined.flatten().to_numpy()
    return values.reshape(len(combined), len(values) // max(len(combined), 1))


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Choose a partition count for CPU-bound work, where input size in bytes understates the cost.

    Each task also returns fixed-size partial sums, so partitions outnumber cores only to avoid long-running tasks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        min(num_cores, num_rows // _MIN_ROWS_PER_TASK + 1),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )


def repartition_evenly(
    df: DataFrame, num_rows: int, key: str = "customer_id"
) -> DataFrame:
    """Hash-partition rows evenly on a unique key, using ``choose_num_partitions`` for the partition count."""
    return df.repartition(choose_num_partitions(df.sparkSession, num_rows), key)


def sum_batches(df: DataFrame, summarize: Callable[[pa.RecordBatch], Sums]) -> Sums:
    """Sum the results of ``summarize`` over all Arrow batches of a materialised DataFrame.

    Tree aggregation keeps the data collected to the driver bounded regardless of input size.
    """
    partials_df = _sum_per_partition(df, summarize)
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials_df = _sum_per_partition(
            partials_df.repartition(num_partitions), _merge_partial_sums
        )
    return _merge_partial_sums(partials_df.toArrow())


def merge_sums(partials: Iterable[Sums]) -> Sums:
    total: Sums = {}
    for partial in partials:
        for key, value in partial.items():
            total[key] = total[key] + value if key in total else value
    return total


def _sum_per_partition(
    df: DataFrame, summarize: Callable[[pa.RecordBatch], Sums]
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"sums": [pickle.dumps(merge_sums(map(summarize, batches)))]}
        )

    return df.mapInArrow(aggregate_partition, "sums binary")


def _merge_partial_sums(partials: pa.RecordBatch | pa.Table) -> Sums:
    return merge_sums(pickle.loads(partial.as_buffer()) for partial in partials["sums"])
