"""SparkSession setup and session-level utilities."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs a few hundred stages. These settings let identical stages reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # A transaction takes about ten bytes in Parquet, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
}
# Model fitting runs dozens of short Python tasks, each waiting about 40 ms on a TCP socket. Unix domain sockets
# are enabled only in local mode because a cluster's temp directories may exceed the socket path length limit.
LOCAL_CONFIG = {"spark.python.unix.domain.socket.enabled": "true"}

ROWS_PER_TASK_CONFIG_KEY = "spark.walletlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def start_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended config. The library also works with any other session."""
    default_config = RECOMMENDED_CONFIG | (
        LOCAL_CONFIG if (master or "").startswith("local[") else {}
    )
    builder = SparkSession.builder.appName("walletlens").config(
        map={**default_config, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of transactions per task, sized so that sorts and aggregations fit in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_CONFIG_KEY, str(DEFAULT_ROWS_PER_TASK)))


def is_large(spark: SparkSession, row_count: int) -> bool:
    """Return whether the row count justifies running extra jobs to reduce data transfer."""
    return row_count > get_rows_per_task(spark)


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if needed to meet the rows-per-task target."""
    return max(
        get_shuffle_partitions(spark), math.ceil(row_count / get_rows_per_task(spark))
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of model parameters or totals via Arrow, so Spark can read it without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Evaluate single-row DataFrames in parallel and combine their columns into one row."""
    spark = summary_dfs[0].sparkSession
    values = [
        value
        for row in run_in_parallel(spark, *(df.first for df in summary_dfs))
        for value in row
    ]
    return create_small_dataframe(
        spark,
        [values],
        StructType([field for df in summary_dfs for field in df.schema]),
    )
