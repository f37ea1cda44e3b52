"""Build sparse MLlib vectors from array columns without a row-wise Python UDF."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from walletlens.sources.scratch import stage_as_parquet

_VALUES_PER_TASK = 3_000_000


def stage_sparse_vectors(df: DataFrame, num_features: int) -> DataFrame:
    """Stage a DataFrame, converting its ascending ``indices`` and their ``values`` to a sparse ``features`` vector.

    The arrays are written in the Parquet layout of ``VectorUDT`` and read back as vectors. Training
    runs one job per iteration, so the result is coalesced to only as many partitions as its size requires.
    """
    vector_expr = f"named_struct('type', 0Y, 'size', {num_features}, 'indices', indices, 'values', `values`) AS features"
    struct_df = df.selectExpr("* EXCEPT (indices, `values`)", vector_expr)
    staged_df = stage_as_parquet(
        struct_df,
        StructType([*struct_df.schema[:-1], StructField("features", VectorUDT())]),
    )
    [num_values] = staged_df.select(
        F.sum(F.size(F.unwrap_udt("features").indices))
    ).first()
    return staged_df.coalesce((num_values or 0) // _VALUES_PER_TASK + 1)
