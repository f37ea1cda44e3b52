"""Intermediate results, materialized in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from walletlens.errors import InputError
from walletlens.sources.folders import Folder, OwnedFolder

_SHARED_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_fallback_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def _create_local_fallback_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise InputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = OwnedFolder(Folder(spark, tempfile.gettempdir()), "walletlens")
    folder.remove_at_exit()
    return folder.path


def create_shared_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create an empty folder in shared storage that is unique to this run."""
    return OwnedFolder(Folder(spark, get_shared_folder(spark)), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputation. Best when consumers read all of its columns."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this to ``checkpoint`` for large tables that benefit from column pruning.

    The files are read back with ``schema`` if provided, and are deleted when the application exits.
    """
    spark = df.sparkSession
    folder = create_shared_folder(spark, "staged")
    folder.remove_at_exit()
    df.write.parquet(f"{folder.path}/rows")
    return spark.read.schema(schema or df.schema).parquet(f"{folder.path}/rows")
