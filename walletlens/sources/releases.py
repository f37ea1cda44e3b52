"""Atomic publishing of a job's output tables.

Each run writes a numbered release inside the output folder, then commits it by writing its name to
the ``CURRENT`` pointer file, which readers resolve. A rerun therefore replaces all tables at once,
partial output from an interrupted run is never visible, and no table is renamed or overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletlens.errors import InputError
from walletlens.functions.sql import quote_identifier
from walletlens.session import run_in_parallel
from walletlens.sources.files import read_table, write_table
from walletlens.sources.folders import Folder, OwnedFolder

POINTER_FILE = "CURRENT"


class Release:
    """The uncommitted output tables of a single run."""

    def __init__(
        self, folder: OwnedFolder, number: int, file_format: str, gzip: bool = False
    ):
        self.folder = folder
        self.number = number
        self.file_format = file_format
        self.gzip = gzip

    def write(
        self,
        name: str,
        table: DataFrame,
        file_format: str | None = None,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write a table, optionally partitioned by ``partition_by``, and return it read back from the written files."""
        path = f"{self.folder.path}/{name}"
        file_format = file_format or self.file_format
        write_table(table, path, file_format, partition_by, self.gzip, rebalance)
        return read_table(table.sparkSession, path, file_format, table.schema).select(
            *map(quote_identifier, table.columns)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables in parallel."""
        written_dfs = run_in_parallel(
            self.folder.spark,
            *(partial(self.write, *entry) for entry in tables.items()),
        )
        return dict(zip(tables, written_dfs, strict=True))


@contextmanager
def publish_release(
    spark: SparkSession,
    output_dir: str,
    file_format: str = "parquet",
    gzip: bool = False,
) -> Iterator[Release]:
    """Create the next release, publishing it if the ``with`` block succeeds and deleting it on failure."""
    output_folder = Folder(spark, output_dir)
    latest_name = output_folder.read_text(POINTER_FILE)
    release_number = int(latest_name.split("-")[1]) + 1 if latest_name else 1
    release_folder = OwnedFolder(output_folder, f"release-{release_number:09d}")
    try:
        yield Release(release_folder, release_number, file_format, gzip)
    except Exception:
        release_folder.remove()
        raise
    output_folder.write_text(POINTER_FILE, f"{release_folder.name}\n")


def get_latest_release_path(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of the latest published release (one subfolder per table), or None if there is none."""
    output_folder = Folder(spark, output_dir)
    name = output_folder.read_text(POINTER_FILE)
    return f"{output_folder.path}/{name.strip()}" if name else None


def current_release(spark: SparkSession, output_dir: str) -> str:
    """Return the path from ``get_latest_release_path``, raising ``InputError`` if nothing has been published."""
    release_path = get_latest_release_path(spark, output_dir)
    if release_path is None:
        raise InputError(f"Nothing has been published in {output_dir}.")
    return release_path
