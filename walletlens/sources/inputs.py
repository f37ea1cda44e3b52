"""Readers and writers for the four raw input tables of the analysis."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from walletlens.session import run_in_parallel, create_small_dataframe
from walletlens.sources import schemas
from walletlens.sources.cells import (
    filter_well_formed_rows,
    require_no_cast_errors,
    filter_malformed_rows,
)
from walletlens.sources.files import (
    load_source_table,
    estimate_row_bytes,
    read_source_table_strict,
    read_table,
    write_table,
)
from walletlens.sources.playbook import DEFAULT_PLAYBOOK
from walletlens.sources.scratch import stage_as_parquet


@dataclass(frozen=True)
class InputPaths:
    """Input table locations. Each path is a file or a folder of files, all Parquet or all CSV.

    Disable ``line_breaks`` if there are no multiline CSV values, so large files can be split across tasks.
    """

    transactions: str
    customers: str
    categories: str
    payments: str
    playbook: str | None = None
    file_format: str = "parquet"
    line_breaks: bool = True

    @classmethod
    def in_folder(cls, folder: str, file_format: str = "parquet") -> InputPaths:
        """Build paths for the standard layout: a single folder with each table under its default name."""
        table_names = (
            "card_transactions",
            "card_customers",
            "category_codes",
            "payment_codes",
            "segment_playbook",
        )
        return cls(
            *(f"{folder}/{name}.{file_format}" for name in table_names), file_format
        )


@dataclass(frozen=True)
class Inputs:
    """The raw source tables, before any validation, trimming or filtering."""

    transactions: DataFrame
    customers: DataFrame
    categories: DataFrame
    payments: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.transactions.sparkSession


def read_inputs(spark: SparkSession, paths: InputPaths) -> Inputs:
    """Read the input tables, raising on a missing file, a missing required column or a cast error."""
    tables = _load_input_tables(spark, paths)
    return Inputs(
        *run_in_parallel(
            spark,
            *(
                partial(require_no_cast_errors, tables[name], getattr(paths, name))
                for name in tables
            ),
        )
    )


def read_inputs_with_quarantine(
    spark: SparkSession, paths: InputPaths
) -> tuple[Inputs, dict[str, DataFrame]]:
    """Read like ``read_inputs``, but quarantine rows with cast errors per table, e.g. as ``unfit_transactions``."""
    tables = _load_input_tables(spark, paths)
    quarantine_tables = {
        f"unfit_{name}": filter_malformed_rows(df) for name, df in tables.items()
    }
    return Inputs(*map(filter_well_formed_rows, tables.values())), quarantine_tables


def _load_input_tables(spark: SparkSession, paths: InputPaths) -> dict[str, DataFrame]:
    """Load the input tables. CSV is parsed once and staged as Parquet, since several stages each read a few columns."""

    def load_table(path: str, schema: StructType) -> DataFrame:
        typed_df = load_source_table(
            spark,
            path,
            paths.file_format,
            schema,
            schemas.OPTIONAL_COLUMNS,
            paths.line_breaks,
        )
        return stage_as_parquet(typed_df) if paths.file_format == "csv" else typed_df

    load_tasks = (
        partial(load_table, getattr(paths, name), schema)
        for name, schema in schemas.INPUT_SCHEMAS.items()
    )
    return dict(
        zip(schemas.INPUT_SCHEMAS, run_in_parallel(spark, *load_tasks), strict=True)
    )


def read_playbook(spark: SparkSession, paths: InputPaths) -> DataFrame:
    """Read the marketing action for each segment, using the default playbook if no path is set."""
    if paths.playbook is None:
        return create_small_dataframe(spark, DEFAULT_PLAYBOOK, schemas.PLAYBOOK_SCHEMA)
    return read_source_table_strict(
        spark, paths.playbook, paths.file_format, schemas.PLAYBOOK_SCHEMA
    )


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Open Parquet tables known to match the declared schemas, without triggering a Spark job."""
    paths = InputPaths.in_folder(folder)
    return Inputs(
        read_table(spark, paths.transactions, schema=schemas.TRANSACTIONS_SCHEMA),
        read_table(spark, paths.customers, schema=schemas.CUSTOMERS_SCHEMA),
        read_table(spark, paths.categories, schema=schemas.CATEGORIES_SCHEMA),
        read_table(spark, paths.payments, schema=schemas.PAYMENTS_SCHEMA),
    )


def write_inputs(inputs: Inputs, paths: InputPaths) -> None:
    """Write the four tables so they round-trip through ``read_inputs``. CSV output is split into files by size."""

    def write_input_table(df: DataFrame, path: str) -> None:
        row_bytes = estimate_row_bytes(df) if paths.file_format == "csv" else 1
        write_table(df, path, paths.file_format, row_bytes=row_bytes)

    write_tasks = (
        partial(write_input_table, getattr(inputs, name), getattr(paths, name))
        for name in schemas.INPUT_SCHEMAS
    )
    run_in_parallel(inputs.spark, *write_tasks)
