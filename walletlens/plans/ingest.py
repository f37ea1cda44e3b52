"""Ingest an external CSV export as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from walletlens.sources.cells import (
    filter_well_formed_rows,
    require_no_cast_errors,
    filter_malformed_rows,
)
from walletlens.sources.files import load_source_table
from walletlens.sources.releases import publish_release
from walletlens.sources.schemas import OPTIONAL_COLUMNS, TRANSACTIONS_SCHEMA
from walletlens.sources.scratch import stage_as_parquet


def ingest_csv(
    spark: SparkSession,
    path: str,
    output_dir: str,
    schema: StructType = TRANSACTIONS_SCHEMA,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish well-formed rows as ``loaded`` and malformed rows as ``quarantined``, and return their union.

    The CSV is parsed only once. In ``strict`` mode, any cast failure raises an error identifying one
    invalid value, and nothing is published.
    """
    typed_df = stage_as_parquet(
        load_source_table(spark, path, "csv", schema, OPTIONAL_COLUMNS)
    )
    if strict:
        require_no_cast_errors(typed_df, path)
    with publish_release(spark, output_dir) as release:
        tables = release.write_all(
            {
                "loaded": filter_well_formed_rows(typed_df),
                "quarantined": filter_malformed_rows(typed_df),
            }
        )
    return tables["loaded"].unionByName(tables["quarantined"], allowMissingColumns=True)
