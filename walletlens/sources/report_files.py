"""Readers for the report job's inputs, whose schemas are not known in advance."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.sql import as_select_exprs, quote_identifier
from walletlens.sources.files import read_table


@dataclass(frozen=True)
class ReportPaths:
    """Locations of the base table, the optional risk file and the optional cluster matrix."""

    base: str
    risk: str | None = None
    cluster_matrix: str | None = None
    file_format: str = "parquet"

    @classmethod
    def in_folder(cls, folder: str) -> ReportPaths:
        """Build paths for an affiliate's input files in the standard layout."""
        return cls(
            f"{folder}/affiliate_base.parquet", f"{folder}/affiliate_scores.parquet"
        )


def read_report_table(
    spark: SparkSession, path: str, file_format: str, labels: Collection[str] = ()
) -> DataFrame:
    """Read a table of any schema. All-numeric CSV columns are cast to a numeric type unless listed in ``labels``."""
    df = read_table(spark, path, file_format)
    return (
        df.selectExpr(*_infer_column_casts(df, labels)) if file_format == "csv" else df
    )


def read_risk_file(
    spark: SparkSession, path: str, file_format: str, labels: Collection[str] = ()
) -> DataFrame:
    """Read like ``read_report_table``, adding a ``line_no`` column that sorts in file order if it is missing."""
    df = read_report_table(spark, path, file_format, labels)
    if "line_no" in map(str.lower, df.columns):
        return df
    row_position_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    return df.selectExpr("*", f"{row_position_expr} AS line_no")


def _infer_column_casts(raw_df: DataFrame, labels: Collection[str]) -> list[str]:
    def build_type_inference_expr(name: str) -> str:
        return f"""
            CASE count({name}) WHEN count(try_cast({name} AS bigint)) THEN 'bigint'
                               WHEN count(try_cast({name} AS double)) THEN 'double'
                               ELSE 'string' END
        """

    type_exprs = [
        (
            "'string'"
            if name.lower() in labels
            else build_type_inference_expr(quote_identifier(name))
        )
        for name in raw_df.columns
    ]
    column_types = zip(
        raw_df.columns, raw_df.selectExpr(*type_exprs).first(), strict=True
    )
    return as_select_exprs(
        {
            name: f"CAST({quote_identifier(name)} AS {data_type})"
            for name, data_type in column_types
        }
    )
