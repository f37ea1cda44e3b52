"""Helpers to run DuckDB SQL over a directory of Parquet tables and compare tables ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.deliveries import SCHEMAS


def run_sql(sql: str, data_dir: str | None = None, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS if data_dir else ():
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def index_by_customer(table: DataFrame | pa.Table) -> pd.DataFrame:
    return _to_arrow(table).to_pandas().set_index("customer_id").sort_index()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point summation error."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for ours, theirs in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, ours, theirs)), f"{ours} differs from {theirs}"


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{row[i] + 0:.7e}" if isinstance(row[i], float) else repr(row[i])
            for i in column_order
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
