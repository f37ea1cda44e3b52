"""Helpers for safely building SQL identifiers, literals and aliased expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Build a string literal. Braces are escaped to prevent Spark's variable substitution."""
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def text_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(text_literal, values))})"


def double_array(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double_literal, values))})"


def double_literal(value: float) -> str:
    """Build a full-precision double literal. A bare number would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def as_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert an alias-to-expression mapping into arguments for ``selectExpr``."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def as_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert an alias-to-expression mapping into columns for ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in as_select_exprs(expressions)]
