"""Arithmetic expressions that yield null for undefined results instead of NaN or an error."""

from __future__ import annotations


def finite_or_null(value: str) -> str:
    """Cast the value to a double. NaN, infinite and non-numeric values yield null."""
    number = f"try_cast({value} AS double)"
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def share(numerator: str, denominator: str) -> str:
    """Return the unclipped ratio as a double, or null unless the denominator is positive.

    Monetary amounts are summed as decimals and cast only here, so the check for a positive total
    does not depend on summation order.
    """
    return f"if({denominator} > 0, double({numerator}) / double({denominator}), NULL)"


def sum_where(value: str, condition: str) -> str:
    """Build an aggregate that sums the rows matching the condition, defaulting to 0."""
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)"


def decile_of_rank(rank: str, row_count: int) -> str:
    """Map a rank from 1 to ``row_count`` to its decile, using the quantiles of the ranks as bin edges."""
    rank_range = max(row_count - 1, 1)
    return f"greatest(1, (10 * ({rank} - 1) + {rank_range - 1}L) div {rank_range}L)"
