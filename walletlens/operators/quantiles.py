"""Distributed quantiles for groups too large for a single task.

Both functions take a long-format table with a non-null ``group_col`` column and a finite or null ``value``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_columns, double_literal
from walletlens.operators.joins import join_dimension
from walletlens.operators.ranking import compute_running_totals
from walletlens.sources.scratch import checkpoint

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 5 / SKETCH_ACCURACY


def compute_approx_quantiles(
    df: DataFrame, group_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and approximate quantiles for each group with non-null values, in a single pass."""
    probability_literals = ", ".join(map(double_literal, probabilities.values()))
    percentiles_expr = (
        f"percentile_approx(value, array({probability_literals}), {SKETCH_ACCURACY})"
    )
    aggregates = {"value_count": "count(*)"} | {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(probabilities)
    }
    return (
        df.filter("value IS NOT NULL").groupBy(group_col).agg(*as_columns(aggregates))
    )


def compute_exact_quantiles(
    df: DataFrame, group_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, linearly interpolated at zero-based position ``probability * (n - 1)``.

    Spark's ``percentile`` holds a whole group in one task's memory. To avoid that, a sketch first bounds
    each quantile. A second pass only counts the values outside those bounds, which leaves about a
    thousandth of the values to be ranked.
    """
    bound_probabilities = {
        f"{name}_from": max(probability - _BRACKET_MARGIN, 0)
        for name, probability in probabilities.items()
    }
    bound_probabilities |= {
        f"{name}_to": min(probability + _BRACKET_MARGIN, 1)
        for name, probability in probabilities.items()
    }
    bounds_df = checkpoint(compute_approx_quantiles(df, group_col, bound_probabilities))

    # In a small group the margin is less than a few ranks, so all its values remain candidates.
    candidate_structs = ", ".join(
        f"""named_struct(
            'level', {index},
            'position', {double_literal(probability)} * (value_count - 1),
            'candidate', CASE WHEN value_count <= {SKETCH_ACCURACY} THEN value
                              WHEN value < {name}_from THEN double('-inf')
                              WHEN value > {name}_to THEN double('inf')
                              ELSE value END)"""
        for index, (name, probability) in enumerate(probabilities.items())
    )
    counts_df = (
        join_dimension(df.filter("value IS NOT NULL"), bounds_df, group_col)
        .selectExpr(group_col, f"inline(array({candidate_structs}))")
        .groupBy(group_col, "level", "position", "candidate")
        .agg(F.expr("count(*) AS copies"))
    )
    ranked_df = compute_running_totals(
        counts_df,
        ["candidate"],
        {"through": "copies"},
        partition_by=[group_col, "level"],
    ).rows
    neighbours_df = ranked_df.filter(
        "through > floor(position) AND through - copies <= ceil(position)"
    )

    def build_interpolation_expr(index: int) -> str:
        lower, upper, fraction = (
            f"{agg_expr} FILTER (WHERE level = {index})"
            for agg_expr in ("min(candidate)", "max(candidate)", "min(position % 1)")
        )
        out_of_bounds_error = (
            "raise_error('A quantile lies outside the bracket of its sketch.')"
        )
        return f"if({upper} - {lower} < double('inf'), {lower} + {fraction} * ({upper} - {lower}), {out_of_bounds_error})"

    aggregates = {
        name: build_interpolation_expr(index)
        for index, name in enumerate(probabilities)
    }
    return neighbours_df.groupBy(group_col).agg(*as_columns(aggregates))
