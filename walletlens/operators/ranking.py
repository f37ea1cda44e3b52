"""Global ranks and running totals without shuffling the table to a single partition."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from walletlens.functions.sql import as_select_exprs, as_columns, text_literal
from walletlens.session import get_shuffle_partitions
from walletlens.sources.scratch import stage_as_parquet

ROWS_PER_RANGE_SETTING = "spark.walletlens.minRowsPerRange"
DEFAULT_ROWS_PER_RANGE = 2_000

_RANGES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_RANGE = 32


class RunningTotals(NamedTuple):
    """Rows with their running totals, plus the grand totals under the same column names."""

    rows: DataFrame
    totals: Row


def compute_running_totals(
    df: DataFrame,
    order: Sequence[str],
    sums: Mapping[str, str],
    partition_by: Sequence[str] = (),
    following: Sequence[str] = (),
) -> RunningTotals:
    """Add inclusive running totals in ascending ``order``, which must be unique within each window partition.

    Rows are range-partitioned on the full sort key, so tied scores or a large window partition are
    spread across tasks. Each range is summed independently and offset by the total of the preceding
    ranges. For each non-null column in ``following``, ``next_<column>`` holds its value in the next row.
    """
    sort_keys = {f"_key{index}": key for index, key in enumerate(order)}
    keyed_df = stage_as_parquet(df).selectExpr("*", *as_select_exprs(sort_keys))
    sum_exprs = {name: f"coalesce(sum({value}), 0)" for name, value in sums.items()}
    totals = keyed_df.selectExpr(
        "count(*) AS _rows", *as_select_exprs(sum_exprs)
    ).first()

    num_ranges = _get_range_count(df, totals["_rows"])
    window_keys = [*partition_by, "_range"] if num_ranges > 1 else partition_by
    columns = {
        name: f"sum({value}) {_build_over_clause(window_keys, sort_keys, 'CURRENT ROW')}"
        for name, value in sums.items()
    }
    columns |= {
        f"next_{name}": f"lead({name}) {_build_over_clause(window_keys, sort_keys)}"
        for name in following
    }
    if num_ranges > 1:
        composite_key = f"struct({', '.join([*partition_by, *sort_keys])})"
        first_value_exprs = {
            name: f"min_by({name}, {composite_key})" for name in following
        }
        keyed_df = _with_range_id(keyed_df, composite_key, totals["_rows"], num_ranges)
        keyed_df = _with_neighbouring_ranges(
            keyed_df, partition_by, sum_exprs, first_value_exprs
        )
        columns |= {
            name: f"{columns[name]} + coalesce(_before_{name}, 0)" for name in sums
        }
        columns |= {
            f"next_{name}": f"coalesce({columns[f'next_{name}']}, _after_{name})"
            for name in following
        }
    return RunningTotals(
        keyed_df.selectExpr(*df.columns, *as_select_exprs(columns)), totals
    )


def with_rank(df: DataFrame, order: Sequence[str], rank_col: str) -> DataFrame:
    """Add a 1-based row number in ascending ``order``."""
    return compute_running_totals(df, order, {rank_col: "1"}).rows


def _get_range_count(df: DataFrame, row_count: int) -> int:
    spark = df.sparkSession
    min_rows_per_range = int(
        spark.conf.get(ROWS_PER_RANGE_SETTING, str(DEFAULT_ROWS_PER_RANGE))
    )
    return min(
        math.ceil(row_count / min_rows_per_range),
        _RANGES_PER_PARTITION * get_shuffle_partitions(spark),
    )


def _with_range_id(
    df: DataFrame, key: str, row_count: int, num_ranges: int
) -> DataFrame:
    """Assign range IDs using sampled key boundaries. The boundaries affect load balance but not correctness.

    The binary search is unrolled into one projection per level, which Spark compiles with the scan.
    """
    step = _SAMPLED_ROWS_PER_RANGE
    sample_df = df.sample(min(1.0, num_ranges * step / row_count), seed=0).selectExpr(
        f"{key} AS key"
    )
    boundaries_expr = f"filter(sort_array(collect_list(key)), (_, position) -> position % {step} = {step - 1})"
    [boundaries] = sample_df.selectExpr(
        f"transform({boundaries_expr}, boundary -> to_json(boundary))"
    ).first()

    array_type = f"array<{sample_df.schema['key'].dataType.simpleString()}>"
    df = df.withColumn("_range", F.lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = text_literal(
            f"[{', '.join(boundaries[2**level - 1 :: 2 ** (level + 1)])}]"
        )
        is_past_pivot = f"get(from_json({pivots}, '{array_type}'), _range) <= {key}"
        df = df.withColumn(
            "_range", F.expr(f"shiftleft(_range, 1) | if({is_past_pivot}, 1, 0)")
        )
    return df


def _with_neighbouring_ranges(
    df: DataFrame,
    partition_by: Sequence[str],
    sum_exprs: Mapping[str, str],
    first_value_exprs: Mapping[str, str],
) -> DataFrame:
    """Add the totals of preceding ranges and the first values of the next range within each window partition.

    Only partitions that span a range boundary have these, so at most two rows per range are broadcast.
    """
    range_keys = [*partition_by, "_range"]
    preceding_window = _build_over_clause(partition_by, ["_range"], "1 PRECEDING")
    ordered_window = _build_over_clause(partition_by, ["_range"])
    range_columns = {
        f"_before_{name}": f"sum({name}) {preceding_window}" for name in sum_exprs
    }
    range_columns |= {
        f"_after_{name}": f"lead({name}) {ordered_window}" for name in first_value_exprs
    }
    range_columns |= {f"_of_{name}": name for name in range_keys}
    range_columns |= {
        "_neighbour": f"coalesce(lag(_range) {ordered_window}, lead(_range) {ordered_window})"
    }
    per_range_df = (
        df.groupBy(*range_keys)
        .agg(*as_columns({**sum_exprs, **first_value_exprs}))
        .selectExpr(*as_select_exprs(range_columns))
    )
    join_condition = " AND ".join(f"{name} <=> _of_{name}" for name in range_keys)
    return df.join(
        F.broadcast(per_range_df.filter("_neighbour IS NOT NULL")),
        F.expr(join_condition),
        "left",
    )


def _build_over_clause(
    partition_by: Sequence[str], order: Iterable[str], frame_end: str | None = None
) -> str:
    partition = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}" if frame_end else ""
    return f"OVER ({partition} ORDER BY {', '.join(order)} {frame})"
