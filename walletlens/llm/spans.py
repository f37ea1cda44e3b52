"""Utilities for spans (offset ranges) within documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, stop)`` ranges into a sorted ``spans`` array."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    with_run_starts = spans.selectExpr(
        "*",
        f"if(start <= max(stop) OVER ({window_prefix} 1 PRECEDING), NULL, start) AS opening",
    )
    runs = with_run_starts.selectExpr(
        *keys, f"max(opening) OVER ({window_prefix} CURRENT ROW) AS start", "stop"
    )
    merged = runs.groupBy(*keys, "start").agg(F.max("stop").alias("stop"))
    return merged.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(start, stop))) AS spans")
    )
