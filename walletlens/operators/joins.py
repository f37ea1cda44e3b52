"""Joins that preserve the input grain and handle key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from walletlens.errors import DataQualityError
from walletlens.functions.numbers import sum_where
from walletlens.functions.sql import as_select_exprs, as_columns, quote_identifier
from walletlens.session import is_large, compute_num_partitions, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.walletlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
OFFENDERS_SHOWN = 10

_HOT_KEYS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100


def measure_size_bytes(table: DataFrame) -> int:
    """Return the uncompressed size of a flat table, computed from its rows rather than estimated from file sizes."""
    string_lengths = [
        f"coalesce(octet_length({quote_identifier(f.name)}), 0)"
        for f in table.schema
        if f.dataType == StringType()
    ]
    row_bytes = " + ".join([f"{8 * (len(table.columns) + 1)}L", *string_lengths])
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    *,
    nulls_match: bool = False,
    size_bound: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with one row per key.

    The dimension is broadcast if its size is within ``spark.walletlens.broadcastLimitBytes``. The
    size is measured unless ``size_bound`` is given. Larger dimensions use ``join_with_skew_handling``.
    """
    if can_broadcast(dim_df, size_bound):
        return _join_on(fact_df, F.broadcast(dim_df), key, how, nulls_match)
    return join_with_skew_handling(
        fact_df, dim_df, key, how, nulls_match=nulls_match, key_source=key_source
    )


def can_broadcast(table: DataFrame, size_bound: int | None = None) -> bool:
    limit = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return (measure_size_bytes(table) if size_bound is None else size_bound) <= limit


def join_with_skew_handling(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    *,
    nulls_match: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension of any size with one row per key, spreading hot keys across tasks.

    Non-skewed keys use a sort-merge join. Fact rows with hot keys are repartitioned round-robin, which
    also spreads identical rows and is deterministic on retry, and their few dimension rows are broadcast.
    Hot keys are detected in ``key_source`` if given, a table with the fact keys that is cheaper to scan.
    """
    spark = fact_df.sparkSession
    keys_df = fact_df if key_source is None else key_source
    hot_values = hot_keys(keys_df, key)
    num_partitions = compute_num_partitions(spark, keys_df.count())

    def sort_merge_join(rows: DataFrame) -> DataFrame:
        # Spark partitions a null-safe join by derived keys, so repartitioning first would add a shuffle.
        if num_partitions > get_shuffle_partitions(spark) and not nulls_match:
            rows = rows.repartition(num_partitions, quote_identifier(key))
        return _join_on(rows, dim_df.hint("merge"), key, how, nulls_match)

    if not hot_values:
        return sort_merge_join(fact_df)
    is_hot = _is_in_null_safe(key, hot_values)
    skewed_df = fact_df.filter(is_hot).repartition(num_partitions)
    non_skewed_df = sort_merge_join(fact_df.filter(~is_hot))
    return non_skewed_df.union(
        _join_on(skewed_df, F.broadcast(dim_df.filter(is_hot)), key, how, nulls_match)
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Add group-level aggregates to each row of a materialized table, using one shuffle.

    Non-skewed groups use a window. Skewed groups are aggregated map-side and their totals are broadcast,
    so their rows are not shuffled. The first key must be about as selective as the full composite key.
    """
    window = f"OVER (PARTITION BY {', '.join(map(quote_identifier, keys))})"
    window_exprs = as_select_exprs(
        {name: f"{agg_expr} {window}" for name, agg_expr in aggregates.items()}
    )
    hot_values = hot_keys(rows, keys[0])
    if not hot_values:
        return rows.selectExpr("*", *window_exprs)
    is_hot = _is_in_null_safe(keys[0], hot_values)
    skewed_df = rows.filter(is_hot).withColumn("_group", F.struct(*keys))
    skewed_totals_df = skewed_df.groupBy("_group").agg(*as_columns(aggregates))
    non_skewed_df = rows.filter(~is_hot).selectExpr("*", *window_exprs)
    return non_skewed_df.unionByName(
        skewed_df.join(F.broadcast(skewed_totals_df), "_group").drop("_group")
    )


def aggregate_within_key(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    key_source: DataFrame | None = None,
    row_weight: int = 1,
) -> DataFrame:
    """Aggregate by all keys and partition by the first, so downstream steps on that key need no shuffle.

    For small groups, partial aggregates are wider than the rows they replace. In a large table, rows with
    non-skewed keys are therefore shuffled once without pre-aggregation; only hot keys are pre-aggregated.
    ``key_source`` is as in ``join_with_skew_handling``; without it, ``rows`` should be materialized. If
    downstream steps fan out, a ``row_weight`` above 1 reduces the rows per task by that factor.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*as_columns(aggregates))

    spark = rows.sparkSession
    key = keys[0]
    keys_df = rows if key_source is None else key_source
    row_count = keys_df.count()
    if not is_large(spark, row_count):
        return aggregate(rows).repartition(key)
    hot_values = hot_keys(keys_df, key)
    num_partitions = compute_num_partitions(spark, row_count * row_weight)
    if not hot_values:
        return aggregate(rows.repartition(num_partitions, key))
    is_hot = _is_in_null_safe(key, hot_values)
    non_skewed_df = aggregate(rows.filter(~is_hot).repartition(num_partitions, key))
    return non_skewed_df.union(
        aggregate(rows.filter(is_hot)).repartition(num_partitions, key)
    )


def hot_keys(rows: DataFrame, key: str) -> list[Any]:
    """Return the key values that would fill more than a quarter of an average shuffle partition.

    There are at most about four per partition, regardless of table size. They are detected by
    sampling, which can affect the partition balance of a join but never its result.
    """
    row_count = rows.count()
    sample_size = (
        compute_num_partitions(rows.sparkSession, row_count)
        * _HOT_KEYS_PER_PARTITION
        * _SAMPLED_ROWS_PER_HOT_KEY
    )
    sample_df = rows.select(key).sample(
        min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    return [
        row[0]
        for row in sample_df.groupBy(key)
        .count()
        .filter(f"count > {_SAMPLED_ROWS_PER_HOT_KEY}")
        .collect()
    ]


def _is_in_null_safe(key: str, values: Sequence[Any]) -> Column:
    is_in_values = F.col(quote_identifier(key)).isin(
        [value for value in values if value is not None]
    )
    return F.when(F.col(quote_identifier(key)).isNull(), None in values).otherwise(
        is_in_values
    )


def _join_on(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str, nulls_match: bool
) -> DataFrame:
    join_condition = F.expr(
        f"{quote_identifier(key)} {'<=>' if nulls_match else '='} _key"
    )
    return fact_df.join(
        dim_df.withColumnRenamed(key, "_key"), join_condition, how
    ).drop("_key")


def require_unique(table: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise ``DataQualityError`` with example keys if any key is duplicated."""
    duplicate_keys_df = table.groupBy(*keys).count().filter("count > 1").select(*keys)
    examples = duplicate_keys_df.orderBy(*keys).take(OFFENDERS_SHOWN)
    if examples:
        formatted_keys = ", ".join("/".join(map(str, row)) for row in examples)
        raise DataQualityError(
            f"Repeated {', '.join(keys)} in {description}: {formatted_keys}"
        )


def join_with_cardinality_check(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "left",
    cardinality: Literal["many_to_one", "one_to_one"] = "many_to_one",
) -> DataFrame:
    """Join two tables, raising if duplicate keys violate ``cardinality``. Null keys never match, so they may repeat."""
    if cardinality not in ("many_to_one", "one_to_one"):
        raise ValueError(f"Unknown cardinality {cardinality!r}.")
    keys = list(keys)
    require_unique(
        right.dropna(subset=keys), keys, f"the right side of a {cardinality} join"
    )
    if cardinality == "one_to_one":
        require_unique(
            left.dropna(subset=keys), keys, f"the left side of a {cardinality} join"
        )
    elif len(keys) == 1:
        return join_dimension(left, right, keys[0], how)
    return left.join(right, keys, how)


def profile_join_cardinality(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return a one-row cardinality profile of a left join, computed from key counts without running the join."""
    tagged_keys_df = left.selectExpr(f"{key} AS key", "true AS is_left").unionByName(
        right.dropna(subset=key).selectExpr(f"{key} AS key", "false AS is_left")
    )
    key_counts_df = tagged_keys_df.groupBy("key").agg(
        *as_columns({"lefts": "count_if(is_left)", "rights": "count_if(NOT is_left)"})
    )
    metrics = {
        "left_rows": "coalesce(sum(lefts), 0)",
        "unmatched_rows": sum_where("lefts", "rights = 0"),
        "joined_rows": "coalesce(sum(lefts * greatest(rights, 1)), 0)",
        "repeated_keys": "count_if(rights > 1)",
        "is_many_to_one": "count_if(rights > 1) = 0",
    }
    return key_counts_df.selectExpr(*as_select_exprs(metrics))
