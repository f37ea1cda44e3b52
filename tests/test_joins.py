"""Test that joins preserve grain and keep partitions balanced under key skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_table
from walletlens.errors import DataQualityError
from walletlens.operators.joins import (
    join_with_cardinality_check,
    hot_keys,
    join_dimension,
    measure_size_bytes,
    with_group_totals,
)
from walletlens.operators.key_filter import KeyBloomFilter

ROWS = 24_000


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(ROWS, numPartitions=24).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(800).selectExpr(
        "nullif(id, 0) AS key", "concat('label ', id) AS label"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "rows", ["true", "id % 3 = 2 OR id < 30"], ids=["skewed", "even"]
)
def test_shuffle_join_matches_standard_join(
    as_if_large, facts, dimension, rows, how, nulls_match
):
    facts = facts.filter(rows)
    join_condition = (
        facts.key.eqNullSafe(dimension.key)
        if nulls_match
        else facts.key == dimension.key
    )
    expected_df = facts.join(dimension, join_condition, how).drop(dimension.key)
    assert_same_table(
        join_dimension(facts, dimension, "key", how, nulls_match=nulls_match),
        expected_df,
    )


def test_hot_keys_returns_only_frequent_keys(facts):
    assert set(hot_keys(facts, "key")) == {7, None}
    assert hot_keys(facts, "id") == []


@pytest.mark.parametrize("hot_id", ["0L", "id"], ids=["copies", "distinct rows"])
def test_hot_key_in_single_partition_is_distributed_across_tasks(
    spark, as_if_large, session_config, dimension, hot_id
):
    session_config({"spark.sql.adaptive.enabled": "false"})
    hot_df = spark.range(ROWS // 3, numPartitions=1).selectExpr(
        f"{hot_id} AS id", "7L AS key"
    )
    uniform_df = spark.range(ROWS // 3, ROWS, numPartitions=16).selectExpr(
        "id", "id % 1000 AS key"
    )
    joined_df = join_dimension(
        hot_df.union(uniform_df), dimension, "key", "left"
    ).withColumn("task", F.spark_partition_id())
    rows_per_task = [
        row["count"] for row in joined_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == ROWS
    assert max(rows_per_task) <= 2 * ROWS / len(rows_per_task)


def test_group_totals_match_window_aggregates_without_partition_skew(
    session_config, facts
):
    session_config({"spark.sql.adaptive.enabled": "false"})
    totals_df = with_group_totals(
        facts, ["key"], {"lowest": "min(id)", "size": "count(*)"}
    )
    window = "OVER (PARTITION BY key)"
    assert_same_table(
        totals_df,
        facts.selectExpr(
            "*", f"min(id) {window} AS lowest", f"count(*) {window} AS size"
        ),
    )
    rows_per_task = (
        totals_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("lowest"))
        .collect()
    )
    assert max(num_rows for _, num_rows in rows_per_task) < ROWS / 8


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 300_000, 100).selectExpr("nullif(id, 0) AS key")
    probe_df = spark.range(300_000).selectExpr("nullif(id, 0) AS key")
    candidate_df, unmatched_df = KeyBloomFilter(keys_df, ["key"]).split(probe_df)
    assert keys_df.exceptAll(candidate_df).isEmpty()
    assert candidate_df.count() < 3_100
    assert candidate_df.count() + unmatched_df.count() == 300_000


def test_dimension_is_broadcast_only_within_size_limit(
    as_if_large, session_config, facts, dimension, capsys
):
    size_bytes = measure_size_bytes(dimension)
    assert size_bytes > 800 * len("label 100")
    for limit, is_shuffled in [(size_bytes, False), (size_bytes - 1, True)]:
        session_config({"spark.walletlens.broadcastLimitBytes": str(limit)})
        join_dimension(facts, dimension, "key").explain()
        assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled


def test_join_with_cardinality_check_preserves_grain_or_raises(facts, dimension):
    assert join_with_cardinality_check(facts, dimension, ["key"]).count() == ROWS
    with pytest.raises(DataQualityError, match="right side of a many_to_one join: 5$"):
        join_with_cardinality_check(
            facts, dimension.union(dimension.filter("key = 5 OR key IS NULL")), ["key"]
        )
    with pytest.raises(DataQualityError, match="left side of a one_to_one join"):
        join_with_cardinality_check(facts, dimension, ["key"], cardinality="one_to_one")
