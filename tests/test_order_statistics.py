"""Tests for distributed ranking, quantiles and sampling, using NumPy and pandas as references."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_table
from walletlens.operators.quantiles import compute_exact_quantiles
from walletlens.operators.ranking import compute_running_totals, with_rank
from walletlens.operators.sampling import stratified_split, sample_uniformly


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', concat('it\\'s \"', id % 7)) AS part",
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 0.5D ELSE sin(id) * 1e-300 END AS score",
        "id % 11 AS weight",
    )
    result_df, totals = compute_running_totals(
        df, ["score", "id"], {"so_far": "weight"}, ["part"], following=["weight"]
    )

    ordered = result_df.toPandas().sort_values(
        ["part", "score", "id"], na_position="first"
    )
    assert len(ordered) == 3000 and totals.so_far == ordered.weight.sum()
    np.testing.assert_array_equal(
        ordered.so_far, ordered.groupby("part").weight.cumsum()
    )
    np.testing.assert_array_equal(
        ordered.next_weight, ordered.groupby("part").weight.shift(-1)
    )


def test_ranking_tied_scores_avoids_partition_skew(spark, as_if_large, session_config):
    session_config({"spark.sql.adaptive.enabled": "false"})
    ranked_df = with_rank(
        spark.range(20_000).selectExpr("id", "0.5D AS score"), ["score", "id"], "place"
    )
    assert ranked_df.where("place != id + 1").isEmpty()
    partition_sizes = (
        ranked_df.groupBy(F.spark_partition_id()).agg(F.count("place")).collect()
    )
    assert max(size for _, size in partition_sizes) < 20_000 / 3


@pytest.mark.parametrize("large", [False, True])
def test_quantiles_are_exact_for_any_group_size(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.lognormal(size=150_000),
        "sorted": np.arange(40_000.0),
        "tied": rng.choice([0.0, 0.5, 1.0], size=60_001),
        "stepped": np.repeat([1.0, 2.0], 10_000),
        "just large": rng.normal(size=10_001),
        "pair": np.array([1.0, 3.0]),
        "single": np.array([-4.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "value": values}) for name, values in groups.items()
    )
    df = spark.createDataFrame(pdf).union(
        spark.sql("VALUES ('pair', NULL), ('nothing', NULL)")
    )
    probabilities = {"least": 0, "low": 0.005, "middle": 0.5, "high": 0.995, "most": 1}

    actual = {
        name: quantiles
        for name, *quantiles in compute_exact_quantiles(
            df, "name", probabilities
        ).collect()
    }
    assert set(actual) == set(groups)
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, list(probabilities.values())), rtol=1e-13
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    customers_df = spark.range(50_000).toDF("customer_id")
    sample = sample_uniformly(customers_df, 2000, 50_000, seed=1).collect()
    assert (
        sample
        == sample_uniformly(customers_df.repartition(3), 2000, 50_000, seed=1).collect()
    )
    assert sample != sample_uniformly(customers_df, 2000, 50_000, seed=2).collect()
    assert len(set(sample)) == 2000
    assert np.bincount([row.customer_id // 10_000 for row in sample]) == pytest.approx(
        [400] * 5, abs=70
    )


@pytest.mark.parametrize(
    ("rows", "positives"),
    [(0, 0), (1, 1), (2, 1), (10, 0), (14, 7), (103, 3), (5001, 1777)],
)
def test_stratified_split_has_exact_holdout_size_and_preserves_class_ratio(
    spark, rows, positives
):
    customers_df = spark.range(rows).selectExpr(
        "id AS customer_id", f"bigint(id < {positives}) AS label"
    )
    holdout = (
        stratified_split(customers_df, "label", Fraction(1, 5), 42)
        .where("data_split = 'test'")
        .toPandas()
    )
    assert len(holdout) == math.ceil(rows / 5)
    assert abs(holdout.label.sum() - len(holdout) * positives / max(rows, 1)) <= 0.5


def test_stratified_split_is_independent_of_partitioning_and_id_order(spark, request):
    customers_df = spark.range(5000).selectExpr("id AS customer_id", "id % 2 AS label")
    split_df = stratified_split(customers_df, "label", Fraction(1, 5), 42)
    assert split_df.where("data_split = 'test'").selectExpr("avg(customer_id)").first()[
        0
    ] == pytest.approx(2500, abs=150)
    request.getfixturevalue("as_if_large")
    assert_same_table(
        stratified_split(customers_df.repartition(5), "label", Fraction(1, 5), 42),
        split_df,
    )
