"""Tests for clustering against a brute-force reference, and for segment names, profiles and strategies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.comparing import assert_same_table, index_by_customer, run_sql
from tests.deliveries import make_customer, make_transaction, write_tables
from walletlens.models.kmeans import fit_kmeans
from walletlens.models.passes import FAN_IN, as_vectors, sum_batches
from walletlens.models.silhouette import mean_silhouettes
from walletlens.operators import segments
from walletlens.plans.segmentation import Segmentation
from walletlens.queries.context import load_playbook, load_study
from walletlens.queries.segments_sql import POPULATION_CTES, PROFILE_MEASURES
from walletlens.session import run_in_parallel
from walletlens.settings import DEFAULT_SETTINGS, ClusteringSettings, Settings


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def study(spark, folder):
    return load_study(spark, folder)


@pytest.fixture(scope="module")
def segmentation(study):
    return Segmentation(study.features)


@pytest.fixture(scope="module")
def points(segmentation):
    return index_by_customer(segmentation.standardized_features()).to_numpy()


def assert_converged_and_tight(sweep_df, points: np.ndarray) -> None:
    clusterings = dict(list(index_by_customer(sweep_df).groupby("k")))
    assert list(clusterings) == [4, 5, 6]
    for k, assignments in clusterings.items():
        labels = assignments.cluster_id.to_numpy()
        assert set(labels) == set(range(k))
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(k)]
        )
        distances = brute_force.squared_distances(points, centroids)
        np.testing.assert_allclose(
            assignments.squared_distance,
            distances[np.arange(len(points)), labels],
            atol=1e-9,
        )
        assert (distances.argmin(axis=1) == labels).mean() >= 0.99
        assert assignments.squared_distance.sum() <= 1.02 * brute_force.best_inertia(
            points, k
        )


def test_kmeans_converges_with_inertia_close_to_best_of_50_restarts(
    segmentation, points
):
    assert_converged_and_tight(segmentation.sweep(), points)


def test_large_input_is_fully_clustered_regardless_of_sample_size(spark, large_dir):
    features_df = load_study(spark, large_dir).features.where(
        "pmod(xxhash64(customer_id), 5) < 2"
    )
    small_sample_settings = Settings(clustering=ClusteringSettings(sample_size=50))
    baseline = Segmentation(features_df)
    sampled = Segmentation(features_df, small_sample_settings)
    points = index_by_customer(baseline.standardized_features()).to_numpy()
    assert len(points) > 10_000
    assert_same_table(*run_in_parallel(spark, baseline.sweep, sampled.sweep))
    assert_converged_and_tight(baseline.sweep(), points)


def test_selects_k_with_highest_silhouette(segmentation, points):
    sweep = index_by_customer(segmentation.sweep())
    candidates = segmentation.k_selection().collect()
    for row in candidates:
        assignments = sweep[sweep.k == row.k]
        assert row.inertia == pytest.approx(assignments.squared_distance.sum())
        assert row.silhouette_score == pytest.approx(
            brute_force.silhouette(points, assignments.cluster_id.to_numpy())
        )
    [selected] = [row for row in candidates if row.selected_k]
    assert selected.silhouette_score == max(row.silhouette_score for row in candidates)
    cluster_ids = index_by_customer(
        segmentation.customer_segments()
    ).cluster_id.dropna()
    assert cluster_ids.to_dict() == sweep[sweep.k == selected.k].cluster_id.to_dict()


def test_segments_are_independent_of_partitioning(study, segmentation):
    repartitioned = Segmentation(study.features.repartition(7, "age"))
    assert_same_table(
        repartitioned.customer_segments(), segmentation.customer_segments()
    )


def test_cluster_profiles_contain_feature_means_and_quantile_thresholds(
    study, segmentation
):
    customers = index_by_customer(study.features).join(
        index_by_customer(segmentation.customer_segments())
    )
    means = customers.groupby(["cluster_id", "cluster_segment"])[
        DEFAULT_SETTINGS.clustering_features
    ].mean()
    profiles = segmentation.named_clusters.toPandas()
    assert list(zip(profiles.cluster_id, profiles.cluster_segment)) == list(means.index)
    assert (
        profiles.cluster_segment.is_unique and customers.cluster_segment.notna().all()
    )
    np.testing.assert_allclose(profiles[means.columns], means, atol=1e-9)
    thresholds = [
        *means.monetary.quantile([0.33, 0.67]),
        means.sow_lifetime.quantile(0.33),
    ]
    np.testing.assert_allclose(
        profiles[["monetary_low", "monetary_high", "sow_low"]],
        [thresholds] * len(profiles),
    )


def test_profiles_strategy_and_spend_mix_match_sql_on_fitted_segments(
    spark, folder, study, segmentation
):
    fitted_segments = (
        segmentation.customer_segments()
        .select("customer_id", "cluster_segment")
        .toArrow()
    )
    strategy_sql = f"""
        WITH {POPULATION_CTES}
        SELECT * REPLACE (
            coalesce(segment_story, 'Review the segment profile manually before assigning a campaign.')
                AS segment_story,
            coalesce(recommended_offer, 'Manual review required.') AS recommended_offer,
            coalesce(strategy_objective, 'Review') AS strategy_objective)
        FROM (SELECT cluster_segment, {PROFILE_MEASURES} FROM features JOIN learned USING (customer_id) GROUP BY 1)
        LEFT JOIN segment_playbook USING (cluster_segment)
    """
    spend_mix_sql = f"""
        WITH {POPULATION_CTES}
        SELECT cluster_segment, mix_kind, mix_label, sum(net_amount)::DOUBLE AS net_spend,
            CASE WHEN min(total) > 0 THEN net_spend / min(total)::DOUBLE END AS spend_share
        FROM (
            SELECT cluster_segment, net_amount, sum(net_amount) OVER (PARTITION BY cluster_segment) AS total,
                payment_method AS payment, if(category IN ('Grocery', 'Electronics'), category, 'Other') AS category
            FROM eligible JOIN learned USING (customer_id)
        ) UNPIVOT (mix_label FOR mix_kind IN (payment, category)) GROUP BY 1, 2, 3
    """
    strategy_df = segments.segment_strategy(
        segmentation.profiles(), load_playbook(spark, folder)
    )
    assert_same_table(
        strategy_df, run_sql(strategy_sql, folder, learned=fitted_segments)
    )
    spend_mix_df = segments.compute_segment_spend_mix(
        study.ledger, segmentation.segmented
    )
    assert_same_table(
        spend_mix_df, run_sql(spend_mix_sql, folder, learned=fitted_segments)
    )


def test_cluster_names_reflect_spend_category_and_payment_method(spark):
    profiles_df = spark.sql("""
        SELECT *, 10 AS monetary_low, 20 AS monetary_high, 0.1 AS sow_low FROM VALUES
            (0, 20, 0.4, 0.4, 0.2, 0.3, 0.3, 0.3, 0.1, 0.1),
            (1, 15, 0.2, 0.4, 0.4, 0.1, 0.5, 0.2, 0.2, 0.1),
            (2, 10, 0.1, 0.1, 0.8, 0.2, 0.5, 0.2, 0.1, 0.2),
            (3, 10, 0.1, 0.1, 0.8, 0.0, 0.2, 0.4, 0.4, 0.0),
            (4, 10, 0.1, 0.1, 0.8, 0.0, 0.2, 0.3, 0.5, 0.0),
            (5, 99, 0.9, 0.0, 0.1, 0.9, 0.0, 0.0, 0.1, 0.9),
            (6, 30, 0.5, 0.2, 0.3, 0.6, 0.2, 0.1, 0.1, 0.6)
        AS clusters (cluster_id, monetary, grocery_pct, electronics_pct, other_pct, payment_pct_abc_bank_credit_card,
            payment_pct_cash_upi, payment_pct_debit_card, payment_pct_other_bank_credit_card, sow_lifetime)
    """)
    assert [
        row.cluster_segment
        for row in segments.name_clusters(profiles_df).orderBy("cluster_id").collect()
    ] == [
        "High-Value Grocery ABC Loyalists",
        "Core Electronics Cash Drifters",
        "Value Mixed-Basket Cash/UPI Users",
        "Value Mixed-Basket Debit-First Users",
        "Value Mixed-Basket Cross-Card Drifters",
        "High-Value Grocery ABC Loyalists 2",
        "High-Value Grocery ABC Loyalists 3",
    ]


@pytest.mark.parametrize(
    ("kinds", "possible_ks"), [(0, []), (1, []), (4, []), (5, [4]), (7, [4, 5, 6])]
)
def test_k_is_less_than_number_of_distinct_feature_vectors(
    spark, tmp_path, kinds, possible_ks
):
    purchases = [
        make_transaction(n, n, amount=2 ** (n % kinds)) for n in range(3 * kinds)
    ]
    folder = write_tables(
        tmp_path,
        card_transactions=purchases,
        card_customers=[make_customer(n) for n in range(25)],
    )
    segmentation = Segmentation(load_study(spark, folder).features)

    assert [row.k for row in segmentation.k_selection().collect()] == possible_ks
    assert segmentation.sweep().select("k", "cluster_id").distinct().count() == sum(
        possible_ks
    )
    assignments = segmentation.customer_segments().collect()
    assert len(assignments) == 25 and all(row.cluster_segment for row in assignments)
    assert {row.cluster_id for row in assignments} == {
        None,
        *range(segmentation.selected_k or min(kinds, 1)),
    }


def test_outliers_form_separate_clusters(spark):
    points = np.vstack(
        [np.zeros((500, 2)), [[9, 0], [0, 9], [-9, 0], [0, -9], [0, -8]]]
    )
    points_df = spark.createDataFrame(
        pa.table({"customer_id": np.arange(len(points)), "point": as_vectors(points)})
    )
    clusterings = fit_kmeans(points_df, ClusteringSettings(), seed=1)
    assert list(clusterings) == [4, 5]
    assert clusterings[5].inertia == pytest.approx(0.5)


def test_silhouette_is_zero_for_singleton_and_coincident_clusters(spark):
    points = np.array([[0.1, 7.3]] * 4 + [[5.0, 1.0], [6.0, 1.0], [40.0, 2.0]])
    labels = np.array([3, 3, 8, 8, 1, 1, 2])
    [score] = mean_silhouettes(spark, points, [labels])
    assert score == pytest.approx(brute_force.silhouette(points, labels), abs=1e-12)


def test_sum_batches_tree_aggregates_many_partitions(spark):
    df = spark.range(100, numPartitions=2 * FAN_IN + 1).where("id < 90")
    sums = sum_batches(
        df, lambda batch: {"rows": len(batch), "ids": batch["id"].to_numpy().sum()}
    )
    assert sums == {"rows": 90, "ids": 4005}
