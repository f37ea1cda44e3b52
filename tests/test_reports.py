"""Tests for the report job, with PCA and silhouette results checked against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparing import assert_same_table, index_by_customer, run_sql
from walletlens.errors import InputError
from walletlens.operators import evaluation, report_inputs
from walletlens.plans.report import Report, run_report
from walletlens.queries import reports, reports_sql
from walletlens.queries.context import load_report
from walletlens.session import create_small_dataframe
from walletlens.settings import ClusteringSettings, Settings
from walletlens.sources.files import read_table, write_table
from walletlens.sources.releases import current_release
from walletlens.sources.report_files import ReportPaths


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def points(folder):
    return brute_force.z_scores(
        index_by_customer(run_sql("FROM affiliate_base", folder)).loc[:, "age":]
    )


@pytest.fixture(scope="module")
def clusters(folder):
    return index_by_customer(
        run_sql(reports_sql.ATTACH_SEGMENT_RISK, folder)
    ).cluster_id.to_numpy()


def test_pca_matches_numpy_svd(spark, folder, points, clusters):
    components = np.array(
        [
            c * np.sign(max(c, key=abs))
            for c in np.linalg.svd(points, full_matrices=False).Vh[:2]
        ]
    ).T
    np.testing.assert_allclose(
        reports.pca_loadings(spark, folder).toPandas().iloc[:, 1:],
        components,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        index_by_customer(reports.pca_coordinates(spark, folder)),
        points @ components,
        atol=1e-8,
    )
    by_cluster = pd.DataFrame(points @ components).groupby(clusters)
    centroids = (
        reports.pca_centroids(spark, folder)
        .orderBy("cluster_id")
        .toPandas()
        .set_index("cluster_id")
    )
    np.testing.assert_allclose(
        centroids, np.column_stack([by_cluster.size(), by_cluster.mean()]), atol=1e-8
    )


def test_silhouette_of_input_clusters_matches_brute_force(
    spark, folder, points, clusters
):
    has_cluster = ~np.isnan(clusters)
    expected = brute_force.silhouette(points[has_cluster], clusters[has_cluster])
    full = reports.sampled_silhouette(spark, folder).first()
    assert full == (
        has_cluster.sum(),
        len(set(clusters[has_cluster])),
        has_cluster.sum(),
        pytest.approx(expected, abs=1e-9),
    )
    sampled = (
        load_report(spark, folder)
        .silhouette(Settings(clustering=ClusteringSettings(sample_size=2000)))
        .first()
    )
    assert sampled[2:] == (
        min(2000, has_cluster.sum()),
        pytest.approx(expected, abs=0.02),
    )


def test_silhouette_is_null_for_empty_input(spark, empty_dir):
    assert reports.sampled_silhouette(spark, empty_dir).collect() == [(0, 0, 0, None)]


def test_csv_and_parquet_inputs_produce_identical_releases(
    spark, awkward_dir, tmp_path
):
    parquet_paths = ReportPaths.in_folder(awkward_dir)
    csv_paths = ReportPaths(f"{tmp_path}/base", f"{tmp_path}/risk", file_format="csv")
    write_table(read_table(spark, parquet_paths.base), csv_paths.base, "csv")
    sorted_df = (
        read_table(spark, parquet_paths.risk)
        .repartitionByRange(3, "line_no")
        .sortWithinPartitions("line_no")
    )
    write_table(sorted_df.drop("line_no"), csv_paths.risk, "csv")

    releases = []
    for paths in (parquet_paths, csv_paths):
        counts = dict(run_report(spark, paths, f"{tmp_path}/out").collect())
        releases.append(current_release(spark, f"{tmp_path}/out"))
    assert len(counts) == 8 and all(counts.values()) and len(set(releases)) == 2
    for name in counts:
        assert_same_table(
            *(read_table(spark, f"{release}/{name}") for release in releases)
        )
    distribution_df = read_table(spark, f"{releases[-1]}/segment_sow_distribution")
    assert_same_table(
        distribution_df, run_sql(reports_sql.SEGMENT_SOW_DISTRIBUTION, awkward_dir)
    )


def test_report_accepts_column_aliases_and_precomputed_pca_and_cluster_matrix(
    spark, tmp_path
):
    (tmp_path / "base.csv").write_text(
        "Customer_ID,Segment,Cluster_ID,SoW,Share_of_Wallet,Is_Target,Predicted_Probability,PC1,PCA2,Visits p.a.\n"
        "1,01,0.0,9,0.5,1.0,0.9,1.5,2.5,inf\n"
        "2,01,,9,0.7,,unknown,-1,-2,3\n"
    )
    (tmp_path / "matrix.csv").write_text(
        "Cluster_ID,Visits p.a.,age\n0,1.5,2\n1,-1.5,2\n"
    )
    paths = ReportPaths(f"{tmp_path}/base.csv", None, f"{tmp_path}/matrix.csv", "csv")
    report = Report.read(spark, paths, numeric_outcomes=True)

    assert report.measures == ["Visits p.a."]
    columns = [
        "segment_name",
        "cluster_id",
        "share_of_wallet",
        "sow_delta",
        "pca_dim1",
        "pca_dim2",
    ]
    assert report.projected.select(columns).collect() == [
        ("01", 0, 0.5, None, 1.5, 2.5),
        ("01", None, 0.7, None, -1, -2),
    ]
    assert report.scored.collect() == [(1, 0.9, True)]
    assert set(report.cluster_matrix().where("cluster_id = 1").collect()) == {
        (1, "Visits p.a.", -1.5),
        (1, "age", 2),
    }
    counts = dict(report.publish(f"{tmp_path}/out", "csv").collect())
    assert [
        counts[name]
        for name in ("roc_curve", "pr_curve", "lift_gains", "distinguishing_features")
    ] == [0, 0, 1, 4]


@pytest.mark.parametrize(
    ("outcomes", "by_words", "with_numbers"),
    [
        (["1", "1.0", "0"], [True, False, False], [True, False, False]),
        (["1.0", "0.0"], [False, False], [True, False]),
    ],
)
def test_target_parsing_is_consistent_between_csv_and_dataframe(
    spark, tmp_path, outcomes, by_words, with_numbers
):
    rows = [
        (customer_id, "All", 0, 0.5, outcome, 0.5)
        for customer_id, outcome in enumerate(outcomes)
    ]
    schema = "customer_id long, segment string, cluster_id long, sow double, target string, score double"
    base_df = create_small_dataframe(spark, rows, schema)
    write_table(base_df, f"{tmp_path}/base", "csv")
    for report in (
        Report(base_df),
        Report.read(spark, ReportPaths(f"{tmp_path}/base", file_format="csv")),
    ):
        assert [row.is_positive for row in report.scored.collect()] == by_words
        assert report.scorecard().first().positives == sum(with_numbers)
        assert report.roc_thresholds().roc_curve().count() == 2


def test_risk_file_allows_column_aliases_and_unmatched_ids(spark, tmp_path):
    (tmp_path / "base.csv").write_text(
        f"customer_id,sow,target\n1,0.5,yes\n{2**60},0.5,no\n{2**60 + 1},0.5,no\n"
    )
    header = "Customer_ID,Cluster_ID,Segment_Name,Predicted_Probability"
    (tmp_path / "risk.csv").write_text(
        f"{header}\nunknown,9,Lost,0.9\n1.0,3,Near,0.3\n{2**60 + 1},4,Far,0.4\n"
    )
    report = Report.read(
        spark,
        ReportPaths(f"{tmp_path}/base.csv", f"{tmp_path}/risk.csv", file_format="csv"),
    )
    joined_rows = sorted(
        report.customers.select("customer_id", "segment_name", "score").collect()
    )
    assert joined_rows == [
        (1, "Near", 0.3),
        (2**60, None, None),
        (2**60 + 1, "Far", 0.4),
    ]


def test_risk_file_overrides_base_table_unless_join_key_is_missing(spark):
    base_df = spark.sql("""
        VALUES (1L, 'Old', 0, 0.5, true, 0.1, 1, 5), (2L, 'Old', 0, 0.5, false, 0.2, 3, 5)
        AS base (customer_id, cluster_segment, cluster_id, sow, target, decline_risk_score, `Visits p.a.`, `a``b`)
    """)
    risk_df = spark.sql("""
        VALUES (2, 1L, 8, 0.8), (1, 1L, 7, NULL) AS risk (line_no, customer_id, cluster_id, decline_risk_score)
    """)
    report = Report(base_df, risk_df)
    joined_df = report.customers.select("customer_id", "cluster_id", "score")
    assert sorted(joined_df.collect()) == [(1, 7, None), (2, None, None)]
    assert sorted(report.cluster_matrix().collect()) == [
        (7, "Visits p.a.", -1),
        (7, "a`b", 0),
    ]
    assert sorted(report.projected.select("pca_dim1", "pca_dim2").collect()) == [
        (-1, 0),
        (1, 0),
    ]
    assert Report(base_df, risk_df.drop("customer_id")).scored.collect() == [
        (1, 0.1, True),
        (2, 0.2, False),
    ]


@pytest.mark.parametrize("missing", report_inputs.REQUIRED_COLUMNS)
def test_report_raises_on_missing_required_column(spark, missing):
    base_df = spark.range(1).selectExpr(
        *(f"id AS {name}" for name in report_inputs.REQUIRED_COLUMNS)
    )
    with pytest.raises(InputError, match=f"no column for {missing}"):
        Report(base_df.drop(missing))


@pytest.mark.parametrize(
    ("unscored_outcome", "expected"), [("no", [1, -2, 0, 0]), (" YES", [0, 0, 0, 0])]
)
def test_any_positive_text_label_disables_numeric_target_parsing(
    spark, unscored_outcome, expected
):
    rows = [
        (1, "1.0", 0.1),
        (2, " -2.9", 0.2),
        (3, "maybe", 0.3),
        (4, None, 0.4),
        (5, unscored_outcome, None),
    ]
    customers_df = create_small_dataframe(
        spark, rows, "customer_id bigint, target string, score double"
    )
    assert [
        row.target_value
        for row in report_inputs.normalize_target(customers_df).collect()
    ] == expected


def test_evaluation_metrics_match_hand_computed_values(spark):
    rows = [(1, 0.9, True), (2, 0.8, False), (3, 0.7, True), (4, 0.1, False)]
    scored_df = create_small_dataframe(
        spark, rows, "customer_id bigint, score double, is_positive boolean"
    )
    metrics = evaluation.GroupedThresholdMetrics(scored_df)
    assert metrics.roc_auc().first() == (2, 2, 0.75)
    assert metrics.average_precision().first() == (4, 0.5, pytest.approx(5 / 6))
    assert evaluation.compute_precision_recall(scored_df).first() == (
        2,
        1,
        0,
        1,
        2 / 3,
        1,
    )
    assert evaluation.RankingMetrics(scored_df).top_decile_precision().first() == (
        4,
        1,
        1,
        1,
    )
    assert evaluation.compute_brier_score(scored_df).first() == (
        4,
        pytest.approx(0.1875),
    )
    pr_points = {
        (None, 0, 1, 0),
        (0.9, 1, 1, 0.5),
        (0.8, 2, 0.5, 0.5),
        (0.7, 3, 2 / 3, 1),
        (0.1, 4, 0.5, 1),
    }
    assert set(metrics.pr_curve().drop("base_rate").collect()) == pr_points
    assert metrics.calibration_table().collect() == [
        (1, 1, 0.1, 0),
        (4, 1, 0.7, 1),
        (7, 1, 0.8, 0),
        (10, 1, 0.9, 1),
    ]
    gains_df = (
        evaluation.RankingMetrics(scored_df)
        .lift_gains()
        .select("decile", "cum_population", "cum_gains", "lift")
    )
    assert gains_df.collect() == [
        (1, 0.25, 0.5, 2),
        (4, 0.5, 0.5, 1),
        (7, 0.75, 1, 4 / 3),
        (10, 1, 1, 1),
    ]

    for class_filter, expected_lift_rows in [
        ("is_positive", 2),
        ("NOT is_positive", 0),
    ]:
        single_class = evaluation.GroupedThresholdMetrics(scored_df.where(class_filter))
        assert single_class.roc_auc().first().auc_roc is None
        for curve_df in (
            single_class.roc_curve(),
            single_class.pr_curve(),
            single_class.roc_by_percent(),
        ):
            assert curve_df.collect() == []
        assert (
            len(
                evaluation.RankingMetrics(scored_df.where(class_filter))
                .lift_gains()
                .collect()
            )
            == expected_lift_rows
        )
