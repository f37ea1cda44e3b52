"""Validate the decline models against their objectives, a reference fit and brute-force Shapley values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.comparing import assert_same_table, index_by_customer, run_sql
from walletlens.errors import DataQualityError
from walletlens.models.boosting import fit_boosted_trees
from walletlens.models.encoding import fit_encoding
from walletlens.models.passes import as_vectors, sum_batches
from walletlens.operators import risk, segments
from walletlens.plans.decline import HoldoutExperiment, RiskModel, RiskScorer, Training
from walletlens.plans.segmentation import Segmentation
from walletlens.queries.context import load_playbook, load_study
from walletlens.queries.risk_sql import ENCODE_FEATURES
from walletlens.settings import DEFAULT_SETTINGS, BoostingSettings, Settings


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return load_study(spark, medium_dir).features


@pytest.fixture(scope="module")
def experiment(features):
    return HoldoutExperiment(features)


@pytest.fixture(scope="module")
def final_model(features):
    return RiskModel(features)


@pytest.fixture(scope="module")
def labelled(experiment):
    return index_by_customer(experiment.split)


@pytest.fixture(scope="module")
def matrix(labelled) -> pd.DataFrame:
    """Build the reference feature matrix in pandas, fitting the encoding on training rows only."""
    is_train = labelled.data_split == "train"
    numeric = labelled[DEFAULT_SETTINGS.numeric_features]
    scaled = (
        (numeric - numeric[is_train].mean()) / numeric[is_train].std(ddof=0)
    ).fillna(0)
    one_hot = pd.get_dummies(
        labelled[["gender", "membership_type"]].fillna("nan"),
        prefix_sep="=",
        dtype=float,
    )
    return scaled.join(one_hot.loc[:, one_hot[is_train].any()])


def make_synthetic_features(spark, num_rows: int):
    """Generate labels and five features: two interacting, one low-cardinality, one noise and one constant."""
    rng = np.random.default_rng(3)
    values = np.column_stack(
        [
            rng.normal(size=(num_rows, 3)),
            rng.integers(3, size=num_rows),
            np.ones(num_rows),
        ]
    )
    labels = (
        values[:, 0] * values[:, 1] + values[:, 3] + rng.normal(size=num_rows) > 1
    ).astype(int)
    table = pa.table(
        {
            "customer_id": np.arange(num_rows),
            "label": labels,
            "features": as_vectors(values),
        }
    )
    return spark.createDataFrame(table), values, labels


def test_encoding_transforms_unseen_rows(spark):
    train_df = spark.sql(
        "VALUES (1D, 5D, 'a'), (3D, 5D, NULL), (NULL, 5D, 'a ') AS t (size, flat, kind)"
    )
    encoding = fit_encoding(train_df, ["size", "flat"], ["kind"])
    assert encoding.names == ["size", "flat", "kind=a", "kind=a ", "kind=nan"]
    unseen_df = spark.sql(
        "VALUES (5D, 9D, 'A'), (NULL, NULL, NULL) AS t (size, flat, kind)"
    )
    assert encoding.encode(unseen_df).collect() == [([3, 0], [-1]), ([0, 0], [4])]
    assert [row.feature_value for row in encoding.long_form(unseen_df).collect()] == [
        3,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_logistic_model_minimises_objective(experiment, labelled, matrix):
    ranked = experiment.logistic_coefficients().toPandas()
    assert list(ranked.magnitude_rank) == list(range(1, matrix.shape[1] + 1))
    assert ranked.coefficient.abs().is_monotonic_decreasing

    coefficients = ranked.set_index("feature_name").coefficient[matrix.columns]
    scores = index_by_customer(experiment.logistic_scores()).logistic_score
    intercept = np.median(np.log(scores / (1 - scores)) - matrix @ coefficients)
    np.testing.assert_allclose(
        scores, 1 / (1 + np.exp(-intercept - matrix @ coefficients)), rtol=1e-9
    )

    labels = labelled.is_declining[labelled.data_split == "train"]
    design = np.column_stack([matrix.loc[labels.index], np.ones(len(labels))])
    loss, min_loss = brute_force.logistic_objectives(
        design, labels.to_numpy(), np.append(coefficients, intercept)
    )
    assert min_loss <= loss <= 1.0001 * min_loss


def test_high_cardinality_feature_is_encoded_fitted_and_explained(spark):
    numeric_exprs = [
        f"double(pmod(xxhash64(id, '{name}'), 50)) AS {name}"
        for name in DEFAULT_SETTINGS.numeric_features
    ]
    labelled = spark.range(16_000).selectExpr(
        "id AS customer_id",
        "'Stable' AS trend_status",
        "bigint(id % 4 = 0) AS is_declining",
        *numeric_exprs,
        "'Female' AS gender",
        "if(id % 4 = 0, 'trial', concat('note ', id)) AS membership_type",
    )
    training = Training(labelled, Settings(boosting=BoostingSettings(trees=10)))
    assert len(training.encoding.names) == 17 + 1 + 12_001
    assert (
        training.logistic_model.ranked_coefficients(training.encoding.names)[0][0]
        == "membership_type=trial"
    )
    scores = index_by_customer(
        RiskScorer(training.encoding, training.forest).scores(labelled)
    )
    assert set(scores.top_shap_driver_1) == {"membership_type=trial"}
    assert ((scores.decline_risk_score > 0.25) == scores.is_declining).all()


def test_boosted_trees_holdout_auc_is_comparable_to_reference(
    experiment, labelled, matrix
):
    labels = labelled.is_declining.to_numpy()
    is_test = (labelled.data_split == "test").to_numpy()
    reference = brute_force.boosted_log_odds(matrix.to_numpy(), labels, ~is_test)
    scores = index_by_customer(experiment.boosted_scores()).gbt_score.to_numpy()
    assert (
        brute_force.auc(labels[is_test], scores[is_test])
        >= brute_force.auc(labels[is_test], reference[is_test]) - 0.02
    )


def test_final_model_training_fit_is_comparable_to_reference(
    final_model, labelled, matrix
):
    labels = labelled.is_declining.to_numpy()
    reference = brute_force.boosted_log_odds(
        matrix.to_numpy(), labels, np.ones(len(labels), bool)
    )
    scores = index_by_customer(final_model.scores()).decline_risk_score
    assert brute_force.auc(labels, scores) >= brute_force.auc(labels, reference) - 0.03
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_each_tree_takes_newton_step_on_residuals(spark):
    df, values, labels = make_synthetic_features(spark, 600)
    settings = BoostingSettings(trees=12, depth=3, row_fraction=1.0, trees_per_pass=5)
    forest = fit_boosted_trees(df, "label", 600, labels.sum(), settings, seed=1)
    for tree in range(settings.trees):
        predicted = 1 / (1 + np.exp(-forest.log_odds(values.T, tree)))
        leaves = forest.positions(values.T, tree, settings.depth)
        gradient, hessian = (
            np.bincount(leaves, w, 8)
            for w in (predicted - labels, predicted * (1 - predicted))
        )
        np.testing.assert_allclose(
            forest.value[tree], -0.05 * gradient / (hessian + 1), rtol=0.05, atol=1e-4
        )
        np.testing.assert_array_equal(
            forest.rows[tree], np.bincount(leaves, minlength=8)
        )


def test_boosted_model_is_independent_of_holdout_rows_and_partitioning(
    spark, experiment, features
):
    test_ids = experiment.split.where("data_split = 'test'").select("customer_id")
    overrides = {"age": features.frequency, "gender": features.trend_status}
    corrupted_df = features.join(test_ids, "customer_id").withColumns(overrides)
    rerun = HoldoutExperiment(
        features.join(test_ids, "customer_id", "anti")
        .union(corrupted_df)
        .repartition(5)
        .checkpoint()
    )
    assert_same_table(
        *(
            run.boosted_scores().where("data_split = 'train'")
            for run in (rerun, experiment)
        )
    )


def test_boosted_model_is_independent_of_task_count(spark, monkeypatch):
    df, _, labels = make_synthetic_features(spark, 600)
    fit_args = (df, "label", 600, labels.sum(), BoostingSettings(trees=20), 1)
    single_task_model = fit_boosted_trees(*fit_args)
    monkeypatch.setattr("walletlens.models.passes._MIN_ROWS_PER_TASK", 100)
    np.testing.assert_equal(vars(fit_boosted_trees(*fit_args)), vars(single_task_model))


def test_caching_log_odds_limits_rescoring_without_changing_model(spark, monkeypatch):
    df, _, labels = make_synthetic_features(spark, 600)
    fit_args = (
        df,
        "label",
        600,
        labels.sum(),
        BoostingSettings(trees=10, depth=1, trees_per_pass=2),
        1,
    )
    uncached_model = fit_boosted_trees(*fit_args)
    rescored_tree_counts = []

    def spy_sum_batches(blocks, summarize):
        rescored_tree_counts.append(len(summarize.__self__.newer_trees))
        return sum_batches(blocks, summarize)

    monkeypatch.setattr("walletlens.models.boosting._PASSES_PER_STORED_LOG_ODDS", 2)
    monkeypatch.setattr("walletlens.models.boosting.sum_batches", spy_sum_batches)
    np.testing.assert_equal(vars(fit_boosted_trees(*fit_args)), vars(uncached_model))
    assert max(rescored_tree_counts) == 2


def test_contributions_sum_to_log_odds_and_rank_risk_drivers(final_model):
    contributions = index_by_customer(final_model.contributions())
    scores = index_by_customer(final_model.scores())
    wide = contributions.pivot(columns="feature_name", values="contribution")
    [base_log_odds] = contributions.base_log_odds.unique()
    log_odds = np.log(scores.decline_risk_score / (1 - scores.decline_risk_score))
    np.testing.assert_allclose(
        base_log_odds + wide.sum(axis=1, skipna=False), log_odds, atol=1e-9
    )

    driver_order = np.argsort(-wide.abs().to_numpy(), axis=1, kind="stable")
    for rank in range(3):
        assert list(scores[f"top_shap_driver_{rank + 1}"]) == list(
            wide.columns[driver_order[:, rank]]
        )
        assert list(scores[f"top_shap_impact_{rank + 1}"]) == list(
            wide.values[range(len(wide)), driver_order[:, rank]]
        )

    expected = wide.abs().mean().sort_values(ascending=False, kind="stable")[:15]
    importance = final_model.importance().orderBy("importance_rank").toPandas()
    assert list(importance.feature_name) == list(expected.index)
    np.testing.assert_allclose(importance.mean_abs_contribution, expected)


def test_effects_aggregate_contributions_by_encoded_value_band(final_model, medium_dir):
    contributions = (
        final_model.contributions()
        .toPandas()
        .merge(run_sql(ENCODE_FEATURES, medium_dir).to_pandas())
    )
    contributions["value_band"] = (
        np.floor(2 * contributions.feature_value + 0.5) / 2
    ).clip(-3, 3)
    expected = contributions.groupby(["feature_name", "value_band"]).contribution.agg(
        ["size", "mean", "min", "max"]
    )
    effects = (
        final_model.effects()
        .toPandas()
        .set_index(["feature_name", "value_band"])
        .sort_index()
    )
    assert list(effects.index) == list(expected.index)
    np.testing.assert_allclose(effects, expected, atol=1e-12)


def test_risk_is_aggregated_by_segment(spark):
    segmented_df = spark.sql("""
        VALUES (1, 'Loyal', 100D, 0.5D), (2, 'Loyal', 400D, 1D), (3, 'Loyal', 50D, 2D), (4, 'Dormant', 0D, NULL)
        AS customers (customer_id, cluster_segment, monetary, sow_lifetime)
    """)
    scores_df = spark.sql(
        "VALUES (1, 0.5D), (2, 0.25D) AS scores (customer_id, decline_risk_score)"
    )
    summary = sorted(risk.summarize_segment_risk(segmented_df, scores_df).collect())
    assert summary == [("Dormant", 1, 0, None, 0, 0), ("Loyal", 3, 2, 0.375, 0.75, 125)]


def test_metrics_match_values_recomputed_from_scores(experiment, labelled):
    metrics = experiment.metrics().first().asDict()
    test_size = math.ceil(len(labelled) / 5)
    expected = {
        "train_rows": len(labelled) - test_size,
        "test_rows": test_size,
        "declining_rows": labelled.is_declining.sum(),
        "non_declining_rows": (labelled.is_declining == 0).sum(),
        "test_top_decile_customers": math.ceil(test_size / 10),
    }
    for model, scores_df in {
        "logistic": experiment.logistic_scores(),
        "gbt": experiment.boosted_scores(),
    }.items():
        rows = index_by_customer(scores_df.where("data_split = 'test'"))
        label, score = rows.is_declining, rows[f"{model}_score"]
        expected |= {
            f"{model}_auc_roc": brute_force.auc(label, score),
            f"{model}_average_precision": np.mean(
                [label[score >= cutoff].mean() for cutoff in score[label == 1]]
            ),
            f"{model}_top_decile_precision": label[
                score.nlargest(math.ceil(test_size / 10)).index
            ].mean(),
            f"{model}_precision_at_0_5": label[score >= 0.5].mean(),
            f"{model}_recall_at_0_5": (score[label == 1] >= 0.5).mean(),
            f"{model}_brier_score": ((score - label) ** 2).mean(),
        }
    assert len(metrics) == 14 and metrics == pytest.approx(
        {name: expected[name] for name in metrics}
    )
    assert sum(row.customers for row in experiment.calibration().collect()) == test_size


def test_retention_target_list_contains_top_risk_decile(
    spark, medium_dir, features, final_model
):
    segmentation = Segmentation(features)
    playbook = load_playbook(spark, medium_dir)
    combined = index_by_customer(
        risk.segment_and_risk(segmentation.customer_segments(), final_model.scores())
    )
    base = index_by_customer(features)
    assert combined.decline_risk_score.isna().equals(
        base.trend_status == "Undetermined"
    )

    offers = (
        segments.segment_strategy(segmentation.profiles(), playbook)
        .toPandas()
        .set_index("cluster_segment")
    )
    top_decile = combined.nlargest(
        math.ceil(combined.decline_risk_score.count() / 10), "decline_risk_score"
    )
    expected = (
        top_decile.join(base[["monetary", "sow_lifetime"]])
        .join(offers, on="cluster_segment")
        .reset_index()
    )
    targets = risk.build_retention_target_list(
        segmentation.segmented, final_model.scores(), playbook
    ).orderBy("risk_rank")
    pd.testing.assert_frame_equal(
        targets.toPandas(),
        expected.assign(risk_rank=expected.index + 1)[targets.columns],
    )

    with pytest.raises(DataQualityError, match="Repeated customer_id"):
        risk.segment_and_risk(
            segmentation.customer_segments(),
            final_model.scores().union(final_model.scores()),
        )


@pytest.mark.parametrize(
    "kept", ["trend_status = 'Declining'", "trend_status = 'Undetermined'"]
)
def test_training_is_skipped_without_both_classes(features, kept):
    filtered_df = features.where(kept)
    experiment = HoldoutExperiment(filtered_df)
    model = RiskModel(filtered_df)
    num_customers = risk.build_decline_training_set(filtered_df).count()
    for scores_df in (
        experiment.logistic_scores(),
        experiment.boosted_scores(),
        model.scores(),
    ):
        assert [set(row[3:]) for row in scores_df.collect()] == [{None}] * num_customers
    assert (
        experiment.logistic_coefficients().isEmpty()
        and experiment.calibration().isEmpty()
    )
    assert (
        model.contributions().isEmpty()
        and model.importance().isEmpty()
        and model.effects().isEmpty()
    )
    metrics = experiment.metrics().first()
    assert (
        set(metrics[4:13]) == {None}
        and metrics.declining_rows == num_customers
        and metrics.test_top_decile_customers >= 1
    )
