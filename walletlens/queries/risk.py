"""Decline risk queries: training data, logistic and boosted models, evaluation, scores and risk drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.models.encoding import fit_encoding
from walletlens.operators import risk, sampling
from walletlens.plans import stages
from walletlens.plans.backtest import write_backtest
from walletlens.plans.decline import HoldoutExperiment, RiskModel
from walletlens.plans.scoring import run_scoring
from walletlens.plans.segmentation import Segmentation
from walletlens.queries.context import (
    create_output_dir,
    create_release,
    load_playbook,
    load_study,
)
from walletlens.session import run_in_parallel
from walletlens.settings import CATEGORICAL_FEATURES, DEFAULT_SETTINGS
from walletlens.sources.inputs import InputPaths
from walletlens.sources.releases import publish_release


def decline_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled customers with the 19 raw features used to train the decline models."""
    return risk.build_decline_training_set(load_study(spark, data_dir).features)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign 20% of labelled customers to the holdout set, stratified by class."""
    labels_df = decline_training_set(spark, data_dir).select(
        "customer_id", risk.LABEL_COLUMN
    )
    return sampling.stratified_split(
        labels_df, risk.LABEL_COLUMN, DEFAULT_SETTINGS.holdout, DEFAULT_SETTINGS.seed
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled numeric and one-hot encoded categorical features in long format."""
    training_df = decline_training_set(spark, data_dir)
    encoding = fit_encoding(
        training_df, DEFAULT_SETTINGS.numeric_features, CATEGORICAL_FEATURES
    )
    return encoding.long_form(training_df, "customer_id")


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score decline risk with a class-balanced, regularised logistic regression fitted on the training split."""
    return _build_holdout_experiment(spark, data_dir).logistic_scores()


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed logistic regression coefficients, ranked by descending magnitude."""
    return _build_holdout_experiment(spark, data_dir).logistic_coefficients()


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score decline risk with 300 gradient-boosted trees fitted on the training split."""
    return _build_holdout_experiment(spark, data_dir).boosted_scores()


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boosted model's holdout predictions with observed decline rates in ten bins."""
    return _build_holdout_experiment(spark, data_dir).calibration()


def decline_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish holdout metrics for both models, along with coefficients and calibration."""
    with create_release(spark) as release:
        return stages.write_model_quality(
            _build_holdout_experiment(spark, data_dir), release
        )["decline_model_metrics"]


def decline_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's score and top three risk drivers for each labelled customer."""
    return _build_final_model(spark, data_dir).scores()


def shap_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each customer's decline risk into additive per-feature SHAP contributions."""
    return _build_final_model(spark, data_dir).contributions()


def driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important decline risk features across all scored customers."""
    return _build_final_model(spark, data_dir).importance()


def driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direction of each feature's effect on decline risk, from low to high feature values."""
    return _build_final_model(spark, data_dir).effects()


def segment_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final customer table with each cardholder's segment, risk score and top three risk drivers."""
    features_df = load_study(spark, data_dir).features
    with create_release(spark) as release:
        return stages.write_segment_and_risk(
            Segmentation(features_df), RiskModel(features_df), release
        )["segment_and_risk"]


def retention_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top risk decile of scored customers for outreach, with segment, top risk driver and offer."""
    return risk.build_retention_target_list(
        *_build_segments_and_scores(spark, data_dir), load_playbook(spark, data_dir)
    )


def segment_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean risk, expected number of declining customers and focal-card spend at risk per segment."""
    return risk.summarize_segment_risk(*_build_segments_and_scores(spark, data_dir))


def score_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the models using data from before the latest year, then score all customers."""
    historical_features_df = load_study(spark, data_dir).before_latest("year").features
    models_dir = create_output_dir(spark)
    with publish_release(spark, models_dir) as release:
        stages.write_segment_and_risk(
            Segmentation(historical_features_df),
            RiskModel(historical_features_df),
            release,
        )
    return run_scoring(
        spark,
        models_dir,
        InputPaths.in_folder(data_dir),
        create_output_dir(spark),
        "parquet",
    )


def decline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a backtest of decline risk as of the last fiscal year end against later share-of-wallet declines."""
    with create_release(spark) as release:
        return write_backtest(load_study(spark, data_dir), release)["decline_backtest"]


def _build_segments_and_scores(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    features_df = load_study(spark, data_dir).features
    return run_in_parallel(
        spark,
        lambda: Segmentation(features_df).segmented,
        lambda: RiskModel(features_df).scores(),
    )


def _build_holdout_experiment(spark: SparkSession, data_dir: str) -> HoldoutExperiment:
    return HoldoutExperiment(load_study(spark, data_dir).features)


def _build_final_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return RiskModel(load_study(spark, data_dir).features)
