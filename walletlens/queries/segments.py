"""Behavioural segmentation queries: populations, feature preprocessing, clustering and segment offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import segments
from walletlens.operators.features import build_features, build_status_block
from walletlens.plans import stages
from walletlens.plans.segmentation import Segmentation
from walletlens.queries.context import create_release, load_playbook, load_study


def segment_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cardholder as dormant, return-heavy or measurable. Only measurable ones are clustered."""
    study = load_study(spark, data_dir)
    population_df = segments.segment_population(
        build_features(study.cardholders, study.enriched, build_status_block())
    )
    return population_df.select("customer_id", "segment_population", "rule_segment")


def population_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 17 segment measures for each of the three populations."""
    population_df = segments.segment_population(load_study(spark, data_dir).features)
    return segments.segment_profiles(population_df, by="segment_population")


def log_winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize the 13 clustering features after log-transforming the long-tailed ones."""
    return _build_segmentation(spark, data_dir).clipped_features()


def approx_winsor_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the winsorization limits of the clustering features in a single pass."""
    return _build_segmentation(spark, data_dir).estimated_limits()


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the log-transformed and winsorized clustering features."""
    return _build_segmentation(spark, data_dir).standardized_features()


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each measurable customer to a cluster for k = 4, 5 and 6, using the best of 50 initialisations."""
    return _build_segmentation(spark, data_dir).sweep()


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia and silhouette score for each candidate k, and indicate which was selected."""
    return _build_segmentation(spark, data_dir).k_selection()


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's feature means and the business name derived from them."""
    return _build_segmentation(spark, data_dir).named_clusters


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's named segment, and publish the k selection and segment profiles."""
    segmentation = _build_segmentation(spark, data_dir)
    with create_release(spark) as release:
        stages.write_segments(segmentation, release)
    return segmentation.customer_segments()


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each named segment by size, value, share of wallet, decline rate and membership."""
    return _build_segmentation(spark, data_dir).profiles()


def segment_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the strategy table with each segment's profile, narrative, offer and objective."""
    profiles_df = segment_profiles(spark, data_dir)
    with create_release(spark) as release:
        return stages.write_strategy(
            profiles_df, load_playbook(spark, data_dir), release
        )["segment_strategy"]


def segment_spend_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each segment's net spend by payment method and category group."""
    study = load_study(spark, data_dir)
    return segments.compute_segment_spend_mix(
        study.ledger, Segmentation(study.features).segmented
    )


def _build_segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    return Segmentation(load_study(spark, data_dir).features)
