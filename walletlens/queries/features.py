"""Queries for the customer feature table, its individual feature groups and its reconciliation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import features, history, shares
from walletlens.operators.enrichment import StudyPeriod
from walletlens.plans import stages
from walletlens.queries.context import create_release, load_study


def tenure_and_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's tenure and churn flag (whether the card was closed)."""
    study = load_study(spark, data_dir)
    return features.build_tenure_and_churn_features(
        study.cardholders, StudyPeriod.of(study.enriched)
    )


def recency_frequency_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days since the last transaction, purchase count, net spend and average ticket per cardholder."""
    study = load_study(spark, data_dir)
    return features.build_rfm_features(study.cardholders, study.enriched)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's share of net spend in grocery, electronics and all other categories."""
    study = load_study(spark, data_dir)
    return features.build_features(
        study.cardholders, study.enriched, features.build_category_block()
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's share of net spend by payment method."""
    study = load_study(spark, data_dir)
    return features.build_features(
        study.cardholders, study.enriched, features.build_payment_block()
    )


def trend_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cardholder's share of wallet as declining, stable, improving or undetermined."""
    return load_study(spark, data_dir).trends()


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the 35-column feature table, with one row per cardholder."""
    with create_release(spark) as release:
        return stages.write_features(load_study(spark, data_dir), release)[
            "customer_features"
        ]


def reconcile_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cardholder's monetary value with their lifetime spend; the two must match to the cent."""
    study = load_study(spark, data_dir)
    lifetime_sow = shares.lifetime_sow(study.ledger, study.period)
    return features.reconcile_monetary(study.features, lifetime_sow)


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the feature table's row count equals the number of cardholders."""
    study = load_study(spark, data_dir)
    return features.check_row_count(study.features, study.cardholders)


def feature_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish point-in-time cardholder features and trends for each fiscal quarter end, partitioned by snapshot date."""
    study = load_study(spark, data_dir)
    with create_release(spark) as release:
        snapshots = history.build_feature_history(
            study.cardholders, study.ledger, study.period
        )
        return release.write(
            "feature_history",
            snapshots,
            partition_by="snapshot_date",
            rebalance=not study.is_large,
        )
