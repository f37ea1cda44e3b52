"""Portfolio-level queries for share-of-wallet trends and customer review lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import portfolio, rivals
from walletlens.queries.context import create_release, load_study
from walletlens.session import run_in_parallel
from walletlens.settings import DEFAULT_SETTINGS


def portfolio_monthly_sow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return focal card spend, total spend, share of wallet and active cardholder counts by month."""
    return portfolio.compute_portfolio_monthly_sow(
        *load_study(spark, data_dir).monthly_ledger()
    )


def cohort_sow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return share of wallet by card-opening cohort and card age."""
    return portfolio.compute_cohort_sow(*load_study(spark, data_dir).monthly_ledger())


def payment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's change in spend share between half-windows, grouped by trend status."""
    study = load_study(spark, data_dir)
    return portfolio.compute_payment_drift(study.ledger, study.period)


def return_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cardholders for service review whose returns fully offset their spend or distort their share of wallet."""
    return portfolio.build_return_review_list(load_study(spark, data_dir).enriched)


def approx_method_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct cardholder count per payment method and month."""
    return portfolio.estimate_method_reach(load_study(spark, data_dir).enriched)


def sow_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empirical CDF of share of wallet for Prime and non-Prime cardholders."""
    study = load_study(spark, data_dir)
    return portfolio.compute_sow_ecdf(study.cardholders, study.enriched)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between numeric model features to help identify redundant ones."""
    return portfolio.compute_feature_correlation(
        load_study(spark, data_dir).features, DEFAULT_SETTINGS.numeric_features
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of net spend, tenure and recency across all cardholders."""
    return portfolio.compute_feature_histograms(load_study(spark, data_dir).features)


def refresh_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cardholders whose trend status changed after loading the latest month's deliveries."""
    study = load_study(spark, data_dir)
    return portfolio.find_trend_changes(
        *run_in_parallel(
            spark, lambda: study.before_latest("month").trends(), study.trends
        )
    )


def method_share_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's spend share, share change and trend for every payment method in the data."""
    study = load_study(spark, data_dir)
    slugs = rivals.get_method_slugs(study.ledger)
    with create_release(spark) as release:
        trends = release.write(
            "method_share_trends",
            rivals.compute_method_share_trends(study.ledger, slugs, study.period),
        )
        release.write("payment_shares", rivals.pivot_method_shares(trends, slugs))
    return trends


def recapture_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open card's top category by off-card spend and that category's top competing payment method."""
    study = load_study(spark, data_dir)
    return rivals.find_recapture_opportunities(study.ledger, study.period)
