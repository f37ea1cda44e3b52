"""Customer share-of-wallet queries at lifetime, half-window, monthly and fiscal-quarter grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.sql import as_select_exprs
from walletlens.operators import shares
from walletlens.plans import stages
from walletlens.queries.context import create_release, load_study


def observed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range in which each customer's card was both active and observed."""
    return shares.compute_observed_windows(load_study(spark, data_dir).enriched)


def month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and calendar month overlapping their observed window, with fiscal periods."""
    monthly_ledger_df, period = load_study(spark, data_dir).monthly_ledger()
    return shares.build_month_panel(monthly_ledger_df, period).selectExpr(
        *as_select_exprs(shares.build_month_columns(period))
    )


def summarize_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and focal-card net spend by category and fiscal month."""
    return shares.summarize_spend(
        load_study(spark, data_dir).enriched,
        ["category", "fiscal_year", "fiscal_month"],
    )


def lifetime_sow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the focal card's share of each customer's net spend while the card was active."""
    return shares.lifetime_sow(load_study(spark, data_dir).enriched)


def half_window_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and share of wallet for each half of the observed window, as two rows per customer."""
    return shares.compute_half_window_spend(*load_study(spark, data_dir).single_pass())


def half_window_sow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute share of wallet for both halves of each customer's observed window, and the change between them."""
    return shares.half_window_sow(*load_study(spark, data_dir).single_pass())


def monthly_sow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free customer-month panel of spend and share of wallet on the fiscal calendar."""
    return shares.monthly_sow(*load_study(spark, data_dir).monthly_ledger())


def quarterly_sow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and share of wallet for each fiscal quarter overlapping a customer's observed window."""
    return shares.quarterly_sow(*load_study(spark, data_dir).monthly_ledger())


def share_tables_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four share tables as CSV and return reconciliation totals computed from the written files."""
    study = load_study(spark, data_dir)
    with create_release(spark, "csv", gzip=study.is_large) as release:
        return stages.compute_share_totals(stages.write_share_tables(study, release))
