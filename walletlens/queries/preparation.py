"""Queries that clean the raw inputs and enrich transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import cleaning, enrichment
from walletlens.plans import stages
from walletlens.plans.study import WalletStudy
from walletlens.queries.context import create_release, load_study
from walletlens.sources.inputs import InputPaths, read_inputs


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid transactions with parsed dates, signed amounts and fiscal periods."""
    return load_study(spark, data_dir).clean


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed customer records with one row per cardholder."""
    return load_study(spark, data_dir).cardholders


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean transaction count and the fiscal month, year and quarter for each transaction date."""
    daily_counts = (
        load_study(spark, data_dir)
        .clean.groupBy("transaction_date")
        .count()
        .withColumnRenamed("count", "row_count")
    )
    return cleaning.add_fiscal_calendar(daily_counts, "transaction_date")


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and enrich transactions; publish them with eligible rows, quarantine tables and drop counts."""
    study = WalletStudy(
        read_inputs(spark, InputPaths.in_folder(data_dir)), detailed=True
    )
    with create_release(spark) as release:
        return stages.write_prepared(study, release)["cleaned_transactions"]


def active_period_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched transactions made while the card was open. All metrics are based on these eligible rows."""
    study = WalletStudy(
        read_inputs(spark, InputPaths.in_folder(data_dir)), detailed=True, audited=False
    )
    return enrichment.prepare_transactions(*study.single_pass()).filter(
        enrichment.IS_ELIGIBLE_COLUMN
    )
