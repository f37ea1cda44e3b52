"""Queries that run each incremental job over all transaction files and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.queries.context import create_output_dir, load_study
from walletlens.sources.inputs import InputPaths
from walletlens.streaming.deliveries import TransactionStore
from walletlens.streaming.jobs import read_transaction_stream, create_stream_job


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and deduplicate streaming transactions, quarantining invalid rows."""
    return _run_stream_to_completion("clean_transactions", spark, data_dir)


def stream_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate transaction IDs in the stream and classify them as exact duplicates or conflicts."""
    return _run_stream_to_completion("duplicate_ids", spark, data_dir)


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track data quality per daily delivery: invalid rows, rows with no matching cardholder, and late rows."""
    return _run_stream_to_completion("delivery_quality", spark, data_dir)


def stream_monthly_sow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each cardholder's monthly spend and share of wallet, including late-arriving rows."""
    return _run_stream_to_completion("monthly_sow", spark, data_dir)


def stream_wallet_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-cardholder state: purchase count, lifetime share of wallet and last focal card transaction date."""
    return _run_stream_to_completion("wallet_state", spark, data_dir)


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge yearly batches into the clean table, deduplicating resent rows and removing IDs with conflicting rows."""
    study = load_study(spark, data_dir)
    store = TransactionStore(spark, create_output_dir(spark), study.lookups)
    store.merge_by_year(study.inputs.transactions)
    return store.clean()


def _run_stream_to_completion(
    table_name: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    transaction_stream = read_transaction_stream(
        spark, InputPaths.in_folder(data_dir).transactions
    )
    job = create_stream_job(
        table_name,
        transaction_stream,
        load_study(spark, data_dir),
        create_output_dir(spark),
    )
    job.catch_up()
    return job.current()
