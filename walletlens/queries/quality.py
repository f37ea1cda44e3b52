"""Data quality checks on input keys, amounts, codes, dates, counts and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import cleaning, validation
from walletlens.queries.context import create_release, load_study
from walletlens.sources.inputs import open_inputs


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all twelve input checks, reporting each one's failing row count and whether it passes in strict mode."""
    study = load_study(spark, data_dir)
    return validation.validation_gate(study.inputs, study.lookups)


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions that fail validation, with all rejection reasons, so they can be corrected upstream."""
    study = load_study(spark, data_dir)
    with create_release(spark) as release:
        return release.write(
            "quarantined_transactions", study.quarantined_transactions()
        )


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer rows excluded from the cardholder table, with all rejection reasons."""
    return cleaning.get_quarantined_customers(open_inputs(spark, data_dir).customers)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate primary keys in the customer table and both lookup tables."""
    return validation.check_primary_keys(open_inputs(spark, data_dir))


def check_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction IDs, distinguishing exact duplicates from conflicting rows."""
    return validation.check_duplicate_transactions(
        open_inputs(spark, data_dir).transactions
    )


def check_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw transactions whose amount is null, zero or negative."""
    return validation.check_positive_amount(open_inputs(spark, data_dir).transactions)


def check_conditional_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw transactions that have a null purchase count and are not returns."""
    return validation.check_conditional_null(open_inputs(spark, data_dir).transactions)


def check_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category and payment codes that appear in transactions but not in the lookup tables."""
    study = load_study(spark, data_dir)
    return validation.check_orphan_codes(study.inputs.transactions, study.lookups)


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values in the three date columns that are not valid dates in the expected format."""
    return validation.check_dates(open_inputs(spark, data_dir))


def check_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction types other than ``Sale`` and ``Return``."""
    transactions = open_inputs(spark, data_dir).transactions
    return validation.check_allowed_values(
        transactions, "transaction_type", ["Sale", "Return"]
    )


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each enrichment join is many-to-one, and report its fan-out and unmatched row count."""
    return validation.check_join_cardinality(open_inputs(spark, data_dir))


def input_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and distinct value counts for every column of the transaction and customer inputs."""
    return validation.input_missingness(open_inputs(spark, data_dir))
