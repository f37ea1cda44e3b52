"""Build the feature table from raw inputs, computing each shared step at most once."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame

from walletlens.functions.dates import date_literal
from walletlens.operators import cleaning, features, shares
from walletlens.operators.enrichment import (
    CARD_COLUMNS,
    IS_ELIGIBLE_COLUMN,
    IS_FOCAL_COLUMN,
    StudyPeriod,
    enrich_transactions,
    find_study_period,
    estimate_tail_cutoff_dates,
)
from walletlens.operators.joins import join_dimension, measure_size_bytes
from walletlens.operators.lookups import Lookups
from walletlens.session import run_in_parallel, is_large
from walletlens.settings import DEFAULT_SETTINGS, Settings
from walletlens.sources.inputs import Inputs
from walletlens.sources.scratch import checkpoint, stage_as_parquet

_ANALYSIS_COLUMNS = [
    *CARD_COLUMNS,
    "transaction_id",
    "transaction_date",
    "number_of_transactions",
    "net_amount",
    "category",
    "payment_method",
    "payment_slug",
    IS_FOCAL_COLUMN,
    IS_ELIGIBLE_COLUMN,
]


class WalletStudy:
    """Lazily evaluated analysis pipeline for one data delivery.

    By default, transactions are pruned to the columns needed for the metrics. Set ``detailed`` to keep
    all transaction and customer columns for jobs that publish row-level data. If such a job writes no
    quarantine or audit tables, set ``audited=False`` to skip materializing their intermediate data.
    """

    def __init__(
        self,
        inputs: Inputs,
        settings: Settings = DEFAULT_SETTINGS,
        detailed: bool = False,
        audited: bool = True,
    ):
        self.inputs = inputs
        self.settings = settings
        self.detailed = detailed
        self.audited = audited
        self.spark = inputs.spark

    def before_latest(self, unit: Literal["month", "year"]) -> WalletStudy:
        """Return a study of the transactions delivered before the calendar month or year of the latest delivery."""
        transactions_df = self.inputs.transactions
        [cutoff_date] = transactions_df.selectExpr(
            f"trunc(max(delivery_date), '{unit}')"
        ).first()
        history_df = transactions_df.filter(
            f"delivery_date < {date_literal(cutoff_date)}"
        )
        return WalletStudy(
            replace(self.inputs, transactions=history_df),
            self.settings,
            self.detailed,
            self.audited,
        )

    @cached_property
    def feed_rows(self) -> int:
        return self.inputs.transactions.count()

    @property
    def is_large(self) -> bool:
        return is_large(self.spark, self.feed_rows)

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups.of(self.inputs)

    @cached_property
    def cardholders(self) -> DataFrame:
        return checkpoint(cleaning.clean_customers(self.inputs.customers))

    @cached_property
    def ids(self) -> DataFrame:
        """One row per transaction ID. Detailed, audited studies materialize it for the quarantine and audit to reuse."""
        id_summary_df = cleaning.summarize_transaction_ids(
            self.inputs.transactions, self.lookups
        )
        return (
            stage_as_parquet(id_summary_df)
            if self.detailed and self.audited
            else id_summary_df
        )

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_transactions(self.ids, self.settings)

    def quarantined_transactions(self) -> DataFrame:
        return cleaning.quarantine_transactions(
            self.inputs.transactions, self.ids, self.lookups
        )

    def enrich(
        self, clean_df: DataFrame, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Enrich clean transactions. Skewed customer keys are detected in ``key_source`` (default: ``clean_df``)."""
        cardholders_df = self.cardholders.select(self._customer_columns)
        join_options = {"size_bound": self._customer_bytes, "key_source": key_source}
        return enrich_transactions(
            clean_df, self.lookups, cardholders_df, self.settings, **join_options
        )

    def flag_cardholders(self, df: DataFrame) -> DataFrame:
        """Add ``is_cardholder``: true if ``customer_id`` matches a cardholder, otherwise null."""
        cardholder_flags_df = self.cardholders.selectExpr(
            "customer_id", "true AS is_cardholder"
        )
        return join_dimension(
            df,
            cardholder_flags_df,
            "customer_id",
            "left",
            size_bound=self._customer_bytes,
        )

    @cached_property
    def enriched(self) -> DataFrame:
        """Cleaned and enriched cardholder transactions, left unmaterialized for single-pass consumers."""
        clean_df, *_ = run_in_parallel(
            self.spark,
            lambda: self.clean,
            lambda: self._customer_bytes,
            lambda: self.cardholders,
        )
        return cleaning.recompute_derived_columns(
            self.enrich(clean_df, key_source=self.inputs.transactions), self.settings
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """Enriched transactions, materialized once for consumers that scan them several times."""
        return stage_as_parquet(
            self.enriched if self.detailed else self.enriched.select(_ANALYSIS_COLUMNS)
        )

    @cached_property
    def period(self) -> StudyPeriod:
        return StudyPeriod.of(self.ledger)

    def single_pass(self) -> tuple[DataFrame, StudyPeriod]:
        """Return the enriched transactions and study period for a single-pass consumer.

        Avoids materializing a large feed just to determine its period, but reuses the ledger if already materialized.
        """
        if "ledger" in vars(self) or not self.is_large:
            return self.ledger, self.period
        cutoff_dates = estimate_tail_cutoff_dates(
            self.inputs.transactions, self.feed_rows
        )
        return self.enriched, find_study_period(
            self.clean, self.cardholders, *cutoff_dates
        )

    @cached_property
    def features(self) -> DataFrame:
        """The customer feature table. Detailed studies materialize the ledger first, as other tables also read it."""
        transactions_df, period = (
            (self.ledger, self.period) if self.detailed else self.single_pass()
        )
        return stage_as_parquet(
            features.customer_features(
                self.cardholders, transactions_df, period, self.settings
            )
        )

    def monthly_ledger(self) -> tuple[DataFrame, StudyPeriod]:
        return shares.monthly_ledger(self.enriched, key_source=self.inputs.transactions)

    def trends(self) -> DataFrame:
        transactions_df, period = self.single_pass()
        return features.build_features(
            self.cardholders,
            transactions_df,
            features.build_trend_block(period, self.settings),
        )

    def share_tables(self) -> dict[str, DataFrame]:
        return {
            "lifetime_sow": shares.lifetime_sow(self.ledger, self.period),
            "half_window_sow": shares.half_window_sow(self.ledger, self.period),
            "monthly_sow": shares.monthly_sow(self.ledger, self.period, self.settings),
            "quarterly_sow": shares.quarterly_sow(
                self.ledger, self.period, self.settings
            ),
        }

    @property
    def _customer_columns(self) -> list[str]:
        return self.inputs.customers.columns if self.detailed else CARD_COLUMNS

    @cached_property
    def _customer_bytes(self) -> int:
        """Raw customer data size in bytes. Cleaning only removes rows, so this is an upper bound for ``cardholders``."""
        return measure_size_bytes(self.inputs.customers.select(self._customer_columns))
