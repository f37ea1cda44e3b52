"""Enrich clean transactions with lookup labels and cardholder details, and determine the study period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from walletlens.functions.dates import date_literal, parse_day_first
from walletlens.functions.sql import (
    as_select_exprs,
    as_columns,
    quote_identifier,
    text_literal,
)
from walletlens.operators.joins import join_dimension
from walletlens.operators.lookups import Lookups
from walletlens.settings import DEFAULT_SETTINGS, Settings

CARD_COLUMNS = ["customer_id", "credit_card_open_date", "credit_card_closed_date"]
IS_FOCAL_COLUMN = "is_abc_bank_credit_card"
IS_ELIGIBLE_COLUMN = "is_in_active_card_period"
CARD_IS_OPEN = (
    "{day} BETWEEN credit_card_open_date AND coalesce(credit_card_closed_date, {day})"
)

_TAIL_FRACTION = 0.02
_DATE_SAMPLE_SIZE = 50_000


@dataclass(frozen=True)
class StudyPeriod:
    """The first and last cardholder transaction dates. Both are None if there are no such transactions."""

    start: date | None
    end: date | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        start_column: str = "transaction_date",
        end_column: str = "transaction_date",
    ) -> StudyPeriod:
        return cls(*df.selectExpr(f"min({start_column})", f"max({end_column})").first())

    @property
    def last_day(self) -> str:
        return date_literal(self.end)

    @property
    def card_start(self) -> str:
        """SQL expression for the later of the card's open date and the study start."""
        return f"greatest(credit_card_open_date, {date_literal(self.start)})"

    @property
    def card_end(self) -> str:
        """SQL expression for the earlier of the card's closed date and the study end."""
        return f"least(credit_card_closed_date, {self.last_day})"


def estimate_tail_cutoff_dates(
    transactions: DataFrame, row_count: int
) -> tuple[date | None, date | None]:
    """Estimate the 2nd and 98th percentile dates from a sample of the raw transactions."""
    sampled = transactions.select("transaction_date").sample(
        min(1.0, _DATE_SAMPLE_SIZE / max(row_count, 1)), seed=0
    )
    dates = sampled.selectExpr(f"{parse_day_first('transaction_date')} AS day")
    lower_cutoff, upper_cutoff = dates.selectExpr(
        *(f"percentile_approx(day, {q})" for q in (_TAIL_FRACTION, 1 - _TAIL_FRACTION))
    ).first()
    return lower_cutoff, upper_cutoff


def find_study_period(
    transactions: DataFrame,
    cardholders: DataFrame,
    lower_cutoff: date | None,
    upper_cutoff: date | None,
) -> StudyPeriod:
    """Return the exact date range of the cardholders' clean transactions, aggregating before the join.

    Only rows on or before ``lower_cutoff`` or on or after ``upper_cutoff`` are aggregated. If either tail
    has no cardholder transactions, all rows are used, so the cutoffs affect cost but never the result.
    """

    def compute_period(df: DataFrame) -> StudyPeriod:
        aggregates = {
            "first_seen": "min(transaction_date)",
            "last_seen": "max(transaction_date)",
        }
        date_ranges = df.groupBy("customer_id").agg(*as_columns(aggregates))
        # Use an inner join: Spark would push a semi join below the aggregation and shuffle unaggregated rows.
        return StudyPeriod.of(
            date_ranges.join(cardholders.hint("merge"), "customer_id"), *aggregates
        )

    if lower_cutoff and upper_cutoff:
        is_in_tail = f"transaction_date <= {date_literal(lower_cutoff)} OR transaction_date >= {date_literal(upper_cutoff)}"
        period = compute_period(transactions.filter(is_in_tail))
        if period.start and period.start <= lower_cutoff and period.end >= upper_cutoff:
            return period
    return compute_period(transactions)


def enrich_transactions(
    transactions: DataFrame,
    lookups: Lookups,
    cardholders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    size_bound: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join clean transactions to cardholders, adding labels, card details and the focal and eligibility flags.

    A row is *focal* if it was paid with the focal card, and *eligible* if the card was open on the
    transaction date. ``size_bound`` and ``key_source`` let ``join_dimension`` skip profiling its inputs.
    """
    joined = join_dimension(
        transactions,
        cardholders,
        "customer_id",
        size_bound=size_bound,
        key_source=key_source,
    )
    # Add labels after the join so that it shuffles codes instead of strings.
    labelled = lookups.payments.describe(lookups.categories.describe(joined))
    card_columns = [name for name in cardholders.columns if name != "customer_id"]
    flags = {
        IS_FOCAL_COLUMN: f"payment_method <=> {text_literal(settings.focal_method)}",
        IS_ELIGIBLE_COLUMN: CARD_IS_OPEN.format(day="transaction_date"),
    }
    return labelled.selectExpr(
        *map(quote_identifier, labelled.drop(*card_columns).columns + card_columns),
        *as_select_exprs(flags),
    )


def prepare_transactions(enriched: DataFrame, period: StudyPeriod) -> DataFrame:
    """Project enriched transactions to the output schema, adding the end date of each card's active period."""
    return enriched.selectExpr(
        f"* EXCEPT (payment_slug, {IS_ELIGIBLE_COLUMN})",
        f"{period.card_end} AS active_card_end_date",
        IS_ELIGIBLE_COLUMN,
    )
