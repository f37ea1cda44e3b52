"""Point-in-time cardholder features at past quarter ends, computed without look-ahead bias."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_select_exprs, as_columns, text_array
from walletlens.operators import features
from walletlens.operators.enrichment import (
    CARD_COLUMNS,
    IS_ELIGIBLE_COLUMN,
    StudyPeriod,
)
from walletlens.operators.joins import aggregate_within_key
from walletlens.operators.shares import build_first_half_condition
from walletlens.settings import DEFAULT_SETTINGS, Settings

# A task buffers about a dozen exact sums per day and per snapshot, using several times the memory of a transaction row.
_ROW_WEIGHT = 4


class _SnapshotPeriod(StudyPeriod):
    """A study period that ends on each row's ``snapshot_date``."""

    last_day = "snapshot_date"


def get_snapshot_dates(period: StudyPeriod, fiscal_start_month: int) -> list[date]:
    """Return the fiscal quarter-end dates within the period, plus the period's end date."""
    if period.end is None:
        return []
    years = range(period.start.year, period.end.year + 2)
    months = range((fiscal_start_month - 1) % 3 + 1, 13, 3)
    end_dates = {
        date(year, month, 1) - timedelta(1) for year in years for month in months
    } | {period.end}
    return sorted(day for day in end_dates if period.start <= day <= period.end)


def build_feature_history(
    cardholders: DataFrame,
    enriched: DataFrame,
    period: StudyPeriod,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one row per snapshot and card opened by that date, with the prior snapshot's trend as ``previous_status``.

    Transactions are pre-aggregated by card and day, which bounds the row count of even the largest
    account. Daily rows are exploded across snapshots only after the last shuffle.
    """
    snapshot_period = _SnapshotPeriod(period.start, period.end)
    spend_mix_block = features.FeatureBlock.combining(
        [
            features.build_category_block(settings),
            features.build_payment_block(settings),
        ]
    )
    blocks = [
        features.build_tenure_block(snapshot_period),
        features.build_activity_block(snapshot_period),
        spend_mix_block,
    ]
    additive_block = features.FeatureBlock.combining(
        [*blocks, features.build_lifetime_block(), features.build_status_block()]
    )

    # Add a placeholder row on each card's open date so that cards without transactions also appear in snapshots.
    placeholders = cardholders.selectExpr(
        *CARD_COLUMNS, "credit_card_open_date AS transaction_date"
    )
    combined = enriched.filter(IS_ELIGIBLE_COLUMN).unionByName(
        placeholders, allowMissingColumns=True
    )
    daily_aggregates = {
        name: f"if({IS_ELIGIBLE_COLUMN}, {expr}, NULL)"
        for name, expr in additive_block.sums.items()
    }
    daily_totals = aggregate_within_key(
        combined,
        [*CARD_COLUMNS, "transaction_date", IS_ELIGIBLE_COLUMN],
        daily_aggregates,
        row_weight=_ROW_WEIGHT,
    )

    snapshot_dates = f"CAST({text_array(map(str, get_snapshot_dates(period, settings.fiscal_start_month)))} AS array<date>)"
    explode_expr = f"explode(filter({snapshot_dates}, snapshot -> snapshot >= transaction_date)) AS snapshot_date"
    exploded = daily_totals.selectExpr("*", explode_expr)
    aggregates = {name: f"coalesce(sum({name}), 0)" for name in additive_block.sums} | {
        "last_day": "max(last_day)"
    }
    aggregates |= {
        f"h1_{name}": f"coalesce(sum(if({build_first_half_condition(snapshot_period)}, {name}, 0)), 0)"
        for name in ("total", "focal")
    }
    snapshot_totals = exploded.groupBy(*CARD_COLUMNS, "snapshot_date").agg(
        *as_columns(aggregates)
    )

    feature_exprs = (
        additive_block.columns
        | features.build_trend_block(snapshot_period, settings).columns
    )
    feature_exprs["is_churned"] = (
        "coalesce(credit_card_closed_date <= snapshot_date, false)"
    )
    output_columns = [
        "is_churned",
        "tenure_days",
        "recency_days",
        "frequency",
        "monetary",
        "avg_ticket",
        *spend_mix_block.columns,
    ]
    output_columns += [
        "sow_lifetime",
        "sow_h2_minus_h1",
        "is_dormant_cardholder",
        "trend_status",
    ]
    history = snapshot_totals.selectExpr(
        "snapshot_date",
        "customer_id",
        *as_select_exprs({name: feature_exprs[name] for name in output_columns}),
    )
    previous_status = F.expr(
        "lag(trend_status) OVER (PARTITION BY customer_id ORDER BY snapshot_date)"
    )
    return history.withColumn("previous_status", previous_status)
