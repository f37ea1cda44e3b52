"""The analytical base table: one row per cardholder, with or without transactions.

Each feature block declares its aggregates and the columns derived from them, so any set of blocks
needs only one aggregation of the transactions and one join to the cardholders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from walletlens.errors import DataQualityError
from walletlens.functions.numbers import share, sum_where
from walletlens.functions.sql import (
    as_select_exprs,
    as_columns,
    double_literal,
    text_literal,
)
from walletlens.operators.enrichment import IS_ELIGIBLE_COLUMN, StudyPeriod
from walletlens.operators.joins import OFFENDERS_SHOWN, require_unique
from walletlens.operators.shares import (
    SPEND_AGGREGATES,
    build_first_half_aggregates,
    build_half_change_columns,
    sum_net_spend,
    build_share_flags,
)
from walletlens.session import run_in_parallel
from walletlens.settings import DEFAULT_SETTINGS, OTHER_CATEGORY, Settings
from walletlens.sources.scratch import checkpoint

UNDETERMINED = "Undetermined"


@dataclass(frozen=True)
class FeatureBlock:
    """Per-customer transaction aggregates (``sums``) and features derived from them and card details (``columns``)."""

    sums: dict[str, str]
    columns: dict[str, str]

    @classmethod
    def combining(cls, blocks: Sequence[FeatureBlock]) -> FeatureBlock:
        aggregates = {
            name: expr for block in blocks for name, expr in block.sums.items()
        }
        return cls(
            aggregates,
            {name: expr for block in blocks for name, expr in block.columns.items()},
        )

    def totals(self, enriched: DataFrame) -> DataFrame:
        return (
            enriched.filter(IS_ELIGIBLE_COLUMN)
            .groupBy("customer_id")
            .agg(*as_columns(self.sums))
        )


def build_spender_features(enriched: DataFrame, *blocks: FeatureBlock) -> DataFrame:
    """Return ``customer_id`` and the blocks' features for cardholders with at least one eligible transaction."""
    block = FeatureBlock.combining(blocks)
    return block.totals(enriched).selectExpr(
        "customer_id", *as_select_exprs(block.columns)
    )


def build_features(
    cardholders: DataFrame, enriched: DataFrame, *blocks: FeatureBlock
) -> DataFrame:
    """Build the blocks' features for every cardholder. Numeric aggregates are 0 without eligible transactions."""
    block = FeatureBlock.combining(blocks)
    return _join_totals_to_cardholders(cardholders, block.totals(enriched), block)


def build_rfm_features(cardholders: DataFrame, enriched: DataFrame) -> DataFrame:
    """Compute the ``build_activity_block`` features in one pass, deriving the study end from the same aggregates."""
    aggregates = build_activity_block(StudyPeriod(None, None)).sums
    totals = checkpoint(
        enriched.groupBy("customer_id", IS_ELIGIBLE_COLUMN).agg(*as_columns(aggregates))
    )
    block = build_activity_block(StudyPeriod.of(totals, "last_day", "last_day"))
    return _join_totals_to_cardholders(
        cardholders, totals.filter(IS_ELIGIBLE_COLUMN).drop(IS_ELIGIBLE_COLUMN), block
    )


def _join_totals_to_cardholders(
    cardholders: DataFrame, totals: DataFrame, block: FeatureBlock
) -> DataFrame:
    fill_exprs = {
        name: name if dtype == "date" else f"coalesce({name}, 0)"
        for name, dtype in totals.dtypes[1:]
    }
    joined = cardholders.join(totals, "customer_id", "left").selectExpr(
        *cardholders.columns, *as_select_exprs(fill_exprs)
    )
    return joined.selectExpr("customer_id", *as_select_exprs(block.columns))


def build_tenure_block(period: StudyPeriod) -> FeatureBlock:
    """Define tenure and churn features. A closed card counts as churned even if it closed after the study ended."""
    columns = {
        "is_churned": "credit_card_closed_date IS NOT NULL",
        "active_card_end_date": period.card_end,
        "tenure_days": f"bigint(datediff({period.card_end}, credit_card_open_date))",
    }
    return FeatureBlock({}, columns)


def build_activity_block(period: StudyPeriod) -> FeatureBlock:
    """Define recency, frequency and monetary (RFM) features. Recency defaults to tenure for unused cards."""
    aggregates = {
        "last_day": "max(transaction_date)",
        "purchases": "sum(number_of_transactions)",
        "total": SPEND_AGGREGATES["total"],
        "all_rows": "count(*)",
        "identified_rows": "count(transaction_id)",
    }
    recency_days = f"datediff({period.last_day}, last_day)"
    columns = {
        "last_transaction_date": "last_day",
        "recency_days": f"coalesce({recency_days}, {build_tenure_block(period).columns['tenure_days']})",
        "frequency": "purchases",
        "monetary": "double(total)",
        "avg_ticket": "double(total) / greatest(all_rows, 1)",
        "n_active_rows": "identified_rows",
    }
    return FeatureBlock(aggregates, columns)


def build_category_block(settings: Settings = DEFAULT_SETTINGS) -> FeatureBlock:
    """Define net spend shares for each named category and the remainder. Returns can push shares outside [0, 1]."""
    category_columns = settings.category_columns
    category_by_alias = {
        f"{category_columns[name]}_spend": name for name in settings.named_categories
    }
    aggregates = {
        alias: sum_net_spend(f"category = {text_literal(name)}")
        for alias, name in category_by_alias.items()
    }
    columns = {
        category_columns[name]: share(alias, "total")
        for alias, name in category_by_alias.items()
    }
    columns[category_columns[OTHER_CATEGORY]] = share(
        " - ".join(["total", *category_by_alias]), "total"
    )
    return FeatureBlock({"total": SPEND_AGGREGATES["total"], **aggregates}, columns)


def build_payment_block(settings: Settings = DEFAULT_SETTINGS) -> FeatureBlock:
    """Define each payment method's share of net spend. Methods not in the settings count only toward the total."""
    methods = settings.payment_methods
    aggregates = {
        f"{m.column}_spend": sum_net_spend(f"payment_slug = {text_literal(m.slug)}")
        for m in methods
    }
    columns = {m.column: share(f"{m.column}_spend", "total") for m in methods}
    return FeatureBlock({"total": SPEND_AGGREGATES["total"], **aggregates}, columns)


def build_lifetime_block() -> FeatureBlock:
    flags = build_share_flags("total", "focal")
    columns = {
        "sow_lifetime": share("focal", "total"),
        "use_for_bounded_features": flags["use_for_bounded_features"],
        "is_abc_return_dominated": flags["is_abc_return_dominated"],
        "is_cross_channel_return_skewed": flags["is_cross_channel_return_skewed"],
        "lifetime_sow_out_of_bounds": flags["sow_out_of_bounds"],
    }
    return FeatureBlock(SPEND_AGGREGATES, columns)


def build_trend_block(
    period: StudyPeriod, settings: Settings = DEFAULT_SETTINGS
) -> FeatureBlock:
    """Define the share-of-wallet trend from the first half to the second; undetermined if returns distort either."""
    columns = build_half_change_columns()
    delta, is_usable = columns.values()
    threshold = double_literal(settings.trend_threshold)
    columns["trend_status"] = f"""
        CASE WHEN NOT {is_usable} THEN '{UNDETERMINED}'
             WHEN {delta} <= -{threshold} THEN 'Declining'
             WHEN {delta} >= {threshold} THEN 'Improving'
             ELSE 'Stable' END
    """
    return FeatureBlock(SPEND_AGGREGATES | build_first_half_aggregates(period), columns)


def build_status_block() -> FeatureBlock:
    """Define the measurable share-of-wallet and dormancy flags that determine a customer's operating population."""
    aggregates = {
        "total": SPEND_AGGREGATES["total"],
        "identified_rows": "count(transaction_id)",
    }
    return FeatureBlock(
        aggregates,
        {
            "has_measurable_sow": "total > 0",
            "is_dormant_cardholder": "identified_rows = 0",
        },
    )


def build_returns_block() -> FeatureBlock:
    """Define gross sales and returns features. Every row with a negative net amount counts as a return."""
    aggregates = {
        "returns": "count_if(net_amount < 0)",
        "sold": sum_where("net_amount", "net_amount >= 0"),
        "returned": sum_where("-net_amount", "net_amount < 0"),
        "focal_returned": sum_where(
            "-net_amount", "net_amount < 0 AND is_abc_bank_credit_card"
        ),
    }
    columns = {
        "return_rows": "returns",
        "sale_amount": "double(sold)",
        "return_amount": "double(returned)",
        "abc_return_amount": "double(focal_returned)",
    }
    return FeatureBlock(aggregates, columns)


def build_tenure_and_churn_features(
    cardholders: DataFrame, period: StudyPeriod
) -> DataFrame:
    return cardholders.selectExpr(
        "customer_id", *as_select_exprs(build_tenure_block(period).columns)
    )


def customer_features(
    cardholders: DataFrame,
    enriched: DataFrame,
    period: StudyPeriod,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the full base table used by segmentation and the decline models."""
    return build_features(
        cardholders,
        enriched,
        FeatureBlock(
            {}, {name: name for name in cardholders.columns if name != "customer_id"}
        ),
        build_tenure_block(period),
        build_activity_block(period),
        build_category_block(settings),
        build_payment_block(settings),
        build_lifetime_block(),
        build_trend_block(period, settings),
        build_status_block(),
    )


def reconcile_monetary(features: DataFrame, lifetime_spend: DataFrame) -> DataFrame:
    """Flag whether each customer's ``monetary`` matches their lifetime spend, treating missing spend as 0."""
    joined = features.select("customer_id", "monetary").join(
        lifetime_spend.select("customer_id", "lifetime_total_spend"),
        "customer_id",
        "full",
    )
    joined = joined.fillna({"lifetime_total_spend": 0.0})
    return joined.selectExpr("*", "monetary <=> lifetime_total_spend AS is_reconciled")


def check_row_count(features: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Return one row comparing the base table's row count with the number of cardholders."""
    combined = features.selectExpr("true AS is_feature").union(
        cardholders.selectExpr("false")
    )
    counts = combined.selectExpr(
        "count_if(is_feature) AS feature_rows",
        "count_if(NOT is_feature) AS cardholders",
    )
    return counts.selectExpr("*", "feature_rows = cardholders AS passed")


def verify_features(
    features: DataFrame, cardholders: DataFrame, lifetime_spend: DataFrame
) -> None:
    """Raise an error unless the base table has one row per cardholder and reconciles with lifetime spend."""
    unreconciled = (
        reconcile_monetary(features, lifetime_spend)
        .filter("NOT is_reconciled")
        .orderBy("customer_id")
    )
    _, counts, mismatches = run_in_parallel(
        features.sparkSession,
        lambda: require_unique(features, ["customer_id"], "the feature table"),
        lambda: check_row_count(features, cardholders).first(),
        lambda: unreconciled.take(OFFENDERS_SHOWN),
    )
    if not counts.passed:
        raise DataQualityError(
            f"{counts.feature_rows} feature rows for {counts.cardholders} cardholders."
        )
    if mismatches:
        mismatched_ids = ", ".join(str(row.customer_id) for row in mismatches)
        raise DataQualityError(
            f"Monetary value differs from lifetime spend for customers: {mismatched_ids}"
        )
