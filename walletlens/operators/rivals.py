"""Analyze spend on payment methods that compete with the focal card."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from walletlens.functions.numbers import share, sum_where
from walletlens.functions.sql import (
    as_select_exprs,
    as_columns,
    text_array,
    text_literal,
)
from walletlens.operators.enrichment import (
    IS_ELIGIBLE_COLUMN,
    IS_FOCAL_COLUMN,
    StudyPeriod,
)
from walletlens.operators.features import build_trend_block
from walletlens.operators.joins import aggregate_within_key
from walletlens.settings import DEFAULT_SETTINGS, PaymentMethod, Settings


def get_method_slugs(enriched: DataFrame) -> list[str]:
    """Collect the distinct payment method slugs of eligible rows. The result is bounded by the number of payment codes."""
    return sorted(
        slug
        for (slug,) in enriched.filter(IS_ELIGIBLE_COLUMN)
        .select("payment_slug")
        .dropna()
        .distinct()
        .collect()
    )


def compute_method_share_trends(
    enriched: DataFrame,
    slugs: Sequence[str],
    period: StudyPeriod,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute spend, share and trend per spending customer and method (used or not), treating each method as focal."""
    trend = build_trend_block(period, settings)
    aggregates = {name: trend.sums[name] for name in ("total", "h1_total")}
    per_method = aggregate_within_key(
        enriched.filter(IS_ELIGIBLE_COLUMN), ["customer_id", "payment_slug"], aggregates
    )
    method_entries = "collect_list(struct(payment_slug, struct(total, h1_total))) FILTER (WHERE payment_slug IS NOT NULL)"
    per_customer = per_method.groupBy("customer_id").agg(
        *as_columns(
            {
                "used": f"map_from_entries({method_entries})",
                "total": "sum(total)",
                "h1_total": "sum(h1_total)",
            }
        )
    )
    customer_methods = per_customer.selectExpr(
        "*", f"explode(CAST({text_array(slugs)} AS array<string>)) AS method_slug"
    )
    focal_exprs = {
        "focal": "coalesce(used[method_slug].total, 0)",
        "h1_focal": "coalesce(used[method_slug].h1_total, 0)",
    }
    metrics = {
        "method_spend": "double(focal)",
        "method_share": share("focal", "total"),
        "share_change": trend.columns["sow_h2_minus_h1"],
        "method_trend": trend.columns["trend_status"],
    }
    return customer_methods.selectExpr("*", *as_select_exprs(focal_exprs)).selectExpr(
        "customer_id", "method_slug", *as_select_exprs(metrics)
    )


def pivot_method_shares(trends: DataFrame, slugs: Sequence[str]) -> DataFrame:
    """Pivot the shares from ``compute_method_share_trends`` to one column per payment method."""
    aggregates = {
        "shares": "map_from_entries(collect_list(struct(method_slug, method_share)))"
    }
    columns = {
        PaymentMethod(slug).column: f"shares[{text_literal(slug)}]" for slug in slugs
    }
    return aggregate_within_key(trends, ["customer_id"], aggregates).selectExpr(
        "customer_id", *as_select_exprs(columns)
    )


def find_recapture_opportunities(
    enriched: DataFrame, period: StudyPeriod, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each open card's top category by off-card spend and the top competing method in that category.

    Ties are broken alphabetically. The customer's trend is computed in the same aggregations to avoid a second scan.
    """
    trend = build_trend_block(period, settings)
    trend_aggregates = {name: f"sum({name})" for name in trend.sums}
    open_card_transactions = enriched.filter(
        f"{IS_ELIGIBLE_COLUMN} AND coalesce(credit_card_closed_date > {period.last_day}, true)"
    )
    per_method = aggregate_within_key(
        open_card_transactions,
        ["customer_id", "category", "payment_method", IS_FOCAL_COLUMN],
        trend.sums,
    )
    top_rival_expr = f"min(struct(-total, payment_method, total)) FILTER (WHERE NOT {IS_FOCAL_COLUMN})"
    per_category = per_method.groupBy("customer_id", "category").agg(
        *as_columns(
            {
                "off_card": sum_where("total", f"NOT {IS_FOCAL_COLUMN}"),
                "rival": top_rival_expr,
                **trend_aggregates,
            }
        )
    )
    top_category_aggregate = {
        "best": "min(struct(-off_card, category, off_card, total, focal, rival))"
    }
    columns = {
        "trend_status": trend.columns["trend_status"],
        "category": "best.category",
        "category_spend": "double(best.total)",
        "off_card_spend": "double(best.off_card)",
        "category_sow": share("best.focal", "best.total"),
        "rival_method": "best.rival.payment_method",
        "rival_spend": "double(best.rival.total)",
    }
    per_customer = per_category.groupBy("customer_id").agg(
        *as_columns(top_category_aggregate | trend_aggregates)
    )
    return per_customer.filter("best.off_card > 0").selectExpr(
        "customer_id", *as_select_exprs(columns)
    )
