"""Assign customers to populations, profile and name their segments, and attach campaign strategies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from walletlens.functions.numbers import share
from walletlens.functions.sql import (
    as_select_exprs,
    as_columns,
    double_literal,
    text_array,
    text_literal,
)
from walletlens.operators.enrichment import IS_ELIGIBLE_COLUMN
from walletlens.operators.joins import join_with_cardinality_check
from walletlens.settings import (
    DEFAULT_SETTINGS,
    LOG_TRANSFORMED_FEATURES,
    OTHER_CATEGORY,
    Settings,
)

DORMANT = "Dormant"
RETURN_HEAVY = "Return-Heavy/Anomalous"
MEASURABLE = "Measurable-SoW"
POPULATION = f"""
    CASE WHEN is_dormant_cardholder THEN '{DORMANT}'
         WHEN NOT has_measurable_sow THEN '{RETURN_HEAVY}'
         ELSE '{MEASURABLE}' END
"""
RULE_SEGMENT = f"""
    CASE {POPULATION} WHEN '{DORMANT}' THEN 'Dormant Cardholders' WHEN '{RETURN_HEAVY}' THEN '{RETURN_HEAVY}' END
"""

# Quantiles of the cluster means used as thresholds for classifying a cluster as low or high.
LOW_QUANTILE, HIGH_QUANTILE = 0.33, 0.67

# Fallback strategy for segments with no playbook entry.
MANUAL_REVIEW_STRATEGY = {
    "segment_story": "Review the segment profile manually before assigning a campaign.",
    "recommended_offer": "Manual review required.",
    "strategy_objective": "Review",
}

_FLAGGED = "has_measurable_sow AND NOT use_for_bounded_features"
PROFILE_MEASURES = {
    "customer_count": "count(*)",
    "measurable_sow_count": "count_if(has_measurable_sow)",
    "bounded_sow_count": "count_if(use_for_bounded_features)",
    "flagged_count": f"count_if({_FLAGGED})",
    "flagged_share": f"count_if({_FLAGGED}) / count(*)",
    "avg_age": "avg(age)",
    "avg_credit_limit": "avg(credit_card_limit)",
    "avg_apr": "avg(credit_card_apr)",
    "avg_tenure_days": "avg(tenure_days)",
    "avg_recency_days": "avg(recency_days)",
    "avg_frequency": "avg(frequency)",
    "avg_monetary": "avg(monetary)",
    "avg_ticket": "avg(avg_ticket)",
    "avg_sow_lifetime": "avg(sow_lifetime) FILTER (WHERE use_for_bounded_features)",
    "declining_share": "count_if(trend_status = 'Declining') / count(*)",
    "dormant_share": "count_if(is_dormant_cardholder) / count(*)",
    "prime_share": "count_if(membership_type = 'Prime') / count(*)",
}


def segment_population(features: DataFrame) -> DataFrame:
    """Add each customer's population, and a rule-based segment for customers excluded from clustering."""
    return features.selectExpr(
        "*", f"{POPULATION} AS segment_population", f"{RULE_SEGMENT} AS rule_segment"
    )


def filter_measurable_customers(features: DataFrame) -> DataFrame:
    return features.filter(f"{POPULATION} = '{MEASURABLE}'")


def build_log_feature_expressions(
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, str]:
    """Build expressions that cast the clustering features to double and log-transform the long-tailed ones."""
    return {
        name: (
            f"log1p(greatest({name}, 0))"
            if name in LOG_TRANSFORMED_FEATURES
            else f"double({name})"
        )
        for name in settings.clustering_features
    }


def build_cluster_profiles(
    clustered: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each cluster's size and raw feature means, plus quantile thresholds over that small set of means."""
    aggregates = {"customer_count": "count(*)"} | {
        name: f"avg({name})" for name in settings.clustering_features
    }
    thresholds = {
        "monetary_low": f"percentile(monetary, {double_literal(LOW_QUANTILE)}) OVER ()",
        "monetary_high": f"percentile(monetary, {double_literal(HIGH_QUANTILE)}) OVER ()",
        "sow_low": f"percentile(sow_lifetime, {double_literal(LOW_QUANTILE)}) OVER ()",
    }
    cluster_members = clustered.filter("cluster_id IS NOT NULL")
    return (
        cluster_members.groupBy("cluster_id")
        .agg(*as_columns(aggregates))
        .selectExpr("*", *as_select_exprs(thresholds))
    )


def name_clusters(
    profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add a segment name built from each cluster's spend tier, top category and top payment method."""
    spend_tier = """
        CASE WHEN monetary >= monetary_high THEN 'High-Value' WHEN monetary <= monetary_low THEN 'Value' ELSE 'Core' END
    """
    category_labels = {
        column: text_literal("Mixed-Basket" if group == OTHER_CATEGORY else group)
        for group, column in settings.category_columns.items()
    }
    payment_labels = {
        method.column: f"if(sow_lifetime <= sow_low, {text_literal(method.drifters or method.users)}, {text_literal(method.users)})"
        for method in settings.payment_methods
        if method.users
    }
    named_profiles = profiles.selectExpr(
        "*",
        f"concat_ws(' ', {spend_tier}, {_build_argmax_expression(category_labels)}, {_build_argmax_expression(payment_labels)}) AS base_name",
    )
    duplicate_suffix = (
        "nullif(row_number() OVER (PARTITION BY base_name ORDER BY cluster_id), 1)"
    )
    return named_profiles.selectExpr(
        *profiles.columns,
        f"concat_ws(' ', base_name, string({duplicate_suffix})) AS cluster_segment",
    )


def _build_argmax_expression(labels: Mapping[str, str]) -> str:
    """Build an expression that returns the label of the highest-valued column, using the first listed on a tie."""
    max_expr = f"array_max(array({', '.join(labels)}))"
    return f"CASE {max_expr} {' '.join(f'WHEN {column} THEN {label}' for column, label in labels.items())} END"


def segment_profiles(segmented: DataFrame, by: str = "cluster_segment") -> DataFrame:
    """Aggregate size, value, share of wallet, decline and membership metrics per group, largest group first."""
    return sort_by_customer_count(
        segmented.groupBy(by).agg(*as_columns(PROFILE_MEASURES)), by
    )


def sort_by_customer_count(
    profiles: DataFrame, name_column: str = "cluster_segment"
) -> DataFrame:
    return profiles.orderBy(["customer_count", name_column], ascending=[False, True])


def segment_strategy(profiles: DataFrame, playbook: DataFrame) -> DataFrame:
    """Join the playbook's story, offer and objective on the exact segment name, defaulting to manual review."""
    return join_with_cardinality_check(profiles, playbook, ["cluster_segment"]).fillna(
        MANUAL_REVIEW_STRATEGY
    )


def compute_segment_spend_mix(
    enriched: DataFrame, segments: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each segment's net spend by payment method and by category group.

    Spend is pre-aggregated per customer, so even the largest account contributes only a few rows to the join.
    """
    category_group = f"if(array_contains({text_array(settings.named_categories)}, category), category, '{OTHER_CATEGORY}')"
    per_customer = (
        enriched.filter(IS_ELIGIBLE_COLUMN)
        .groupBy(
            "customer_id",
            *as_columns({"payment": "payment_method", "category": category_group}),
        )
        .agg(*as_columns({"spend": "sum(net_amount)"}))
    )
    per_label = (
        per_customer.join(
            segments.select("customer_id", "cluster_segment"), "customer_id"
        )
        .unpivot(
            ["cluster_segment", "spend"],
            ["payment", "category"],
            "mix_kind",
            "mix_label",
        )
        .groupBy("cluster_segment", "mix_kind", "mix_label")
        .agg(*as_columns({"spend": "sum(spend)"}))
        .selectExpr(
            "*", "sum(spend) OVER (PARTITION BY cluster_segment, mix_kind) AS total"
        )
    )
    metrics = {"net_spend": "double(spend)", "spend_share": share("spend", "total")}
    return per_label.selectExpr(
        "cluster_segment", "mix_kind", "mix_label", *as_select_exprs(metrics)
    )
