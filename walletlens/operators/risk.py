"""Label customers for the decline models and build outputs from the risk scores and SHAP values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_select_exprs, as_columns, text_array
from walletlens.operators.evaluation import get_top_decile_size
from walletlens.operators.features import UNDETERMINED
from walletlens.operators.joins import join_with_cardinality_check
from walletlens.operators.ranking import compute_running_totals
from walletlens.operators.segments import segment_strategy
from walletlens.settings import CATEGORICAL_FEATURES, DEFAULT_SETTINGS, Settings
from walletlens.sources.scratch import checkpoint

LABEL_COLUMN = "is_declining"
RANKED_DRIVER_COUNT = 15


def build_decline_training_set(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the binary label and raw model features for customers with a known trend.

    The change in share defines the label, so it is excluded from the features. The features cover the
    same period as the label, so the models describe current decline rather than forecast it.
    """
    numeric_exprs = {name: f"double({name})" for name in settings.numeric_features}
    return features.filter(f"trend_status != '{UNDETERMINED}'").selectExpr(
        "customer_id",
        *keep,
        f"bigint(trend_status = 'Declining') AS {LABEL_COLUMN}",
        *as_select_exprs(numeric_exprs),
        *CATEGORICAL_FEATURES,
    )


def get_top_risk_drivers(
    shap_df: DataFrame, feature_names: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Replace ``contributions`` with the names and signed impacts of the top features by magnitude, breaking ties by name."""
    entries = f"zip_with(contributions, {text_array(feature_names)}, (impact, name) -> struct(-abs(impact), name, impact))"
    ranked = shap_df.selectExpr(
        "* EXCEPT (contributions)", f"sort_array({entries}) AS ranked"
    )
    columns = {
        f"top_shap_driver_{index + 1}": f"get(ranked, {index}).name"
        for index in range(top_n)
    }
    columns |= {
        f"top_shap_impact_{index + 1}": f"get(ranked, {index}).impact"
        for index in range(top_n)
    }
    return ranked.selectExpr("* EXCEPT (ranked)", *as_select_exprs(columns))


def compute_driver_importance(
    shap_df: DataFrame, feature_names: Sequence[str], top_n: int = RANKED_DRIVER_COUNT
) -> DataFrame:
    """Return the ``top_n`` features by mean absolute contribution."""
    mean_contributions = (
        shap_df.selectExpr("posexplode(contributions) AS (position, contribution)")
        .groupBy("position")
        .agg(F.expr("avg(abs(contribution)) AS mean_abs_contribution"))
        .selectExpr(
            f"{text_array(feature_names)}[position] AS feature_name",
            "mean_abs_contribution",
        )
    )
    rank_expr = (
        "bigint(row_number() OVER (ORDER BY mean_abs_contribution DESC, feature_name))"
    )
    return mean_contributions.selectExpr(f"{rank_expr} AS importance_rank", "*").filter(
        f"importance_rank <= {top_n}"
    )


def compute_driver_effects(
    shap_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Aggregate each feature's contributions by binned encoded value to show its effect on risk.

    Bins are half a standard deviation wide, and the outer bins at -3 and 3 include the tails. Indicator
    features use bins 0 and 1. ``features`` and ``contributions`` must follow the order of ``feature_names``.
    """
    group_keys = {
        "position": "position",
        "value_band": "greatest(-3D, least(3D, floor(2 * features[position] + 0.5D) / 2))",
    }
    metrics = {
        "customers": "count(*)",
        "mean_contribution": "avg(contribution)",
        "min_contribution": "min(contribution)",
        "max_contribution": "max(contribution)",
    }
    exploded = shap_df.selectExpr(
        "features", "posexplode(contributions) AS (position, contribution)"
    )
    bin_stats = exploded.groupBy(*as_columns(group_keys)).agg(*as_columns(metrics))
    return bin_stats.selectExpr(
        f"{text_array(feature_names)}[position] AS feature_name", "value_band", *metrics
    )


def summarize_segment_risk(segmented: DataFrame, scores: DataFrame) -> DataFrame:
    """Summarize decline risk by segment, including expected decliners and focal spend at risk."""
    focal_spend = "monetary * sow_lifetime"
    metrics = {
        "customers": "count(*)",
        "scored_customers": "count(decline_risk_score)",
        "mean_risk_score": "avg(decline_risk_score)",
        "expected_decliners": "coalesce(sum(decline_risk_score), 0)",
        "abc_spend_at_risk": f"coalesce(sum(decline_risk_score * {focal_spend}), 0)",
    }
    scored = segmented.join(
        scores.select("customer_id", "decline_risk_score"), "customer_id", "left"
    )
    return scored.groupBy("cluster_segment").agg(*as_columns(metrics))


def segment_and_risk(segments: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each customer's segment to their score and risk drivers, if any. Fails on duplicate customer IDs."""
    return join_with_cardinality_check(
        segments,
        scores.drop("trend_status", LABEL_COLUMN),
        ["customer_id"],
        cardinality="one_to_one",
    )


def build_retention_target_list(
    segmented: DataFrame, scores: DataFrame, playbook: DataFrame
) -> DataFrame:
    """Return the top risk decile of scored customers, with each one's top risk driver and segment offer."""
    scored = scores.select(
        "customer_id", "decline_risk_score", "top_shap_driver_1"
    ).dropna()
    ranked, totals = compute_running_totals(
        scored, ["-decline_risk_score", "customer_id"], {"risk_rank": "1"}
    )
    targets = ranked.filter(f"risk_rank <= {get_top_decile_size(totals.risk_rank)}L")
    context_columns = ["cluster_segment", "monetary", "sow_lifetime"]
    segmented_targets = checkpoint(
        targets.join(segmented.select("customer_id", *context_columns), "customer_id")
    )
    return segment_strategy(segmented_targets, playbook).select(
        "risk_rank",
        *scored.columns,
        *context_columns,
        "recommended_offer",
        "strategy_objective",
    )


def build_campaign_queue(customers: DataFrame, playbook: DataFrame) -> DataFrame:
    """Assign each customer from ``segment_and_risk`` an offer, an objective and a rank within that objective.

    Customers are ranked by descending risk with null scores last. Ties are broken by ascending customer ID.
    """
    candidates = customers.select(
        "customer_id", "segment_population", "cluster_segment", "decline_risk_score"
    )
    with_strategy = segment_strategy(candidates, playbook).select(
        *candidates.columns, "strategy_objective", "recommended_offer"
    )
    sort_keys = ["coalesce(-decline_risk_score, 1D)", "customer_id"]
    return compute_running_totals(
        with_strategy,
        sort_keys,
        {"campaign_rank": "1"},
        partition_by=["strategy_objective"],
    ).rows
