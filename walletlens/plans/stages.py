"""Batch job stages. Each stage writes its tables to a release and returns the written DataFrames.

Stages can be published individually or together, as in ``run_analytics``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from walletlens.functions.sql import as_select_exprs
from walletlens.functions.text import slugify_column
from walletlens.operators import cleaning, risk, segments, shares
from walletlens.operators.enrichment import (
    IS_ELIGIBLE_COLUMN,
    IS_FOCAL_COLUMN,
    prepare_transactions,
)
from walletlens.operators.features import verify_features
from walletlens.operators.joins import require_unique
from walletlens.plans.decline import HoldoutExperiment, RiskModel
from walletlens.plans.scoring import FittedModels, write_baseline
from walletlens.plans.segmentation import Segmentation
from walletlens.plans.study import WalletStudy
from walletlens.session import run_in_parallel, combine_summaries
from walletlens.settings import Settings
from walletlens.sources.releases import Release
from walletlens.sources.scratch import stage_as_parquet

Tables = dict[str, DataFrame]

# Maps each grain to its (table name, spend column prefix, share column).
SHARE_GRAINS = {
    "lifetime": ("lifetime_sow", "lifetime_", "sow_lifetime"),
    "h1": ("half_window_sow", "h1_", "sow_h1"),
    "h2": ("half_window_sow", "h2_", "sow_h2"),
    "month": ("monthly_sow", "monthly_", "sow_month"),
    "quarter": ("quarterly_sow", "quarterly_", "sow_quarter"),
}


def write_prepared(study: WalletStudy, release: Release) -> Tables:
    """Write a detailed study's cleaned and eligible transactions, both quarantine tables and a row count audit."""
    # Parquet is cheap to read back, so reuse the published table instead of staging a separate copy.
    reuse_output = release.file_format == "parquet"
    prepared_df = prepare_transactions(
        *(study.single_pass() if reuse_output else (study.ledger, study.period))
    )

    def write_valid_tables() -> Tables:
        if reuse_output:
            cleaned_df = release.write("cleaned_transactions", prepared_df)
            eligible_df = release.write(
                "eligible_transactions", cleaned_df.filter(IS_ELIGIBLE_COLUMN)
            )
            return {
                "cleaned_transactions": cleaned_df,
                "eligible_transactions": eligible_df,
            }
        return release.write_all(
            {
                "cleaned_transactions": prepared_df,
                "eligible_transactions": prepared_df.filter(IS_ELIGIBLE_COLUMN),
            }
        )

    def write_quarantine_tables() -> Tables:
        transactions_df, customers_df = run_in_parallel(
            study.spark,
            study.quarantined_transactions,
            lambda: cleaning.get_quarantined_customers(study.inputs.customers),
        )
        return release.write_all(
            {
                "quarantined_transactions": transactions_df,
                "quarantined_customers": customers_df,
            }
        )

    def validate_unique_cardholders() -> None:
        """Require unique customer IDs to prevent join fan-out during enrichment. Lookups validate their own keys."""
        require_unique(study.cardholders, ["customer_id"], "the cardholders")

    valid_tables, quarantine_tables, _ = run_in_parallel(
        study.spark,
        write_valid_tables,
        write_quarantine_tables,
        validate_unique_cardholders,
    )
    joined_df = valid_tables["cleaned_transactions"] if reuse_output else prepared_df
    return (
        valid_tables
        | quarantine_tables
        | release.write_all(
            {
                "preparation_audit": _build_preparation_audit(
                    study, joined_df, quarantine_tables
                )
            }
        )
    )


def _build_preparation_audit(
    study: WalletStudy, joined_df: DataFrame, quarantine_tables: Tables
) -> DataFrame:
    """Build the row count audit. Clean transactions with no matching cardholder are counted as dropped."""
    count_exprs = {
        "joined_rows": "count(*)",
        "eligible_rows": f"count_if({IS_ELIGIBLE_COLUMN})",
        "focal_rows": f"count_if({IS_ELIGIBLE_COLUMN} AND {IS_FOCAL_COLUMN})",
    }
    counts_df = combine_summaries(
        joined_df.selectExpr(
            "max(transaction_date) AS study_end_date", *as_select_exprs(count_exprs)
        ),
        quarantine_tables["quarantined_customers"].selectExpr(
            "count(*) AS customers_dropped"
        ),
        quarantine_tables["quarantined_transactions"].selectExpr(
            "count(*) AS transactions_rejected"
        ),
        study.clean.selectExpr("count(*) AS clean_rows"),
    )
    dropped_expr = "clean_rows - joined_rows AS transactions_dropped"
    return counts_df.selectExpr(
        "study_end_date",
        "customers_dropped",
        "transactions_rejected",
        dropped_expr,
        *count_exprs,
    )


def write_share_tables(study: WalletStudy, release: Release) -> Tables:
    return release.write_all(study.share_tables())


def compute_share_totals(share_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for the written share tables, one row per grain. Spend must reconcile across tables."""
    totals_per_grain = (
        shares.compute_control_totals(share_tables[table_name], *columns).selectExpr(
            f"'{grain}' AS grain", "*"
        )
        for grain, (table_name, *columns) in SHARE_GRAINS.items()
    )
    return reduce(DataFrame.union, totals_per_grain)


def write_features(study: WalletStudy, release: Release) -> Tables:
    """Validate that the feature table has one row per cardholder and reconciles with lifetime spend, then write it."""
    lifetime_sow_df = shares.lifetime_sow(study.ledger, study.period)
    verify_features(study.features, study.cardholders, lifetime_sow_df)
    return release.write_all({"customer_features": study.features})


def write_segments(segmentation: Segmentation, release: Release) -> Tables:
    return release.write_all(
        {
            "k_selection": segmentation.k_selection(),
            "segment_profiles": segmentation.profiles(),
        }
    )


def write_strategy(
    profiles_df: DataFrame, playbook_df: DataFrame, release: Release
) -> Tables:
    strategy_df = segments.sort_by_customer_count(
        segments.segment_strategy(profiles_df, playbook_df)
    )
    return release.write_all({"segment_strategy": strategy_df})


def write_model_quality(experiment: HoldoutExperiment, release: Release) -> Tables:
    """Write the metrics record (as JSON), the logistic coefficients and the boosted model's calibration table."""
    metrics_df = release.write("decline_model_metrics", experiment.metrics(), "json")
    tables = {
        "logistic_coefficients": experiment.logistic_coefficients(),
        "calibration_table": experiment.calibration(),
    }
    return {"decline_model_metrics": metrics_df, **release.write_all(tables)}


def write_segment_and_risk(
    segmentation: Segmentation, model: RiskModel, release: Release
) -> Tables:
    """Write the final customer table and save the fitted models and baseline for scoring later deliveries."""
    segments_df, scores_df = run_in_parallel(
        segmentation.spark, segmentation.customer_segments, model.scores
    )
    segment_risk_df = release.write(
        "segment_and_risk",
        risk.segment_and_risk(segments_df, stage_as_parquet(scores_df)),
    )
    FittedModels(segmentation.settings, segmentation.segmenter, model.scorer).store(
        release
    )
    write_baseline(segment_risk_df, segmentation.features, release)
    return {"segment_and_risk": segment_risk_df}


def write_customer_plan(
    features_df: DataFrame, playbook_df: DataFrame, settings: Settings, release: Release
) -> Tables:
    """Write customer segments and risk scores, the k selection results, and segment profiles and strategies."""
    segmentation = Segmentation(features_df, settings)
    tables = write_segment_and_risk(
        segmentation, RiskModel(features_df, settings), release
    )
    tables |= write_segments(segmentation, release)
    return tables | write_strategy(tables["segment_profiles"], playbook_df, release)


def write_campaign_lists(
    customers_df: DataFrame, playbook_df: DataFrame, release: Release
) -> DataFrame:
    """Write customer lists partitioned by strategy objective, e.g. ``campaign_lists/list=win_back``."""
    queue_df = risk.build_campaign_queue(customers_df, playbook_df).selectExpr(
        "*", f"{slugify_column('strategy_objective')} AS list"
    )
    return release.write("campaign_lists", queue_df, partition_by="list").drop("list")
