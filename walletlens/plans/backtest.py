"""Backtest decline risk scores as of the last fiscal year end against subsequent outcomes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from walletlens.functions.dates import date_literal
from walletlens.functions.sql import as_select_exprs, as_columns, double_literal
from walletlens.operators.enrichment import StudyPeriod
from walletlens.operators.evaluation import RankingMetrics
from walletlens.operators.features import customer_features
from walletlens.operators.shares import SPEND_AGGREGATES, build_spend_columns
from walletlens.plans.decline import RiskModel
from walletlens.plans.study import WalletStudy
from walletlens.sources.releases import Release
from walletlens.sources.scratch import checkpoint


def get_last_fiscal_year_end(
    study_end: date | None, fiscal_start_month: int
) -> date | None:
    """Return the last day of the latest fiscal year that ended before ``study_end``."""
    if study_end is None:
        return None
    return date(
        study_end.year - (study_end.month < fiscal_start_month), fiscal_start_month, 1
    ) - timedelta(1)


def run_backtest(study: WalletStudy) -> DataFrame:
    """Score eligible customers as of the cutoff date and flag whether their share declined afterwards.

    Features, training labels and the model use only rows up to the cutoff, which prevents data leakage.
    """
    settings = study.settings
    cutoff = date_literal(
        get_last_fiscal_year_end(study.period.end, settings.fiscal_start_month)
    )
    pre_cutoff_ledger = study.ledger.filter(f"transaction_date <= {cutoff}")
    features = checkpoint(
        customer_features(
            study.cardholders,
            pre_cutoff_ledger,
            StudyPeriod.of(pre_cutoff_ledger),
            settings,
        )
    )
    scores = checkpoint(
        RiskModel(features, settings)
        .scores()
        .select("customer_id", "decline_risk_score")
    )
    ranking_input = scores.dropna().selectExpr(
        "customer_id", "decline_risk_score AS score", "false AS is_positive"
    )
    post_cutoff_spend = (
        study.ledger.filter(f"transaction_date > {cutoff}")
        .groupBy("customer_id")
        .agg(*as_columns(SPEND_AGGREGATES))
    )

    joined = scores.join(
        features.select("customer_id", "trend_status", "sow_lifetime"), "customer_id"
    )
    joined = joined.join(
        RankingMetrics(ranking_input).score_deciles(), "customer_id", "left"
    ).join(post_cutoff_spend, "customer_id", "left")
    columns = {
        "cutoff_date": cutoff,
        "trend_status": "trend_status",
        "decline_risk_score": "decline_risk_score",
        "risk_decile": "decile",
        "sow_before": "sow_lifetime",
        **build_spend_columns(
            "later_", "sow_after", "coalesce(total, 0)", "coalesce(focal, 0)"
        ),
    }
    has_declined = (
        f"sow_after - sow_before <= -{double_literal(settings.trend_threshold)}"
    )
    outcomes = joined.selectExpr("customer_id", *as_select_exprs(columns))
    return outcomes.selectExpr(
        "*", f"if(sow_after BETWEEN 0 AND 1, {has_declined}, NULL) AS declined_later"
    )


def write_backtest(study: WalletStudy, release: Release) -> dict[str, DataFrame]:
    """Write per-customer backtest results, ranking metrics on known outcomes, and decline rates by risk decile."""
    results = release.write("decline_backtest", run_backtest(study))
    labeled_scores = results.selectExpr(
        "customer_id", "decline_risk_score AS score", "declined_later AS is_positive"
    ).dropna()
    metrics = {
        "customers": "count(*)",
        "known_outcomes": "count(declined_later)",
        "later_decline_rate": "avg(int(declined_later))",
    }
    deciles = (
        results.dropna(subset="risk_decile")
        .groupBy("risk_decile")
        .agg(*as_columns(metrics))
    )
    summaries = {
        "backtest_metrics": RankingMetrics(labeled_scores).stored().summary(),
        "backtest_deciles": deciles.orderBy("risk_decile"),
    }
    return {"decline_backtest": results} | release.write_all(summaries)
