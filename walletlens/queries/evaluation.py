"""Queries that evaluate affiliate-supplied risk scores against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import evaluation
from walletlens.operators.evaluation import RankingMetrics, GroupedThresholdMetrics
from walletlens.queries.context import load_report


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact area under the ROC curve."""
    return GroupedThresholdMetrics(load_report(spark, data_dir).scored).roc_auc()


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average precision and the positive base rate, which is the baseline for a random classifier."""
    return GroupedThresholdMetrics(
        load_report(spark, data_dir).scored
    ).average_precision()


def precision_recall_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts, precision and recall, treating scores >= 0.5 as positive predictions."""
    return evaluation.compute_precision_recall(load_report(spark, data_dir).scored)


def top_decile_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision for the top 10% of customers by risk score."""
    return RankingMetrics(load_report(spark, data_dir).scored).top_decile_precision()


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean squared error between scores and outcomes."""
    return evaluation.compute_brier_score(load_report(spark, data_dir).scored)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and observed decline rates for ten score-quantile bins."""
    return GroupedThresholdMetrics(
        load_report(spark, data_dir).scored
    ).calibration_table()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve with redundant points removed."""
    return load_report(spark, data_dir).roc_thresholds().roc_curve()


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 101-point ROC curve that is small enough to plot regardless of customer count."""
    return load_report(spark, data_dir).roc_thresholds().roc_by_percent()


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall at every threshold."""
    return GroupedThresholdMetrics(load_report(spark, data_dir).scored).pr_curve()


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and targeting decile of each scored customer."""
    return RankingMetrics(load_report(spark, data_dir).scored).score_deciles()


def lift_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative gains and lift by decile, for deciding how many customers to target."""
    return RankingMetrics(load_report(spark, data_dir).scored).lift_gains()


def report_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROC AUC and average precision, overall and per segment, to compare ranking quality across segments."""
    return load_report(spark, data_dir).scorecard()
