"""Tests for physical plan properties that affect scalability: scans, shuffles, joins and windows."""

from __future__ import annotations

import re

import pytest

from walletlens.operators import features, shares
from walletlens.operators.evaluation import RankingMetrics
from walletlens.queries import preparation
from walletlens.queries.context import load_report, load_study


@pytest.fixture(scope="module")
def study(spark, small_dir):
    return load_study(spark, small_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each hash shuffle in the plan."""
    return re.findall(r"Arguments: hashpartitioning\((\w+)", plan)


def test_cleaning_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    study, plan_of
):
    plan = plan_of(study.clean)
    assert (
        get_shuffle_keys(plan) == ["transaction_id"] and plan.count("ReadSchema") == 1
    )
    assert "partial_min" in plan and not re.search("Sort|Join|Python", plan)


def test_customer_features_scan_transactions_once(study, plan_of):
    plan = plan_of(
        features.customer_features(study.cardholders, study.ledger, study.period)
    )
    assert get_shuffle_keys(plan) == ["customer_id"] and plan.count("ReadSchema") == 1


def test_preparation_shuffles_raw_feed_once_without_auto_broadcast(
    spark, as_if_large, small_dir, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    checkpoint = dataframe_cls.checkpoint
    write = dataframe_cls.write.fget

    def capture_plan(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().executedPlan().toString()
        ) or action(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan(checkpoint))
    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan(write)))
    preparation.prepare_transactions(spark, small_dir)
    dedup_plan, rejected_rows_plan = [
        plan for plan in plans if "transaction_date:string" in plan
    ]
    assert (
        dedup_plan.count("Exchange hashpartitioning") == 1 and "Join" not in dedup_plan
    )
    # The broadcast join that filters on rejected IDs runs between the scan and the only shuffle.
    assert re.findall(r"Exchange hash|\w+Join", rejected_rows_plan) == [
        "Exchange hash",
        "BroadcastHashJoin",
    ]


def test_monthly_panel_is_densified_without_join_or_shuffle(study, plan_of):
    plan = plan_of(shares.monthly_sow(study.ledger, study.period))
    assert "Join" not in plan and plan.index("Generate") < plan.index("Exchange")
    assert not re.search("ReadSchema: .*(category|transaction_id)", plan)


def test_evaluation_prunes_unused_columns(spark, small_dir, plan_of):
    assert set(
        re.findall(
            "ReadSchema: struct<(.*)>", plan_of(load_report(spark, small_dir).scored)
        )
    ) == {
        "customer_id:bigint,is_target:string",
        "line_no:bigint,customer_id:bigint,decline_risk_score:double",
    }


def test_customer_ranking_windows_are_partitioned_by_range(spark, medium_dir, plan_of):
    plan = plan_of(
        RankingMetrics(load_report(spark, medium_dir).scored).score_deciles()
    )
    customer_windows = [
        window
        for window in re.findall(r"windowspecdefinition\(([^(]*)", plan)
        if "_key0" in window
    ]
    assert customer_windows and all(
        window.startswith("_range") for window in customer_windows
    )
