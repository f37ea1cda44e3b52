"""Tests for out-of-time backtesting and scoring new customers with models fitted on earlier data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparing import index_by_customer, run_sql
from tests.deliveries import make_edge_case_tables, write_tables
from walletlens.plans.backtest import get_last_fiscal_year_end
from walletlens.queries import features_sql, risk
from walletlens.queries.preparation_sql import (
    ACTIVE_PERIOD_TRANSACTIONS,
    CLEAN_TRANSACTIONS,
)
from walletlens.session import run_in_parallel


def test_cutoff_is_strictly_before_study_end():
    assert get_last_fiscal_year_end(date(2025, 7, 31), 8) == date(2024, 7, 31)
    assert get_last_fiscal_year_end(date(2025, 8, 1), 8) == date(2025, 7, 31)
    assert get_last_fiscal_year_end(date(2025, 12, 31), 1) == date(2024, 12, 31)


def test_backtest_scores_do_not_leak_future_data(spark, awkward_dir, tmp_path):
    pre_cutoff = run_sql(
        f"FROM ({CLEAN_TRANSACTIONS}) WHERE transaction_date <= '2024-07-31'",
        awkward_dir,
    )
    tables = make_edge_case_tables(seed=1)
    pre_cutoff_ids = set(pre_cutoff["transaction_id"].to_pylist())
    tables["card_transactions"] = [
        row
        for row in tables["card_transactions"]
        if row["transaction_id"] in pre_cutoff_ids
    ]
    backtest_df, expected_df = run_in_parallel(
        spark,
        lambda: risk.decline_backtest(spark, awkward_dir),
        lambda: risk.decline_risk_scores(spark, write_tables(tmp_path, **tables)),
    )
    actual = index_by_customer(backtest_df)
    common_columns = ["trend_status", "decline_risk_score"]
    pd.testing.assert_frame_equal(
        actual[common_columns], index_by_customer(expected_df)[common_columns]
    )

    sow_after_sql = f"""
        SELECT customer_id, sum(if(is_abc_bank_credit_card, net_amount, 0))::DOUBLE / sum(net_amount)::DOUBLE AS sow
        FROM ({ACTIVE_PERIOD_TRANSACTIONS}) WHERE transaction_date > '2024-07-31' GROUP BY 1 HAVING sum(net_amount) > 0
    """
    np.testing.assert_allclose(
        actual.sow_after,
        index_by_customer(run_sql(sow_after_sql, awkward_dir)).sow.reindex(
            actual.index
        ),
    )
    labeled = actual[actual.sow_after.between(0, 1)]
    declined = labeled.sow_after - labeled.sow_before <= -0.05
    assert actual.declined_later.dropna().to_dict() == declined.to_dict()

    release_dir = Path(backtest_df.inputFiles()[0].removeprefix("file:")).parents[1]
    [auc] = pd.read_parquet(release_dir / "backtest_metrics").auc_roc
    assert auc == pytest.approx(
        brute_force.auc(declined.astype(int), labeled.decline_risk_score)
    )
    deciles = pd.read_parquet(release_dir / "backtest_deciles").set_index("risk_decile")
    assert (
        deciles.known_outcomes.to_dict()
        == actual.groupby("risk_decile").declined_later.count().to_dict()
    )


def test_customers_without_trend_before_latest_year_are_new(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables(seed=1)
    tables["card_transactions"] = [
        row for row in tables["card_transactions"] if row["delivery_date"].year < 2025
    ]
    had_trend, has_trend = (
        index_by_customer(run_sql(features_sql.TREND_STATUS, folder)).trend_status
        != "Undetermined"
        for folder in (write_tables(tmp_path, **tables), awkward_dir)
    )
    scored = index_by_customer(risk.score_new_customers(spark, awkward_dir))
    assert scored.is_new.any() and scored.is_new.equals(has_trend & ~had_trend)
    assert scored.previous_score.notna().equals(
        had_trend
    ) and scored.decline_risk_score.notna().equals(has_trend)
    assert set(scored.cluster_segment) <= set(scored.previous_segment)


def test_empty_training_set_yields_no_clusters_or_scores(
    spark, single_customer_dir, empty_dir
):
    [row] = risk.score_new_customers(spark, single_customer_dir).collect()
    assert (row.is_new, row.previous_segment) == (True, "Dormant Cardholders") and set(
        row[5:]
    ) == {None}
    assert risk.decline_backtest(spark, empty_dir).collect() == []
