"""Test that approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparing import run_sql
from walletlens.queries import (
    evaluation,
    evaluation_sql,
    portfolio,
    preparation_sql,
    reports,
    reports_sql,
    segments,
)
from walletlens.queries.segments_sql import POPULATION_CTES
from walletlens.settings import LOG_TRANSFORMED_FEATURES


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(
    estimate: float, values, quantile: float, relative_error: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    ranks = np.clip(
        [
            math.floor((quantile - relative_error) * n),
            math.ceil((quantile + relative_error) * n) + 1,
        ],
        1,
        n,
    )
    assert (
        sorted_values[ranks[0] - 1] - 1e-12
        <= estimate
        <= sorted_values[ranks[1] - 1] + 1e-12
    )


def test_winsor_limits_are_within_rank_error(spark, folder):
    measurable_sql = f"WITH {POPULATION_CTES} FROM routed WHERE segment_population = 'Measurable-SoW'"
    exact = run_sql(measurable_sql, folder).to_pandas()
    estimates = segments.approx_winsor_limits(spark, folder).collect()
    assert len(estimates) == 13
    for name, num_customers, lower, upper in estimates:
        values = (
            np.log1p(exact[name].clip(lower=0))
            if name in LOG_TRANSFORMED_FEATURES
            else exact[name]
        )
        assert num_customers == len(exact)
        assert_near_rank(lower, values, 0.005, 0.0005)
        assert_near_rank(upper, values, 0.995, 0.0005)


def test_segment_quartiles_are_within_rank_error(spark, folder):
    segment_risk = (
        run_sql(reports_sql.ATTACH_SEGMENT_RISK, folder)
        .to_pandas()
        .dropna(subset="share_of_wallet")
    )
    exact = dict(list(segment_risk.groupby("segment_name").share_of_wallet))
    estimates = reports.approx_segment_quartiles(spark, folder).collect()
    assert {row.segment_name: row.value_count for row in estimates} == {
        name: len(v) for name, v in exact.items()
    }
    for name, _, *quartiles in estimates:
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert_near_rank(estimate, exact[name], quantile, 0.001)


def test_distinct_cardholders_per_payment_method_are_within_tolerance(spark, folder):
    counts_sql = f"""
        SELECT date_trunc('month', transaction_date)::DATE, payment_method, count(*), count(DISTINCT customer_id)
        FROM ({preparation_sql.ACTIVE_PERIOD_TRANSACTIONS}) GROUP BY ALL
    """
    exact = sorted(
        tuple(row.values()) for row in run_sql(counts_sql, folder).to_pylist()
    )
    expected = [
        (*fields, pytest.approx(num_customers, rel=0.05, abs=2))
        for *fields, num_customers in exact
    ]
    assert (
        sorted(map(tuple, portfolio.approx_method_reach(spark, folder).collect()))
        == expected
    )


def test_approx_roc_points_lie_on_exact_curve(spark, folder):
    exact = run_sql(
        f"FROM ({evaluation_sql.ROC_CURVE}) ORDER BY false_positives, true_positives",
        folder,
    ).to_pandas()
    fpr_pct, tpr = np.array(
        sorted(evaluation.approx_roc_curve(spark, folder).collect())
    ).T
    assert (
        list(fpr_pct) == list(range(101)) and tpr[-1] == 1 and (np.diff(tpr) >= 0).all()
    )
    # FPR + TPR is strictly increasing along the curve, so it identifies a unique point even on a vertical segment.
    rate_sum = exact.false_positive_rate + exact.true_positive_rate
    np.testing.assert_allclose(
        np.interp(fpr_pct / 100 + tpr, rate_sum, exact.true_positive_rate),
        tpr,
        atol=1e-9,
    )
