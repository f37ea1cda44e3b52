"""Test share-of-wallet rules against hand-calculated results for a small one-year dataset."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.deliveries import CASH, FOCAL, make_customer, make_transaction, write_tables
from walletlens.errors import DataQualityError
from walletlens.operators import features, history, portfolio, rivals, segments, shares
from walletlens.plans.study import WalletStudy
from walletlens.queries.portfolio import refresh_trend_changes
from walletlens.settings import PaymentMethod, Settings
from walletlens.sources.inputs import open_inputs

PURCHASES = {
    1: [
        ("1-1", 80, FOCAL),
        ("1-1", 20, CASH),
        ("31-12", 20, FOCAL),
        ("31-12", 80, CASH),
    ],
    2: [("1-3", 100, FOCAL), ("1-3", -50, CASH)],
    3: [("1-3", -20, FOCAL), ("1-3", 100, CASH)],
    4: [("1-3", 0.1, CASH), ("1-3", 0.2, CASH), ("1-3", -0.3, CASH)],
    5: [("1-2", 10, CASH)],
    7: [("2-1", 10, FOCAL), ("3-1", 10, CASH), ("4-1", 10, CASH), ("5-1", 10, CASH)],
    8: [("1-3", 10, CASH)],
    9: [("2-7", 35, FOCAL), ("2-7", 65, CASH), ("3-7", 30, FOCAL), ("3-7", 70, CASH)],
    10: [("31-7", 10, FOCAL), ("1-8", 10, FOCAL)],
    12: [("2-7", 40, FOCAL), ("2-7", 60, CASH), ("3-7", 35, FOCAL), ("3-7", 65, CASH)],
}
CARDS = {
    5: ("2025-06-01",),
    6: (None,),
    7: ("2025-01-01", "2025-01-04"),
    8: ("2026-02-01",),
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    purchases = [
        (customer_id, f"{day}-2025", *rest)
        for customer_id, rows in PURCHASES.items()
        for day, *rest in rows
    ]
    rows = [make_transaction(txn_id, *row) for txn_id, row in enumerate(purchases)]
    rows += [make_transaction(100, 6, "15-1-2026"), make_transaction(None, 13)]
    customers = [
        make_customer(customer_id, *CARDS.get(customer_id, ()))
        for customer_id in range(1, 14)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("hand"),
        card_transactions=rows,
        card_customers=customers,
    )
    return WalletStudy(open_inputs(spark, data_dir))


@pytest.fixture(scope="module")
def base(study):
    return {
        row.customer_id: row
        for row in segments.segment_population(study.features).collect()
    }


@pytest.fixture(scope="module")
def halves(study):
    return {
        row.customer_id: row
        for row in study.share_tables()["half_window_sow"].collect()
    }


def test_non_cardholder_is_dropped_and_does_not_extend_study_period(study, base):
    assert (study.period.start, study.period.end) == (
        date(2025, 1, 1),
        date(2025, 12, 31),
    )
    assert 6 not in base


def test_decreasing_sow_is_classified_as_declining(base, halves):
    assert (base[1].sow_lifetime, halves[1].sow_h1, halves[1].sow_h2) == (0.5, 0.8, 0.2)
    assert (
        base[1].trend_status,
        base[1].tenure_days,
        halves[1].observed_active_window_days,
    ) == ("Declining", 364, 365)


def test_out_of_bounds_sow_from_returns_is_flagged_not_clipped(base):
    assert (base[2].sow_lifetime, base[2].is_cross_channel_return_skewed) == (2.0, True)
    assert (base[3].sow_lifetime, base[3].is_abc_return_dominated) == (-0.25, True)
    for customer_id in (2, 3):
        assert (
            base[customer_id].lifetime_sow_out_of_bounds,
            base[customer_id].segment_population,
        ) == (True, "Measurable-SoW")


def test_fully_returned_purchases_net_to_exactly_zero(base):
    assert (base[4].monetary, base[4].sow_lifetime, base[4].segment_population) == (
        0,
        None,
        "Return-Heavy/Anomalous",
    )


def test_unused_cards_are_dormant(base):
    assert (base[5].recency_days, base[5].tenure_days, base[5].grocery_pct) == (
        213,
        213,
        None,
    )
    assert {(base[n].segment_population, base[n].trend_status) for n in (5, 11)} == {
        ("Dormant", "Undetermined")
    }


def test_single_null_id_transaction_counts_as_spend_but_not_activity(base):
    assert (base[13].monetary, base[13].avg_ticket, base[13].n_active_rows) == (
        10,
        10,
        0,
    )
    assert (base[13].has_measurable_sow, base[13].segment_population) == (
        True,
        "Dormant",
    )


def test_active_window_includes_close_date_and_allows_noon_midpoint(base, halves):
    assert (base[7].sow_lifetime, base[7].recency_days) == (1 / 3, 361)
    assert (halves[7].active_window_midpoint, halves[7].sow_h1, halves[7].sow_h2) == (
        datetime(2025, 1, 2, 12),
        1,
        0,
    )


def test_card_opened_after_study_end_has_empty_active_window(base, halves):
    assert (
        halves[8].observed_active_window_days,
        halves[8].active_window_midpoint,
    ) == (0, None)
    assert base[8].tenure_days == -32


def test_trend_threshold_applies_to_unrounded_difference(base):
    assert [base[customer_id].trend_status for customer_id in (9, 12, 10)] == [
        "Stable",
        "Declining",
        "Undetermined",
    ]


def test_monthly_sow_has_no_gaps_and_fiscal_year_starts_in_august(study):
    months = study.share_tables()["monthly_sow"].orderBy("month_start").collect()
    assert [row.sow_month for row in months if row.customer_id == 1] == [
        0.8,
        *[None] * 10,
        0.2,
    ]
    assert [
        row.month_start.month for row in months if row.customer_id in (5, 8)
    ] == list(range(6, 13))
    periods = [
        (m.fiscal_year, m.fiscal_month, m.fiscal_quarter)
        for m in months
        if m.customer_id == 10 and m.sow_month
    ]
    assert periods == [(2025, 12, 4), (2026, 1, 1)]


def test_cohort_sow_is_computed_per_quarter(study):
    cohorts_df = portfolio.compute_cohort_sow(
        study.ledger.filter("customer_id IN (1, 7)"), study.period
    )
    assert sorted(cohorts_df.drop("sow").collect()) == [
        (2025, 2, 0, 2, 130, 90),
        *((2025, 2, age, 1, 0, 0) for age in (1, 2, 3)),
        (2025, 2, 4, 1, 100, 20),
    ]


def test_payment_drift_shows_declining_customers_shifting_to_cash(study):
    drift_df = portfolio.compute_payment_drift(study.ledger, study.period).filter(
        "trend_status = 'Declining'"
    )
    assert sorted(
        drift_df.select(
            "payment_method", "h1_spend", "h2_spend", "share_change"
        ).collect()
    ) == [
        ("ABC Bank Credit Card", 130, 55, 55 / 220 - 130 / 210),
        ("Cash/UPI", 80, 165, 165 / 220 - 80 / 210),
    ]


def test_sow_ecdf_thresholds_are_inclusive(study):
    ecdf = {
        row.sow_percent: row
        for row in portfolio.compute_sow_ecdf(study.cardholders, study.ledger).collect()
    }
    # The shares are -0.25, 0.325, 1/3, 0.375, 0.5, 1, 1 and 2.
    assert [
        ecdf[percent].customers_at_or_below for percent in (0, 30, 35, 45, 50, 100)
    ] == [1, 1, 3, 4, 5, 7]
    assert ecdf[100].cumulative_share == 7 / 8


def test_refresh_returns_only_customers_with_changed_trend(spark, tmp_path):
    initial_load = [
        (customer_id, day, 10, FOCAL)
        for customer_id in (1, 2)
        for day in ("1-1-2025", "30-11-2025")
    ]
    rows = [
        make_transaction(txn_id, *row, delivery_date=date(2025, 12, 31))
        for txn_id, row in enumerate(initial_load)
    ]
    rows += [
        make_transaction(8, 1, "29-11-2025", 30, CASH),
        make_transaction(9, 2, "29-11-2025", 30, FOCAL),
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=rows,
        card_customers=[make_customer(1), make_customer(2)],
    )
    assert refresh_trend_changes(spark, data_dir).collect() == [
        (1, "Stable", "Declining", 0, -0.75)
    ]


def test_feature_history_is_point_in_time_correct(study):
    history_df = history.build_feature_history(
        study.cardholders, study.ledger, study.period
    ).filter("customer_id = 1")
    columns = [
        "snapshot_date",
        "recency_days",
        "sow_lifetime",
        "trend_status",
        "previous_status",
    ]
    rows = sorted(history_df.select(columns).collect())
    assert len(rows) == 5 and rows[0] == (
        date(2025, 1, 31),
        30,
        0.8,
        "Undetermined",
        None,
    )
    assert rows[-1] == (date(2025, 12, 31), 0, 0.5, "Declining", "Undetermined")


def test_recapture_requires_open_card_and_competitor_spend(study):
    actual = {
        row.customer_id: row[1:]
        for row in rivals.find_recapture_opportunities(
            study.ledger, study.period
        ).collect()
    }
    assert set(actual) == {1, 3, 9, 12} and actual[1] == (
        "Declining",
        "Grocery",
        200,
        100,
        0.5,
        "Cash/UPI",
        100,
    )


def test_pivot_creates_share_column_per_observed_payment_method(study):
    slugs = rivals.get_method_slugs(study.ledger)
    wide_df = rivals.pivot_method_shares(
        rivals.compute_method_share_trends(study.ledger, slugs, study.period), slugs
    )
    expected = {
        "customer_id": 3,
        "payment_pct_abc_bank_credit_card": -0.25,
        "payment_pct_cash_upi": 1.25,
    }
    assert wide_df.filter("customer_id = 3").first().asDict() == expected


def test_study_supports_custom_programme_settings(study):
    settings = Settings(
        focal_method="Cash/UPI",
        fiscal_start_month=1,
        named_categories=("Garden",),
        payment_methods=(PaymentMethod("cash_upi", "Cash Users"),),
    )
    cash_study = WalletStudy(study.inputs, settings)
    customer = cash_study.features.filter("customer_id = 1").first()
    assert customer.trend_status == "Improving"
    assert (customer.garden_pct, customer.other_pct, customer.payment_pct_cash_upi) == (
        0,
        1,
        0.5,
    )
    quarters = (
        cash_study.share_tables()["quarterly_sow"]
        .filter("customer_id = 1")
        .orderBy("fiscal_quarter")
        .collect()
    )
    assert [(row.fiscal_year, row.sow_quarter) for row in quarters] == [
        (2025, s) for s in (0.2, None, None, 0.8)
    ]


def test_spend_can_be_aggregated_at_any_grain(study):
    ledger_df = study.ledger.filter("customer_id = 1")
    assert shares.summarize_spend(ledger_df, []).collect() == [(4, 200, 100, 0.5)]
    assert sorted(
        shares.summarize_spend(ledger_df, ["payment_method", "category"]).collect()
    ) == [
        ("ABC Bank Credit Card", "Grocery", 2, 100, 100, 1),
        ("Cash/UPI", "Grocery", 2, 100, 0, 0),
    ]


def test_flags_can_be_added_to_any_spend_table(spark):
    spend_df = spark.sql(
        "VALUES (1, 4), (5, 4), (-1, 4), (-1, 0) AS spend (card, everything)"
    )
    assert [
        tuple(row)[2:]
        for row in shares.add_share_and_flags(spend_df, "card", "everything").collect()
    ] == [
        (0.25, False, False, True, False),
        (1.25, False, True, False, True),
        (-0.25, True, False, False, True),
        (None, True, False, False, False),
    ]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda df: df.union(df.filter("customer_id = 3")),
            "Repeated customer_id in the feature table: 3",
        ),
        (
            lambda df: df.filter("customer_id != 11"),
            "11 feature rows for 12 cardholders",
        ),
        (
            lambda df: df.replace(50.0, 50.01, "monetary"),
            "differs from lifetime spend for customers: 2",
        ),
    ],
)
def test_corrupted_feature_table_fails_validation(study, damage, complaint):
    with pytest.raises(DataQualityError, match=complaint):
        features.verify_features(
            damage(study.features),
            study.cardholders,
            study.share_tables()["lifetime_sow"],
        )
