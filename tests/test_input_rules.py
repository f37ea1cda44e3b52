"""Test input cleaning, quarantine and strict mode. Invalid rows are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_same_table, run_sql
from tests.deliveries import (
    CASH,
    DEFAULT_TABLES,
    GARDEN,
    make_edge_case_tables,
    make_customer,
    make_transaction,
    write_tables,
)
from walletlens.errors import DataQualityError
from walletlens.operators.lookups import MAX_INLINE_CODES
from walletlens.queries import features_sql, quality, quality_sql
from walletlens.queries.context import load_study

VALID_TABLES = {
    "card_transactions": [make_transaction(1)],
    "card_customers": [make_customer(1)],
    **DEFAULT_TABLES,
}


def test_conflicting_rows_with_same_id_are_both_quarantined(spark, tmp_path):
    conflicts = [
        ({}, {"customer_id": 2}),
        ({}, {"customer_id": None}),
        ({"customer_id": 0}, {"customer_id": None}),
        ({}, {"transaction_date": "2-3-2025"}),
        ({}, {"transaction_date": "01-03-2025"}),
        ({"transaction_date": "1-03-2025"}, {"transaction_date": "01-3-2025"}),
        ({"transaction_date": "1-11-2025"}, {"transaction_date": "11-1-2025"}),
        ({}, {"transaction_date": None}),
        ({}, {"transaction_type": None}),
        ({}, {"transaction_type": "Return"}),
        ({"transaction_type": None}, {"transaction_type": "Refund"}),
        ({}, {"transaction_amount": Decimal("10.01")}),
        ({}, {"transaction_amount": None}),
        ({"amount": -10}, {"amount": -10, "number_of_transactions": 0}),
        (
            {"amount": -10, "number_of_transactions": 1},
            {"amount": -10, "number_of_transactions": 2},
        ),
        ({}, {"category_code": GARDEN}),
        ({}, {"category_code": None}),
        ({}, {"payment_code": CASH}),
    ]
    rows = [
        make_transaction(txn_id, **overrides)
        for txn_id, pair in enumerate(conflicts)
        for overrides in pair
    ]
    redelivered = [
        make_transaction(99, None, amount=-10, delivery_date=date(2025, 3, day))
        for day in (2, 9)
    ]
    study = load_study(
        spark, write_tables(tmp_path, card_transactions=rows + redelivered)
    )

    assert [(row.transaction_id, row.net_amount) for row in study.clean.collect()] == [
        (99, -10)
    ]
    rejected = study.quarantined_transactions().collect()
    assert [row.reasons.split(",")[0] for row in rejected] == ["duplicate_id"] * len(
        rows
    )


def test_duplicate_lookup_code_fails_enrichment_to_prevent_fan_out(spark, tmp_path):
    duplicate_lookup = {
        "payment_codes": [*VALID_TABLES["payment_codes"], (CASH, "Again")]
    }
    with pytest.raises(DataQualityError, match="Repeated payment_code"):
        load_study(
            spark, write_tables(tmp_path, **VALID_TABLES | duplicate_lookup)
        ).enriched.collect()


def test_lookups_over_inline_limit_fall_back_to_join(spark, as_if_large, tmp_path):
    unused_codes = [
        (code, f"Unused {code}") for code in range(1000, 1000 + MAX_INLINE_CODES)
    ]
    large_lookups = {
        name: DEFAULT_TABLES[name] + unused_codes
        for name in ("category_codes", "payment_codes")
    }
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=2), **large_lookups)
    assert_same_table(
        load_study(spark, data_dir).features,
        run_sql(features_sql.CUSTOMER_FEATURES, data_dir),
    )
    assert_same_table(
        quality.check_orphan_codes(spark, data_dir),
        run_sql(quality_sql.CHECK_ORPHAN_CODES, data_dir),
    )
