"""Input tables for the tests. All customers, purchases and corrupted values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from walletlens.sources import schemas

GROCERY = 1
ELECTRONICS = 2
GARDEN = 3
GROCERY_LOOK_ALIKE = 4
FOCAL, CASH, DEBIT, OTHER_CARD, WALLET, SECOND_FOCAL, VOUCHER, FOCAL_LOOK_ALIKE = range(
    1, 9
)

MEASURES = [
    "age",
    "annual_income",
    "store_visits",
    "utilisation",
    "programme_version",
    "legacy_index",
    "never_filled",
]

SCHEMAS = {
    "card_transactions": to_arrow_schema(schemas.TRANSACTIONS_SCHEMA),
    "card_customers": to_arrow_schema(schemas.CUSTOMERS_SCHEMA),
    "category_codes": to_arrow_schema(schemas.CATEGORIES_SCHEMA),
    "payment_codes": to_arrow_schema(schemas.PAYMENTS_SCHEMA),
    "segment_playbook": to_arrow_schema(schemas.PLAYBOOK_SCHEMA),
    "affiliate_base": pa.schema(
        {
            "customer_id": "int64",
            "sow": "double",
            "sow_delta": "double",
            "is_target": "string",
        }
        | dict.fromkeys(MEASURES, "double")
    ),
    "affiliate_scores": pa.schema(
        {
            "line_no": "int64",
            "customer_id": "int64",
            "cluster_id": "int64",
            "cluster_segment": "string",
            "decline_risk_score": "double",
        }
    ),
}

DEFAULT_TABLES = {
    "category_codes": [
        (GROCERY, "Grocery"),
        (ELECTRONICS, "Electronics"),
        (GARDEN, "Garden"),
        (GROCERY_LOOK_ALIKE, "grocery"),
    ],
    "payment_codes": [
        (FOCAL, "ABC Bank Credit Card"),
        (CASH, "Cash/UPI"),
        (DEBIT, " Debit (card)"),
        (OTHER_CARD, "Other Bank Credit Card"),
        (WALLET, "XYZ Wallet"),
        (SECOND_FOCAL, "ABC Bank Credit Card"),
        (VOUCHER, "Gift 'voucher' ${x}"),
        (FOCAL_LOOK_ALIKE, "abc bank credit-card"),
    ],
    "segment_playbook": [
        ("Dormant Cardholders", 'Never used, "yet"', "A welcome\nbonus", "Activation")
    ],
}


def make_transaction(
    transaction_id, customer_id=1, day="1-3-2025", amount=10, payment=FOCAL, **overrides
) -> dict:
    """Build a valid sale row, or a return if the amount is negative, with any column ``overrides`` applied."""
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "transaction_date": day,
        "transaction_type": "Sale" if amount > 0 else "Return",
        "transaction_amount": abs(Decimal(str(amount))),
        "number_of_transactions": 1 if amount > 0 else None,
        "category_code": GROCERY,
        "payment_code": payment,
        "delivery_date": date(2026, 1, 1),
    } | overrides


def make_customer(
    customer_id, open_date="2025-01-01", closed_date=None, **overrides
) -> dict:
    return {
        "customer_id": customer_id,
        "age": 40,
        "gender": "Female",
        "membership_type": "Prime",
        "credit_card_open_date": open_date,
        "credit_card_closed_date": closed_date,
        "credit_card_limit": 5000.0,
        "credit_card_apr": 20.0,
    } | overrides


def arrow_table(name: str, rows: list) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all seven tables in the standard layout. Omitted tables fall back to ``DEFAULT_TABLES`` or are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, (DEFAULT_TABLES | tables).get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def single_customer_tables() -> dict[str, list]:
    """Build tables for one customer whose dates span the supported range and whose spend in cents overflows int64."""
    max_amount = Decimal("9999999999999999.99")
    max_sales = [make_transaction(i, transaction_amount=max_amount) for i in range(12)]
    return {
        "card_transactions": [
            make_transaction(-1, day="1-1-1678"),
            make_transaction(-2, day="31-12-2261"),
            *max_sales,
        ],
        "card_customers": [make_customer(1, "1678-1-1", age=None, gender=None)],
        "affiliate_base": [
            {"customer_id": 1, "sow": 0.5, "is_target": "yes", "age": 30}
        ],
        "affiliate_scores": [(1, 1, 0, "Only", 0.3)],
    }


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Build small tables with many nulls, duplicates, conflicts, ties, skewed keys and malformed strings."""
    rng = random.Random(seed)
    return {
        "card_transactions": _make_edge_case_transactions(rng),
        "card_customers": _make_edge_case_customers(rng),
        **_make_edge_case_affiliate_tables(rng),
    }


def _inject_faults(
    rng: random.Random, row: dict, faults: dict[str, list], rate: float
) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in faults.items()
        if rng.random() < rate
    }


def _make_edge_case_transactions(rng: random.Random) -> list[dict]:
    dates = [
        None,
        "",
        "30-02-2024",
        "3-4-24",
        "1-1-2024 ",
        "1-1-2024\n",
        "1-1-1677",
        "٣-4-2024",
        "0-1-2024",
    ]
    faults = {
        "transaction_id": [None, 7],
        "customer_id": [None, 999],
        "transaction_date": dates,
        "transaction_type": [None, None, "", "sale", "Sale ", 'a "note",\r\nwith \\ é'],
        "transaction_amount": [
            None,
            Decimal(0),
            Decimal("-0.01"),
            Decimal("99999999999.99"),
        ],
        "number_of_transactions": [None, 0, 3, -2],
        "category_code": [None, 99],
        "payment_code": [None, 99],
    }
    rows = []
    for transaction_id in range(1500):
        day = date(2023, 11, 1) + timedelta(rng.randrange(500))
        row = make_transaction(
            transaction_id,
            customer_id=1 if rng.random() < 1 / 3 else rng.randrange(110),
            day=rng.choice([f"{day:%d-%m-%Y}", f"{day.day}-{day.month}-{day.year}"]),
            amount=rng.choice([10, 10, 20, 25.5, 0.1, 0.2, 500, -10, -20, -0.3]),
            payment=rng.choice([FOCAL, FOCAL, *range(1, 9)]),
            category_code=rng.randint(1, 4),
            delivery_date=day + timedelta(rng.choice([-1, 1, 1, 1, 2, 90])),
        )
        rows.append(_inject_faults(rng, row, faults, 0.02))
    for row in rng.choices(rows, k=200):
        redelivered_row = row | {
            "delivery_date": row["delivery_date"] - timedelta(rng.choice([0, 400]))
        }
        rows.append(_inject_faults(rng, redelivered_row, faults, 0.06))
    rng.shuffle(rows)
    return rows


def _make_edge_case_customers(rng: random.Random) -> list[dict]:
    dates = [
        None,
        "",
        "2024-02-30",
        "9999-12-31",
        "2024-1-1 ",
        "1-1-2024",
        "2030-1-1",
        "2020-2-29",
    ]
    faults = {
        "customer_id": [None],
        "age": [None, 124],
        "gender": [None, "nan", "", "it's \\ ${env:HOME}"],
        "membership_type": [None, "prime", "Prime ", "a `note`\nof two.lines"],
        "credit_card_open_date": dates,
        "credit_card_closed_date": dates,
        "credit_card_limit": [None, math.nan, math.inf],
        "credit_card_apr": [None, -math.inf],
    }
    rows = []
    for customer_id in range(2, 120):
        open_date = date(2023, 1, 1) + timedelta(rng.randrange(600))
        closed_date = rng.choice(
            [None, None, str(open_date + timedelta(rng.randrange(-5, 800)))]
        )
        age = rng.randint(18, 80)
        gender = rng.choice(["Female", "Male"])
        row = make_customer(
            customer_id, str(open_date), closed_date, age=age, gender=gender
        )
        rows.append(_inject_faults(rng, row, faults, 0.06))
    return [
        make_customer(1, "2023-1-1"),
        *rows,
        *(_inject_faults(rng, row, faults, 0.1) for row in rng.choices(rows, k=16)),
    ]


def _make_edge_case_affiliate_tables(rng: random.Random) -> dict[str, list]:
    invalid = [None, math.nan, math.inf, -math.inf]
    faults = {
        "sow": [*invalid, 7.5, -3.0],
        "sow_delta": invalid,
        "utilisation": invalid,
        "store_visits": [None, math.nan],
    }
    outcomes = [
        "Declining",
        " YES\u00a0",
        "\ttrue\n",
        "1",
        "1.0",
        "Stable",
        "no",
        "",
        None,
        "y es",
        "\u200byes",
    ]
    base_rows = [
        {
            "customer_id": customer_id,
            "sow": rng.choice([0.0, 1.0, rng.random(), rng.random(), rng.random()]),
            "sow_delta": rng.gauss(0, 0.2),
            "is_target": rng.choice(outcomes),
            "age": rng.gauss(40 + 5 * (customer_id % 4), 5),
            "annual_income": rng.gauss(5e4 + 1e4 * (customer_id % 4), 1e4),
            "store_visits": rng.randrange(30),
            "utilisation": rng.random(),
            "programme_version": 0.1,
            "legacy_index": rng.random() if customer_id % 4 == 0 else None,
        }
        for customer_id in range(400)
    ]
    segment_names = ["Steady", "steady", "Steady ", "Élite, In-Store", None]
    edge_case_scores = [*invalid, 0.0, -0.0, 1.5]
    score_rows = [
        (
            line_no,
            customer_id := rng.choice([None, 5, 5, *rng.choices(range(1, 420), k=6)]),
            None if customer_id is None or rng.random() < 0.1 else customer_id % 4,
            rng.choice(segment_names),
            rng.choice(
                [
                    0.5,
                    0.5,
                    round(rng.random(), 1),
                    rng.random(),
                    rng.choice(edge_case_scores),
                ]
            ),
        )
        for line_no in rng.sample(range(1, 5000), 900)
    ]
    # Customer 0 is the only member of its cluster and segment, so their sow and sow_delta are entirely null.
    base_rows = [
        base_rows[0] | {"sow": None, "sow_delta": None},
        *(_inject_faults(rng, row, faults, 0.1) for row in base_rows[1:]),
    ]
    return {
        "affiliate_base": base_rows,
        "affiliate_scores": [(0, 0, 9, "Alone", 0.5), *score_rows],
    }
