"""Declared schemas of the input tables. Dates that arrive as strings remain strings until they are validated."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS_SCHEMA = _build_schema(
    transaction_id=LongType(),
    customer_id=LongType(),
    transaction_date=StringType(),
    transaction_type=StringType(),
    transaction_amount=DecimalType(18, 2),
    number_of_transactions=LongType(),
    category_code=LongType(),
    payment_code=LongType(),
    delivery_date=DateType(),
)

CUSTOMERS_SCHEMA = _build_schema(
    customer_id=LongType(),
    age=LongType(),
    gender=StringType(),
    membership_type=StringType(),
    credit_card_open_date=StringType(),
    credit_card_closed_date=StringType(),
    credit_card_limit=DoubleType(),
    credit_card_apr=DoubleType(),
)

CATEGORIES_SCHEMA = _build_schema(category_code=LongType(), category=StringType())

PAYMENTS_SCHEMA = _build_schema(payment_code=LongType(), payment_method=StringType())

INPUT_SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "categories": CATEGORIES_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
}

PLAYBOOK_SCHEMA = _build_schema(
    cluster_segment=StringType(),
    segment_story=StringType(),
    recommended_offer=StringType(),
    strategy_objective=StringType(),
)

# Columns sent by the point-of-sale system. Rows that match on all of them are duplicates, regardless of delivery date.
TRANSACTION_VALUE_COLUMNS = [
    name for name in TRANSACTIONS_SCHEMA.names if name != "delivery_date"
]

# Only the incremental jobs need the delivery date.
OPTIONAL_COLUMNS = ("delivery_date",)
