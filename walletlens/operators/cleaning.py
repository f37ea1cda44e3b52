"""Validation rules and transformations that split raw input into clean and quarantined rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.dates import (
    fiscal_month,
    fiscal_periods,
    fiscal_year,
    parse_day_first,
    parse_year_first,
)
from walletlens.functions.numbers import finite_or_null
from walletlens.functions.sql import as_select_exprs, as_columns
from walletlens.operators.joins import with_group_totals
from walletlens.operators.key_filter import KeyBloomFilter, build_duplicate_key_filter
from walletlens.operators.lookups import Lookups
from walletlens.session import is_large
from walletlens.settings import DEFAULT_SETTINGS, Settings
from walletlens.sources.schemas import CUSTOMERS_SCHEMA, TRANSACTION_VALUE_COLUMNS
from walletlens.sources.scratch import checkpoint

# Each rule is a non-nullable predicate on the output of `add_validation_columns` that is true for an invalid row.
TRANSACTION_RULES = {
    "bad_amount": "NOT coalesce(transaction_amount > 0, false)",
    "unknown_category": "NOT known_category",
    "unknown_payment": "NOT known_payment",
    "bad_date": "parsed_date IS NULL",
    "missing_count": "number_of_transactions IS NULL AND NOT transaction_type <=> 'Return'",
    "bad_type": "coalesce(transaction_type NOT IN ('Sale', 'Return'), false)",
}

_TYPED_VALUES = (
    "customer_id",
    "parsed_date",
    "transaction_amount",
    "number_of_transactions",
    "category_code",
    "payment_code",
)
# Bit flags for what a valid row's typed values do not capture: transaction type, date zero-padding and allowed nulls.
_ROW_FLAGS = (
    "transaction_type = 'Sale'",
    "transaction_type = 'Return'",
    "startswith(transaction_date, '0')",
    "contains(transaction_date, '-0')",
    "customer_id IS NULL",
    "number_of_transactions IS NULL",
)

_OPEN_DATE = parse_year_first("credit_card_open_date")
_CLOSED_DATE = parse_year_first("credit_card_closed_date")
CARD_DATE_RULES = {
    "bad_open_date": f"credit_card_open_date IS NOT NULL AND {_OPEN_DATE} IS NULL",
    "bad_closed_date": f"credit_card_closed_date IS NOT NULL AND {_CLOSED_DATE} IS NULL",
}
CARDHOLDER_RULES = {
    "missing_id": "customer_id IS NULL",
    **CARD_DATE_RULES,
    "no_card": "credit_card_open_date IS NULL",
}


def passes(rules: Mapping[str, str]) -> str:
    return " AND ".join(f"NOT ({rule})" for rule in rules.values())


def reasons(rules: Mapping[str, str]) -> str:
    """Build a SQL expression listing the rules a row violates, comma-separated and empty for a valid row."""
    name_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in rules.items()
    )
    return f"concat_ws(',', {name_exprs})"


def version_range(columns: Sequence[str]) -> tuple[str, str]:
    """Return min and max aggregates that are equal exactly when a group's rows are identical, including nulls."""
    row_struct = f"struct({', '.join(columns)})"
    return f"min({row_struct})", f"max({row_struct})"


def build_date_lookup(transactions: DataFrame) -> DataFrame:
    """Map each distinct valid date string to its ``parsed_date``. Size is bounded by date range, not row count."""
    # explode blocks predicate pushdown: Spark would otherwise filter before the distinct and parse every row.
    parsed_date_expr = (
        f"explode(array({parse_day_first('transaction_date')})) AS parsed_date"
    )
    return checkpoint(
        transactions.select("transaction_date")
        .distinct()
        .selectExpr("*", parsed_date_expr)
        .dropna()
    )


def add_validation_columns(
    transactions: DataFrame, lookups: Lookups, date_lookup: DataFrame | None = None
) -> DataFrame:
    """Add the columns used by the validation rules and the resulting ``is_valid`` flag. Supports streaming input.

    If ``date_lookup`` (from ``build_date_lookup``) is given, dates are joined from it instead of parsed per row.
    """
    flagged = lookups.categories.flag_known(transactions, "known_category")
    flagged = lookups.payments.flag_known(flagged, "known_payment")
    if date_lookup is None:
        with_dates = flagged.selectExpr(
            "*", f"{parse_day_first('transaction_date')} AS parsed_date"
        )
    else:
        with_dates = flagged.join(F.broadcast(date_lookup), "transaction_date", "left")
    return with_dates.selectExpr("*", f"{passes(TRANSACTION_RULES)} AS is_valid")


def normalize_transactions(
    valid_rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive the typed date, signed amount and fiscal period for valid rows from ``add_validation_columns``."""
    columns = {name: name for name in TRANSACTION_VALUE_COLUMNS} | {
        "transaction_date": "parsed_date",
        "number_of_transactions": "if(transaction_type = 'Return', 0L, number_of_transactions)",
        "net_amount": "if(transaction_type = 'Sale', transaction_amount, -transaction_amount)",
        "fiscal_month": fiscal_month("parsed_date", settings.fiscal_start_month),
        "fiscal_year": fiscal_year("parsed_date", settings.fiscal_start_month),
    }
    return valid_rows.selectExpr(*as_select_exprs(columns), *keep)


def recompute_derived_columns(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute the derived columns of clean transactions so they can be pruned from upstream shuffles."""
    derived_exprs = {
        "transaction_amount": "abs(net_amount)",
        "fiscal_month": fiscal_month("transaction_date", settings.fiscal_start_month),
        "fiscal_year": fiscal_year("transaction_date", settings.fiscal_start_month),
    }
    return df.withColumns({name: F.expr(expr) for name, expr in derived_exprs.items()})


def summarize_transaction_ids(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per transaction ID, with ``is_clean`` set and typed values if its rows are valid and identical.

    For large inputs, only rows with a potentially duplicated ID are compared. Rows with a unique ID
    are projected directly, avoiding a shuffle.
    """
    if not is_large(transactions.sparkSession, transactions.count()):
        return _compare_rows_by_id(transactions, lookups)
    duplicate_candidates, unique_rows = build_duplicate_key_filter(
        transactions, "transaction_id"
    ).split(transactions)
    date_lookup = build_date_lookup(transactions)
    unique_summaries = add_validation_columns(
        unique_rows, lookups, date_lookup
    ).selectExpr(
        "transaction_id",
        *_TYPED_VALUES,
        "if(is_valid, transaction_type, NULL) AS transaction_type",
        "is_valid AS is_clean",
    )
    return unique_summaries.unionByName(
        _compare_rows_by_id(duplicate_candidates, lookups)
    )


def _compare_rows_by_id(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute the ``summarize_transaction_ids`` result for any number of rows per ID.

    A valid row is fully described by fixed-width values, and an ID's rows are exact duplicates when
    each value's minimum equals its maximum. This allows a single hash aggregation with a map-side
    combine, so even a heavily skewed ID or duplicated row shuffles only one row per task.
    """
    bitmask = " | ".join(
        f"if({flag}, {1 << bit}, 0)" for bit, flag in enumerate(_ROW_FLAGS)
    )
    encoded = add_validation_columns(transactions, lookups).selectExpr(
        "transaction_id", *_TYPED_VALUES, f"if(is_valid, {bitmask}, -1) AS traits"
    )
    all_identical = " AND ".join(
        f"min({name}) <=> max({name})" for name in [*_TYPED_VALUES, "traits"]
    )
    aggregates = {name: f"min({name})" for name in _TYPED_VALUES} | {
        "transaction_type": "CASE min(traits) & 3 WHEN 1 THEN 'Sale' WHEN 2 THEN 'Return' END",
        "is_clean": f"if(min(traits) < 0, false, {all_identical})",
    }
    return encoded.groupBy("transaction_id").agg(*as_columns(aggregates))


def clean_transactions(
    id_summaries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return valid, deduplicated transactions from ``summarize_transaction_ids``, excluding IDs with conflicting rows."""
    return normalize_transactions(id_summaries.filter("is_clean"), settings)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Return one typed row per cardholder: a customer with an ID, no conflicting rows, valid dates and a card."""
    min_row, max_row = version_range(CUSTOMERS_SCHEMA.names[1:])
    id_summaries = customers.groupBy("customer_id").agg(
        *as_columns({"row": min_row, "all_copies": f"{min_row} = {max_row}"})
    )
    non_conflicting = id_summaries.filter("all_copies").select("customer_id", "row.*")
    columns = {name: name for name in CUSTOMERS_SCHEMA.names} | {
        "credit_card_open_date": _OPEN_DATE,
        "credit_card_closed_date": _CLOSED_DATE,
        "credit_card_limit": finite_or_null("credit_card_limit"),
        "credit_card_apr": finite_or_null("credit_card_apr"),
    }
    return non_conflicting.filter(passes(CARDHOLDER_RULES)).selectExpr(
        *as_select_exprs(columns)
    )


def quarantine_transactions(
    transactions: DataFrame, id_summaries: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return each distinct row rejected by ``clean_transactions``, with its ``reasons`` and ``copies``.

    A Bloom filter of the rejected IDs selects their raw rows at scan time, avoiding another full shuffle.
    """
    candidates = KeyBloomFilter(
        id_summaries.filter("NOT is_clean"), ["transaction_id"]
    ).possible(transactions)
    versions = add_validation_columns(
        _deduplicate_with_counts(candidates, TRANSACTION_VALUE_COLUMNS), lookups
    )
    return _rejected(
        versions,
        TRANSACTION_VALUE_COLUMNS,
        {"duplicate_id": "versions > 1", **TRANSACTION_RULES},
    )


def get_quarantined_customers(customers: DataFrame) -> DataFrame:
    """Return each distinct row rejected by ``clean_customers``, with its ``reasons`` and ``copies``."""
    rules = {
        "duplicate_id": "versions > 1 AND customer_id IS NOT NULL",
        **CARDHOLDER_RULES,
    }
    return _rejected(
        _deduplicate_with_counts(customers, CUSTOMERS_SCHEMA.names),
        CUSTOMERS_SCHEMA.names,
        rules,
    )


def _deduplicate_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows, counting ``copies`` per row and distinct ``versions`` per key (the first column)."""
    deduplicated = checkpoint(df.groupBy(*columns).agg(F.count("*").alias("copies")))
    return with_group_totals(deduplicated, columns[:1], {"versions": "count(*)"})


def _rejected(
    versions: DataFrame, columns: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    return versions.selectExpr(
        *columns, f"{reasons(rules)} AS reasons", "copies"
    ).filter("reasons != ''")


def add_fiscal_calendar(
    df: DataFrame,
    date_column: str,
    start_month: int = DEFAULT_SETTINGS.fiscal_start_month,
) -> DataFrame:
    """Add the fiscal month, year and quarter of a date column."""
    return df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in fiscal_periods(date_column, start_month).items()
        }
    )
