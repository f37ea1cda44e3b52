"""DuckDB SQL queries for input data quality checks. Downstream modules build on ``VALIDATION_CTES``."""

_VALUE_COLUMNS = """transaction_id, customer_id, transaction_date, transaction_type, transaction_amount,
    number_of_transactions, category_code, payment_code"""


def _build_parse_date_sql(column: str, pattern: str, date_format: str) -> str:
    parsed_date = f"try_strptime({column}, '{date_format}')::DATE"
    in_range = f"year({parsed_date}) BETWEEN 1678 AND 2261"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND {in_range} THEN {parsed_date} END"


_TRANSACTION_DATE_EXPR = _build_parse_date_sql(
    "transaction_date", r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"
)
_OPEN_DATE_EXPR = _build_parse_date_sql(
    "credit_card_open_date", r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"
)
_CLOSED_DATE_EXPR = _build_parse_date_sql(
    "credit_card_closed_date", r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"
)

VALIDATION_CTES = f"""
delivered AS (
    SELECT *, {_TRANSACTION_DATE_EXPR} AS day,
        transaction_amount IS NULL OR transaction_amount <= 0 AS bad_amount,
        NOT EXISTS (FROM category_codes c WHERE c.category_code = t.category_code) AS unknown_category,
        NOT EXISTS (FROM payment_codes p WHERE p.payment_code = t.payment_code) AS unknown_payment,
        day IS NULL AS bad_date,
        number_of_transactions IS NULL AND transaction_type IS DISTINCT FROM 'Return' AS missing_count,
        transaction_type IS NOT NULL AND transaction_type NOT IN ('Sale', 'Return') AS bad_type
    FROM card_transactions t
),
checked AS (
    SELECT *, bad_amount OR unknown_category OR unknown_payment OR bad_date OR missing_count OR bad_type AS is_bad
    FROM delivered
),
versions AS (
    SELECT * EXCLUDE (delivery_date), count(*) AS copies,
        min(delivery_date) AS first_delivery_date, max(delivery_date) AS last_delivery_date
    FROM checked GROUP BY ALL
),
screened AS (SELECT *, count(*) OVER (PARTITION BY transaction_id) > 1 AS duplicate_id FROM versions),
screened_customers AS (
    SELECT *, {_OPEN_DATE_EXPR} AS opened, {_CLOSED_DATE_EXPR} AS closed,
        count(customer_id) OVER (PARTITION BY customer_id) > 1 AS duplicate_id,
        credit_card_open_date IS NOT NULL AND opened IS NULL AS bad_open_date,
        credit_card_closed_date IS NOT NULL AND closed IS NULL AS bad_closed_date
    FROM (SELECT *, count(*) AS copies FROM card_customers GROUP BY ALL)
),
cardholders AS (
    SELECT customer_id, age, gender, membership_type,
        opened AS credit_card_open_date, closed AS credit_card_closed_date,
        CASE WHEN isfinite(credit_card_limit) THEN credit_card_limit END AS credit_card_limit,
        CASE WHEN isfinite(credit_card_apr) THEN credit_card_apr END AS credit_card_apr
    FROM screened_customers
    WHERE customer_id IS NOT NULL AND NOT duplicate_id AND opened IS NOT NULL AND NOT bad_closed_date
)"""

_PRIMARY_KEYS = {
    "card_customers": "customer_id",
    "category_codes": "category_code",
    "payment_codes": "payment_code",
}

CHECK_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM {table} t GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1
    """ for table, key in _PRIMARY_KEYS.items())

CHECK_DUPLICATE_TRANSACTIONS = f"""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT ({_VALUE_COLUMNS})) AS distinct_rows,
    distinct_rows > 1 AS is_conflict
FROM card_transactions GROUP BY transaction_id HAVING count(*) > 1
"""

VALIDATION_GATE = f"""
WITH {VALIDATION_CTES}, bad_keys AS ({CHECK_PRIMARY_KEYS}),
failures (check_order, check_name, n) AS (
    SELECT 1, 'category_key', sum(row_count) FROM bad_keys WHERE table_name = 'category_codes'
    UNION ALL SELECT 2, 'payment_key', sum(row_count) FROM bad_keys WHERE table_name = 'payment_codes'
    UNION ALL SELECT 3, 'customer_key', sum(row_count) FROM bad_keys WHERE table_name = 'card_customers'
    UNION ALL SELECT 4, 'duplicate_id', sum(row_count) FROM ({CHECK_DUPLICATE_TRANSACTIONS})
    UNION ALL SELECT 5, 'bad_amount', count(*) FROM checked WHERE bad_amount
    UNION ALL SELECT 6, 'unknown_category', count(*) FROM checked WHERE unknown_category
    UNION ALL SELECT 7, 'unknown_payment', count(*) FROM checked WHERE unknown_payment
    UNION ALL SELECT 8, 'bad_date', count(*) FROM checked WHERE bad_date
    UNION ALL SELECT 9, 'missing_count', count(*) FROM checked WHERE missing_count
    UNION ALL SELECT 10, 'bad_type', count(*) FROM checked WHERE bad_type
    UNION ALL SELECT 11, 'bad_open_date', sum(copies) FROM screened_customers WHERE bad_open_date
    UNION ALL SELECT 12, 'bad_closed_date', sum(copies) FROM screened_customers WHERE bad_closed_date
)
SELECT check_order::BIGINT AS check_order, check_name, coalesce(n, 0)::BIGINT AS failing_rows,
    failing_rows = 0 AS passed
FROM failures
"""

QUARANTINE_TRANSACTIONS = f"""
WITH {VALIDATION_CTES}
SELECT {_VALUE_COLUMNS},
    concat_ws(',',
        if(duplicate_id, 'duplicate_id', NULL), if(bad_amount, 'bad_amount', NULL),
        if(unknown_category, 'unknown_category', NULL), if(unknown_payment, 'unknown_payment', NULL),
        if(bad_date, 'bad_date', NULL), if(missing_count, 'missing_count', NULL), if(bad_type, 'bad_type', NULL)
    ) AS reasons,
    copies
FROM screened WHERE duplicate_id OR is_bad
"""

QUARANTINE_CUSTOMERS = f"""
WITH {VALIDATION_CTES}
SELECT * EXCLUDE (copies, opened, closed, duplicate_id, bad_open_date, bad_closed_date),
    concat_ws(',',
        if(duplicate_id, 'duplicate_id', NULL), if(customer_id IS NULL, 'missing_id', NULL),
        if(bad_open_date, 'bad_open_date', NULL), if(bad_closed_date, 'bad_closed_date', NULL),
        if(credit_card_open_date IS NULL, 'no_card', NULL)
    ) AS reasons,
    copies
FROM screened_customers ANTI JOIN cardholders USING (customer_id)
"""

CHECK_POSITIVE_AMOUNT = "SELECT * FROM card_transactions WHERE transaction_amount IS NULL OR transaction_amount <= 0"

CHECK_CONDITIONAL_NULL = """
SELECT * FROM card_transactions WHERE number_of_transactions IS NULL AND transaction_type IS DISTINCT FROM 'Return'
"""

CHECK_ORPHAN_CODES = """
SELECT 'category_code' AS column_name, category_code AS orphan_code, count(*) AS row_count
FROM card_transactions ANTI JOIN category_codes USING (category_code) GROUP BY category_code
UNION ALL
SELECT 'payment_code', payment_code, count(*)
FROM card_transactions ANTI JOIN payment_codes USING (payment_code) GROUP BY payment_code
"""

CHECK_DATES = f"""
WITH offenders (column_name, raw_value) AS (
    SELECT 'transaction_date', transaction_date FROM card_transactions WHERE {_TRANSACTION_DATE_EXPR} IS NULL
    UNION ALL
    SELECT 'credit_card_open_date', credit_card_open_date FROM card_customers
    WHERE credit_card_open_date IS NOT NULL AND {_OPEN_DATE_EXPR} IS NULL
    UNION ALL
    SELECT 'credit_card_closed_date', credit_card_closed_date FROM card_customers
    WHERE credit_card_closed_date IS NOT NULL AND {_CLOSED_DATE_EXPR} IS NULL
)
SELECT *, count(*) AS row_count FROM offenders GROUP BY ALL
"""

CHECK_TRANSACTION_TYPES = """
SELECT transaction_type, count(*) AS row_count
FROM card_transactions WHERE transaction_type NOT IN ('Sale', 'Return') GROUP BY ALL
"""

CHECK_JOIN_CARDINALITY = f"WITH {VALIDATION_CTES}" + " UNION ALL ".join(
    f"""
    SELECT *, repeated_keys = 0 AS is_many_to_one FROM (
        SELECT '{join_name}' AS join_name,
            (SELECT count(*) FROM card_transactions) AS left_rows,
            (SELECT count(*) FROM card_transactions ANTI JOIN {table} USING ({key})) AS unmatched_rows,
            (SELECT count(*) FROM card_transactions LEFT JOIN {table} USING ({key})) AS joined_rows,
            (SELECT count({key}) FROM (SELECT {key} FROM {table} GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys
    )
    """
    for join_name, table, key in [
        ("category", "category_codes", "category_code"),
        ("payment", "payment_codes", "payment_code"),
        ("customer_raw", "card_customers", "customer_id"),
        ("customer_clean", "cardholders", "customer_id"),
    ]
)

INPUT_MISSINGNESS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, figures[1] AS row_count, figures[1] - figures[2] AS missing_count,
        missing_count / nullif(row_count, 0) AS missing_share, figures[3] AS distinct_count
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM (
            SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)) FROM {table}
        )
    ) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    """ for table in ("card_transactions", "card_customers"))
