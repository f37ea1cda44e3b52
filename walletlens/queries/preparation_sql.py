"""DuckDB SQL queries for cleaning and enrichment. Downstream modules build on ``PREPARED_CTES``."""

from walletlens.queries.quality_sql import VALIDATION_CTES

PREPARED_CTES = f"""{VALIDATION_CTES},
typed AS (
    SELECT transaction_id, customer_id, day AS transaction_date, transaction_type, transaction_amount,
        CASE WHEN transaction_type = 'Return' THEN 0 ELSE number_of_transactions END AS number_of_transactions,
        category_code, payment_code,
        CASE WHEN transaction_type = 'Sale' THEN transaction_amount ELSE -transaction_amount END AS net_amount,
        (month(day) + 4) % 12 + 1 AS fiscal_month, year(day) + (month(day) >= 8)::INT AS fiscal_year,
        first_delivery_date, last_delivery_date, duplicate_id
    FROM screened WHERE NOT is_bad
),
clean AS (SELECT * EXCLUDE (first_delivery_date, last_delivery_date, duplicate_id) FROM typed WHERE NOT duplicate_id),
joined AS (
    SELECT *, payment_method = 'ABC Bank Credit Card' AS is_abc_bank_credit_card
    FROM clean JOIN category_codes USING (category_code) JOIN payment_codes USING (payment_code)
    JOIN cardholders USING (customer_id)
),
study AS (SELECT min(transaction_date) AS first_day, max(transaction_date) AS last_day FROM joined),
prepared AS (
    SELECT *, transaction_date BETWEEN credit_card_open_date AND active_card_end_date AS is_in_active_card_period
    FROM (SELECT *, least(credit_card_closed_date, (SELECT last_day FROM study)) AS active_card_end_date FROM joined)
),
eligible AS (
    SELECT *, if(is_abc_bank_credit_card, net_amount, 0) AS focal_amount FROM prepared WHERE is_in_active_card_period
)"""

CLEAN_TRANSACTIONS = f"WITH {PREPARED_CTES} SELECT * FROM clean"

CLEAN_CUSTOMERS = f"WITH {VALIDATION_CTES} SELECT * FROM cardholders"

FISCAL_CALENDAR = f"""
WITH {PREPARED_CTES}
SELECT transaction_date, count(*) AS row_count, fiscal_month, fiscal_year, (fiscal_month + 2) // 3 AS fiscal_quarter
FROM clean GROUP BY ALL
"""

PREPARE_TRANSACTIONS = f"WITH {PREPARED_CTES} SELECT * FROM prepared"

ACTIVE_PERIOD_TRANSACTIONS = f"{PREPARE_TRANSACTIONS} WHERE is_in_active_card_period"
