"""DuckDB SQL queries for the expected output of each incremental job after processing all transactions."""

from walletlens.queries.preparation_sql import PREPARED_CTES
from walletlens.queries.shares_sql import SOW_EXPR, SPEND_SUMS

COUNTED_STEPS = f"""{PREPARED_CTES},
counted AS (
    SELECT *, payment_method = 'ABC Bank Credit Card' AS is_focal, if(is_focal, net_amount, 0) AS focal_amount
    FROM typed JOIN payment_codes USING (payment_code) JOIN cardholders USING (customer_id)
    WHERE transaction_date >= credit_card_open_date AND (transaction_date > credit_card_closed_date) IS NOT TRUE
)"""

STREAM_CLEAN_TRANSACTIONS = f"""
WITH {COUNTED_STEPS} SELECT * EXCLUDE (first_delivery_date, last_delivery_date, duplicate_id) FROM typed
"""

STREAM_DUPLICATE_IDS = f"""
WITH {COUNTED_STEPS}
SELECT transaction_id, sum(copies)::BIGINT AS row_count, min(first_delivery_date) AS first_delivery_date,
    max(last_delivery_date) AS last_delivery_date, count(*) > 1 AS is_conflict
FROM versions GROUP BY transaction_id HAVING sum(copies) > 1
"""

STREAM_DELIVERY_QUALITY = f"""
WITH {COUNTED_STEPS}
SELECT delivery_date, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
    count(*) FILTER (NOT is_bad AND credit_card_open_date IS NULL) AS no_cardholder_rows,
    count(*) FILTER (NOT is_bad AND delivery_date - day > 1) AS late_rows,
    max(delivery_date - day) FILTER (NOT is_bad) AS max_delay_days
FROM checked LEFT JOIN cardholders USING (customer_id) GROUP BY delivery_date
"""

STREAM_MONTHLY_SOW = f"""
WITH {COUNTED_STEPS}
SELECT customer_id, month_start, total::DOUBLE AS monthly_total_spend, focal::DOUBLE AS monthly_abc_spend,
    {SOW_EXPR} AS sow_month
FROM (SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month_start, {SPEND_SUMS} FROM counted GROUP BY ALL)
"""

STREAM_WALLET_STATE = f"""
WITH {COUNTED_STEPS}
SELECT * EXCLUDE (total, focal), total::DOUBLE AS lifetime_total_spend, focal::DOUBLE AS lifetime_abc_spend,
    {SOW_EXPR} AS sow_lifetime
FROM (
    SELECT customer_id, max(transaction_date) AS last_transaction_date,
        max(transaction_date) FILTER (is_focal) AS last_focal_date,
        sum(number_of_transactions)::BIGINT AS frequency, {SPEND_SUMS}
    FROM counted GROUP BY customer_id
)
"""

MERGE_DELIVERIES = f"WITH {COUNTED_STEPS} SELECT * EXCLUDE (duplicate_id) FROM typed WHERE NOT duplicate_id"
