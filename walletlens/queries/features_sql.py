"""DuckDB SQL queries for the customer feature table. Downstream modules build on ``FEATURE_CTES``."""

from walletlens.queries.shares_sql import SHARE_CTES, SOW_EXPR, SPEND_SUMS

PAYMENT_SLUG_EXPR = (
    "trim(regexp_replace(lower(payment_method), '[^a-z0-9]+', '_', 'g'), '_')"
)
_PAYMENT_METHODS = (
    "abc_bank_credit_card",
    "cash_upi",
    "debit_card",
    "other_bank_credit_card",
    "xyz_wallet",
)


def _build_spend_mix_sql(conditions: dict[str, str]) -> str:
    total_expr = "CASE WHEN sum(net_amount) > 0 THEN sum(net_amount)::DOUBLE END"
    share_columns = ", ".join(
        f"sum(if({condition}, net_amount, 0))::DOUBLE / {total_expr} AS {name}"
        for name, condition in conditions.items()
    )
    return f"SELECT customer_id, {share_columns} FROM cardholders LEFT JOIN eligible USING (customer_id) GROUP BY customer_id"


_CATEGORY_GROUPS = {
    "grocery_pct": "category = 'Grocery'",
    "electronics_pct": "category = 'Electronics'",
    "other_pct": "category NOT IN ('Grocery', 'Electronics')",
}
_PAYMENT_GROUPS = {
    f"payment_pct_{method}": f"{PAYMENT_SLUG_EXPR} = '{method}'"
    for method in _PAYMENT_METHODS
}

FEATURE_CTES = f"""{SHARE_CTES},
tenure AS (
    SELECT customer_id, credit_card_closed_date IS NOT NULL AS is_churned, active_card_end_date,
        active_card_end_date - credit_card_open_date AS tenure_days
    FROM (
        SELECT *, least(credit_card_closed_date, (SELECT last_day FROM study)) AS active_card_end_date FROM cardholders
    )
),
activity AS (
    SELECT customer_id, max(transaction_date) AS last_transaction_date,
        coalesce((SELECT last_day FROM study) - max(transaction_date), tenure_days) AS recency_days,
        coalesce(sum(number_of_transactions), 0)::BIGINT AS frequency,
        coalesce(sum(net_amount), 0)::DOUBLE AS monetary,
        coalesce(sum(net_amount)::DOUBLE / count(net_amount), 0) AS avg_ticket,
        count(transaction_id) AS n_active_rows
    FROM tenure LEFT JOIN eligible USING (customer_id) GROUP BY customer_id, tenure_days
),
category_mix AS ({_build_spend_mix_sql(_CATEGORY_GROUPS)}),
payment_mix AS ({_build_spend_mix_sql(_PAYMENT_GROUPS)}),
trends AS (
    SELECT customer_id, sow_h2_minus_h1,
        h.use_half_window_delta_for_bounded_features IS TRUE AS use_half_window_delta_for_bounded_features,
        CASE WHEN h.use_half_window_delta_for_bounded_features IS NOT TRUE THEN 'Undetermined'
             WHEN sow_h2_minus_h1 <= -0.05::DOUBLE THEN 'Declining'
             WHEN sow_h2_minus_h1 >= 0.05::DOUBLE THEN 'Improving'
             ELSE 'Stable' END AS trend_status
    FROM cardholders LEFT JOIN halves h USING (customer_id)
),
lifetime_features AS (
    SELECT customer_id, sow_lifetime, use_for_bounded_features IS TRUE AS use_for_bounded_features,
        is_abc_return_dominated IS TRUE AS is_abc_return_dominated,
        is_cross_channel_return_skewed IS TRUE AS is_cross_channel_return_skewed,
        sow_out_of_bounds IS TRUE AS lifetime_sow_out_of_bounds
    FROM cardholders LEFT JOIN lifetime USING (customer_id)
),
features AS (
    SELECT *, sow_lifetime IS NOT NULL AS has_measurable_sow, n_active_rows = 0 AS is_dormant_cardholder
    FROM cardholders JOIN tenure USING (customer_id) JOIN activity USING (customer_id)
    JOIN category_mix USING (customer_id) JOIN payment_mix USING (customer_id)
    JOIN lifetime_features USING (customer_id) JOIN trends USING (customer_id)
)"""

TENURE_AND_CHURN = f"WITH {FEATURE_CTES} SELECT * FROM tenure"

RECENCY_FREQUENCY_MONETARY = f"WITH {FEATURE_CTES} SELECT * FROM activity"

CATEGORY_MIX = f"WITH {FEATURE_CTES} SELECT * FROM category_mix"

PAYMENT_MIX = f"WITH {FEATURE_CTES} SELECT * FROM payment_mix"

TREND_STATUS = f"WITH {FEATURE_CTES} SELECT * FROM trends"

CUSTOMER_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM features"

RECONCILE_MONETARY = f"""
WITH {FEATURE_CTES}
SELECT customer_id, monetary, coalesce(l.lifetime_total_spend, 0) AS lifetime_total_spend,
    monetary = coalesce(l.lifetime_total_spend, 0) AS is_reconciled
FROM features LEFT JOIN lifetime l USING (customer_id)
"""

CHECK_ROW_COUNT = f"""
WITH {FEATURE_CTES}
SELECT *, feature_rows = cardholders AS passed
FROM (SELECT (SELECT count(*) FROM features) AS feature_rows, (SELECT count(*) FROM cardholders) AS cardholders)
"""

# Share-of-wallet change between halves. Requires first-half (h1_total, h1_focal) and full-window (total, focal) sums.
SOW_CHANGE_EXPR = """
    if(total > h1_total, (focal - h1_focal)::DOUBLE / (total - h1_total)::DOUBLE, NULL)
        - if(h1_total > 0, h1_focal::DOUBLE / h1_total::DOUBLE, NULL)
"""
TREND_EXPR = f"""
    CASE WHEN ({SOW_CHANGE_EXPR}) IS NULL OR h1_focal NOT BETWEEN 0 AND h1_total
            OR focal - h1_focal NOT BETWEEN 0 AND total - h1_total THEN 'Undetermined'
         WHEN {SOW_CHANGE_EXPR} <= -0.05::DOUBLE THEN 'Declining'
         WHEN {SOW_CHANGE_EXPR} >= 0.05::DOUBLE THEN 'Improving'
         ELSE 'Stable' END
"""

_SHARE_COLUMNS = ", ".join(
    f"if(total > 0, sum(if({condition}, net_amount, 0))::DOUBLE / total::DOUBLE, NULL) AS {name}"
    for name, condition in (_CATEGORY_GROUPS | _PAYMENT_GROUPS).items()
)

FEATURE_HISTORY_BACKFILL = f"""
WITH {SHARE_CTES},
snapshots AS (
    FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS snapshot_date, * FROM study)
    WHERE snapshot_date = last_day OR strftime(snapshot_date + 1, '%m-%d') IN ('02-01', '05-01', '08-01', '11-01')
),
held AS (
    SELECT snapshot_date, customer_id, (credit_card_closed_date <= snapshot_date) IS TRUE AS is_churned,
        greatest(credit_card_open_date, first_day) AS since, least(credit_card_closed_date, snapshot_date) AS until,
        until - credit_card_open_date AS tenure_days
    FROM snapshots JOIN cardholders ON credit_card_open_date <= snapshot_date
),
past AS (
    SELECT snapshot_date, held.customer_id, is_churned, tenure_days, {SPEND_SUMS},
        coalesce(snapshot_date - max(transaction_date), tenure_days) AS recency_days,
        coalesce(sum(number_of_transactions), 0)::BIGINT AS frequency, total::DOUBLE AS monetary,
        monetary / greatest(count(net_amount), 1) AS avg_ticket, {_SHARE_COLUMNS},
        sum(if(2 * (transaction_date - since) <= until - since, net_amount, 0)) AS h1_total,
        sum(if(2 * (transaction_date - since) <= until - since, focal_amount, 0)) AS h1_focal,
        count(transaction_id) AS identified
    FROM held LEFT JOIN eligible ON held.customer_id = eligible.customer_id AND transaction_date <= snapshot_date
    GROUP BY snapshot_date, held.customer_id, is_churned, tenure_days
)
SELECT * EXCLUDE (total, focal, h1_total, h1_focal, identified), {SOW_EXPR} AS sow_lifetime, {SOW_CHANGE_EXPR} AS sow_h2_minus_h1,
    identified = 0 AS is_dormant_cardholder, {TREND_EXPR} AS trend_status,
    lag(trend_status) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS previous_status
FROM past
"""
