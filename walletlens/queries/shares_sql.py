"""DuckDB SQL for the share-of-wallet tables. Downstream modules reuse ``SHARE_CTES``."""

from walletlens.queries.preparation_sql import PREPARED_CTES

SPEND_SUMS = (
    "coalesce(sum(net_amount), 0) AS total, coalesce(sum(focal_amount), 0) AS focal"
)
SOW_EXPR = "CASE WHEN total > 0 THEN focal::DOUBLE / total::DOUBLE END"

_OUT_OF_BOUNDS = f"coalesce({SOW_EXPR} NOT BETWEEN 0 AND 1, false)"


def _build_share_flags_sql(prefix: str = "") -> str:
    return f"""
        focal < 0 AS {prefix}is_abc_return_dominated,
        total > 0 AND focal > total AS {prefix}is_cross_channel_return_skewed,
        total > 0 AND focal BETWEEN 0 AND total AS {prefix}use_for_bounded_features,
        {_OUT_OF_BOUNDS} AS {prefix}sow_out_of_bounds
    """


def _build_half_window_sql(half: str) -> str:
    return f"""(
        SELECT customer_id, total::DOUBLE AS {half}_total_spend, focal::DOUBLE AS {half}_abc_spend,
            {SOW_EXPR} AS sow_{half}, {_build_share_flags_sql(half + "_")}
        FROM half_sums WHERE half = '{half}'
    )"""


SHARE_CTES = f"""{PREPARED_CTES},
windows AS (
    SELECT *, active_card_end_date AS observed_active_end_date,
        observed_active_start_date <= active_card_end_date AS has_observed_active_window,
        if(has_observed_active_window, active_card_end_date - observed_active_start_date + 1, 0)
            AS observed_active_window_days
    FROM (
        SELECT DISTINCT customer_id, credit_card_open_date, credit_card_closed_date, active_card_end_date,
            greatest(credit_card_open_date, (SELECT first_day FROM study)) AS observed_active_start_date
        FROM prepared
    )
),
lifetime_sums AS (SELECT customer_id, {SPEND_SUMS} FROM windows LEFT JOIN eligible USING (customer_id) GROUP BY ALL),
lifetime AS (
    SELECT windows.*, total::DOUBLE AS lifetime_total_spend, focal::DOUBLE AS lifetime_abc_spend,
        {SOW_EXPR} AS sow_lifetime, {_build_share_flags_sql()}
    FROM windows JOIN lifetime_sums USING (customer_id)
),
midpoints AS (
    SELECT customer_id,
        CASE WHEN has_observed_active_window
            THEN observed_active_start_date + to_hours(12 * (observed_active_window_days - 1))
        END AS active_window_midpoint
    FROM windows
),
halved AS (
    SELECT *, if(transaction_date <= active_window_midpoint, 'h1', 'h2') AS half
    FROM eligible JOIN midpoints USING (customer_id)
),
half_sums AS (
    SELECT customer_id, half, {SPEND_SUMS}
    FROM (SELECT customer_id, unnest(['h1', 'h2']) AS half FROM windows) LEFT JOIN halved USING (customer_id, half)
    GROUP BY ALL
),
halves AS (
    SELECT *, sow_h2 - sow_h1 AS sow_h2_minus_h1,
        h1_use_for_bounded_features AND h2_use_for_bounded_features AS use_half_window_delta_for_bounded_features
    FROM windows JOIN midpoints USING (customer_id)
    JOIN {_build_half_window_sql("h1")} USING (customer_id) JOIN {_build_half_window_sql("h2")} USING (customer_id)
),
panel AS (
    SELECT *, last_day(month_start) AS month_end, (month(month_start) + 4) % 12 + 1 AS fiscal_month,
        year(month_start) + (month(month_start) >= 8)::INT AS fiscal_year, (fiscal_month + 2) // 3 AS fiscal_quarter
    FROM (
        SELECT *, observed_active_start_date AS panel_start_date, observed_active_end_date AS panel_end_date,
            unnest(generate_series(date_trunc('month', panel_start_date), panel_end_date, INTERVAL 1 MONTH))::DATE
                AS month_start
        FROM windows WHERE has_observed_active_window
    )
),
month_sums AS (
    SELECT panel.*, {SPEND_SUMS}
    FROM panel LEFT JOIN eligible e
        ON e.customer_id = panel.customer_id AND date_trunc('month', transaction_date) = month_start
    GROUP BY ALL
),
quarter_sums AS (
    SELECT customer_id, fiscal_year, fiscal_quarter, sum(total) AS total, sum(focal) AS focal
    FROM month_sums GROUP BY ALL
)"""

OBSERVED_WINDOWS = f"WITH {SHARE_CTES} SELECT * FROM windows"

MONTH_PANEL = f"WITH {SHARE_CTES} SELECT * FROM panel"

SUMMARIZE_SPEND = f"""
WITH {PREPARED_CTES}
SELECT * EXCLUDE (total, focal), total::DOUBLE AS total_spend, focal::DOUBLE AS abc_spend, {SOW_EXPR} AS sow
FROM (SELECT category, fiscal_year, fiscal_month, count(*) AS row_count, {SPEND_SUMS} FROM eligible GROUP BY ALL)
"""

LIFETIME_SOW = f"WITH {SHARE_CTES} SELECT * FROM lifetime"

HALF_WINDOW_SPEND = f"""
WITH {SHARE_CTES}
SELECT customer_id, half, total::DOUBLE AS total_spend, focal::DOUBLE AS abc_spend, {SOW_EXPR} AS sow FROM half_sums
"""

HALF_WINDOW_SOW = f"WITH {SHARE_CTES} SELECT * FROM halves"

MONTHLY_SOW_SQL = f"""
WITH {SHARE_CTES}
SELECT * EXCLUDE (total, focal), total::DOUBLE AS monthly_total_spend, focal::DOUBLE AS monthly_abc_spend,
    {SOW_EXPR} AS sow_month, {_OUT_OF_BOUNDS} AS sow_out_of_bounds
FROM month_sums
"""

QUARTERLY_SOW_SQL = f"""
WITH {SHARE_CTES}
SELECT * EXCLUDE (total, focal), total::DOUBLE AS quarterly_total_spend, focal::DOUBLE AS quarterly_abc_spend,
    {SOW_EXPR} AS sow_quarter, {_OUT_OF_BOUNDS} AS sow_out_of_bounds
FROM quarter_sums
"""

SHARE_TABLES_SUMMARY_SQL = f"WITH {SHARE_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, count(*) AS row_count,
        coalesce(sum(total), 0)::DOUBLE AS total_spend, coalesce(sum(focal), 0)::DOUBLE AS abc_spend,
        count({SOW_EXPR}) AS defined_rows, count(*) FILTER ({_OUT_OF_BOUNDS}) AS out_of_bounds_rows,
        if(defined_rows > 0, out_of_bounds_rows / defined_rows, 0) AS out_of_bounds_share
    FROM {from_clause}
    """
    for grain, from_clause in {
        "lifetime": "lifetime_sums",
        "h1": "half_sums WHERE half = 'h1'",
        "h2": "half_sums WHERE half = 'h2'",
        "month": "month_sums",
        "quarter": "quarter_sums",
    }.items()
)
