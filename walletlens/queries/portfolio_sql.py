"""DuckDB SQL queries for portfolio-level analysis."""

from itertools import combinations

from walletlens.queries.features_sql import (
    SOW_CHANGE_EXPR,
    FEATURE_CTES,
    PAYMENT_SLUG_EXPR,
    TREND_EXPR,
    TREND_STATUS,
)
from walletlens.queries.risk_sql import NUMERIC_FEATURES
from walletlens.queries.segments_sql import POPULATION_CTES
from walletlens.queries.shares_sql import SHARE_CTES, SOW_EXPR

_SPEND_COLUMNS = f"* EXCLUDE (total, focal), total::DOUBLE AS total_spend, focal::DOUBLE AS abc_spend, {SOW_EXPR} AS sow"

PORTFOLIO_MONTHLY_SOW = f"""
WITH {SHARE_CTES}
SELECT {_SPEND_COLUMNS} FROM (
    SELECT month_start, fiscal_year, fiscal_month, count(*) AS active_cardholders,
        count(*) FILTER (total > 0) AS spending_cardholders, count(*) FILTER (focal > 0) AS focal_cardholders,
        sum(total) AS total, sum(focal) AS focal
    FROM month_sums GROUP BY ALL
)
"""

COHORT_SOW = f"""
WITH {SHARE_CTES},
cohorts AS (
    SELECT customer_id, year(credit_card_open_date + INTERVAL 5 MONTH) AS cohort_fiscal_year,
        quarter(credit_card_open_date + INTERVAL 5 MONTH) AS cohort_fiscal_quarter
    FROM cardholders
)
SELECT {_SPEND_COLUMNS} FROM (
    SELECT cohort_fiscal_year, cohort_fiscal_quarter,
        4 * fiscal_year + fiscal_quarter - 4 * cohort_fiscal_year - cohort_fiscal_quarter AS quarters_since_open,
        count(*) AS cardholders, sum(total) AS total, sum(focal) AS focal
    FROM quarter_sums JOIN cohorts USING (customer_id) GROUP BY ALL
)
"""

PAYMENT_DRIFT = f"""
WITH {FEATURE_CTES}
SELECT trend_status, payment_method, h1::DOUBLE AS h1_spend, h2::DOUBLE AS h2_spend,
    h1_spend / (sum(h1) OVER status)::DOUBLE AS h1_share, h2_spend / (sum(h2) OVER status)::DOUBLE AS h2_share,
    h2_share - h1_share AS share_change
FROM (
    SELECT trend_status, payment_method,
        sum(if(half = 'h1', net_amount, 0)) AS h1, sum(if(half = 'h2', net_amount, 0)) AS h2
    FROM halved JOIN trends USING (customer_id) WHERE trend_status != 'Undetermined' GROUP BY ALL
) WINDOW status AS (PARTITION BY trend_status)
"""

RETURN_REVIEW_LIST = f"""
WITH {POPULATION_CTES}
SELECT customer_id,
    CASE WHEN sow_lifetime < 0 THEN 'focal_returns' WHEN sow_lifetime > 1 THEN 'cross_channel_returns'
         ELSE 'no_net_spend' END AS review_reason,
    count(*) FILTER (net_amount < 0) AS return_rows,
    sum(if(net_amount < 0, 0, transaction_amount))::DOUBLE AS sale_amount,
    sum(if(net_amount < 0, transaction_amount, 0))::DOUBLE AS return_amount,
    sum(if(focal_amount < 0, transaction_amount, 0))::DOUBLE AS abc_return_amount
FROM routed JOIN eligible USING (customer_id)
WHERE segment_population = 'Return-Heavy/Anomalous' OR sow_lifetime NOT BETWEEN 0 AND 1
GROUP BY ALL
"""

SOW_ECDF = f"""
WITH {SHARE_CTES}
SELECT is_prime, sow_percent, count(*) FILTER (100 * focal <= sow_percent * total) AS customers_at_or_below,
    customers_at_or_below / count(*) AS cumulative_share
FROM (
    SELECT membership_type IS NOT DISTINCT FROM 'Prime' AS is_prime,
        unnest(range(0, 101, 5)) AS sow_percent, total, focal
    FROM lifetime_sums JOIN cardholders USING (customer_id) WHERE total > 0
) GROUP BY is_prime, sow_percent
"""

FEATURE_CORRELATION = f"WITH {FEATURE_CTES}, stored AS MATERIALIZED (FROM features)" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM stored WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a, b in combinations(sorted(NUMERIC_FEATURES), 2)
)

FEATURE_HISTOGRAMS = f"WITH {FEATURE_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature_name, floor({feature} / {bin_width})::BIGINT * {bin_width} AS bin_start,
        bin_start + {bin_width} AS bin_end, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share
    FROM features WHERE {feature} IS NOT NULL GROUP BY bin_start
    """
    for feature, bin_width in {
        "monetary": 500,
        "tenure_days": 30,
        "recency_days": 30,
    }.items()
)

REFRESH_TREND_CHANGES = f"""
WITH earlier AS (
    FROM card_transactions WHERE delivery_date < (SELECT date_trunc('month', max(delivery_date)) FROM card_transactions)
),
previous_run AS (WITH card_transactions AS (FROM earlier) FROM ({TREND_STATUS})),
current_run AS ({TREND_STATUS})
SELECT customer_id, p.trend_status AS previous_status, c.trend_status AS current_status,
    p.sow_h2_minus_h1 AS previous_delta, c.sow_h2_minus_h1 AS current_delta
FROM previous_run p JOIN current_run c USING (customer_id) WHERE p.trend_status != c.trend_status
"""

METHOD_SHARE_TRENDS = f"""
WITH {SHARE_CTES},
as_focal AS (
    SELECT customer_id, method_slug, sum(net_amount) AS total, sum(if({PAYMENT_SLUG_EXPR} = method_slug, net_amount, 0)) AS focal,
        sum(if(half = 'h1', net_amount, 0)) AS h1_total,
        sum(if(half = 'h1' AND {PAYMENT_SLUG_EXPR} = method_slug, net_amount, 0)) AS h1_focal
    FROM halved, (SELECT DISTINCT {PAYMENT_SLUG_EXPR} AS method_slug FROM eligible) GROUP BY ALL
)
SELECT customer_id, method_slug, focal::DOUBLE AS method_spend, {SOW_EXPR} AS method_share, {SOW_CHANGE_EXPR} AS share_change,
    {TREND_EXPR} AS method_trend
FROM as_focal
"""

RECAPTURE_OPPORTUNITIES = f"""
WITH {FEATURE_CTES},
still_open AS (FROM eligible WHERE (credit_card_closed_date <= (SELECT last_day FROM study)) IS NOT TRUE),
leaks AS (
    SELECT customer_id, category, sum(net_amount) AS total, sum(focal_amount) AS focal
    FROM still_open GROUP BY customer_id, category HAVING total > focal
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY focal - total, category) = 1
),
rivals AS (
    SELECT customer_id, category, payment_method AS rival_method, sum(net_amount) AS taken
    FROM still_open WHERE NOT is_abc_bank_credit_card GROUP BY customer_id, category, payment_method
    QUALIFY row_number() OVER (PARTITION BY customer_id, category ORDER BY taken DESC, payment_method) = 1
)
SELECT customer_id, trend_status, category, total::DOUBLE AS category_spend, (total - focal)::DOUBLE AS off_card_spend,
    {SOW_EXPR} AS category_sow, rival_method, taken::DOUBLE AS rival_spend
FROM leaks JOIN rivals USING (customer_id, category) JOIN trends USING (customer_id)
"""
