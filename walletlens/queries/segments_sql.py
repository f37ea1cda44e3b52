"""DuckDB SQL for the segmentation steps that do not require a fitted model."""

from walletlens.queries.features_sql import FEATURE_CTES

POPULATION_CTES = f"""{FEATURE_CTES},
routed AS (
    SELECT *,
        CASE WHEN n_active_rows = 0 THEN 'Dormant'
             WHEN sow_lifetime IS NULL THEN 'Return-Heavy/Anomalous'
             ELSE 'Measurable-SoW' END AS segment_population
    FROM features
)"""

PROFILE_MEASURES = """
    count(*) AS customer_count,
    count(*) FILTER (has_measurable_sow) AS measurable_sow_count,
    count(*) FILTER (use_for_bounded_features) AS bounded_sow_count,
    count(*) FILTER (has_measurable_sow AND NOT use_for_bounded_features) AS flagged_count,
    flagged_count / customer_count AS flagged_share,
    avg(age) AS avg_age, avg(credit_card_limit) AS avg_credit_limit, avg(credit_card_apr) AS avg_apr,
    avg(tenure_days) AS avg_tenure_days, avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency,
    avg(monetary) AS avg_monetary, avg(avg_ticket) AS avg_ticket,
    avg(sow_lifetime) FILTER (use_for_bounded_features) AS avg_sow_lifetime,
    avg((trend_status = 'Declining')::INT) AS declining_share,
    avg(is_dormant_cardholder::INT) AS dormant_share,
    avg((membership_type IS NOT DISTINCT FROM 'Prime')::INT) AS prime_share
"""

SEGMENT_POPULATION = f"""
WITH {POPULATION_CTES}
SELECT customer_id, segment_population,
    CASE segment_population WHEN 'Dormant' THEN 'Dormant Cardholders'
        WHEN 'Return-Heavy/Anomalous' THEN 'Return-Heavy/Anomalous' END AS rule_segment
FROM routed
"""

POPULATION_PROFILES = f"""
WITH {POPULATION_CTES} SELECT segment_population, {PROFILE_MEASURES} FROM routed GROUP BY segment_population
"""

_FEATURE_COLUMNS = "COLUMNS(* EXCLUDE (customer_id))"

LOG_WINSORIZE_FEATURES = f"""
WITH {POPULATION_CTES},
logged AS (
    SELECT customer_id, ln(1 + greatest(COLUMNS(['recency_days', 'frequency', 'monetary', 'avg_ticket']), 0)),
        tenure_days::DOUBLE AS tenure_days, grocery_pct, electronics_pct, other_pct, payment_pct_abc_bank_credit_card,
        payment_pct_cash_upi, payment_pct_debit_card, payment_pct_other_bank_credit_card, sow_lifetime
    FROM routed WHERE segment_population = 'Measurable-SoW'
)
SELECT customer_id,
    least(greatest({_FEATURE_COLUMNS}, quantile_cont({_FEATURE_COLUMNS}, 0.005) OVER ()), quantile_cont({_FEATURE_COLUMNS}, 0.995) OVER ())
FROM logged
"""

STANDARDIZE_FEATURES = f"""
SELECT customer_id,
    CASE WHEN min({_FEATURE_COLUMNS}) OVER () = max({_FEATURE_COLUMNS}) OVER () THEN 0
         ELSE ({_FEATURE_COLUMNS} - avg({_FEATURE_COLUMNS}) OVER ()) / stddev_pop({_FEATURE_COLUMNS}) OVER () END
FROM ({LOG_WINSORIZE_FEATURES})
"""
