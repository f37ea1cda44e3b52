"""DuckDB SQL for the decline models' training set and feature encoding."""

from walletlens.queries.features_sql import FEATURE_CTES

NUMERIC_FEATURES = """
    age credit_card_limit credit_card_apr tenure_days recency_days frequency monetary avg_ticket
    grocery_pct electronics_pct other_pct payment_pct_abc_bank_credit_card payment_pct_cash_upi
    payment_pct_debit_card payment_pct_other_bank_credit_card payment_pct_xyz_wallet sow_lifetime
""".split()

DECLINE_TRAINING_SET = f"""
WITH {FEATURE_CTES}
SELECT customer_id, (trend_status = 'Declining')::BIGINT AS is_declining,
    {", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)}, gender, membership_type
FROM features WHERE trend_status IN ('Declining', 'Stable', 'Improving')
"""

ENCODE_FEATURES = f"""
WITH labelled AS ({DECLINE_TRAINING_SET}),
numbers AS (FROM labelled UNPIVOT INCLUDE NULLS (value FOR feature_name IN ({", ".join(NUMERIC_FEATURES)}))),
held AS (
    SELECT customer_id, name, name || '=' || coalesce(value, 'nan') AS level
    FROM labelled UNPIVOT INCLUDE NULLS (value FOR name IN (gender, membership_type))
)
SELECT customer_id, feature_name,
    CASE WHEN value IS NULL OR min(value) OVER feature = max(value) OVER feature THEN 0
         ELSE (value - avg(value) OVER feature) / stddev_pop(value) OVER feature END AS feature_value
FROM numbers WINDOW feature AS (PARTITION BY feature_name)
UNION ALL
SELECT customer_id, levels.level, (held.level = levels.level)::DOUBLE
FROM held JOIN (SELECT DISTINCT name, level FROM held) levels USING (name)
"""
