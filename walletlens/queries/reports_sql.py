"""DuckDB SQL for the segment reports. The evaluation queries reuse ``SEGMENT_RISK_CTES``."""

SEGMENT_RISK_CTES = r"""
first_lines AS (FROM affiliate_scores QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1),
attached AS (
    SELECT customer_id, cluster_segment AS segment_name, cluster_id,
        CASE WHEN isfinite(sow) THEN sow END AS share_of_wallet,
        CASE WHEN isfinite(sow_delta) THEN sow_delta END AS sow_delta,
        is_target AS target_text,
        CASE WHEN isfinite(decline_risk_score) THEN decline_risk_score END AS score
    FROM affiliate_base LEFT JOIN first_lines USING (customer_id)
),
outcomes AS (
    SELECT customer_id, score,
        lower(regexp_replace(target_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS outcome,
        coalesce(outcome IN ('declining', '1', 'true', 'yes'), false) AS is_positive
    FROM attached
)"""

ATTACH_SEGMENT_RISK = f"WITH {SEGMENT_RISK_CTES} SELECT * FROM attached"

NORMALIZE_TARGET = f"""
WITH {SEGMENT_RISK_CTES}
SELECT customer_id,
    CASE WHEN (SELECT bool_or(is_positive) FROM outcomes) THEN is_positive::BIGINT
         ELSE coalesce(try_cast(trunc(try_cast(outcome AS DECIMAL(38, 18))) AS BIGINT), 0) END AS target_value,
    score
FROM outcomes WHERE score IS NOT NULL
"""

_OUTLIER_FENCE_CTES = f"""{SEGMENT_RISK_CTES},
fenced AS (
    SELECT customer_id, segment_name, share_of_wallet,
        quantile_cont(share_of_wallet, 0.25) OVER segment AS q1,
        quantile_cont(share_of_wallet, 0.5) OVER segment AS median_sow,
        quantile_cont(share_of_wallet, 0.75) OVER segment AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM attached WHERE segment_name IS NOT NULL WINDOW segment AS (PARTITION BY segment_name)
)"""

SEGMENT_SOW_DISTRIBUTION = f"""
WITH {_OUTLIER_FENCE_CTES},
whiskered AS (
    SELECT *,
        least(q1, min(share_of_wallet) FILTER (share_of_wallet >= lower_fence) OVER segment) AS whisker_low,
        greatest(q3, max(share_of_wallet) FILTER (share_of_wallet <= upper_fence) OVER segment) AS whisker_high
    FROM fenced WINDOW segment AS (PARTITION BY segment_name)
)
SELECT *, row_number() OVER (ORDER BY median_sow DESC NULLS LAST, segment_name) AS display_order
FROM (
    SELECT segment_name, count(share_of_wallet) AS value_count, q1, median_sow, q3, whisker_low, whisker_high,
        count(*) FILTER (share_of_wallet NOT BETWEEN whisker_low AND whisker_high) AS outlier_count
    FROM whiskered GROUP BY ALL
)
"""

SEGMENT_SOW_OUTLIERS = f"""
WITH {_OUTLIER_FENCE_CTES}
SELECT customer_id, segment_name, share_of_wallet, 'low' AS side, lower_fence AS fence
FROM fenced WHERE share_of_wallet < lower_fence
UNION ALL
SELECT customer_id, segment_name, share_of_wallet, 'high', upper_fence FROM fenced WHERE share_of_wallet > upper_fence
"""

SEGMENT_SOW_DELTA = f"""
WITH {SEGMENT_RISK_CTES}
SELECT segment_name, count(sow_delta) AS value_count, avg(sow_delta) AS mean_sow_delta,
    (mean_sow_delta >= 0) IS TRUE AS is_non_negative,
    row_number() OVER (ORDER BY mean_sow_delta NULLS LAST, segment_name) AS display_order
FROM attached WHERE segment_name IS NOT NULL GROUP BY segment_name
"""

CLUSTER_FEATURE_MATRIX = f"""
WITH {SEGMENT_RISK_CTES},
measured AS (
    SELECT customer_id, feature_name, CASE WHEN NOT isnan(raw) THEN raw END AS value
    FROM (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id, sow, sow_delta, is_target))::DOUBLE FROM affiliate_base)
    UNPIVOT INCLUDE NULLS (raw FOR feature_name IN (COLUMNS(* EXCLUDE (customer_id))))
),
moments AS (
    SELECT feature_name, avg(value) AS mean, stddev_pop(value) FILTER (isfinite(value)) AS deviation
    FROM measured GROUP BY feature_name HAVING bool_and(isfinite(value)) AND min(value) < max(value)
)
SELECT cluster_id, feature_name, avg(if(deviation IS NULL, 0, (value - mean) / deviation)) AS mean_z_score
FROM measured LEFT JOIN moments USING (feature_name) JOIN attached USING (customer_id)
WHERE cluster_id IS NOT NULL GROUP BY ALL
"""

DISTINGUISHING_FEATURES = f"""
WITH cells AS ({CLUSTER_FEATURE_MATRIX}),
spreads AS (
    SELECT feature_name, stddev_samp(mean_z_score) AS spread,
        row_number() OVER (ORDER BY spread DESC NULLS LAST, feature_name) AS spread_rank
    FROM cells GROUP BY feature_name
)
SELECT * FROM cells JOIN spreads USING (feature_name) WHERE spread_rank <= 16
"""
