"""DuckDB SQL queries for risk score evaluation metrics."""

from walletlens.queries.reports_sql import SEGMENT_RISK_CTES, NORMALIZE_TARGET

_RANKED_CTES = """
ranked AS (
    SELECT *, count(*) OVER () AS n, count(*) FILTER (is_positive) OVER () AS all_positives,
        row_number() OVER one_by_one AS score_rank, count(*) FILTER (is_positive) OVER one_by_one AS hits,
        count(*) OVER with_ties AS flagged, count(*) FILTER (is_positive) OVER with_ties AS flagged_positives,
        greatest(1, ceil(10 * (score_rank - 1) / greatest(n - 1, 1)))::BIGINT AS decile
    FROM scored WINDOW one_by_one AS (ORDER BY score DESC, customer_id), with_ties AS (ORDER BY score DESC)
),
thresholds AS (
    SELECT score, n, all_positives, flagged, flagged_positives, (count(*), count(*) FILTER (is_positive)) AS holders
    FROM ranked WHERE all_positives BETWEEN 1 AND n - 1 GROUP BY ALL
)"""
_EVALUATION_CTES = f"""{SEGMENT_RISK_CTES},
scored AS (SELECT customer_id, score, is_positive FROM outcomes WHERE score IS NOT NULL), {_RANKED_CTES}"""
_NORMALIZED_CTE = f"scored AS (SELECT customer_id, score, target_value = 1 AS is_positive FROM ({NORMALIZE_TARGET}))"

ROC_AUC = f"""
WITH {_EVALUATION_CTES},
midranks AS (
    SELECT is_positive, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS midrank
    FROM scored
)
SELECT count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives,
    (sum(midrank) FILTER (is_positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc_roc
FROM midranks
"""

AVERAGE_PRECISION = f"""
WITH {_EVALUATION_CTES}
SELECT count(*) AS scored_customers, avg(is_positive::INT) AS base_rate,
    avg(flagged_positives / flagged) FILTER (is_positive) AS average_precision
FROM ranked
"""

PRECISION_RECALL_AT_THRESHOLD = f"""
WITH {_EVALUATION_CTES}
SELECT count(*) FILTER (score >= 0.5 AND is_positive) AS true_positives,
    count(*) FILTER (score >= 0.5 AND NOT is_positive) AS false_positives,
    count(*) FILTER (score < 0.5 AND is_positive) AS false_negatives,
    count(*) FILTER (score < 0.5 AND NOT is_positive) AS true_negatives,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision_at_0_5,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall_at_0_5
FROM scored
"""

TOP_DECILE_PRECISION = f"""
WITH {_EVALUATION_CTES}
SELECT count(*) AS scored_customers, count(*) FILTER (score_rank <= ceil(n / 10)) AS top_decile_customers,
    count(*) FILTER (score_rank <= ceil(n / 10) AND is_positive) AS top_decile_positives,
    top_decile_positives / nullif(top_decile_customers, 0) AS top_decile_precision
FROM ranked
"""

BRIER_SCORE = f"""
WITH {_EVALUATION_CTES} SELECT count(*) AS scored_customers, avg((score - is_positive::INT) ** 2) AS brier_score FROM scored
"""

CALIBRATION_TABLE = f"""
WITH {_EVALUATION_CTES},
ascending AS (SELECT score, n - score_rank AS place, lead(score, 1, score) OVER (ORDER BY place) AS above FROM ranked),
positions AS (SELECT unnest(range(1, 10)) * (count(*) - 1) AS tenths FROM scored),
edges AS (
    SELECT score + (above - score) * (tenths % 10) / 10 AS edge FROM positions JOIN ascending ON place = tenths // 10
),
binned AS (SELECT *, 1 + (SELECT count(*) FROM edges WHERE edge < score) AS score_bin FROM scored)
SELECT score_bin, count(*) AS customers, avg(score) AS mean_predicted_probability,
    avg(is_positive::INT) AS observed_decline_rate
FROM binned GROUP BY score_bin
"""

ROC_CURVE = f"""
WITH {_NORMALIZED_CTE}, {_RANKED_CTES}
SELECT score AS threshold, flagged - flagged_positives AS false_positives, flagged_positives AS true_positives,
    false_positives / (n - all_positives) AS false_positive_rate, true_positives / all_positives AS true_positive_rate
FROM thresholds QUALIFY score = max(score) OVER () OR holders IS DISTINCT FROM lag(holders) OVER (ORDER BY score)
UNION ALL
SELECT DISTINCT NULL, 0, 0, 0, 0 FROM thresholds
"""

PR_CURVE = f"""
WITH {_EVALUATION_CTES}
SELECT score AS threshold, flagged AS flagged_customers, flagged_positives / flagged AS precision_rate,
    flagged_positives / all_positives AS recall_rate, all_positives / n AS base_rate
FROM thresholds
UNION ALL
SELECT DISTINCT NULL, 0, 1, 0, all_positives / n FROM thresholds
"""

SCORE_DECILES = f"WITH {_EVALUATION_CTES} SELECT customer_id, score, is_positive, score_rank, decile FROM ranked"

LIFT_GAINS = f"""
WITH {_EVALUATION_CTES},
reached AS (SELECT *, score_rank / n AS population, hits / all_positives AS gain FROM ranked WHERE all_positives > 0)
SELECT decile, count(*) AS customers, arg_max(population, score_rank) AS cum_population,
    arg_max(gain, score_rank) AS cum_gains, max(gain / population) AS lift,
    arg_max(gain / population, score_rank) AS lift_at_cutoff
FROM reached GROUP BY decile
"""

REPORT_SCORECARD = f"""
WITH {SEGMENT_RISK_CTES}, {_NORMALIZED_CTE},
members AS (
    SELECT true AS is_overall, 'All' AS segment_name, score, is_positive FROM scored
    UNION ALL SELECT true, 'All', NULL, NULL
    UNION ALL SELECT false, segment_name, scored.score, is_positive FROM scored JOIN attached USING (customer_id)
    WHERE segment_name IS NOT NULL
),
placed AS (
    SELECT *, avg(is_positive::INT) OVER (PARTITION BY is_overall, segment_name ORDER BY score DESC) AS hit_rate,
        (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM members WINDOW rising AS (PARTITION BY is_overall, segment_name ORDER BY score)
)
SELECT is_overall, segment_name, count(score) AS scored_customers, count(*) FILTER (is_positive) AS positives,
    avg(is_positive::INT) AS base_rate, avg(score) AS mean_score,
    (avg(midrank) FILTER (is_positive) - (positives + 1) / 2) / nullif(scored_customers - positives, 0) AS auc_roc,
    avg(hit_rate) FILTER (is_positive) AS average_precision
FROM placed GROUP BY is_overall, segment_name
"""
