"""DuckDB SQL for the row counts of the report job's tables."""

from walletlens.queries import evaluation_sql, reports_sql

REPORT_SUITE_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "segment_sow_distribution": reports_sql.SEGMENT_SOW_DISTRIBUTION,
        "segment_sow_delta": reports_sql.SEGMENT_SOW_DELTA,
        "roc_curve": evaluation_sql.ROC_CURVE,
        "pr_curve": evaluation_sql.PR_CURVE,
        "lift_gains": evaluation_sql.LIFT_GAINS,
        "pca_coordinates": "FROM affiliate_base",
        "pca_centroids": f"SELECT DISTINCT cluster_id FROM ({reports_sql.CLUSTER_FEATURE_MATRIX})",
        "distinguishing_features": reports_sql.DISTINGUISHING_FEATURES,
    }.items()
)
