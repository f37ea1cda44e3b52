"""Metrics for the segment charts, computed from a table with the report's standard schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_select_exprs, as_columns, quote_identifier
from walletlens.operators.joins import join_dimension
from walletlens.operators.quantiles import (
    compute_approx_quantiles,
    compute_exact_quantiles,
)
from walletlens.operators.ranking import with_rank
from walletlens.operators.scaling import fit_scaler
from walletlens.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "median_sow": 0.5, "q3": 0.75}
HEATMAP_FEATURE_COUNT = 16

_LOWER_FENCE = "q1 - 1.5D * (q3 - q1)"
_UPPER_FENCE = "q3 + 1.5D * (q3 - q1)"
_IS_OUTLIER = f"(value < {_LOWER_FENCE} OR value > {_UPPER_FENCE})"


def compute_segment_sow_distribution(customers_df: DataFrame) -> DataFrame:
    """Compute box plot statistics for each segment's share of wallet, ranked by descending median."""
    metrics = {
        "value_count": "count(value)",
        **{name: f"max({name})" for name in QUARTILES},
        "whisker_low": f"least(max(q1), min(value) FILTER (WHERE value >= {_LOWER_FENCE}))",
        "whisker_high": f"greatest(max(q3), max(value) FILTER (WHERE value <= {_UPPER_FENCE}))",
        "outlier_count": f"count_if({_IS_OUTLIER})",
    }
    box_stats_df = (
        _with_quartiles(customers_df).groupBy("segment_name").agg(*as_columns(metrics))
    )
    return with_rank(
        box_stats_df,
        ["median_sow IS NULL", "-median_sow", "segment_name"],
        "display_order",
    )


def find_segment_sow_outliers(customers_df: DataFrame) -> DataFrame:
    """Return the customers whose share of wallet falls outside their segment's box plot whiskers."""
    columns = {
        "share_of_wallet": "value",
        "side": "if(value < q1, 'low', 'high')",
        "fence": f"if(value < q1, {_LOWER_FENCE}, {_UPPER_FENCE})",
    }
    return (
        _with_quartiles(customers_df)
        .filter(_IS_OUTLIER)
        .selectExpr("customer_id", "segment_name", *as_select_exprs(columns))
    )


def estimate_segment_quartiles(customers_df: DataFrame) -> DataFrame:
    return compute_approx_quantiles(
        _select_segment_shares(customers_df), "segment_name", QUARTILES
    )


def _select_segment_shares(customers_df: DataFrame) -> DataFrame:
    segmented_df = customers_df.filter("segment_name IS NOT NULL")
    return segmented_df.selectExpr(
        "customer_id", "segment_name", "share_of_wallet AS value"
    )


def _with_quartiles(customers_df: DataFrame) -> DataFrame:
    shares_df = checkpoint(_select_segment_shares(customers_df))
    quartiles_df = checkpoint(
        compute_exact_quantiles(shares_df, "segment_name", QUARTILES)
    )
    return join_dimension(shares_df, quartiles_df, "segment_name", "left")


def compute_segment_sow_delta(customers_df: DataFrame) -> DataFrame:
    """Compute each segment's mean change in share of wallet, ranked in ascending order."""
    metrics = {
        "value_count": "count(sow_delta)",
        "mean_sow_delta": "avg(sow_delta)",
        "is_non_negative": "coalesce(avg(sow_delta) >= 0, false)",
    }
    means_df = (
        customers_df.filter("segment_name IS NOT NULL")
        .groupBy("segment_name")
        .agg(*as_columns(metrics))
    )
    return with_rank(
        means_df,
        ["mean_sow_delta IS NULL", "mean_sow_delta", "segment_name"],
        "display_order",
    )


def compute_pca_centroids(projected_df: DataFrame) -> DataFrame:
    """Compute each cluster's centroid in the two-component PCA space."""
    metrics = {
        "customers": "count(*)",
        "pca_dim1": "avg(pca_dim1)",
        "pca_dim2": "avg(pca_dim2)",
    }
    return (
        projected_df.filter("cluster_id IS NOT NULL")
        .groupBy("cluster_id")
        .agg(*as_columns(metrics))
    )


def build_cluster_feature_matrix(
    customers_df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Compute each cluster's mean z-score per feature, standardizing across all customers."""
    scaler = fit_scaler(
        customers_df,
        {
            name: f"nanvl(double({quote_identifier(name)}), NULL)"
            for name in feature_columns
        },
    )
    mean_exprs = {name: f"avg({z_score})" for name, z_score in scaler.z_scores.items()}
    wide_df = (
        customers_df.filter("cluster_id IS NOT NULL")
        .groupBy("cluster_id")
        .agg(*as_columns(mean_exprs))
    )
    return wide_df.unpivot(
        "cluster_id",
        list(map(quote_identifier, feature_columns)),
        "feature_name",
        "mean_z_score",
    )


def distinguishing_features(
    matrix_df: DataFrame, top_n: int = HEATMAP_FEATURE_COUNT
) -> DataFrame:
    """Filter the matrix to the ``top_n`` features with the highest standard deviation of cluster means."""
    checkpointed_df = checkpoint(matrix_df)
    stddev_df = checkpointed_df.groupBy("feature_name").agg(
        F.expr("stddev_samp(mean_z_score) AS spread")
    )
    top_features_df = stddev_df.orderBy(
        F.desc_nulls_last("spread"), "feature_name"
    ).limit(top_n)
    rank_expr = "bigint(row_number() OVER (ORDER BY spread DESC NULLS LAST, feature_name)) AS spread_rank"
    selected_df = checkpointed_df.join(
        F.broadcast(top_features_df.selectExpr("*", rank_expr)), "feature_name"
    )
    return selected_df.select(*checkpointed_df.columns, "spread", "spread_rank")
