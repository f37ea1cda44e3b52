"""Segment chart queries over an affiliate's base table and risk file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.models.projection import DIMENSIONS, fit_projection
from walletlens.operators import report_inputs, reports
from walletlens.queries.context import load_report
from walletlens.session import create_small_dataframe
from walletlens.sources.files import read_table
from walletlens.sources.report_files import ReportPaths


def attach_segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the base table to each customer's first segment and risk record, using standard column names."""
    return load_report(spark, data_dir).customers.selectExpr(
        "customer_id",
        "segment_name",
        "cluster_id",
        "share_of_wallet",
        "sow_delta",
        "target AS target_text",
        "score",
    )


def normalize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the free-text outcome to a numeric target for customers with a valid score."""
    return report_inputs.normalize_target(load_report(spark, data_dir).customers)


def segment_sow_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute share-of-wallet box plot statistics for each segment."""
    return reports.compute_segment_sow_distribution(
        load_report(spark, data_dir).customers
    )


def segment_sow_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose share of wallet falls outside their segment's box plot whiskers."""
    return reports.find_segment_sow_outliers(load_report(spark, data_dir).customers)


def approx_segment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's share-of-wallet quartiles in a single pass."""
    return reports.estimate_segment_quartiles(load_report(spark, data_dir).customers)


def segment_sow_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean change in share of wallet per segment, ranked in ascending order."""
    return reports.compute_segment_sow_delta(load_report(spark, data_dir).customers)


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the input clusters on a sample of at most 10,000 customers."""
    return load_report(spark, data_dir).silhouette()


def pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer onto the first two principal components of the base table's measures."""
    base_df = read_table(spark, ReportPaths.in_folder(data_dir).base)
    projection = fit_projection(base_df, report_inputs.get_measure_columns(base_df))
    return projection.with_coordinates(base_df).select("customer_id", *DIMENSIONS)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's loadings on the first two principal components."""
    report = load_report(spark, data_dir)
    rows = zip(report.measures, *report.projection.loadings.T.tolist(), strict=True)
    return create_small_dataframe(
        spark, rows, "feature_name string, pca_dim1 double, pca_dim2 double"
    )


def pca_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's centroid in PCA space."""
    return reports.compute_pca_centroids(load_report(spark, data_dir).projected)


def cluster_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean z-score per cluster and measure for the segment heatmap."""
    return load_report(spark, data_dir).cluster_matrix()


def distinguishing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cluster feature matrix to the 16 measures that vary most across clusters."""
    return reports.distinguishing_features(cluster_feature_matrix(spark, data_dir))
