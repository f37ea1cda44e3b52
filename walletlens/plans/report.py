"""Report job that builds the tables for the executive charts from an input base table and risk file."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from walletlens.errors import InputError
from walletlens.models.passes import as_matrix
from walletlens.models.projection import (
    DIMENSIONS,
    Projection,
    fit_projection,
    standardize_measures,
)
from walletlens.models.silhouette import mean_silhouettes
from walletlens.operators import report_inputs, reports
from walletlens.operators.evaluation import (
    RankingMetrics,
    GroupedThresholdMetrics,
    scorecard,
)
from walletlens.operators.sampling import sample_uniformly
from walletlens.session import run_in_parallel, create_small_dataframe
from walletlens.settings import DEFAULT_SETTINGS, Settings
from walletlens.sources.releases import publish_release
from walletlens.sources.report_files import (
    ReportPaths,
    read_report_table,
    read_risk_file,
)
from walletlens.sources.scratch import checkpoint, stage_as_parquet


class Report:
    """Builds report tables from a base table. ``measures`` defaults to all its descriptive numeric columns.

    The ROC curves and scorecard parse outcomes as numbers if no customer has a positive text label.
    Set ``numeric_outcomes`` to apply the same fallback to all other metrics.
    """

    def __init__(
        self,
        base: DataFrame,
        risk: DataFrame | None = None,
        cluster_matrix: DataFrame | None = None,
        measures: Sequence[str] | None = None,
        numeric_outcomes: bool = False,
    ):
        self.spark = base.sparkSession
        self.numeric_outcomes = numeric_outcomes
        self.measures = list(
            report_inputs.get_measure_columns(base) if measures is None else measures
        )
        self._base = base
        self._supplied_matrix = cluster_matrix
        customers_df = (
            base if risk is None else report_inputs.attach_segment_risk(base, risk)
        )
        self.customers = report_inputs.normalize_columns(customers_df)

    @classmethod
    def read(cls, spark: SparkSession, paths: ReportPaths, **options) -> Report:
        def read_optional_table(
            reader: Callable[..., DataFrame], path: str | None
        ) -> DataFrame | None:
            return (
                reader(spark, path, paths.file_format, report_inputs.TEXT_COLUMNS)
                if path
                else None
            )

        base_df, risk_df, cluster_matrix_df = run_in_parallel(
            spark,
            partial(read_optional_table, read_report_table, paths.base),
            partial(read_optional_table, read_risk_file, paths.risk),
            partial(read_optional_table, read_report_table, paths.cluster_matrix),
        )
        return cls(base_df, risk_df, cluster_matrix_df, **options)

    @property
    def scored(self) -> DataFrame:
        return report_inputs.scored_customers(self.customers, self.numeric_outcomes)

    def roc_thresholds(self) -> GroupedThresholdMetrics:
        return GroupedThresholdMetrics(
            report_inputs.scored_customers(self.customers, numeric_outcomes=True)
        )

    def scorecard(self) -> DataFrame:
        """Return ROC AUC and average precision, overall and per segment."""
        return scorecard(
            report_inputs.scored_customers(
                self.customers, numeric_outcomes=True, keep=["segment_name"]
            )
        )

    @cached_property
    def projection(self) -> Projection:
        return fit_projection(self._base, self.measures)

    @property
    def projected(self) -> DataFrame:
        """Customers with their two PCA coordinates. Coordinates provided in the input are used unchanged."""
        if set(DIMENSIONS) <= set(self.customers.columns):
            return self.customers
        return self.projection.with_coordinates(self.customers)

    def cluster_matrix(self) -> DataFrame:
        """Unpivot the supplied matrix if there is one; otherwise compute the mean z-score per cluster and measure."""
        if self._supplied_matrix is not None:
            return report_inputs.unpivot_cluster_matrix(self._supplied_matrix)
        if not self.measures:
            raise InputError("The cluster matrix needs at least one numeric measure.")
        return reports.build_cluster_feature_matrix(self.customers, self.measures)

    def silhouette(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Return one row with the silhouette score of the input clusters, computed on a uniform sample."""
        vector_expr = standardize_measures(self._base, self.measures).vector
        clustered_df = self.customers.filter("cluster_id IS NOT NULL")
        points_df = checkpoint(
            clustered_df.selectExpr(
                "customer_id", "cluster_id", f"{vector_expr} AS point"
            )
        )
        customer_count, cluster_count = points_df.selectExpr(
            "count(*)", "count(DISTINCT cluster_id)"
        ).first()
        sample = sample_uniformly(
            points_df, settings.clustering.sample_size, customer_count, settings.seed
        ).toArrow()
        score = None
        if len(sample["cluster_id"].unique()) > 1:
            [score] = mean_silhouettes(
                self.spark,
                as_matrix(sample["point"]),
                [sample["cluster_id"].to_numpy()],
            )
        schema = "clustered_customers bigint, cluster_count bigint, sample_size bigint, silhouette_score double"
        return create_small_dataframe(
            self.spark,
            [(customer_count, cluster_count, sample.num_rows, score)],
            schema,
        )

    def publish(
        self,
        output_dir: str,
        file_format: str = "parquet",
        with_scorecard: bool = False,
    ) -> DataFrame:
        """Write the eight report tables and the optional scorecard as one release, and return their row counts.

        A table is written empty if its precondition is not met, e.g. a curve whose input is missing a class.
        """
        self._base = self.customers = stage_as_parquet(self.customers)
        (
            threshold_metrics,
            ranking_metrics,
            projected_df,
            sow_distribution_df,
            distinguishing_features_df,
        ) = run_in_parallel(
            self.spark,
            lambda: GroupedThresholdMetrics(self.scored),
            lambda: RankingMetrics(self.scored),
            lambda: self.projected,
            lambda: reports.compute_segment_sow_distribution(self.customers),
            lambda: reports.distinguishing_features(self.cluster_matrix()),
        )
        can_reuse_thresholds = (
            self.numeric_outcomes
            or report_inputs.has_text_outcome_labels(self.customers)
        )
        tables = {
            "segment_sow_distribution": sow_distribution_df,
            "segment_sow_delta": reports.compute_segment_sow_delta(self.customers),
            "roc_curve": (
                threshold_metrics if can_reuse_thresholds else self.roc_thresholds()
            ).roc_curve(),
            "pr_curve": threshold_metrics.pr_curve(),
            "lift_gains": ranking_metrics.lift_gains(),
            "pca_coordinates": projected_df.select("customer_id", *DIMENSIONS),
            "pca_centroids": reports.compute_pca_centroids(projected_df),
            "distinguishing_features": distinguishing_features_df,
        }
        if with_scorecard:
            tables["report_scorecard"] = self.scorecard()
        with publish_release(self.spark, output_dir, file_format) as release:
            row_counts = run_in_parallel(
                self.spark, *(df.count for df in release.write_all(tables).values())
            )
        return create_small_dataframe(
            self.spark,
            zip(tables, row_counts, strict=True),
            "report_name string, row_count bigint",
        )


def run_report(
    spark: SparkSession,
    paths: ReportPaths,
    output_dir: str,
    file_format: str = "parquet",
    *,
    with_scorecard: bool = False,
    numeric_outcomes: bool = False,
) -> DataFrame:
    """Run the report job end to end: read the inputs and publish a release."""
    return Report.read(spark, paths, numeric_outcomes=numeric_outcomes).publish(
        output_dir, file_format, with_scorecard
    )
