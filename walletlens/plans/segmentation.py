"""Build named customer segments from a materialized feature table such as ``WalletStudy.features``."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_select_exprs, text_array
from walletlens.models.kmeans import Clustering, fit_kmeans
from walletlens.models.passes import as_matrix, repartition_evenly
from walletlens.models.silhouette import mean_silhouettes
from walletlens.operators import scaling, segments
from walletlens.operators.quantiles import compute_approx_quantiles
from walletlens.operators.sampling import sample_uniformly
from walletlens.session import create_small_dataframe
from walletlens.settings import DEFAULT_SETTINGS, Settings
from walletlens.sources.scratch import checkpoint, stage_as_parquet

SEGMENT_COLUMNS = ["customer_id", "segment_population", "cluster_id", "cluster_segment"]


@dataclass(frozen=True)
class Segmenter:
    """Assigns customers to fitted segments. Uses a single cluster if ``clustering`` is None."""

    limits: scaling.Limits
    moments: scaling.Moments
    clustering: Clustering | None
    names: list[str]

    def clustered(self, features: DataFrame, settings: Settings) -> DataFrame:
        """Add the population, ``rule_segment`` and ``cluster_id``, derived from the features without a join."""
        z_scores = scaling.z_scores(
            scaling.build_clip_expressions(
                segments.build_log_feature_expressions(settings), self.limits
            ),
            self.moments,
        )
        feature_vector = F.expr(f"array({', '.join(z_scores.values())})")
        cluster_id = (
            self.clustering.membership(feature_vector).cluster_id
            if self.clustering
            else F.expr("0L")
        )
        population_df = segments.segment_population(features)
        clustered_df = population_df.filter("rule_segment IS NULL").withColumn(
            "cluster_id", cluster_id
        )
        return clustered_df.unionByName(
            population_df.filter("rule_segment IS NOT NULL"), allowMissingColumns=True
        )

    def named(self, clustered_df: DataFrame) -> DataFrame:
        """Add the segment name. If no clusters were fitted, measurable customers get a null cluster ID and name."""
        return clustered_df.selectExpr(
            "* EXCEPT (rule_segment, cluster_id)",
            f"if(cluster_id < {len(self.names)}, cluster_id, NULL) AS cluster_id",
            f"coalesce(rule_segment, get({text_array(self.names)}, int(cluster_id))) AS cluster_segment",
        )


class Segmentation:
    """Assigns dormant and return-heavy customers to rule-based segments and clusters the rest with k-means."""

    def __init__(self, features: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        self.features = features
        self.settings = settings
        self.spark = features.sparkSession
        self._measurable = segments.filter_measurable_customers(features)

    def clipped_features(self) -> DataFrame:
        """Return clustering features for measurable customers, log-transformed and clipped at extreme quantiles."""
        return self._measurable.selectExpr(
            "customer_id", *as_select_exprs(self._clipped)
        )

    def estimated_limits(self) -> DataFrame:
        """Estimate the clipping limits in a single pass, with a relative rank error of at most 0.0001."""
        long_df = scaling.long_form(
            self._measurable, segments.build_log_feature_expressions(self.settings)
        )
        quantile_levels = scaling.get_limit_levels(
            self.settings.clustering.clip_quantiles
        )
        return compute_approx_quantiles(
            long_df, "feature_name", quantile_levels
        ).withColumnRenamed("value_count", "customers")

    def standardized_features(self) -> DataFrame:
        """Return the z-scores of the clipped features, which are the input to clustering."""
        return self._measurable.selectExpr(
            "customer_id", *as_select_exprs(self._scaling.z_scores)
        )

    @cached_property
    def clusterings(self) -> dict[int, Clustering]:
        return fit_kmeans(self._points, self.settings.clustering, self.settings.seed)

    def sweep(self) -> DataFrame:
        """Return each customer's cluster and squared distance to its centroid for every feasible k."""
        if not self.clusterings:
            schema = "k bigint, customer_id bigint, cluster_id bigint, squared_distance double"
            return create_small_dataframe(self.spark, [], schema)
        assignments = [
            F.struct(F.expr(f"{k}L AS k"), clustering.membership("point").alias("own"))
            for k, clustering in self.clusterings.items()
        ]
        return self._points.select(
            "customer_id", F.inline(F.array(assignments))
        ).select("k", "customer_id", "own.*")

    @cached_property
    def silhouettes(self) -> dict[int, float]:
        labels_per_k = [
            clustering.labels(self._sample) for clustering in self.clusterings.values()
        ]
        return dict(
            zip(
                self.clusterings,
                mean_silhouettes(self.spark, self._sample, labels_per_k),
                strict=True,
            )
        )

    @property
    def selected_k(self) -> int | None:
        """The k with the highest silhouette score (smallest k on ties), or None if no k is feasible."""
        return max(
            self.silhouettes, key=lambda k: (self.silhouettes[k], -k), default=None
        )

    def k_selection(self) -> DataFrame:
        rows = [
            (k, model.inertia, self.silhouettes[k], k == self.selected_k)
            for k, model in self.clusterings.items()
        ]
        return create_small_dataframe(
            self.spark,
            rows,
            "k bigint, inertia double, silhouette_score double, selected_k boolean",
        )

    @cached_property
    def named_clusters(self) -> DataFrame:
        """The profile and name of each of the k clusters."""
        profiles_df = segments.name_clusters(
            segments.build_cluster_profiles(self._clustered, self.settings),
            self.settings,
        )
        return create_small_dataframe(
            self.spark, sorted(profiles_df.collect()), profiles_df.schema
        )

    @cached_property
    def segmenter(self) -> Segmenter:
        return replace(
            self._unnamed,
            names=[row.cluster_segment for row in self.named_clusters.collect()],
        )

    @cached_property
    def segmented(self) -> DataFrame:
        """The feature table with every customer's population, cluster and segment name."""
        return self.segmenter.named(self._clustered)

    def customer_segments(self) -> DataFrame:
        return self.segmented.select(SEGMENT_COLUMNS)

    def profiles(self) -> DataFrame:
        return segments.segment_profiles(self.segmented)

    @cached_property
    def _limits(self) -> scaling.Limits:
        quantiles = self.settings.clustering.clip_quantiles
        return scaling.compute_clipping_limits(
            self._measurable,
            segments.build_log_feature_expressions(self.settings),
            quantiles,
        )

    @property
    def _clipped(self) -> dict[str, str]:
        return scaling.build_clip_expressions(
            segments.build_log_feature_expressions(self.settings), self._limits
        )

    @cached_property
    def _scaling(self) -> scaling.ZScoreScaler:
        return scaling.fit_scaler(self._measurable, self._clipped)

    @cached_property
    def _points(self) -> DataFrame:
        points_df = self._measurable.selectExpr(
            "customer_id", f"{self._scaling.vector} AS point"
        )
        return checkpoint(repartition_evenly(points_df, self._scaling.rows))

    @cached_property
    def _sample(self) -> np.ndarray:
        sample_size = self.settings.clustering.sample_size
        seed = self.settings.seed
        return as_matrix(
            sample_uniformly(
                self._points, sample_size, self._scaling.rows, seed
            ).toArrow()["point"]
        )

    @cached_property
    def _unnamed(self) -> Segmenter:
        return Segmenter(
            self._limits,
            self._scaling.moments,
            self.clusterings.get(self.selected_k),
            [],
        )

    @cached_property
    def _clustered(self) -> DataFrame:
        return stage_as_parquet(self._unnamed.clustered(self.features, self.settings))
