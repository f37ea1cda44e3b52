"""Decline risk models: a holdout evaluation and the final model used to score customers.

Both scan the feature table several times, so pass a materialized DataFrame such as ``WalletStudy.features``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import text_array
from walletlens.models.boosting import fit_boosted_trees
from walletlens.models.encoding import Encoding, fit_encoding
from walletlens.models.forest import Forest
from walletlens.models.logistic import LogisticModel, fit_logistic
from walletlens.models.passes import repartition_evenly
from walletlens.models.shapley import explain
from walletlens.operators import evaluation, risk
from walletlens.operators.risk import LABEL_COLUMN
from walletlens.operators.sampling import stratified_split
from walletlens.session import (
    run_in_parallel,
    combine_summaries,
    create_small_dataframe,
)
from walletlens.settings import CATEGORICAL_FEATURES, DEFAULT_SETTINGS, Settings
from walletlens.sources.scratch import checkpoint

# Holdout metrics included in the metrics record for each model.
REPORTED_METRICS = {
    "logistic": ["auc_roc", "average_precision", "top_decile_precision"],
    "gbt": [
        "auc_roc",
        "average_precision",
        "precision_at_0_5",
        "recall_at_0_5",
        "top_decile_precision",
        "brier_score",
    ],
}


class Training:
    """A labelled training set with its fitted encoding. Models are None unless both classes are present."""

    def __init__(self, labelled_df: DataFrame, settings: Settings):
        self.settings = settings
        self.encoding, self.positives = run_in_parallel(
            labelled_df.sparkSession,
            lambda: fit_encoding(
                labelled_df, settings.numeric_features, CATEGORICAL_FEATURES
            ),
            labelled_df.filter(f"{LABEL_COLUMN} = 1").count,
        )
        self.rows = self.encoding.rows
        self.has_both_classes = 0 < self.positives < self.rows
        self._encoded = self.encoding.encode(labelled_df, "customer_id", LABEL_COLUMN)

    @cached_property
    def logistic_model(self) -> LogisticModel | None:
        if not self.has_both_classes:
            return None
        return fit_logistic(
            self._encoded,
            LABEL_COLUMN,
            self.rows,
            self.positives,
            len(self.encoding.names),
        )

    @cached_property
    def forest(self) -> Forest | None:
        if not self.has_both_classes:
            return None
        settings = self.settings
        return fit_boosted_trees(
            self._encoded,
            LABEL_COLUMN,
            self.rows,
            self.positives,
            settings.boosting,
            settings.seed,
        )


class HoldoutExperiment:
    """Fits the encoding and both models on the training split only, and evaluates them on the test split."""

    def __init__(self, features: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        self.spark = features.sparkSession
        labelled_df = risk.build_decline_training_set(features, settings)
        self.split = stratified_split(
            labelled_df, LABEL_COLUMN, settings.holdout, settings.seed
        )
        self.training = Training(self.split.filter("data_split = 'train'"), settings)
        self._encoded = self.training.encoding.encode(
            self.split, "customer_id", LABEL_COLUMN, "data_split"
        )

    def logistic_scores(self) -> DataFrame:
        model = self.training.logistic_model
        if model is None:
            return self._unscored("logistic_score")
        return self._encoded.selectExpr(
            "* EXCEPT (features, levels)", f"{model.score} AS logistic_score"
        )

    def logistic_coefficients(self) -> DataFrame:
        model = self.training.logistic_model
        rows = (
            []
            if model is None
            else model.ranked_coefficients(self.training.encoding.names)
        )
        return create_small_dataframe(
            self.spark,
            rows,
            "feature_name string, coefficient double, magnitude_rank bigint",
        )

    def boosted_scores(self) -> DataFrame:
        forest = self.training.forest
        if forest is None:
            return self._unscored("gbt_score")
        return self._encoded.withColumn("gbt_score", forest.score()).drop(
            "features", "levels"
        )

    def calibration(self) -> DataFrame:
        """Return the ten-bin calibration table for the boosted model on the test split."""
        return self._boosted_test.steps().calibration_table()

    def metrics(self) -> DataFrame:
        """Return one row of split sizes and holdout metrics. Metrics are null if either split is missing a class."""
        training = self.training
        test_df = self.split.filter("data_split = 'test'")
        test_count, test_positive_count = test_df.selectExpr(
            "count(*)", f"count_if({LABEL_COLUMN} = 1)"
        ).first()
        model_metrics = {"logistic": {}, "gbt": {}}
        if training.has_both_classes and 0 < test_positive_count < test_count:
            model_metrics["logistic"], model_metrics["gbt"] = run_in_parallel(
                self.spark,
                lambda: _collect_metrics(
                    _rank_test_scores(self.logistic_scores(), "logistic_score")
                ),
                lambda: _collect_metrics(self._boosted_test),
            )
        declining_count = training.positives + test_positive_count
        record = {
            "train_rows bigint": training.rows,
            "test_rows bigint": test_count,
            "declining_rows bigint": declining_count,
            "non_declining_rows bigint": training.rows + test_count - declining_count,
            **{
                f"{model_name}_{metric_name} double": model_metrics[model_name].get(
                    metric_name
                )
                for model_name, metric_names in REPORTED_METRICS.items()
                for metric_name in metric_names
            },
            "test_top_decile_customers bigint": max(
                evaluation.get_top_decile_size(test_count), 1
            ),
        }
        return create_small_dataframe(
            self.spark, [list(record.values())], ", ".join(record)
        )

    @cached_property
    def _boosted_test(self) -> evaluation.RankingMetrics:
        return _rank_test_scores(self.boosted_scores(), "gbt_score")

    def _unscored(self, score_column: str) -> DataFrame:
        return self._encoded.selectExpr(
            "* EXCEPT (features, levels)", f"double(NULL) AS {score_column}"
        )


def _rank_test_scores(
    scores_df: DataFrame, score_column: str
) -> evaluation.RankingMetrics:
    test_df = scores_df.filter("data_split = 'test'")
    test_scores_df = checkpoint(
        test_df.selectExpr(
            "customer_id",
            f"{score_column} AS score",
            f"{LABEL_COLUMN} = 1 AS is_positive",
        )
    )
    return evaluation.RankingMetrics(test_scores_df.dropna()).stored()


def _collect_metrics(ranking_metrics: evaluation.RankingMetrics) -> dict[str, float]:
    threshold_metrics = ranking_metrics.steps()
    scored_df = ranking_metrics.score_deciles()
    metrics_df = combine_summaries(
        threshold_metrics.roc_auc(),
        threshold_metrics.average_precision(),
        ranking_metrics.top_decile_precision().drop("scored_customers"),
        evaluation.compute_precision_recall(scored_df),
        evaluation.compute_brier_score(scored_df).drop("scored_customers"),
    )
    return metrics_df.first().asDict()


@dataclass(frozen=True)
class RiskScorer:
    """Scores customers with a fitted encoding and tree ensemble. All scores are null if ``forest`` is None."""

    encoding: Encoding
    forest: Forest | None

    @cached_property
    def shown(self) -> dict[int, str]:
        """Index-to-name mapping of the features whose contributions are computed; all others contribute 0.

        Includes numeric features, categorical levels used by any tree, and features that could enter the
        driver ranking through a tie-break on name.
        """
        feature_names = self.encoding.names
        used_indices = self.forest.feature.ravel().tolist() if self.forest else []
        tie_break_indices = sorted(
            range(len(feature_names)), key=feature_names.__getitem__
        )[: risk.RANKED_DRIVER_COUNT]
        return {
            i: feature_names[i]
            for i in sorted(
                {*range(len(self.encoding.numeric)), *used_indices, *tie_break_indices}
            )
        }

    def explained(self, labelled_df: DataFrame) -> DataFrame:
        encoded_df = self.encoding.encode(
            labelled_df, "customer_id", "trend_status", LABEL_COLUMN
        )
        if self.forest is None:
            null_columns = {
                "decline_risk_score": "double",
                "base_log_odds": "double",
                "contributions": "array<double>",
            }
            return encoded_df.selectExpr(
                "*",
                *(
                    f"CAST(NULL AS {dtype}) AS {name}"
                    for name, dtype in null_columns.items()
                ),
            )
        return explain(encoded_df, self.forest, list(self.shown)).withColumnRenamed(
            "score", "decline_risk_score"
        )

    def scores(self, labelled_df: DataFrame) -> DataFrame:
        """Return the risk score and top three risk drivers for each labelled customer."""
        explained_df = self.explained(labelled_df).drop(
            "features", "levels", "base_log_odds"
        )
        return risk.get_top_risk_drivers(explained_df, list(self.shown.values()))


class RiskModel:
    """Refits the boosted model on all labelled customers, then scores them and explains the predictions.

    Scores are in-sample, so they are optimistic compared with the holdout metrics.
    """

    def __init__(self, features: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        labelled_df = risk.build_decline_training_set(
            features, settings, keep=["trend_status"]
        )
        self.training = Training(labelled_df, settings)
        self._customers = repartition_evenly(labelled_df, self.training.rows)

    @cached_property
    def scorer(self) -> RiskScorer:
        return RiskScorer(self.training.encoding, self.training.forest)

    def scores(self) -> DataFrame:
        """Return the risk score and top three risk drivers for each labelled customer."""
        return self.scorer.scores(self._customers)

    def contributions(self) -> DataFrame:
        """Return the Shapley value, in log-odds, for each customer and feature."""
        explode_expr = f"posexplode({text_array(self._all_features.values())}) AS (position, feature_name)"
        exploded_df = self._zero_filled.selectExpr("*", explode_expr).withColumn(
            "contribution", F.expr("contributions[position]")
        )
        return exploded_df.select(
            "customer_id",
            "feature_name",
            "contribution",
            "base_log_odds",
            "decline_risk_score",
        )

    def importance(self) -> DataFrame:
        return risk.compute_driver_importance(
            self.scorer.explained(self._customers), list(self.scorer.shown.values())
        )

    def effects(self) -> DataFrame:
        value_expr = "coalesce(get(features, at), double(array_contains(levels, at)))"
        features_expr = f"transform(array({', '.join(map(str, self._all_features))}), at -> {value_expr}) AS features"
        contributions_df = self._zero_filled.selectExpr(features_expr, "contributions")
        return risk.compute_driver_effects(
            contributions_df, list(self._all_features.values())
        )

    @cached_property
    def _all_features(self) -> dict[int, str]:
        """Index-to-name mapping of all features, with those in ``scorer.shown`` first."""
        return self.scorer.shown | dict(enumerate(self.training.encoding.names))

    @cached_property
    def _zero_filled(self) -> DataFrame:
        padding_expr = (
            f"array_repeat(0D, {len(self._all_features) - len(self.scorer.shown)})"
        )
        explained_df = self.scorer.explained(self._customers).filter(
            "contributions IS NOT NULL"
        )
        return explained_df.withColumn(
            "contributions", F.expr(f"concat(contributions, {padding_expr})")
        )
