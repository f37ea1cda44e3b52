"""Evaluation metrics for risk scores. All metrics are exact: scores are neither rounded nor binned.

``scored`` is any DataFrame with a unique ``customer_id``, a finite ``score`` and a boolean ``is_positive``.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame

from walletlens.functions.numbers import decile_of_rank, share
from walletlens.functions.sql import as_select_exprs, as_columns, double_literal
from walletlens.operators.ranking import compute_running_totals
from walletlens.session import combine_summaries
from walletlens.sources.scratch import checkpoint

DEFAULT_THRESHOLD = 0.5

_CLASS_COUNTS = {
    "positives": "count_if(is_positive)",
    "negatives": "count_if(NOT is_positive)",
}
_PREDICTED_POSITIVE_COUNTS = {
    "true_positives": "positives",
    "false_positives": "negatives",
}
_CONCORDANT_PAIRS = "sum(negatives * (true_positives - positives / 2))"
_PRECISION_SUM = (
    "sum(positives * (true_positives / (true_positives + false_positives)))"
)


def compute_precision_recall(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for ``score >= threshold``. Undefined rates are 0."""
    is_predicted_positive = f"score >= {double_literal(threshold)}"
    true_positives = f"count_if({is_predicted_positive} AND is_positive)"
    suffix = str(threshold).replace(".", "_")
    metrics = {
        "true_positives": true_positives,
        "false_positives": f"count_if({is_predicted_positive} AND NOT is_positive)",
        "false_negatives": f"count_if(NOT {is_predicted_positive} AND is_positive)",
        "true_negatives": f"count_if(NOT {is_predicted_positive} AND NOT is_positive)",
        f"precision_at_{suffix}": f"{true_positives} / greatest(count_if({is_predicted_positive}), 1)",
        f"recall_at_{suffix}": f"{true_positives} / greatest(count_if(is_positive), 1)",
    }
    return scored.selectExpr(*as_select_exprs(metrics))


def compute_brier_score(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(
        "count(*) AS scored_customers",
        "avg(pow(score - int(is_positive), 2)) AS brier_score",
    )


class ThresholdMetrics:
    """Metrics computed over score thresholds, with one step per distinct score.

    Each step has a ``score``, the ``positives`` and ``negatives`` at that score, and the cumulative
    ``true_positives`` and ``false_positives`` at or above it.
    """

    def __init__(self, steps: DataFrame, positives: int, negatives: int):
        self._steps = steps
        self._customers = positives + negatives
        self._positives = f"{positives}L"
        self._negatives = f"{negatives}L"
        self._base_rate = share(self._positives, f"{self._customers}L")
        self._has_both_classes = f"{self._positives} > 0 AND {self._negatives} > 0"

    def roc_auc(self) -> DataFrame:
        """Compute ROC AUC as the fraction of concordant positive-negative pairs, counting ties as one half."""
        metrics = {
            "positives": self._positives,
            "negatives": self._negatives,
            "auc_roc": share(
                _CONCORDANT_PAIRS, f"double({self._positives}) * {self._negatives}"
            ),
        }
        return self._steps.selectExpr(*as_select_exprs(metrics))

    def average_precision(self) -> DataFrame:
        """Compute the precision at each positive's score, averaged over all positives."""
        metrics = {
            "scored_customers": f"{self._customers}L",
            "base_rate": self._base_rate,
            "average_precision": share(_PRECISION_SUM, self._positives),
        }
        return self._steps.selectExpr(*as_select_exprs(metrics))

    def pr_curve(self) -> DataFrame:
        """Return precision and recall at every threshold, plus the endpoint with no predicted positives."""
        predicted_positives = "(true_positives + false_positives)"
        metrics = {
            "flagged_customers": predicted_positives,
            "precision_rate": f"coalesce({share('true_positives', predicted_positives)}, 1D)",
            "recall_rate": share("true_positives", self._positives),
            "base_rate": self._base_rate,
        }
        return self._from_origin(self._steps).selectExpr(
            "threshold", *as_select_exprs(metrics)
        )

    def roc_by_percent(self) -> DataFrame:
        """Interpolate the ROC curve at 1% increments of the false positive rate, giving 101 points for plotting."""

        def ceil_fpr_percent(count_expr: str) -> str:
            return (
                f"(100 * ({count_expr}) + {self._negatives} - 1) div {self._negatives}"
            )

        first_percent = ceil_fpr_percent("false_positives - negatives")
        last_percent = f"if(false_positives = {self._negatives}, 100, {ceil_fpr_percent('false_positives')} - 1)"
        crossing_steps = self._steps.filter(
            f"if({self._has_both_classes} AND negatives > 0, {first_percent} <= {last_percent}, false)"
        )
        remaining_fraction = (
            f"(100 * false_positives - percent * {self._negatives}) / (100 * negatives)"
        )
        tpr = f"if(percent = 100, 1D, (true_positives - positives * ({remaining_fraction})) / {self._positives})"
        points = crossing_steps.selectExpr(
            "*", f"explode(sequence({first_percent}, {last_percent})) AS percent"
        )
        return points.selectExpr(
            "percent AS false_positive_percent", f"{tpr} AS true_positive_rate"
        )

    def calibration_table(self) -> DataFrame:
        """Compare predicted and observed rates in ten quantile bins. A score on a bin edge falls in the lower bin.

        An interpolated edge is below a score exactly when its position is below that score's minimum
        rank, so bins are assigned from integer ranks without computing the edges.
        """
        min_rank = f"({self._customers}L - true_positives - false_positives + 1)"
        metrics = {
            "customers": "sum(positives + negatives)",
            "mean_predicted_probability": "sum(score * (positives + negatives)) / sum(positives + negatives)",
            "observed_decline_rate": "sum(positives) / sum(positives + negatives)",
        }
        bins = as_columns({"score_bin": decile_of_rank(min_rank, self._customers)})
        return self._steps.groupBy(*bins).agg(*as_columns(metrics)).orderBy("score_bin")

    def _from_origin(self, steps: DataFrame) -> DataFrame:
        points = steps.selectExpr(
            "score AS threshold", "false_positives", "true_positives"
        )
        return points.union(
            steps.sparkSession.sql("SELECT double(NULL), 0L, 0L")
        ).filter(self._has_both_classes)


class GroupedThresholdMetrics(ThresholdMetrics):
    """Threshold metrics built from scored customers, aggregating tied scores before sorting."""

    def __init__(self, scored: DataFrame):
        class_counts = scored.groupBy("score").agg(*as_columns(_CLASS_COUNTS))
        steps, totals = compute_running_totals(
            class_counts,
            ["-score"],
            _PREDICTED_POSITIVE_COUNTS,
            following=list(_CLASS_COUNTS),
        )
        super().__init__(steps, totals.true_positives, totals.false_positives)

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve including the origin, dropping redundant points between two equal steps."""
        is_first = "true_positives = positives AND false_positives = negatives"
        equals_next = "positives <=> next_positives AND negatives <=> next_negatives"
        vertices = self._steps.filter(f"({is_first}) OR NOT ({equals_next})")
        rates = {
            "false_positive_rate": share("false_positives", self._negatives),
            "true_positive_rate": share("true_positives", self._positives),
        }
        return self._from_origin(vertices).selectExpr("*", *as_select_exprs(rates))


class RankingMetrics:
    """Metrics over customers ranked by descending score, with ties broken by ``customer_id``."""

    def __init__(self, scored: DataFrame):
        ranked, totals = compute_running_totals(
            scored.select("customer_id", "score", "is_positive"),
            order=["-score", "customer_id"],
            sums={"score_rank": "1", "hits": "int(is_positive)"},
        )
        self._customers = totals.score_rank
        self._positives = totals.hits
        self._ranked = ranked.selectExpr(
            "*", f"{decile_of_rank('score_rank', self._customers)} AS decile"
        )

    def steps(self) -> ThresholdMetrics:
        """Derive threshold metrics from the existing ranking without sorting again."""
        cumulative_counts = {
            "true_positives": "max(hits)",
            "false_positives": "max(score_rank - hits)",
        }
        steps = self._ranked.groupBy("score").agg(
            *as_columns(_CLASS_COUNTS | cumulative_counts)
        )
        return ThresholdMetrics(
            steps, self._positives, self._customers - self._positives
        )

    def stored(self) -> RankingMetrics:
        """Return a copy with the ranking checkpointed, to avoid recomputing it for each metric."""
        checkpointed = copy(self)
        checkpointed._ranked = checkpoint(self._ranked)
        return checkpointed

    def summary(self) -> DataFrame:
        """Return one row with ROC AUC, average precision, top-decile precision and the underlying counts."""
        threshold_metrics = self.steps()
        top_decile = self.top_decile_precision().drop("scored_customers")
        return combine_summaries(
            threshold_metrics.average_precision(),
            threshold_metrics.roc_auc(),
            top_decile,
        )

    def score_deciles(self) -> DataFrame:
        return self._ranked.drop("hits")

    def top_decile_precision(self) -> DataFrame:
        """Compute precision for the highest-scoring 10% of customers."""
        metrics = {
            "scored_customers": f"{self._customers}L",
            "top_decile_customers": "count(*)",
            "top_decile_positives": "count_if(is_positive)",
            "top_decile_precision": "avg(int(is_positive))",
        }
        return self._ranked.filter(
            f"score_rank <= {get_top_decile_size(self._customers)}L"
        ).selectExpr(*as_select_exprs(metrics))

    def lift_gains(self) -> DataFrame:
        """Compute gains and lift by decile. ``lift`` is the decile's maximum; ``lift_at_cutoff`` is at its last rank."""
        population_share = f"(score_rank / {self._customers}L)"
        gains = f"(hits / {self._positives}L)"
        metrics = {
            "customers": "count(*)",
            "cum_population": f"max({population_share})",
            "cum_gains": f"max({gains})",
            "lift": f"max({gains} / {population_share})",
            "lift_at_cutoff": f"max({gains}) / max({population_share})",
        }
        ranked = self._ranked.filter(f"{self._positives}L > 0")
        return ranked.groupBy("decile").agg(*as_columns(metrics)).orderBy("decile")


def scorecard(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and average precision overall and for each non-null ``segment_name``.

    All groups are ranked together using range partitioning, so large segments are also spread across partitions.
    """
    group_keys = ["is_overall", "segment_name"]
    stack_expr = (
        "stack(2, true, 'All', false, segment_name) AS (is_overall, segment_name)"
    )
    stacked = scored.selectExpr("score", "is_positive", stack_expr)
    class_counts = (
        stacked.dropna().groupBy(*group_keys, "score").agg(*as_columns(_CLASS_COUNTS))
    )
    steps = compute_running_totals(
        class_counts, ["-score"], _PREDICTED_POSITIVE_COUNTS, partition_by=group_keys
    ).rows
    # A placeholder with null counts guarantees an overall row for empty input without affecting the aggregates.
    placeholder = scored.sparkSession.sql(
        "SELECT true AS is_overall, 'All' AS segment_name"
    )
    customer_count = "sum(positives + negatives)"
    metrics = {
        "scored_customers": f"coalesce({customer_count}, 0)",
        "positives": "coalesce(sum(positives), 0)",
        "base_rate": share("sum(positives)", customer_count),
        "mean_score": share("sum(score * (positives + negatives))", customer_count),
        "auc_roc": share(_CONCORDANT_PAIRS, "double(sum(positives)) * sum(negatives)"),
        "average_precision": share(_PRECISION_SUM, "sum(positives)"),
    }
    return (
        steps.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*as_columns(metrics))
    )


def get_top_decile_size(customer_count: int) -> int:
    return -(-customer_count // 10)
