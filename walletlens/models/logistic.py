"""The interpretable baseline: class-balanced logistic regression with an L2 penalty, fitted by MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from walletlens.functions.sql import double_array, double_literal
from walletlens.models.vectors import stage_sparse_vectors

_MAX_PASSES = 2000
# Convert an encoded row's ``features`` and ``levels`` to the indices and values of a sparse vector.
_INDICES_EXPR = "concat(sequence(0, size(features) - 1), array_remove(levels, -1))"
_VALUES_EXPR = "concat(features, array_repeat(1D, size(array_remove(levels, -1))))"


@dataclass(frozen=True)
class LogisticModel:
    coefficients: np.ndarray
    intercept: float

    @property
    def score(self) -> str:
        """The SQL expression for an encoded row's positive-class probability."""
        terms_expr = f"zip_with({_INDICES_EXPR}, {_VALUES_EXPR}, (at, value) -> value * {double_array(self.coefficients)}[at])"
        return f"1 / (1 + exp(-aggregate({terms_expr}, {double_literal(self.intercept)}, (total, term) -> total + term)))"

    def ranked_coefficients(
        self, feature_names: Sequence[str]
    ) -> list[tuple[str, float, int]]:
        """Return each feature's name, coefficient (log-odds per encoded unit) and rank, by descending magnitude."""
        sorted_pairs = sorted(
            zip(feature_names, self.coefficients.tolist(), strict=True),
            key=lambda pair: (-abs(pair[1]), pair[0]),
        )
        return [
            (name, coefficient, rank)
            for rank, (name, coefficient) in enumerate(sorted_pairs, start=1)
        ]


def fit_logistic(
    encoded_df: DataFrame,
    label_col: str,
    num_rows: int,
    num_positives: int,
    num_features: int,
) -> LogisticModel:
    """Minimise the weighted sum of log losses plus half the sum of the squared coefficients.

    Each class has a total weight of ``num_rows / 2``, and the intercept is not penalised.
    """
    positive_weight, negative_weight = (
        double_literal(num_rows / (2 * count))
        for count in (num_positives, num_rows - num_positives)
    )
    weighted_df = encoded_df.selectExpr(
        f"{label_col} AS label",
        f"if({label_col} = 1, {positive_weight}, {negative_weight}) AS weight",
        f"{_INDICES_EXPR} AS indices",
        f"{_VALUES_EXPR} AS `values`",
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / num_rows,
        standardization=False,
        maxIter=_MAX_PASSES,
    )
    model = estimator.fit(stage_sparse_vectors(weighted_df, num_features))
    return LogisticModel(model.coefficients.toArray(), model.intercept)
