"""Two-component PCA of the standardised measures, used for the customer map."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.errors import InputError
from walletlens.functions.numbers import finite_or_null
from walletlens.functions.sql import double_literal, quote_identifier
from walletlens.operators.scaling import ZScoreScaler, fit_scaler

DIMENSIONS = ("pca_dim1", "pca_dim2")


def standardize_measures(df: DataFrame, measures: Sequence[str]) -> ZScoreScaler:
    """Fit a z-score scaler on the measures after replacing nulls, NaN and infinities with 0."""
    return fit_scaler(
        df,
        {
            name: f"coalesce({finite_or_null(quote_identifier(name))}, 0D)"
            for name in measures
        },
    )


@dataclass(frozen=True)
class Projection:
    """A fitted PCA projection. ``loadings`` has one row per measure and one unit-length column per component."""

    space: ZScoreScaler
    loadings: np.ndarray

    def with_coordinates(self, df: DataFrame) -> DataFrame:
        def project_onto(component: np.ndarray) -> Column:
            terms = zip(component, self.space.z_scores.values(), strict=True)
            return F.expr(
                " + ".join(
                    f"{double_literal(loading)} * {z_score}"
                    for loading, z_score in terms
                )
            )

        return df.withColumns(
            dict(zip(DIMENSIONS, map(project_onto, self.loadings.T), strict=True))
        )


def fit_projection(df: DataFrame, measures: Sequence[str]) -> Projection:
    """Fit two principal components, choosing each sign so that the largest-magnitude loading is positive."""
    if len(measures) < len(DIMENSIONS):
        raise InputError("The customer map needs at least two numeric measures.")
    scaler = standardize_measures(df, measures)
    if not scaler.varying:
        return Projection(scaler, np.eye(len(measures), len(DIMENSIONS)))
    vectors_df = df.select(array_to_vector(F.expr(scaler.vector)).alias("point"))
    loadings = PCA(k=len(DIMENSIONS), inputCol="point").fit(vectors_df).pc.toArray()
    dominant_loadings = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=0, keepdims=True), axis=0
    )
    return Projection(scaler, loadings * np.sign(dominant_loadings))
