"""Feature clipping and scaling, with statistics fitted in one pass and applied as SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from walletlens.functions.sql import (
    as_select_exprs,
    as_columns,
    double_literal,
    quote_identifier,
)
from walletlens.operators.quantiles import compute_exact_quantiles

# Keyed by feature name: (lower, upper) clipping limits and (mean, standard deviation).
Limits = dict[str, tuple[float, float]]
Moments = dict[str, tuple[float, float]]


def long_form(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Unpivot to one (``feature_name``, ``value``) row per input row and feature."""
    return df.selectExpr(*as_select_exprs(features)).unpivot(
        [], list(map(quote_identifier, features)), "feature_name", "value"
    )


def get_limit_levels(quantiles: tuple[float, float]) -> dict[str, float]:
    return dict(zip(("lower_limit", "upper_limit"), quantiles, strict=True))


def compute_clipping_limits(
    df: DataFrame, features: Mapping[str, str], quantiles: tuple[float, float]
) -> Limits:
    """Compute the exact lower and upper quantiles of each feature in ``df``."""
    limits = compute_exact_quantiles(
        long_form(df, features), "feature_name", get_limit_levels(quantiles)
    )
    return {name: (lower, upper) for name, lower, upper in limits.collect()}


def build_clip_expressions(
    features: Mapping[str, str], limits: Limits
) -> dict[str, str]:
    clipped_features = dict(features)
    for name, (lower, upper) in limits.items():
        clip_expr = f"least(greatest({features[name]}, {double_literal(lower)}), {double_literal(upper)})"
        clipped_features[name] = f"if({features[name]} IS NULL, NULL, {clip_expr})"
    return clipped_features


def z_scores(features: Mapping[str, str], moments: Moments) -> dict[str, str]:
    """Build a z-score expression for each feature. Features missing from ``moments`` evaluate to 0."""
    return dict.fromkeys(features, "0D") | {
        name: f"(({features[name]} - {double_literal(mean)}) / {double_literal(stddev)})"
        for name, (mean, stddev) in moments.items()
    }


@dataclass(frozen=True)
class ZScoreScaler:
    """Z-score expressions based on the population standard deviation, with the row count used to fit them.

    Nulls are ignored when fitting and preserved when scaling. Features that are constant, all null or
    contain an infinity are excluded from ``varying`` and evaluate to 0 in every row.
    """

    z_scores: dict[str, str]
    moments: Moments
    rows: int

    @property
    def varying(self) -> list[str]:
        return list(self.moments)

    @property
    def vector(self) -> str:
        return f"array({', '.join(self.z_scores.values())})"


def fit_scaler(df: DataFrame, features: Mapping[str, str]) -> ZScoreScaler:
    """Fit a z-score scaler on ``df``. It can be applied to any DataFrame with the same columns."""
    cast_exprs = ", ".join(f"double({expr})" for expr in features.values())
    feature_values = df.selectExpr(
        f"posexplode(array({cast_exprs})) AS (feature, value)"
    )
    aggregates = {
        "rows": "count(*)",
        "mean": "avg(value)",
        "deviation": "if(min(value) < max(value), stddev_pop(value), 0)",
    }
    stats = sorted(
        feature_values.groupBy("feature").agg(*as_columns(aggregates)).collect()
    )
    moments = {
        name: (row.mean, row.deviation)
        for name, row in zip(features, stats)
        if 0 < row.deviation < math.inf
    }
    return ZScoreScaler(
        z_scores(features, moments), moments, stats[0].rows if stats else 0
    )
