"""Feature encoding: z-scores for numeric columns and sparse one-hot encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import quote_identifier, text_array
from walletlens.operators.joins import join_dimension
from walletlens.operators.scaling import Moments, fit_scaler, z_scores
from walletlens.session import run_in_parallel, create_small_dataframe

MISSING_LEVEL = "nan"


@dataclass(frozen=True)
class Encoding:
    """A fitted encoder: ``moments`` of the ``numeric`` columns, category ``levels`` and the training row count.

    It can also encode new data. Missing numeric values become 0, the standardised mean, and unseen
    levels give all-zero indicators. The cost per row is independent of the number of levels.
    """

    numeric: list[str]
    moments: Moments
    levels: dict[str, list[str]]
    rows: int

    @property
    def names(self) -> list[str]:
        return [
            *self.numeric,
            *(
                f"{column}={level}"
                for column, levels in self.levels.items()
                for level in levels
            ),
        ]

    def encode(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the passthrough columns, z-scores as ``features`` and active one-hot indices as ``levels``.

        Indices refer to ``names``. An unseen level has index -1.
        """
        offset = len(self.numeric)
        source_df = df
        index_cols = []
        for column, levels in self.levels.items():
            index_cols.append(f"_position{len(index_cols)}")
            lookup_df = create_small_dataframe(
                df.sparkSession,
                enumerate(levels, offset),
                f"{index_cols[-1]} int, _level string",
            )
            size_bytes = sum(24 + len(level.encode()) for level in levels)
            df, keys_df = (
                input_df.withColumn("_level", F.expr(_fill_missing_level(column)))
                for input_df in (df, source_df)
            )
            df = join_dimension(
                df,
                lookup_df,
                "_level",
                "left",
                size_bound=size_bytes,
                key_source=keys_df,
            )
            offset += len(levels)

        z_score_exprs = z_scores(
            {name: quote_identifier(name) for name in self.numeric}, self.moments
        ).values()
        return df.selectExpr(
            *passthrough_cols,
            f"array({', '.join(f'coalesce({expr}, 0D)' for expr in z_score_exprs)}) AS features",
            f"CAST(array({', '.join(f'coalesce({index_col}, -1)' for index_col in index_cols)}) AS array<int>) AS levels",
        )

    def long_form(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the passthrough columns with ``feature_name`` and ``feature_value`` in long format, including zeros."""
        names_expr = f"posexplode({text_array(self.names)}) AS (position, feature_name)"
        value_expr = "coalesce(get(features, position), double(array_contains(levels, position))) AS feature_value"
        return (
            self.encode(df, *passthrough_cols)
            .selectExpr("*", names_expr)
            .selectExpr(*passthrough_cols, "feature_name", value_expr)
        )


def fit_encoding(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> Encoding:
    """Fit an encoder with one feature per category level. Like other model parameters, all levels are held in memory."""
    levels_df = df.selectExpr(
        f"posexplode(array({', '.join(map(_fill_missing_level, categorical_cols))}))"
    ).distinct()
    scaler, level_rows = run_in_parallel(
        df.sparkSession,
        lambda: fit_scaler(df, {name: quote_identifier(name) for name in numeric_cols}),
        levels_df.collect,
    )
    levels = {
        name: sorted(level for col_index, level in level_rows if col_index == i)
        for i, name in enumerate(categorical_cols)
    }
    return Encoding(list(numeric_cols), scaler.moments, levels, scaler.rows)


def _fill_missing_level(column: str) -> str:
    return f"coalesce({quote_identifier(column)}, '{MISSING_LEVEL}')"
