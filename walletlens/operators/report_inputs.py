"""Normalize the input base table and risk file to the report's standard schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from walletlens.errors import InputError
from walletlens.functions.numbers import finite_or_null
from walletlens.functions.sql import as_select_exprs, as_columns, quote_identifier
from walletlens.functions.text import is_positive_outcome, parse_long
from walletlens.sources.cells import lossless_cast_sql

# Case-insensitive aliases for each standard column, in order of precedence.
COLUMN_ALIASES = {
    "customer_id": ("customer_id",),
    "segment_name": ("segment_name", "cluster_segment", "segment"),
    "cluster_id": ("cluster_id",),
    "share_of_wallet": ("share_of_wallet", "sow_lifetime", "size_of_wallet", "sow"),
    "sow_delta": ("sow_delta", "sow_h2_minus_h1"),
    "target": ("target", "is_target_platinum", "is_target", "trend_status"),
    "score": (
        "score",
        "pred_prob_platinum",
        "decline_risk_score",
        "predicted_probability",
    ),
    "pca_dim1": ("pca_dim1", "pc1", "pca1"),
    "pca_dim2": ("pca_dim2", "pc2", "pca2"),
}
REQUIRED_COLUMNS = ("segment_name", "cluster_id", "share_of_wallet", "target", "score")
RISK_COLUMNS = ("cluster_id", "segment_name", "score")
# Read as strings, so a segment '01' or an outcome '1.0' is interpreted the same way in every file format.
TEXT_COLUMNS = (*COLUMN_ALIASES["segment_name"], *COLUMN_ALIASES["target"])

_NUMBER_COLUMNS = ("share_of_wallet", "sow_delta", "score", "pca_dim1", "pca_dim2")
_HAS_POSITIVE_LABEL = is_positive_outcome("string(target)")


def attach_segment_risk(base_df: DataFrame, risk_df: DataFrame) -> DataFrame:
    """Left-join each customer's first risk record, ordered by the unique ``line_no``, preserving its nulls.

    The segment, cluster and score columns are resolved by alias and replace the base table's. IDs that cannot be
    cast losslessly to the base ID type never match. If either side lacks ``customer_id``, nothing is added.
    """
    risk_columns = {
        name: column
        for name, column in _resolve_column_aliases(risk_df).items()
        if name in RISK_COLUMNS
    }
    if not (
        risk_columns
        and "customer_id" in _get_column_name_map(base_df)
        and "customer_id" in _get_column_name_map(risk_df)
    ):
        return base_df
    base_type, risk_type = (
        df.schema[_get_column_name_map(df)["customer_id"]].dataType
        for df in (base_df, risk_df)
    )
    join_key = (
        "customer_id"
        if risk_type == base_type
        else lossless_cast_sql("string(customer_id)", base_type)
    )
    first_value_exprs = {
        name: f"min_by({column}, line_no)" for name, column in risk_columns.items()
    }
    deduplicated_df = risk_df.groupBy(*as_columns({"customer_id": join_key})).agg(
        *as_columns(first_value_exprs)
    )
    return base_df.drop(*risk_columns).join(deduplicated_df, "customer_id", "left")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Select the standard columns, followed by any extra columns. Raises if a required column is missing.

    Non-finite numbers become null. If their columns are absent, ``sow_delta`` is null and ``customer_id`` is generated.
    """
    name_map = _get_column_name_map(df)
    resolved_columns = _resolve_column_aliases(df)
    missing = [
        f"{name} (tried {', '.join(COLUMN_ALIASES[name])})"
        for name in REQUIRED_COLUMNS
        if name not in resolved_columns
    ]
    if missing:
        raise InputError(f"The report found no column for {'; '.join(missing)}.")

    columns = {
        "customer_id": "monotonically_increasing_id()",
        "sow_delta": "NULL",
    } | resolved_columns
    columns |= {
        name: finite_or_null(columns[name])
        for name in _NUMBER_COLUMNS
        if name in columns
    }
    columns |= {"segment_name": f"string({columns['segment_name']})"}
    columns |= {"cluster_id": f"try_cast({columns['cluster_id']} AS bigint)"}
    known_aliases = {alias for aliases in COLUMN_ALIASES.values() for alias in aliases}
    extra_columns = [
        quote_identifier(original)
        for name, original in name_map.items()
        if name not in known_aliases
    ]
    return df.selectExpr(
        *as_select_exprs(
            {name: columns[name] for name in COLUMN_ALIASES if name in columns}
        ),
        *extra_columns,
    )


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the numeric feature columns, excluding IDs, outcomes, shares, scores and PCA coordinates."""
    known_aliases = {alias for aliases in COLUMN_ALIASES.values() for alias in aliases}
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name.lower() not in known_aliases
    ]


def normalize_target(customers_df: DataFrame) -> DataFrame:
    """Return scored customers with the target encoded as an integer.

    If any customer, scored or not, has a positive text label, positive labels map to 1 and all others to 0.
    Otherwise targets are parsed as numbers, and non-numeric values become 0.
    """
    return customers_df.filter("score IS NOT NULL").select(
        "customer_id", _build_target_column(customers_df), "score"
    )


def scored_customers(
    customers_df: DataFrame, numeric_outcomes: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return customers with a non-null score, in the schema expected by the evaluation metrics.

    A customer is positive if their target, cast to string, is a positive label. With ``numeric_outcomes``,
    positives are those that ``normalize_target`` maps to 1, so a table with no such labels can use '1.0'.
    """
    is_positive = (
        _build_target_column(customers_df) == 1
        if numeric_outcomes
        else F.expr(_HAS_POSITIVE_LABEL)
    )
    return customers_df.filter("score IS NOT NULL").select(
        "customer_id", "score", is_positive.alias("is_positive"), *keep
    )


def has_text_outcome_labels(customers_df: DataFrame) -> bool:
    return not customers_df.filter(_HAS_POSITIVE_LABEL).isEmpty()


def _build_target_column(customers_df: DataFrame) -> Column:
    target_expr = (
        f"bigint({_HAS_POSITIVE_LABEL})"
        if has_text_outcome_labels(customers_df)
        else parse_long("string(target)")
    )
    return F.expr(f"coalesce({target_expr}, 0) AS target_value")


def unpivot_cluster_matrix(matrix_df: DataFrame) -> DataFrame:
    """Normalize a wide- or long-format cluster matrix to one row per cluster and feature."""
    if "cluster_id" not in _get_column_name_map(matrix_df):
        raise InputError("The cluster matrix has no cluster_id column.")
    if "mean_z_score" not in _get_column_name_map(matrix_df):
        numeric_columns = [
            f.name
            for f in matrix_df.drop("cluster_id").schema
            if isinstance(f.dataType, NumericType)
        ]
        matrix_df = matrix_df.unpivot(
            "cluster_id",
            list(map(quote_identifier, numeric_columns)),
            "feature_name",
            "mean_z_score",
        )
    columns = {
        "cluster_id": "bigint(cluster_id)",
        "feature_name": "feature_name",
        "mean_z_score": finite_or_null("mean_z_score"),
    }
    return matrix_df.selectExpr(*as_select_exprs(columns))


def _resolve_column_aliases(df: DataFrame) -> dict[str, str]:
    """Map each standard column found in ``df`` to the quoted name of its first matching alias."""
    name_map = _get_column_name_map(df)
    matched_aliases = {
        name: [alias for alias in aliases if alias in name_map]
        for name, aliases in COLUMN_ALIASES.items()
    }
    return {
        name: quote_identifier(name_map[aliases[0]])
        for name, aliases in matched_aliases.items()
        if aliases
    }


def _get_column_name_map(df: DataFrame) -> dict[str, str]:
    return {name.lower(): name for name in df.columns}
