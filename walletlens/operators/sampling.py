"""Deterministic sampling based on a seed and a key, independent of row order and file layout."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.operators.ranking import compute_running_totals


def build_sampling_hash(salt: str, seed: int, key: str = "customer_id") -> str:
    """Build a uniform 64-bit hash expression for a key. Different salts give independent hashes."""
    return f"xxhash64('{salt}', {seed}L, {key})"


def sample_uniformly(
    customers: DataFrame, sample_size: int, population_size: int, seed: int
) -> DataFrame:
    """Return the ``sample_size`` customers with the lowest hashes out of ``population_size``, sorted by hash.

    Rows are prefiltered to about twice the sampling fraction so that each task emits only a few.
    """
    hash_expr = build_sampling_hash("sample", seed)
    prefilter_fraction = min(
        Fraction(2 * sample_size + 100, max(population_size, 1)), 1
    )
    max_hash = math.floor(prefilter_fraction * (2**64 - 1)) - 2**63
    return (
        customers.filter(f"{hash_expr} <= {max_hash}L")
        .orderBy(F.expr(hash_expr), "customer_id")
        .limit(sample_size)
    )


def stratified_split(
    customers: DataFrame, label_column: str, test_fraction: Fraction, seed: int
) -> DataFrame:
    """Add ``data_split``, assigning exactly ``ceil(test_fraction * n)`` rows to 'test', stratified by a binary label.

    Only the keys are ranked. This yields one cutoff per class, which is applied to the input without a join.
    """
    sort_key_expr = (
        f"struct({build_sampling_hash('split', seed)} AS number, customer_id)"
    )
    split_keys = customers.selectExpr(label_column, f"{sort_key_expr} AS draw")
    ranked, totals = compute_running_totals(
        split_keys,
        ["draw"],
        {"place": "1", "positives": label_column},
        partition_by=[label_column],
    )

    test_size = math.ceil(test_fraction * totals.place)
    test_positives = round(Fraction(test_size * totals.positives, max(totals.place, 1)))
    cutoff_rows = ranked.filter(
        f"place = if({label_column} = 1, {test_positives}L, {test_size - test_positives}L)"
    ).collect()

    is_test = F.lit(False)
    for row in cutoff_rows:
        cutoff = F.struct(
            F.lit(row.draw.number).alias("number"),
            F.lit(row.draw.customer_id).alias("customer_id"),
        )
        is_test |= (F.col(label_column) == row[label_column]) & (
            F.expr(sort_key_expr) <= cutoff
        )
    return customers.withColumn(
        "data_split", F.when(is_test, "test").otherwise("train")
    )
