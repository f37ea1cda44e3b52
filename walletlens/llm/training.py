"""Fold assignment and stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.errors import DataQualityError
from walletlens.llm.text import sanitize_text
from walletlens.sources.scratch import checkpoint, stage_as_parquet

MAX_CLASSES = 1_000


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id cast to string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents from each class, returning their full ``text`` and ``label``.

    ``weight`` is the number of labelled documents each sampled row represents. Sampling depends only on the ids.
    Null ids and null labels are skipped, and duplicate ids are collapsed to their minimum text.
    At most ``MAX_CLASSES * max_per_class`` ids are broadcast, which avoids shuffling the corpus text.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    labelled = checkpoint(labelled.distinct())
    class_counts = checkpoint(labelled.groupBy("label").count())
    if class_counts.count() > MAX_CLASSES:
        raise DataQualityError(f"The labels name more than {MAX_CLASSES} classes.")

    # Pre-filter by hash with a safety margin, so that the window ranks only a few rows per class.
    hashed = labelled.join(F.broadcast(class_counts), "label").withColumn(
        "draw", F.expr(f"xxhash64(doc_id) / {2.0**64} + 0.5")
    )
    ranked = hashed.filter(f"draw * count <= {2 * max_per_class + 100}").selectExpr(
        "*", "row_number() OVER (PARTITION BY label ORDER BY draw, doc_id) AS place"
    )
    weight_expr = f"greatest(count / {max_per_class}, 1) AS weight"
    sampled = ranked.filter(f"place <= {max_per_class}").selectExpr(
        "doc_id", "label", weight_expr
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return stage_as_parquet(
        texts.groupBy("doc_id", "label", "weight")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
