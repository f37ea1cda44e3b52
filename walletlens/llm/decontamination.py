"""Detect benchmark contamination in training documents by searching a positional index for word windows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_columns
from walletlens.llm.positional_index import PositionalIndex, extract_terms
from walletlens.llm.spans import merge_spans
from walletlens.llm.text import ROW_KEY, join_on_row_key, with_row_key
from walletlens.operators.joins import join_with_skew_handling
from walletlens.operators.key_filter import KeyBloomFilter
from walletlens.sources.scratch import stage_as_parquet


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for benchmark overlap detection.

    A near match contains a window's words in order, with up to ``max_gaps`` other words between them.
    """

    window_words: int = 10
    max_gaps: int = 2


def build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct sliding window of words as a ``phrase``, with the ``item_ids`` that contain it.

    An item shorter than ``window_words`` yields one window. Items with no words or a null id are skipped.
    """
    items = stage_as_parquet(
        benchmark.filter("item_id IS NOT NULL").select(
            "item_id", extract_terms("text").alias("terms")
        )
    )
    start_expr = (
        f"explode(sequence(1, greatest(size(terms) - {window_words - 1}, 1))) AS start"
    )
    windows = items.filter("size(terms) > 0").selectExpr("*", start_expr)
    phrase = F.expr(f"array_join(slice(terms, start, {window_words}), ' ') AS phrase")
    return windows.groupBy(phrase).agg(F.collect_set("item_id").alias("item_ids"))


def compute_benchmark_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Compute each indexed row's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    ``n_hit`` counts how many of the row's ``n_words`` are covered by exact window matches, ``hit_spans``
    gives their word ranges, and ``item_ids`` lists the matched items. ``near_item_ids`` lists items with
    only near matches, which do not mark a document as ``contaminated``. Null and empty texts have zero
    words. Rows with a null or duplicate id are evaluated on their own text, and duplicate items count once.
    """
    windows = stage_as_parquet(build_item_windows(benchmark, settings.window_words))
    matches = index.search(windows, settings.max_gaps)
    hit_spans = merge_spans(
        matches.filter("gaps = 0").select(*ROW_KEY, "start", "stop").distinct(), ROW_KEY
    )

    item_matches = join_with_skew_handling(matches, windows, "phrase").selectExpr(
        *ROW_KEY, "gaps", "explode(item_ids) AS item_id"
    )
    agg_exprs = {
        "exact": "collect_set(item_id) FILTER (WHERE gaps = 0)",
        "near": "collect_set(item_id)",
    }
    items_per_doc = item_matches.groupBy(*ROW_KEY).agg(*as_columns(agg_exprs))
    return join_on_row_key(
        index.documents, stage_as_parquet(join_on_row_key(items_per_doc, hit_spans))
    ).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.stop - span.start), 0) AS n_hit",
        "spans IS NOT NULL AS contaminated",
        "coalesce(spans, array()) AS hit_spans",
        "coalesce(sort_array(exact), array()) AS item_ids",
        "coalesce(sort_array(array_except(near, exact)), array()) AS near_item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` would flag as contaminated, preserving all columns.

    Only potentially contaminated documents are shuffled.
    """
    matches = PositionalIndex.build(docs).search(
        build_item_windows(benchmark, window_words)
    )
    contaminated_keys = (
        matches.select(*ROW_KEY).distinct().withColumn("contaminated", F.lit(True))
    )
    candidates, clean_docs = KeyBloomFilter(matches, ["doc_id"]).split(
        with_row_key(docs, F.struct("*").alias("row"))
    )
    false_positives = join_on_row_key(candidates, contaminated_keys).filter(
        "contaminated IS NULL"
    )
    return clean_docs.select("row.*").union(false_positives.select("row.*"))
