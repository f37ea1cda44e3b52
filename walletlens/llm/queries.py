"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.errors import InputError
from walletlens.llm.byte_bpe import ByteBpe
from walletlens.llm.decontamination import compute_benchmark_overlap
from walletlens.llm.html_extraction import ArticleExtractor
from walletlens.llm.language import LanguageModel, fit_language_model
from walletlens.llm.positional_index import PositionalIndex
from walletlens.llm.quality import document_statistics, fit_quality_model
from walletlens.llm.quality_rules import apply_quality_rules
from walletlens.llm.repeated_passages import remove_repeated_passages
from walletlens.llm.simhash import find_near_duplicates
from walletlens.llm.toxicity import fit_toxicity_model
from walletlens.llm.training import assign_fold
from walletlens.sources.files import read_table
from walletlens.sources.scratch import stage_as_parquet

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    """Load the tokenizer from ``RANK_FILE`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}.")
    return ByteBpe.from_rank_file(spark, os.path.join(tokenizer_dir, RANK_FILE))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on a 75% split of the documents."""
    return fit_language_model(docs.filter(~_is_language_holdout()))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using a model trained on the non-holdout labels."""
    statistics = document_statistics("text").alias("statistics")
    features = stage_as_parquet(
        table(spark, data_dir, "documents").select("doc_id", statistics)
    )
    model = fit_quality_model(
        features.join(_read_training_labels(spark, data_dir, "quality"), "doc_id")
    )
    return _build_predictions(features, model.score("statistics"), QUALITY_THRESHOLD)


def extract_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    text = ArticleExtractor.from_composed_pages(spark).main_text("html")
    articles = table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return articles.selectExpr("*", "bigint(length(text)) AS n_chars")


def measure_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    index = PositionalIndex.build(table(spark, data_dir, "documents"))
    return compute_benchmark_overlap(
        index, table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a model trained on the non-holdout labels."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _build_predictions(docs, model.score("text"), TOXICITY_THRESHOLD)


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = table(spark, data_dir, "documents")
    prediction = train_language_model(docs).identify("text").alias("found")
    return docs.select(
        "doc_id", _is_language_holdout().alias("held_out"), prediction
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.language AS lang_pred",
        "found.score",
        "found.ambiguous",
    )


def compute_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's token count and checksums of its token IDs and decoded text."""
    tokenizer = load_multilingual_tokenizer(spark)
    checksums = tokenizer.checksums(tokenizer.encode("text")).alias("checksums")
    return (
        table(spark, data_dir, "documents")
        .select("doc_id", checksums)
        .select("doc_id", "checksums.*")
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document, with cutoffs certified per language."""
    labels = table(spark, data_dir, "labels").selectExpr("doc_id", "quality AS label")
    return apply_quality_rules(
        table(spark, data_dir, "documents"), labels, stratum="lang"
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        "array_join(failed_rules, ',') AS failed_rules",
    )


def deduplicate_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "text",
        "removed_chars > 0 AS has_repeats",
        "bigint(size(removed_spans)) AS n_removed_spans",
        "removed_chars",
    )


def compute_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and its connected component of near duplicates."""
    return find_near_duplicates(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def _is_label_holdout() -> Column:
    return assign_fold(5) == 0


def _is_language_holdout() -> Column:
    return assign_fold(4) == 2


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        table(spark, data_dir, "labels")
        .filter(~_is_label_holdout())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_label_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
