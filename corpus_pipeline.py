"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, decontamination, BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return only the columns of ``documents``. Empty input produces empty output. See each stage's
docstring for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.decontamination import drop_contaminated
from walletlens.llm.language import UNDETERMINED
from walletlens.llm.queries import (
    train_language_model,
    load_multilingual_tokenizer,
    table,
)
from walletlens.llm.repeated_passages import remove_repeated_passages
from walletlens.llm.simhash import SimHashSettings, drop_near_duplicates
from walletlens.llm.text import limit_arrow_batch_size
from walletlens.sources.scratch import stage_as_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an ambiguous or undetermined language, including null texts and texts without letters.

    The model is trained on the input's ``lang`` column. A null ``lang`` is filled with the predicted language.
    """
    # Expand the prediction with a generator (inline) so Spark does not evaluate it again for the filter.
    predictions_df = docs.select(
        *COLUMNS, F.inline(F.array(train_language_model(docs).identify("text")))
    )
    identified_df = predictions_df.filter(
        (F.col("language") != UNDETERMINED) & ~F.col("ambiguous")
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "language")).select(
        *COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per group of near duplicates, exact duplicates or texts without words."""
    return drop_near_duplicates(
        docs.select(*COLUMNS), SimHashSettings(shingle_words=3, max_distance=3)
    )


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and drop documents that become empty.

    Documents with nothing to remove, including null and empty ones, pass through unchanged.
    """
    deduplicated_df = remove_repeated_passages(docs, keep=("lang", "source", "n_chars"))
    with_lengths_df = deduplicated_df.withColumn(
        "n_chars", F.expr("if(removed_chars > 0, length(text), n_chars)")
    )
    return with_lengths_df.filter("removed_chars = 0 OR n_chars > 0").select(*COLUMNS)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs.select(*COLUMNS), table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids with checksums of the ids and the decoded text. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    tokenizer = load_multilingual_tokenizer(spark)
    tokens = tokenizer.checksums(tokenizer.encode("text"), with_ids=True).alias(
        "tokens"
    )
    return docs.select("doc_id", "lang", "source", tokens).select(
        "doc_id", "lang", "source", "tokens.*"
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate_documents),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, staging each output as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_as_parquet(apply_stage(spark, docs, sf_dir))
    return docs
