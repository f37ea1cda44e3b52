"""Tests for the corpus pipeline on synthetic data and the predefined queries on the sample tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    TextGenerator,
    make_edge_case_rows,
    documents,
    sort_rows,
)
from walletlens.llm import queries
from walletlens.session import create_small_dataframe
from walletlens.sources.scratch import stage_as_parquet

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    generator = TextGenerator(1)
    dd_generator = TextGenerator(1, "dd")
    original = generator.text(60)
    passage = generator.line(80)
    benchmark_text = generator.line(15)
    texts = {doc_id: generator.text(6) for doc_id in range(10)} | {
        20: original,
        21: original,
        22: original + " more",
        30: f"{generator.text(6)}\n{passage}",
        31: f"{passage}\n{generator.text(6)}",
        40: f"{generator.text(3)} {benchmark_text} {generator.text(3)}",
    }
    rows = [(doc_id, text, "aa", "web", len(text)) for doc_id, text in texts.items()]
    rows += [
        (doc_id, dd_generator.text(6), "dd", "web", None) for doc_id in range(10, 20)
    ]
    rows += [(*row, None, None, None) for row in make_edge_case_rows()]
    input_dir = str(tmp_path_factory.mktemp("planted"))
    documents(spark, rows, DOCS_SCHEMA).write.parquet(f"{input_dir}/documents.parquet")
    create_small_dataframe(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return input_dir


def test_each_stage_removes_only_expected_content(spark, planted):
    docs = queries.table(spark, planted, "documents")
    stage_outputs = []
    input_rows = docs.collect()
    for _, apply_stage in corpus_pipeline.STAGES:
        docs = stage_as_parquet(
            apply_stage(
                spark,
                docs.withColumns({name: F.lit(0) for name in CLASHING_COLUMNS}),
                planted,
            )
        )
        stage_outputs.append(docs.collect())
    assert all(
        tuple(rows[0].asDict()) == corpus_pipeline.COLUMNS
        for rows in stage_outputs[:-1]
    )

    ids = [
        {row.doc_id for row in rows} - {9004, 9005, 9006, 9008}
        for rows in [input_rows, *stage_outputs]
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {9001, 9002, 9003},
        {21, 22},
        set(),
        {40},
        set(),
    ]
    cleaned_rows = stage_outputs[3]
    texts = {row.doc_id: row.text for row in input_rows}
    [trimmed_row] = [
        row for row in cleaned_rows if row.text not in {row.text for row in input_rows}
    ]
    assert (trimmed_row.doc_id, trimmed_row.text) == (31, texts[31].partition("\n")[2])
    assert trimmed_row.n_chars == len(trimmed_row.text) and all(
        row.lang for row in cleaned_rows
    )
    assert [row.doc_id for row in cleaned_rows].count(9009) == 2
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in cleaned_rows
    ]
    assert sort_rows(
        (row.doc_id, row.decoded_sha256) for row in stage_outputs[4]
    ) == sort_rows(digests)
    assert sort_rows(corpus_pipeline.run(spark, planted).collect()) == sort_rows(
        stage_outputs[4]
    )


@pytest.mark.parametrize(("position", "survivors"), [(1, 9), (2, 13), (3, 13), (4, 13)])
def test_downstream_stages_handle_edge_cases_in_isolation(
    spark, planted, position, survivors
):
    docs = documents(
        spark, [(*row, None, None, None) for row in make_edge_case_rows()], DOCS_SCHEMA
    )
    assert (
        len(corpus_pipeline.STAGES[position][1](spark, docs, planted).collect())
        == survivors
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    create_small_dataframe(spark, [], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_dataframe(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.score_quality, "quality"), (queries.score_toxicity, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, medium_dir, tmp_path, query, label
):
    labels = queries.table(spark, medium_dir, "labels")
    docs = queries.table(spark, medium_dir, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # Flip the held-out labels so that any leakage into training shows up as lower accuracy.
    flipped_label = F.expr(f"if(crc32(string(doc_id)) % 5 = 0, 1 - {label}, {label})")
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")

    predictions = query(spark, str(tmp_path)).join(labels, "doc_id", "left").toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    test_set = predictions[predictions.held_out].dropna()
    assert (
        predictions.score.between(0, 1).all()
        and (test_set.predicted == test_set[label]).mean() >= 0.95
    )


def test_identifies_languages_of_held_out_sample_documents(spark, small_dir):
    predictions = queries.identify_document_languages(spark, small_dir).join(
        queries.table(spark, small_dir, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.95
    )
