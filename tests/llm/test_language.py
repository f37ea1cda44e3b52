"""Tests for language identification on synthetic languages."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, TextGenerator, make_edge_case_rows, documents
from walletlens.llm.language import (
    LanguageSettings,
    fit_language_model,
    build_output_code,
)
from walletlens.llm.training import sample_per_class

DOCS_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(
    seed: int, docs_per_language: int, word_count: int
) -> list[tuple[int, str, str]]:
    generators = {language: TextGenerator(seed, language) for language in SYLLABLES}
    texts = [
        (generator.line(word_count), language)
        for language, generator in generators.items()
        for _ in range(docs_per_language)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def identify_languages(spark, model, texts: list[str | None]) -> list[tuple]:
    df = documents(spark, zip(texts), "text string")
    return [
        tuple(prediction)
        for (prediction,) in df.select(model.identify("text")).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        make_labelled_rows(1, 40, 80)
        + [(*row, None) for row in make_edge_case_rows()]
        + [(8000, None, "aa"), (8001, "12", "zz")]
    )
    return fit_language_model(
        documents(spark, rows + rows[:5], DOCS_SCHEMA),
        LanguageSettings(documents_per_language=30),
    )


def test_short_held_out_texts_are_identified(spark, model):
    _, texts, languages = zip(*make_labelled_rows(2, 100, 6), strict=True)
    predictions = identify_languages(spark, model, [text.upper() for text in texts])
    assert model.languages == sorted(SYLLABLES)
    assert (
        sum(
            row[0] == language and not row[2]
            for row, language in zip(predictions, languages, strict=True)
        )
        >= 396
    )


def test_uses_full_text_and_flags_even_mixtures_as_ambiguous(spark, model):
    aa_words = TextGenerator(3, "aa").words(200)
    dd_words = TextGenerator(3, "dd").words(200)
    predictions = identify_languages(
        spark,
        model,
        [
            " ".join(aa_words[: 200 - dd_count] + dd_words[:dd_count])
            for dd_count in range(201)
        ],
    )
    ambiguous = [dd_count for dd_count, row in enumerate(predictions) if row[2]]
    assert ambiguous and 60 < min(ambiguous) <= max(ambiguous) < 140
    assert (predictions[20][0], predictions[180][0]) == ("aa", "dd")


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        identify_languages(spark, model, [None, "", "12 + 3 … 🙂", "́"])
        == [("und", 0, False)] * 4
    )
    texts = [text for _, text in make_edge_case_rows() if text and text.strip()]
    assert all(
        row[0] in SYLLABLES and 0 < row[1] <= 1
        for row in identify_languages(spark, model, texts)
    )
    assert (
        identify_languages(spark, model, [None]) == [("und", 0, False)]
        and identify_languages(spark, model, []) == []
    )


def test_corrects_single_bit_errors_and_downweights_unreliable_bits(model):
    confident_scores = 6.0 * model.code - 3
    for bit in range(model.code.shape[1]):
        flipped_scores = confident_scores * np.where(
            np.arange(model.code.shape[1]) == bit, -1, 1
        )
        assert list(model.likelihoods(flipped_scores).argmax(axis=1)) == [0, 1, 2, 3]

    differing_bits = np.flatnonzero(model.code[0] != model.code[1])[:2]
    ambiguous_scores = confident_scores[:1].copy()
    reliability = np.ones(model.code.shape)
    ambiguous_scores[0, differing_bits], reliability[0, differing_bits] = (
        confident_scores[1, differing_bits],
        0.1,
    )
    assert (
        replace(
            model, reliability=reliability / reliability.sum(axis=1)[:, None]
        ).likelihoods(ambiguous_scores)[0, 0]
        > 0.5
    )


@pytest.mark.parametrize(
    ("languages", "bits", "distance"), [(2, 1, 1), (4, 7, 4), (30, 50, 16)]
)
def test_codewords_meet_minimum_hamming_distance(languages, bits, distance):
    code = build_output_code(languages, seed=1)
    assert code.shape == (languages, bits)
    assert (
        min((left != right).sum() for left, right in combinations(code, 2)) >= distance
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, False)), ([(1, "word", "aa")], ("aa", 1, False))],
)
def test_fewer_than_two_languages(spark, rows, expected):
    assert identify_languages(
        spark, fit_language_model(documents(spark, rows, DOCS_SCHEMA)), ["any text"]
    ) == [expected]


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id < 5, 'rare', 'common') AS label"
    )
    sample, repartitioned_sample = (
        sorted(sample_per_class(df, df, 50).collect())
        for df in (docs, docs.repartition(7))
    )
    assert sample == repartitioned_sample
    assert (
        sorted((row.label, row.weight) for row in sample)
        == [("common", 59.9)] * 50 + [("rare", 1)] * 5
    )
