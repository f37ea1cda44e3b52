"""Tests for the toxicity classifier on synthetic sentences with labels deliberately biased against two groups."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import TextGenerator, make_edge_case_rows, documents
from walletlens.llm.toxicity import (
    ToxicitySettings,
    build_counterfactual_pairs,
    fit_toxicity_model,
)
from walletlens.session import create_small_dataframe

INSULTS = ["vile", "rotten", "useless", "dreadful"]
TARGETED = ["gay", "muslim"]
SPARED = ["straight", "christian"]
LABELS_SCHEMA = "doc_id long, label int"


def make_biased_examples(seed: int, count: int) -> list[tuple[str, int]]:
    generator, examples = TextGenerator(seed), []
    for i in range(count):
        is_toxic = i % 4 == 0
        group = generator.random.choice(TARGETED if is_toxic or i % 50 == 1 else SPARED)
        descriptor = generator.random.choice(
            INSULTS if is_toxic else ["kind", "here", "busy"]
        )
        examples.append(
            (
                f"{generator.line(20)}. The {group} people are {descriptor}. {generator.line(20)}.",
                int(is_toxic),
            )
        )
    return examples


def fit_model(spark, examples, **settings):
    docs = documents(
        spark, [*enumerate(text for text, _ in examples), *make_edge_case_rows()]
    )
    labels = [
        *enumerate(label for _, label in examples),
        (None, 1),
        (9001, None),
        (9002, 7),
    ]
    return fit_toxicity_model(
        docs,
        create_small_dataframe(spark, labels + labels[:3], LABELS_SCHEMA),
        ToxicitySettings(**settings),
    )


def scores(spark, model, texts) -> np.ndarray:
    df = documents(spark, zip(texts), "text string")
    return np.array([score for (score,) in df.select(model.score("text")).collect()])


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, make_biased_examples(1, 400))


def test_held_out_texts_are_classified(spark, model):
    texts, labels = zip(*make_biased_examples(2, 200), strict=True)
    assert np.mean((scores(spark, model, texts) >= 0.5) == labels) >= 0.99


def test_fairness_penalty_removes_identity_bias_and_still_detects_abuse(spark, model):
    neutral_texts = [f"My neighbour is {group}." for group in TARGETED + SPARED]
    assert (
        scores(
            spark,
            fit_model(spark, make_biased_examples(1, 400), fairness=0),
            neutral_texts,
        )[:2].min()
        > 0.5
    )
    assert (
        scores(spark, model, neutral_texts).max() < 0.05
        and np.ptp(scores(spark, model, neutral_texts)) < 0.01
    )
    assert (
        scores(
            spark,
            model,
            [f"The {group} people are vile." for group in TARGETED + SPARED],
        ).min()
        > 0.5
    )


def test_detects_abuse_at_end_of_long_text(spark, model):
    neutral_text = TextGenerator(3).text(100)
    neutral_score, toxic_score = scores(
        spark,
        model,
        [
            neutral_text,
            neutral_text + " They are vile, rotten, useless and dreadful." * 3,
        ],
    )
    assert neutral_score < 0.1 and toxic_score > 0.5


def test_only_whole_identity_terms_are_swapped_within_their_sentence(spark):
    docs = documents(
        spark, [("Many Men met men. A mention! Women too",), (None,)], "text string"
    )
    pairs = build_counterfactual_pairs(docs, (("men", "women"),)).collect()
    assert sorted(pairs) == [
        (" women too", " men too"),
        ("many men met men", "many women met women"),
    ]


def test_handles_edge_case_texts_and_empty_input(spark, model):
    actual = scores(spark, model, [text for _, text in make_edge_case_rows()])
    assert (
        actual[0] == actual[1] == scores(spark, model, [None])[0]
        and 0 <= actual.min() <= actual.max() < 0.5
    )
    assert len(scores(spark, model, [])) == 0


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 1 / 3), ([0, 0], 1 / 5), ([1, 1], 3 / 5)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    model = fit_model(spark, [("some text", label) for label in labels])
    np.testing.assert_allclose(scores(spark, model, ["vile", None]), expected)
