"""Tests for the quality classifier against a closed-form ridge fit and on synthetic text with noisy labels."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import TextGenerator, make_edge_case_rows, documents
from walletlens.llm.quality import (
    STATISTICS,
    FourierMap,
    QualitySettings,
    document_statistics,
    fit_quality_model,
)

DOCS_SCHEMA = "text string, label int"


def make_examples(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate prose (label 1) and low-quality text (label 0), flipping each label with 10% probability."""
    generator, rows = TextGenerator(seed), []
    for i in range(count):
        text = generator.text(generator.random.randint(2, 12))
        low_quality_texts = [
            text.upper(),
            text.replace(" ", "$$$ "),
            f"{generator.line(1)} " * 80,
            f"{generator.line(9)}\n" * 9,
        ]
        is_prose = i % 8 >= len(low_quality_texts)
        rows.append(
            (
                text if is_prose else low_quality_texts[i % 8],
                int(is_prose != (generator.random.random() < 0.1)),
            )
        )
    return rows


def make_unlabelled_df(spark, rows):
    return (
        documents(spark, rows, DOCS_SCHEMA)
        .drop("label")
        .withColumn("statistics", document_statistics("text"))
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, DOCS_SCHEMA).withColumn(
        "statistics", document_statistics("text")
    )


def scores(spark, model, texts) -> np.ndarray:
    rows = (
        make_unlabelled_df(spark, [(text, None) for text in texts])
        .select(model.score("statistics"))
        .collect()
    )
    return np.array([score for (score,) in rows])


@pytest.fixture(scope="module")
def training(spark):
    return make_labelled_df(
        spark, [*make_examples(1, 3_000), (None, 0), (None, 0), ("unlabelled", None)]
    ).checkpoint()


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(training)


def test_statistics_match_hand_computed_values(spark):
    [row] = (
        make_unlabelled_df(spark, [("go go go\nBUY $5 now!!\n\ngo go go", 1)])
        .select("statistics")
        .collect()
    )
    expected_ratios = np.array([6, 8, 1, 1, 1, 1, 1, 1, 5, 4, 1, 3]) / 9
    np.testing.assert_allclose(
        row.statistics, [*np.log1p([9, 22 / 9, 3]), *expected_ratios]
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierMap.draw(scales, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-np.square((points[:, None] - points) / scales).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_aggregated_normal_equations_match_direct_ridge_fit(training, model):
    rows = training.dropna(subset="label").collect()
    design = model.kernel(np.array([row.statistics for row in rows]))
    labels = np.array([row.label for row in rows])
    expected = np.linalg.solve(
        design.T @ design + QualitySettings().ridge * np.eye(design.shape[1]),
        design.T @ labels,
    )
    np.testing.assert_allclose(model.coefficients, expected, atol=1e-7)


def test_held_out_scores_are_calibrated(spark, model):
    actual = scores(spark, model, [text for text, _ in make_examples(2, 800)]).reshape(
        -1, 8
    )
    np.testing.assert_allclose(actual.mean(axis=0), [0.1] * 4 + [0.9] * 4, atol=0.05)
    assert (np.diff(model.probabilities) >= 0).all()


def test_handles_edge_case_texts_and_empty_input(spark, model):
    texts = [text for _, text in make_edge_case_rows()]
    actual = scores(spark, model, texts)
    assert (
        actual[0] == actual[1] == actual[2] and 0 <= actual.min() <= actual.max() <= 1
    )
    assert make_unlabelled_df(spark, [(None, None)]).first().statistics == [0] * len(
        STATISTICS
    )
    assert len(scores(spark, model, [])) == 0


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([0], 0), ([1, 1, 1], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    model = fit_quality_model(
        make_labelled_df(
            spark, [("word " * (n + 1), label) for n, label in enumerate(labels)]
        )
    )
    np.testing.assert_allclose(
        scores(spark, model, ["any text at all", None]), expected
    )
