"""Calibrated quality scoring using kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel with a fixed-dimension inner product (Rahimi and
Recht, 2007), so training only needs the normal equations, which each partition accumulates per fold over
its own labelled rows. Each fold is then scored by a model fitted to the other folds, and isotonic
regression on these out-of-fold scores maps ridge scores to probabilities. All labelled rows are used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_columns
from walletlens.llm.text import NON_WHITESPACE, Words, map_text
from walletlens.models.passes import as_matrix
from walletlens.sources.scratch import checkpoint

# Each pattern yields one statistic: the fraction of a text's words that match it.
_WORD_PATTERNS = {
    "plain": r"^\pL[\p{Ll}\p{Lo}\pM]*[.,;:!?]?$",
    "short": r"^.{1,3}$",
    "shouted": r"\p{Lu}{3}",
    "numeric": r"\pN",
    "symbolic": r"[\pS#%&*@\\_{}]",
    "letterless": r"^\PL+$",
    "sentence_end": r"[.!?]$",
    "piled_punctuation": r"\pP{2}",
}
STATISTICS = (
    *("log_words", "log_word_length", "log_line_length"),
    *(f"{category}_words" for category in _WORD_PATTERNS),
    *("repeated_words", "stuttered_words", "repeated_trigrams", "repeated_lines"),
)
_ROWS_PER_BATCH = 2_000


@dataclass(frozen=True)
class QualitySettings:
    """``bandwidth`` is the kernel width in standard deviations; ``features`` is the number of Fourier features."""

    features: int = 256
    bandwidth: float = 5.0
    ridge: float = 0.1
    folds: int = 3
    calibration_bins: int = 200
    seed: int = 42


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel, followed by a constant intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, n_features: int, seed: int) -> FourierMap:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        # Avoid matmul: its rounding depends on a row's position in the batch, so equal texts could score differently.
        angles = np.einsum("ij,jk->ik", points, self.frequencies) + self.phases
        features = np.cos(angles) * math.sqrt(2 / len(self.phases))
        return np.column_stack([features, np.ones(len(points))])

    def times(self, statistics: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            as_matrix(statistics), math.ceil(len(statistics) / _ROWS_PER_BATCH)
        )
        return np.concatenate(
            [
                np.einsum("ij,j...->i...", self(points), coefficients)
                for points in batches
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """A kernel ridge model, calibrated by linearly interpolating ``probabilities`` between score ``knots``."""

    kernel: FourierMap
    coefficients: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a document is good, given its ``document_statistics``."""

        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.kernel.times(vectors, self.coefficients),
                    self.knots,
                    self.probabilities,
                )
            )

        return F.arrow_udf(predict, "double")(statistics)


def document_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` of a text as an array. All values are 0 if the text is null or has no words."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, NON_WHITESPACE)
        doc_indices = words.text_numbers()
        line_starts = words.line_bounds[:-1]
        term_docs, term_ids, counts = words.counts()
        n_words = np.maximum(words.per_text, 1)
        n_lines = np.maximum(
            np.bincount(doc_indices[line_starts], minlength=len(texts)), 1
        )

        def average_per_doc(term_values: pa.Array) -> np.ndarray:
            return (
                np.bincount(
                    term_docs,
                    counts * term_values.to_numpy(zero_copy_only=False)[term_ids],
                    len(texts),
                )
                / n_words
            )

        def count_duplicates(hash_docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            keys = np.sort(hash_docs << 44 | (hashes >> 20).view(np.int64))
            return np.bincount(
                keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=len(texts)
            )

        is_adjacent_repeat = (words.ids[1:] == words.ids[:-1]) & (
            doc_indices[1:] == doc_indices[:-1]
        )
        is_trigram = doc_indices[2:] == doc_indices[:-2]
        columns = [
            *np.log1p(
                [
                    words.per_text,
                    average_per_doc(pc.utf8_length(words.vocabulary)),
                    words.per_text / n_lines,
                ]
            ),
            *(
                average_per_doc(pc.match_substring_regex(words.vocabulary, pattern))
                for pattern in _WORD_PATTERNS.values()
            ),
            np.bincount(term_docs, counts - 1, len(texts)) / n_words,
            np.bincount(doc_indices[1:][is_adjacent_repeat], minlength=len(texts))
            / n_words,
            count_duplicates(
                doc_indices[2:][is_trigram], words.shingles(3)[:-2][is_trigram]
            )
            / n_words,
            count_duplicates(
                doc_indices[line_starts],
                np.add.reduceat(words.shingles(1), line_starts),
            )
            / n_lines,
        ]
        return pa.array(list(np.column_stack(columns)), pa.list_(pa.float64()))

    return map_text(compute_statistics, "array<double>", text)


def fit_quality_model(
    labelled: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a quality model on ``statistics`` and a ``label`` that is 1 for good documents and 0 for bad ones.

    Rows with other labels are ignored, and rows are not deduplicated. Identical documents share a fold.
    With no labels every document scores 0.5; with a single class every document scores that class's label.
    """
    fold_expr = f"int(pmod(xxhash64(statistics), {settings.folds})) AS fold"
    train_df = labelled.filter("label IN (0, 1)").selectExpr(
        "statistics", "double(label)", fold_expr
    )
    train_df = checkpoint(train_df.hint("rebalance"))
    stddevs = np.ones(len(STATISTICS))
    stddev_df = (
        train_df.select(F.posexplode("statistics"))
        .groupBy("pos")
        .agg(F.stddev_pop("col"))
    )
    for position, stddev in stddev_df.collect():
        stddevs[position] = max(round(stddev, 6), 0.01)
    kernel = FourierMap.draw(
        settings.bandwidth * stddevs, settings.features, settings.seed
    )
    if train_df.isEmpty():
        return QualityModel(
            kernel, np.zeros(settings.features + 1), np.zeros(1), np.full(1, 0.5)
        )

    def solve_ridge(moments: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            moments[:-1, :-1] + settings.ridge * np.eye(len(moments) - 1),
            moments[:-1, -1],
        )

    fold_moments = _compute_fold_moments(train_df, kernel, settings.folds)
    oof_coefficients = np.column_stack(
        [solve_ridge(fold_moments.sum(axis=0) - held_out) for held_out in fold_moments]
    )
    return QualityModel(
        kernel,
        solve_ridge(fold_moments.sum(axis=0)),
        *_fit_isotonic_calibration(train_df, kernel, oof_coefficients, settings),
    )


def _compute_fold_moments(
    train_df: DataFrame, kernel: FourierMap, n_folds: int
) -> np.ndarray:
    """Compute each fold's Gram matrix of ``[features, label]``, which holds both sides of the normal equations."""
    n_cols = len(kernel.phases) + 2
    upper_indices = np.triu_indices(n_cols)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_folds, n_cols, n_cols))
        for chunk in (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            design = np.column_stack(
                [kernel(as_matrix(chunk["statistics"])), chunk["label"].to_numpy()]
            )
            for fold in range(n_folds):
                fold_rows = design[chunk["fold"].to_numpy() == fold]
                sums[fold] += fold_rows.T @ fold_rows
        cells = sums[:, *np.triu_indices(n_cols)].ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(cells), "part": cells[cells != 0]}
        )

    totals = (
        train_df.mapInArrow(sum_partition, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    cells = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), n_folds * len(upper_indices[0])
    ).reshape(n_folds, -1)
    moments = np.zeros((n_folds, n_cols, n_cols))
    moments[:, *upper_indices] = moments[:, *upper_indices[::-1]] = cells
    return moments


def _fit_isotonic_calibration(
    train_df: DataFrame,
    kernel: FourierMap,
    oof_coefficients: np.ndarray,
    settings: QualitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to out-of-fold scores, pre-aggregated into a fixed number of bins."""

    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            kernel.times(statistics, oof_coefficients)[
                np.arange(len(folds)), folds.to_numpy()
            ]
        )

    scored = train_df.select(
        "label",
        F.arrow_udf(score_out_of_fold, "double")("statistics", "fold").alias("score"),
    )
    binned = scored.groupBy(
        F.expr(f"width_bucket(score, -0.5D, 1.5D, {settings.calibration_bins})")
    ).agg(
        *as_columns(
            {
                "features": "avg(score)",
                "label": "avg(label)",
                "weight": "double(count(*))",
            }
        )
    )
    model = IsotonicRegression(weightCol="weight").fit(binned)
    return model.boundaries.toArray(), model.predictions.toArray().clip(0, 1)
