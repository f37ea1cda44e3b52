"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit of the code has its own ridge classifier over hashed
character n-grams (Dietterich and Bakiri, 1995). A text is assigned the codeword with the lowest loss,
with each bit weighted by its reliability for that language (Escalera, Pujol and Radeva, 2010).
The classifiers differ only in their targets, so all are fitted in the same few passes over the sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.text import LETTERS, Words, map_text, splitmix64_finalize
from walletlens.llm.training import sample_per_class
from walletlens.models.passes import (
    Sums,
    as_vectors,
    sum_batches,
    choose_num_partitions,
)
from walletlens.sources.scratch import checkpoint

UNDETERMINED = "und"
_CODE_TRIALS = 200
# Magnitude of the target log-odds for a text that belongs entirely to one class of a bit classifier.
_TARGET_MARGIN = 6.0
_EPSILON = 1e-12


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for language identification.

    ``documents_per_language`` caps the training sample. Training texts are split into snippets of about
    ``snippet_chars`` characters so the classifiers stay accurate on short texts. A text is ambiguous if
    the probabilities of its top two languages differ by less than ``min_lead``.
    """

    documents_per_language: int = 300
    snippet_chars: int = 100
    longest_ngram: int = 4
    buckets: int = 1 << 15
    penalty: float = 0.002
    passes: int = 10
    min_lead: float = 0.1
    seed: int = 42


class _NgramFrequencyMatrix:
    """N-gram frequency matrix with one row per text, factored into text-by-word and word-by-n-gram matrices.

    This way a word's n-gram weights are summed only once, however often it occurs. Word counts are
    square-root scaled.
    """

    def __init__(self, texts: pa.Array, settings: LanguageSettings):
        words = Words.split_folded(texts, LETTERS)
        self._owners, self._buckets = _hash_char_ngrams(words.vocabulary, settings)
        self._rows, self._ids, counts = words.counts()
        self._texts = len(texts)
        self._width = settings.buckets
        ngram_totals = np.bincount(
            self._rows, np.sqrt(counts) * np.bincount(self._owners)[self._ids]
        )
        self._shares = np.sqrt(counts) / ngram_totals[self._rows]

    def times(self, bucket_values: np.ndarray) -> np.ndarray:
        word_values = np.bincount(self._owners, bucket_values[self._buckets])
        return np.bincount(
            self._rows, self._shares * word_values[self._ids], self._texts
        )

    def transposed_times(self, text_values: np.ndarray) -> np.ndarray:
        word_values = np.bincount(self._ids, self._shares * text_values[self._rows])
        return np.bincount(self._buckets, word_values[self._owners], self._width)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``code`` and ``reliability`` have one row per language; ``weights`` and ``intercepts`` have one per bit.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    reliability: np.ndarray
    settings: LanguageSettings

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

        Null texts and texts without letters return 'und' with score 0 and are not ambiguous. The same applies
        to every text if the model was trained on no languages. Ties go to the first language in sort order.
        """
        return map_text(
            self._decode, "language string, score double, ambiguous boolean", text
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of each bit for each text."""
        frequencies = _NgramFrequencyMatrix(texts, self.settings)
        return (
            np.array([*map(frequencies.times, self.weights)]).reshape(-1, len(texts)).T
            + self.intercepts
        )

    def likelihoods(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        positive_weights, negative_weights = (
            self.reliability * (self.code == bit) for bit in (1, 0)
        )
        losses = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        # Rescale so that the log-odds between the two closest codewords is the mean margin of their differing bits.
        losses *= self.code.shape[1] / _min_hamming_distance(self.code)
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def _decode(self, texts: pa.Array) -> pa.Array:
        likelihoods = self.likelihoods(self.margins(texts))
        second_score, top_score = np.sort(np.pad(likelihoods, [(0, 0), (1, 0)]))[
            :, -2:
        ].T
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        language = np.where(
            has_letter,
            np.array(self.languages, object)[likelihoods.argmax(axis=1)],
            UNDETERMINED,
        )
        is_identified = language != UNDETERMINED
        is_ambiguous = is_identified & (
            top_score - second_score < self.settings.min_lead
        )
        return pa.StructArray.from_arrays(
            [language, top_score * is_identified, is_ambiguous],
            ["language", "score", "ambiguous"],
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on the ``doc_id``, ``text`` and ``lang`` columns, ignoring rows with a null id or language."""
    sample = sample_per_class(
        docs,
        docs.selectExpr("doc_id", "lang AS label"),
        settings.documents_per_language,
    )
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))
    languages = sorted(
        label for (label,) in sample.select("label").distinct().collect()
    ) or [UNDETERMINED]
    code = build_output_code(len(languages), settings.seed)
    model = LanguageModel(
        languages,
        code,
        np.empty((0, settings.buckets)),
        np.empty(0),
        np.ones(code.shape),
        settings,
    )
    if len(languages) == 1:
        return model

    sample = sample.select(
        "text",
        (F.array_position(F.lit(languages), F.col("label")) - 1)
        .cast("int")
        .alias("class"),
    )
    weights, intercepts = _fit_bit_classifiers(
        _split_into_snippets(sample, settings),
        _TARGET_MARGIN * (2 * code.T - 1),
        settings,
    )
    model = replace(model, weights=weights.astype(np.float32), intercepts=intercepts)
    return replace(model, reliability=_estimate_bit_reliability(model, sample))


def build_output_code(num_classes: int, seed: int) -> np.ndarray:
    """Build one binary codeword per class: an exhaustive code for few classes, else the best of many random codes."""
    num_bits = math.ceil(10 * math.log2(num_classes))
    if 2 ** (num_classes - 1) - 1 <= num_bits:
        return (
            np.arange(1, 2 ** (num_classes - 1)) >> np.arange(num_classes)[:, None] & 1
        )
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(np.arange(num_classes)[:, None] % 2, num_bits)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_TRIALS)),
        key=_min_hamming_distance,
    )


def _min_hamming_distance(code: np.ndarray) -> float:
    mismatches = code @ (1.0 - code.T)
    return (mismatches + mismatches.T)[np.triu_indices(len(code), 1)].min(
        initial=max(code.shape[1], 1)
    )


def _hash_char_ngrams(
    vocabulary: pa.Array, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram, ordered by word.

    Words are padded with a space on each side to mark their boundaries.
    """
    padded = "".join([f" {word} " for word in vocabulary.to_pylist()])
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    word_ids = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy() + 2
    )
    buckets = np.full((len(code_points), settings.longest_ngram), -1, np.int32)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(settings.longest_ngram):
        hashes = splitmix64_finalize(hashes[:-1] + code_points[offset:])
        within_word = word_ids[: len(hashes)] == word_ids[offset:]
        buckets[: len(hashes), offset] = np.where(
            within_word, (hashes % settings.buckets).astype(np.int32), -1
        )
    return np.repeat(word_ids, (buckets >= 0).sum(axis=1)), buckets[
        buckets >= 0
    ].astype(np.intp)


def _split_into_snippets(sample: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Split texts into snippets with ``class`` and ``text`` columns, ending at a word boundary if one is near."""
    snippet_array = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{settings.snippet_chars}}}\S{{0,30}}"), 0
    )
    snippets = sample.select("class", F.explode(snippet_array).alias("text"))
    return checkpoint(
        snippets.repartition(
            choose_num_partitions(snippets.sparkSession, snippets.count())
        )
    )


def _fit_bit_classifiers(
    snippets: DataFrame, targets: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge weights and intercepts for each bit using preconditioned conjugate gradients.

    ``targets`` has one row per bit and one column per class. Snippets are weighted by length, and each
    n-gram is penalised in proportion to its frequency.
    """

    def compute_batch_sums(
        value_fn: Callable[[_NgramFrequencyMatrix, np.ndarray], np.ndarray],
        batch: pa.RecordBatch,
    ) -> Sums:
        frequencies = _NgramFrequencyMatrix(batch["text"], settings)
        values = (
            value_fn(frequencies, batch["class"].to_numpy())
            * pc.utf8_length(batch["text"]).to_numpy()
        )
        return {
            "plain": values.sum(axis=1),
            "by_bucket": np.array([*map(frequencies.transposed_times, values)]),
        }

    def project_features(
        direction: np.ndarray,
        offsets: np.ndarray,
        frequencies: _NgramFrequencyMatrix,
        _: np.ndarray,
    ) -> np.ndarray:
        return np.array([*map(frequencies.times, direction)]) - offsets[:, None]

    def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.maximum((left * right).sum(axis=1, keepdims=True), _EPSILON)

    augmented_targets = np.vstack([targets, np.ones(targets.shape[1])])
    moments = sum_batches(
        snippets,
        partial(compute_batch_sums, lambda _, classes: augmented_targets[:, classes]),
    )
    total_weight = moments["plain"][-1]
    feature_means = moments["by_bucket"][-1] / total_weight
    target_means = moments["plain"][:-1] / total_weight
    scales = feature_means + _EPSILON

    residual = moments["by_bucket"][:-1] / total_weight - np.outer(
        target_means, feature_means
    )
    weights, direction, sq_norm = (
        np.zeros(residual.shape),
        residual / scales,
        rowwise_dot(residual, residual / scales),
    )
    for _ in range(settings.passes):
        sums = sum_batches(
            snippets,
            partial(
                compute_batch_sums,
                partial(project_features, direction, direction @ feature_means),
            ),
        )
        hessian_product = (
            sums["by_bucket"] / total_weight + settings.penalty * scales * direction
        )
        step_size = sq_norm / rowwise_dot(direction, hessian_product)
        weights = weights + step_size * direction
        residual = residual - step_size * hessian_product
        sq_norm, prev_sq_norm = rowwise_dot(residual, residual / scales), sq_norm
        direction = residual / scales + sq_norm / prev_sq_norm * direction
    return weights, target_means - weights @ feature_means


def _estimate_bit_reliability(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Estimate each bit's accuracy on each language's documents, normalised so each language's row sums to 1."""
    margins = map_text(
        lambda texts: as_vectors(model.margins(texts)), "array<double>", "text"
    )
    prediction_counts = (
        sample.select("class", F.posexplode(margins))
        .groupBy("class", "pos", F.expr("int(col > 0)"))
        .count()
    )
    correct_counts = np.ones(model.code.shape)
    for language, bit, prediction, num_docs in prediction_counts.collect():
        correct_counts[language, bit] += num_docs * (
            prediction == model.code[language, bit]
        )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
