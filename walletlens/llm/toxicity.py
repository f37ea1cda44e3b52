"""A toxicity classifier that is penalised for changing its score when identity terms are swapped.

The model is a sparse logistic regression over words and word prefixes. Labelled sentences that mention a
group are rewritten with each comparable group, and the gap in log-odds between the two versions is
penalised (counterfactual logit pairing; Garg et al., 2019). This keeps neutral mentions of a group from
scoring as toxic just because the group is often the target of abuse in the training data.

For a linear model that gap is the score of the difference between the two feature vectors. Training on
the difference with both labels adds ``2 log(2 cosh(gap / 2))``, a smooth absolute value, to the loss,
which lets MLlib minimise the whole objective.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_columns, double_literal
from walletlens.llm.text import LETTERS, Words, as_list_array, iter_chunks, map_text
from walletlens.llm.training import sample_per_class
from walletlens.models.vectors import stage_sparse_vectors
from walletlens.session import create_small_dataframe
from walletlens.sources.scratch import stage_as_parquet

# Lowercase English identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_GROUPS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "straight",
        "homosexual",
        "heterosexual",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "nigerian",
        "russian",
        "turkish",
        "german",
    ),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "nonbinary"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
# A word's terms are the word itself and its prefixes of these lengths, which inflected forms share.
_PREFIX_LENGTHS = (3, 4, 5, 6, 8)
# The intercept is a feature so that difference vectors can omit it. A large value makes its penalty negligible.
_BIAS = 10.0
_TYPICAL_WORDS = 200
_FEW_WORDS = 50
_DILUTION = 0.75


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training the toxicity classifier.

    ``documents_per_class`` limits the training sample size, and ``terms`` limits the vocabulary size.
    ``fairness`` weights the mean counterfactual penalty relative to the mean loss; 0 disables it.
    """

    documents_per_class: int = 3_000
    terms: int = 500
    fairness: float = 1.0
    identity_groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS
    penalty: float = 0.1
    iterations: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight per entry in ``terms``. A trailing space marks a whole-word term."""

    terms: pa.Array
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as if they had no known terms."""

        def predict(texts: pa.Array) -> pa.Array:
            rows, features, values = _extract_sparse_features(texts, self.terms)
            log_odds = (
                np.bincount(rows, values * self.weights[features], len(texts))
                + self.intercept
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return map_text(predict, "double", text)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    Null ids and labels other than 0 and 1 are ignored, and duplicate rows count once. If either class is
    missing, the model returns a constant score: the smoothed toxic rate, below 0.5 if no label is toxic.
    """
    sample = sample_per_class(
        docs, labels.filter("label IN (0, 1)"), settings.documents_per_class
    )
    toxic_count, clean_count, sample_weight = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)", "sum(weight)"
    ).first()
    if not (toxic_count and clean_count):
        return ToxicityModel(
            pa.array([], pa.string()),
            np.empty(0),
            float(np.log((toxic_count + 1) / (clean_count + 2))),
        )

    terms = _select_top_terms(sample, toxic_count, clean_count, settings.terms)
    pairs = stage_as_parquet(
        build_counterfactual_pairs(sample, settings.identity_groups)
    )
    pair_count = pairs.count()
    pair_weight = double_literal(settings.fairness / max(2 * pair_count, 1))
    weight_expr = f"weight / {double_literal(sample_weight)} AS weight"
    examples = sample.selectExpr(
        "text", "'' AS swapped", f"{_BIAS}D AS bias", "double(label)", weight_expr
    )
    penalty_rows = pairs.selectExpr(
        "text", "swapped", "0D", "explode(array(0D, 1D))", pair_weight
    )
    # MLlib scales features by standard deviation. An all-zero row has constant loss and gives the bias nonzero variance.
    zero_row = create_small_dataframe(
        docs.sparkSession, [("", "", 0.0, 0.0, 1.0)], examples.schema
    )
    total_weight = 2 + settings.fairness * (pair_count > 0)

    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=settings.penalty / (toxic_count + clean_count) / total_weight,
        elasticNetParam=0.5,
        maxIter=settings.iterations,
        tol=1e-9,
    )
    *weights, bias = estimator.fit(
        _compute_feature_differences(
            examples.union(penalty_rows).union(zero_row), terms
        )
    ).coefficients.toArray()
    return ToxicityModel(terms, np.array(weights), float(bias * _BIAS))


def build_counterfactual_pairs(
    docs: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS
) -> DataFrame:
    """Pair each distinct sentence that contains an identity term with its counterfactuals.

    ``text`` is the sentence, and ``swapped`` replaces the term with each other term in its group, one per row.
    """
    swaps = [
        (term, other)
        for group in groups
        for term in group
        for other in group
        if other != term
    ]
    sentences = docs.select(
        F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("text")
    )
    identity_terms = F.lit(sorted({term for term, _ in swaps})).cast("array<string>")
    mentions = sentences.withColumn(
        "term",
        F.explode(
            F.array_intersect(identity_terms, F.split("text", r"[^\p{L}\p{M}]+"))
        ),
    )
    replacements = F.broadcast(
        create_small_dataframe(docs.sparkSession, swaps, "term string, other string")
    )
    pairs = mentions.distinct().join(replacements, "term")
    word_pattern = F.concat(
        F.lit(r"(?<![\p{L}\p{M}])"), "term", F.lit(r"(?![\p{L}\p{M}])")
    )
    return pairs.select(
        "text", F.regexp_replace("text", word_pattern, F.col("other")).alias("swapped")
    )


def _expand_with_prefixes(vocabulary: pa.Array) -> pa.Array:
    """Return all whole-word terms followed by their prefixes, grouped by length, with null for words too short."""
    lengths = pc.utf8_length(vocabulary)
    prefixes = (
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )
        for length in _PREFIX_LENGTHS
    )
    return pa.concat_arrays(
        [pc.binary_join_element_wise(vocabulary, "", " "), *prefixes]
    )


def _count_terms(
    words: Words, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as arrays of text index, term id and count.

    ``term_ids`` holds an id or null for each entry of ``_expand_with_prefixes(words.vocabulary)``.
    """
    rows, word_ids, counts = words.counts()
    terms_by_word = (
        term_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_PREFIX_LENGTHS), len(words.vocabulary))
        .T[word_ids]
    )
    matched_words = np.nonzero(terms_by_word >= 0)[0]
    packed_keys, inverse = np.unique(
        rows[matched_words] << 32 | terms_by_word[terms_by_word >= 0],
        return_inverse=True,
    )
    return (
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        np.bincount(inverse, counts[matched_words], len(packed_keys)),
    )


def _extract_sparse_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero features as arrays of text index, term id and value.

    Counts are normalised sublinearly by text length, so that an abusive passage in a long
    document still affects the score.
    """
    words = Words.split_folded(texts, LETTERS)
    rows, features, counts = _count_terms(
        words, pc.index_in(_expand_with_prefixes(words.vocabulary), terms)
    )
    return (
        rows,
        features,
        np.log1p(
            counts * (_TYPICAL_WORDS / (words.per_text[rows] + _FEW_WORDS)) ** _DILUTION
        ),
    )


def _select_top_terms(
    sample: DataFrame, toxic_count: int, clean_count: int, max_terms: int
) -> pa.Array:
    """Select the terms most indicative of toxicity, ranked by a two-proportion z-score of document frequency."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            words = Words.split_folded(docs["text"], LETTERS)
            encoded = _expand_with_prefixes(words.vocabulary).dictionary_encode()
            rows, term_ids, _ = _count_terms(words, encoded.indices)
            toxic_doc_counts = np.bincount(
                term_ids, docs["label"].to_numpy()[rows]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "toxic": toxic_doc_counts,
                    "all": np.bincount(term_ids),
                }
            )

    counts = sample.mapInArrow(count_documents, "term string, toxic long, all long")
    aggregations = {
        "gap": f"sum(toxic) / {toxic_count} - sum(all - toxic) / {clean_count}",
        "share": f"sum(all) / {toxic_count + clean_count + 1}",
    }
    z_score = F.expr(
        f"gap / sqrt(share * (1 - share) * (1 / {toxic_count} + 1 / {clean_count}))"
    )
    candidates = (
        counts.groupBy("term").agg(*as_columns(aggregations)).filter(z_score > 1)
    )
    top_terms = candidates.orderBy(z_score.desc(), "term").limit(max_terms)
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _compute_feature_differences(examples: DataFrame, terms: pa.Array) -> DataFrame:
    """Return ``label``, ``weight`` and ``features``: the ``text`` vector minus the ``swapped`` vector, then ``bias``."""

    def subtract_features(pairs: pa.RecordBatch) -> pa.RecordBatch:
        rows, features, values = _extract_sparse_features(pairs["swapped"], terms)
        bias = (
            np.arange(len(pairs)),
            np.full(len(pairs), len(terms)),
            pairs["bias"].to_numpy(),
        )
        entries = zip(
            _extract_sparse_features(pairs["text"], terms),
            (rows, features, -values),
            bias,
            strict=True,
        )
        rows, features, values = map(np.concatenate, entries)
        packed_keys, inverse = np.unique(rows << 32 | features, return_inverse=True)
        vectors = {
            "indices": packed_keys.astype(np.int32),
            "values": np.bincount(inverse, values),
        }
        list_arrays = {
            name: as_list_array(entries, np.bincount(packed_keys >> 32))
            for name, entries in vectors.items()
        }
        return pa.record_batch(
            {"label": pairs["label"], "weight": pairs["weight"]} | list_arrays
        )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            subtract_features(batch[chunk])
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        )

    vectors = examples.mapInArrow(
        featurize_batches,
        "label double, weight double, indices array<int>, values array<double>",
    )
    return stage_sparse_vectors(vectors, len(terms) + 1)
