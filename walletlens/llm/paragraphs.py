"""Extract paragraphs for cross-document deduplication and compute their MinHash LSH bands.

A *line* paragraph is a line of at least ``min_words`` words. A passage that is embedded in a line or
spans several short lines is not delimited by line breaks, so texts also get *winnowed* paragraphs of
exactly ``min_words`` words, starting at the minimum-hash shingle of each sliding window. The selected
starts depend on content rather than position, so two texts that share ``passage_words`` consecutive
words always share a winnowed paragraph (Schleimer et al., "Winnowing", 2003). A full text of at least
``min_words`` words is treated like a winnowed paragraph too, so exact duplicates are always fully removed.

A near duplicate may not share ``min_words`` consecutive words. *Anchors* are selected the same way but are
short enough to fit between its edits. They are never removed and only identify candidate texts to compare.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from walletlens.llm.text import (
    NON_WHITESPACE,
    Words,
    as_list_array,
    splitmix64_finalize,
)

PARAGRAPHS_SCHEMA = (
    "doc_id long, text_hash long, start int, stop int, words int, is_text boolean, "
    "digest long, proof int, bands array<long>"
)


class Banding(NamedTuple):
    bands: int
    rows: int

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(similarity: float, recall: float, max_hashes: int) -> Banding:
    """Return the banding with the longest bands (fewest false positives) that reaches ``recall`` at ``similarity``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).collision_chance(similarity) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}."
    )


@dataclass(frozen=True)
class PassageSettings:
    """Settings for duplicate passage detection.

    Paragraphs match when the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``similarity``. Pairs at the threshold are found with probability ``recall``, and more similar pairs
    with higher probability. Nothing shorter than ``min_words`` is removed, and a repeated passage of
    ``passage_words`` words is always detected. ``tile_words`` is the approximate number of words compared
    at once; it does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    max_hashes: int = 64
    min_words: int = 32
    passage_words: int = 50
    tile_words: int = 40_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words <= self.passage_words
            and 0 < self.similarity <= 1
        ):
            raise ValueError(
                "Need 1 <= shingle_words <= min_words <= passage_words, and a similarity up to 1."
            )

    @property
    def banding(self) -> Banding:
        return tune_bands(self.similarity, self.recall, self.max_hashes)

    @property
    def intact_words(self) -> int:
        """Length of a matching run that guarantees a shared anchor: half the words a near-duplicate passage retains.

        This is 20 with the defaults. Each break between runs costs at least eight shingles, so a
        passage of any length with only shorter runs stays below the similarity threshold.
        """
        return max(self.shingle_words, int(self.similarity * self.passage_words / 2))

    @property
    def anchor_words(self) -> int:
        return max(self.shingle_words, self.intact_words // 2)


def extract_paragraphs(
    docs: pa.RecordBatch, settings: PassageSettings
) -> pa.RecordBatch:
    """Return ``PARAGRAPHS_SCHEMA`` rows for a batch of documents. ``start`` and ``stop`` are byte offsets.

    ``digest`` and ``proof`` form a 96-bit fingerprint that is equal for paragraphs with the same shingles.
    Winnowed paragraphs have no bands: at their length, one changed word drops similarity below the threshold.
    Anchors have no bands, an empty byte range and, since their texts are compared anyway, a zero ``proof``.
    ``is_text`` flags paragraphs that contain every word of their text.
    """
    words = Words.split(docs["text"], NON_WHITESPACE)
    shingles = words.shingles(settings.shingle_words)
    overlap = settings.shingle_words - 1

    is_long_line = np.diff(words.line_bounds) >= settings.min_words
    line_starts = words.line_bounds[:-1][is_long_line]
    line_stops = words.line_bounds[1:][is_long_line]
    is_long_text = words.per_text >= settings.min_words
    text_starts = words.text_bounds[:-1][is_long_text]
    text_stops = words.text_bounds[1:][is_long_text]
    winnowed = _find_minimizer_starts(
        words, shingles, settings.min_words, settings.passage_words
    )
    anchors = _find_minimizer_starts(
        words, shingles, settings.anchor_words, settings.intact_words
    )
    anchors = anchors[np.repeat(is_long_text, words.per_text)[anchors]]
    starts = np.concatenate([line_starts, text_starts, winnowed, anchors])
    stops = np.concatenate(
        [
            line_stops,
            text_stops,
            winnowed + settings.min_words,
            anchors + settings.anchor_words,
        ]
    )
    is_paragraph = np.arange(len(starts)) < len(starts) - len(anchors)

    def sum_over_spans(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(values, include_initial=True)
        return (prefix_sums[stops - overlap] - prefix_sums[starts]).view(np.int64)

    bands = _band_keys(shingles, line_starts, line_stops - overlap, settings)
    doc_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
    columns = {
        "doc_id": docs["doc_id"].take(doc_indices),
        "text_hash": docs["text_hash"].take(doc_indices),
        "start": (words.starts[starts] * is_paragraph).astype(np.int32),
        "stop": (words.stops[stops - 1] * is_paragraph).astype(np.int32),
        "words": (stops - starts).astype(np.int32),
        "is_text": (stops - starts == words.per_text[doc_indices]) & is_paragraph,
        "digest": sum_over_spans(shingles),
        "proof": (sum_over_spans(splitmix64_finalize(shingles)) * is_paragraph).astype(
            np.int32
        ),
        "bands": as_list_array(
            bands.ravel(),
            np.repeat([bands.shape[1], 0], [len(bands), len(starts) - len(bands)]),
        ),
    }
    return pa.record_batch(columns)


def shingle_sets(texts: pa.Array, length: int) -> pa.Array:
    """Return the distinct shingle hashes of each text. Every text must have at least ``length`` words."""
    words = Words.split(texts, NON_WHITESPACE)
    hashes = words.shingles(length).view(np.int64)
    spans = zip(words.text_bounds[:-1], words.text_bounds[1:] - length + 1, strict=True)
    return pa.array(
        [np.unique(hashes[start:stop]) for start, stop in spans], pa.list_(pa.int64())
    )


def _find_minimizer_starts(
    words: Words, shingles: np.ndarray, length: int, passage_words: int
) -> np.ndarray:
    """Return the minimum-hash start of each ``passage_words`` window, among starts where ``length`` words fit."""
    window_size = passage_words - length + 1
    positions = np.arange(len(shingles))
    # Pack the position into the low 32 bits so that the minimum also gives the argmin.
    window_min = (shingles >> 33 << 32).view(np.int64) | positions
    covered = 1
    for _ in range(math.ceil(math.log2(window_size))):
        step = min(covered, window_size - covered)
        window_min[:-step] = np.minimum(window_min[:-step], window_min[step:])
        covered += step
    in_bounds = positions + passage_words <= np.repeat(
        words.text_bounds[1:], words.per_text
    )
    minimizers = window_min[in_bounds] & 0xFFFFFFFF
    return minimizers[np.diff(minimizers, prepend=-1) != 0]


def _band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    settings: PassageSettings,
) -> np.ndarray:
    """Compute one LSH key per shingle range and band by combining the band's MinHash values."""
    banding = settings.banding
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**32, size=banding, dtype=np.uint32
        )
        | 1
    )
    values = np.append(shingles, np.uint64(0)).astype(np.uint32)
    bounds = np.column_stack([starts, stops]).ravel()
    keys = np.empty((len(starts), banding.bands), np.uint64)
    for band, row_multipliers in enumerate(multipliers):
        key = np.full(len(starts), band << 32, np.uint64)
        for multiplier in row_multipliers:
            key = splitmix64_finalize(
                key ^ np.minimum.reduceat(values * multiplier, bounds)[::2]
            )
        keys[:, band] = key
    return keys.view(np.int64)
