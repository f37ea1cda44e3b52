"""Text alignment for finding passages copied from a source, at arbitrary offsets.

The two texts are aligned on runs of matching shingles. A passage spans from one run to a later one, and is
a near copy if its exact Jaccard similarity to the corresponding source span meets the threshold.
A run of at least ``min_words`` words always counts as a copy in its entirety.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from walletlens.llm.paragraphs import PassageSettings
from walletlens.llm.text import NON_WHITESPACE, ROW_KEY, Words, lengths_to_offsets

SPANS_SCHEMA = "doc_id long, text_hash long, start int, stop int"
_SHINGLES_PER_STEP = 512


@dataclass
class _ShingledText:
    """A text's shingles, with lookup indexes that are built lazily and reused across comparisons."""

    shingles: np.ndarray
    line_bounds: np.ndarray
    window: int

    @cached_property
    def edges(self) -> set[int]:
        return set(self.line_bounds.tolist())

    @cached_property
    def order(self) -> np.ndarray:
        return self.shingles.argsort()

    @cached_property
    def sorted_shingles(self) -> np.ndarray:
        return self.shingles[self.order]

    @cached_property
    def sorted_windows(self) -> np.ndarray:
        return np.sort(self.windows())

    def windows(self) -> np.ndarray:
        """Return the rolling sums of ``window`` consecutive shingles."""
        prefix_sums = np.cumulative_sum(self.shingles, include_initial=True)
        return prefix_sums[self.window :] - prefix_sums[: -self.window]


def find_copied_passages(
    pairs: pa.RecordBatch, settings: PassageSettings
) -> pa.RecordBatch:
    """Return ``SPANS_SCHEMA`` rows for the passages each ``text`` copies from its ``source``. Byte ranges may overlap."""
    words = Words.split(pairs["text"], NON_WHITESPACE)
    sources = pairs["source"].dictionary_encode()
    texts = _texts(words, settings)
    source_texts = _texts(Words.split(sources.dictionary, NON_WHITESPACE), settings)
    spans = [
        (row_idx, start, stop + settings.shingle_words - 1)
        for row_idx, source_idx in enumerate(sources.indices.to_pylist())
        for start, stop in _find_copies(
            texts[row_idx], source_texts[source_idx], settings
        )
    ]
    row_indices, starts, stops = np.array(spans, np.int64).reshape(-1, 3).T
    columns = {
        **{name: pairs[name].take(row_indices) for name in ROW_KEY},
        "start": words.starts[words.text_bounds[row_indices] + starts].astype(np.int32),
        "stop": words.stops[words.text_bounds[row_indices] + stops - 1].astype(
            np.int32
        ),
    }
    return pa.record_batch(columns)


def _texts(words: Words, settings: PassageSettings) -> list[_ShingledText]:
    shingles = words.shingles(settings.shingle_words)
    overlap = settings.shingle_words - 1
    line_ranges = pairwise(np.searchsorted(words.line_bounds, words.text_bounds))
    window = settings.min_words - overlap
    return [
        _ShingledText(
            shingles[start : max(start, stop - overlap)],
            words.line_bounds[line_start : line_stop + 1] - start,
            window,
        )
        for (start, stop), (line_start, line_stop) in zip(
            pairwise(words.text_bounds), line_ranges, strict=True
        )
    ]


def _find_copies(
    text: _ShingledText, source: _ShingledText, settings: PassageSettings
) -> Iterator[tuple[int, int]]:
    """Yield shingle ranges that are exact or near copies, skipping pairs with too few shared shingles."""
    shared_indices = _isin_sorted(text.shingles, source.sorted_shingles).nonzero()[0]
    if len(shared_indices) >= settings.similarity * text.window:
        yield from _find_exact_copies(text, source, shared_indices)
        yield from _find_near_copies(
            text,
            source,
            _find_common_runs(text.shingles, source, shared_indices),
            settings,
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _find_exact_copies(
    text: _ShingledText, source: _ShingledText, shared_indices: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield shingle ranges in which every window of ``min_words`` words also occurs in the source."""
    last_indices = shared_indices[text.window - 1 :]
    starts = shared_indices[: len(last_indices)]
    starts = starts[last_indices - starts < text.window]
    if len(starts) and len(
        matched_starts := starts[
            _isin_sorted(text.windows()[starts], source.sorted_windows)
        ]
    ):
        gaps = (matched_starts[1:] - matched_starts[:-1] > 1).nonzero()[0] + 1
        for group_start, group_stop in pairwise(
            [0, *gaps.tolist(), len(matched_starts)]
        ):
            yield matched_starts[group_start], matched_starts[
                group_stop - 1
            ] + text.window


def _find_near_copies(
    text: _ShingledText,
    source: _ShingledText,
    runs: np.ndarray,
    settings: PassageSettings,
) -> Iterator[tuple[int, int]]:
    """Starting at each common run, yield the longest shingle range that meets the similarity threshold."""
    starts, stops, source_starts, source_stops = runs.T
    cum_matches = lengths_to_offsets(stops - starts)
    threshold = settings.similarity
    # A gap of at least ``min_words`` new words between two copies is a separate paragraph and is preserved.
    chain_ids = lengths_to_offsets(
        starts[1:] - stops[:-1] - (settings.shingle_words - 1) >= settings.min_words
    )
    chain_stops = chain_ids.searchsorted(chain_ids, "right")
    # Runs must cover at least ``threshold`` of a near copy, which bounds its length. The 0.5 is a rounding tolerance.
    max_surplus = np.maximum.accumulate((cum_matches[1:] - threshold * stops)[::-1])
    limits = np.minimum(
        chain_stops,
        len(runs)
        - max_surplus.searchsorted(cum_matches[:-1] - threshold * starts - 0.5),
    )
    # Extending a passage to line boundaries adds at most one shingle length at each end.
    min_size = text.window - 2 * settings.shingle_words
    has_min_matches = (
        cum_matches[chain_stops] - cum_matches[:-1] >= threshold * text.window
    )

    covered_until = 0
    for first_run in (
        (has_min_matches & (stops[limits - 1] - starts >= min_size))
        .nonzero()[0]
        .tolist()
    ):
        if (limit := limits[first_run]) <= covered_until:
            continue
        run_slice = slice(first_run, limit)
        skip_count = max(covered_until - first_run, 0)
        # The source span is bounded by the first and last runs, or encloses all runs if they were reordered.
        lower_bounds = np.array(
            [
                np.minimum(source_starts[first_run], source_starts[run_slice]),
                np.minimum.accumulate(source_starts[run_slice]),
            ]
        )
        upper_bounds = np.array(
            [
                np.maximum(source_stops[first_run], source_stops[run_slice]),
                np.maximum.accumulate(source_stops[run_slice]),
            ]
        )
        match_counts = cum_matches[1:][run_slice] - cum_matches[first_run]
        sizes = stops[run_slice] - starts[first_run]
        is_candidate = (
            match_counts
            / (sizes + np.maximum(upper_bounds - lower_bounds - match_counts, 0))
            >= threshold
        ) & (sizes >= min_size)
        for reverse_idx, bounds_idx in zip(
            *is_candidate.T[skip_count:][::-1].nonzero(), strict=True
        ):
            last_run = limit - 1 - reverse_idx
            start_pair = int(starts[first_run]), int(
                lower_bounds[bounds_idx, last_run - first_run]
            )
            stop_pair = int(stops[last_run]), int(
                upper_bounds[bounds_idx, last_run - first_run]
            )
            if passage := _verify_near_copy(
                text, source, start_pair, stop_pair, settings
            ):
                yield passage
                covered_until = last_run + 1
                break


def _find_common_runs(
    text: np.ndarray, source: _ShingledText, shared_indices: np.ndarray
) -> np.ndarray:
    """Return matching runs that cover all ``shared_indices``, as (start, stop, source start, source stop) rows."""
    lower_bounds, upper_bounds = (
        source.sorted_shingles.searchsorted(text[shared_indices], side)
        for side in ("left", "right")
    )
    runs, cursor, shift = [], 0, 0
    while cursor < len(shared_indices):
        start = int(shared_indices[cursor])
        candidates = source.order[lower_bounds[cursor] : upper_bounds[cursor]]
        source_start = int(candidates[0])
        if len(candidates) > 1:
            # Choose the source position with the longest match, breaking ties by distance from the previous alignment.
            candidates = np.sort(
                _find_longest_match_starts(text[start:], source.shingles, candidates)
            )
            source_start = int(
                candidates[np.abs(candidates - (start + shift)).argmin()]
            )
        max_length = min(
            len(shared_indices) - cursor, len(source.shingles) - source_start
        )
        length = (
            int(
                (
                    text[start : start + max_length]
                    != source.shingles[source_start : source_start + max_length]
                ).argmax()
            )
            or max_length
        )
        runs.append((start, start + length, source_start, source_start + length))
        cursor = cursor + length
        shift = source_start - start
    return np.array(runs, np.int64)


def _find_longest_match_starts(
    text: np.ndarray, source: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Given the source positions of the text's first shingle, return those with the longest prefix match."""
    length = 1
    while len(candidates) > 1 and len(
        lookahead := text[length : length + _SHINGLES_PER_STEP // len(candidates) + 1]
    ):
        positions = np.arange(length, length + len(lookahead))[:, None] + candidates
        is_match = (source.take(positions, mode="clip") == lookahead[:, None]) & (
            positions < len(source)
        )
        if not (still_matching := is_match.all(axis=0)).any():
            match_lengths = is_match.argmin(axis=0)
            return candidates[match_lengths == match_lengths.max()]
        candidates = candidates[still_matching]
        length = length + len(lookahead)
    return candidates


def _verify_near_copy(
    text: _ShingledText,
    source: _ShingledText,
    start_pair: tuple[int, int],
    stop_pair: tuple[int, int],
    settings: PassageSettings,
) -> tuple[int, int] | None:
    """Return the text range if it is a near copy, otherwise None. Each pair holds (text, source) positions.

    A word changed near a line boundary leaves no complete shingle between it and the boundary. The passage is
    therefore extended to a boundary that is within one shingle length and at the same distance in both texts.
    """
    overlap = settings.shingle_words - 1

    def find_boundary_offset(
        word_idx: int, source_word_idx: int, direction: int
    ) -> int:
        for offset in range(0, direction * (settings.shingle_words + 1), direction):
            if word_idx + offset in text.edges:
                return offset if source_word_idx + offset in source.edges else 0
        return 0

    left_extension = find_boundary_offset(*start_pair, -1)
    right_extension = find_boundary_offset(
        stop_pair[0] + overlap, stop_pair[1] + overlap, 1
    )
    for start_offset, stop_offset in dict.fromkeys(
        product((left_extension, 0), (right_extension, 0))
    ):
        start = start_pair[0] + start_offset
        stop = stop_pair[0] + stop_offset
        if stop - start < text.window:
            continue
        text_shingles = set(text.shingles[start:stop].tolist())
        source_shingles = set(
            source.shingles[
                start_pair[1] + start_offset : stop_pair[1] + stop_offset
            ].tolist()
        )
        intersection_size = len(text_shingles & source_shingles)
        if (
            intersection_size
            / (len(text_shingles) + len(source_shingles) - intersection_size)
            >= settings.similarity
        ):
            return start, stop
    return None
