"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document into *segments* of a few megabytes of text, each with its own
posting list per term. This avoids skew from frequent terms and lets each segment be searched
independently. Words are runs of digits, lowercased ASCII letters and non-ASCII characters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.text import (
    ALPHANUMERICS,
    ROW_KEY,
    Words,
    as_list_array,
    limit_arrow_batch_size,
    iter_chunks,
    map_text,
    concat_ranges,
    sanitize_text,
    with_row_key,
)
from walletlens.sources.scratch import stage_as_parquet

SEGMENT_BYTES = 5 << 20
# Phrases are broadcast in blocks of about this size. Each block requires one scan of the index.
PHRASE_BLOCK_BYTES = 32 << 20
_CANDIDATES_PER_BATCH = 1 << 20

# Each row holds either a term's posting list or a document's position range within the segment.
_INDEX_SCHEMA = "segment long, term string, positions array<int>, doc_id long, text_hash long, first int, n_words int"
_MATCHES_SCHEMA = (
    "doc_id long, text_hash long, phrase string, start int, stop int, gaps int"
)


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into terms, using the same normalization as the index."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, ALPHANUMERICS)
        return as_list_array(words.vocabulary.take(words.ids), words.per_text)

    return map_text(tokenize, "array<string>", text)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index whose ``rows`` can be saved as Parquet and reloaded for later searches."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Build the index from ``doc_id`` and ``text`` without a shuffle and stage it in the shared directory."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for chunk in iter_chunks(batch["text"], segment_bytes):
                    yield from _build_segment_rows(
                        next(segment_ids), batch[chunk]
                    ).to_batches()

        limit_arrow_batch_size(docs.sparkSession)
        return cls(
            stage_as_parquet(
                with_row_key(docs, sanitize_text("text").alias("text")).mapInArrow(
                    index_partition, _INDEX_SCHEMA
                )
            )
        )

    @property
    def documents(self) -> DataFrame:
        """The ``ROW_KEY`` columns and ``n_words`` of every indexed document."""
        return self.rows.filter("n_words IS NOT NULL").select(*ROW_KEY, "n_words")

    def search(
        self,
        phrases: DataFrame,
        max_gaps: int = 0,
        block_bytes: int = PHRASE_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all in-order occurrences of each ``phrase``, whose terms must be separated by single spaces.

        A match spans word offsets ``start`` to ``stop`` (exclusive) of its document and contains ``gaps`` extra
        words: 0 for an exact match and at most ``max_gaps``. Only the shortest match per start is returned.
        """
        phrases = stage_as_parquet(
            phrases.select("phrase").filter("phrase != ''").distinct()
        )
        total_bytes = phrases.selectExpr(
            "coalesce(sum(octet_length(phrase)), 1)"
        ).first()[0]
        n_blocks = math.ceil(total_bytes / block_bytes)
        blocks = (
            phrases.filter(f"pmod(xxhash64(phrase), {n_blocks}) = {block_id}")
            for block_id in range(n_blocks)
        )
        return reduce(
            DataFrame.union,
            [stage_as_parquet(self._search_block(block, max_gaps)) for block in blocks],
        )

    def _search_block(self, phrases: DataFrame, max_gaps: int) -> DataFrame:
        phrases_bc = phrases.sparkSession.sparkContext.broadcast(
            tuple(_Phrases.parse(phrases.toArrow()["phrase"]))
        )

        def search_segment(rows: pa.Table) -> pa.Table:
            return _Segment(rows, _Phrases(*phrases_bc.value)).matches(max_gaps)

        query_terms = phrases.selectExpr(
            "explode(array_append(split(phrase, ' '), NULL)) AS wanted"
        ).distinct()
        pruned_index = self.rows.join(
            F.broadcast(query_terms), F.expr("term <=> wanted"), "left_semi"
        )
        return pruned_index.groupBy("segment").applyInArrow(
            search_segment, _MATCHES_SCHEMA
        )


def _build_segment_rows(segment_id: int, docs: pa.RecordBatch) -> pa.Table:
    words = Words.split(docs["text"], ALPHANUMERICS)
    positions_by_term = np.sort(
        words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
    ).astype(np.int32)
    postings = {
        "term": words.vocabulary,
        "positions": as_list_array(positions_by_term, np.bincount(words.ids)),
    }
    doc_spans = {
        "first": words.text_bounds[:-1].astype(np.int32),
        "n_words": words.per_text.astype(np.int32),
    }
    tables = pa.table(postings), pa.table(
        {name: docs[name] for name in ROW_KEY} | doc_spans
    )
    rows = pa.concat_tables(tables, promote_options="default")
    return rows.add_column(0, "segment", [np.full(len(rows), segment_id)])


class _Phrases(NamedTuple):
    """Dictionary-encoded phrases. ``terms`` has one row of ``vocabulary`` indices per phrase, right-padded with -1."""

    texts: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray

    @classmethod
    def parse(cls, phrases: pa.ChunkedArray) -> _Phrases:
        texts = phrases.combine_chunks()
        tokens = pc.split_pattern(texts, " ")
        encoded = tokens.flatten().dictionary_encode()
        lengths = tokens.value_lengths().to_numpy()
        terms = np.full((len(texts), lengths.max(initial=1)), -1, np.int32)
        terms[np.arange(terms.shape[1]) < lengths[:, None]] = encoded.indices.to_numpy()
        return cls(texts, encoded.dictionary, terms)


class _Segment:
    """One segment's postings for a block of phrases, stored as a sorted array of packed (term, position) keys."""

    def __init__(self, rows: pa.Table, phrases: _Phrases):
        self._phrases = phrases
        self._docs = rows.select([*ROW_KEY, "first", "n_words"]).filter(
            pc.is_null(rows["term"])
        )
        self._docs = self._docs.filter(pc.greater(self._docs["n_words"], 0)).sort_by(
            "first"
        )
        terms = (
            pc.index_in(rows["term"], phrases.vocabulary)
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        lengths = pc.list_value_length(rows["positions"]).fill_null(0).to_numpy()
        postings = (
            np.repeat(terms << 32, lengths)
            | pc.list_flatten(rows["positions"]).to_numpy()
        )
        self._postings = np.append(np.sort(postings), np.iinfo(np.int64).max)
        self._list_bounds = np.searchsorted(
            self._postings, np.arange(len(phrases.vocabulary) + 1) << 32
        )

    def matches(self, max_gaps: int) -> pa.Table:
        terms = self._phrases.terms
        list_lengths = np.append(
            np.diff(self._list_bounds), len(self._postings)
        ).astype(np.int32)[terms]
        n_candidates = list_lengths.min(axis=1) * np.int64(max_gaps + 1)
        phrase_ids = np.flatnonzero(n_candidates)
        batches = np.split(
            phrase_ids,
            np.flatnonzero(
                np.diff(n_candidates[phrase_ids].cumsum() // _CANDIDATES_PER_BATCH)
            )
            + 1,
        )
        candidate_batches = (
            self._intersect(batch, list_lengths[batch].argsort(axis=1), max_gaps)
            for batch in batches
        )
        return pa.concat_tables(
            self._confirm(*candidates, max_gaps) for candidates in candidate_batches
        )

    def _intersect(
        self, phrase_ids: np.ndarray, term_order: np.ndarray, max_gaps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect offset-adjusted posting lists, rarest term first, and return candidate phrase IDs and starts."""
        terms = np.take_along_axis(self._phrases.terms[phrase_ids], term_order, axis=1)
        list_starts = self._list_bounds[terms[:, 0]]
        lengths = np.diff(self._list_bounds)[terms[:, 0]]
        rows = np.repeat(np.arange(len(phrase_ids)), lengths * (max_gaps + 1))
        positions = self._postings[concat_ranges(list_starts, lengths)] & 0xFFFFFFFF
        starts = (positions[:, None] - np.arange(max_gaps + 1)).ravel() - term_order[
            rows, 0
        ]
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for rank in range(1, terms.shape[1]):
            term = terms[rows, rank]
            expected = starts + term_order[rows, rank]
            is_candidate = (term < 0) | (
                self._next(term, expected) <= expected + max_gaps
            )
            rows = rows[is_candidate]
            starts = starts[is_candidate]
        unique_keys = np.unique(phrase_ids[rows] << 32 | starts)
        return unique_keys >> 32, unique_keys & 0xFFFFFFFF

    def _confirm(
        self, phrase_ids: np.ndarray, starts: np.ndarray, max_gaps: int
    ) -> pa.Table:
        """Return the candidates whose terms occur in order, within ``max_gaps`` and inside a single document."""
        terms = self._phrases.terms[phrase_ids]
        stops = starts
        for term in terms.T:
            stops = np.where(term < 0, stops, self._next(term, stops) + 1)
        gaps = stops - starts - (terms >= 0).sum(axis=1)
        doc_indices = (
            np.searchsorted(self._docs["first"].to_numpy(), starts, "right") - 1
        )
        doc_starts, n_words = (
            self._docs[name].to_numpy()[doc_indices] for name in ("first", "n_words")
        )
        is_match = (
            (self._next(terms[:, 0], starts) == starts)
            & (gaps <= max_gaps)
            & (stops <= doc_starts + n_words)
        )

        columns = {
            name: self._docs[name].take(doc_indices[is_match]) for name in ROW_KEY
        }
        columns["phrase"] = self._phrases.texts.take(phrase_ids[is_match])
        spans = {"start": starts - doc_starts, "stop": stops - doc_starts, "gaps": gaps}
        return pa.table(
            columns
            | {
                name: values[is_match].astype(np.int32)
                for name, values in spans.items()
            }
        )

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or an out-of-range sentinel if none."""
        keys = np.maximum(terms, 0).astype(np.int64) << 32
        return np.minimum(
            self._postings[np.searchsorted(self._postings, keys + positions)] - keys,
            2**31,
        )
