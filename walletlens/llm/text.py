"""Tokenize Arrow batches of text into words, lines and shingles without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks process about this much text at a time, which bounds array sizes regardless of the batch size.
CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 16
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
_SPACE, _LINE_FEED = b" \n"

# An alphabet is a translation table that maps delimiter bytes to a space and word bytes to their normalised form.
_BYTES = [bytes([value]) for value in range(256)]
NON_WHITESPACE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
ALPHANUMERICS = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
LETTERS = b"".join(
    byte.lower() if byte.isalpha() or not byte.isascii() else b" " for byte in _BYTES
)

# Composite key that identifies each distinct document row, even when ids are null or duplicated.
ROW_KEY = ("doc_id", "text_hash")


def sanitize_text(column: Column | str) -> Column:
    """Return the text as non-null, valid UTF-8, which every operator expects."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *columns
    )


def join_on_row_key(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``ROW_KEY`` using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in ROW_KEY}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    chunk_starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // chunk_bytes, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    By default a batch of documents takes tens of megabytes, and several copies are held off-heap.
    The limit is read at execution time, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply ``func`` to a text column in chunks as an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(column))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed sequentially across the whole batch.

    ``ids`` index into ``vocabulary``. ``starts`` and ``stops`` are byte offsets within each word's own
    text. ``text_bounds`` and ``line_bounds`` hold the index of the first word of each text and of each
    line that contains a word, followed by the total word count.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_bounds: np.ndarray
    line_bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, alphabet: bytes) -> Words:
        joined = b"\n".join([b"", *texts.cast(pa.binary()).to_pylist(), b""])
        translated = np.frombuffer(joined.translate(alphabet), np.uint8)
        in_word = translated != _SPACE
        starts, stops = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )

        buffers = pa.py_buffer(
            lengths_to_offsets(stops - starts).astype(np.int32)
        ), pa.py_buffer(translated[in_word])
        encoded = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        text_bounds = np.searchsorted(starts, text_starts)
        line_feeds = np.flatnonzero(np.frombuffer(joined, np.uint8) == _LINE_FEED)
        line_bounds = np.unique(np.searchsorted(starts, line_feeds))
        base_offsets = np.repeat(text_starts[:-1], np.diff(text_bounds))
        ids = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary,
            ids,
            starts - base_offsets,
            stops - base_offsets,
            text_bounds,
            line_bounds,
        )

    @classmethod
    def split_folded(cls, texts: pa.Array, alphabet: bytes) -> Words:
        """Like ``split``, but apply Unicode lowercasing and treat non-ASCII punctuation as delimiters."""
        return cls.split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
            ),
            alphabet,
        )

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.text_bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word id and occurrence count of each distinct word in each text."""
        pairs, counts = np.unique(
            self.text_numbers() << 32 | self.ids, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def shingles(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the ``length``-word shingle at each word. Shingles can cross text boundaries."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self.ids]
        hashes = word_hashes.copy()
        for offset in range(1, length):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes[:-offset] += word_hashes[offset:]
        return splitmix64_finalize(hashes)
