"""Byte-level BPE over text columns: encoding, decoding, and re-encoding after appends and edits.

Texts are pre-tokenized into pieces by a regex, and each piece is encoded from its last-token table (see
``last_tokens``). Token ids match tiktoken without special tokens. Null texts and null id lists are
treated as empty. Rows are processed independently, with no shuffle.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from walletlens.errors import InputError
from walletlens.llm.last_tokens import LastTokenTableBuilder, Vocabulary
from walletlens.llm.text import as_list_array, iter_chunks, sanitize_text

# The GPT-2 pre-tokenization pattern: contractions, then letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDITABLE_SCHEMA = (
    "text string, token_ids array<int>, last_tokens array<int>, piece_starts array<int>"
)

# The pattern has no lookbehind and limited lookahead, so an edit affects at most this many preceding pieces.
_EDIT_LOOKBACK_PIECES = 2
_REMEMBERED_PIECES = 500_000
_LONGEST_REMEMBERED = 48
_ROWS_PER_BATCH = 256


class ByteBpe:
    """A tokenizer that operates on Spark columns and broadcasts its vocabulary once."""

    def __init__(self, spark: SparkSession, tokens: list[bytes]):
        self._vocabulary = spark.sparkContext.broadcast(tuple(Vocabulary.of(tokens)))

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> ByteBpe:
        """Load a tokenizer from a local file with a Base64-encoded token and its rank on each line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        if set(tokens_by_rank) != set(range(len(tokens_by_rank))):
            raise InputError(
                f"The ranks in {path} do not count up from 0 without gaps."
            )
        return cls(spark, [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        vocabulary = self._vocabulary

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(Vocabulary(*vocabulary.value))
            for texts in batches:
                yield pa.concat_arrays(
                    [encoder.encode(texts[chunk]) for chunk in iter_chunks(texts)]
                )

        return F.arrow_udf(encode, "array<int>")(sanitize_text(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id fails the job."""
        vocabulary = self._vocabulary

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(vocabulary.value[0])
            return (_decode(ids, tokens) for ids in batches)

        return F.arrow_udf(decode, "binary")(token_ids)

    def checksums(self, token_ids: Column | str, with_ids: bool = False) -> Column:
        """Return a struct of ``n_tokens`` and SHA-256 digests of the ids (little-endian uint32) and the decoded bytes.

        When applied directly to ``encode``, this runs in the same Python worker and sends the ids back
        to Spark only if ``with_ids`` is set.
        """
        vocabulary = self._vocabulary
        schema = (
            "n_tokens long, ids_sha256 string, decoded_sha256 string"
            + ", token_ids array<int>" * with_ids
        )

        def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(vocabulary.value[0])
            for batch in batches:
                ids = _fill_null_lists(batch)
                decoded = (
                    _decode(ids.slice(offset, _ROWS_PER_BATCH), tokens)
                    for offset in range(0, len(ids), _ROWS_PER_BATCH)
                )
                columns = {
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids_sha256": [
                        _sha256(row.values.to_numpy().astype("<u4")) for row in ids
                    ],
                    "decoded_sha256": [
                        _sha256(text) for texts in decoded for text in texts.to_pylist()
                    ],
                }
                yield pa.record_batch(
                    columns | ({"token_ids": ids} if with_ids else {})
                ).to_struct_array()

        return F.arrow_udf(summarize, schema)(token_ids)

    def editable(self, text: Column | str) -> Column:
        """Return a struct of the text, its ``token_ids``, the last token of each byte prefix and the piece offsets."""
        return self.append(F.lit(None).cast(f"struct<{EDITABLE_SCHEMA}>"), text)

    def append(self, editable: Column, suffix: Column | str) -> Column:
        """Append ``suffix`` to an ``editable`` struct and update its encoding."""
        return self.edit(editable, F.length(editable["text"]), F.lit(0), suffix)

    def edit(
        self, editable: Column, start: Column, length: Column, replacement: Column | str
    ) -> Column:
        """Replace ``length`` characters at offset ``start`` in an ``editable`` struct.

        Only the pieces around the edit are re-encoded. Nulls are treated as empty or 0, and an
        out-of-range edit is clamped to the text bounds.
        """
        vocabulary = self._vocabulary

        def edit(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            encoder = _Encoder(Vocabulary(*vocabulary.value))
            for columns in batches:
                rows = (
                    encoder.edit(*(value.as_py() for value in row))
                    for row in zip(*columns, strict=True)
                )
                yield pa.concat_arrays(
                    [pa.array([row], columns[0].type) for row in rows]
                )

        offsets = (F.greatest(offset, F.lit(0)) for offset in (start, length))
        return F.arrow_udf(edit, EDITABLE_SCHEMA)(
            editable, *offsets, sanitize_text(replacement)
        )


class _Encoder(dict):
    """A per-task encoder that also acts as a bounded cache from recent pieces to their packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._last_tokens = LastTokenTableBuilder(vocabulary)
        self._pattern = regex.compile(SPLIT_PATTERN)

    def __missing__(self, piece: str) -> bytes:
        packed_ids = self._last_tokens.encoding(
            self._last_tokens.table(piece.encode())
        ).tobytes()
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= _LONGEST_REMEMBERED:
            self[piece] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.Array:
        packed_ids = [
            b"".join(map(self.__getitem__, self._pattern.findall(text)))
            for text in texts.to_pylist()
        ]
        return as_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32),
            [len(ids) // 4 for ids in packed_ids],
        )

    def edit(
        self, old_state: dict | None, start: int, length: int, replacement: str
    ) -> dict:
        old_state = old_state or {"text": "", "last_tokens": [], "piece_starts": []}
        prefix = old_state["text"][:start].encode()
        suffix = old_state["text"][start + length :].encode()
        utf8 = prefix + replacement.encode() + suffix
        shift = len(utf8) - len(old_state["last_tokens"])
        suffix_starts = {
            piece_start + shift
            for piece_start in old_state["piece_starts"]
            if piece_start + shift >= len(utf8) - len(suffix)
        }

        reused_count = max(
            bisect_right(old_state["piece_starts"], len(prefix))
            - 1
            - _EDIT_LOOKBACK_PIECES,
            0,
        )
        starts = old_state["piece_starts"][:reused_count]
        table = old_state["last_tokens"][
            : old_state["piece_starts"][reused_count] if reused_count else 0
        ]
        for match in self._pattern.finditer(utf8[len(table) :].decode()):
            piece_start, piece = len(table), match[0].encode()
            if piece_start in suffix_starts:
                starts += sorted(
                    offset for offset in suffix_starts if offset >= piece_start
                )
                table += old_state["last_tokens"][piece_start - shift :]
                break
            # Entries before the edit remain valid up to the end of the old piece with the same start offset.
            old_start, old_stop = [
                *old_state["piece_starts"][len(starts) : len(starts) + 2],
                len(prefix),
                len(prefix),
            ][:2]
            reusable_stop = (
                min(old_stop, len(prefix), piece_start + len(piece))
                if old_start == piece_start
                else 0
            )
            starts.append(piece_start)
            table += self._last_tokens.table(
                piece, old_state["last_tokens"][piece_start:reusable_stop]
            )
        ids = self._last_tokens.encoding(table).tolist()
        return {
            "text": utf8.decode(),
            "token_ids": ids,
            "last_tokens": table,
            "piece_starts": starts,
        }


def _fill_null_lists(ids: pa.ListArray) -> pa.ListArray:
    return as_list_array(ids.flatten(), ids.value_lengths().fill_null(0).to_numpy())


def _decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    return pc.binary_join(
        as_list_array(
            tokens.take(ids.flatten()), ids.value_lengths().fill_null(0).to_numpy()
        ),
        b"",
    )


def _sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()
