"""Byte-pair encoding using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*, meaning that
encoding the pair's bytes in isolation yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Each byte prefix therefore has exactly one valid last token: the
suffix that is compatible with the last token of the preceding bytes. The last-token table holds the
encoding of every prefix, and appending bytes never changes an existing entry.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from typing import NamedTuple

from walletlens.errors import InputError

_NO_TOKEN = 2**30 - 1
_PAIR_CACHE_SIZE = 300_000


class Vocabulary(NamedTuple):
    """A BPE vocabulary: ``tokens`` in rank order, with each one's merge pair in ``parts`` (None for a single byte)."""

    tokens: Sequence[bytes]
    parts: list[tuple[int, int] | None]
    ranks: dict[bytes, int]

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> Vocabulary:
        known_ranks = {
            token: rank for rank, token in enumerate(tokens) if len(token) == 1
        }
        if len(known_ranks) < 256:
            raise InputError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        vocabulary = cls(
            tokens,
            [None] * len(tokens),
            {token: rank for rank, token in enumerate(tokens)},
        )
        for rank, token in enumerate(tokens):
            if len(token) > 1:
                splits = (
                    (known_ranks.get(token[:pos]), known_ranks.get(token[pos:]))
                    for pos in range(1, len(token))
                )
                merges = (
                    pair
                    for pair in splits
                    if None not in pair and vocabulary.stay_apart(*pair, until=rank)
                )
                vocabulary.parts[rank], known_ranks[token] = next(merges, None), rank
                if vocabulary.parts[rank] is None:
                    raise InputError(
                        f"The token {token!r} is no merge of two tokens of lower rank."
                    )
        return vocabulary

    def stay_apart(self, left: int, right: int, until: int = _NO_TOKEN) -> bool:
        """Return whether two tokens are compatible.

        Undo their merges in reverse order and check that no merge across their boundary would apply first.
        """
        tokens, parts, ranks = self
        while ranks.get(tokens[left] + tokens[right], _NO_TOKEN) >= until:
            if parts[left] and (left > right or not parts[right]):
                until, left = left, parts[left][1]
            elif parts[right]:
                # Merges of equal rank apply left to right, so the one across the boundary takes priority.
                until, right = right + 1, parts[right][0]
            else:
                return True
        return False


class LastTokenTableBuilder:
    """Builds last-token tables, using a bounded cache of pair compatibility checks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._apart: dict[int, bool] = {}

    def table(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of each prefix of ``piece``, resuming from the entries in ``prefix_table``.

        Suffixes are tried from shortest to longest. If no proper suffix is valid, the whole prefix is a token.
        """
        table = list(prefix_table)
        ranks = self._vocabulary.ranks
        pair_cache = self._apart
        for end in range(len(table) + 1, len(piece) + 1):
            for start in range(end - 1, 0, -1):
                if (token := ranks.get(piece[start:end])) is not None:
                    is_valid = pair_cache.get(table[start - 1] * _NO_TOKEN + token)
                    if is_valid or (
                        is_valid is None and self._test_pair(table[start - 1], token)
                    ):
                        break
            else:
                token = ranks[piece[:end]]
            table.append(token)
        return table

    def encoding(self, table: Sequence[int]) -> array:
        """Recover the token ids by backtracking from the end of a last-token table."""
        token_ids = []
        end = len(table)
        tokens = self._vocabulary.tokens
        while end:
            token_ids.append(token := table[end - 1])
            end -= len(tokens[token])
        return array("i", token_ids[::-1])

    def _test_pair(self, left: int, right: int) -> bool:
        if len(self._apart) >= _PAIR_CACHE_SIZE:
            self._apart.clear()
        self._apart[left * _NO_TOKEN + right] = is_valid = self._vocabulary.stay_apart(
            left, right
        )
        return is_valid
