"""Test BPE prefix tables against tiktoken, and incremental edits against full re-encoding."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import SYLLABLES, TextGenerator, make_edge_case_rows, documents
from walletlens.errors import InputError
from walletlens.llm.byte_bpe import SPLIT_PATTERN
from walletlens.llm.last_tokens import LastTokenTableBuilder, Vocabulary
from walletlens.llm.queries import RANK_FILE, load_multilingual_tokenizer

BYTES = [bytes([value]) for value in range(256)]
FRAGMENTS = [
    "'",
    "l",
    "ll",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "the",
    "é",
    "漢",
    "1",
    "00",
    "!",
    "..",
    " ",
    "\x1c",
    "🙂",
]


@pytest.fixture(scope="module")
def tokens() -> list[bytes]:
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines]


@pytest.fixture(scope="module")
def library(tokens) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_last_token_table_encodes_every_prefix(tokens, library):
    builder = LastTokenTableBuilder(Vocabulary.of(tokens))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.sampled_from(tokens) | st.sampled_from([b"a", b"aa", b".", b"0", b"ha"]),
            max_size=12,
        )
    )
    def check_prefixes(parts):
        piece = b"".join(parts)
        table = builder.table(piece)
        for end in range(1, len(piece) + 1):
            assert builder.encoding(
                table[:end]
            ).tolist() == library._encode_single_piece(piece[:end])

    check_prefixes()


def test_token_ids_match_tiktoken_and_round_trip(spark, library):
    texts = [TextGenerator(1, language).text(20) for language in SYLLABLES] + [
        "<|endoftext|> isn't special"
    ]
    texts += [
        "".join(f"a{chr(code)} {chr(code)}1" for code in range(0x800)),
        "".join(FRAGMENTS),
    ]
    tokenizer = load_multilingual_tokenizer(spark)
    encoded_df = documents(
        spark, [*enumerate(texts), *make_edge_case_rows()]
    ).withColumn("ids", tokenizer.encode("text"))
    rows = encoded_df.select(
        "text", "ids", tokenizer.decode("ids"), tokenizer.checksums("ids")
    ).collect()
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    for text, ids, decoded, checksums in rows:
        assert ids == library.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded)
        )
        assert checksums == (len(ids), *digests)


def test_edits_and_appends_match_full_reencoding(spark, library):
    rng = random.Random(1)

    def generate_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    rows = [
        (generate_text(14), rng.randint(0, 16), rng.randint(0, 3), generate_text(2))
        for _ in range(4_000)
    ]
    rows += [(None, None, None, None), ("abc", -1, 99, "x")]
    edits_df = documents(spark, rows, "text string, at int, length int, new string")
    tokenizer = load_multilingual_tokenizer(spark)
    state = tokenizer.editable("text")
    edit_cols = tokenizer.edit(
        state, F.col("at"), F.col("length"), "new"
    ), tokenizer.append(state, "new")
    for old, pos, length, new, edited, appended in edits_df.select(
        "text", "at", "length", "new", *edit_cols
    ).collect():
        old = old or ""
        pos = max(pos or 0, 0)
        length = length or 0
        new = new or ""
        for result, expected in [
            (edited, old[:pos] + new + old[pos + length :]),
            (appended, old + new),
        ]:
            assert (result.text, result.token_ids) == (
                expected,
                library.encode_ordinary(expected),
            )
            assert len(result.last_tokens) == len(expected.encode())


def test_edit_does_not_recompute_distant_entries(spark):
    tokenizer = load_multilingual_tokenizer(spark)
    state = tokenizer.editable(F.lit("many small words " * 20))
    # Corrupt two entries on purpose: a full re-encoding would overwrite them.
    corrupted = F.transform(
        state["last_tokens"],
        lambda token, i: F.when(i.isin(0, 335), 7).otherwise(token),
    )
    edited = tokenizer.edit(
        state.withField("last_tokens", corrupted), F.lit(170), F.lit(4), F.lit("some")
    )
    table = spark.range(1).select(edited).first()[0].last_tokens
    assert table[0] == table[335] == 7


def test_handles_null_ids_and_empty_input(spark):
    tokenizer = load_multilingual_tokenizer(spark)
    null_ids = F.lit(None).cast("array<int>")
    row = (
        spark.range(1)
        .select(tokenizer.decode(null_ids), tokenizer.checksums(null_ids)["n_tokens"])
        .first()
    )
    assert row == (b"", 0)
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_rejects_vocabulary_with_unreachable_tokens_or_missing_bytes():
    with pytest.raises(InputError, match="no merge"):
        Vocabulary.of([*BYTES, b"abc"])
    with pytest.raises(InputError, match="256 bytes"):
        Vocabulary.of(BYTES[1:])
