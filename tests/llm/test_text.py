"""Tests for word splitting against `str.split` and for the Arrow batch size limit."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from walletlens.llm.text import (
    BATCH_BYTES,
    NON_WHITESPACE,
    Words,
    limit_arrow_batch_size,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \n\tabé🙂"), min_size=1))
def test_words_and_byte_offsets_match_str_split(texts):
    words = Words.split(pa.array(texts), NON_WHITESPACE)
    spans = zip(words.text_numbers(), words.starts, words.stops, strict=True)
    expected = [word for text in texts for word in text.split()]
    assert words.vocabulary.take(words.ids).to_pylist() == expected
    assert [
        texts[text_index].encode()[start:stop].decode()
        for text_index, start, stop in spans
    ] == expected


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    limit_arrow_batch_size(spark)
    df = spark.range(200, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    udf_batch_sizes = df.select(F.arrow_udf(get_batch_bytes, "long")("text"))
    map_batch_sizes = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    assert max(udf_batch_sizes.union(map_batch_sizes).collect())[0] < 1.1 * BATCH_BYTES
