"""A Bloom filter for pre-filtering a large table to reduce the shuffle in a selective join or aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_columns, quote_identifier
from walletlens.sources.scratch import checkpoint

FILTER_WORDS_SETTING = "spark.walletlens.keyFilterWords"
DEFAULT_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


class KeyBloomFilter:
    """A fixed-size blocked Bloom filter over a table's keys. Each key sets four bits in one 64-bit word.

    The broadcast never exceeds ``spark.walletlens.keyFilterWords`` rows. The false positive rate is low
    up to about eight keys per word and rises beyond that. There are no false negatives.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        num_words = int(
            table.sparkSession.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS))
        )
        key_hash = f"xxhash64({', '.join(map(quote_identifier, keys))})"
        bit_masks = [
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        ]
        self._bits = " | ".join(bit_masks)
        self._word = f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})"
        words_df = table.groupBy(F.expr(f"{self._word} AS _word")).agg(
            F.expr(f"bit_or({self._bits}) AS _bits")
        )
        self._words = F.broadcast(checkpoint(words_df))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Key types must match the filter's."""
        joined_df = df.join(self._words, F.expr(f"{self._word} = _word"), "left")
        might_match = F.expr(f"(({self._bits}) & ~coalesce(_bits, 0L)) = 0")
        return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
            ~might_match
        ).drop("_word", "_bits")

    def possible(self, df: DataFrame) -> DataFrame:
        return self.split(df)[0]

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain each row's key."""
        joined_df = df.join(self._words, F.expr(f"{self._word} = _word"), "left")
        return joined_df.withColumn(
            flag_col, F.expr(f"(({self._bits}) & ~coalesce(_bits, 0L)) = 0")
        ).drop("_word", "_bits")


def build_duplicate_key_filter(table: DataFrame, key: str) -> KeyBloomFilter:
    """Build a Bloom filter that matches null and every duplicate value in a bigint column.

    Only keys are shuffled, as one bitmap per 64 consecutive values. Keys that occur an even number of
    times cancel out in the bitmap's XOR. If one extra row per such key does not account for the bitmap's
    row count, some key occurs at least three times, and all keys in that bitmap are added to the filter.
    """
    quoted_key = quote_identifier(key)
    bit_mask = f"shiftleft(1L, int({quoted_key} & 63))"
    bitmaps_df = table.groupBy(F.expr(f"shiftright({quoted_key}, 6) AS run")).agg(
        *as_columns(
            {
                "seen": f"bit_or({bit_mask})",
                "even": f"bit_or({bit_mask}) ^ bit_xor({bit_mask})",
                "row_count": "count(*)",
            }
        )
    )
    candidate_mask = "if(run IS NULL, 1L, if(row_count = bit_count(seen) + bit_count(even), even, seen))"
    candidates_df = bitmaps_df.selectExpr(
        "run", f"{candidate_mask} AS suspects"
    ).filter("suspects != 0")
    bit_positions_df = candidates_df.selectExpr(
        "run", "explode(filter(sequence(0, 63), n -> getbit(suspects, n) = 1)) AS place"
    )
    return KeyBloomFilter(
        bit_positions_df.selectExpr(f"shiftleft(run, 6) | place AS {quoted_key}"), [key]
    )
