"""Synthetic text and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.session import create_small_dataframe

SYLLABLES = {
    "aa": "ka ti mo ru sen la po ne vi do ha ji".split(),
    "bb": "sch ung ber ich tz ein ver ö ach ge pf ü".split(),
    "cc": "eau oi ment é que ch aux re ç tion è ou".split(),
    "dd": "да не ст ро ви ка по ль ши мо те жу".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = "row text_hash fingerprint root label score words spans found kept lost _bits start tokens".split()


class TextGenerator:
    """Generate random text from a language's syllables."""

    def __init__(self, seed: int, language: str = "aa"):
        self.random = random.Random(seed)
        self._syllables = SYLLABLES[language]

    def words(self, n_words: int) -> list[str]:
        return [
            "".join(self.random.choices(self._syllables, k=self.random.randint(1, 4)))
            for _ in range(n_words)
        ]

    def line(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def text(self, n_lines: int, words_per_line: int = 15) -> str:
        return "\n".join(self.line(words_per_line) + "." for _ in range(n_lines))

    def edited(self, line: str, n_edits: int) -> str:
        words = line.split(" ")
        for position in self.random.sample(range(len(words)), n_edits):
            words[position] += f"x{self.random.randrange(10**6)}"
        return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering nulls, empty and very long texts, special characters, duplicate rows and duplicate ids."""
    generator = TextGenerator(seed=99)
    duplicate_text = generator.text(3)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (9004, "Word"),
        (9005, "two WORDS"),
        (9006, "Ünï cöde 漢字 🙂 İ ß \x00 \x1c é a_b-c 12,5"),
        (9007, generator.text(3_000)),
        (9008, "y" * 20_000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9009, generator.text(4)),
        (None, generator.text(4)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    return create_small_dataframe(spark, rows, schema).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return components
