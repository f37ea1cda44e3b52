"""Test the positional index and the overlap report against brute-force scans of every document."""

from __future__ import annotations

import random
import re

from tests.llm.corpus import TextGenerator, make_edge_case_rows, documents, sort_rows
from walletlens.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from walletlens.llm.positional_index import PositionalIndex
from walletlens.session import create_small_dataframe

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def reference_overlap(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[int]]:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items if item_id is not None
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            matched_positions.update(range(i, i + ngram_size))
            matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    generator = TextGenerator(1, "bb")
    long_item = generator.words(30)
    suffix = generator.words(10)
    items = [
        (1, " ".join(long_item)),
        (1, " ".join(long_item)),
        (2, " ".join(long_item[15:] + suffix)),
        (3, "Two words!"),
    ]
    items += [
        (4, "la " * 12),
        (5, None),
        (6, "?!"),
        (None, "word"),
        (7, "a b c d e f g h i j"),
    ]
    texts = [
        f"{generator.line(20)} {' '.join(long_item)} {generator.line(20)}",
        "--".join(long_item[2:12]).replace("e", "E"),
        " ".join(long_item[:9]),
        " ".join(long_item[9:18]),
        f"{' '.join(suffix)}\n{generator.line(5)} {' '.join(suffix)}",
        "la " * 500,
        "a b c d EXTRA e f g h i j",
        *(generator.text(10) for _ in range(30)),
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9009, texts[0]),
        (None, texts[1]),
    ], items


def test_overlap_matches_brute_force(spark):
    rows, items = make_contaminated_corpus()
    index = PositionalIndex.build(documents(spark, rows), segment_bytes=2_000)
    result = compute_benchmark_overlap(
        index, documents(spark, items, ITEMS_SCHEMA)
    ).collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in result]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_overlap(text, items)) for doc_id, text in rows
    )
    assert all(row.contaminated == (row.n_hit > 0) for row in result)
    assert [(row.doc_id, row.near_item_ids) for row in result if row.near_item_ids] == [
        (6, [7])
    ]


def test_drops_only_contaminated_rows(spark):
    rows, items = make_contaminated_corpus()
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, documents(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs.columns
    expected = [row for row in rows if not reference_overlap(row[1], items)[1]]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_multi_block_proximity_search_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [rng.choices("abcde", k=rng.randrange(30)) for _ in range(60)]
    phrases = {" ".join(rng.choices("abcdef", k=rng.randint(1, 6))) for _ in range(40)}

    def find_shortest_match_end(
        words: list[str], start: int, terms: list[str]
    ) -> int | None:
        pattern = ".*?".join(terms)
        match = re.match(pattern, "".join(words[start : start + len(terms) + 2]))
        return match and start + match.end()

    expected = [
        (doc_id, phrase, start, stop, stop - start - len(phrase.split()))
        for doc_id, words in enumerate(texts)
        for phrase in phrases
        for start in range(len(words))
        if (stop := find_shortest_match_end(words, start, phrase.split()))
    ]
    index = PositionalIndex.build(documents(spark, enumerate(map(" ".join, texts))))
    matches_df = index.search(
        create_small_dataframe(spark, zip(phrases), "phrase string"),
        max_gaps=2,
        block_bytes=100,
    )
    assert sort_rows(matches_df.drop("text_hash").collect()) == sort_rows(expected)


def test_empty_inputs_produce_no_matches(spark):
    rows, items = make_contaminated_corpus()
    empty_index = PositionalIndex.build(documents(spark, []))
    assert (
        compute_benchmark_overlap(
            empty_index, documents(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    unmatched_df = compute_benchmark_overlap(
        PositionalIndex.build(documents(spark, rows[:3])),
        documents(spark, [], ITEMS_SCHEMA),
    )
    assert [row.n_hit for row in unmatched_df.collect()] == [0, 0, 0]
