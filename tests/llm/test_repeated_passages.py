"""Tests that substring deduplication removes repeated passages and preserves all other text."""

from __future__ import annotations

import cProfile
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    TextGenerator,
    make_edge_case_rows,
    reference_components,
    documents,
    sort_rows,
)
from walletlens.llm.alignment import find_copied_passages
from walletlens.llm.paragraphs import PassageSettings, extract_paragraphs, tune_bands
from walletlens.llm.repeated_passages import remove_repeated_passages


def jaccard(left: str, right: str) -> float:
    left_shingles, right_shingles = (
        {*zip(*(text.split()[offset:] for offset in range(5)))}
        for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def extract_paragraph_rows(texts: list[str]) -> list[dict]:
    doc_ids = list(range(len(texts)))
    docs = pa.record_batch({"doc_id": doc_ids, "text_hash": doc_ids, "text": texts})
    return extract_paragraphs(docs, PassageSettings()).to_pylist()


def wrap_words(words: list[str], width: int) -> str:
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def misspell_words(words: list[str], *positions: int) -> list[str]:
    """Simulate typos by appending "x" to the words at the given positions."""
    return [
        f"{word}x" if position in positions else word
        for position, word in enumerate(words)
    ]


def profile_alignment(text: str, source: str) -> tuple[set[str], int]:
    """Return the passages in `text` copied from `source` and the number of function calls made to find them."""
    pair = pa.record_batch(
        {"doc_id": [1], "text_hash": [1], "text": [text], "source": [source]}
    )
    spans = find_copied_passages(pair, PassageSettings()).to_pylist()
    with cProfile.Profile() as profile:
        find_copied_passages(pair, PassageSettings())
    return {text[span["start"] : span["stop"]] for span in spans}, sum(
        entry.callcount for entry in profile.getstats()
    )


def test_lsh_bands_meet_target_recall_at_similarity_threshold():
    assert tune_bands(0.8, 0.99, 64) == (12, 5)
    generator = TextGenerator(1)
    originals = [generator.words(94) for _ in range(1_000)]
    pairs = [
        (" ".join(words), " ".join([*words[:84], *(f"{word}x" for word in words[84:])]))
        for words in originals
    ]
    assert {jaccard(*pair) for pair in pairs} == {0.8}
    bands = [
        set(row["bands"])
        for row in extract_paragraph_rows([text for pair in pairs for text in pair])
        if row["bands"]
    ]
    assert (
        sum(bool(left & right) for left, right in zip(bands[::2], bands[1::2])) >= 980
    )
    assert not any(left & right for left, right in zip(bands[1::2], bands[2::2]))


def test_fifty_word_overlap_always_produces_a_shared_paragraph_digest():
    generator = TextGenerator(2)
    for _ in range(200):
        passage = generator.line(50)
        texts = [
            f"{generator.line(generator.random.randrange(40))} {passage} {generator.line(n)}"
            for n in (0, 30)
        ]
        paragraphs = [
            row for row in extract_paragraph_rows(texts) if row["words"] >= 32
        ]
        left_digests, right_digests = (
            {row["digest"] for row in paragraphs if row["doc_id"] == doc_id}
            for doc_id in (0, 1)
        )
        assert left_digests & right_digests


def test_removes_later_duplicates_and_preserves_other_text(spark):
    generator = TextGenerator(3, "cc")
    paragraph = generator.line(120)
    passage = generator.line(70)
    multiline_passage = generator.text(12, 6)
    short_line = generator.line(12)
    prefix = generator.line(45)
    suffix = generator.line(45)
    repeated_line = generator.line(60)
    unchanged_rows = [
        (
            1,
            f"{short_line}\n{paragraph}\n{generator.line(20)} {passage} {generator.line(20)}\n{multiline_passage}",
        ),
        (2, f"{short_line}\n{generator.text(9)}\n"),
        (3, f"{repeated_line}\n{repeated_line}"),
        *make_edge_case_rows(),
    ]
    removal_cases = [
        (10, f"één\n{paragraph}\ntwee", "één\ntwee"),
        (10, f"één\n{paragraph}\ntwee", "één\ntwee"),
        (11, f"{generator.edited(paragraph, 1)}\nrest", "rest"),
        (12, paragraph.replace(" ", "\t"), ""),
        (None, f"first\n{paragraph}", "first"),
    ]
    embedded_duplicates = [
        (20, f"{prefix} {passage} {suffix}"),
        (21, f"title\n{multiline_passage}"),
    ]
    rows = [*unchanged_rows, *(row[:2] for row in removal_cases), *embedded_duplicates]
    result = remove_repeated_passages(documents(spark, rows)).collect()

    actual = [
        (row.doc_id, row.text, row.removed_chars)
        for row in result
        if row.doc_id not in (20, 21)
    ]
    expected = [(*row, 0) for row in unchanged_rows] + [
        (doc_id, remaining, len(text) - len(remaining))
        for doc_id, text, remaining in removal_cases
    ]
    assert sort_rows(actual) == sort_rows(expected)
    text_by_id = {row.doc_id: row.text for row in result}
    assert (
        text_by_id[20].startswith(prefix)
        and text_by_id[20].endswith(suffix)
        and len(text_by_id[20].split()) <= 90 + 36
    )
    assert text_by_id[21].startswith("title") and len(text_by_id[21].split()) <= 1 + 36


@pytest.mark.parametrize(
    "tile_words", [40_000, 600], ids=["whole buckets", "sliced buckets"]
)
def test_removals_match_brute_force_connected_components(spark, tile_words):
    generator = TextGenerator(4)
    base_line = generator.line(100)
    shared_suffix = generator.line(60)
    edit_chain = [generator.line(100)]
    for _ in range(8):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    lines = [
        generator.edited(base_line, n_edits)
        for n_edits in (1, 2, 3, 5)
        for _ in range(15)
    ] + edit_chain
    lines += [
        f"{generator.line(prefix_length)} {shared_suffix}"
        for prefix_length in range(1, 40)
    ]
    generator.random.shuffle(lines)
    similar_pairs = [
        pair
        for pair in combinations(range(len(lines)), 2)
        if jaccard(*(lines[i] for i in pair)) >= 0.8
    ]
    retained_ids = {
        min(component)
        for component in reference_components(range(len(lines)), similar_pairs).values()
    }

    settings = PassageSettings(
        recall=0.99999, max_hashes=128, passage_words=1_000, tile_words=tile_words
    )
    result = remove_repeated_passages(
        documents(spark, enumerate(lines)), settings
    ).collect()
    assert {row.doc_id: row.text for row in result} == {
        n: line * (n in retained_ids) for n, line in enumerate(lines)
    }
    assert 20 < len(retained_ids) < len(lines) - 30


def test_removes_near_duplicates_across_and_within_lines(spark):
    generator = TextGenerator(5)
    copy_generator = TextGenerator(5, "bb")
    source_generator = TextGenerator(5, "dd")
    edits = [
        (60, lambda words: misspell_words(words, 29), True),
        (49, lambda words: misspell_words(words, 24), True),
        (48, lambda words: misspell_words(words, 24), False),
        (60, lambda words: misspell_words(words, 19, 39), False),
        (60, lambda words: words[:29] + words[30:], True),
        (60, lambda words: [*words[:30], "new", *words[30:]], True),
        (40, lambda words: words[20:] + words[:20], True),
        (200, lambda words: misspell_words(words, 10, 30, 170, 190), True),
    ]
    texts, expected = [], []
    for width, separator in [(6, "\n"), (1_000, " ")]:
        for word_count, edit, is_near_duplicate in edits:
            passage, prefix, suffix = (
                generator.words(word_count),
                copy_generator.words(40),
                copy_generator.words(40),
            )
            assert (
                jaccard(" ".join(passage), " ".join(edit(passage))) >= 0.8
            ) == is_near_duplicate
            original = source_generator.words(45) + passage + source_generator.words(45)
            copy = prefix + edit(passage) + suffix
            texts += [
                wrap_words(original, width),
                separator.join(
                    wrap_words(part, width) for part in (prefix, edit(passage), suffix)
                ),
            ]
            expected += [original, prefix + suffix if is_near_duplicate else copy]
    for word_count, positions in [(60, [29]), (36, [1]), (120, [2, 30, 117])]:
        original = generator.words(word_count)
        texts += [
            wrap_words(original, 6),
            wrap_words(misspell_words(original, *positions), 6),
        ]
        expected += [original, []]
    original = generator.words(600)
    inserted_words = copy_generator.words(40)
    texts += [
        wrap_words(original, 10),
        wrap_words(original[:300] + inserted_words + original[300:], 10),
    ]
    expected += [original, inserted_words]

    result = remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.text.split() for row in result} == dict(enumerate(expected))


def test_removes_full_span_of_duplicate_passage(spark):
    generator = TextGenerator(6)
    copy_generator = TextGenerator(6, "bb")
    source_generator = TextGenerator(6, "dd")
    cases = []
    for width, is_quoted in [(7, False), (7, True), (1_000, False), (1_000, True)]:
        passage, prefix, suffix = (
            generator.words(70),
            copy_generator.words(40),
            copy_generator.words(40),
        )
        if is_quoted:
            # Every anchor first appears in an earlier document, in an excerpt too short to be removed.
            excerpt_docs = [
                source_generator.words(20) + passage[start : start + 20]
                for start in range(0, 60, 10)
            ]
            cases += [(words, width, words) for words in excerpt_docs]
        original = source_generator.words(45) + passage + source_generator.words(45)
        cases += [
            (original, 1_000, original),
            (prefix + passage + suffix, width, prefix + suffix),
            (passage, width, []),
        ]
    cases += [([*passage, "tail"], 7, ["tail"]), ([*passage, "tail"], 7, [])]

    texts = [wrap_words(words, width) for words, width, _ in cases]
    result = remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.text.split() for row in result} == {
        n: remaining for n, (*_, remaining) in enumerate(cases)
    }


def test_alignment_call_count_is_bounded_per_short_match():
    generator = TextGenerator(7)
    phrases = generator.words(3_000)
    passage = generator.line(60)
    text = " ".join(
        [*misspell_words(phrases, *range(0, 3_000, 10)), generator.line(40), passage]
    )
    passages, call_count = profile_alignment(text, " ".join([*phrases, passage]))
    assert passages == {passage}
    assert call_count < 300 * 15


def test_alignment_extends_matches_in_chunks_on_repetitive_text():
    repetitive_text = " ".join(TextGenerator(8).words(2_000) * 3)
    passages, call_count = profile_alignment(
        f"before {repetitive_text} after", repetitive_text
    )
    assert passages == {repetitive_text}
    assert call_count < 2_000


def test_distinguishes_rows_with_duplicate_ids_as_sources_and_copies(spark):
    generator = TextGenerator(9)
    passages = [generator.words(60) for _ in range(5)]
    originals = [
        (doc_id, wrap_words(words, 6))
        for doc_id, words in zip((1, 1, 1, 2, 3), passages, strict=True)
    ]
    trimmed_rows = [
        (doc_id, generator.line(40)) for doc_id in (100, None, 101, None, 100)
    ]
    copies = [
        (doc_id, f"{prefix}\n{wrap_words(misspell_words(words, 29), 6)}")
        for (doc_id, prefix), words in zip(trimmed_rows, passages, strict=True)
    ]
    result = (
        remove_repeated_passages(documents(spark, originals + copies))
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(result) == sort_rows(originals + trimmed_rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
