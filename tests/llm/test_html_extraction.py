"""Test the article extractor on held-out, hand-written pages, and its tree decoder against exhaustive search."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import documents
from tests.llm.pages import TEMPLATES, make_example_pages
from walletlens.errors import DataQualityError
from walletlens.llm.dom import Dom
from walletlens.llm.html_extraction import ArticleExtractor, decode_tree


@pytest.fixture(scope="module")
def extract(spark):
    extractor = ArticleExtractor.from_composed_pages(spark)

    def extract_main_texts(pages: list[str | None]) -> list[str]:
        pages_df = documents(spark, zip(pages), "html string")
        return [
            text for (text,) in pages_df.select(extractor.main_text("html")).collect()
        ]

    return extract_main_texts


def test_extracts_exact_articles_from_unseen_layouts(extract):
    names, pages, articles = zip(*make_example_pages(per_template=40), strict=True)
    results = zip(names, extract(pages), articles, strict=True)
    exact_matches = Counter(
        name for name, extracted, article in results if extracted == article
    )
    assert min(exact_matches[name] for name in TEMPLATES) >= 36, exact_matches
    assert exact_matches.total() >= 0.98 * len(pages)


def test_handles_markup_entities_and_whitespace(extract):
    page = """<nav><a href="/">Home</a> <a href="/a">About</a></nav><article><h1>Caf&eacute; &amp;amp; more</h1>
        <p>One <b>bo</b>ld<br>line\n\t with a <a title="a > b" href=x>link</a>, 1 < 2 &#x1F642; &lt;p&gt;.
        <script>document.write("</p><p>no")</script><!-- <p>no</p> --><p hidden>no<p style="display: none">no</p>
        <p>Unclosed paragraphs go on until the next block<ul><li>first item<li>second item</ul></div></article>"""
    expected = "Café &amp; more One bold line with a link, 1 < 2 🙂 <p>. "
    assert extract([page]) == [
        expected
        + "Unclosed paragraphs go on until the next block first item second item"
    ]


def test_handles_null_empty_duplicate_and_pathological_pages(extract):
    long_page = (
        "<article><h1>Title</h1>"
        + "<p>many more words follow in this very long article</p>" * 20_000
    )
    nested_page = "<div>" * 30_000 + "<a href='unclosed" + "<" * 30_000
    no_article = "<nav><a href=/>Home</a></nav><footer>All rights reserved</footer>"
    first, duplicate, *rest = extract(
        [long_page, long_page, None, "", "<!-- open", nested_page, no_article]
    )
    assert (
        first
        == duplicate
        == "Title" + " many more words follow in this very long article" * 20_000
    )
    assert rest == [""] * 5
    assert extract([]) == []


def test_page_features_are_independent_of_batch():
    pages = [page for _, page, _ in make_example_pages(per_template=1)]
    np.testing.assert_array_equal(
        Dom(pages).features(), np.hstack([Dom([page]).features() for page in pages])
    )


def test_decode_tree_finds_optimal_consistent_labels():
    rng = np.random.default_rng(0)
    for _ in range(100):
        parents, log_odds = np.array(
            [0, *(rng.integers(node) for node in range(1, 8))]
        ), rng.normal(size=8)

        def is_consistent(mask: np.ndarray) -> bool:
            required_parents = set(parents[1:][mask[1:]])
            return mask[parents][mask].all() and all(
                node in required_parents for node in set(parents[1:]) if mask[node]
            )

        candidates = filter(
            is_consistent, map(np.array, product([False, True], repeat=8))
        )
        np.testing.assert_array_equal(
            decode_tree(log_odds, parents), max(candidates, key=log_odds.dot)
        )


def test_fit_rejects_unannotated_pages(spark):
    with pytest.raises(DataQualityError, match="data-main-text"):
        ArticleExtractor.fit(
            documents(spark, [("<p>text</p>",), (None,)], "html string")
        )
