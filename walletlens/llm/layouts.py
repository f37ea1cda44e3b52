"""Generate annotated synthetic training pages by randomly combining common web page components.

Hand-annotated pages are scarce, but the extractor uses only structure, lengths and attribute names, so
it can be trained on synthetic layouts with placeholder text and known labels. The pages vary in their
use of semantic tags and descriptive class names. They also include hard cases found on real sites:
noise keywords on wrappers, article elements inside teasers and comments, inline adverts, and comments
longer than the article.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.dom import MAIN_TEXT_ATTRIBUTE


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, seed: int
) -> DataFrame:
    """Generate an ``html`` column of pages whose article text is marked with ``MAIN_TEXT_ATTRIBUTE``.

    Each page is deterministic given the seed and its page id.
    """

    def generate_batch(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                _PageGenerator(f"{seed}/{page_id}").page()
                for page_id in page_ids.to_pylist()
            ]
        )

    return spark.range(num_pages).select(
        F.arrow_udf(generate_batch, "string")("id").alias("html")
    )


class _PageGenerator:
    def __init__(self, seed: str):
        self._random = random.Random(seed)
        self._semantic, self._named = self._chance(0.55), self._chance(0.75)
        self._paragraph_tag = "p" if self._chance(0.85) else "div"
        self._paragraph_words = self._pick(6, 20, 35, 35, 35, 60, 600)

    def page(self) -> str:
        after_article = self._some(
            self._comments,
            self._teasers,
            self._menu,
            self._form,
            self._advert,
            chance=0.3,
        )
        main_column = (
            self._some(self._menu, self._advert, self._notice, chance=0.2)
            + self._article()
            + after_article
        )
        if self._chance(0.6):
            main_column = self._box(
                main_column, self._pick("content", "main", "column"), "main"
            )
        columns = self._random.sample(
            [
                main_column,
                self._some(self._sidebar),
                self._some(self._sidebar, chance=0.1),
            ],
            3,
        )
        top = self._some(self._header, self._menu, chance=0.6) + self._some(
            self._notice, self._advert, chance=0.3
        )
        bottom = self._some(self._comments, self._notice, chance=0.15) + self._some(
            self._footer, chance=0.85
        )
        if not self._semantic and self._chance(0.25):
            rows = [
                [self._pick(top, self._plain(4))],
                columns,
                [self._pick(bottom, self._plain(6))],
            ]
            return self._wrapped(
                f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"
            )
        body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        return (
            f"<form>{body}</form>"
            if "<h1" in main_column and self._chance(0.05)
            else body
        )

    def _article(self) -> str:
        if self._chance(0.04):
            return ""
        title = self._main(
            "h1" if self._chance(0.9) else "h2", self._words(7)
        ) * self._chance(0.88)
        noise_builders = [
            self._menu,
            self._form,
            *[self._advert, self._notice, self._teasers] * self._named,
        ]
        noise_builders += [self._sidebar] * self._semantic
        blocks = [self._main(self._paragraph_tag, self._prose(self._paragraph_words))]
        for _ in range(int(self._random.lognormvariate(1.2, 1))):
            blocks.append(
                self._pick(*noise_builders)()
                if self._chance(0.1)
                else self._article_block()
            )
        if self._chance(0.15):
            blocks = [
                f"<section>{''.join(blocks[start : start + 3])}</section>"
                for start in range(0, len(blocks), 3)
            ]
        text = (
            self._box("".join(blocks), "entry-text")
            if self._chance(0.35)
            else "".join(blocks)
        )
        if "<h1" in title and self._chance(0.2):
            title = self._box(title, "entry-header", "header")
        trailing_html = self._some(
            self._footer, self._comments, chance=0.2 * (self._named or self._semantic)
        )
        article_html = (
            title
            + text
            + (
                trailing_html
                if self._named or trailing_html.startswith("<footer")
                else ""
            )
        )
        if self._chance(0.04 if self._semantic else 0.15):
            return article_html
        class_names = ("post", "story", "", *["post comments-open"] * ("<h1" in title))
        return self._box(article_html, self._pick(*class_names), "article")

    def _article_block(self) -> str:
        kind = self._random.choices(
            ("text", "h2", "ul", "table", "blockquote", "figure"), (24, 3, 2, 1, 2, 0.5)
        )[0]
        if kind == "ul":
            return f"<ul>{self._times(lambda: self._main('li', self._prose(8)), 2, 6)}</ul>"
        if kind == "table":
            row = f"<tr>{self._times(lambda: self._main('td', self._words(2)), 2, 4)}</tr>"
            return f"<table>{row * self._random.randint(1, 3)}</table>"
        if kind == "blockquote":
            return f"<blockquote>{self._main('p', self._prose(self._paragraph_words))}</blockquote>"
        if kind == "figure":
            return f"<figure><img>{self._main('figcaption', self._words(8))}</figure>"
        if kind == "h2":
            return self._main("h2", self._words(4))
        return self._main(self._paragraph_tag, self._prose(self._paragraph_words))

    def _header(self) -> str:
        logo_template = self._pick(
            "<h1><a>{}</a></h1>",
            "<div><a>{}</a></div>",
            "<div>{}</div>",
            "<h1>{}</h1>",
            "{}",
        )
        extra_html = self._some(self._menu, self._form, lambda: self._plain(8))
        return self._box(
            logo_template.format(self._words(2)) + extra_html, "masthead", "header"
        )

    def _menu(self) -> str:
        link_words = self._pick(1, 1, 2, 6)
        templates = (
            ("<li><a>{}</a></li>", "<ul>{}</ul>"),
            ("<a>{}</a> | ", "{}"),
            ("<p><a>{}</a></p>", "{}"),
        )
        item_template, list_template = self._pick(*templates)
        links = list_template.format(
            self._times(lambda: item_template.format(self._words(link_words)), 2, 7)
        )
        return self._box(
            self._caption(0.2) + links,
            self._pick("menu", "main-nav", "share", "links"),
            "nav",
        )

    def _sidebar(self) -> str:
        widgets = self._menu() * self._chance(
            0.7 if self._named or self._semantic else 1
        )
        widgets += self._some(
            self._teasers,
            self._advert,
            self._form,
            lambda: self._plain(35),
            chance=0.35,
        )
        return self._box(
            self._caption() + (widgets or self._plain(35)),
            self._pick("sidebar", "side-content"),
            "aside",
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            summary = f"<h3><a>{self._words(7)}</a></h3>{self._plain(15)}"
            return self._box(summary, self._pick("post", "card"), "article")

        return self._box(
            self._caption() + self._times(build_teaser, 1, 4),
            self._pick("related", "related-story"),
            "aside",
        )

    def _comments(self) -> str:
        author_template = self._pick(
            "<div><a>{}</a></div>", "<h4>{}</h4>", "<b>{}</b>", ""
        )
        comment_words = self._pick(12, 30, 90)
        class_name = self._pick("comment", "comment-body", "entry", "")
        tag = self._pick("article", "div", "li")

        def build_comment() -> str:
            return self._box(
                author_template.format(self._words(2)) + self._plain(comment_words),
                class_name,
                tag,
            )

        return self._box(
            self._caption() + self._times(build_comment, 1, 6) + self._some(self._form),
            "comments",
            "section",
        )

    def _advert(self) -> str:
        ad_html = self._pick(
            self._plain(12), self._words(12), f"<a>{self._words(8)}</a>"
        )
        return self._box(
            ad_html,
            self._pick("ad", "sponsored-content", "ad-text"),
            self._pick("div", "div", "aside"),
        )

    def _notice(self) -> str:
        if self._named and self._chance(0.25):
            return f'<p class="notice">{self._prose(20)}</p>'
        return self._box(
            self._plain(25) + f"<button>{self._words(1)}</button>" * self._chance(0.5),
            "cookie-notice",
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(2)}</label><input>" * self._random.randint(0, 2)
        return f"<form>{self._some(lambda: self._plain(15))}{fields}<button>{self._words(1)}</button></form>"

    def _footer(self) -> str:
        return self._box(
            self._some(self._menu) + self._plain(self._pick(8, 30)), "footer", "footer"
        )

    def _box(self, inner_html: str, class_name: str, tag: str = "div") -> str:
        tag = tag if self._semantic else "div"
        has_class = self._named and (
            tag in ("div", "section", "li") or self._chance(0.5)
        )
        return f'<{tag} class="{class_name if has_class else ""}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.35):
            misleading_classes = (
                ["has-sidebar"] if f"<h1 {MAIN_TEXT_ATTRIBUTE}" in inner_html else []
            )
            inner_html = self._box(
                inner_html, self._pick("page", "site-content", *misleading_classes)
            )
        return inner_html

    def _main(self, tag: str, text: str) -> str:
        return f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{text}</{tag}>"

    def _caption(self, chance: float = 0.6) -> str:
        return f"<h3>{self._words(2)}</h3>" * self._chance(chance)

    def _plain(self, median_words: int) -> str:
        return self._pick("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}").format(
            self._prose(median_words)
        )

    def _prose(self, median_words: int) -> str:
        return self._words(
            median_words, 1.1
        ) + f" <a>{self._words(2)}</a> {self._words(median_words / 2)}" * self._chance(
            0.2
        )

    def _words(self, median_words: float, sigma: float = 0.4) -> str:
        return "x" * (1 + int(6 * median_words * self._random.lognormvariate(0, sigma)))

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(
            builder()
            for builder in self._random.sample(builders, len(builders))
            if self._chance(chance)
        )

    def _times(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, chance: float) -> bool:
        return self._random.random() < chance
