"""Parse web pages into flat arrays of DOM nodes and compute per-node features.

Only block elements become nodes. All inline content between two block boundaries forms one leaf, a
*text run*, so links and emphasis are kept or dropped with their sentence. Nodes are indexed in document
order, so every subtree is a contiguous index range and its totals are differences of prefix sums.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

# In annotated pages, this attribute marks elements whose direct text belongs to the article.
MAIN_TEXT_ATTRIBUTE = "data-main-text"

# Block elements grouped by role. Any other element is inline, unless its name contains a hyphen.
_TAGS_BY_KIND = {
    "box": "div section center details summary hgroup",
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure figcaption",
    "article": "article main",
    "header": "header",
    "furniture": "nav aside footer form fieldset legend label button menu dialog address",
}
_KIND_BY_TAG = {
    tag: kind
    for kind, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}
_TEXT_RUN_KIND = len(_TAGS_BY_KIND)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("tr", "td", "th")

# Keywords in id, class and role attributes that indicate article content or boilerplate.
CONTENT_WORDS = frozenset(
    "article blog body content entry main post prose story text".split()
)
NOISE_WORDS = frozenset(
    """ad ads adsbygoogle adslot advert advertisement advertising adverts affiliate alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs cta
    dialog disclaimer discussion disqus feedback foot footer gdpr header legal login masthead menu modal nav navbar
    navi navigation newsletter notice notification outbrain overlay pager pagination paywall popular popup promo
    promoted promotion rail reactions recommendations recommended related replies reply respond responses search
    share sharing side sidebar signup skip social sponsor sponsored subscribe subscription taboola tags teaser
    teasers toolbar topbar trending widget widgets""".split()
)

_SKIPPED_TAGS_PATTERN = "script|style|title|noscript|template|svg|iframe|object|select|textarea|canvas|video|audio"
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|({_SKIPPED_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CONTENT, _NOISE, _HIDDEN, _MARKED = 1, 2, 4, 8
_MAX_DISTANCE = 99


def _hints(attributes: str) -> int:
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "")
        for name in ("id", "class", "role", "itemprop", "aria-label")
    )
    words = {word.lower() for word in _NAME_WORD_RE.findall(names)}
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
    conditions = (
        words & CONTENT_WORDS,
        words & NOISE_WORDS,
        is_hidden,
        MAIN_TEXT_ATTRIBUTE in values,
    )
    return sum(
        hint
        for hint, applies in zip(
            (_CONTENT, _NOISE, _HIDDEN, _MARKED), conditions, strict=True
        )
        if applies
    )


class _TreeBuilder:
    """Appends one page's nodes to shared lists, recovering from unclosed and unmatched tags much like a browser."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self._nodes, self._texts = nodes, texts
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars, self._in_link = 0, False

    def read(self, html: str) -> None:
        self._start("", 0)
        parts = _MARKUP_RE.split(html)
        self._run.append(unescape(parts[0].removeprefix("\ufeff")))
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag:
                self._tag(tag.lower(), attributes, bool(slash))
            if text:
                self._run.append(unescape(text))
                self._link_chars += self._in_link and len(self._run[-1].strip())
        self._end("")

    def _tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        if tag == "a":
            self._in_link = not is_closing
        elif tag in _VOID_TAGS:
            self._run.append(" " if tag in ("br", "hr") else "")
        elif is_closing:
            if self._open_tags[tag]:
                self._end(tag)
            elif tag in _KIND_BY_TAG:
                self._flush()
        elif tag in _KIND_BY_TAG or "-" in tag:
            while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._end(self._open[-1][0])
            self._start(tag, _hints(attributes) if attributes else 0)
        elif attributes and tag not in ("html", "body") and not self._open_tags["pre"]:
            if (hints := _hints(attributes)) & (_NOISE | _HIDDEN):
                self._start(tag, hints)

    def _start(self, tag: str, hints: int) -> None:
        self._flush()
        self._open.append((tag, self._add(_KIND_BY_TAG.get(tag, 0), hints, "", 0)))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._flush()
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node_id = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._nodes[node_id][-1] = len(self._nodes)
        self._in_link = False

    def _flush(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(_TEXT_RUN_KIND, 0, text, min(self._link_chars, len(text)))
            self._run, self._link_chars = [], 0

    def _add(self, kind: int, hints: int, text: str, link_chars: int) -> int:
        node_id = len(self._nodes)
        parent = self._open[-1][1] if self._open else node_id
        hints |= self._nodes[parent][0] & _HIDDEN if self._open else 0
        if not (text and hints & _HIDDEN):
            self._nodes.append(
                [
                    hints,
                    kind,
                    parent,
                    len(self._open),
                    len(text),
                    link_chars,
                    node_id + 1,
                ]
            )
            self._texts.append(text)
        return node_id


class Dom:
    """The visible DOM nodes of a batch of pages.

    A page's root is its own ``parent``, and ``after`` is the exclusive end index of a node's subtree.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[list[int]] = []
        self.texts: list[str] = []
        for html in pages:
            _TreeBuilder(nodes, self.texts).read(html)
        columns = np.array(nodes, np.int64).reshape(-1, 7).T
        (
            self._hints,
            self._kind,
            self.parent,
            self.depth,
            self._chars,
            self._link_chars,
            self.after,
        ) = columns
        self.is_run = self._kind == _TEXT_RUN_KIND
        self.roots = np.flatnonzero(self.depth == 0)
        self._page = np.cumsum(self.depth == 0) - 1

    def labels(self) -> np.ndarray:
        """Return a mask of the nodes in annotated pages whose subtree contains article text."""
        return self._below(self.is_run & (self._hints[self.parent] & _MARKED > 0)) > 0

    def features(self) -> np.ndarray:
        """Return a matrix with one row per feature and one column per node."""
        parent = self.parent
        node_ids = np.arange(len(self.parent))
        block_ids = np.where(self.is_run, parent, node_ids)
        is_kind = {name: self._kind == kind for kind, name in enumerate(_TAGS_BY_KIND)}
        char_counts = self._below(self._chars)
        run_counts = self._below(self.is_run)
        page_fraction = char_counts / np.maximum(char_counts[self.roots][self._page], 1)
        link_density = self._below(self._link_chars) / np.maximum(char_counts, 1)
        has_title = self._below(is_kind["title"]) > 0
        has_article = self._below(is_kind["article"]) > 0

        # A noise keyword is a weak signal on an element that wraps the title, e.g. "page has-sidebar".
        is_noise = is_kind["furniture"] | is_kind["header"] | (self._hints & _NOISE > 0)
        is_content = is_kind["article"] | ((self._hints & _CONTENT > 0) & ~is_noise)
        is_boilerplate = self.depth[self._nearest(is_noise & ~has_title)] > 0
        prose_chars = np.where(is_boilerplate, 0, self._chars - self._link_chars)
        content_score = (
            np.bincount(parent[parent], prose_chars, len(node_ids))
            + np.bincount(parent, prose_chars, len(node_ids)) / 2
        )
        max_content_score = np.maximum.reduceat(content_score, self.roots)[self._page]
        has_body = (
            self._below((content_score == max_content_score) & (content_score > 0)) > 0
        )

        sibling_counts = np.bincount(parent, minlength=len(node_ids))[parent]
        _, group_ids, group_sizes = np.unique(
            parent * (_TEXT_RUN_KIND + 1) + self._kind,
            return_inverse=True,
            return_counts=True,
        )
        is_last = self.after == self.after[parent]
        next_sibling = np.where(is_last, node_ids, self.after)
        prev_sibling = node_ids.copy()
        prev_sibling[next_sibling[~is_last]] = node_ids[~is_last]
        cumulative_titles = np.cumsum(is_kind["title"])

        subtree_features = [
            char_counts,
            run_counts,
            char_counts / (self.after - node_ids),
            page_fraction,
            link_density,
            has_title,
            has_body,
            is_boilerplate,
        ]
        subtree_features.append(self._below(prose_chars) / np.maximum(char_counts, 1))
        position_features = [
            self.is_run,
            self.depth,
            cumulative_titles - cumulative_titles[self.roots][self._page],
        ]
        sibling_features = [
            sibling_counts,
            group_sizes[group_ids],
            char_counts / np.maximum(char_counts[parent], 1),
        ]
        sibling_features += [
            content_score[parent] / np.maximum(max_content_score, 1),
            link_density[parent],
        ]
        sibling_features += [
            link_density[prev_sibling],
            link_density[next_sibling],
            char_counts[next_sibling],
        ]
        features = [
            *subtree_features,
            *position_features,
            *(values[block_ids] for values in (*is_kind.values(), *sibling_features)),
        ]

        ancestor_masks = (is_noise, is_content, is_kind["article"], has_title, has_body)
        ancestors = [self._nearest(mask) for mask in ancestor_masks]
        for mask, ancestor in zip(ancestor_masks, ancestors, strict=True):
            features.append(
                np.where(
                    mask[ancestor], self.depth - self.depth[ancestor], _MAX_DISTANCE
                )
            )
            features += [
                page_fraction[ancestor],
                (has_title.astype(int) + 2 * has_body)[ancestor] * mask[ancestor],
            ]
        noise_ancestor, content_ancestor, _, title_ancestor, body_ancestor = ancestors
        features += [
            self.depth[noise_ancestor] - self.depth[content_ancestor],
            has_article[noise_ancestor],
            link_density[noise_ancestor],
        ]
        features += [
            link_density[title_ancestor],
            link_density[body_ancestor],
            is_content[title_ancestor],
            is_content[body_ancestor],
        ]
        return np.array(features, np.float32)

    def _below(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(values, dtype=np.int64, include_initial=True)
        return prefix_sums[self.after] - prefix_sums[:-1]

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor (including itself) where ``mask`` is true, or the root if none."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors
