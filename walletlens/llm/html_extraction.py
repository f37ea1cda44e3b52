"""Extract the main text of web pages using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node contains article text. Independent predictions can be
inconsistent, such as keeping a paragraph inside a dropped comment section. Each page is therefore
decoded jointly to find the most likely selection in which every selected node has a selected parent
and every selected element has a selected child.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.errors import DataQualityError
from walletlens.llm.dom import MAIN_TEXT_ATTRIBUTE, Dom
from walletlens.llm.layouts import generate_synthetic_pages
from walletlens.llm.text import iter_chunks, map_text, sanitize_text
from walletlens.models.boosting import fit_boosted_trees
from walletlens.models.forest import Forest
from walletlens.models.passes import as_vectors
from walletlens.settings import BoostingSettings
from walletlens.sources.scratch import stage_as_parquet

BOOSTING_SETTINGS = BoostingSettings(
    trees=80, depth=5, learning_rate=0.3, column_fraction=0.4, bins=32, trees_per_pass=5
)
NUM_SYNTHETIC_PAGES = 1_200


@dataclass(frozen=True)
class ArticleExtractor:
    forest: Forest

    @classmethod
    def fit(
        cls,
        annotated_pages: DataFrame,
        settings: BoostingSettings = BOOSTING_SETTINGS,
        seed: int = 42,
    ) -> ArticleExtractor:
        """Train on an ``html`` column in which every element with article text has ``MAIN_TEXT_ATTRIBUTE``."""
        nodes = stage_as_parquet(extract_labelled_nodes(annotated_pages))
        num_rows, num_positives = nodes.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if not 0 < num_positives < num_rows:
            raise DataQualityError(
                f"Training pages need text both with and without the attribute {MAIN_TEXT_ATTRIBUTE}."
            )
        return cls(
            fit_boosted_trees(
                nodes, "label", num_rows, num_positives, settings, seed, key="node_id"
            )
        )

    @classmethod
    def from_composed_pages(
        cls, spark: SparkSession, num_pages: int = NUM_SYNTHETIC_PAGES, seed: int = 42
    ) -> ArticleExtractor:
        """Train on synthetic pages, for use when the corpus has no annotated pages."""
        return cls.fit(generate_synthetic_pages(spark, num_pages, seed), seed=seed)

    def main_text(self, html: Column | str) -> Column:
        """Return the article's text blocks in document order, joined by spaces and with whitespace collapsed.

        Character references are decoded. Scripts, styles and hidden elements are excluded, and malformed
        markup is repaired. A null or empty page, or one without an article, returns an empty string.
        """
        forest = self.forest

        def extract_batch(pages: pa.Array) -> pa.Array:
            dom = Dom(pages.to_pylist())
            is_selected = (
                decode_tree(forest.log_odds(dom.features()), dom.parent) & dom.is_run
            )
            page_slices = starmap(
                slice, pairwise([*dom.roots.tolist(), len(is_selected)])
            )
            return pa.array(
                [
                    " ".join(compress(dom.texts[page], is_selected[page]))
                    for page in page_slices
                ]
            )

        return map_text(extract_batch, "string", html)


def extract_labelled_nodes(annotated_pages: DataFrame) -> DataFrame:
    """Return ``node_id``, ``features`` and ``label`` for every DOM node in the annotated pages."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pages in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["html"])
        ):
            dom = Dom(pages["html"].to_pylist())
            node_counts = dom.after[dom.roots] - dom.roots
            node_ids = np.repeat(
                pages["page_hash"].to_numpy() - dom.roots, node_counts
            ) + np.arange(node_counts.sum())
            features = as_vectors(dom.features().T.astype(float))
            yield pa.record_batch(
                {
                    "node_id": node_ids,
                    "features": features,
                    "label": dom.labels().astype(np.int32),
                }
            )

    pages = annotated_pages.select(
        sanitize_text("html").alias("html"), F.xxhash64("html").alias("page_hash")
    )
    return pages.mapInArrow(
        featurize_batches, "node_id long, features array<double>, label int"
    )


def decode_tree(log_odds: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return a mask of the consistent node selection with the highest total log-odds.

    Parents must precede their children. A bottom-up pass computes each subtree's best score given that
    its root is selected. A top-down pass then selects each selected node's positive-scoring children,
    or its highest-scoring child if none is positive.
    """
    scores = log_odds.tolist()
    parent_ids = parents.tolist()
    best_child: list[int | None] = [None] * len(scores)
    for node in reversed(range(len(scores))):
        if best_child[node] is not None:
            scores[node] += min(scores[best_child[node]], 0)
        if (parent := parent_ids[node]) != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node

    is_selected: list[bool] = []
    for node, parent in enumerate(parent_ids):
        is_candidate = scores[node] > 0 or best_child[parent] == node
        is_selected.append(is_candidate and (parent == node or is_selected[parent]))
    return np.array(is_selected, bool)
