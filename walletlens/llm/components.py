"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.operators.joins import join_with_skew_handling, with_group_totals
from walletlens.sources.scratch import stage_as_parquet

_EDGES_PER_FILE = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has two node columns. Each edge is directed from its larger node to a parent. Every
    iteration points a node at the minimum parent of its minimum parent and links its other parents to
    the minimum one, halving path lengths until only star graphs remain (based on Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and each
    iteration is staged in the shared scratch directory.
    """
    edges, _ = _store(input_edges.toDF("one", "other").withColumn("moved", F.lit(True)))
    num_files = edges.count() // _EDGES_PER_FILE + 1
    while True:
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        parents = with_group_totals(edges, ["node"], {"lowest": "min(parent)"})
        updated_edges = join_with_skew_handling(
            parents, grandparents, "parent", "left", key_source=edges
        ).selectExpr(
            "if(parent = lowest, node, lowest) AS one",
            "coalesce(grandparent, parent) AS other",
            "parent > lowest OR grandparent IS NOT NULL AS moved",
        )
        edges, changed = _store(updated_edges, num_files)
        if not changed:
            return edges.toDF("node", "root")


def _store(edges: DataFrame, num_files: int | None = None) -> tuple[DataFrame, bool]:
    """Deduplicate and stage the edges.

    Return them as ``node`` and ``parent`` without self-loops, and whether any edge is flagged as ``moved``.
    """
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "parent"
    )
    deduplicated = edges.groupBy(*endpoints).agg(F.bool_or("moved").alias("moved"))
    staged = stage_as_parquet(
        deduplicated.coalesce(num_files) if num_files else deduplicated
    )
    return (
        staged.filter("node > parent").drop("moved"),
        staged.selectExpr("bool_or(moved)").first()[0],
    )
