"""Connected components from candidate buckets, computed in bounded work units regardless of bucket skew.

Members are compared in work units called *tiles*. A bucket that exceeds one tile is split into slices,
which are first processed independently. In a large cluster of near-duplicates, this linear pass merges almost
all members into one component. Only members outside the bucket's largest component can still change the result,
so they are then compared with every slice, ensuring that no edge between two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_columns
from walletlens.llm.components import connected_components
from walletlens.llm.text import lengths_to_offsets
from walletlens.operators.joins import join_with_skew_handling, with_group_totals
from walletlens.sources.scratch import stage_as_parquet

# Takes a tile's members and its probe indices; returns a boolean probe-by-member adjacency matrix.
Comparison = Callable[[pa.StructArray, np.ndarray], np.ndarray]


def find_bucket_collisions(members_df: DataFrame) -> DataFrame:
    """Return the members that share a ``bucket``, with the number of ``slices`` each bucket needs.

    Each member has a ``node``, a ``load`` (the fraction of a tile it occupies) and a ``probe`` flag.
    Two members need to be compared only if at least one is a probe.
    """
    aggregations = {
        "size": "count(*)",
        "has_probe": "bool_or(probe)",
        "bucket_load": "sum(load)",
    }
    collisions_df = with_group_totals(members_df, ["bucket"], aggregations).filter(
        "size > 1 AND has_probe"
    )
    return stage_as_parquet(
        collisions_df.selectExpr(
            "bucket", "node", "load", "probe", "ceil(bucket_load) AS slices"
        )
    )


def find_bucket_components(
    collisions_df: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    prune_members: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the connected components (``node``, ``root``) for the buckets from ``find_bucket_collisions``.

    ``find_edges`` maps rows of ``tile``, ``node`` and ``probe`` to edges. ``prune_members`` may drop
    members of oversized buckets that provably have no edge within the bucket.
    """
    sliced_df = collisions_df.selectExpr(
        "*", "pmod(xxhash64(bucket, node), slices) AS slice"
    )
    components_df = connected_components(
        find_edges(
            sliced_df.selectExpr("xxhash64(bucket, slice) AS tile", "node", "probe")
        )
    )
    oversized_df = sliced_df.filter("slices > 1")
    if not oversized_df.count():
        return components_df
    cross_edges_df = stage_as_parquet(
        find_edges(_build_cross_slice_tiles(prune_members(oversized_df), components_df))
    )
    return (
        connected_components(components_df.union(cross_edges_df))
        if cross_edges_df.count()
        else components_df
    )


def _build_cross_slice_tiles(
    oversized_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Pair each slice of a bucket with each group of members outside the bucket's largest component."""
    labelled_df = oversized_df.join(
        components_df.hint("merge"), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    labelled_df = stage_as_parquet(labelled_df)
    component_loads_df = labelled_df.groupBy("bucket", "root").agg(
        F.sum("load").alias("load")
    )
    aggregations = {
        "main": "max(struct(load, root)).root",
        "groups": "ceil(sum(load) - max(load))",
    }
    unresolved_df = stage_as_parquet(
        component_loads_df.groupBy("bucket")
        .agg(*as_columns(aggregations))
        .filter("groups > 0")
    )
    group_expr = "pmod(xxhash64(node, bucket), groups)"
    member_tiles = "transform(sequence(0, groups - 1), n -> struct(xxhash64(bucket, n, slice), false))"
    probe_tiles = f"transform(sequence(0, slices - 1), n -> struct(xxhash64(bucket, {group_expr}, n), true))"
    assignments_expr = f"inline(if(root = main, {member_tiles}, concat({member_tiles}, {probe_tiles}))) AS (tile, probe)"
    return join_with_skew_handling(labelled_df, unresolved_df, "bucket").selectExpr(
        "node", assignments_expr
    )


def find_spanning_edges(seats: DataFrame, compare: Comparison) -> DataFrame:
    """Compare the members of each ``tile`` and return the edges of a spanning forest of its components.

    Each tile yields fewer edges than it has members. ``compare`` receives every column except ``tile``.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            nodes = members.field("node").to_numpy()
            is_probe = members.field("probe").to_numpy(zero_copy_only=False)
            roots = nodes.copy()
            for start, stop in pairwise(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
            ):
                if len(probe_indices := np.flatnonzero(is_probe[start:stop])):
                    _union_components(
                        roots[start:stop], compare(members[start:stop], probe_indices)
                    )
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    member_struct = F.struct(*(name for name in seats.columns if name != "tile"))
    tiles_df = (
        seats.repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list(member_struct).alias("members"))
    )
    return tiles_df.select("members").mapInArrow(generate_edges, "node long, root long")


def _union_components(roots: np.ndarray, adjacency: np.ndarray) -> None:
    """Merge the components each probe connects in place, keeping the smallest root. A probe is adjacent to itself."""
    for neighbor_mask in adjacency[adjacency.sum(axis=1) > 1]:
        min_root = (neighbor_roots := roots[neighbor_mask]).min()
        for root in set(neighbor_roots[neighbor_roots != min_root].tolist()):
            roots[roots == root] = min_root
