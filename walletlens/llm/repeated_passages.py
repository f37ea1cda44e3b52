"""Substring deduplication: remove paragraphs that already appear in an earlier document.

Exact duplicate paragraphs are collapsed first. The rest are bucketed with MinHash LSH, candidates
that collide in a band are verified by exact Jaccard similarity, and the verified edges are grouped
into connected components. In each component only the document with the lowest id keeps its
paragraphs. See ``paragraphs`` for how paragraphs are defined.

Passages that span short lines or lie within a line have no paragraph boundaries for LSH to use.
Each text is therefore also aligned with the first document containing each of its anchors, and the
matches found by ``alignment`` are removed. Exact duplicate paragraphs are aligned too, which extends
each match to the full passage that both texts share.

Text is shuffled only for documents that share an anchor, have an LSH collision or have a paragraph removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_columns, double_literal
from walletlens.llm.alignment import SPANS_SCHEMA, find_copied_passages
from walletlens.llm.buckets import (
    find_bucket_collisions,
    find_bucket_components,
    find_spanning_edges,
)
from walletlens.llm.paragraphs import (
    PARAGRAPHS_SCHEMA,
    PassageSettings,
    extract_paragraphs,
    shingle_sets,
)
from walletlens.llm.spans import merge_spans
from walletlens.llm.text import (
    ROW_KEY,
    limit_arrow_batch_size,
    iter_chunks,
    join_on_row_key,
    map_text,
    sanitize_text,
    with_row_key,
)
from walletlens.operators.joins import join_with_skew_handling, with_group_totals
from walletlens.operators.key_filter import KeyBloomFilter, build_duplicate_key_filter
from walletlens.sources.scratch import stage_as_parquet

# Sort documents with a null id last.
_DOC_SORT_KEY = f"coalesce(doc_id, {2**63 - 1}L)"
_SHINGLES_PER_PRODUCT = 2048


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return the deduplicated ``text``, ``removed_chars`` and ``removed_spans`` for each (``doc_id``, ``text``) row.

    Spans are byte offsets into the original text, and the columns in ``keep`` are passed through.
    Whitespace before a removed span is trimmed, or after it if the span starts the text. Texts with nothing
    to remove, including null and empty ones, are returned unchanged. Repeats within a document are kept.
    Rows with the same id are not deduplicated against each other, and rows with a null id are treated as
    a single document that sorts last.
    """
    keyed_docs = _compact_row_keys(
        with_row_key(docs, "text", F.struct("doc_id", *keep).alias("kept"))
    )
    repeated_spans = stage_as_parquet(find_repeated_spans(keyed_docs, settings))
    candidates, unaffected = KeyBloomFilter(repeated_spans, ["doc_id"]).split(
        keyed_docs
    )
    with_spans = join_on_row_key(candidates, repeated_spans).unionByName(
        unaffected, allowMissingColumns=True
    )

    starts = "concat(array(0), spans.stop)"
    stops = "concat(spans.start, array(length(utf8)))"
    segments = f"zip_with({starts}, {stops}, (start, stop) -> string(substring(utf8, start + 1, stop - start)))"
    whitespace = r"' \t\n\u000B\u000C\r'"
    joined = f"array_join(transform({segments}, (piece, n) -> if(n < size(spans), rtrim({whitespace}, piece), piece)), '')"
    remainder = f"CASE WHEN spans IS NULL THEN text WHEN spans[0].start = 0 THEN ltrim({whitespace}, {joined}) ELSE {joined} END"
    cleaned = with_spans.withColumn(
        "utf8", sanitize_text("text").cast("binary")
    ).selectExpr("*", f"{remainder} AS remainder")
    return cleaned.selectExpr(
        "kept.*",
        "remainder AS text",
        "bigint(if(spans IS NULL, 0, length(text) - length(remainder))) AS removed_chars",
        "coalesce(spans, array()) AS removed_spans",
    )


def _compact_row_keys(docs: DataFrame) -> DataFrame:
    """Set ``text_hash`` to 0 where ``doc_id`` is unique. Every paragraph row stores it, and zeros compress well."""
    flagged = build_duplicate_key_filter(docs, "doc_id").marked(docs, "shares_id")
    return flagged.withColumn("text_hash", F.expr("if(shares_id, text_hash, 0L)")).drop(
        "shares_id"
    )


def find_repeated_spans(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return the key and disjoint byte ``spans`` to remove for each (``ROW_KEY``, ``text``) row that has any."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            extract_paragraphs(batch[chunk], settings)
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(*ROW_KEY, sanitize_text("text").alias("text"))
    paragraphs = stage_as_parquet(texts.mapInArrow(extract_batches, PARAGRAPHS_SCHEMA))
    occurrences = paragraphs.select(
        *ROW_KEY, "start", "stop", "is_text", "digest", "proof"
    )
    with_owner = with_group_totals(
        occurrences,
        ["digest", "proof"],
        {"owner": f"min(struct({_DOC_SORT_KEY} AS holder, text_hash))"},
    )
    span_cols = (*ROW_KEY, "start", "stop")
    source_hash = "xxhash64(owner.holder, owner.text_hash) AS source_hash"
    exact_duplicates = stage_as_parquet(
        with_owner.filter(f"{_DOC_SORT_KEY} > owner.holder").selectExpr(
            *span_cols, "is_text", source_hash
        )
    )
    aligned_spans = _align_candidate_pairs(exact_duplicates, texts, settings)

    banded = paragraphs.filter("size(bands) > 0").selectExpr(
        "*", f"{_DOC_SORT_KEY} AS holder"
    )
    near_duplicates = banded.join(
        _find_duplicate_paragraphs(banded, texts, settings).hint("merge"),
        ["digest", "holder"],
    )
    duplicate_spans = (
        exact_duplicates.filter("start < stop")
        .select(*span_cols)
        .union(near_duplicates.select(*span_cols))
    )
    return merge_spans(duplicate_spans.union(aligned_spans), ROW_KEY)


def _align_candidate_pairs(
    matches: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the spans each matched row shares with the rows given by ``source_hash``, comparing each pair once."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        )
        return (
            find_copied_passages(part[chunk], settings)
            for part in parts
            for chunk in iter_chunks(part["source"])
        )

    aggregations = {
        "partners": "collect_set(source_hash)",
        "is_copy": "bool_or(is_text)",
    }
    # A word-for-word duplicate of an earlier document is removed in full, so it needs no alignment.
    to_align = stage_as_parquet(
        matches.groupBy(*ROW_KEY)
        .agg(*as_columns(aggregations))
        .filter("NOT is_copy")
        .drop("is_copy")
    )
    source_keys = to_align.selectExpr("explode(partners) AS source_hash")
    # Grouping deduplicates the rows and attaches their source hashes while shuffling the text only once.
    combined = (
        KeyBloomFilter(to_align, ROW_KEY)
        .possible(texts)
        .unionByName(to_align, allowMissingColumns=True)
    )
    grouped = combined.groupBy(*ROW_KEY).agg(
        *as_columns({name: f"first({name}, true)" for name in ("text", "partners")})
    )
    targets = grouped.selectExpr(*ROW_KEY, "text", "explode(partners) AS source_hash")
    sources = texts.selectExpr(
        f"xxhash64({_DOC_SORT_KEY}, text_hash) AS source_hash", "text AS source"
    )
    sources = (
        KeyBloomFilter(source_keys, ["source_hash"])
        .possible(sources)
        .dropDuplicates(["source_hash"])
    )
    return join_with_skew_handling(
        targets, sources, "source_hash", key_source=source_keys
    ).mapInArrow(align_batches, SPANS_SCHEMA)


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the ``digest`` and first document (``holder``) of paragraphs whose component has an earlier document."""
    first_occurrence = F.min(
        F.struct("holder", *ROW_KEY, "start", "stop", "words", "bands")
    ).alias("first")
    nodes = stage_as_parquet(
        paragraphs.groupBy(F.col("digest").alias("node"))
        .agg(first_occurrence)
        .select("node", "first.*")
    )
    load_expr = f"least(words / {settings.tile_words}, 0.5D) AS load"
    collisions = find_bucket_collisions(
        nodes.selectExpr("explode(bands) AS bucket", "node", load_expr, "true AS probe")
    )

    candidates = nodes.drop("bands").join(
        collisions.select("node").distinct().hint("merge"), "node"
    )
    shingles = stage_as_parquet(
        _fetch_paragraph_shingles(
            stage_as_parquet(candidates), texts, settings.shingle_words
        )
    )
    components = find_bucket_components(
        collisions,
        partial(_find_jaccard_edges, shingles, settings.similarity),
        partial(_prune_candidates, shingles, settings.similarity),
    )

    members = components.union(components.selectExpr("root AS node", "root").distinct())
    member_docs = stage_as_parquet(
        members.join(shingles.select("node", "holder").hint("merge"), "node")
    )
    duplicates = with_group_totals(
        member_docs, ["root"], {"owner": "min(holder)"}
    ).filter("holder > owner")
    return duplicates.selectExpr("node AS digest", "holder")


def _fetch_paragraph_shingles(
    paragraphs: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Look up each paragraph's text in its document and return its shingle set."""
    spans_by_doc = paragraphs.groupBy(*ROW_KEY).agg(
        F.expr("collect_list(struct(node, holder, start, stop)) AS wanted")
    )
    sources = (
        KeyBloomFilter(paragraphs, ["doc_id"])
        .possible(texts)
        .dropDuplicates(list(ROW_KEY))
    )
    with_text = join_on_row_key(sources, spans_by_doc, "inner").selectExpr(
        "binary(text) AS utf8", "inline(wanted)"
    )
    paragraph_text = F.expr("string(substring(utf8, start + 1, stop - start))")
    shingles = map_text(
        partial(shingle_sets, length=length), "array<long>", paragraph_text
    )
    return with_text.select("node", "holder", shingles.alias("shingles"))


def _find_jaccard_edges(
    shingles: DataFrame, similarity: float, seats: DataFrame
) -> DataFrame:
    """Return edges verified by exact Jaccard similarity. Paragraphs that collide in several bands are compared once."""
    members = F.expr("sort_array(collect_list(struct(node, probe))) AS members")
    tiles = (
        seats.repartition("tile")
        .groupBy("tile")
        .agg(members)
        .groupBy("members")
        .agg(F.min("tile").alias("tile"))
    )
    tile_members = tiles.selectExpr("tile", "inline(members)").join(
        shingles.hint("merge"), "node"
    )
    return find_spanning_edges(
        tile_members,
        lambda members, probes: _jaccard(members.field("shingles"), probes)
        >= similarity,
    )


def _jaccard(sets: pa.ListArray, probes: np.ndarray) -> np.ndarray:
    """Compute each probe's Jaccard similarity to each set by multiplying incidence matrices of shared shingles."""
    sizes = sets.value_lengths().to_numpy()
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_first = np.concatenate([[True], np.diff(shingles[order]) != 0, [True]])
    is_shared = ~(is_first[:-1] & is_first[1:])
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = is_first[:-1][is_shared].cumsum() - 1

    intersection_sizes = np.zeros((len(probes), len(sets)))
    for block_start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        block = slice(
            *np.searchsorted(
                columns, [block_start, block_start + _SHINGLES_PER_PRODUCT]
            )
        )
        incidence = np.zeros(
            (len(sets), columns[block][-1] - block_start + 1), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        intersection_sizes += incidence[probes] @ incidence.T
    intersection_sizes[np.arange(len(probes)), probes] = sizes[probes]
    return intersection_sizes / (sizes[probes, None] + sizes - intersection_sizes)


def _prune_candidates(
    shingles: DataFrame, similarity: float, members: DataFrame
) -> DataFrame:
    """Drop members that share too few shingles to reach the similarity threshold with any other member.

    Paragraphs that only quote the same passage land in the same buckets and would all be compared needlessly.
    """
    member_shingles = shingles.join(
        members.select("node").distinct().hint("merge"), "node"
    )
    exploded = stage_as_parquet(member_shingles.select("node", "shingles")).selectExpr(
        "node", "explode(shingles) AS shingle"
    )
    with_counts = with_group_totals(exploded, ["shingle"], {"users": "count(*)"})
    shared_ratios = with_counts.groupBy("node").agg(
        *as_columns({"shared": "count_if(users > 1) / count(*)"})
    )
    return members.join(
        shared_ratios.filter(f"shared >= {double_literal(similarity)}").hint("merge"),
        "node",
        "left_semi",
    )
