"""SimHash near-duplicate detection, using anchor points to bucket similar fingerprints.

The anchors are the codewords of a covering code. Each fingerprint is replicated to every anchor within
the covering radius plus the threshold, so it shares a bucket with every similar fingerprint at that
fingerprint's nearest anchor (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

A code over all 64 bits would need about a thousand copies per fingerprint. However, fingerprints that
differ in three bits differ in at most one bit in one of their halves. Each half is therefore
covered by a Hamming code of radius 1 and searched with threshold 1, which takes about 32 copies in
total and distributes them over 2 ** 28 anchors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.buckets import (
    find_bucket_collisions,
    find_bucket_components,
    find_spanning_edges,
)
from walletlens.llm.text import ROW_KEY, join_on_row_key, map_text, with_row_key
from walletlens.operators.joins import join_with_skew_handling, with_group_totals
from walletlens.operators.key_filter import KeyBloomFilter
from walletlens.sources.scratch import stage_as_parquet

BITS = 64
HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash deduplication.

    ``tile_size`` is the approximate number of fingerprints compared at once; it does not affect the result.
    By default a typical anchor's bucket fits in one tile for up to about 30 billion distinct fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_size: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 16:
            raise ValueError(
                "SimHash needs shingles of at least one word and a distance from 0 to 15 bits."
            )


@dataclass(frozen=True)
class HammingCover:
    """A code with covering radius 1 over ``width`` bits of a fingerprint, starting at bit ``lowest``.

    Its parity checks number the bits 1, 2, 3 and so on, so every syndrome corresponds to a single bit flip.
    """

    lowest: int
    width: int

    @property
    def checks(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def bit_syndromes(self) -> list[int]:
        return [(bit + 1) % 2**self.checks for bit in range(self.width)]

    def flips(self, max_flips: int) -> list[list[int]]:
        """Return, for each syndrome, all XOR masks of at most ``max_flips`` bits that produce a codeword."""
        masks_by_syndrome: list[list[int]] = [[] for _ in range(2**self.checks)]
        syndromes = self.bit_syndromes
        for num_flips in range(max_flips + 1):
            for bits in combinations(range(self.width), num_flips):
                masks_by_syndrome[
                    reduce(xor, (syndromes[bit] for bit in bits), 0)
                ].append(self._mask(bits))
        return masks_by_syndrome

    def anchors(self, fingerprint: str, threshold: int) -> str:
        """Build a SQL array of the anchors within 1 + ``threshold`` bits.

        Each entry holds the anchor's ``bucket`` and a ``probe`` flag that marks the nearest anchor.
        """
        parity_masks = [
            self._mask(
                bit
                for bit, syndrome in enumerate(self.bit_syndromes)
                if syndrome >> check & 1
            )
            for check in range(self.checks)
        ]
        syndrome = " + ".join(
            f"bit_count({fingerprint} & {mask}L) % 2 * {2**n}"
            for n, mask in enumerate(parity_masks)
        )
        flip_arrays = (
            f"array({', '.join(f'{flip}L' for flip in masks)})"
            for masks in self.flips(1 + threshold)
        )
        anchor = f"xxhash64({self.lowest}, ({fingerprint} ^ flip) & {self._mask(range(self.width))}L)"
        entry = f"struct({anchor} AS bucket, place = 0 AS probe)"
        return f"transform(array({', '.join(flip_arrays)})[{syndrome}], (flip, place) -> {entry})"

    def _mask(self, bits) -> int:
        return int(
            np.uint64(sum(1 << (self.lowest + bit) for bit in bits)).astype(np.int64)
        )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts,
    a text shorter than ``shingle_words`` forms one shingle, and a null or blank text has fingerprint 0.
    """

    def hash_text(utf8: bytes) -> bytes:
        words = utf8.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist())), np.int64
            )
        )

    return map_text(hash_batch, "long", text)


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Map each non-root ``fingerprint`` to the ``root`` (smallest fingerprint) of its connected component."""
    num_blocks = settings.max_distance // 2 + 1
    bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    covers = [HammingCover(start, stop - start) for start, stop in pairwise(bounds)]
    anchors = ", ".join(
        cover.anchors("node", settings.max_distance // num_blocks) for cover in covers
    )

    def is_within_distance(members: pa.StructArray, probes: np.ndarray) -> np.ndarray:
        values = members.field("node").to_numpy().view(np.uint64)
        return np.array(
            [
                np.bitwise_count(values ^ probe) <= settings.max_distance
                for probe in values[probes]
            ]
        )

    nodes = stage_as_parquet(fingerprints.selectExpr("fingerprint AS node").distinct())
    members = nodes.selectExpr(
        "node", f"1D / {settings.tile_size} AS load", f"inline(concat({anchors}))"
    )
    return find_bucket_components(
        find_bucket_collisions(members),
        partial(find_spanning_edges, compare=is_within_distance),
    ).toDF("fingerprint", "root")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the ``fingerprint``, ``component_id`` and ``component_size`` of each (``doc_id``, ``text``) row.

    The component id is the lowest ``doc_id`` in a connected component of similar fingerprints. Null and
    blank texts have fingerprint 0 and are clustered like any other. Rows with a null or duplicate id are
    clustered by their own text, and the component id is null only if all ids in the component are null.
    """
    return _assign_components(docs, settings).selectExpr(
        "doc_id", "fingerprint", "keeper.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, choosing one with the lowest id.

    All columns are preserved. Only documents that may have a duplicate are shuffled.
    """
    clustered = stage_as_parquet(
        _assign_components(docs, settings).filter("component_size > 1")
    )
    duplicates = clustered.filter(
        "NOT (doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash)"
    )
    keys_to_drop = (
        duplicates.select(*ROW_KEY).distinct().withColumn("lost", F.lit(True))
    )
    candidates, singletons = KeyBloomFilter(clustered, ["doc_id"]).split(
        with_row_key(docs, F.struct("*").alias("row"))
    )
    deduplicated = join_on_row_key(
        candidates.dropDuplicates(list(ROW_KEY)), keys_to_drop
    ).filter("lost IS NULL")
    return singletons.select("row.*").union(deduplicated.select("row.*"))


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprints = stage_as_parquet(
        with_row_key(
            docs, fingerprint("text", settings.shingle_words).alias("fingerprint")
        )
    )
    with_root = join_with_skew_handling(
        fingerprints,
        cluster_fingerprints(fingerprints, settings),
        "fingerprint",
        "left",
    )
    with_root = stage_as_parquet(
        with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    aggregations = {
        "keeper": "min(struct(doc_id IS NULL, doc_id, text_hash))",
        "component_size": "count(*)",
    }
    return with_group_totals(with_root, ["root"], aggregations)
