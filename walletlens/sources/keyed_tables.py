"""Merge-on-read tables that support upserts on plain Parquet.

Each update is committed atomically as one release containing only the changed rows. Rows are
bucketed by ranges of the first key column. Each bucket has a small number of delta layers, from
which readers take the latest row per key. The current release's manifest lists all live layers,
so an update reads only one manifest and the affected buckets, regardless of history length.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from walletlens.operators.key_filter import KeyBloomFilter, build_duplicate_key_filter
from walletlens.session import is_large, create_small_dataframe
from walletlens.sources.folders import Folder
from walletlens.sources.releases import (
    Release,
    get_latest_release_path,
    publish_release,
)

MANIFEST_FILE = "_MANIFEST"
_NUM_BUCKETS = 256
# Compaction rewrites an older layer only when the newer layers total at least this fraction of its size.
_MERGE_RATIO = 0.5

# Maps table -> bucket -> (path, size in bytes) of each layer, newest first.
Layers = dict[str, dict[str, list[tuple[str, int]]]]


@dataclass(frozen=True)
class KeyedTable:
    """A table that is unique on ``keys``, using null-safe equality.

    The first key must be an integer or a date. Each range of ``keys_per_range`` consecutive values maps
    to one bucket, so a load touches few buckets when keys increase over time.
    """

    name: str
    schema: StructType
    keys: Sequence[str]
    keys_per_range: int = 1 << 22

    @property
    def has_plain_id(self) -> bool:
        return [self.schema[key].dataType for key in self.keys] == [LongType()]

    @property
    def bucket(self) -> str:
        key_expr = (
            f"unix_date({self.keys[0]})"
            if self.schema[self.keys[0]].dataType == DateType()
            else self.keys[0]
        )
        return f"int(coalesce(pmod({key_expr} div {self.keys_per_range}, {_NUM_BUCKETS}), {_NUM_BUCKETS}))"


class StoreUpdate:
    """The pending changes for one release. ``batch`` is the ID of the last micro-batch written to the store."""

    def __init__(self, release: Release, layers: Layers, batch: int):
        self._release = release
        self.layers = layers
        self.batch = batch

    def write(
        self, table: KeyedTable, rows: DataFrame, folder: str | None = None
    ) -> DataFrame:
        """Upsert ``rows`` as a new layer, and return them read back from the written files."""
        folder = folder or table.name
        metadata_exprs = (
            f"{self._release.number}L AS _release",
            f"{table.bucket} AS bucket",
        )
        layer_df = rows.select(
            [F.col(field.name).cast(field.dataType) for field in table.schema]
        )
        written_df = self._release.write(
            folder, layer_df.selectExpr("*", *metadata_exprs), partition_by="bucket"
        )
        for partition_dir, size in (
            Folder(rows.sparkSession, f"{self._release.folder.path}/{folder}")
            .subfolder_sizes()
            .items()
        ):
            layers = self.layers.setdefault(table.name, {}).setdefault(
                partition_dir.removeprefix("bucket="), []
            )
            layers.insert(
                0, (f"{self._release.folder.name}/{folder}/{partition_dir}", size)
            )
        return written_df.select(table.schema.names)


class KeyedStore:
    """One or more keyed tables in a folder, updated atomically by a single writer."""

    def __init__(
        self, spark: SparkSession, folder: str, *tables: KeyedTable, max_layers: int = 8
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.max_layers = max_layers

    def read(self, table: KeyedTable, only_keys: DataFrame | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally filtered to the keys in ``only_keys``."""
        return self._newest_rows(table, self._stacks(table, only_keys), only_keys)

    def keys_near(self, table: KeyedTable, rows: DataFrame) -> DataFrame:
        """Return all stored keys in the buckets that ``rows`` map to, once per layer containing the key."""
        return self._all_versions(table, self._stacks(table, rows)).select(*table.keys)

    @contextmanager
    def updating(self) -> Iterator[StoreUpdate]:
        """Begin an update that is committed if the ``with`` block succeeds."""
        with publish_release(self.spark, self.folder) as release:
            update = StoreUpdate(release, **self._manifest())
            yield update
            for table in self.tables:
                self._compact(table, update)
            release.folder.write_text(
                MANIFEST_FILE,
                json.dumps({"layers": update.layers, "batch": update.batch}),
            )

    def _manifest(self) -> dict:
        release_path = get_latest_release_path(self.spark, self.folder)
        return (
            json.loads(Folder(self.spark, release_path).read_text(MANIFEST_FILE))
            if release_path
            else {"layers": {}, "batch": -1}
        )

    def _stacks(self, table: KeyedTable, only_keys: DataFrame | None) -> Collection:
        layers_by_bucket = self._manifest()["layers"].get(table.name, {})
        if layers_by_bucket and only_keys is not None:
            requested_buckets = {
                str(bucket)
                for (bucket,) in only_keys.selectExpr(table.bucket).distinct().collect()
            }
            layers_by_bucket = {
                bucket: layers
                for bucket, layers in layers_by_bucket.items()
                if bucket in requested_buckets
            }
        return layers_by_bucket.values()

    def _compact(self, table: KeyedTable, update: StoreUpdate) -> None:
        """Compact the newest layers of each bucket that exceeds ``max_layers`` after this update."""
        compaction_groups = []
        for layers in update.layers.get(table.name, {}).values():
            if len(layers) > self.max_layers:
                sizes = [size for _, size in layers]
                merge_count = 2
                while (
                    merge_count < len(layers)
                    and sum(sizes[:merge_count]) >= _MERGE_RATIO * sizes[merge_count]
                ):
                    merge_count += 1
                compaction_groups.append(layers[:merge_count])
                del layers[:merge_count]
        if compaction_groups:
            update.write(
                table,
                self._newest_rows(table, compaction_groups),
                f"{table.name}-merged",
            )

    def _all_versions(self, table: KeyedTable, layer_groups: Collection) -> DataFrame:
        paths = [
            f"{self.folder}/{path}" for layers in layer_groups for path, _ in layers
        ]
        schema = StructType([*table.schema]).add("_release", "long")
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _newest_rows(
        self,
        table: KeyedTable,
        layer_groups: Collection,
        only_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key. For large tables, shuffle only rows whose key may be requested or duplicated."""
        rows = self._all_versions(table, layer_groups)
        key = table.keys[0]
        has_multiple_layers = any(len(layers) > 1 for layers in layer_groups)
        if only_keys is not None and is_large(self.spark, rows.count()):
            requested_keys_df = only_keys.select(
                [F.col(name).cast(table.schema[name].dataType) for name in table.keys]
            )
            rows = KeyBloomFilter(requested_keys_df, table.keys).possible(rows)
        elif (
            has_multiple_layers
            and table.has_plain_id
            and is_large(self.spark, rows.count())
        ):
            possible_duplicates_df, unique_df = build_duplicate_key_filter(
                rows, key
            ).split(rows)
            return unique_df.select(table.schema.names).union(
                self._newest_of(table, possible_duplicates_df, has_multiple_layers)
            )
        return self._newest_of(table, rows, has_multiple_layers, only_keys)

    @staticmethod
    def _newest_of(
        table: KeyedTable,
        rows: DataFrame,
        has_multiple_layers: bool,
        only_keys: DataFrame | None = None,
    ) -> DataFrame:
        if only_keys is not None:
            requested_keys_df = only_keys.selectExpr(
                *(f"{key} AS _wanted_{key}" for key in table.keys)
            ).distinct()
            rows = rows.join(
                requested_keys_df,
                F.expr(" AND ".join(f"{key} <=> _wanted_{key}" for key in table.keys)),
                "semi",
            )
        if has_multiple_layers:
            value_struct = F.struct(
                [name for name in table.schema.names if name not in table.keys]
            )
            rows = (
                rows.groupBy(*table.keys)
                .agg(F.max_by(value_struct, "_release").alias("row"))
                .select(*table.keys, "row.*")
            )
        return rows.select(table.schema.names)
