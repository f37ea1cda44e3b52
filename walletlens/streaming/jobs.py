"""Structured Streaming jobs: the file source, state store configuration and an exactly-once sink."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from walletlens.errors import InputError
from walletlens.functions.sql import as_columns
from walletlens.plans.study import WalletStudy
from walletlens.sources.cells import cast_to_schema
from walletlens.sources.files import READ_OPTIONS, read_table, require_columns
from walletlens.sources.folders import Folder
from walletlens.sources.keyed_tables import KeyedStore, KeyedTable
from walletlens.sources.schemas import OPTIONAL_COLUMNS, TRANSACTIONS_SCHEMA
from walletlens.sources.scratch import checkpoint
from walletlens.streaming.live_tables import LIVE_TABLES, LiveTable

# State grows with the input, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each executor allocates one off-heap write buffer per state partition it hosts.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}
_SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"
_STREAM_START_LOCK = threading.Lock()


def read_transaction_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream transactions from the file or folder at ``path``, cast to the declared schema.

    CSV columns are matched by name using the first file's header, or assumed to be in the declared order
    if no file exists yet. The ``unfit_cells`` column records each row's cast errors.
    """
    source_schema = (
        _read_csv_header_schema(spark, path)
        if file_format == "csv"
        else TRANSACTIONS_SCHEMA
    )
    if Folder(spark, path).is_file():
        # Spark can stream a single file only if its path is a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    options = {
        **READ_OPTIONS[file_format],
        "maxFilesPerTrigger": str(files_per_batch),
        "maxFileAge": "36500d",
    }
    return cast_to_schema(
        spark.readStream.load(
            path, format=file_format, schema=source_schema, **options
        ),
        TRANSACTIONS_SCHEMA,
    )


def _read_csv_header_schema(spark: SparkSession, path: str) -> StructType:
    try:
        header_schema = read_table(spark, path, "csv").schema
    except InputError:
        return StructType.fromDDL(
            ", ".join(f"{name} string" for name in TRANSACTIONS_SCHEMA.names)
        )
    require_columns(header_schema, TRANSACTIONS_SCHEMA, OPTIONAL_COLUMNS, path)
    return header_schema


@contextmanager
def _apply_state_config(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply ``STATE_CONFIG`` for unset session keys, so a query started in the block inherits them.

    ``partitions`` applies only to new state; a resumed query keeps the partition count from its checkpoint.
    """
    with _STREAM_START_LOCK:
        config = {
            key: value
            for key, value in STATE_CONFIG.items()
            if spark.conf.get(key, None) is None
        }
        if partitions:
            config[_SHUFFLE_PARTITIONS_CONFIG_KEY] = str(partitions)
        previous_config = {key: spark.conf.get(key, None) for key in config}
        try:
            for key, value in config.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_config.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class StreamJob:
    """A job that maintains a live table, storing its checkpoint and data in a folder and resuming from it on restart.

    The store records the last committed batch ID, so a micro-batch replayed after a restart is applied only once.
    """

    def __init__(self, table: LiveTable, feed: DataFrame, folder: str):
        self.table = table
        self.folder = folder
        self.spark = feed.sparkSession
        self._feed = feed
        schema = (
            StructType.fromDDL(table.schema)
            if isinstance(table.schema, str)
            else table.schema
        )
        self._rows = KeyedTable("rows", schema, table.keys)
        self._store = KeyedStore(self.spark, f"{folder}/table", self._rows)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or run a micro-batch every ``trigger_interval``, e.g. '5 minutes'."""
        writer = (
            self.table.stream(self._feed)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with _apply_state_config(self.spark, self.table.tasks):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self) -> None:
        self.start().awaitTermination()

    def stored(self) -> DataFrame:
        return self._store.read(self._rows)

    def current(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return self.table.published(self.stored())

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._store.updating() as update:
            if batch_id == update.batch:
                # This batch is already committed, but it must still be evaluated to advance the state store.
                batch_df.write.format("noop").mode("append").save()
                return
            if batch_id != update.batch + 1:
                raise InputError(
                    f"The checkpoint and the table in {self.folder} do not belong together."
                )
            changes_df = self.table.changes(batch_df)
            if self.table.totals and update.layers:
                changes_df = self._added_to_stored(checkpoint(changes_df))
            update.write(self._rows, changes_df)
            update.batch = batch_id

    def _added_to_stored(self, increments_df: DataFrame) -> DataFrame:
        combined_df = self._store.read(self._rows, only_keys=increments_df).unionByName(
            increments_df
        )
        agg_exprs = {
            name: f"{agg_func}({name})" for name, agg_func in self.table.totals.items()
        }
        return combined_df.groupBy(*self.table.keys).agg(*as_columns(agg_exprs))


def create_stream_job(
    table: str, feed: DataFrame, study: WalletStudy, folder: str
) -> StreamJob:
    """Create the job that maintains one of the ``LIVE_TABLES``. ``study`` provides the static tables and the feed size."""
    return StreamJob(LIVE_TABLES[table](study), feed, folder)
