"""Incremental maintenance of the clean transaction table, without reprocessing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walletlens.functions.sql import as_select_exprs, as_columns
from walletlens.operators import cleaning
from walletlens.operators.joins import join_dimension
from walletlens.operators.key_filter import build_duplicate_key_filter
from walletlens.operators.lookups import Lookups
from walletlens.session import is_large
from walletlens.settings import DEFAULT_SETTINGS, Settings
from walletlens.sources.keyed_tables import KeyedStore, KeyedTable
from walletlens.sources.schemas import TRANSACTION_VALUE_COLUMNS, TRANSACTIONS_SCHEMA

_ID, *_VALUES = TRANSACTION_VALUE_COLUMNS
_DELIVERY_DATE_COLUMNS = ["first_delivery_date", "last_delivery_date"]


def _extend_raw_schema(**columns: str) -> StructType:
    schema = StructType(
        [TRANSACTIONS_SCHEMA[name] for name in TRANSACTION_VALUE_COLUMNS]
    )
    for name, data_type in columns.items():
        schema = schema.add(name, data_type)
    return schema


# Every transaction ID seen so far, valid or not, with the first row stored for it.
_IDS_TABLE = KeyedTable(
    "ids",
    _extend_raw_schema(
        first_delivery_date="date",
        last_delivery_date="date",
        is_disputed="boolean",
        change="string",
    ),
    [_ID],
)
_QUARANTINE_TABLE = KeyedTable(
    "quarantine", _extend_raw_schema(reasons="string"), TRANSACTION_VALUE_COLUMNS
)


class TransactionStore:
    """A persisted table that always equals ``clean_transactions`` applied to all batches merged so far.

    A new ID is inserted, an exact duplicate only updates its delivery dates, and a conflicting row for an
    existing ID permanently withdraws that ID. Merges are idempotent and order-independent,
    so an interrupted merge can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookups: Lookups,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self._store = KeyedStore(spark, folder, _IDS_TABLE, _QUARANTINE_TABLE)
        self._lookups, self._settings = lookups, settings

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Merge a batch of raw rows, and return each ID with its ``change`` type: insert, update or withdraw."""
        with self._store.updating() as update:
            changes_df = update.write(_IDS_TABLE, self._merged_ids(batch_df))
            update.write(
                _QUARANTINE_TABLE,
                self._rejected(batch_df, changes_df.filter("is_disputed")),
            )
        return changes_df.select(_ID, "change")

    def merge_by_year(self, transactions_df: DataFrame) -> None:
        """Backfill historical transactions in one batch per calendar year of delivery."""
        years = (
            transactions_df.selectExpr("trunc(delivery_date, 'year')")
            .distinct()
            .collect()
        )
        for [first_day] in sorted(years):
            last_day = first_day.replace(month=12, day=31)
            self.merge(
                transactions_df.filter(
                    F.col("delivery_date").between(first_day, last_day)
                )
            )

    def clean(self) -> DataFrame:
        conflict_free_df = self._store.read(_IDS_TABLE).filter("NOT is_disputed")
        valid_df = cleaning.add_validation_columns(
            conflict_free_df, self._lookups
        ).filter("is_valid")
        return cleaning.normalize_transactions(
            valid_df, self._settings, keep=_DELIVERY_DATE_COLUMNS
        )

    def quarantined(self) -> DataFrame:
        return self._store.read(_QUARANTINE_TABLE)

    def _merged_ids(self, batch_df: DataFrame) -> DataFrame:
        """Build the rows to upsert. In large batches, rows with a new, unique ID skip conflict detection."""
        if not is_large(batch_df.sparkSession, batch_df.count()):
            return self._compared_ids(batch_df)
        ids_df = batch_df.select(_ID).union(self._store.keys_near(_IDS_TABLE, batch_df))
        possible_duplicates_df, new_df = build_duplicate_key_filter(ids_df, _ID).split(
            batch_df.withColumn(_ID, F.col(_ID).cast("long"))
        )
        insert_exprs = dict.fromkeys(_DELIVERY_DATE_COLUMNS, "delivery_date") | {
            "is_disputed": "false",
            "change": "'insert'",
        }
        return new_df.selectExpr(
            *TRANSACTION_VALUE_COLUMNS, *as_select_exprs(insert_exprs)
        ).unionByName(self._compared_ids(possible_duplicates_df))

    def _compared_ids(self, batch_df: DataFrame) -> DataFrame:
        """Compare the batch with the stored rows, aggregating to one row per ID first to avoid join skew."""
        min_version, max_version = cleaning.version_range(_VALUES)
        agg_exprs = {
            "least_version": min_version,
            "greatest_version": max_version,
            "earliest": "min(delivery_date)",
            "latest": "max(delivery_date)",
        }
        incoming_df = batch_df.groupBy(F.col(_ID).alias("incoming_id")).agg(
            *as_columns(agg_exprs)
        )
        existing_df = self._store.read(_IDS_TABLE, only_keys=batch_df)
        existing_df = existing_df.selectExpr(
            _ID,
            f"struct({', '.join(_VALUES)}) AS stored",
            *_DELIVERY_DATE_COLUMNS,
            "is_disputed",
        )

        retained_version = "coalesce(stored, least_version)"
        has_conflict = f"(is_disputed <=> true OR least_version != {retained_version} OR greatest_version != {retained_version})"
        select_exprs = {
            _ID: "incoming_id",
            **{name: f"{retained_version}.{name}" for name in _VALUES},
            "first_delivery_date": "least(first_delivery_date, earliest)",
            "last_delivery_date": "greatest(last_delivery_date, latest)",
            "is_disputed": has_conflict,
            "change": f"CASE WHEN {has_conflict} THEN 'withdraw' WHEN stored IS NULL THEN 'insert' ELSE 'update' END",
        }
        return incoming_df.join(
            existing_df, F.expr(f"incoming_id <=> {_ID}"), "left"
        ).selectExpr(*as_select_exprs(select_exprs))

    def _rejected(self, batch_df: DataFrame, conflicts_df: DataFrame) -> DataFrame:
        """Return the batch's invalid rows and the stored rows it conflicts with, along with rejection reasons."""
        flagged_df = join_dimension(
            batch_df,
            conflicts_df.select(_ID, "is_disputed"),
            _ID,
            "left",
            nulls_match=True,
        )
        columns = [*TRANSACTION_VALUE_COLUMNS, "is_disputed"]
        validated_df = cleaning.add_validation_columns(
            flagged_df.select(columns).union(conflicts_df.select(columns)),
            self._lookups,
        )
        reasons_expr = cleaning.reasons(
            {"duplicate_id": "is_disputed", **cleaning.TRANSACTION_RULES}
        )
        return (
            validated_df.selectExpr(
                *TRANSACTION_VALUE_COLUMNS, f"{reasons_expr} AS reasons"
            )
            .filter("reasons != ''")
            .distinct()
        )
