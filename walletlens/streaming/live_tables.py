"""Definitions of the tables maintained by the streaming queries.

A live table has a stateful streaming transformation, and a step that converts each micro-batch into
upserts for the stored table. The second step is an ordinary batch job, so it detects hot keys per batch.

There are no watermarks: redelivered and late-arriving rows are handled correctly regardless of delay,
so results do not depend on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walletlens.functions.sql import as_select_exprs, as_columns
from walletlens.operators import cleaning
from walletlens.operators.enrichment import (
    CARD_COLUMNS,
    CARD_IS_OPEN,
    IS_ELIGIBLE_COLUMN,
    IS_FOCAL_COLUMN,
)
from walletlens.operators.joins import can_broadcast
from walletlens.operators.shares import SPEND_AGGREGATES, build_spend_columns
from walletlens.plans.study import WalletStudy
from walletlens.session import compute_num_partitions
from walletlens.sources.cells import CAST_ERRORS_COLUMN, filter_well_formed_rows
from walletlens.sources.schemas import TRANSACTION_VALUE_COLUMNS, TRANSACTIONS_SCHEMA
from walletlens.sources.scratch import checkpoint

_SPEND_COLUMNS_DDL = "total decimal(38, 2), focal decimal(38, 2)"


def deduplicate_stream(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines rows map-side before the shuffle, so heavily duplicated
    rows collapse in the tasks that read them. A row is new if all its occurrences share one batch timestamp.

    A file split can contain more distinct rows than a task should keep in memory, so ``num_partitions``
    optionally repartitions the input first. The key includes the source partition ID to spread out
    duplicates from different splits.
    """
    if num_partitions:
        df = df.repartition(num_partitions, *df.columns, F.spark_partition_id())
    grouped = df.withColumn("_seen", F.current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg(F.expr("min(_seen) = max(_seen) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class LiveTable:
    """Base class for a table maintained by a stream. ``schema`` and ``keys`` describe the stored rows.

    If ``totals`` is non-empty, the changes are increments, and each column is merged with its stored value
    using the aggregate function named in ``totals``. Otherwise the changes replace the matching stored rows.
    """

    schema: str | StructType
    keys: list[str]
    totals: Mapping[str, str] = {}

    def __init__(self, study: WalletStudy):
        self.study = study

    @property
    def tasks(self) -> int | None:
        """The number of state partitions for a large feed, otherwise ``None`` to use the session default."""
        return (
            compute_num_partitions(self.study.spark, self.study.feed_rows)
            if self.study.is_large
            else None
        )

    def stream(self, feed_df: DataFrame) -> DataFrame:
        return feed_df

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def published(self, stored_df: DataFrame) -> DataFrame:
        return stored_df


class CleanTransactions(LiveTable):
    """Deduplicated transactions, each either clean or quarantined with its failure ``reasons``."""

    keys = [*TRANSACTION_VALUE_COLUMNS, CAST_ERRORS_COLUMN]
    schema = StructType(
        [TRANSACTIONS_SCHEMA[name] for name in TRANSACTION_VALUE_COLUMNS]
    )
    schema = (
        schema.add(CAST_ERRORS_COLUMN, "string")
        .add("parsed_date", "date")
        .add("reasons", "string")
    )

    def stream(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_stream(feed_df.select(self.keys), self.tasks)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        reasons_expr = cleaning.reasons(
            {
                **cleaning.TRANSACTION_RULES,
                CAST_ERRORS_COLUMN: f"{CAST_ERRORS_COLUMN} IS NOT NULL",
            }
        )
        validated_df = cleaning.add_validation_columns(
            checkpoint(batch_df), self.study.lookups
        )
        return validated_df.withColumn("reasons", F.expr(reasons_expr))

    def published(self, stored_df: DataFrame) -> DataFrame:
        return cleaning.normalize_transactions(
            stored_df.filter("reasons = ''"), self.study.settings
        )

    def quarantined(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("reasons != ''").drop("parsed_date")


class DuplicateIds(LiveTable):
    """Duplicate transaction IDs, with their first and last delivery dates and whether their rows conflict."""

    keys = ["transaction_id"]
    schema = """
        transaction_id long, row_count long, first_delivery_date date, last_delivery_date date, is_conflict boolean
    """

    def stream(self, feed_df: DataFrame) -> DataFrame:
        min_version, max_version = cleaning.version_range(
            [*TRANSACTION_VALUE_COLUMNS[1:], CAST_ERRORS_COLUMN]
        )
        aggregates = {
            "row_count": "count(*)",
            "first_delivery_date": "min(delivery_date)",
            "last_delivery_date": "max(delivery_date)",
            "is_conflict": f"{min_version} != {max_version}",
        }
        return (
            feed_df.groupBy("transaction_id")
            .agg(*as_columns(aggregates))
            .filter("row_count > 1")
        )


class DeliveryQuality(LiveTable):
    """Quality metrics per daily delivery: total rows, invalid rows, and valid rows that lack a cardholder or are late."""

    keys = ["delivery_date"]
    totals = dict.fromkeys(
        ["row_count", "bad_rows", "no_cardholder_rows", "late_rows"], "sum"
    )
    totals["max_delay_days"] = "max"
    schema = ", ".join(["delivery_date date", *(f"{name} long" for name in totals)])

    def changes(self, batch_df: DataFrame) -> DataFrame:
        validated_df = self.study.flag_cardholders(
            cleaning.add_validation_columns(batch_df, self.study.lookups)
        )
        valid_expr = f"is_valid AND {CAST_ERRORS_COLUMN} IS NULL"
        delay_expr = "datediff(delivery_date, parsed_date)"
        aggregates = {
            "row_count": "count(*)",
            "bad_rows": f"count_if(NOT ({valid_expr}))",
            "no_cardholder_rows": f"count_if({valid_expr} AND is_cardholder IS NULL)",
            "late_rows": f"count_if({valid_expr} AND {delay_expr} > 1)",
            "max_delay_days": f"max(if({valid_expr}, {delay_expr}, NULL))",
        }
        return validated_df.groupBy("delivery_date").agg(*as_columns(aggregates))


class _SpendAggregate(LiveTable):
    """Base class for sums over deduplicated, valid, eligible rows. Only those rows are kept as state.

    If the cardholder table is too large to broadcast, it is joined only within each micro-batch, where
    skewed customer keys can be split.
    """

    def stream(self, feed_df: DataFrame) -> DataFrame:
        valid_df = cleaning.add_validation_columns(
            filter_well_formed_rows(feed_df), self.study.lookups
        ).filter("is_valid")
        cards_df = self.study.cardholders.select(CARD_COLUMNS)
        if can_broadcast(cards_df):
            valid_df = valid_df.join(F.broadcast(cards_df), "customer_id").filter(
                CARD_IS_OPEN.format(day="parsed_date")
            )
        return deduplicate_stream(
            valid_df.select(*TRANSACTION_VALUE_COLUMNS, "parsed_date"), self.tasks
        )

    def counted(self, batch_df: DataFrame) -> DataFrame:
        return self.study.enrich(
            cleaning.normalize_transactions(checkpoint(batch_df), self.study.settings)
        ).filter(IS_ELIGIBLE_COLUMN)


class MonthlySow(_SpendAggregate):
    """Spend and share of wallet per cardholder and month. Late-arriving rows count toward their transaction month."""

    keys = ["customer_id", "month_start"]
    totals = dict.fromkeys(SPEND_AGGREGATES, "sum")
    schema = f"customer_id long, month_start date, {_SPEND_COLUMNS_DDL}"

    def changes(self, batch_df: DataFrame) -> DataFrame:
        month_start = F.trunc("transaction_date", "month").alias("month_start")
        return (
            self.counted(batch_df)
            .groupBy("customer_id", month_start)
            .agg(*as_columns(SPEND_AGGREGATES))
        )

    def published(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.selectExpr(
            *self.keys, *as_select_exprs(build_spend_columns("monthly_", "sow_month"))
        )


class WalletState(_SpendAggregate):
    """Per-cardholder purchase count, lifetime share of wallet, and dates of last purchase and last focal card use."""

    keys = ["customer_id"]
    totals = {"last_transaction_date": "max", "last_focal_date": "max"} | dict.fromkeys(
        ["frequency", *SPEND_AGGREGATES], "sum"
    )
    schema = f"customer_id long, last_transaction_date date, last_focal_date date, frequency long, {_SPEND_COLUMNS_DDL}"

    def changes(self, batch_df: DataFrame) -> DataFrame:
        activity_aggregates = {
            "last_transaction_date": "max(transaction_date)",
            "last_focal_date": f"max(if({IS_FOCAL_COLUMN}, transaction_date, NULL))",
            "frequency": "sum(number_of_transactions)",
        }
        return (
            self.counted(batch_df)
            .groupBy("customer_id")
            .agg(*as_columns(activity_aggregates | SPEND_AGGREGATES))
        )

    def published(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.selectExpr(
            "* EXCEPT (total, focal)",
            *as_select_exprs(build_spend_columns("lifetime_", "sow_lifetime")),
        )


LIVE_TABLES = {
    "clean_transactions": CleanTransactions,
    "duplicate_ids": DuplicateIds,
    "delivery_quality": DeliveryQuality,
    "monthly_sow": MonthlySow,
    "wallet_state": WalletState,
}
