"""Category and payment code lookups for enriching the transaction feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.text import slugify_column
from walletlens.operators.joins import join_dimension, require_unique
from walletlens.session import run_in_parallel
from walletlens.sources.inputs import Inputs

MAX_INLINE_CODES = 128


class Lookup:
    """A lookup table whose first column is the code and whose remaining columns are its attributes.

    Tables with up to ``MAX_INLINE_CODES`` rows are inlined as literals in the query plan, avoiding a join.
    Larger tables are joined like any other dimension, with hot keys detected in ``key_source``.
    """

    def __init__(self, table: DataFrame, key_source: DataFrame):
        self._table, self._usage = table, key_source
        self._code, *self._attributes = table.columns
        head = table.take(MAX_INLINE_CODES + 1)
        self._entries = (
            [row for row in head if row[0] is not None]
            if len(head) <= MAX_INLINE_CODES
            else None
        )

    def flag_known(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a non-null boolean column indicating whether each row's code exists in the lookup."""
        if self._entries:
            is_known = F.col(self._code).isin([entry[0] for entry in self._entries])
            return df.withColumn(flag_col, F.coalesce(is_known, F.lit(False)))
        codes_df = (
            self._table.select(self._code).distinct().withColumn(flag_col, F.lit(True))
        )
        return self._join(df, codes_df).fillna({flag_col: False})

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the lookup's attribute columns. Raises on duplicate codes, which would cause join fan-out."""
        if self._entries and len({entry[0] for entry in self._entries}) == len(
            self._entries
        ):
            return df.withColumns(
                {
                    name: F.try_element_at(self._map(name), self._code)
                    for name in self._attributes
                }
            )
        lookup_df = self._table.dropna(subset=self._code)
        require_unique(lookup_df, [self._code], "its lookup")
        return self._join(df, lookup_df)

    def _map(self, attribute: str):
        return F.create_map(
            [
                F.lit(value)
                for entry in self._entries
                for value in (entry[0], entry[attribute])
            ]
        )

    def _join(self, df: DataFrame, table: DataFrame) -> DataFrame:
        return join_dimension(df, table, self._code, "left", key_source=self._usage)


@dataclass(frozen=True)
class Lookups:
    categories: Lookup
    payments: Lookup

    @classmethod
    def of(cls, inputs: Inputs) -> Lookups:
        payments_df = inputs.payments.selectExpr(
            "*", f"{slugify_column('payment_method')} AS payment_slug"
        )
        return cls(
            *run_in_parallel(
                inputs.spark,
                lambda: Lookup(inputs.categories, inputs.transactions),
                lambda: Lookup(payments_df, inputs.transactions),
            )
        )
