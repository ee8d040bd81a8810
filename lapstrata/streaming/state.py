"""Streaming state backed by keyed tables.

Corrections can arrive years after the original rows, so state can never expire. Spark's state
store would hold all of it on the executors. A table keeps it in shared storage, sorted by key, so
a micro-batch reads only the Parquet pages that contain its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from lapstrata.frames import Scratch
from lapstrata.operators.joins import build_key_filter, lookup_join
from lapstrata.operators.merge import WhenMatched
from lapstrata.tables.merges import merge
from lapstrata.tables.table import Table


@dataclass
class MicroBatch:
    """A micro-batch applied to tables whose primary keys all start with the ``scope`` columns."""

    rows: DataFrame
    name: str
    scope: Sequence[str]

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read the rows this micro-batch can affect. The key filter may also match extra rows."""
        return table.read(version).filter(self._near)

    def merge(
        self, table: Table, source_df: DataFrame, when_matched: WhenMatched = "replace"
    ) -> None:
        """Merge rows into the table, unless this micro-batch is already committed to it.

        The rows must have unique keys and fall within the micro-batch's scope.
        """
        key_filter = self._near if table.head.row_count else "true"
        merge(table, source_df, when_matched, self.name, self._size, key_filter)

    def accumulate(
        self, table: Table, aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Idempotently add this micro-batch to a stored aggregate.

        ``aggregate`` must return one row per primary key and accept its own output as input.
        """
        with Scratch(table.spark, table.name) as checkpoints:
            aggregated_df = aggregate(self.rows)
            if table.head.row_count:
                aggregated_df = checkpoints.keep(aggregated_df)
                existing_df = self.read(table).join(
                    aggregated_df, list(table.head.primary_key), "left_semi"
                )
                aggregated_df = aggregate(aggregated_df.unionByName(existing_df))
            self.merge(table, aggregated_df)

    def unchanged_rows(self, table: Table) -> DataFrame:
        """Return rows that match the key filter and were not changed by the last merge."""
        previous_df = self.read(table, table.head.version - 1)
        return previous_df.join(
            read_changed_rows(table), list(table.head.primary_key), "left_anti"
        )

    def changed_groups(self, table: Table) -> DataFrame:
        """Return all rows in the ``scope`` groups changed by the last merge."""
        if table.head.rows_inserted == table.head.row_count:
            return table.read()
        changed_keys_df = read_changed_rows(table).select(*self.scope).distinct()
        return lookup_join(self.read(table), changed_keys_df, self.scope, "left_semi")

    @cached_property
    def _near(self) -> str:
        return build_key_filter(self.rows, self.scope)

    @cached_property
    def _size(self) -> int:
        return self.rows.count()


def read_changed_rows(table: Table) -> DataFrame:
    """Return the rows inserted or updated by the table's last merge."""
    return table.changed_since(table.head.version - 1)
