"""Parquet feeds: raw exports in which ``delivered_at`` identifies each row's batch."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapstrata.functions.stamps import DELIVERED_AT, INGESTED_AT, timestamp_in
from lapstrata.functions.values import with_numeric_place
from lapstrata.operators.latest import latest_rows
from lapstrata.sources.control import TableSpec, series_control
from lapstrata.storage import Location

log = logging.getLogger(__name__)


class Feed:
    """An exported table. It is append-only and timestamped, so silver can read it as bronze."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{folder}/{spec.file_name}"
        self._batch_sizes: dict[datetime, int] | None = None

    @cached_property
    def ddl(self) -> str:
        """The declared schema as DDL, falling back to the schema of the Parquet files.

        Timezone-aware delivery timestamps are read as UTC.
        """
        columns_ddl = self.spec.ddl
        if not columns_ddl:
            columns_ddl = (
                self.spark.read.parquet(self.path).drop(DELIVERED_AT).schema.toDDL()
            )
        return f"{columns_ddl}, {DELIVERED_AT} timestamp_ntz"

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read all delivered rows, including duplicates and superseded rows."""
        return self.spark.read.schema(self.ddl).parquet(self.path)

    def current(self) -> DataFrame:
        """Return the latest delivered row for each primary key, with ``place`` as a number."""
        return latest_rows(
            with_numeric_place(self.read()), self.spec.primary_key, DELIVERED_AT
        )

    def batch_sizes(self) -> dict[datetime, int]:
        """Return row counts per delivery, oldest first. The result is cached on the first call."""
        if self._batch_sizes is None:
            row_counts = dict(self.read().groupBy(DELIVERED_AT).count().collect())
            if null_timestamp_count := row_counts.pop(None, 0):
                log.warning(
                    "%d rows of %s have no stamp and aren't loaded",
                    null_timestamp_count,
                    self.path,
                )
            self._batch_sizes = dict(sorted(row_counts.items()))
        return self._batch_sizes

    def read_batches(self, timestamps: Iterable[datetime]) -> DataFrame:
        """Read the given deliveries, using the delivery time as the bronze ingestion timestamp."""
        batches_df = self.read().filter(timestamp_in(DELIVERED_AT, timestamps))
        return batches_df.withColumnRenamed(DELIVERED_AT, INGESTED_AT)


def series_feeds(spark: SparkSession, folder: str) -> dict[str, Feed]:
    """Return the ten racing series feeds in a folder, keyed by table name."""
    return {name: Feed(spark, folder, spec) for name, spec in series_control().items()}


def delivered_rows(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return series_feeds(spark, folder)[table_name].read()


def read_current_rows(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    feeds = series_feeds(spark, folder)
    return [feeds[name].current() for name in table_names]
