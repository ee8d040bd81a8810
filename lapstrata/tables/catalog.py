"""Spark catalog entries that provide a table's SQL name and bucketing metadata.

The SQL name is a view over an external table with one partition per data folder. Replacing the view
switches readers to the next version atomically. Dropping the view or the table deletes no data.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from lapstrata.functions.sql_text import column_list, quoted, string_literal

FOLDERS_DATABASE = "lake_folders"
FOLDER_COLUMN = "_folder"
HISTORY_DATABASE = "history"

_create_database_lock = threading.Lock()


class BucketSpec(NamedTuple):
    """The bucket count and key columns used to hash-bucket a table."""

    number: int
    key: tuple[str, ...]

    @property
    def clause(self) -> str:
        return f"CLUSTERED BY ({column_list(self.key)}) INTO {self.number} BUCKETS"


@dataclass
class CatalogEntries:
    """Manages the catalog entries for the table ``database.name``, stored under ``root``."""

    spark: SparkSession
    root: str
    database: str
    name: str
    _registering: threading.Lock = field(default_factory=threading.Lock)
    _registered: dict[str, set[str]] = field(default_factory=dict)
    _history_named: bool = False

    def replace_view(self, query: str) -> None:
        view_name = self._qualified(self.database, self.name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def name_history(self, query: str) -> None:
        """Create the view ``history.<database>_<name>``, which never needs replacing."""
        if not self._history_named:
            view_name = self._qualified(
                HISTORY_DATABASE, f"{self.database}_{self.name}"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
            self._history_named = True

    def register_folders(
        self, paths_by_folder: Mapping[str, str], ddl: str, buckets: BucketSpec | None
    ) -> str:
        """Register data folders as partitions of an external table and return the table name."""
        location = string_literal(f"{self.root}/{self.name}")
        definition = f"""
            ({ddl}, {FOLDER_COLUMN} string) USING parquet PARTITIONED BY ({FOLDER_COLUMN})
            {buckets.clause if buckets else ""} LOCATION {location}
        """
        table_name = self._external_table(
            hashlib.sha256(definition.encode()).hexdigest()
        )
        with self._registering:
            if (
                table_name not in self._registered
                or not self.spark.catalog.tableExists(table_name)
            ):
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
                self._registered[table_name] = set()
            partition_clauses = " ".join(
                f"PARTITION ({FOLDER_COLUMN} = {string_literal(folder)}) "
                f"LOCATION {string_literal(path)}"
                for folder, path in paths_by_folder.items()
                if folder not in self._registered[table_name]
            )
            if partition_clauses:
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}"
                )
                self._registered[table_name].update(paths_by_folder)
        return table_name

    def save(
        self, writer: DataFrameWriter, path: str, buckets: BucketSpec | None
    ) -> None:
        """Write a new Parquet folder.

        Spark supports bucketing only for tables, so bucketed writes use a temporary external table.
        """
        if buckets is None:
            writer.parquet(path)
            return
        temp_table = self._external_table(uuid.uuid4().hex)
        bucketed_writer = writer.bucketBy(buckets.number, *buckets.key).sortBy(
            *buckets.key
        )
        bucketed_writer.saveAsTable(temp_table, "parquet", path=path)
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _external_table(self, suffix: str) -> str:
        return self._qualified(
            FOLDERS_DATABASE, f"{self.database}_{self.name}_{suffix[:12]}"
        )

    def _qualified(self, database: str, name: str) -> str:
        # Use a dedicated empty location so that dropping the database deletes no table data.
        location = string_literal(f"{self.root}/_databases/{database}")
        with _create_database_lock:
            if not self.spark.catalog.databaseExists(database):
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
                )
        return f"{quoted(database)}.{quoted(name)}"
