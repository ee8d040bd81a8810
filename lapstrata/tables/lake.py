"""Access to the tables of every layer under one root directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from lapstrata.errors import LoadError, TableNotFoundError
from lapstrata.frames import run_concurrently
from lapstrata.storage import Location, ScratchFolder
from lapstrata.tables.table import Table

DATABASES = ("bronze", "silver", "gold", "quarantine", "audit", "state")


class Lake:
    """A registry of tables at ``root/<database>/<name>``, with optional per-database locations."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database_roots: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self._roots = {database: f"{self.root}/{database}" for database in DATABASES}
        for database, path in (database_roots or {}).items():
            self._roots[database] = Location(spark, path).absolute()
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared checkpoint directory for the application's lifetime.

        Requires an in-memory catalog, because its tables use the regular SQL names and would
        replace the real views in a persistent metastore.
        """
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            raise LoadError(
                "a temporary lake would replace the views of real tables in the metastore; "
                "use a session with spark.sql.catalogImplementation=in-memory"
            )
        return cls(spark, ScratchFolder(spark, "lake").absolute())

    def table(self, full_name: str) -> Table:
        """The table with a name such as ``silver.drivers``, whether or not it exists yet."""
        if full_name not in self._tables:
            database, _, name = full_name.partition(".")
            if database not in self._roots or not name.isidentifier():
                raise TableNotFoundError(
                    f"{full_name!r} is not a table in one of {DATABASES}"
                )
            table = Table(self.spark, self._roots[database], database, name)
            self._tables.setdefault(full_name, table)
        return self._tables[full_name]

    def tables(self, database: str) -> list[Table]:
        """List the existing tables in a database."""
        names = Location(self.spark, self._roots[database]).children()
        candidates = (
            self.table(f"{database}.{name}") for name in names if name.isidentifier()
        )
        return [table for table in candidates if table.exists()]

    def publish(self) -> None:
        """Make every existing table queryable by name in this Spark session."""
        existing_tables = [
            table for database in self._roots for table in self.tables(database)
        ]
        run_concurrently(self.spark, Table.publish, existing_tables)
