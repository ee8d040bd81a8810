"""A table's commit log, stored alongside its data as one JSON file per version."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapstrata.errors import ConcurrentWriteError
from lapstrata.functions.sql_text import quoted
from lapstrata.storage import Location

_HISTORY_SCHEMA = """
    version bigint, committed_at timestamp_ntz, operation string, row_count bigint,
    rows_inserted bigint, rows_updated bigint, rows_deleted bigint, source_version bigint,
    batches array<timestamp_ntz>, batch_rows array<bigint>, step string,
    inputs map<string, bigint>, ddl string, primary_key array<string>,
    snapshot string, inserts string, updates string, keyless string, buckets int
"""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: its operation and the data folders it wrote.

    Jobs resume from the recorded inputs: ``batches`` lists the ingestion batches loaded and
    ``batch_rows`` their row counts, ``step`` identifies the source micro-batch, and ``inputs``
    holds the versions of the upstream tables.

    ``snapshot`` is a folder containing the full table. Without one, the version consists of the
    previous version plus the ``inserts`` (new keys) and ``updates`` (existing keys) folders. If
    ``buckets`` is set, all of these are bucketed by primary key into that many buckets.

    A merge writes rows with a null in their key to ``keyless``. They are never updated, so they are
    excluded from joins and from later merge snapshots. A restore writes no rows and only references
    its ``source_version``. A merge with ``source_version`` builds on that version instead of the
    previous one.
    """

    operation: str
    row_count: int
    version: int
    ddl: str
    primary_key: Sequence[str] = ()
    committed_at: datetime | None = None
    rows_inserted: int | None = None
    rows_updated: int | None = None
    rows_deleted: int | None = None
    source_version: int | None = None
    batches: Sequence[datetime] = ()
    batch_rows: Sequence[int] = ()
    step: str | None = None
    inputs: Mapping[str, int] = field(default_factory=dict)
    snapshot: str | None = None
    inserts: str | None = None
    updates: str | None = None
    keyless: str | None = None
    buckets: int | None = None

    def __str__(self) -> str:
        return f"version {self.version}: {self.operation}, {self.row_count} rows"

    def draft_next(self, operation: str, row_count: int, **overrides: Any) -> Commit:
        """Build a draft commit for the next version. It has no effect until a table commits it."""
        overrides = {"ddl": self.ddl, "primary_key": self.primary_key, **overrides}
        return Commit(operation, row_count, self.version + 1, **overrides)


class History:
    """Reads and appends to the commit log stored in one directory."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir
        self._commits: list[Commit] = []
        self._next_file = self._file(0)

    def frame(self, path: str | None = None) -> DataFrame:
        return self._spark.read.schema(_HISTORY_SCHEMA).json(
            path or self._folder, mode="FAILFAST"
        )

    def query(self) -> str:
        """Return SQL that lists the log files on every run, so a view over it shows new commits."""
        return f"""
            SELECT version, committed_at, operation, batches, row_count, rows_inserted,
                   rows_updated, rows_deleted, source_version, step
            FROM (SELECT inline(array(from_json(value, '{_HISTORY_SCHEMA}')))
                  FROM text.{quoted(self._folder)})
        """

    def commits(self) -> list[Commit]:
        """Return all commits, indexed by version. Each commit file is read once and cached."""
        if not self._commits and self._next_file.exists():
            self._remember(
                sorted(self._read(self._folder), key=lambda commit: commit.version)
            )
        while (commit_file := self._next_file).exists():
            (commit,) = self._read(commit_file.absolute())
            self._remember([*self._commits[: commit.version], commit])
        return self._commits

    def add(self, commit: Commit) -> None:
        """Append a commit, raising ``ConcurrentWriteError`` if its version already exists."""
        commit_json = json.dumps(asdict(commit), default=datetime.isoformat)
        try:
            self._file(commit.version).write_once(commit_json)
        except FileExistsError as error:
            raise ConcurrentWriteError(f"{error}; run the job again") from error
        self._remember([*self._commits[: commit.version], commit])

    def _read(self, path: str) -> list[Commit]:
        return [Commit(**row.asDict()) for row in self.frame(path).collect()]

    def _remember(self, commits: list[Commit]) -> None:
        self._commits = commits
        self._next_file = self._file(len(commits))

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:010d}.json")
