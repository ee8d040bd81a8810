"""A versioned table stored as immutable Parquet folders written by Spark.

Each write saves its rows to a new folder and then adds a commit that references it. Readers use
only the commit log, so they never see a partial write. A table supports one writer at a time.
"""

from __future__ import annotations

import copy
import logging
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from lapstrata.errors import (
    TableNotFoundError,
    SchemaMismatchError,
    VersionNotFoundError,
)
from lapstrata.frames import SaveFn
from lapstrata.functions.sql_text import quoted, string_in
from lapstrata.functions.stamps import utc_now
from lapstrata.tables.catalog import FOLDER_COLUMN, BucketSpec, CatalogEntries
from lapstrata.tables.folders import VERSION_COLUMN, DataFolders, parse_column_types
from lapstrata.tables.history import Commit, History

log = logging.getLogger(__name__)


class Table:
    """The table ``database.name``, stored in the folder ``name`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str, name: str):
        self.spark = spark
        self.name = name
        self.full_name = f"{database}.{name}"
        self._root = root
        self._catalog = CatalogEntries(spark, root, database, name)
        self._history = History(spark, f"{root}/{name}/history")
        self._stand_in: Commit | None = None

    def exists(self) -> bool:
        return bool(self._history.commits())

    def create(self, ddl: str, primary_key: Sequence[str] = ()) -> Table:
        """Create an empty table at version 0. An existing table is left unchanged."""
        if not self.exists():
            self._history.add(Commit("CREATE TABLE", 0, 0, ddl, primary_key, utc_now()))
        elif set(primary_key) != set(self.head.primary_key):
            raise SchemaMismatchError(
                f"{self.full_name} is keyed by {list(self.head.primary_key)}"
            )
        return self

    def create_like(self, df: DataFrame, primary_key: Sequence[str] = ()) -> Table:
        """Call ``create`` with the schema of a DataFrame."""
        return self.create(df.schema.toNullable().toDDL(), primary_key)

    @property
    def commits(self) -> list[Commit]:
        if commits := self._history.commits():
            head_override = self._stand_in
            return (
                [*commits[: head_override.version], head_override]
                if head_override
                else commits
            )
        raise TableNotFoundError(
            f"there is no table {self.full_name} under {self._root}"
        )

    @property
    def head(self) -> Commit:
        return self.commits[-1]

    def commit_of(self, version: int | None) -> Commit:
        """Return the commit for a version, or the latest commit if ``version`` is None."""
        commits = self.commits
        if version is None:
            return commits[-1]
        if not 0 <= version < len(commits):
            raise VersionNotFoundError(
                f"{self.full_name} has no version {version}; it has 0 to {len(commits) - 1}"
            )
        return commits[version]

    def ancestry(self, version: int | None = None) -> Iterator[Commit]:
        """Yield the writes in a version's lineage, newest first, skipping any a restore undid."""
        commits = self.commits
        current = self.commit_of(version).version
        while current > 0:
            commit = commits[current]
            if commit.operation != "RESTORE":
                yield commit
            current = (
                current - 1 if commit.source_version is None else commit.source_version
            )

    def has_step(self, step: str) -> bool:
        """Return whether a streaming step is already committed, so a replay must be a no-op."""
        return any(commit.step == step for commit in self._history.commits())

    def history(self) -> DataFrame:
        """Return the stored commit log, oldest first."""
        current_version = self.head.version
        count_columns = ("row_count", "rows_inserted", "rows_updated")
        return (
            self._history.frame()
            .filter(f"version <= {current_version}")
            .select(
                "version", "committed_at", "operation", *count_columns, "source_version"
            )
            .orderBy("version")
        )

    def version_at(self, timestamp: datetime) -> int:
        """Return the version in effect as of a timestamp.

        A version that loaded batches takes effect at its latest batch timestamp, and any other
        at its commit time. No version takes effect before its predecessor. Rolling back and
        merging the same batches again does not count as loading them.
        """
        loaded = set()
        for commit in self.commits[1:]:
            batches = set(zip(commit.batches, commit.batch_rows))
            is_replay = commit.source_version is not None and batches <= loaded
            if (
                max(() if is_replay else commit.batches, default=commit.committed_at)
                > timestamp
            ):
                return commit.version - 1
            loaded |= batches
        return self.head.version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the current one."""
        commit = self.commit_of(version)
        return self._rows_in(commit, self._folders_of(commit))

    def read_keys(self) -> DataFrame:
        """Read a merged table's non-null primary keys. Updates add no keys, so they are skipped."""
        head = self.head
        base_df = self._rows_in(head, DataFolders(base=self._folders_of(head).base))
        return base_df.selectExpr(*map(quoted, head.primary_key))

    def read_keyless(self) -> DataFrame:
        """Read the rows of a merged table that have a null in any primary key column."""
        return self.scan(self._folders_of(self.head).keyless)

    def only_merged_since(self, version: int) -> bool:
        """Return whether only merges follow a version, so ``changed_since`` covers every change."""
        later_commits = self.commits[self.commit_of(version).version + 1 :]
        return all(
            c.operation == "MERGE" and c.source_version is None for c in later_commits
        )

    def changed_since(self, version: int) -> DataFrame:
        """Return the current state of rows inserted or updated by merges after a version."""
        later_commits = self.commits[self.commit_of(version).version + 1 :]
        # An intervening snapshot may have changed the bucket count.
        return self._rows_in(
            replace(self.head, buckets=None), _get_merge_folders(later_commits)
        )

    def merged_rows(self, merges: Sequence[Commit]) -> DataFrame:
        """Return the rows written by ``merges``, with ``merge_action`` "insert" or "update"."""
        folders = _get_merge_folders(merges)
        inserted = self.scan([*folders.base, *folders.keyless])
        updated = self.scan(folders.updates)
        return inserted.selectExpr("*", "'insert' AS merge_action").union(
            updated.selectExpr("*", "'update'")
        )

    def batches(self, version: int | None = None) -> set[datetime]:
        """Return the timestamps of the batches included in a version."""
        return {
            timestamp
            for commit in self.ancestry(version)
            for timestamp in commit.batches
        }

    def batch_sizes(self) -> dict[datetime, int]:
        """Return row counts per batch, oldest first, for a table appended one batch at a time."""
        sizes: Counter[datetime] = Counter()
        for commit in self.ancestry():
            sizes.update(dict.fromkeys(commit.batches, commit.rows_inserted))
        return dict(sorted(sizes.items()))

    def read_batches(self, timestamps: Iterable[datetime]) -> DataFrame:
        """Read the given appended batches without listing the folders of other batches."""
        requested = set(timestamps)
        appends = (
            commit for commit in self.ancestry() if requested & set(commit.batches)
        )
        return self.scan(DataFolders.of(appends).base)

    def scan(self, folders: Sequence[str], ddl: str | None = None) -> DataFrame:
        """Read data folders using the table's schema, or ``ddl`` if given."""
        ddl = ddl or self.head.ddl
        if not folders:
            return self.spark.sql(_empty_table_sql(ddl))
        return self.spark.read.schema(ddl).parquet(*map(self.path_of, folders))

    def new_folder(self) -> str:
        """Generate a data folder name that is unique across committed and uncommitted writes."""
        return f"{self.head.version + 1}-{uuid.uuid4().hex[:12]}"

    def new_shared_folder(self) -> str:
        """Generate a unique folder name for a multi-table write, usable across the database."""
        return f"../../shared-data/{uuid.uuid4().hex}"

    def path_of(self, folder: str) -> str:
        return f"{self._root}/{self.name}/data/{folder}"

    def saving_like(self, commit: Commit) -> SaveFn:
        """Return a function that writes a data folder with the commit's bucketing, if any."""
        return partial(self._catalog.save, buckets=_get_bucket_spec(commit))

    def keyed_rows_after(self, draft: Commit) -> DataFrame:
        """Return the rows with non-null keys as they would be after committing a draft merge."""
        folders = DataFolders.of([draft, *self.ancestry(draft.version - 1)])
        return self._rows_in(draft, folders._replace(keyless=()))

    def commit(self, draft: Commit) -> Commit:
        """Commit a draft as the current version. Fails if another commit was added first."""
        commit = replace(draft, committed_at=max(utc_now(), self.head.committed_at))
        if self._stand_in:
            commit = replace(commit, source_version=self._stand_in.source_version)
        self._history.add(commit)
        self._stand_in = None
        log.info("%s %s", self.full_name, commit)
        return commit

    def restore(self, version: int) -> Commit:
        """Restore an earlier version by committing it as a new one. No data is copied."""
        return self.commit(self._draft_restore(version))

    def rewound(self, version: int, primary_key: Sequence[str]) -> Table:
        """Return a copy with a pending restore that commits with the next merge as one version.

        The primary key can change only when restoring version 0, which has no rows.
        """
        restored = copy.copy(self)
        head = self.head
        draft = self._draft_restore(version)
        if version == 0:
            draft = replace(draft, primary_key=primary_key)
        restored._stand_in = replace(
            draft, version=head.version, committed_at=head.committed_at
        )
        return restored

    def publish(self) -> None:
        """Point the table's catalog view at the current version and register its history."""
        head = self.head
        self._catalog.replace_view(self._catalog_sql(head, self._folders_of(head)))
        self._catalog.name_history(self._history.query())

    def _draft_restore(self, version: int) -> Commit:
        source = self.commit_of(version)
        metadata = {
            "ddl": source.ddl,
            "primary_key": source.primary_key,
            "buckets": source.buckets,
        }
        return self.head.draft_next(
            "RESTORE", source.row_count, source_version=version, **metadata
        )

    def _folders_of(self, commit: Commit) -> DataFolders:
        return DataFolders.of(self.ancestry(commit.version))

    def _rows_in(self, commit: Commit, folders: DataFolders) -> DataFrame:
        if commit.buckets:
            return self.spark.sql(self._catalog_sql(commit, folders))
        if not folders.updates:
            return self.scan([*folders.base, *folders.keyless], commit.ddl)
        ddl = _ddl_with_version(commit)
        scans = {
            kind: self.scan(names, ddl) for kind, names in folders.by_kind().items()
        }
        return self.spark.sql(folders.query(commit), **scans)

    def _catalog_sql(self, commit: Commit, folders: DataFolders) -> str:
        paths = {name: self.path_of(name) for names in folders for name in names}
        if not paths:
            return _empty_table_sql(commit.ddl)
        register = cache(
            partial(self._catalog.register_folders, paths, _ddl_with_version(commit))
        )
        scans = {}
        for kind, names in folders.by_kind().items():
            # Avoid skew: one task reads a whole bucket, and all null-key rows may share a bucket.
            table = register(None if kind == "keyless" else _get_bucket_spec(commit))
            scans[kind] = (
                f"(SELECT * FROM {table} WHERE {string_in(FOLDER_COLUMN, names)})"
            )
        return folders.query(commit).format(**scans)


def _get_merge_folders(merges: Iterable[Commit]) -> DataFolders:
    return DataFolders.of(replace(commit, snapshot=None) for commit in merges)


def _get_bucket_spec(commit: Commit) -> BucketSpec | None:
    return (
        BucketSpec(commit.buckets, tuple(commit.primary_key))
        if commit.buckets
        else None
    )


def _ddl_with_version(commit: Commit) -> str:
    return f"{commit.ddl}, {VERSION_COLUMN} bigint"


def _empty_table_sql(ddl: str) -> str:
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {quoted(name)}"
        for name, dtype in parse_column_types(ddl).items()
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"
