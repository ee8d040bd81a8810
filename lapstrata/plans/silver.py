"""Silver layer: incrementally upserts bronze batches to keep one current row per primary key."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import datetime
from itertools import batched
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapstrata.errors import AmbiguousMergeError
from lapstrata.frames import MAX_BATCHES_PER_PASS, create_report_df, run_concurrently
from lapstrata.functions.csv_cells import normalize_integer_text
from lapstrata.functions.sql_text import quoted
from lapstrata.functions.stamps import (
    INGESTED_AT,
    PROCESSED_AT,
    timestamp_in,
    stamp_literal,
    utc_now,
)
from lapstrata.operators.joins import build_key_filter, lookup_join
from lapstrata.operators.merge import (
    MergeSource,
    DedupStrategy,
    hot_key_condition,
    repeated_keys,
    prepare_merge_source,
)
from lapstrata.sources.control import TableSpec
from lapstrata.tables.history import Commit
from lapstrata.tables.lake import Lake
from lapstrata.tables.merges import (
    StagedMerge,
    get_merge_bucket_count,
    match_with_table,
    stage_merge,
)
from lapstrata.tables.writes import append

REPORT_SCHEMA = """
    table_name string, newest_stamp timestamp_ntz, bronze_rows bigint, batch_rows bigint,
    inserted bigint, updated bigint, quarantined bigint, silver_rows bigint
"""


class BronzeSource(Protocol):
    """A source of batches identified by ingestion timestamp: a bronze table or a feed."""

    def batch_sizes(self) -> dict[datetime, int]:
        """Return the row count of each batch, oldest first."""

    def read_batches(self, timestamps: Iterable[datetime]) -> DataFrame:
        """Read the batches with the given ingestion timestamps."""


class SilverLoad:
    """Upserts one table's bronze batches into its silver table, creating it if needed.

    Rows are never deleted. Conflicting rows for the same key within a batch are written to
    ``quarantine.<name>_conflicts``, and the existing row for that key is left unchanged. A
    late-arriving batch only overwrites rows that are older than the batch.

    The processing timestamp is ``processed_at``, defaulting to the time of the merge. If ``base``
    is given, the first merge starts from that table version instead of the current one.
    """

    def __init__(
        self,
        lake: Lake,
        spec: TableSpec,
        bronze: BronzeSource,
        processed_at: datetime | None = None,
        base: int | None = None,
    ):
        self._lake = lake
        self.spec = spec
        self.bronze = bronze
        self._processed_at = processed_at
        self._strict = spec.repeated_keys == "refuse"
        self._winner: DedupStrategy = (
            "earliest" if spec.when_matched == "keep" else "latest"
        )
        self._source_ddl = self._rows_of([]).schema.toNullable().toDDL()
        self.conflicts = lake.table(f"quarantine.{spec.table_name}_conflicts")
        self.table = lake.table(f"silver.{spec.table_name}")
        if base is not None:
            self.table = self.table.rewound(base, spec.primary_key)
        self.table.create(
            f"{self._source_ddl}, {PROCESSED_AT} timestamp_ntz", spec.primary_key
        )

    def pending(self, before: datetime | None = None) -> list[datetime]:
        """List batches that are unmerged or have grown since merging, excluding rolled-back ones."""
        merged_batches = set()
        for commit in self.table.commits:
            merged_batches.update(zip(commit.batches, commit.batch_rows))
        return [
            ts
            for ts, row_count in self.bronze.batch_sizes().items()
            if (ts, row_count) not in merged_batches and (before is None or ts < before)
        ]

    def load_newest(self) -> list[Commit]:
        """Merge only the latest batch, unless the current version already contains it."""
        latest_ts = max(self.bronze.batch_sizes(), default=None)
        if latest_ts is None or (
            latest_ts in self.table.batches() and latest_ts not in self.pending()
        ):
            return []
        return self.merge([latest_ts])

    def load_each(self, before: datetime | None = None) -> list[Commit]:
        """Merge each pending batch as a separate table version, oldest first.

        Backlogged batches share a scan of the existing keys instead of scanning once per batch.
        Strict tables merge one batch at a time, so all batches before a rejected one are committed.
        """
        batch_groups = batched(
            self.pending(before), 1 if self._strict else MAX_BATCHES_PER_PASS
        )
        return [
            commit
            for timestamps in batch_groups
            for commit in self.stage(timestamps, version_per_batch=True).commit()
        ]

    def catch_up(self, before: datetime | None = None) -> list[Commit]:
        """Merge all pending batches as one version, with the same final state as ``load_each``."""
        return self.merge(self.pending(before))

    def merge(self, timestamps: Sequence[datetime]) -> list[Commit]:
        """Merge the given batches, if any, as one version, even if they were already merged."""
        return self.stage(timestamps).commit() if timestamps else []

    def redo(
        self, reprocess: Collection[datetime] = (), without: Collection[datetime] = ()
    ) -> list[Commit]:
        """Commit one version that fully reloads the ``reprocess`` batches and excludes ``without``.

        Starts from the last version before any affected batch and replays the batches merged since.
        """
        affected_batches = {*reprocess, *without}
        key_columns = set(self.spec.primary_key)
        history = list(self.table.ancestry())
        affected_depths = [
            depth
            for depth, commit in enumerate(history, 1)
            if affected_batches & set(commit.batches)
        ]
        if not affected_depths:
            return self.merge(sorted(reprocess))
        reverted = history[: affected_depths[-1]]
        retained = history[affected_depths[-1] :]
        base = retained[0].version if retained else 0
        timestamps = {
            *reprocess,
            *(ts for commit in reverted for ts in commit.batches),
        } - {*without}
        if (
            not timestamps
            and set(self.table.commit_of(base).primary_key) == key_columns
        ):
            return [self.table.restore(base)]
        replay_loader = SilverLoad(
            self._lake, self.spec, self.bronze, self._processed_at, base
        )
        return replay_loader.stage(sorted(timestamps)).commit()

    def stage(
        self, timestamps: Sequence[datetime], version_per_batch: bool = False
    ) -> StagedMerge:
        """Write the changes from merging the given batches without committing them."""
        timestamps, merged_batches, batch_sizes = (
            sorted(timestamps),
            self.table.batches(),
            self.bronze.batch_sizes(),
        )
        batches = {ts: batch_sizes[ts] for ts in timestamps}
        rows = self._rows_of(timestamps)
        row_count = sum(batches.values())
        dedup_strategy = "each" if version_per_batch else self._winner
        source = self._screen(
            rows, dedup_strategy if len(timestamps) > 1 else None, row_count
        )
        if merged_batches.intersection(timestamps):
            source = self._without_stored_keyless(source, timestamps)
        in_order = all(ts <= timestamps[0] for ts in merged_batches)
        actions_df = self._actions(source, in_order, row_count)
        staged = stage_merge(
            self.table, actions_df, row_count, batches, version_per_batch
        )
        self._set_conflicts_aside(rows, staged, batches=timestamps)
        return staged

    def merge_step(self, rows: DataFrame, step: str) -> None:
        """Idempotently merge one micro-batch of timestamped rows, allowing out-of-order batches.

        The commit records each delivery in the micro-batch with its cumulative streamed row count.
        """
        if self.table.has_step(step):
            return
        batch_sizes = dict(sorted(rows.groupBy(INGESTED_AT).count().dropna().collect()))
        streamed_counts = {
            ts: count
            for commit in self.table.commits
            if commit.step
            for ts, count in zip(commit.batches, commit.batch_rows)
        }
        batches = {
            ts: streamed_counts.get(ts, 0) + count for ts, count in batch_sizes.items()
        }
        row_count = sum(batch_sizes.values())
        key_filter = (
            build_key_filter(rows, self.spec.primary_key)
            if self.table.head.row_count
            else "true"
        )
        source = self._screen(rows, self._winner, row_count)
        if self.table.batches().intersection(batch_sizes):
            source = self._without_stored_keyless(source, batch_sizes)
        actions_df = self._actions(source, False, row_count, key_filter)
        staged = stage_merge(self.table, actions_df, row_count, batches, step=step)
        self._set_conflicts_aside(rows, staged, step=step)
        staged.commit()

    def report(self, commits: Sequence[Commit]) -> tuple:
        """Return load metrics for the given commits as a row matching REPORT_SCHEMA."""
        batch_sizes = self.bronze.batch_sizes()
        timestamps = [ts for commit in commits for ts in commit.batches]
        quarantined_count = 0
        if timestamps and self.conflicts.exists():
            quarantined_count = (
                self.conflicts.read()
                .filter(timestamp_in(INGESTED_AT, timestamps))
                .count()
            )
        return (
            self.spec.table_name,
            max(batch_sizes, default=None),
            sum(batch_sizes.values()),
            sum(batch_sizes[ts] for ts in timestamps),
            sum(commit.rows_inserted for commit in commits),
            sum(commit.rows_updated for commit in commits),
            quarantined_count,
            self.table.head.row_count,
        )

    def _rows_of(self, timestamps: Sequence[datetime]) -> DataFrame:
        rows = self.bronze.read_batches(timestamps).drop("file_id")
        if self.spec.is_declared or self.spec.is_parquet:
            return rows
        # One malformed value makes schema inference type a key as string; 1 and 01 must still match.
        string_columns = (name for name, dtype in rows.dtypes if dtype == "string")
        string_keys = (name for name in string_columns if name in self.spec.primary_key)
        return rows.withColumns(
            {name: expr(normalize_integer_text(quoted(name))) for name in string_keys}
        )

    def _screen(
        self, rows: DataFrame, dedup_strategy: DedupStrategy | None, row_count: int
    ) -> MergeSource:
        key_columns = self.spec.primary_key
        if self._strict and (duplicate := repeated_keys(rows, key_columns).first()):
            key_values = {name: duplicate[name] for name in key_columns}
            raise AmbiguousMergeError(
                f"{self.table.full_name} refuses the batch of {duplicate[INGESTED_AT]}, "
                f"which holds {duplicate.source_rows} rows for the key {key_values}"
            )
        skew_predicate = hot_key_condition(rows, key_columns, row_count)
        return prepare_merge_source(
            rows,
            key_columns,
            dedup_strategy,
            get_merge_bucket_count(self.table, row_count),
            skew_predicate,
        )

    def _without_stored_keyless(
        self, source: MergeSource, timestamps: Iterable[datetime]
    ) -> MergeSource:
        """Drop null-key rows already stored, so replayed or split batches insert them only once."""
        existing_df = self.table.read_keyless().filter(
            timestamp_in(INGESTED_AT, timestamps)
        )
        columns = map(quoted, source.keyless.columns)
        return MergeSource(
            source.keyed, source.keyless.subtract(existing_df.selectExpr(*columns))
        )

    def _actions(
        self,
        source: MergeSource,
        in_order: bool,
        row_count: int,
        key_filter: str = "true",
    ) -> DataFrame:
        when_matched = self.spec.when_matched
        if when_matched == "replace" and not in_order:
            when_matched = "replace_older"
        processed_at = stamp_literal(self._processed_at or utc_now())
        actions_df = match_with_table(
            self.table, source, when_matched, row_count, key_filter
        )
        return actions_df.selectExpr("*", f"{processed_at} AS {PROCESSED_AT}")

    def _set_conflicts_aside(
        self, rows: DataFrame, staged: StagedMerge, **commit_metadata: Any
    ) -> None:
        if staged.conflicts is None:
            return
        join_keys = [*self.spec.primary_key, INGESTED_AT]
        conflicts_df = lookup_join(
            rows.distinct(), staged.conflicts, join_keys, "left_semi"
        )
        existing_df = self.conflicts.create(self._source_ddl).read()
        new_conflicts_df = conflicts_df.selectExpr(
            *map(quoted, existing_df.columns)
        ).exceptAll(existing_df)
        append(self.conflicts, new_conflicts_df, **commit_metadata)
        self.conflicts.publish()


LOAD_STRATEGIES: dict[str, Callable[[SilverLoad], list[Commit]]] = {
    "newest": SilverLoad.load_newest,
    "each": SilverLoad.load_each,
    "together": SilverLoad.catch_up,
}


def load_silver(
    lake: Lake,
    specs: Iterable[TableSpec],
    batches: str = "each",
    bronze: Mapping[str, BronzeSource] | None = None,
) -> DataFrame:
    """Merge all tables from bronze into silver with one processing timestamp and return a report.

    ``batches`` is a key of LOAD_STRATEGIES. ``bronze`` optionally maps table names to sources to
    read instead of the lake's bronze layer.
    """
    processed_at = utc_now()

    def load_table(spec: TableSpec) -> tuple:
        source = (
            bronze[spec.table_name]
            if bronze
            else lake.table(f"bronze.{spec.table_name}")
        )
        loader = SilverLoad(lake, spec, source, processed_at)
        commits = LOAD_STRATEGIES[batches](loader)
        loader.table.publish()
        return loader.report(commits)

    return create_report_df(
        lake.spark, run_concurrently(lake.spark, load_table, specs), REPORT_SCHEMA
    )
