"""Merge rows into a table by primary key.

A merge writes only the source rows and reads only the key columns of the target. Large tables are
bucketed by key, so neither merges nor readers need to shuffle existing data. Files are sorted by
key, so key filters can skip most of each file using Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import batched, takewhile

from pyspark.sql import DataFrame, DataFrameWriter

from lapstrata.frames import (
    PART_COLUMN,
    SaveFn,
    part_folder,
    write_with_metrics,
    write_parts,
)
from lapstrata.functions.sql_text import all_not_null, quoted
from lapstrata.functions.stamps import INGESTED_AT, timestamp_position
from lapstrata.operators.merge import (
    ACTION_COLUMN,
    MergeSource,
    WhenMatched,
    repartition_by_key,
)
from lapstrata.tables.folders import VERSION_COLUMN
from lapstrata.tables.history import Commit
from lapstrata.tables.table import Table
from lapstrata.tables.writes import conform_to_schema

# Pre-filter the target to the source keys before joining when it has at least this many rows and
# is at least this many times larger than the source.
LARGE_TABLE_ROWS = 5_000_000
LARGE_TABLE_RATIO = 20
# Compact into a snapshot once this many merges have left updates to apply at read time, and those
# updates reach this fraction of the table's rows.
SNAPSHOT_AFTER_MERGES = 10
SNAPSHOT_THRESHOLD_RATIO = 0.2
# A table is bucketed once it can fill MIN_BUCKETS. A snapshot rebuckets it after it has grown by
# BUCKET_GROWTH_FACTOR.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS, MAX_BUCKETS = 16, 65_536
BUCKET_GROWTH_FACTOR = 4
# A Parquet page is the smallest unit a reader can skip.
ROWS_PER_PAGE = 1_024


@dataclass(frozen=True)
class StagedMerge:
    """Table versions whose data is written but not visible to readers until committed.

    ``conflicts`` holds the keys and ingestion timestamps rejected for having conflicting rows.
    """

    table: Table
    drafts: Sequence[Commit]
    conflicts: DataFrame | None

    def commit(self) -> list[Commit]:
        *earlier_drafts, last_draft = self.drafts
        commits = [self.table.commit(draft) for draft in earlier_drafts]
        return [
            *commits,
            self.table.commit(_with_snapshot_if_due(self.table, last_draft)),
        ]


def merge(
    table: Table,
    rows: DataFrame,
    when_matched: WhenMatched = "replace",
    step: str | None = None,
    source_row_count: int = 0,
    key_filter: str = "true",
) -> None:
    """Merge rows with unique keys into the table, unless ``step`` is already committed."""
    if step is None or not table.has_step(step):
        source = MergeSource.of_unique(rows)
        actions_df = match_with_table(
            table, source, when_matched, source_row_count, key_filter
        )
        stage_merge(table, actions_df, source_row_count, step=step).commit()


def get_merge_bucket_count(table: Table, source_row_count: int) -> int | None:
    """Return the next merge's bucket count, derived from the source size if the table is empty."""
    head = table.head
    return head.buckets if head.row_count else _choose_bucket_count(source_row_count)


def match_with_table(
    table: Table,
    source: MergeSource,
    when_matched: WhenMatched,
    source_row_count: int = 0,
    key_filter: str = "true",
) -> DataFrame:
    """Return the source rows with each row's merge action in ``ACTION_COLUMN``.

    ``key_filter`` is a predicate that prunes the target scan. Every source key must satisfy it.
    """
    head = table.head
    key_columns = list(head.primary_key)
    source = source.bucketed(
        key_columns, get_merge_bucket_count(table, source_row_count)
    )
    target_df = table.read() if when_matched == "replace_older" else table.read_keys()
    target_df = target_df.filter(key_filter)
    if head.row_count >= max(LARGE_TABLE_ROWS, LARGE_TABLE_RATIO * source_row_count):
        # Spark can broadcast a small source in this semi join, but not in the outer join.
        target_df = target_df.join(source.keyed, key_columns, "left_semi")
    return source.actions(target_df, key_columns, when_matched)


def stage_merge(
    table: Table,
    actions_df: DataFrame,
    source_row_count: int = 0,
    batches: Mapping[datetime, int] | None = None,
    version_per_batch: bool = False,
    step: str | None = None,
) -> StagedMerge:
    """Stage merge actions as the table's next version, or as one version per ingestion batch.

    ``batches`` maps ingestion timestamps to row counts, ordered oldest first.
    """
    batches = batches or {}
    head = replace(table.head, buckets=get_merge_bucket_count(table, source_row_count))
    batch_groups = (
        [[timestamp] for timestamp in batches] if version_per_batch else [list(batches)]
    )
    version_offset = (
        timestamp_position(INGESTED_AT, batches) if version_per_batch else "1"
    )
    # Partition 0 holds conflicts, followed by three per version: inserts, null-key rows, updates.
    action_offset = (
        f"if({ACTION_COLUMN} = 'update', 3, if({all_not_null(head.primary_key)}, 1, 2))"
    )
    partition_expr = f"""
        CASE WHEN {ACTION_COLUMN} = 'conflict' THEN 0
             WHEN {ACTION_COLUMN} IS NOT NULL THEN 3 * ({version_offset} - 1) + {action_offset}
        END
    """
    version_expr = f"{head.version}L + {version_offset} AS {VERSION_COLUMN}"
    staged_df = actions_df.selectExpr(
        f"* EXCEPT ({ACTION_COLUMN})",
        version_expr,
        f"{partition_expr} AS {PART_COLUMN}",
    )
    staged_df = conform_to_schema(table, staged_df, carry=[VERSION_COLUMN, PART_COLUMN])
    staged_df = _sort_for_write(staged_df, head, PART_COLUMN)
    folder = table.new_folder()
    row_counts = write_parts(
        staged_df,
        table.path_of(folder),
        1 + 3 * len(batch_groups),
        _make_writer(table, head),
    )

    folders = [
        part_folder(folder, idx) if count else None
        for idx, count in enumerate(row_counts)
    ]
    drafts = [head]
    for timestamps, (insert_idx, keyless_idx, update_idx) in zip(
        batch_groups, batched(range(1, len(row_counts)), 3)
    ):
        rows_inserted = row_counts[insert_idx] + row_counts[keyless_idx]
        draft = drafts[-1].draft_next(
            "MERGE",
            drafts[-1].row_count + rows_inserted,
            rows_inserted=rows_inserted,
            rows_updated=row_counts[update_idx],
            inserts=folders[insert_idx],
            keyless=folders[keyless_idx],
            updates=folders[update_idx],
            buckets=head.buckets,
            batches=timestamps,
            batch_rows=[batches[timestamp] for timestamp in timestamps],
            step=step,
        )
        drafts.append(draft)
    return StagedMerge(
        table, drafts[1:], table.scan(folders[:1]) if row_counts[0] else None
    )


def _sort_for_write(
    rows: DataFrame, commit: Commit, *leading_columns: str
) -> DataFrame:
    """Sort partitions by key, except for bucketed output, which the writer already sorts."""
    sort_columns = [*leading_columns, *map(quoted, commit.primary_key)]
    return rows if commit.buckets else rows.sortWithinPartitions(*sort_columns)


def _make_writer(table: Table, commit: Commit) -> SaveFn:
    def save(writer: DataFrameWriter, path: str) -> None:
        table.saving_like(commit)(
            writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE), path
        )

    return save


def _choose_bucket_count(rows: int) -> int | None:
    bucket_count = rows // ROWS_PER_BUCKET
    return min(bucket_count, MAX_BUCKETS) if bucket_count >= MIN_BUCKETS else None


def _with_snapshot_if_due(table: Table, draft: Commit) -> Commit:
    commits_since_snapshot = takewhile(
        lambda commit: not commit.snapshot, [draft, *table.ancestry()]
    )
    update_counts = [
        commit.rows_updated for commit in commits_since_snapshot if commit.updates
    ]
    update_ratio = sum(update_counts) / max(draft.row_count, 1)
    needs_compaction = (
        len(update_counts) >= SNAPSHOT_AFTER_MERGES
        and update_ratio >= SNAPSHOT_THRESHOLD_RATIO
    )
    needs_rebucketing = (
        _choose_bucket_count(table.head.row_count) or 0
    ) >= BUCKET_GROWTH_FACTOR * (draft.buckets or 1)
    if not (needs_compaction or needs_rebucketing):
        return draft
    snapshot_draft = replace(
        draft,
        snapshot=table.new_folder(),
        buckets=_choose_bucket_count(draft.row_count),
    )
    snapshot_df = repartition_by_key(
        table.keyed_rows_after(draft),
        snapshot_draft.primary_key,
        snapshot_draft.buckets,
    )
    snapshot_df = _sort_for_write(snapshot_df, snapshot_draft)
    write_with_metrics(
        snapshot_df,
        table.path_of(snapshot_draft.snapshot),
        _make_writer(table, snapshot_draft),
    )
    return snapshot_draft
