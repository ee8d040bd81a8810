"""Bronze layer: idempotent, append-only ingestion of timestamped batches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from lapstrata.frames import (
    MAX_BATCHES_PER_PASS,
    PART_COLUMN,
    part_folder,
    run_concurrently,
    union_all,
    write_parts,
)
from lapstrata.functions.sql_text import quoted, string_literal
from lapstrata.functions.stamps import (
    DELIVERED_AT,
    INGESTED_AT,
    stamp_literal,
    timestamp_position,
)
from lapstrata.plans import quarantine
from lapstrata.sources.control import RESERVED_COLUMNS, TableSpec
from lapstrata.sources.csv_files import CsvSource
from lapstrata.sources.csv_records import VALIDATION_COLUMNS, VALID, cast_lines
from lapstrata.sources.csv_types import infer_initial_schemas
from lapstrata.sources.feeds import Feed
from lapstrata.tables.folders import parse_column_types
from lapstrata.tables.lake import Lake
from lapstrata.tables.table import Table
from lapstrata.tables.writes import append_folder, check_columns, conform_to_schema


class DeliveryOutcome(NamedTuple):
    """Row counts from ingesting one batch into a bronze table."""

    stamp: datetime
    rows_offered: int
    rows_inserted: int
    table_rows: int


def ingest_feed(lake: Lake, feed: Feed) -> list[DeliveryOutcome]:
    """Ingest each batch of a Parquet feed into its bronze table, oldest first.

    Batches whose timestamp is already in the table are skipped. The rest share one scan of the
    feed, and each is committed as its own table version.
    """
    table = lake.table(f"bronze.{feed.spec.table_name}").create_like(
        feed.read_batches([])
    )
    outcomes = []
    for timestamps in batched(feed.batch_sizes(), MAX_BATCHES_PER_PASS):
        written = _write_batches(table, feed, sorted(set(timestamps) - table.batches()))
        for ts in timestamps:
            rows_inserted = 0
            if ts in written:
                rows_inserted = append_folder(
                    table, *written[ts], batches=[ts]
                ).rows_inserted
            outcomes.append(
                DeliveryOutcome(
                    ts, feed.batch_sizes()[ts], rows_inserted, table.head.row_count
                )
            )
    table.publish()
    return outcomes


def ingest_csv(
    lake: Lake, specs: Iterable[TableSpec], source: CsvSource, step: str | None = None
) -> None:
    """Append new batches of CSV files to their bronze tables.

    All but large tables share one scan of the source, and each file is parsed once. Batches are
    committed last, after bad lines and rejected files are quarantined, so an interrupted load is
    safe to rerun. A table with no declared columns is created from its first usable file; until
    then its files are only logged.

    Streaming runs pass their ``step``, and a batch may then span several steps. A batch run skips
    an entire batch if an earlier batch run committed it. Otherwise only previously ingested files
    are skipped.
    """
    specs = list(specs)
    targets = _prepare_targets(lake, specs, source, step)
    backlog = sorted({ts for target in targets for ts in target.pending})
    for timestamps in batched(backlog, MAX_BATCHES_PER_PASS):
        pass_targets = (
            replace(target, pending=sorted({*target.pending} & {*timestamps}))
            for target in targets
        )
        for group in _group_compatible_targets(
            (target for target in pass_targets if target.pending), source
        ):
            _ingest_group(lake, group, source, step)
    source.release()
    table_names = [
        *(f"bronze.{spec.table_name}" for spec in specs),
        *quarantine.TABLE_NAMES,
    ]
    run_concurrently(
        lake.spark, Table.publish, filter(Table.exists, map(lake.table, table_names))
    )


def ingest_report(lake: Lake) -> DataFrame:
    """Count the files, rejected files, bad lines and stored rows per table and CSV batch."""
    return (
        quarantine.get_file_log_table(lake)
        .read()
        .groupBy("table_name", INGESTED_AT)
        .agg(
            count("*").alias("files"),
            count_if(~F.col("usable")).alias("refused_files"),
            F.sum("bad_lines").alias("bad_lines"),
            F.sum("rows_stored").alias("rows_stored"),
        )
    )


def resolve_stored_schema(table: Table, spec: TableSpec) -> TableSpec:
    """Populate a spec that declares no columns with the schema of its existing bronze table."""
    return spec.with_types(_get_stored_types(table))


def _write_batches(
    table: Table, feed: Feed, timestamps: Sequence[datetime]
) -> dict[datetime, tuple[str, int]]:
    """Write batches to the table's data folders and return each batch's folder and row count."""
    if not timestamps:
        return {}
    part_sql = f"{timestamp_position(INGESTED_AT, timestamps)} - 1 AS {PART_COLUMN}"
    df = conform_to_schema(
        table,
        feed.read_batches(timestamps).selectExpr("*", part_sql),
        carry=[PART_COLUMN],
    )
    folder = table.new_folder()
    row_counts = write_parts(df, table.path_of(folder), len(timestamps))
    return {
        ts: (part_folder(folder, part), row_counts[part])
        for part, ts in enumerate(timestamps)
    }


@dataclass(frozen=True)
class _IngestTarget:
    """A bronze table with its stored column types and pending batches."""

    spec: TableSpec
    table: Table
    types: Mapping[str, str]
    pending: Sequence[datetime]

    def agrees_with(self, other: _IngestTarget) -> bool:
        """Return whether both targets parse and store their shared columns the same way."""
        return self.spec.missing_marker == other.spec.missing_marker and all(
            (col.name, col.type, self.types.get(col.name))
            == (other_col.name, other_col.type, other.types.get(other_col.name))
            for col in self.spec.columns
            for other_col in other.spec.columns
            if col.name.lower() == other_col.name.lower()
        )


def _get_stored_types(table: Table) -> dict[str, str]:
    column_types = parse_column_types(table.head.ddl)
    return {
        name: dtype
        for name, dtype in column_types.items()
        if name not in RESERVED_COLUMNS
    }


def _prepare_targets(
    lake: Lake, specs: Sequence[TableSpec], source: CsvSource, step: str | None
) -> list[_IngestTarget]:
    """Find each table's pending batches and create tables with a declared or inferred schema."""
    tables = {spec: lake.table(f"bronze.{spec.table_name}") for spec in specs}
    pending = dict(source.batches([spec.file_name for spec in specs]))
    for spec, table in tables.items():
        commits = table.ancestry() if table.exists() else ()
        committed = {
            ts for commit in commits if commit.step == step for ts in commit.batches
        }
        pending[spec.file_name] = sorted({*pending[spec.file_name]} - committed)
    schemaless = [
        spec
        for spec, table in tables.items()
        if not spec.columns and not table.exists()
    ]
    inferred_schemas = infer_initial_schemas(
        source, [spec for spec in schemaless if pending[spec.file_name]], pending
    )

    def prepare_target(spec: TableSpec) -> _IngestTarget:
        table = tables[spec]
        if spec.file_name in inferred_schemas:
            spec = inferred_schemas[spec.file_name].layout_to_store(spec)
        elif spec in schemaless:
            return _IngestTarget(spec, table, {}, pending[spec.file_name])
        elif not spec.columns:
            spec = resolve_stored_schema(table, spec)
        table.create(f"{spec.ddl}, file_id bigint, {INGESTED_AT} timestamp_ntz")
        check_columns(table, [*spec.column_names, "file_id", INGESTED_AT])
        return _IngestTarget(
            spec, table, _get_stored_types(table), pending[spec.file_name]
        )

    return run_concurrently(lake.spark, prepare_target, specs)


def _group_compatible_targets(
    targets: Iterable[_IngestTarget], source: CsvSource
) -> list[list[_IngestTarget]]:
    """Group targets with compatible schemas. Usually they are all compatible.

    Each line is cast and written with every column in its group, so a large table gets its own.
    """
    groups: list[list[_IngestTarget]] = []
    standalone_groups: list[list[_IngestTarget]] = []
    for target in targets:
        if source.is_bulky(target.spec.file_name, target.pending):
            standalone_groups.append([target])
        elif group := next(
            (
                candidate
                for candidate in groups
                if all(map(target.agrees_with, candidate))
            ),
            None,
        ):
            group.append(target)
        else:
            groups.append([target])
    return groups + standalone_groups


def _ingest_group(
    lake: Lake, targets: Sequence[_IngestTarget], source: CsvSource, step: str | None
) -> None:
    """Parse, write, audit and commit the pending batches of a group of tables.

    Partition 0 of the output folder holds headers and bad lines. Every other partition holds the
    valid rows for one batch of one table.
    """
    specs = [target.spec for target in targets]
    lines = source.lines(
        specs, {target.spec.file_name: target.pending for target in targets}
    )
    ingested_files = [
        target.table.read_batches(started_batches).select("file_id")
        for target in targets
        if target.types
        and (started_batches := target.table.batches() & {*target.pending})
    ]
    if ingested_files:
        lines = lines.join(union_all(ingested_files).distinct(), "file_id", "left_anti")

    batches = [
        (target, ts) for target in targets if target.types for ts in target.pending
    ]
    when_clauses = " ".join(
        f"WHEN {DELIVERED_AT} = {stamp_literal(ts)} "
        f"AND _file_name = {string_literal(target.spec.file_name)} THEN {part}"
        for part, (target, ts) in enumerate(batches, start=1)
    )
    is_valid = f"_verdict = '{VALID}'"
    column_types = {
        quoted(name): dtype
        for target in targets
        for name, dtype in target.types.items()
    }
    parsed_df = cast_lines(lines, specs).selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()),
        "file_id",
        f"{DELIVERED_AT} AS {INGESTED_AT}",
        *(
            f"if({is_valid}, NULL, {name}) AS {name}"
            for name in VALIDATION_COLUMNS
            if name != "file_id"
        ),
        f"CASE WHEN NOT {is_valid} THEN 0 {when_clauses} END AS {PART_COLUMN}",
    )
    host_table = targets[0].table
    folder = host_table.new_shared_folder()
    row_counts = write_parts(parsed_df, host_table.path_of(folder), 1 + len(batches))
    source.release()
    _write_audit_records(lake, specs, host_table, folder)

    def commit_batches(target: _IngestTarget) -> None:
        for part, (batch_target, ts) in enumerate(batches, start=1):
            if batch_target is target:
                batch_folder = part_folder(folder, part)
                append_folder(
                    target.table,
                    batch_folder,
                    row_counts[part],
                    batches=[ts],
                    step=step,
                )

    run_concurrently(lake.spark, commit_batches, targets)


def _write_audit_records(
    lake: Lake, specs: Sequence[TableSpec], host_table: Table, folder: str
) -> None:
    written_df = host_table.scan(
        [folder],
        f"{', '.join(map(' '.join, VALIDATION_COLUMNS.items()))}, {PART_COLUMN} int",
    )
    validation_df = written_df.filter(f"{PART_COLUMN} = 0")
    file_summaries = quarantine.summarise_file_headers(validation_df, specs)
    line_counts = written_df.groupBy("file_id").agg(
        expr(f"count_if({PART_COLUMN} > 0) AS rows_stored"),
        expr(f"count_if({PART_COLUMN} = 0) - 1 AS bad_lines"),
    )
    audit_writes = [
        (quarantine.get_bad_lines_table(lake), quarantine.bad_lines(validation_df)),
        (
            quarantine.get_rejected_files_table(lake),
            file_summaries.filter("NOT usable"),
        ),
        (
            quarantine.get_file_log_table(lake),
            file_summaries.join(line_counts, "file_id"),
        ),
    ]
    run_concurrently(
        lake.spark,
        lambda table_and_df: quarantine.insert_new_rows(*table_and_df),
        audit_writes,
    )
