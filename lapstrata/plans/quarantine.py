"""Quarantine and audit tables for bronze ingestion: bad lines, rejected files and the file log.

All three tables are written with insert-only merges on their primary keys, so rerunning an
interrupted load does not create duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapstrata.functions.sql_text import string_literal
from lapstrata.functions.stamps import DELIVERED_AT, INGESTED_AT
from lapstrata.sources.control import TableSpec
from lapstrata.sources.csv_headers import case_by_table_sql, with_header_findings
from lapstrata.sources.csv_records import VALID, USABLE_HEADER
from lapstrata.tables.folders import column_names
from lapstrata.tables.lake import Lake
from lapstrata.tables.merges import merge
from lapstrata.tables.table import Table

BAD_LINES = "quarantine.bad_lines"
REJECTED_FILES = "quarantine.refused_files"
FILE_LOG = "audit.ingested_files"
TABLE_NAMES = (BAD_LINES, REJECTED_FILES, FILE_LOG)

_FILE_SCHEMA = (
    f"file_id bigint, file_name string, file_path string, {INGESTED_AT} timestamp_ntz"
)
_FILE_METADATA_EXPRS = (
    "file_id",
    "_file_name AS file_name",
    "_path AS file_path",
    f"{DELIVERED_AT} AS {INGESTED_AT}",
)
_FINDINGS_SCHEMA = "findings array<struct<finding: string, column_name: string>>"


def get_bad_lines_table(lake: Lake) -> Table:
    ddl = f"{_FILE_SCHEMA}, line_no bigint, reason string, raw_line string"
    return lake.table(BAD_LINES).create(ddl, ["file_id", "line_no"])


def get_rejected_files_table(lake: Lake) -> Table:
    ddl = f"{_FILE_SCHEMA}, header string, {_FINDINGS_SCHEMA}"
    return lake.table(REJECTED_FILES).create(ddl, ["file_id"])


def get_file_log_table(lake: Lake) -> Table:
    stats_ddl = "usable boolean, rows_stored bigint, bad_lines bigint"
    ddl = f"{_FILE_SCHEMA}, table_name string, {stats_ddl}, {_FINDINGS_SCHEMA}"
    return lake.table(FILE_LOG).create(ddl, ["file_id"])


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the data lines that failed validation."""
    return validated_df.filter(f"_line_no > 1 AND _verdict != '{VALID}'").selectExpr(
        *_FILE_METADATA_EXPRS,
        "_line_no AS line_no",
        "_verdict AS reason",
        "_line AS raw_line",
    )


def summarise_file_headers(
    validated_df: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return one row per file with a ``usable`` flag and any schema mismatches in its header."""
    table_name = case_by_table_sql(
        "_file_name", specs, lambda spec: string_literal(spec.table_name)
    )
    headers_df = validated_df.filter("_line_no = 1").selectExpr(
        *_FILE_METADATA_EXPRS,
        f"{table_name} AS table_name",
        "_line AS header",
        f"_verdict = '{USABLE_HEADER}' AS usable",
    )
    return with_header_findings(headers_df, specs)


def insert_new_rows(table: Table, df: DataFrame) -> None:
    """Insert rows into a quarantine or audit table, skipping keys that already exist."""
    # Rebalance to avoid small files: each parsing task produces only a few of these rows.
    rebalanced_df = df.select(*column_names(table.head.ddl)).hint("rebalance")
    merge(table, rebalanced_df, when_matched="keep")
