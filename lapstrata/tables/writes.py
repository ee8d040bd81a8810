"""Write operations that create a new table version: append, overwrite and apply changes.

The ``metadata`` keyword arguments are recorded in the commit; see ``Commit`` for the fields.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from lapstrata.errors import SchemaMismatchError
from lapstrata.frames import write_with_metrics
from lapstrata.functions.sql_text import quoted
from lapstrata.tables.folders import column_names, parse_column_types
from lapstrata.tables.history import Commit
from lapstrata.tables.table import Table

log = logging.getLogger(__name__)


def append(table: Table, rows: DataFrame, **metadata: Any) -> Commit:
    """Append all rows, matching columns by name. Existing rows are unchanged."""
    folder = table.new_folder()
    count = write_with_metrics(conform_to_schema(table, rows), table.path_of(folder))[
        "rows"
    ]
    return append_folder(table, folder, count, **metadata)


def append_folder(table: Table, folder: str, count: int, **metadata: Any) -> Commit:
    """Commit an append of ``count`` rows already written to one of the table's data folders."""
    metadata |= {"inserts": folder if count else None, "rows_inserted": count}
    head = table.head
    return table.commit(head.draft_next("APPEND", head.row_count + count, **metadata))


def overwrite(table: Table, rows: DataFrame, **metadata: Any) -> Commit:
    """Replace the table's data and schema, creating it if needed. Old versions stay readable."""
    ddl = rows.schema.toNullable().toDDL()
    if not table.exists():
        table.create(ddl)
    folder = table.new_folder()
    count = write_with_metrics(rows, table.path_of(folder))["rows"]
    draft = table.head.draft_next(
        "OVERWRITE", count, snapshot=folder, ddl=ddl, **metadata
    )
    return table.commit(draft)


def apply_changes(
    table: Table, changes: DataFrame, key: Sequence[str], **metadata: Any
) -> Commit:
    """Apply rows whose ``change_type`` is "insert", "update" or "delete" in a single commit.

    This rewrites the whole table, so it suits aggregate tables rather than their source tables.
    """
    head = table.head
    unchanged_df = table.read(head.version).join(changes, list(key), "left_anti")
    changed_df = conform_to_schema(table, changes, carry=["change_type"])
    folder = table.new_folder()
    counts = write_with_metrics(
        unchanged_df.unionByName(changed_df, allowMissingColumns=True),
        table.path_of(folder),
        keep="change_type IS DISTINCT FROM 'delete'",
        rows_inserted="count_if(change_type = 'insert')",
        rows_updated="count_if(change_type = 'update')",
        rows_deleted="count_if(change_type = 'delete')",
    )
    row_count = counts.pop("rows") - counts["rows_deleted"]
    return table.commit(
        head.draft_next("REFRESH", row_count, snapshot=folder, **counts, **metadata)
    )


def conform_to_schema(
    table: Table, rows: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Cast rows to the table's schema by column name, passing through the ``carry`` columns."""
    check_columns(table, [name for name in rows.columns if name not in carry])
    types = parse_column_types(table.head.ddl)
    casts = (
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in types.items()
    )
    return rows.selectExpr(*casts, *carry)


def check_columns(table: Table, input_columns: Sequence[str]) -> None:
    """Raise if the input is missing any table columns, and warn about extra columns."""
    table_columns = column_names(table.head.ddl)
    if missing := [name for name in table_columns if name not in input_columns]:
        raise SchemaMismatchError(
            f"rows for {table.full_name} lack the columns {missing}"
        )
    if extra := [name for name in input_columns if name not in table_columns]:
        log.warning("%s has no columns %s; they are not stored", table.full_name, extra)
