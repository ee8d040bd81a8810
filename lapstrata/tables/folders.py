"""Resolve the data folders of a table version and build its merge-on-read query."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql.types import StructType

from lapstrata.functions.sql_text import quoted
from lapstrata.tables.history import Commit

# Stored with merged rows to identify the latest update for each key.
VERSION_COLUMN = "_version"


class DataFolders(NamedTuple):
    """The folders holding base rows, updates to them, and rows with a null in their key."""

    base: Sequence[str] = ()
    updates: Sequence[str] = ()
    keyless: Sequence[str] = ()

    @classmethod
    def of(cls, commits: Iterable[Commit]) -> DataFolders:
        """Resolve the active data folders from commits ordered newest first."""
        base, updates, keyless = [], [], []
        found_snapshot = False
        for commit in commits:
            keyless.append(commit.keyless)
            if not found_snapshot:
                found_snapshot = commit.snapshot is not None
                base.append(commit.snapshot if found_snapshot else commit.inserts)
                updates.append(None if found_snapshot else commit.updates)
            if commit.snapshot and commit.operation != "MERGE":
                break
        return cls(
            *(list(filter(None, folders)) for folders in (base, updates, keyless))
        )

    def by_kind(self) -> dict[str, Sequence[str]]:
        return {kind: folders for kind, folders in self._asdict().items() if folders}

    def query(self, commit: Commit) -> str:
        """Build a SQL template for the current rows, with a placeholder per ``by_kind`` key."""
        columns = list(map(_quote_for_template, column_names(commit.ddl)))
        key_columns = list(map(_quote_for_template, commit.primary_key))
        latest_exprs = (
            name if name in key_columns else f"max_by({name}, {VERSION_COLUMN})"
            for name in columns
        )
        anti_join = (
            f"LEFT ANTI JOIN {{updates}} USING ({', '.join(key_columns)})"
            if self.updates
            else ""
        )
        selects = {
            "base": f"SELECT {', '.join(columns)} FROM {{base}} {anti_join}",
            "updates": f"SELECT {', '.join(latest_exprs)} FROM {{updates}} GROUP BY {', '.join(key_columns)}",
            "keyless": f"SELECT {', '.join(columns)} FROM {{keyless}}",
        }
        union_sql = " UNION ALL ".join(selects[kind] for kind in self.by_kind())
        return f"SELECT * FROM ({union_sql}) AS current_rows ({', '.join(columns)})"


def column_names(ddl: str) -> list[str]:
    return StructType.fromDDL(ddl).names


def parse_column_types(ddl: str) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(ddl)
    }


def _quote_for_template(name: str) -> str:
    return quoted(name).replace("{", "{{").replace("}", "}}")
