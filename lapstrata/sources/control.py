"""Parse the YAML control file, which lists the tables to load and their files, keys and schemas."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from importlib.resources import files
from typing import Any

import yaml
from pyspark.sql import SparkSession

from lapstrata.errors import ControlFileError
from lapstrata.functions.csv_cells import CELL_TYPES
from lapstrata.functions.sql_text import quoted
from lapstrata.functions.stamps import DELIVERED_AT, INGESTED_AT, PROCESSED_AT
from lapstrata.functions.values import MISSING_MARKER
from lapstrata.storage import Location

RESERVED_COLUMNS = ("file_id", DELIVERED_AT, INGESTED_AT, PROCESSED_AT)

_SETTING_CHOICES = {
    "when_matched": ("replace", "keep"),
    "repeated_keys": ("screen", "refuse"),
}
_SETTINGS = (*_SETTING_CHOICES, "missing_marker")


@dataclass(frozen=True)
class ColumnSpec:
    """A target column's name, SQL type and source CSV header."""

    name: str
    type: str
    header: str


@dataclass(frozen=True)
class TableSpec:
    """Configuration for one table in the control file.

    Without ``columns``, the schema is inferred from the first delivery. ``when_matched`` controls
    whether an incoming row overwrites the existing row with the same key. ``repeated_keys``
    controls how duplicate keys within a batch are handled: "screen" deduplicates identical rows
    and quarantines conflicting ones, while "refuse" fails the merge. CSV fields that are empty or
    equal to ``missing_marker`` are read as null. ``guessed`` is true if the schema was inferred.
    """

    table_name: str
    file_name: str
    primary_key: tuple[str, ...]
    columns: tuple[ColumnSpec, ...] = ()
    when_matched: str = "replace"
    repeated_keys: str = "screen"
    missing_marker: str = MISSING_MARKER
    guessed: bool = False

    def __post_init__(self) -> None:
        context = f"table {self.table_name!r}"
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.table_name):
            raise ControlFileError(
                f"{context}: use only letters, digits and underscores in its name"
            )
        for setting, allowed in _SETTING_CHOICES.items():
            if getattr(self, setting) not in allowed:
                raise ControlFileError(f"{context}: {setting} must be one of {allowed}")
        if not isinstance(self.missing_marker, str) or '"' in self.missing_marker:
            raise ControlFileError(
                f"{context}: missing_marker must be text without double quotes"
            )
        _require_unique(self.primary_key, f"{context}: key column")
        if self.columns:
            self._check_columns(context)

    def _check_columns(self, context: str) -> None:
        _require_unique(
            (name.lower() for name in self.column_names), f"{context}: column"
        )
        _require_unique(self.headers, f"{context}: header")
        for column in self.columns:
            if column.name.lower() in RESERVED_COLUMNS or column.name.startswith("_"):
                raise ControlFileError(
                    f"{context}: the column name {column.name!r} is reserved"
                )
            if not self.is_parquet and column.type not in CELL_TYPES:
                raise ControlFileError(
                    f"{context}: the type of {column.name} must be in {CELL_TYPES}"
                )
        if unknown := [
            name for name in self.primary_key if name not in self.column_names
        ]:
            raise ControlFileError(
                f"{context}: key columns {unknown} are not among its columns"
            )

    @property
    def is_parquet(self) -> bool:
        return self.file_name.endswith(".parquet")

    @property
    def is_declared(self) -> bool:
        return bool(self.columns) and not self.guessed

    @property
    def key_headers(self) -> tuple[str, ...]:
        header_by_column = dict(zip(self.column_names, self.headers))
        return tuple(header_by_column.get(name, name) for name in self.primary_key)

    @property
    def needed_headers(self) -> Sequence[str]:
        """The column names required in a file's header."""
        return self.headers if self.is_declared else self.key_headers

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def headers(self) -> list[str]:
        return [column.header for column in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(column.name)} {column.type}" for column in self.columns
        )

    def with_types(self, column_types: Mapping[str, str]) -> TableSpec:
        """Return a copy with the given column types, using header names as column names."""
        columns = (
            ColumnSpec(name, column_type, name)
            for name, column_type in column_types.items()
        )
        return replace(self, columns=tuple(columns), guessed=not self.is_declared)

    def without_columns(self) -> TableSpec:
        """Return a copy without column definitions, so that its schema is inferred."""
        return replace(self, columns=(), primary_key=self.key_headers, guessed=False)


Control = dict[str, TableSpec]


def parse_control(text: str) -> Control:
    """Parse and validate a control file, returning its table specs by name in the order listed."""
    try:
        document = yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ControlFileError(
            f"the control file is not valid YAML: {error}"
        ) from error
    _check_keys(document, "the control file", required=("tables",))
    specs = [
        _parse_table_spec(entry)
        for entry in _require_non_empty_list(document["tables"], "tables")
    ]
    _require_unique((spec.table_name.lower() for spec in specs), "table")
    _require_unique((spec.file_name for spec in specs), "file")
    return {spec.table_name: spec for spec in specs}


def read_control(spark: SparkSession, path: str) -> Control:
    """Read a control file from any path accessible to Spark."""
    location = Location(spark, path)
    if not location.is_file():
        raise ControlFileError(f"there is no control file {path}")
    return parse_control(location.read_text())


def series_control() -> Control:
    """Return table specs for the ten Parquet feeds exported by racing series."""
    return dict(_read_packaged_control("series_feeds.yaml"))


def club_control() -> Control:
    """Return table specs for the five CSV files uploaded by club series."""
    return dict(_read_packaged_control("club_files.yaml"))


def archive_control() -> Control:
    """Return table specs for a full archive's fourteen CSV files, none with a declared schema."""
    return dict(_read_packaged_control("archive_files.yaml"))


@cache
def _read_packaged_control(file_name: str) -> Control:
    return parse_control(
        files(__package__).joinpath(file_name).read_text(encoding="utf-8")
    )


def _parse_table_spec(entry: Any) -> TableSpec:
    required = ("table_name", "file_name", "primary_key")
    _check_keys(entry, "a table entry", required, optional=("columns", *_SETTINGS))
    name = _require_string(entry["table_name"], "table_name")
    column_entries = (
        _require_non_empty_list(entry["columns"], f"columns of {name}")
        if "columns" in entry
        else []
    )
    columns = tuple(_parse_column_spec(column, name) for column in column_entries)
    primary_key = [
        _require_string(column, f"primary_key of {name}")
        for column in _require_non_empty_list(
            entry["primary_key"], f"primary_key of {name}"
        )
    ]
    settings = {setting: entry[setting] for setting in _SETTINGS if setting in entry}
    return TableSpec(
        name,
        _require_string(entry["file_name"], "file_name"),
        tuple(primary_key),
        columns,
        **settings,
    )


def _parse_column_spec(entry: Any, table_name: str) -> ColumnSpec:
    context = f"a column of {table_name}"
    _check_keys(entry, context, required=("name", "type"), optional=("header",))
    name = _require_string(entry["name"], context)
    header = _require_string(entry.get("header", name), context)
    return ColumnSpec(name, _require_string(entry["type"], context).lower(), header)


def _check_keys(
    entry: Any, context: str, required: Sequence[str], optional: Sequence[str] = ()
) -> None:
    if not isinstance(entry, dict):
        raise ControlFileError(
            f"{context} must be a mapping with the keys {list(required)}"
        )
    if unknown := [key for key in entry if key not in (*required, *optional)]:
        raise ControlFileError(f"{context} has the unknown keys {unknown}")
    if missing := [key for key in required if key not in entry]:
        raise ControlFileError(f"{context} lacks the keys {missing}")


def _require_non_empty_list(value: Any, context: str) -> list:
    if not isinstance(value, list) or not value:
        raise ControlFileError(f"{context} must be a list with at least one entry")
    return value


def _require_string(value: Any, context: str) -> str:
    if not isinstance(value, str) or not value:
        raise ControlFileError(f"{context}: expected text, found {value!r}")
    return value


def _require_unique(names: Iterable[str], context: str) -> None:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ControlFileError(f"{context} {duplicates[0]!r} is listed more than once")
