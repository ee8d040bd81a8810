"""Validate CSV headers against the schemas declared in the control file.

Input DataFrames have one row per file, with its ``file_name`` and its ``header`` line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from lapstrata.functions.csv_cells import split_csv_line, text_of
from lapstrata.functions.sql_text import evaluate_once, string_array, string_literal
from lapstrata.sources.control import TableSpec

_DUPLICATE_COLUMNS = """
    filter(if(_declared, _layout, array_distinct(_names)),
           name -> name != '' AND size(array_remove(_names, name)) < size(_names) - 1)
"""
_HAS_UNNAMED_COLUMN = "NOT _declared AND array_contains(_names, '')"
_HELPER_COLUMNS = "_names, _layout, _needed, _declared"
_MISSING_COLUMNS = "array_except(_layout, _names)"
_EXTRA_COLUMNS = "array_except(_names, _layout)"
_IS_REORDERED = "array_intersect(_names, _layout) != array_intersect(_layout, _names)"


def header_names_sql(header: str) -> str:
    """Build SQL for a header's unquoted column names; null if the line is empty or badly quoted."""
    return f"if({header} = '', NULL, transform({split_csv_line(header)}, cell -> {text_of('cell')}))"


def case_by_table_sql(
    file_name_col: str,
    specs: Iterable[TableSpec],
    build_sql: Callable[[TableSpec], str],
) -> str:
    """Build a CASE that selects ``build_sql(spec)`` by file name; null for unlisted names."""
    cases = " ".join(
        f"WHEN {string_literal(spec.file_name)} THEN {build_sql(spec)}"
        for spec in specs
    )
    return f"CASE {file_name_col} {cases} END"


def locate_columns(files_df: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Add ``_width`` (header cell count) and ``_positions`` (header index of each schema column).

    Positions are null for an unusable file. A header must contain each declared column exactly
    once. Without a declared schema, it must contain the primary key and no empty or duplicate
    names, and missing columns get position -1.
    """
    positions = (
        "transform(_layout, name -> CAST(array_position(_names, name) AS int) - 1)"
    )
    error_count = f"size(array_except(_needed, _names)) + size({_DUPLICATE_COLUMNS}) + int({_HAS_UNNAMED_COLUMN})"
    return _with_names_and_layout(files_df, specs).selectExpr(
        f"* EXCEPT ({_HELPER_COLUMNS})",
        "size(_names) AS _width",
        f"if(_names = _layout OR {error_count} = 0, {positions}, NULL) AS _positions",
    )


def with_header_findings(files_df: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Add ``findings``, listing how each file's name or header differs from the table specs.

    Each entry is a struct of ``finding`` and, for column-level findings, ``column_name``.
    """
    findings = f"""
        CASE WHEN _layout IS NULL THEN {_findings_sql("unlisted_file")}
             WHEN _names IS NULL THEN {_findings_sql("no_header")}
             WHEN _names = _layout THEN array()
             ELSE concat({_findings_sql("missing_column", _MISSING_COLUMNS)},
                         {_findings_sql("extra_column", _EXTRA_COLUMNS)},
                         {_findings_sql("repeated_column", _DUPLICATE_COLUMNS)},
                         if({_HAS_UNNAMED_COLUMN}, {_findings_sql("unnamed_column")}, array()),
                         if({_IS_REORDERED}, {_findings_sql("reordered")}, array()))
        END AS findings
    """
    return _with_names_and_layout(files_df, specs).selectExpr(
        f"* EXCEPT ({_HELPER_COLUMNS})", findings
    )


def _with_names_and_layout(
    files_df: DataFrame, specs: Iterable[TableSpec]
) -> DataFrame:
    # Until a table's schema is inferred, only its primary key columns are known.
    sql_builders = {
        "_layout": lambda spec: string_array(spec.headers or spec.primary_key),
        "_needed": lambda spec: string_array(spec.needed_headers),
        "_declared": lambda spec: str(spec.is_declared),
    }
    helper_exprs = (
        f"{case_by_table_sql('file_name', specs, build_sql)} AS {name}"
        for name, build_sql in sql_builders.items()
    )
    return files_df.selectExpr(
        "*", evaluate_once(header_names_sql("header"), "_names"), *helper_exprs
    )


def _findings_sql(finding: str, columns: str = "array(CAST(NULL AS string))") -> str:
    entry = f"named_struct('finding', '{finding}', 'column_name', name)"
    return f"transform({columns}, name -> {entry})"
