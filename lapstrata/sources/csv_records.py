"""Parse CSV lines into typed rows, with a validation status per line instead of silent nulls."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from lapstrata.functions.csv_cells import (
    split_csv_line,
    strict_cast,
    has_value,
    parse_cell,
)
from lapstrata.functions.sql_text import evaluate_once, quoted
from lapstrata.functions.stamps import DELIVERED_AT
from lapstrata.sources.control import TableSpec
from lapstrata.sources.csv_files import CsvSource
from lapstrata.sources.csv_headers import case_by_table_sql

# Validation statuses for a header line.
USABLE_HEADER = "usable_header"
UNUSABLE_HEADER = "unusable_header"
# Validation statuses for a data line: the first error that applies, or VALID.
QUOTING_ERROR = "quoting"
CELL_COUNT_ERROR = "cell_count"
CELL_TYPE_ERROR = "cell_type"
VALID = "sound"

VALIDATION_COLUMNS = {
    "file_id": "bigint",
    "_file_name": "string",
    "_path": "string",
    DELIVERED_AT: "timestamp_ntz",
    "_line_no": "bigint",
    "_line": "string",
    "_verdict": "string",
}


def read_csv(source: CsvSource, spec: TableSpec) -> DataFrame:
    """Return the valid lines of a table's usable files as typed rows, each with its ``file_id``."""
    valid_df = parse_lines(source, spec).filter(f"_verdict = '{VALID}'")
    return valid_df.selectExpr("file_id", *map(quoted, spec.column_names))


def parse_lines(source: CsvSource, spec: TableSpec) -> DataFrame:
    """Parse a table's header and data lines into VALIDATION_COLUMNS and its typed columns."""
    return cast_lines(source.lines([spec]), [spec])


def cast_lines(lines_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Parse lines into VALIDATION_COLUMNS and the typed columns of all the given tables.

    Each line populates only the columns of its own table. The tables must use the same
    missing-value marker, and columns with the same name must have the same type.
    """
    marker = specs[0].missing_marker
    types = {column.name: column.type for spec in specs for column in spec.columns}
    # Cast all cells of the same type in one loop. One expression per column would generate a
    # method too large for the JVM to compile.
    cell_exprs = []
    value_exprs = {}
    mismatch_exprs = ["false"]
    column_exprs = {}
    for cell_type in dict.fromkeys(types.values()):
        names = [name for name in types if types[name] == cell_type]
        indexes = case_by_table_sql(
            "_file_name", specs, partial(_column_indexes_sql, names)
        )
        cells_col, values_col = f"_{cell_type}_cells", f"_{cell_type}_values"
        cell_exprs.append(
            f"transform({indexes}, at -> get(_cells, get(_positions, at))) AS {cells_col}"
        )
        value_exprs[values_col] = (
            f"transform({cells_col}, cell -> {parse_cell('cell', cell_type, marker)}) AS {values_col}"
        )
        is_mismatch = f"(cell, value) -> value IS NULL AND {has_value('cell', marker)}"
        mismatch_exprs.append(
            f"array_contains(zip_with({cells_col}, {values_col}, {is_mismatch}), true)"
        )
        column_exprs |= {
            name: f"{values_col}[{index}] AS {quoted(name)}"
            for index, name in enumerate(names)
        }
    cells_df = split_lines(lines_df).selectExpr(*VALIDATION_COLUMNS, *cell_exprs)
    validated_df = _with_validation_status(
        cells_df.selectExpr("*", *value_exprs.values()),
        " OR ".join(mismatch_exprs),
        *value_exprs,
    )
    return validated_df.selectExpr(*VALIDATION_COLUMNS, *map(column_exprs.get, types))


def validate_lines(
    source: CsvSource, specs: Sequence[TableSpec], unlisted: bool = False
) -> DataFrame:
    """Validate the files of several tables in a single pass, returning only VALIDATION_COLUMNS."""
    lines_df = split_lines(source.lines(specs, unlisted=unlisted))
    return _with_validation_status(
        lines_df, case_by_table_sql("_file_name", specs, _type_mismatch_sql)
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Keep headers and the non-empty data lines of usable files, and split them into ``_cells``.

    ``_verdict`` is left null for lines that only need type validation.
    """
    status_expr = f"""
        CASE WHEN _line_no = 1 THEN if(_positions IS NULL, '{UNUSABLE_HEADER}', '{USABLE_HEADER}')
             WHEN _cells IS NULL THEN '{QUOTING_ERROR}'
             WHEN size(_cells) != _width THEN '{CELL_COUNT_ERROR}'
        END
    """
    return (
        lines_df.filter("_line_no = 1 OR (_positions IS NOT NULL AND _line != '')")
        .selectExpr("*", evaluate_once(split_csv_line("_line"), "_cells"))
        .selectExpr("*", f"{status_expr} AS _verdict")
    )


def _column_indexes_sql(names: Sequence[str], spec: TableSpec) -> str:
    """Build SQL for the indexes of the given columns in a table's schema, with -1 if absent."""
    index_by_name = {name: index for index, name in enumerate(spec.column_names)}
    return f"array({', '.join(str(index_by_name.get(name, -1)) for name in names)})"


def _type_mismatch_sql(spec: TableSpec) -> str:
    cell = "get(_cells, _positions[index])"
    marker = spec.missing_marker
    indexes_by_type = defaultdict(list)
    for index, column in enumerate(spec.columns):
        indexes_by_type[column.type].append(str(index))
    checks = (
        f"exists(array({', '.join(column_indexes)}), "
        f"index -> {has_value(cell, marker)} AND {strict_cast(cell, cell_type)} IS NULL)"
        for cell_type, column_indexes in indexes_by_type.items()
        if cell_type != "string"
    )
    return " OR ".join(checks) or "false"


def _with_validation_status(
    lines_df: DataFrame, mismatch_expr: str, *value_cols: str
) -> DataFrame:
    """Fill null statuses with CELL_TYPE_ERROR if ``mismatch_expr`` is true, otherwise VALID."""
    status_expr = (
        f"coalesce(_verdict, if({mismatch_expr}, '{CELL_TYPE_ERROR}', '{VALID}'))"
    )
    metadata_cols = (name for name in VALIDATION_COLUMNS if name != "_verdict")
    return lines_df.selectExpr(
        *metadata_cols, *value_cols, evaluate_once(status_expr, "_verdict")
    )
