"""Schema inference for CSV files whose columns aren't declared in the control file.

Only int, bigint, double and date are inferred. Times of day and durations remain strings, so the
result never depends on the run date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lapstrata.functions.csv_cells import CELL_TYPES, strict_cast, text_of
from lapstrata.functions.sql_text import string_array, string_literal
from lapstrata.functions.stamps import DELIVERED_AT
from lapstrata.sources.control import RESERVED_COLUMNS, ColumnSpec, TableSpec
from lapstrata.sources.csv_files import CsvSource, Deliveries
from lapstrata.sources.csv_headers import case_by_table_sql
from lapstrata.sources.csv_records import split_lines

# Each cell gets a bitmask of compatible types; a column's mask is the bitwise AND over its cells.
_TYPE_BITS = {name: 1 << bit for bit, name in enumerate(CELL_TYPES) if name != "string"}
_WIDER_TYPES = {"int": ("bigint", "double"), "bigint": ("double",)}


@dataclass(frozen=True)
class InferredSchema:
    """The inferred type of every column in a delivery's headers, and its most common header."""

    types: Mapping[str, str]
    header: Sequence[str]

    def layout_to_store(self, spec: TableSpec) -> TableSpec:
        """Return a spec with the most common header's columns, excluding unsupported names."""
        canonical_names = {
            name.lower(): name for name in (*reversed(self.header), *spec.primary_key)
        }
        valid_names = {
            name
            for lower_name, name in canonical_names.items()
            if lower_name not in RESERVED_COLUMNS and not name.startswith("_")
        }
        return spec.with_types(
            {name: self.types[name] for name in self.header if name in valid_names}
        )

    def layout_to_check(self, spec: TableSpec) -> TableSpec:
        """Return a spec for validation, with every inferred column under a generated name."""
        aliases = {header: f"column_{index}" for index, header in enumerate(self.types)}
        ordered_names = dict.fromkeys([*self.header, *sorted(self.types)])
        columns = tuple(
            ColumnSpec(aliases[name], self.types[name], name) for name in ordered_names
        )
        primary_key = tuple(map(aliases.get, spec.primary_key))
        return replace(spec, columns=columns, primary_key=primary_key, guessed=True)


def infer_batch_types(source: CsvSource, specs: Sequence[TableSpec]) -> DataFrame:
    """Infer the narrowest type of each column in each batch from all its non-empty cells.

    ``raw_type`` treats the missing-value marker as ordinary text, ``marker_type`` ignores it, and
    ``marker_cells`` counts it. Lines with bad quoting or the wrong number of cells are excluded.
    """
    headers = case_by_table_sql(
        "_file_name", specs, lambda spec: string_array(spec.headers)
    )
    cells_df = (
        split_lines(source.lines(specs))
        .filter("_verdict IS NULL")
        .selectExpr("*", f"{_missing_marker_sql(specs)} AS marker")
        .selectExpr("*", "posexplode(_positions) AS (column_no, position)")
        .selectExpr("*", "get(_cells, position) AS text")
        .selectExpr(
            "*",
            "text = marker AND text != '' AS marked",
            f"{_type_mask_sql('text')} AS fit",
        )
    )
    column_stats_df = cells_df.groupBy("_file_name", DELIVERED_AT, "column_no").agg(
        expr("bit_and(fit) AS raw_fit"),
        expr("bit_and(if(marked, NULL, fit)) AS marker_fit"),
        expr("count_if(marked) AS marker_cells"),
    )
    return column_stats_df.selectExpr(
        "_file_name AS file_name",
        DELIVERED_AT,
        f"get({headers}, column_no) AS column_name",
        f"{_narrowest_type_sql('raw_fit')} AS raw_type",
        f"{_narrowest_type_sql('marker_fit')} AS marker_type",
        "marker_cells",
    )


def infer_initial_schemas(
    source: CsvSource, specs: Sequence[TableSpec], deliveries: Deliveries | None = None
) -> dict[str, InferredSchema]:
    """Infer a schema for each file name from its oldest delivery with well-formed data lines.

    All tables are read in a single scan. If a table has no such lines, its oldest usable header is
    used with string columns. Tables without a usable header are omitted.
    """
    if not specs:
        return {}
    delivery_key = ["_file_name", DELIVERED_AT]
    file_key = [*delivery_key, "file_id"]
    agg_exprs = (expr("bit_and(fit) AS fit"), expr("bool_or(filled) AS filled"))
    file_schemas_df = (
        split_lines(source.lines(specs, deliveries))
        .filter("_positions IS NOT NULL AND (_line_no = 1 OR _verdict IS NULL)")
        .selectExpr(
            *file_key,
            "_line_no > 1 AS filled",
            "posexplode(_cells) AS (position, text)",
        )
        .selectExpr(
            "*",
            f"if(filled AND text != {_missing_marker_sql(specs)}, {_type_mask_sql('text')}, NULL) AS fit",
        )
        .groupBy(
            *file_key, "position", expr(f"if(filled, NULL, {text_of('text')}) AS name")
        )
        .agg(*agg_exprs)
        .groupBy(*file_key, "position")
        .agg(*agg_exprs, F.max("name").alias("name"))
        .groupBy(*file_key)
        .agg(expr("sort_array(collect_list((position, name, fit, filled))) AS columns"))
    )
    initial_schemas_df = (
        file_schemas_df.selectExpr(
            *delivery_key, "columns.name AS header", "inline(columns)"
        )
        .groupBy(*delivery_key, "header", "name")
        .agg(*agg_exprs, expr("-count(*) AS rarity"))
        .groupBy(*delivery_key, "name")
        .agg(*agg_exprs, expr("min((rarity, header)) AS usual"))
        .groupBy(*delivery_key)
        .agg(
            expr(f"collect_list((name, {_narrowest_type_sql('fit')})) AS types"),
            expr("min(usual).header AS header"),
            expr("NOT bool_or(filled) AS bare"),
        )
        .groupBy("_file_name")
        .agg(expr(f"min_by((types, header), (bare, {DELIVERED_AT}))"))
    )
    return {
        name: InferredSchema(dict(types), header)
        for name, (types, header) in initial_schemas_df.collect()
    }


def _missing_marker_sql(specs: Sequence[TableSpec]) -> str:
    return case_by_table_sql(
        "_file_name", specs, lambda spec: string_literal(spec.missing_marker)
    )


def _type_mask_sql(cell: str) -> str:
    cases = (
        f"WHEN {strict_cast(cell, name)} IS NOT NULL "
        f"THEN {bit + sum(map(_TYPE_BITS.get, _WIDER_TYPES.get(name, ())))}"
        for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {' '.join(cases)} WHEN {cell} != '' THEN 0 END"


def _narrowest_type_sql(type_mask: str) -> str:
    cases = " ".join(
        f"WHEN {type_mask} & {bit} > 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {cases} ELSE 'string' END"
