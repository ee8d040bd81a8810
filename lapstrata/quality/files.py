"""Validate CSV files against their schemas without loading them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from lapstrata.functions.sql_text import string_literal
from lapstrata.functions.stamps import DELIVERED_AT
from lapstrata.sources import csv_records
from lapstrata.sources.control import TableSpec
from lapstrata.sources.csv_files import CsvSource
from lapstrata.sources.csv_headers import case_by_table_sql, with_header_findings
from lapstrata.sources.csv_types import infer_initial_schemas

_STATUS_BY_COUNT_COLUMN = {
    "sound_lines": csv_records.VALID,
    "quoting_faults": csv_records.QUOTING_ERROR,
    "cell_count_faults": csv_records.CELL_COUNT_ERROR,
    "cell_type_faults": csv_records.CELL_TYPE_ERROR,
}


def dry_run(source: CsvSource, specs: Sequence[TableSpec]) -> DataFrame:
    """Report line counts by status and header findings for each file, including unlisted files.

    A file that isn't ``usable`` has a ``reason``. Tables without a declared schema are validated
    against the types inferred from their first delivery.
    """
    inferred_schemas = infer_initial_schemas(
        source, [spec for spec in specs if not spec.columns]
    )
    specs = [
        (
            inferred_schemas[spec.file_name].layout_to_check(spec)
            if spec.file_name in inferred_schemas
            else spec
        )
        for spec in specs
    ]
    line_status = col("_verdict")
    line_no = col("_line_no")
    is_invalid = (line_no > 1) & (line_status != csv_records.VALID)
    file_stats_df = (
        csv_records.validate_lines(source, specs, unlisted=True)
        .withColumnsRenamed({"_file_name": "file_name", "_path": "file_path"})
        .groupBy("file_id", "file_name", "file_path", DELIVERED_AT)
        .agg(
            F.max(when(line_no == 1, col("_line"))).alias("header"),
            bool_or(line_status == csv_records.USABLE_HEADER).alias("usable"),
            *(
                count_if(line_status == status).alias(name)
                for name, status in _STATUS_BY_COUNT_COLUMN.items()
            ),
            F.min(when(is_invalid, line_no)).alias("first_bad_line"),
        )
    )
    reason_expr = f"""
        CASE WHEN usable THEN NULL
             WHEN findings[0].finding IN ('unlisted_file', 'no_header') THEN findings[0].finding
             WHEN arrays_overlap(findings.finding, array('repeated_column', 'unnamed_column'))
             THEN 'bad_header'
             ELSE {case_by_table_sql("file_name", specs, _missing_column_reason_sql)}
        END AS reason
    """
    return with_header_findings(file_stats_df, specs).selectExpr(
        "* EXCEPT (header)", reason_expr
    )


def _missing_column_reason_sql(spec: TableSpec) -> str:
    return string_literal("missing_column" if spec.is_declared else "missing_key")
