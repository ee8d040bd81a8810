"""Predefined queries that read and validate the uploaded CSV files in an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstrata.functions.csv_cells import first_line_of
from lapstrata.functions.stamps import DELIVERED_AT
from lapstrata.sources.control import club_control
from lapstrata.sources.csv_files import Uploads
from lapstrata.sources.csv_headers import with_header_findings
from lapstrata.sources.csv_records import read_csv
from lapstrata.sources.csv_types import infer_batch_types


def csv_read_sprint_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of all sprint result files as typed rows, with missing cells as null."""
    return read_csv(
        Uploads.in_folder(spark, data_dir), club_control()["sprint_results"]
    )


def csv_read_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of all circuit files, including those with quoted line breaks."""
    return read_csv(
        Uploads.in_folder(spark, data_dir, multiline=True), club_control()["circuits"]
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per batch, with and without the missing-value marker."""
    return infer_batch_types(
        Uploads.in_folder(spark, data_dir), list(club_control().values())
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mismatch between a file's name or header and the control file."""
    files_df = Uploads.in_folder(spark, data_dir).files
    headers_df = files_df.selectExpr("*", f"{first_line_of('csv_text')} AS header")
    return with_header_findings(headers_df, club_control().values()).selectExpr(
        "file_id", "inline(findings)", "file_name", DELIVERED_AT
    )
