"""Queries that ingest an export directory into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstrata.frames import create_report_df
from lapstrata.functions.sql_text import column_list
from lapstrata.functions.stamps import DELIVERED_AT, INGESTED_AT
from lapstrata.plans import quarantine
from lapstrata.plans.bronze import (
    ingest_csv,
    ingest_feed,
    ingest_report,
    resolve_stored_schema,
)
from lapstrata.sources.control import club_control
from lapstrata.sources.csv_files import Uploads
from lapstrata.sources.csv_records import validate_lines
from lapstrata.sources.csv_types import infer_batch_types
from lapstrata.sources.feeds import series_feeds
from lapstrata.tables.lake import Lake


def bronze_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files directly from the uploads table and return a per-batch report."""
    lake = Lake.temporary(spark)
    ingest_csv(lake, club_control().values(), Uploads.in_folder(spark, data_dir))
    return ingest_report(lake)


def bronze_ingest_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files with schema inference and compare each batch's types to its table's.

    Returns one row per table, batch and column. ``table_type`` is inferred from the table's first
    batch, and ``batch_type`` from this batch alone. Lines that don't match the table's types
    count towards the batch's ``bad_lines``. Columns missing from a file are read as null.
    """
    lake = Lake.temporary(spark)
    uploads = Uploads.in_folder(spark, data_dir)
    schemaless_specs = {
        name: spec.without_columns() for name, spec in club_control().items()
    }
    ingest_csv(lake, schemaless_specs.values(), uploads)

    resolved_specs = [
        resolve_stored_schema(table, schemaless_specs[table.name])
        for table in lake.tables("bronze")
    ]
    columns = (
        (spec.table_name, spec.file_name, column.name, column.type)
        for spec in resolved_specs
        for column in spec.columns
    )
    table_types_df = create_report_df(
        spark,
        columns,
        "table_name string, file_name string, column_name string, table_type string",
    )
    batch_types_df = infer_batch_types(
        uploads, resolved_specs or list(schemaless_specs.values())
    )
    join_keys = ["file_name", INGESTED_AT, "column_name"]
    report_exprs = (
        "table_type",
        "marker_type AS batch_type",
        "rows_stored",
        "bad_lines",
        "refused_files",
    )
    return (
        ingest_report(lake)
        .join(table_types_df, "table_name")
        .join(
            batch_types_df.withColumnRenamed(DELIVERED_AT, INGESTED_AT),
            join_keys,
            "left",
        )
        .selectExpr("table_name", INGESTED_AT, "column_name", *report_exprs)
    )


def bronze_circuits_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the circuit files and query ``bronze.circuits`` by name."""
    spec = club_control()["circuits"]
    ingest_csv(Lake.temporary(spark), [spec], Uploads.in_folder(spark, data_dir))
    return spark.sql(
        f"SELECT {column_list(spec.column_names)}, {INGESTED_AT} FROM bronze.circuits"
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all CSV files without ingesting them and return the quarantined lines."""
    validated_df = validate_lines(
        Uploads.in_folder(spark, data_dir), list(club_control().values())
    )
    table = quarantine.get_bad_lines_table(Lake.temporary(spark))
    quarantine.insert_new_rows(table, quarantine.bad_lines(validated_df))
    return table.read().selectExpr(
        "file_id", "CAST(line_no AS int) AS line_no", "file_name", "reason", "raw_line"
    )


def bronze_append_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lap times feed twice and report the rows inserted per attempt and batch."""
    root = Lake.temporary(spark).root
    feed = series_feeds(spark, data_dir)["lap_times"]
    report_rows = [
        (attempt, *stats)
        for attempt in (1, 2)
        for stats in ingest_feed(Lake(spark, root), feed)
    ]
    counts_ddl = "rows_offered bigint, rows_inserted bigint, table_rows bigint"
    return create_report_df(
        spark, report_rows, f"attempt int, {INGESTED_AT} timestamp_ntz, {counts_ddl}"
    )


def bronze_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lap times batch, using a timestamp literal to enable data skipping."""
    feed = series_feeds(spark, data_dir)["lap_times"]
    return feed.read_batches(list(feed.batch_sizes())[-1:])
