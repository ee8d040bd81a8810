"""Convenience wrappers for running the streaming jobs.

Each one streams the files in an export directory into a temporary lake and returns the job's
output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstrata.functions.stamps import (
    DELIVERED_AT,
    INGESTED_AT,
    PROCESSED_AT,
    timestamp_in,
)
from lapstrata.sources.control import club_control
from lapstrata.sources.csv_files import UPLOAD_COLUMNS, UPLOADS_FILE, Uploads
from lapstrata.streaming.jobs import JOBS
from lapstrata.streaming.laps import reading_rows, session_rows
from lapstrata.streaming.layers import load_uploads
from lapstrata.streaming.runner import StreamRunner
from lapstrata.tables.lake import Lake

FILE_OUTCOME_COLUMNS = (
    "file_id",
    "table_name",
    INGESTED_AT,
    "usable",
    "rows_stored",
    "bad_lines",
)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze ingestion outcome for each uploaded CSV file."""
    return _run_streaming_job(spark, data_dir, "bronze_ingest").select(
        *FILE_OUTCOME_COLUMNS
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver results table after upserting the results stream."""
    return _run_streaming_job(spark, data_dir, "silver_upsert").drop(PROCESSED_AT)


def stream_gold_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wins leaderboard, built incrementally from the results stream."""
    return _run_streaming_job(spark, data_dir, "gold_wins")


def stream_lap_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap feed with duplicates and unchanged resends removed."""
    return reading_rows(_run_streaming_job(spark, data_dir, "lap_dedup"))


def stream_lap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts and the best lap time per race in five-minute tumbling windows."""
    return _run_streaming_job(spark, data_dir, "lap_windows")


def stream_track_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's track sessions, split on gaps of more than ten minutes."""
    return session_rows(_run_streaming_job(spark, data_dir, "track_sessions"))


def stream_pit_lap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pit stop joined to the lap it ended."""
    return _run_streaming_job(spark, data_dir, "pit_lap_join")


def _run_streaming_job(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return JOBS[job](StreamRunner(Lake.temporary(spark)), data_dir).read()
