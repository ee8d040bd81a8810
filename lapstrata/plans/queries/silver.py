"""Queries that load an export directory into the silver layer."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lapstrata.frames import run_concurrently
from lapstrata.functions.stamps import INGESTED_AT, PROCESSED_AT, timestamp_in
from lapstrata.plans.bronze import ingest_csv
from lapstrata.plans.queries.replay import FeedReplay, replay_feed
from lapstrata.plans.silver import SilverLoad, load_silver
from lapstrata.sources.control import club_control, series_control
from lapstrata.sources.csv_files import Uploads
from lapstrata.sources.feeds import Feed, series_feeds
from lapstrata.tables.lake import Lake


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each feed's earlier batches, then merge its latest batch and report on that run."""
    lake = Lake.temporary(spark)
    feeds = series_feeds(spark, data_dir)

    def backfill_feed(feed: Feed) -> None:
        SilverLoad(lake, feed.spec, feed).catch_up(
            before=max(feed.batch_sizes(), default=None)
        )

    run_concurrently(spark, backfill_feed, feeds.values())
    return load_silver(lake, series_control().values(), "newest", bronze=feeds)


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver results after upserting every batch by ``result_id``."""
    return replay_feed(spark, data_dir, "results").table.read().drop(PROCESSED_AT)


def upsert_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver lap times after upserting every batch by race, driver and lap."""
    return replay_feed(spark, data_dir, "lap_times").table.read().drop(PROCESSED_AT)


def upsert_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all qualifying batches. A team correction changes the key, so the old row remains."""
    return replay_feed(spark, data_dir, "qualifying").table.read().drop(PROCESSED_AT)


def upsert_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pit stop batches. Rows with null keys accumulate and conflicts are quarantined."""
    return replay_feed(spark, data_dir, "pit_stops").table.read().drop(PROCESSED_AT)


def upsert_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver drivers from CSV files with reordered, extra or missing columns.

    Dropped columns and rejected files are reported in ``audit.ingested_files``.
    """
    lake = Lake.temporary(spark)
    spec = club_control()["drivers"]
    ingest_csv(lake, [spec], Uploads.in_folder(spark, data_dir))
    load = SilverLoad(lake, spec, lake.table("bronze.drivers"))
    load.load_each()
    return load.table.read().drop(PROCESSED_AT)


def insert_only_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sprint results with insert-only merges, keeping each row as first published."""
    feed = series_feeds(spark, data_dir)["sprint_results"]
    load = SilverLoad(
        Lake.temporary(spark), replace(feed.spec, when_matched="keep"), feed
    )
    load.load_each()
    return load.table.read().drop(PROCESSED_AT)


def silver_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first lap times batch, then return the rows written by one backfill of the rest.

    ``rescued`` flags the rows that loading only the latest batch would have missed.
    """
    (load,) = FeedReplay(spark, data_dir, "lap_times").loads
    timestamps = load.pending()
    load.merge(timestamps[:1])
    merged_df = load.table.merged_rows(load.catch_up()).drop(PROCESSED_AT)
    return merged_df.selectExpr(
        "*", f"NOT {timestamp_in(INGESTED_AT, timestamps[-1:])} AS rescued"
    )


def silver_drivers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Some columns of ``silver.drivers``, read by name, with both audit stamps."""
    replay_feed(spark, data_dir, "drivers").table.publish()
    return spark.table("silver.drivers").select(
        "driver_id",
        "driver_ref",
        "car_number",
        "code",
        "forename",
        PROCESSED_AT,
        INGESTED_AT,
    )
