"""Streaming bronze, silver and gold loads. Micro-batches run the same code as the batch load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapstrata.frames import run_concurrently
from lapstrata.plans.bronze import ingest_csv
from lapstrata.plans.gold import refresh_wins
from lapstrata.plans.quarantine import get_file_log_table
from lapstrata.plans.silver import SilverLoad
from lapstrata.sources.control import Control
from lapstrata.sources.csv_files import UPLOAD_COLUMNS, Uploads
from lapstrata.sources.feeds import Feed
from lapstrata.streaming.runner import StreamRunner
from lapstrata.tables.table import Table


def ingest_uploads(runner: StreamRunner, control: Control, uploads_path: str) -> Table:
    """Append each uploaded CSV file to bronze exactly once on arrival, and return the file log."""

    def process_batch(batch_df: DataFrame, step_id: str) -> None:
        ingest_csv(runner.lake, control.values(), Uploads(batch_df), step_id)

    runner.run("bronze", runner.read(uploads_path, UPLOAD_COLUMNS), process_batch)
    return get_file_log_table(runner.lake)


def load_uploads(
    runner: StreamRunner, control: Control, uploads_df: DataFrame
) -> Table:
    """Load a stream of uploads into bronze and silver, and return the file log.

    Batch runs may load the same tables before and after. When an ingestion batch gains rows, silver
    reprocesses it, so conflicting rows for a key are quarantined even across micro-batches.
    """
    lake = runner.lake

    def refresh_silver(bronze_table: Table) -> None:
        silver_load = SilverLoad(lake, control[bronze_table.name], bronze_table)
        silver_load.redo(silver_load.pending())
        silver_load.table.publish()

    def process_batch(batch_df: DataFrame, step_id: str) -> None:
        ingest_csv(lake, control.values(), Uploads(batch_df), step_id)
        configured_tables = (
            table for table in lake.tables("bronze") if table.name in control
        )
        run_concurrently(lake.spark, refresh_silver, configured_tables)

    runner.run("uploads", uploads_df, process_batch)
    return get_file_log_table(lake)


def upsert_feed(runner: StreamRunner, feed: Feed) -> Table:
    """Upsert a feed into its silver table. A row never overwrites one that was delivered later."""
    silver_load = SilverLoad(runner.lake, feed.spec, feed)

    def process_batch(batch_df: DataFrame, step_id: str) -> None:
        silver_load.merge_step(batch_df, step_id)
        silver_load.table.publish()

    runner.run(silver_load.table.full_name, runner.read_feed(feed), process_batch)
    return silver_load.table


def maintain_wins(runner: StreamRunner, results: Feed, drivers: Feed) -> Table:
    """Incrementally update the gold wins table from streaming results, loading drivers at startup.

    Each micro-batch is merged into silver and the resulting changes are applied to gold, so a
    correction can move a win from one driver to another.
    """
    lake = runner.lake
    SilverLoad(lake, drivers.spec, drivers).catch_up()
    silver_load = SilverLoad(lake, results.spec, results)

    def process_batch(batch_df: DataFrame, step_id: str) -> None:
        silver_load.merge_step(batch_df, step_id)
        refresh_wins(lake).publish()

    runner.run("wins", runner.read_feed(results), process_batch)
    wins_table = refresh_wins(lake)
    wins_table.publish()
    return wins_table
