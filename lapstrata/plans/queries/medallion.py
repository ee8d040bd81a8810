"""End-to-end pipeline runs from an export directory's CSV uploads or Parquet feeds to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstrata.frames import run_concurrently
from lapstrata.plans.gold import union_leaderboards
from lapstrata.plans.medallion import run_load
from lapstrata.plans.silver import SilverLoad
from lapstrata.sources.control import TableSpec, club_control, series_control
from lapstrata.sources.csv_files import FolderSource, Uploads
from lapstrata.tables.lake import Lake


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches through bronze, silver and gold, and return both leaderboards."""
    lake = Lake.temporary(spark)
    run_load(lake, club_control(), Uploads.in_folder(spark, data_dir))
    return union_leaderboards(lake)


def medallion_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both leaderboards from a control file that lists only tables, file names and keys.

    Each table's schema is inferred from its first batch.
    """
    lake = Lake.temporary(spark)
    control = {name: spec.without_columns() for name, spec in club_control().items()}
    run_load(lake, control, Uploads.in_folder(spark, data_dir))
    return union_leaderboards(lake)


def medallion_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten Parquet feeds through the three layers and report each table's row count."""
    return run_load(
        Lake.temporary(spark), series_control(), FolderSource(spark, data_dir)
    )


def medallion_restart(
    spark: SparkSession, data_dir: str, failed_table: str = "results"
) -> DataFrame:
    """Simulate an interrupted load, rerun it, and report each table's row count.

    The load is interrupted during the latest batch. Bronze and the silver tables listed before
    ``failed_table`` have committed that batch, while ``failed_table`` has only staged it.
    """
    lake = Lake.temporary(spark)
    control = club_control()
    uploads = Uploads.in_folder(spark, data_dir)
    run_load(lake, control, uploads, layers=["bronze"])
    timestamps = (ts for table in lake.tables("bronze") for ts in table.batch_sizes())
    latest_ts = max(timestamps, default=None)
    completed_tables = list(control)[: list(control).index(failed_table)]

    def load_until_failure(spec: TableSpec) -> None:
        load = SilverLoad(lake, spec, lake.table(f"bronze.{spec.table_name}"))
        load.load_each(
            before=None if spec.table_name in completed_tables else latest_ts
        )
        if spec.table_name == failed_table and load.pending():
            load.stage(load.pending())

    run_concurrently(spark, load_until_failure, control.values())
    return run_load(Lake(spark, lake.root), control, uploads)
