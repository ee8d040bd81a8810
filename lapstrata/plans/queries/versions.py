"""History, time travel and restore queries on silver tables with one version per batch."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapstrata.errors import VersionNotFoundError
from lapstrata.functions.stamps import INGESTED_AT, PROCESSED_AT
from lapstrata.functions.values import driver_name
from lapstrata.marts.inputs import conform_to_feed_schema
from lapstrata.marts.leaderboards import count_first_places
from lapstrata.plans.gold import union_leaderboards, build_gold
from lapstrata.plans.medallion import rows_by_batch, run_load
from lapstrata.plans.queries.replay import FeedReplay, replay_feed
from lapstrata.plans.rollback import (
    apply_primary_key_changes,
    preview_restore,
    get_existing_loads,
    roll_back_delivery,
)
from lapstrata.plans.silver import SilverLoad
from lapstrata.sources.control import series_control
from lapstrata.sources.csv_files import FolderSource
from lapstrata.tables.lake import Lake
from lapstrata.tables.table import Table

log = logging.getLogger(__name__)


def circuits_rollback(
    spark: SparkSession, data_dir: str, restore_versions: Sequence[int] = (1, 4)
) -> DataFrame:
    """Return silver circuits after restoring each of the given versions in order."""
    table = replay_feed(spark, data_dir, "circuits").table
    _log_history(table)
    for version in restore_versions:
        table.restore(version)
    _log_history(table)
    table.publish()
    return spark.table(table.full_name).select(
        INGESTED_AT, PROCESSED_AT, "circuit_id", "circuit_name", "locality", "country"
    )


def table_history(
    spark: SparkSession, data_dir: str, restore_versions: Sequence[int] = (1, 4)
) -> DataFrame:
    """Return the silver circuits history after loads and restores, skipping missing versions."""
    table = replay_feed(spark, data_dir, "circuits").table
    for version in restore_versions:
        try:
            table.restore(version)
        except VersionNotFoundError as exc:
            log.warning("not restored: %s", exc)
    return table.history()


def read_version_as_of(
    spark: SparkSession, data_dir: str, version: int = 3
) -> DataFrame:
    """Read silver lap times as of ``version``, capped at the latest version."""
    table = replay_feed(spark, data_dir, "lap_times").table
    return table.read(min(version, table.head.version)).drop(PROCESSED_AT)


def read_time_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2022, 1, 1)
) -> DataFrame:
    """Read silver results as of a timestamp, adding the resolved version number as a column."""
    table = replay_feed(spark, data_dir, "results").table
    version = table.version_at(as_of)
    return (
        table.read(version).drop(PROCESSED_AT).selectExpr("*", f"{version}L AS version")
    )


def restore_then_load(
    spark: SparkSession, data_dir: str, version: int = 1
) -> DataFrame:
    """Return silver results after restoring a version and reloading only the latest batch."""
    load = replay_feed(spark, data_dir, "results")
    load.table.restore(min(version, load.table.head.version))
    load.load_newest()
    return load.table.read().drop(PROCESSED_AT)


def version_diff(spark: SparkSession, data_dir: str, version: int = 4) -> DataFrame:
    """Return the silver results that a restore would delete or update, with the changed columns."""
    table = replay_feed(spark, data_dir, "results").table
    return preview_restore(table, min(version, table.head.version)).selectExpr(
        "result_id",
        "change_type",
        "changed_columns",
        "before.place AS place_now",
        "after.place AS place_restored",
    )


def rollback_rebuild_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both leaderboards after loading and then rolling back the latest batch."""
    replay = FeedReplay(spark, data_dir, "drivers", "results", "qualifying")
    latest_ts = max(replay.deliveries(), default=None)
    replay.for_each(lambda load: load.catch_up(before=latest_ts) + load.catch_up())
    roll_back_delivery(replay.lake, replay.loads, latest_ts)
    build_gold(replay.lake)
    return union_leaderboards(replay.lake)


def undo_older_delivery(
    spark: SparkSession, data_dir: str, nth_latest: int = 3
) -> DataFrame:
    """Roll back the nth latest batch; return silver row counts per batch and both leaderboards."""
    lake = Lake.temporary(spark)
    control = series_control()
    run_load(lake, control, FolderSource(spark, data_dir))
    timestamps = sorted(
        {ts for table in lake.tables("bronze") for ts in table.batches()}
    )
    if len(timestamps) >= nth_latest:
        roll_back_delivery(
            lake, get_existing_loads(lake, control), timestamps[-nth_latest]
        )
    silver_df = rows_by_batch(lake, "silver", "total").selectExpr(
        "'silver' AS layer", "table_name", INGESTED_AT, "NULL AS driver_name", "total"
    )
    gold_df = union_leaderboards(lake).selectExpr(
        "'gold'", "mart", "NULL", "driver_name", "total"
    )
    return silver_df.union(gold_df)


def replay_after_key_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count poles per driver before and after changing the qualifying key to ``qualify_id``.

    With the old primary key, a pole that is resent with a corrected team is counted twice.
    """
    lake = Lake.temporary(spark)
    control = {name: series_control()[name] for name in ("drivers", "qualifying")}
    run_load(lake, control, FolderSource(spark, data_dir))
    table = lake.table("silver.qualifying")
    old_version = table.head.version
    control["qualifying"] = replace(control["qualifying"], primary_key=("qualify_id",))
    apply_primary_key_changes(lake, control)

    before_df = count_first_places(
        conform_to_feed_schema("qualifying", table.read(old_version)), "poles_before"
    )
    after_df = count_first_places(
        conform_to_feed_schema("qualifying", table.read()), "poles_after"
    )
    drivers_df = lake.table("silver.drivers").read().select("driver_id", driver_name())
    return drivers_df.join(
        before_df.join(after_df, "driver_id", "full"), "driver_id"
    ).fillna(0)


def silver_history_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the version history of all silver tables with SQL after their loads and one restore."""
    replay = FeedReplay(spark, data_dir, *series_control())
    replay.for_each(SilverLoad.load_each)
    replay.lake.publish()
    circuits = replay.lake.table("silver.circuits")
    if circuits.head.version:
        circuits.restore(1)
        circuits.publish()
    history_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, * FROM history.silver_{name}"
        for name in series_control()
    )
    return spark.sql(f"""
        SELECT table_name, version, committed_at, operation, array_max(batches) AS {INGESTED_AT},
               row_count,
               row_count - lag(row_count) OVER (PARTITION BY table_name ORDER BY version) AS growth
        FROM ({history_sql})
    """)


def _log_history(table: Table) -> None:
    log.info("history of %s: %s", table.full_name, "; ".join(map(str, table.commits)))
