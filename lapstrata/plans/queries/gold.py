"""Queries that build gold tables from an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstrata.frames import create_report_df, union_all
from lapstrata.functions.stamps import stamp_literal
from lapstrata.marts.dashboards import poles_dashboard, wins_dashboard
from lapstrata.plans import gold
from lapstrata.plans.marts import MARTS, POLES, WINS
from lapstrata.plans.queries.replay import FeedReplay
from lapstrata.plans.silver import SilverLoad
from lapstrata.sources.feeds import read_current_rows
from lapstrata.tables.lake import Lake
from lapstrata.tables.table import Table

_RUN_SCHEMA = """
    run_no int, run_stamp timestamp_ntz, driver_id bigint, driver_name string, total_wins bigint
"""


def gold_most_awarded_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``gold.most_awarded_drivers``, built from stored silver drivers and results."""
    return _build_mart_from_silver(spark, data_dir, WINS).read()


def gold_most_pole_position_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``gold.most_pole_position_drivers`` from the silver drivers and qualifying tables."""
    return _build_mart_from_silver(spark, data_dir, POLES).read()


def dashboard_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked wins leaderboard, queried from its gold table with SQL."""
    _build_mart_from_feeds(spark, data_dir, WINS).publish()
    return wins_dashboard(spark)


def dashboard_poles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked pole position leaderboard, queried from its gold table with SQL."""
    _build_mart_from_feeds(spark, data_dir, POLES).publish()
    return poles_dashboard(spark)


def most_awarded_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of wins, podiums and one-two finishes per team."""
    return _build_mart_from_feeds(spark, data_dir, "most_awarded_constructors").read()


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table with one career summary row per driver."""
    return _build_mart_from_feeds(spark, data_dir, "driver_career_summary").read()


def race_results_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalised results table with race, circuit, driver, team and status names."""
    return _build_mart_from_feeds(spark, data_dir, "race_results_wide").read()


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of drivers' championship standings after each race."""
    return _build_mart_from_feeds(spark, data_dir, "driver_standings").read()


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of constructors' championship standings after each race."""
    return _build_mart_from_feeds(spark, data_dir, "constructor_standings").read()


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the gold table of each season's calendar and entrants, as there is no seasons feed."""
    return _build_mart_from_feeds(spark, data_dir, "season_summary").read()


def gold_rebuild_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the wins table as of each batch and return the rows of every version."""
    replay = FeedReplay(spark, data_dir, *MARTS[WINS].inputs)
    replay.for_each(SilverLoad.load_each)
    timestamps = replay.deliveries()
    for batch_ts in timestamps:
        gold.rebuild_mart(replay.lake, WINS, as_of=batch_ts)

    table = replay.lake.table(f"gold.{WINS}")
    output_columns = ("driver_id", "driver_name", "total_wins")
    snapshot_dfs = (
        table.read(version).selectExpr(
            f"{version} AS run_no",
            f"{stamp_literal(batch_ts)} AS run_stamp",
            *output_columns,
        )
        for version, batch_ts in enumerate(timestamps, start=1)
    )
    return union_all([create_report_df(spark, [], _RUN_SCHEMA), *snapshot_dfs])


def gold_incremental_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the wins table with the latest batch and return the changed rows."""
    replay = FeedReplay(spark, data_dir, *MARTS[WINS].inputs)
    latest_ts = max(replay.deliveries(), default=None)
    replay.for_each(lambda load: load.catch_up(before=latest_ts))
    before_df = gold.refresh_wins(replay.lake).read()
    replay.for_each(SilverLoad.catch_up)
    return gold.diff_wins(before_df, gold.refresh_wins(replay.lake).read()).selectExpr(
        "driver_id",
        "change_type",
        "after.driver_name",
        "coalesce(before.total_wins, 0) AS wins_before",
        "coalesce(after.total_wins, 0) AS wins_after",
    )


def _build_mart_from_silver(spark: SparkSession, data_dir: str, mart: str) -> Table:
    replay = FeedReplay(spark, data_dir, *MARTS[mart].inputs)
    replay.for_each(SilverLoad.catch_up)
    (table,) = gold.build_gold(replay.lake, [mart])
    return table


def _build_mart_from_feeds(spark: SparkSession, data_dir: str, mart: str) -> Table:
    """Build a gold table from the feeds' current rows, reading only the required columns."""
    input_dfs = read_current_rows(spark, data_dir, *MARTS[mart].inputs)
    return gold.write_mart(Lake.temporary(spark), mart, input_dfs)
