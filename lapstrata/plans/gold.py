"""Gold layer: aggregate tables that are fully rebuilt or incrementally refreshed from silver."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from lapstrata.frames import Scratch, create_report_df, run_concurrently, union_all
from lapstrata.marts import leaderboards
from lapstrata.marts.championships import last_races
from lapstrata.marts.inputs import TABLE_NAME_ALIASES, conform_to_feed_schema
from lapstrata.operators.changes import keyed_diff
from lapstrata.plans.marts import LEADERBOARDS, MARTS, POLES, WINS
from lapstrata.tables.lake import Lake
from lapstrata.tables.table import Table
from lapstrata.tables.writes import apply_changes, overwrite

WINNING_RESULTS = "state.winning_results"


def build_gold(lake: Lake, names: Iterable[str] = LEADERBOARDS) -> list[Table]:
    """Rebuild gold tables from silver and publish them so they can be queried by name."""

    def rebuild_and_publish(name: str) -> Table:
        table = rebuild_mart(lake, name)
        table.publish()
        return table

    return run_concurrently(lake.spark, rebuild_and_publish, names)


def rebuild_mart(lake: Lake, name: str, as_of: datetime | None = None) -> Table:
    """Overwrite a gold table from the latest silver snapshots, or from those at ``as_of``.

    The commit records the silver input versions and the latest batch they include.
    """
    tables = get_silver_inputs(lake, name)
    lineage = _get_lineage(tables, as_of)
    input_dfs = [
        conform_to_feed_schema(feed, tables[feed].read(version))
        for feed, version in lineage["inputs"].items()
    ]
    return write_mart(lake, name, input_dfs, **lineage)


def get_silver_inputs(lake: Lake, name: str) -> dict[str, Table]:
    """Return a gold table's silver input tables, keyed by feed name."""

    def resolve_table(feed: str) -> Table:
        default_table = lake.table(f"silver.{feed}")
        alias = TABLE_NAME_ALIASES.get(feed)
        return (
            lake.table(f"silver.{alias}")
            if alias and not default_table.exists()
            else default_table
        )

    return {feed: resolve_table(feed) for feed in MARTS[name].inputs}


def write_mart(
    lake: Lake, name: str, rows: Iterable[DataFrame], **commit_metadata: Any
) -> Table:
    """Overwrite a gold table from DataFrames of its inputs' current rows, from any source."""
    table = lake.table(f"gold.{name}")
    overwrite(table, MARTS[name].build(*rows), **commit_metadata)
    return table


def refresh_wins(lake: Lake) -> Table:
    """Incrementally refresh the wins table from rows merged into silver since the last build.

    Wins are aggregated from a state table of winning results to avoid rescanning old results.
    """
    table = lake.table(f"gold.{WINS}")
    inputs = get_silver_inputs(lake, WINS)
    lineage = _get_lineage(inputs)
    if _get_last_build_inputs(table) == lineage["inputs"]:
        return table
    wins_df = _refresh_winning_results(lake.table(WINNING_RESULTS), inputs["results"])
    totals_df = wins_df.groupBy("driver_id").agg(count("*").alias("total_wins"))
    leaderboard_df = leaderboards.wins_leaderboard_from_totals(
        conform_to_feed_schema("drivers", inputs["drivers"].read()), totals_df
    )
    if not _get_last_build_inputs(table):
        overwrite(table, leaderboard_df, **lineage)
        return table
    changes_df = diff_wins(table.read(), leaderboard_df).select(
        "driver_id", "change_type", "after.*"
    )
    with Scratch(lake.spark, "wins") as checkpoints:
        apply_changes(table, checkpoints.keep(changes_df), ["driver_id"], **lineage)
    return table


def diff_wins(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the diff between two snapshots of the wins table, keyed by ``driver_id``."""
    compare_columns = [name for name in before_df.columns if name != "driver_id"]
    return keyed_diff(before_df, after_df, ["driver_id"], compare_columns)


def union_leaderboards(lake: Lake) -> DataFrame:
    """Union the existing leaderboard tables as ``mart``, ``driver_name`` and ``total``."""
    total_columns = {WINS: "total_wins", POLES: "total_pole_positions"}
    leaderboard_dfs = (
        table.read().selectExpr(
            f"'{name}' AS mart", "driver_name", f"{total_column} AS total"
        )
        for name, total_column in total_columns.items()
        if (table := lake.table(f"gold.{name}")).exists()
    )
    empty_df = create_report_df(
        lake.spark, [], "mart string, driver_name string, total bigint"
    )
    return union_all([empty_df, *leaderboard_dfs])


def get_key_metrics(lake: Lake) -> DataFrame:
    """Return one positive ``figure`` per ``mart`` and ``subject_id`` to sanity-check a build.

    The metrics are wins per team, championship points per driver, finishing statuses per season,
    the lap record per circuit and laps after a pit stop per race.
    """
    final_races_df = last_races(
        conform_to_feed_schema("races", lake.table("silver.races").read())
    )
    metric_specs = {
        "most_awarded_constructors": ("constructor_id", "sum(total_wins)"),
        "driver_standings": ("driver_id", "sum(points)"),
        "finish_status_shares": ("season", "count(status_text)"),
        "circuit_lap_records": ("circuit_id", "min(lap_ms)"),
        "race_stints": ("race_id", "sum(if(stint_no > 1, laps, 0))"),
    }

    def aggregate_metric(mart: str, group_column: str, agg_expr: str) -> DataFrame:
        df = lake.table(f"gold.{mart}").read()
        df = df.join(final_races_df, "race_id") if mart == "driver_standings" else df
        grouped = df.groupBy(lit(mart), col(group_column).cast("bigint"))
        return grouped.agg(expr(agg_expr).cast("bigint")).toDF(
            "mart", "subject_id", "figure"
        )

    metrics_df = union_all(
        aggregate_metric(mart, *spec) for mart, spec in metric_specs.items()
    )
    return metrics_df.filter("subject_id IS NOT NULL AND figure > 0")


def _refresh_winning_results(state_table: Table, results: Table) -> DataFrame:
    """Refresh and read the state table of winning results, including wins by unknown drivers.

    A full scan of the results is only needed on the first build or after they are restored.
    """

    def select_wins(df: DataFrame) -> DataFrame:
        return df.filter("place = 1").select("result_id", "driver_id")

    processed_version = _get_last_build_inputs(state_table).get("results")
    current_version = results.head.version
    if processed_version == current_version:
        return state_table.read()
    if processed_version is None or not results.only_merged_since(processed_version):
        wins_df = select_wins(conform_to_feed_schema("results", results.read()))
    else:
        changed_df = conform_to_feed_schema(
            "results", results.changed_since(processed_version)
        )
        wins_df = (
            state_table.read()
            .join(changed_df, "result_id", "left_anti")
            .union(select_wins(changed_df))
        )
    overwrite(state_table, wins_df, inputs={"results": current_version})
    return state_table.read()


def _get_last_build_inputs(table: Table) -> Mapping[str, int]:
    last_build = next(table.ancestry(), None) if table.exists() else None
    return last_build.inputs if last_build else {}


def _get_lineage(
    tables: Mapping[str, Table], as_of: datetime | None = None
) -> dict[str, Any]:
    """Return the tables' versions and latest batch timestamp, either now or at ``as_of``."""
    versions = {
        feed: table.version_at(as_of or datetime.max) for feed, table in tables.items()
    }
    timestamps = (
        ts for feed, table in tables.items() for ts in table.batches(versions[feed])
    )
    return {"inputs": versions, "batches": sorted(timestamps)[-1:]}
