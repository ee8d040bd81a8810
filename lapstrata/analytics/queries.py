"""Built-in analytics queries over the current rows in an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstrata.analytics import laps, ratings, results, teammates
from lapstrata.functions.stamps import DELIVERED_AT
from lapstrata.marts import championships
from lapstrata.operators.changes import build_scd2_history
from lapstrata.sources.feeds import read_current_rows, delivered_rows


def drivers_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each driver's SCD Type 2 history, retaining values that upserts would overwrite."""
    return build_scd2_history(
        delivered_rows(spark, data_dir, "drivers"), ["driver_id"], DELIVERED_AT
    )


def silver_results_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current results with numbers, lap times and gaps parsed from strings."""
    return results.parse_results(*read_current_rows(spark, data_dir, "results"))


def pole_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's pole-to-win conversion rate."""
    return results.pole_conversion(
        *read_current_rows(spark, data_dir, "results", "qualifying")
    )


def wins_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins by nationality and season, with subtotals and a grand total."""
    tables = read_current_rows(spark, data_dir, "results", "drivers", "races")
    return results.wins_by_nationality(*tables)


def circuit_top_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three drivers by wins at each circuit."""
    tables = read_current_rows(spark, data_dir, "results", "races", "circuits")
    return results.circuit_top_winners(*tables)


def season_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion of each series and season, with the winning margin."""
    tables = read_current_rows(spark, data_dir, "races", "results", "sprint_results")
    return championships.season_champions(*tables)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each driver's streaks of consecutive wins within a series."""
    return results.win_streaks(*read_current_rows(spark, data_dir, "races", "results"))


def finish_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of finishing statuses per season."""
    tables = read_current_rows(spark, data_dir, "results", "races", "statuses")
    return results.finish_status_shares(*tables)


def circuit_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap record progression for each circuit."""
    return laps.circuit_lap_records(
        *read_current_rows(spark, data_dir, "lap_times", "races")
    )


def lap_gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race trace: elapsed times and gaps after every lap."""
    return laps.gaps_to_leader(*read_current_rows(spark, data_dir, "lap_times"))


def race_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's stints between pit stops, with pace statistics."""
    (lap_times,) = read_current_rows(spark, data_dir, "lap_times")
    return laps.stints(lap_times, delivered_rows(spark, data_dir, "pit_stops"))


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's stop count, fastest stop and median stop duration per season."""
    pit_stops = delivered_rows(spark, data_dir, "pit_stops")
    return laps.pit_stop_summary(
        pit_stops, *read_current_rows(spark, data_dir, "results", "races")
    )


def race_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overtakes made and conceded per driver and race."""
    return laps.overtakes(*read_current_rows(spark, data_dir, "lap_times"))


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 lap times per circuit."""
    return laps.lap_time_quantiles(
        *read_current_rows(spark, data_dir, "lap_times", "races")
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head finishing record for each pair of teammates."""
    return teammates.head_to_head(*read_current_rows(spark, data_dir, "results"))


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return teammates.connected_groups(*read_current_rows(spark, data_dir, "results"))


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's degrees of separation from the driver with the most wins."""
    return teammates.distance_from_top_winner(
        *read_current_rows(spark, data_dir, "results")
    )


def driver_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drivers' PageRank scores from head-to-head finishes across all series."""
    return ratings.pagerank(*read_current_rows(spark, data_dir, "results"))


def driver_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drivers' Elo ratings by season."""
    return ratings.elo(*read_current_rows(spark, data_dir, "results", "races"))
