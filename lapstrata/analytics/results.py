"""Reports on race results. Inputs must hold the latest row per key, with a numeric ``place``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lead,
    row_number,
    struct,
    try_divide,
)

from lapstrata.functions.values import duration_ms, folded_label, gap_ms, whole_number
from lapstrata.marts.championships import race_calendar
from lapstrata.operators.joins import lookup_join


def parse_results(results: DataFrame) -> DataFrame:
    """Parse string result columns into numbers, with lap times and gaps in milliseconds."""
    return results.select(
        "result_id",
        "race_id",
        "driver_id",
        "place",
        whole_number(col("total_ms")).alias("total_ms"),
        whole_number(col("fastest_lap")).alias("fastest_lap"),
        duration_ms(col("fastest_lap_time")).alias("fastest_lap_ms"),
        gap_ms(col("time_text")).alias("gap_ms"),
        col("place").isNotNull().alias("classified"),
    )


def pole_conversion(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Return poles, wins, wins from pole and conversion rate for drivers with a pole or a win."""
    poles = qualifying.filter("place = 1").selectExpr(
        "race_id", "driver_id", "true AS pole"
    )
    wins = results.filter("place = 1").selectExpr(
        "race_id", "driver_id", "false AS pole"
    )
    return (
        poles.union(wins)
        .dropna()
        .groupBy("race_id", "driver_id")
        .agg(expr("bool_or(pole) AS on_pole"), expr("bool_or(NOT pole) AS won"))
        .groupBy("driver_id")
        .agg(
            expr("count_if(on_pole) AS poles"),
            expr("count_if(won) AS wins"),
            expr("count_if(on_pole AND won) AS wins_from_pole"),
        )
        .withColumn("conversion_rate", try_divide("wins_from_pole", "poles"))
    )


def wins_by_nationality(
    results: DataFrame, drivers: DataFrame, races: DataFrame
) -> DataFrame:
    """Count wins and distinct winners by nationality and season, with subtotals.

    The ``grain`` column identifies the aggregation level.
    """
    nationality = folded_label(col("nationality")).alias("nationality")
    grain_expr = (
        "elt(CAST(grouping_id() AS int) + 1, 'both', 'nationality', 'season', 'total')"
    )
    return (
        lookup_join(
            _race_winners(results),
            races.select("race_id", "season"),
            ["race_id"],
            "left",
        )
        .groupBy("driver_id", "season")
        .count()
        .join(drivers.select("driver_id", nationality), "driver_id")
        .cube("nationality", "season")
        .agg(
            expr(grain_expr).alias("grain"),
            F.sum("count").alias("wins"),
            count_distinct("driver_id").alias("winners"),
        )
        .select("grain", "nationality", "season", "wins", "winners")
    )


def circuit_top_winners(
    results: DataFrame, races: DataFrame, circuits: DataFrame, top: int = 3
) -> DataFrame:
    """Return the ``top`` drivers by wins at each circuit, breaking ties by lowest driver id."""
    race_circuits = races.select("race_id", "circuit_id", "race_date")
    # Spark pushes the rank limit below this window's shuffle, so each task only sends its top
    # rows per circuit.
    rank_window = Window.partitionBy("circuit_id").orderBy(desc("wins"), "driver_id")
    return (
        lookup_join(_race_winners(results), race_circuits, ["race_id"])
        .groupBy("circuit_id", "driver_id")
        .agg(count("*").alias("wins"), F.max("race_date").alias("last_win"))
        .withColumn("standing", row_number().over(rank_window))
        .filter(col("standing") <= top)
        .join(circuits, "circuit_id")
        .select(
            "circuit_id", "standing", "circuit_name", "driver_id", "wins", "last_win"
        )
    )


def win_streaks(races: DataFrame, results: DataFrame) -> DataFrame:
    """Find each driver's streaks of two or more consecutive wins within a series.

    A streak starts when the driver did not win the previous race and ends when they did not win
    the next. Only these boundary rows go through the window that pairs each start with its end.
    """
    partition_cols = ["series_id", "driver_id"]
    wins = lookup_join(
        _race_winners(results), race_calendar(races, ["series_id"]), ["race_id"]
    )
    streak_boundaries = (
        wins.selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
        .groupBy(*partition_cols, expr("race_no + shift AS race_no"))
        .agg(
            expr("max(if(shift = 0, race_id, NULL)) AS race_id"),
            expr("bool_or(shift = 1) AS won_previous"),
            expr("bool_or(shift = -1) AS won_next"),
        )
        .filter("race_id IS NOT NULL AND won_previous != won_next")
    )
    race_window = Window.partitionBy(*partition_cols).orderBy("race_no")
    return (
        streak_boundaries.withColumn(
            "last", lead(struct("race_id", "race_no")).over(race_window)
        )
        .filter("won_next")
        .selectExpr(
            *partition_cols,
            "race_id AS first_race_id",
            "last.race_id AS last_race_id",
            "last.race_no - race_no + 1 AS races_won",
        )
    )


def finish_status_shares(
    results: DataFrame, races: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return entry count, share of season entries and mean laps per season and finishing status."""
    by_status_id = (
        lookup_join(results, races.select("race_id", "season"), ["race_id"], "left")
        .groupBy("season", "status_id")
        .agg(
            count("*").alias("entries"),
            F.sum("laps").alias("laps"),
            count("laps").alias("known"),
        )
    )
    by_status_text = (
        by_status_id.join(statuses, "status_id", "left")
        .groupBy("season", "status_text")
        .agg(
            F.sum("entries").alias("entries"),
            try_divide(F.sum("laps"), F.sum("known")).alias("mean_laps"),
        )
    )
    share = col("entries") / F.sum("entries").over(Window.partitionBy("season"))
    return by_status_text.select(
        "season", "status_text", "entries", share.alias("share"), "mean_laps"
    )


def _race_winners(results: DataFrame) -> DataFrame:
    return results.filter("place = 1 AND driver_id IS NOT NULL").select(
        "race_id", "driver_id"
    )
