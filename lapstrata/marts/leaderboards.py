"""Leaderboards for driver wins, driver pole positions and constructor wins.

Rows are aggregated before names are joined, so a driver with many wins cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from lapstrata.functions.values import driver_name


def most_awarded_drivers(drivers: DataFrame, results: DataFrame) -> DataFrame:
    """Return the win count for each known driver with at least one win."""
    return wins_leaderboard_from_totals(
        drivers, count_first_places(results, "total_wins")
    )


def wins_leaderboard_from_totals(drivers: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the wins leaderboard from pre-aggregated ``total_wins`` per ``driver_id``."""
    return totals.join(drivers, "driver_id").select(
        "driver_id", "driver_ref", "code", driver_name(), "total_wins"
    )


def most_pole_position_drivers(drivers: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Return the pole count for each known driver with at least one pole.

    The output omits ``driver_id``, but drivers with the same name remain separate rows.
    """
    poles = count_first_places(qualifying, "total_pole_positions")
    return poles.join(drivers, "driver_id").select(
        driver_name(), "total_pole_positions"
    )


def most_awarded_constructors(constructors: DataFrame, results: DataFrame) -> DataFrame:
    """Count wins, podiums, one-two finishes and winning drivers per known constructor with a win."""
    podiums = results.filter("place BETWEEN 1 AND 3 AND constructor_id IS NOT NULL")
    totals = podiums.groupBy("constructor_id").agg(
        expr("count_if(place = 1) AS total_wins"),
        expr("count(*) AS podiums"),
        expr("count(DISTINCT if(place = 1, driver_id, NULL)) AS winning_drivers"),
    )
    one_twos = (
        podiums.filter("race_id IS NOT NULL")
        .groupBy("constructor_id", "race_id")
        .agg(expr("bool_or(place = 1) AND bool_or(place = 2) AS one_two"))
        .filter("one_two")
        .groupBy("constructor_id")
        .agg(expr("count(*) AS one_twos"))
    )
    return (
        totals.filter("total_wins > 0")
        .join(one_twos, "constructor_id", "left")
        .join(constructors, "constructor_id")
        .selectExpr(
            "constructor_id",
            "constructor_name",
            "total_wins",
            "podiums",
            "coalesce(one_twos, 0) AS one_twos",
            "winning_drivers",
        )
    )


def count_first_places(df: DataFrame, total_col: str) -> DataFrame:
    """Count first places per ``driver_id`` as ``total_col``, omitting drivers with none."""
    return df.filter("place = 1").groupBy("driver_id").agg(count("*").alias(total_col))
