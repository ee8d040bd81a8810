"""Reports on teammates, defined as drivers with results in the same race for the same team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from lapstrata.frames import Scratch
from lapstrata.operators.graph import connected_components, hop_distances
from lapstrata.operators.joins import lookup_join, member_pairs

TEAM_RACE_KEY = ["race_id", "constructor_id"]


def head_to_head(results: DataFrame) -> DataFrame:
    """Count matchups for each pair of teammates and how often each driver finished ahead."""
    finishes = (
        results.select(*TEAM_RACE_KEY, "driver_id", "place_order")
        .dropna()
        .groupBy(*TEAM_RACE_KEY, "driver_id")
        .agg(F.min("place_order").alias("place_order"))
    )
    return (
        member_pairs(finishes, TEAM_RACE_KEY, "driver_id")
        .groupBy(expr("a.driver_id AS driver_a"), expr("b.driver_id AS driver_b"))
        .agg(
            expr("count(*) AS duels"),
            expr("count_if(a.place_order < b.place_order) AS a_ahead"),
            expr("count_if(a.place_order > b.place_order) AS b_ahead"),
        )
    )


def connected_groups(results: DataFrame) -> DataFrame:
    """Return each driver's connected component in the teammate graph, labeled by its lowest id."""
    with Scratch(results.sparkSession, "groups") as checkpoints:
        team_entries = checkpoints.keep(_team_entries(results))
        components = connected_components(
            team_entries.dropna(subset=TEAM_RACE_KEY), TEAM_RACE_KEY, "driver_id"
        )
        members = checkpoints.result(
            team_entries.select("driver_id")
            .distinct()
            .join(components, "driver_id", "left")
            .selectExpr("driver_id", "coalesce(component, driver_id) AS component")
        )
    groups = members.groupBy("component").agg(
        F.min("driver_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def distance_from_top_winner(results: DataFrame) -> DataFrame:
    """Return each driver's hop distance in the teammate graph from the driver with the most wins.

    The distance is null for unreachable drivers.
    """
    with Scratch(results.sparkSession, "seats") as checkpoints:
        team_entries = checkpoints.keep(_team_entries(results))
        win_count = expr("count_if(place = 1) AS wins")
        driver_wins = checkpoints.result(
            team_entries.groupBy("driver_id").agg(win_count)
        )
        top_winner = driver_wins.orderBy(desc("wins"), "driver_id").limit(1)
        distances = hop_distances(
            team_entries.dropna(subset=TEAM_RACE_KEY),
            TEAM_RACE_KEY,
            "driver_id",
            top_winner,
        )
    return driver_wins.join(distances, "driver_id", "left").selectExpr(
        "driver_id", "hops", "via AS via_driver_id"
    )


def _team_entries(results: DataFrame) -> DataFrame:
    return results.select(*TEAM_RACE_KEY, "driver_id", "place").filter(
        "driver_id IS NOT NULL"
    )
