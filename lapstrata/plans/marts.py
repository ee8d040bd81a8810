"""Registry of gold tables, mapping each name to its build function and silver inputs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapstrata.analytics import laps, ratings, results, teammates
from lapstrata.marts import careers, championships, leaderboards, wide
from lapstrata.models import pace, podium, segments
from lapstrata.models.holdout import with_metrics_logging


@dataclass(frozen=True)
class Mart:
    """A build function and the silver tables whose current rows it takes, in argument order."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


WINS = "most_awarded_drivers"
POLES = "most_pole_position_drivers"
LEADERBOARDS = (WINS, POLES)

_POINTS_INPUTS = ("races", "results", "sprint_results")
MARTS = {
    WINS: Mart(leaderboards.most_awarded_drivers, ("drivers", "results")),
    POLES: Mart(leaderboards.most_pole_position_drivers, ("drivers", "qualifying")),
    "most_awarded_constructors": Mart(
        leaderboards.most_awarded_constructors, ("constructors", "results")
    ),
    "driver_career_summary": Mart(
        careers.driver_career_summary,
        ("drivers", "results", "sprint_results", "qualifying"),
    ),
    "race_results_wide": Mart(
        wide.race_results_wide,
        ("results", "races", "circuits", "drivers", "constructors", "statuses"),
    ),
    "driver_standings": Mart(championships.driver_standings, _POINTS_INPUTS),
    "constructor_standings": Mart(championships.constructor_standings, _POINTS_INPUTS),
    "season_champions": Mart(championships.season_champions, _POINTS_INPUTS),
    "season_summary": Mart(championships.season_summary, ("races", "results")),
    "pole_conversion": Mart(results.pole_conversion, ("results", "qualifying")),
    "wins_by_nationality": Mart(
        results.wins_by_nationality, ("results", "drivers", "races")
    ),
    "circuit_top_winners": Mart(
        results.circuit_top_winners, ("results", "races", "circuits")
    ),
    "win_streaks": Mart(results.win_streaks, ("races", "results")),
    "finish_status_shares": Mart(
        results.finish_status_shares, ("results", "races", "statuses")
    ),
    "circuit_lap_records": Mart(laps.circuit_lap_records, ("lap_times", "races")),
    "approx_lap_quantiles": Mart(laps.lap_time_quantiles, ("lap_times", "races")),
    "lap_gap_to_leader": Mart(laps.gaps_to_leader, ("lap_times",)),
    "race_overtakes": Mart(laps.overtakes, ("lap_times",)),
    "race_stints": Mart(laps.stints, ("lap_times", "pit_stops")),
    "pit_stop_summary": Mart(laps.pit_stop_summary, ("pit_stops", "results", "races")),
    "teammate_head_to_head": Mart(teammates.head_to_head, ("results",)),
    "teammate_groups": Mart(teammates.connected_groups, ("results",)),
    "teammate_distance": Mart(teammates.distance_from_top_winner, ("results",)),
    "driver_pagerank": Mart(ratings.pagerank, ("results",)),
    "driver_elo": Mart(ratings.elo, ("results", "races")),
    "driver_segments": Mart(segments.career_segments, ("results",)),
    "podium_model": Mart(
        with_metrics_logging(podium.podium_chances), ("results", "races")
    ),
    "lap_time_model": Mart(
        with_metrics_logging(pace.predicted_lap_times),
        ("lap_times", "qualifying", "races"),
    ),
}
