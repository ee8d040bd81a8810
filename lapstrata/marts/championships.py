"""Championship standings and summaries. A championship is one season of one series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lead

from lapstrata.frames import Scratch
from lapstrata.operators.joins import lookup_join
from lapstrata.operators.ordered import with_preceding_aggregates, with_standing

CHAMPIONSHIP_KEY = ["series_id", "season"]
RACE_IDS_PER_SLICE = 1 << 16


def race_calendar(races: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return championship races with a zero-based ``race_no`` in calendar order per partition."""
    order_cols = [name for name in ("season", "round_no") if name not in partition_cols]
    slice_by = f"struct({', '.join(order_cols)}, race_id DIV {RACE_IDS_PER_SLICE})"
    numbered = with_preceding_aggregates(
        _championship_races(races),
        partition_cols,
        [*order_cols, "race_id"],
        slice_by,
        race_no=("sum", "1"),
    )
    return numbered.select(*partition_cols, "race_id", "race_no")


def last_races(races: DataFrame) -> DataFrame:
    """Return the ``race_id`` of each championship's last race."""
    last_race_id = expr("max(struct(round_no, race_id)).race_id AS race_id")
    return (
        _championship_races(races)
        .groupBy(*CHAMPIONSHIP_KEY)
        .agg(last_race_id)
        .select("race_id")
    )


def driver_standings(
    races: DataFrame, results: DataFrame, sprint_results: DataFrame
) -> DataFrame:
    """Return driver standings after each race, carrying totals forward over missed races."""
    return _compute_standings(races, results, sprint_results, "driver_id").drop(
        "race_points"
    )


def constructor_standings(
    races: DataFrame, results: DataFrame, sprint_results: DataFrame
) -> DataFrame:
    """Return constructor standings after each race, including the points scored in that race."""
    return _compute_standings(races, results, sprint_results, "constructor_id")


def season_summary(races: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize each championship's calendar, participant counts and number of distinct winners."""
    races = races.dropna(subset=[*CHAMPIONSHIP_KEY, "round_no"])
    calendar_stats = races.groupBy(*CHAMPIONSHIP_KEY).agg(
        count("*").alias("races"),
        count_distinct("circuit_id").alias("circuits"),
        F.min("race_date").alias("first_race_date"),
        F.max("race_date").alias("last_race_date"),
    )
    entrant_counts = (
        lookup_join(results, _championship_races(races), ["race_id"])
        .groupBy(*CHAMPIONSHIP_KEY, "driver_id", "constructor_id")
        .agg(expr("max(if(place = 1, driver_id, NULL)) AS winner"))
        .groupBy(*CHAMPIONSHIP_KEY)
        .agg(
            count_distinct("driver_id").alias("drivers"),
            count_distinct("constructor_id").alias("teams"),
            count_distinct("winner").alias("winners"),
        )
    )
    return calendar_stats.join(entrant_counts, CHAMPIONSHIP_KEY, "left").fillna(
        0, ["drivers", "teams", "winners"]
    )


def season_champions(
    races: DataFrame, results: DataFrame, sprint_results: DataFrame
) -> DataFrame:
    """Return each championship's winner and points margin.

    Ties on points are broken by countback, which compares first places, then second places and so
    on. Drivers who are still tied share the title. ``record`` is an array of (negated place, count)
    structs sorted best place first, so a better record compares as a greater array.
    """
    driver_key = [*CHAMPIONSHIP_KEY, "driver_id"]
    points = _race_and_sprint_points(results, sprint_results, "driver_id")
    finish_expr = "if(place >= 1, named_struct('minus_place', -place, 'finishes', finishes), NULL)"
    records = (
        lookup_join(points, _championship_races(races), ["race_id"])
        .groupBy(*driver_key, "place")
        .agg(F.sum("points").alias("points"), count("*").alias("finishes"))
        .groupBy(*driver_key)
        .agg(
            F.sum("points").alias("points"),
            expr(f"sort_array(collect_list({finish_expr}), false) AS record"),
        )
    )
    records = Scratch(races.sparkSession, "champions").keep(records)
    best_records = records.groupBy(*CHAMPIONSHIP_KEY).agg(
        expr("max(struct(points, record, driver_id)) AS best")
    )
    records_with_best = lookup_join(records, best_records, CHAMPIONSHIP_KEY)
    runners_up = (
        records_with_best.filter("driver_id != best.driver_id")
        .groupBy(*CHAMPIONSHIP_KEY)
        .agg(F.max("points").alias("next_points"))
    )
    champions = records_with_best.filter(
        "points = best.points AND record = best.record"
    )
    return lookup_join(champions, runners_up, CHAMPIONSHIP_KEY, "left").selectExpr(
        *driver_key, "points", "points - next_points AS margin"
    )


def _championship_races(races: DataFrame) -> DataFrame:
    return races.select("race_id", *CHAMPIONSHIP_KEY, "round_no").dropna()


def _race_and_sprint_points(
    results: DataFrame, sprint_results: DataFrame, entrant_col: str
) -> DataFrame:
    """Union race and sprint points. Sprint rows get a null ``place``, as only race places count."""
    columns = ("race_id", entrant_col, "coalesce(points, 0) AS points")
    sprints = sprint_results.selectExpr(*columns, "NULL AS place")
    return (
        results.selectExpr(*columns, "place").union(sprints).dropna(subset=entrant_col)
    )


def _compute_standings(
    races: DataFrame, results: DataFrame, sprint_results: DataFrame, entrant_col: str
) -> DataFrame:
    """Compute running totals per entrant, forward-fill over missed races and rank within each race."""
    checkpoints = Scratch(races.sparkSession, "standings")
    calendar = checkpoints.keep(race_calendar(races, CHAMPIONSHIP_KEY))
    race_counts = calendar.groupBy(*CHAMPIONSHIP_KEY).agg(count("*").alias("races"))
    starts = (
        _race_and_sprint_points(results, sprint_results, entrant_col)
        .groupBy("race_id", entrant_col)
        .agg(
            F.sum("points").alias("race_points"),
            expr("count_if(place = 1) AS race_wins"),
        )
    )
    window = Window.partitionBy(*CHAMPIONSHIP_KEY, entrant_col).orderBy("race_no")
    totals = lookup_join(
        starts, lookup_join(calendar, race_counts, CHAMPIONSHIP_KEY), ["race_id"]
    ).select(
        *CHAMPIONSHIP_KEY,
        entrant_col,
        "race_points",
        F.sum("race_points").over(window).alias("points"),
        F.sum("race_wins").over(window).alias("wins"),
        col("race_no").alias("start_no"),
        coalesce(lead("race_no").over(window), "races").alias("next_start_no"),
    )
    forward_filled = totals.selectExpr(
        "*", "explode(sequence(start_no, next_start_no - 1)) AS race_no"
    )
    race_points = "if(race_no = start_no, race_points, 0) AS race_points"
    standings = lookup_join(
        forward_filled, calendar, [*CHAMPIONSHIP_KEY, "race_no"]
    ).selectExpr("race_id", entrant_col, race_points, "points", "wins")
    ranked = with_standing(checkpoints.keep(standings), ["race_id"], ["points", "wins"])
    return ranked.select(*standings.columns, col("standing").cast("int"))
