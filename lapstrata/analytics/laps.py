"""Reports on lap timing and pit stops.

Lap data can be heavily skewed toward one race, or even one driver in a race. A group is processed
as a single window partition only when it is known to be small; otherwise it is split into buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    min_by,
    percentile_approx,
    when,
)

from lapstrata.frames import Scratch, union_all
from lapstrata.functions.stamps import DELIVERED_AT
from lapstrata.operators.inversions import with_inversion_counts
from lapstrata.operators.joins import lookup_join
from lapstrata.operators.ordered import hot_id_condition, with_preceding_aggregates

DRIVER_RACE_KEY = ["race_id", "driver_id"]
LAP_KEY = [*DRIVER_RACE_KEY, "lap"]
PIT_STOP_KEY = [*DRIVER_RACE_KEY, "stop_no", "lap"]

LAPS_PER_SLICE = 4_096
ELAPSED_MS_PER_SLICE = 256
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Return the races that set a circuit lap record, with the improvement on the previous one."""
    best_laps = (
        lap_times.filter("lap_ms > 0")
        .groupBy("race_id")
        .agg(expr("min(struct(lap_ms, lap, driver_id)) AS best"))
        .join(races.select("race_id", "circuit_id", "race_date").dropna(), "race_id")
        .select(
            "circuit_id",
            "race_id",
            "race_date",
            "best.driver_id",
            "best.lap",
            "best.lap_ms",
        )
    )
    order_cols = ["race_date", "race_id"]
    return (
        with_preceding_aggregates(
            best_laps, ["circuit_id"], order_cols, "race_date", record=("min", "lap_ms")
        )
        .filter("record IS NULL OR lap_ms < record")
        .selectExpr(*best_laps.columns, "record - lap_ms AS improvement_ms")
    )


def gaps_to_leader(lap_times: DataFrame) -> DataFrame:
    """Compute each driver's elapsed time and gaps to the leader and the car ahead after each lap.

    A driver's trace ends at their first missing or untimed lap, as elapsed time is then unknown.
    """
    timed_laps = lap_times.filter("lap >= 1 AND lap_ms > 0").select(*LAP_KEY, "lap_ms")
    with Scratch(timed_laps.sparkSession, "runs") as checkpoints:
        last_laps = lap_times.groupBy(*DRIVER_RACE_KEY).agg(
            F.max("lap").alias("last_lap")
        )
        last_laps, metrics = checkpoints.keep_counted(
            last_laps, longest="max(last_lap)"
        )
        skew_condition = hot_id_condition(last_laps, "race_id")
    preceding_aggs = {"earlier_ms": ("sum", "lap_ms"), "earlier_laps": ("sum", "1")}
    race_trace = (
        with_preceding_aggregates(
            timed_laps,
            DRIVER_RACE_KEY,
            ["lap"],
            _lap_slice_expr(metrics["longest"]),
            **preceding_aggs,
        )
        .filter("earlier_laps + 1 = lap")
        .selectExpr(*LAP_KEY, "earlier_ms + lap_ms AS elapsed_ms")
    )
    bucket_expr = None
    if skew_condition:
        race_trace = Scratch(race_trace.sparkSession, "trace").keep(race_trace)
        bucket_expr = (
            f"if({skew_condition}, elapsed_ms DIV {ELAPSED_MS_PER_SLICE}, NULL)"
        )
    return with_preceding_aggregates(
        race_trace,
        ["race_id", "lap"],
        ["elapsed_ms", "driver_id"],
        bucket_expr,
        leader_ms=("min", "elapsed_ms"),
        ahead_ms=("max", "elapsed_ms"),
    ).selectExpr(
        *LAP_KEY,
        "elapsed_ms",
        "coalesce(elapsed_ms - leader_ms, 0) AS gap_ms",
        "elapsed_ms - ahead_ms AS interval_ms",
    )


def stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Split each driver's race into stints and summarize their pace. A pit lap ends its stint."""
    pit_laps = pit_stops.select(*LAP_KEY).dropna().distinct()
    lap_events = lap_times.selectExpr(
        *LAP_KEY, "if(lap_ms > 0, lap_ms, NULL) AS pace_ms", "0 AS stops"
    )
    events = lap_events.union(pit_laps.selectExpr(*LAP_KEY, "NULL", "1"))
    span_expr = "max(bigint(lap)) - min(lap) AS span"
    lap_spans = (df.selectExpr(span_expr) for df in (lap_times, pit_stops))
    bucket_expr = _lap_slice_expr(*union_all(lap_spans).agg(F.max("span")).first())
    return (
        with_preceding_aggregates(
            events,
            DRIVER_RACE_KEY,
            ["lap", "stops"],
            bucket_expr,
            earlier_stops=("sum", "stops"),
        )
        .selectExpr("*", "int(earlier_stops + 1) AS stint_no")
        .filter("stops = 0")
        .groupBy(*DRIVER_RACE_KEY, "stint_no")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            count("*").alias("laps"),
            F.min("pace_ms").alias("best_ms"),
            avg("pace_ms").alias("mean_ms"),
        )
    )


def overtakes(lap_times: DataFrame) -> DataFrame:
    """Count overtakes made and conceded per driver and race from lap-to-lap position changes."""
    position_changes = with_inversion_counts(
        _lap_position_changes(lap_times),
        ["race_id", "lap"],
        "previous_place",
        "track_place",
    )
    return position_changes.groupBy(*DRIVER_RACE_KEY).agg(
        F.sum("gained").alias("passes_made"), F.sum("lost").alias("passes_suffered")
    )


def lap_time_quantiles(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Return the timed lap count and approximate p50, p90 and p99 lap times per circuit."""
    race_circuits = races.select("race_id", "circuit_id").dropna()
    quantiles = percentile_approx("lap_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lookup_join(lap_times.filter("lap_ms > 0"), race_circuits, ["race_id"])
        .groupBy("circuit_id")
        .agg(count("*").alias("laps"), quantiles.alias("q"))
        .selectExpr(
            "circuit_id", "laps", "q[0] AS p50_ms", "q[1] AS p90_ms", "q[2] AS p99_ms"
        )
    )


def settled_stops(pit_stops: DataFrame, stamp: str = DELIVERED_AT) -> DataFrame:
    """Deduplicate pit stops, keeping the shortest positive duration in each key's latest delivery.

    Rows with a null in any key column are dropped.
    """
    latest_expr = f"max(struct({stamp}, -if(duration_ms > 0, duration_ms, NULL) AS minus_ms)) AS latest"
    return (
        pit_stops.dropna(subset=PIT_STOP_KEY)
        .groupBy(*PIT_STOP_KEY)
        .agg(expr(latest_expr))
        .selectExpr(*PIT_STOP_KEY, "-latest.minus_ms AS duration_ms", f"latest.{stamp}")
    )


def pit_stop_summary(
    pit_stops: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Return the stop count, fastest stop and exact median duration per season and team.

    ``pit_stops`` holds all delivered rows and is deduplicated here. The median is computed from a
    per-millisecond histogram, whose size depends on distinct durations rather than the stop count.
    """
    driver_teams = results.groupBy(*DRIVER_RACE_KEY).agg(
        min_by("constructor_id", "result_id").alias("constructor_id")
    )
    group_cols = ["season", "constructor_id"]
    team_stops = lookup_join(settled_stops(pit_stops), driver_teams, DRIVER_RACE_KEY)
    histogram = (
        lookup_join(team_stops, races.select("race_id", "season"), ["race_id"])
        .dropna(subset=[*group_cols, "duration_ms"])
        .groupBy(*group_cols, "duration_ms")
        .count()
    )
    team_window = Window.partitionBy(*group_cols)
    lower_median_expr = "min(if(2 * so_far >= stops, duration_ms, NULL))"
    upper_median_expr = "min(if(2 * so_far > stops, duration_ms, NULL))"
    return (
        histogram.withColumn(
            "so_far", F.sum("count").over(team_window.orderBy("duration_ms"))
        )
        .withColumn("stops", F.sum("count").over(team_window))
        .groupBy(*group_cols, "stops")
        .agg(
            F.min("duration_ms").alias("fastest_ms"),
            expr(f"{lower_median_expr} / 2 + {upper_median_expr} / 2 AS median_ms"),
        )
    )


def _lap_slice_expr(lap_span: int | None) -> str | None:
    """Return a SQL expression that buckets laps, or None if the lap range is too small to split."""
    return f"lap DIV {LAPS_PER_SLICE}" if (lap_span or 0) >= LAPS_PER_SLICE else None


def _lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Return each driver's position on a lap and on the previous lap, where both are known."""
    # Replicate each bucket's last lap into the next bucket, where it only serves as input to lag().
    buckets_expr = (
        f"sequence(lap DIV {LAPS_PER_SLICE}, (lap + 1L) DIV {LAPS_PER_SLICE})"
    )
    lap_window = Window.partitionBy(*DRIVER_RACE_KEY, "slice").orderBy("lap")
    is_consecutive = lag("lap").over(lap_window) + 1 == col("lap")
    previous_place = when(is_consecutive, lag("track_place").over(lap_window))
    return (
        lap_times.filter("track_place IS NOT NULL")
        .selectExpr("*", f"explode({buckets_expr}) AS slice")
        .select(*LAP_KEY, "track_place", previous_place.alias("previous_place"))
        .filter("previous_place IS NOT NULL")
    )
