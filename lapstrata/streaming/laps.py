"""Streaming tables built from the lap time and pit stop feeds.

These jobs set no watermark and never drop late rows, so results do not depend on arrival order or
micro-batch boundaries. Each job stores its state in silver tables, and a micro-batch recomputes
only the results it affects.
"""

from __future__ import annotations

from datetime import timedelta
from operator import call

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    sort_array,
    struct,
    window,
)

from lapstrata.analytics.laps import (
    LAP_KEY,
    DRIVER_RACE_KEY,
    PIT_STOP_KEY,
    settled_stops,
)
from lapstrata.frames import run_concurrently
from lapstrata.functions.stamps import INGESTED_AT
from lapstrata.operators.joins import lookup_join
from lapstrata.operators.latest import latest_rows
from lapstrata.sources.feeds import Feed
from lapstrata.streaming.runner import StreamRunner
from lapstrata.streaming.state import MicroBatch, read_changed_rows
from lapstrata.tables.table import Table

WINDOW_KEY = ["race_id", "window_start"]
BITMAP_KEY = [*WINDOW_KEY, "block", "lap"]
DRIVERS_PER_BITMAP = 64


def distinct_readings(runner: StreamRunner, lap_times: Feed) -> Table:
    """Deduplicate lap readings into an append-only table. A correction counts as a new reading.

    The value columns are packed into one key column, the ``reading`` struct, for null-safe matching.
    """
    value_columns = [
        name for name in lap_times.spec.column_names if name not in LAP_KEY
    ]
    stream_df = runner.read_feed(lap_times).select(
        *LAP_KEY, struct(*value_columns).alias("reading")
    )
    target = runner.lake.table("silver.lap_readings").create_like(
        stream_df, stream_df.columns
    )

    def process_batch(batch_df: DataFrame, step_id: str) -> None:
        MicroBatch(batch_df, step_id, DRIVER_RACE_KEY).merge(
            target, batch_df.distinct(), "keep"
        )
        target.publish()

    runner.run(target.full_name, stream_df, process_batch)
    return target


def reading_rows(readings: DataFrame) -> DataFrame:
    """Flatten the output of ``distinct_readings`` back into the feed's columns."""
    return readings.select(*LAP_KEY, "reading.*")


def activity_windows(
    runner: StreamRunner,
    lap_times: Feed,
    window_duration: timedelta = timedelta(minutes=5),
) -> Table:
    """Aggregate distinct laps, distinct drivers and best lap time by race and event-time window.

    Drivers are tracked in one bitmap per lap number and block of driver IDs. This makes updates
    idempotent, keeps counts exact, and keeps row size independent of the number of drivers.
    """
    bit_position = f"pmod(driver_id, {DRIVERS_PER_BITMAP})"
    stream_df = _read_crossings(runner, lap_times).select(
        "race_id",
        window("crossed_at", _format_interval(window_duration))["start"].alias(
            "window_start"
        ),
        expr(f"driver_id - {bit_position} AS block"),
        "lap",
        expr(f"shiftleft(1L, int({bit_position})) AS seen"),
        expr("if(lap_ms > 0, lap_ms, NULL) AS best_ms"),
    )
    state = runner.lake.table("silver.lap_bitmaps").create_like(stream_df, BITMAP_KEY)
    target = runner.lake.table("gold.lap_windows").create_like(
        _aggregate_windows(state.read()), WINDOW_KEY
    )

    def process_batch(batch_df: DataFrame, step_id: str) -> None:
        batch = MicroBatch(batch_df, step_id, WINDOW_KEY)
        batch.accumulate(state, _aggregate_bitmaps)
        batch.merge(target, _aggregate_windows(batch.changed_groups(state)))
        target.publish()

    runner.run(target.full_name, stream_df, process_batch)
    return target


def track_sessions(
    runner: StreamRunner, lap_times: Feed, max_gap: timedelta = timedelta(minutes=10)
) -> Table:
    """Sessionize line crossings for each driver and race.

    Sessions share one row, in a ``sessions`` array, because a late crossing can merge two of them.
    """
    stream_df = _read_crossings(runner, lap_times).select(
        *DRIVER_RACE_KEY, "crossed_at"
    )
    state = runner.lake.table("silver.crossings").create_like(
        stream_df, stream_df.columns
    )
    target = runner.lake.table("gold.track_sessions")
    target.create_like(_sessionize(state.read(), max_gap), DRIVER_RACE_KEY)

    def process_batch(batch_df: DataFrame, step_id: str) -> None:
        batch = MicroBatch(batch_df, step_id, DRIVER_RACE_KEY)
        batch.merge(state, batch_df.distinct(), "keep")
        batch.merge(target, _sessionize(batch.changed_groups(state), max_gap))
        target.publish()

    runner.run(target.full_name, stream_df, process_batch)
    return target


def session_rows(sessions: DataFrame) -> DataFrame:
    """Explode the output of ``track_sessions`` into one row per session."""
    return sessions.selectExpr(*DRIVER_RACE_KEY, "inline(sessions)")


def pit_stop_laps(runner: StreamRunner, pit_stops: Feed, lap_times: Feed) -> Table:
    """Join each pit stop to the lap it ended, regardless of which arrives first.

    A stream-stream join would retain every resent row on both sides and emit every combination.
    Instead, this stores the latest state of each side, and a micro-batch joins only the changes.
    """
    lake = runner.lake
    laps_df = runner.read_feed(lap_times).select(
        *LAP_KEY, "lap_ms", "track_place", INGESTED_AT
    )
    stops_df = runner.read_feed(pit_stops).select(
        *PIT_STOP_KEY, "duration_ms", INGESTED_AT
    )
    lap_state = lake.table("silver.latest_laps").create_like(laps_df, LAP_KEY)
    stop_state = lake.table("silver.latest_stops").create_like(stops_df, PIT_STOP_KEY)
    target = lake.table("gold.pit_stop_laps").create_like(
        _join_stops_to_laps(stops_df, laps_df), PIT_STOP_KEY
    )

    def process_batch(batch_df: DataFrame, step_id: str) -> None:
        batch = MicroBatch(batch_df, step_id, DRIVER_RACE_KEY)

        def upsert_laps() -> None:
            new_laps_df = batch_df.filter("stop_no IS NULL").select(*laps_df.columns)
            batch.merge(
                lap_state,
                latest_rows(new_laps_df, LAP_KEY, INGESTED_AT),
                "replace_older",
            )

        def upsert_stops() -> None:
            batch.accumulate(stop_state, lambda rows: settled_stops(rows, INGESTED_AT))

        run_concurrently(lake.spark, call, [upsert_laps, upsert_stops])
        stop_updates_df = _join_stops_to_laps(
            read_changed_rows(stop_state), batch.read(lap_state)
        )
        lap_updates_df = _join_stops_to_laps(
            batch.unchanged_rows(stop_state), read_changed_rows(lap_state)
        )
        batch.merge(target, stop_updates_df.union(lap_updates_df))
        target.publish()

    stream_df = laps_df.unionByName(
        stops_df.dropna(subset=PIT_STOP_KEY), allowMissingColumns=True
    )
    runner.run(target.full_name, stream_df, process_batch)
    return target


def _read_crossings(runner: StreamRunner, lap_times: Feed) -> DataFrame:
    return runner.read_feed(lap_times).filter("crossed_at IS NOT NULL")


def _format_interval(duration: timedelta) -> str:
    return f"{int(duration.total_seconds())} seconds"


def _aggregate_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BITMAP_KEY).agg(
        bit_or("seen").alias("seen"), F.min("best_ms").alias("best_ms")
    )


def _aggregate_windows(bitmaps: DataFrame) -> DataFrame:
    blocks_df = bitmaps.groupBy(*WINDOW_KEY, "block").agg(
        F.sum(bit_count("seen")).alias("laps"),
        bit_count(bit_or("seen")).alias("drivers"),
        F.min("best_ms").alias("best_ms"),
    )
    return blocks_df.groupBy(*WINDOW_KEY).agg(
        F.sum("laps").alias("laps"),
        F.sum("drivers").alias("drivers"),
        F.min("best_ms").alias("best_ms"),
    )


def _sessionize(crossings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group crossings into an array of sessions for each driver and race.

    The array size is bounded by the time span, not the number of crossings. Crossings in the same
    tumbling window of ``max_gap`` always share a session, so they are pre-aggregated before sorting.
    """
    gap_interval = _format_interval(max_gap)
    windows_df = crossings.groupBy(
        *DRIVER_RACE_KEY, window("crossed_at", gap_interval)["start"]
    ).agg(
        F.min("crossed_at").alias("first"),
        F.max("crossed_at").alias("last"),
        count("*").alias("crossings"),
    )
    window_spec = Window.partitionBy(*DRIVER_RACE_KEY).orderBy("first")
    is_new_session = col("first") > lag("last").over(window_spec) + expr(
        f"INTERVAL {gap_interval}"
    )
    session = struct(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("crossings").alias("crossings"),
    )
    return (
        windows_df.withColumn("opens", is_new_session)
        .withColumn("session_no", count_if("opens").over(window_spec))
        .groupBy(*DRIVER_RACE_KEY, "session_no")
        .agg(session.alias("session"))
        .groupBy(*DRIVER_RACE_KEY)
        .agg(sort_array(collect_list("session")).alias("sessions"))
    )


def _join_stops_to_laps(stops: DataFrame, laps: DataFrame) -> DataFrame:
    return lookup_join(stops, laps.drop(INGESTED_AT), LAP_KEY).selectExpr(
        *PIT_STOP_KEY,
        "duration_ms",
        "lap_ms",
        "track_place",
        "if(lap_ms > 0, lap_ms - duration_ms, NULL) AS driving_ms",
    )
