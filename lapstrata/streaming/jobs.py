"""Registry of streaming jobs by name, each bound to its inputs in an export folder."""

from __future__ import annotations

from collections.abc import Callable

from lapstrata.sources.control import club_control
from lapstrata.sources.csv_files import UPLOAD_COLUMNS, UPLOADS_FILE
from lapstrata.sources.feeds import series_feeds
from lapstrata.streaming import laps, layers
from lapstrata.streaming.runner import StreamRunner
from lapstrata.tables.table import Table

# A job takes a runner and the export folder, and returns the table that it maintains.
Job = Callable[[StreamRunner, str], Table]


def _make_feed_job(job: Callable[..., Table], *table_names: str) -> Job:
    def run(runner: StreamRunner, exports: str) -> Table:
        feeds = series_feeds(runner.lake.spark, exports)
        return job(runner, *(feeds[name] for name in table_names))

    return run


def _ingest_uploads(runner: StreamRunner, exports: str) -> Table:
    return layers.ingest_uploads(runner, club_control(), f"{exports}/{UPLOADS_FILE}")


def _load_uploads(runner: StreamRunner, exports: str) -> Table:
    files_df = runner.read(f"{exports}/{UPLOADS_FILE}", UPLOAD_COLUMNS)
    return layers.load_uploads(runner, club_control(), files_df)


JOBS: dict[str, Job] = {
    "bronze_ingest": _ingest_uploads,
    "silver_uploads": _load_uploads,
    "silver_upsert": _make_feed_job(layers.upsert_feed, "results"),
    "gold_wins": _make_feed_job(layers.maintain_wins, "results", "drivers"),
    "lap_dedup": _make_feed_job(laps.distinct_readings, "lap_times"),
    "lap_windows": _make_feed_job(laps.activity_windows, "lap_times"),
    "track_sessions": _make_feed_job(laps.track_sessions, "lap_times"),
    "pit_lap_join": _make_feed_job(laps.pit_stop_laps, "pit_stops", "lap_times"),
}
