"""Tests for the streaming jobs with out-of-order input, mid-batch failures and restarts."""

import itertools
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from lapstrata.plans.rollback import roll_back_delivery
from lapstrata.plans.silver import SilverLoad
from lapstrata.sources.feeds import series_feeds
from lapstrata.streaming import laps, queries
from lapstrata.streaming.jobs import JOBS
from lapstrata.streaming.runner import StreamRunner
from lapstrata.tables import merges
from lapstrata.tables.lake import Lake
from lapstrata.tables.table import Table
from tests.odd_exports import generate_edge_case_tables
from tests.support import day, make_export_table, collect_sorted, count_rows_read

JOB_INPUTS = {
    "bronze_ingest": ["source_files"],
    "silver_upsert": ["results"],
    "gold_wins": ["results"],
    "lap_dedup": ["lap_times"],
    "lap_windows": ["lap_times"],
    "track_sessions": ["lap_times"],
    "pit_lap_join": ["pit_stops", "lap_times"],
}
JOB_PROJECTIONS = {
    "bronze_ingest": lambda log_df: log_df.select(*queries.FILE_OUTCOME_COLUMNS),
    "lap_dedup": laps.reading_rows,
    "track_sessions": laps.session_rows,
}


class LandingZone:
    """A source directory that receives export files incrementally, and its target lake."""

    def __init__(self, spark, base_dir):
        self.exports = base_dir / "exports"
        self._spark = spark
        self._lake = str(base_dir / "lake")
        self._numbers = itertools.count()

    def land(self, **tables):
        for name, rows in tables.items():
            feed_dir = self.exports / f"{name}.parquet"
            feed_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_export_table(name, rows),
                feed_dir / f"{next(self._numbers)}.parquet",
            )

    def run(self, job, **runner_options):
        """Run a job from persisted state only and return its output table."""
        return JOBS[job](StreamRunner(self.lake(), **runner_options), str(self.exports))

    def lake(self):
        return Lake(self._spark, self._lake)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def stop_after_first_commit(monkeypatch):
    original_commit = Table.commit

    def commit_then_fail(table, draft):
        original_commit(table, draft)
        raise OSError("the application was lost")

    monkeypatch.setattr(Table, "commit", commit_then_fail)


def test_run_without_new_files_creates_no_version(landing):
    landing.land(results=[{"result_id": 1}])
    landing.land(results=[{"result_id": 2}])
    assert landing.run("silver_upsert", files_per_step=1).head.version == 2
    assert landing.run("silver_upsert").head.version == 2


def test_gold_wins_applies_corrections_and_ignores_stale_rows(landing):
    def ingest_and_get_wins(*rows):
        columns = ("result_id", "driver_id", "place", "delivered_at")
        landing.land(results=[dict(zip(columns, row)) for row in rows])
        return collect_sorted(
            landing.run("gold_wins").read(), "driver_id", "total_wins"
        )

    landing.land(drivers=[{"driver_id": 1}, {"driver_id": 2}])
    assert ingest_and_get_wins((1, 1, "1", day(2)), (2, 2, "2", day(2))) == [(1, 1)]
    assert ingest_and_get_wins((1, 1, "\\N", day(3)), (2, 2, "01", day(3))) == [(2, 1)]
    assert ingest_and_get_wins((1, 1, "1", day(1))) == [(2, 1)]


def test_replayed_laps_are_deduplicated_regardless_of_bucketing(landing, monkeypatch):
    monkeypatch.setattr(merges, "ROWS_PER_BUCKET", 20)
    rows = generate_edge_case_tables(seed=3)["lap_times"]
    landing.land(lap_times=rows)
    expected = collect_sorted(laps.reading_rows(landing.run("lap_dedup").read()))
    for seed in (1, 2):
        landing.land(lap_times=random.Random(seed).sample(rows, len(rows)))
        table = landing.run("lap_dedup")
        assert table.head.buckets
        assert collect_sorted(laps.reading_rows(table.read())) == expected


def test_late_event_merges_sessions_across_gaps_of_exactly_ten_minutes(landing):
    def ingest_and_get_sessions(*minutes):
        lap = {"race_id": 1, "driver_id": 1, "lap": 1}
        event_times = (day(1) + timedelta(minutes=minute) for minute in minutes)
        landing.land(
            lap_times=[{**lap, "crossed_at": event_time} for event_time in event_times]
        )
        sessions_df = laps.session_rows(landing.run("track_sessions").read())
        return [
            (start.minute, end.minute, count)
            for _, _, start, end, count in collect_sorted(sessions_df)
        ]

    assert ingest_and_get_sessions(0, 20, 20) == [(0, 0, 1), (20, 20, 1)]
    assert ingest_and_get_sessions(10, 30.001) == [(0, 20, 3), (30, 30, 1)]


def test_pit_stop_is_deduplicated_across_micro_batches_and_joined_to_latest_lap(
    landing,
):
    lap = {"race_id": 1, "driver_id": 1, "lap": 1}
    stop = {**lap, "stop_no": 1}

    def ingest_and_join(**tables):
        landing.land(**tables)
        return collect_sorted(
            landing.run("pit_lap_join").read(), "duration_ms", "driving_ms"
        )

    assert ingest_and_join(pit_stops=[{**stop, "duration_ms": 30}], lap_times=[]) == []
    assert ingest_and_join(lap_times=[{**lap, "lap_ms": 100}]) == [(30, 70)]
    assert ingest_and_join(pit_stops=[{**stop, "duration_ms": 20}]) == [(20, 80)]
    corrected_lap = {**lap, "lap_ms": None, "delivered_at": day(2)}
    longer_stop = {**stop, "duration_ms": 25}
    assert ingest_and_join(pit_stops=[longer_stop], lap_times=[corrected_lap]) == [
        (20, None)
    ]


@pytest.mark.parametrize("job", [job for job in JOB_INPUTS if job != "bronze_ingest"])
def test_single_row_micro_batch_reads_small_fraction_of_state(spark, landing, job):
    def make_inputs(ids):
        event_times = (day(1) + timedelta(minutes=n) for n in ids)
        keys = ({"race_id": n // 50, "driver_id": n % 2, "lap": n} for n in ids)
        lap_rows = [
            key | {"crossed_at": event_time}
            for key, event_time in zip(keys, event_times)
        ]
        stop_rows = [lap | {"stop_no": 1} for lap in lap_rows[::50]]
        result_rows = [{"result_id": n} for n in ids]
        tables = {"lap_times": lap_rows, "pit_stops": stop_rows, "results": result_rows}
        return {name: tables[name] for name in JOB_INPUTS[job]}

    row_count = 100_000
    landing.land(drivers=[], **make_inputs(range(0, 2 * row_count, 2)))
    landing.run(job)
    landing.land(**make_inputs([row_count + 1]))
    assert 0 < count_rows_read(spark, lambda: landing.run(job)) < row_count / 10


def test_large_first_micro_batch_is_bucketed(landing, monkeypatch):
    monkeypatch.setattr(merges, "ROWS_PER_BUCKET", 10)
    landing.land(**generate_edge_case_tables(seed=3))
    assert (
        landing.run("lap_dedup").head.buckets
        and landing.run("silver_upsert").head.buckets
    )


def test_streamed_rows_are_not_overwritten_by_older_batch_and_can_be_rolled_back(
    spark, landing
):
    def land_results(*rows):
        landing.land(
            results=[{"result_id": key, "delivered_at": day(n)} for key, n in rows]
        )

    def collect_ingestion_days():
        rows = collect_sorted(load.table.read(), "result_id", "ingestion_timestamp")
        return [(key, timestamp.day) for key, timestamp in rows]

    for rows in ([(1, 3)], [(1, 5), (2, 5)], [(3, 3)]):
        land_results(*rows)
        landing.run("silver_upsert")
    land_results((1, 1), (4, 1))
    lake = landing.lake()
    feed = series_feeds(spark, str(landing.exports))["results"]
    load = SilverLoad(lake, feed.spec, feed)
    assert [load.table.version_at(day(n)) for n in (2, 4, 6)] == [0, 1, 3]
    assert load.pending() == [day(1)]
    load.load_each()
    assert collect_ingestion_days() == [(1, 5), (2, 5), (3, 3), (4, 1)]
    roll_back_delivery(lake, [load], day(5))
    assert collect_ingestion_days() == [(1, 3), (3, 3), (4, 1)]
    assert load.pending() == []
