"""Tests for the silver layer, mostly checked against a pure-Python reference upsert."""

import random
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from datetime import timedelta

import pytest
from pyspark.sql import SparkSession

from lapstrata.errors import AmbiguousMergeError
from lapstrata.frames import MAX_BATCHES_PER_PASS, create_report_df
from lapstrata.plans.queries.silver import silver_drivers_view
from lapstrata.plans.silver import SilverLoad, load_silver
from lapstrata.sources.control import TableSpec
from lapstrata.tables import merges
from lapstrata.tables.lake import Lake
from tests.support import day, collect_sorted, settings, sorted_rows

STOPS = TableSpec("stops", "stops.csv", ("race", "stop"))


@dataclass
class FakeBronzeSource:
    """In-memory bronze source of (race, stop, value, ingestion_timestamp) rows."""

    spark: SparkSession
    rows: list[tuple]
    value_type: str = "int"

    def batch_sizes(self):
        return dict(sorted(Counter(row[-1] for row in self.rows).items()))

    def read_batches(self, timestamps):
        schema = "race int, stop int, value int, ingestion_timestamp timestamp_ntz"
        df = create_report_df(
            self.spark, (row for row in self.rows if row[-1] in timestamps), schema
        )
        return df.withColumn("value", df.value.cast(self.value_type))


def make_silver_load(lake, rows, value_type="int", **spec_overrides):
    """Create a SilverLoad on a fresh Lake instance so it sees only persisted state."""
    bronze = FakeBronzeSource(lake.spark, rows, value_type)
    return SilverLoad(
        Lake(lake.spark, lake.root), replace(STOPS, **spec_overrides), bronze
    )


def collect_stored_rows(table, version=None):
    df = table.read(version)
    return collect_sorted(
        df.selectExpr("race", "stop", "int(value)", "ingestion_timestamp")
    )


def random_rows(seed):
    rng = random.Random(seed)
    domains = (
        [None, *range(8)],
        [None, 1, 2, 3],
        [None, 1, 1, 2],
        [day(n) for n in (1, 2, 3, 4)],
    )
    return [tuple(map(rng.choice, domains)) for _ in range(130)]


def reference_upsert(rows, when_matched="replace"):
    """Upsert all batches, oldest first, and return the expected silver and quarantined rows."""
    rows_by_key, null_key_rows, conflicts = {}, [], []
    for timestamp in sorted({row[-1] for row in rows}):
        batch = defaultdict(set)
        for row in rows:
            if row[-1] == timestamp:
                batch[row[:2]].add(row)
        for key, distinct_rows in batch.items():
            if None in key:
                null_key_rows += distinct_rows
            elif len(distinct_rows) > 1:
                conflicts += distinct_rows
            elif when_matched == "replace" or key not in rows_by_key:
                (rows_by_key[key],) = distinct_rows
    return sorted_rows([*rows_by_key.values(), *null_key_rows]), sorted_rows(conflicts)


@pytest.mark.parametrize("value_type", ["int", "string"])
@pytest.mark.parametrize("when_matched", ["replace", "keep"])
def test_each_batch_creates_a_version(lake, when_matched, value_type):
    rows = random_rows(1)
    load = make_silver_load(lake, rows, value_type, when_matched=when_matched)
    load.load_each(before=day(2))
    load.load_each()
    for version in (1, 2, 3, 4):
        ingested_rows = [row for row in rows if row[-1] <= day(version)]
        expected, conflicts = reference_upsert(ingested_rows, when_matched)
        assert collect_stored_rows(load.table, version) == expected
        assert load.table.commit_of(version).row_count == len(expected)
    assert collect_stored_rows(load.conflicts) == conflicts


def test_backlog_load_matches_history_of_per_batch_loads(spark, lake, tmp_path):
    bulk_load = make_silver_load(lake, random_rows(2))
    bulk_load.load_each()
    per_batch_load = make_silver_load(
        Lake(spark, str(tmp_path / "other")), random_rows(2)
    )
    for timestamp in per_batch_load.pending():
        per_batch_load.merge([timestamp])
    actual_df, expected_df = (
        load.table.history().drop("committed_at")
        for load in (bulk_load, per_batch_load)
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert collect_stored_rows(bulk_load.table) == collect_stored_rows(
        per_batch_load.table
    )
    assert collect_stored_rows(bulk_load.conflicts) == collect_stored_rows(
        per_batch_load.conflicts
    )


def test_backlog_exceeding_one_pass_is_fully_loaded(lake):
    rows = [
        (1, 1, n, day(1) + timedelta(hours=n)) for n in range(MAX_BATCHES_PER_PASS + 2)
    ]
    load = make_silver_load(lake, rows)
    assert len(load.load_each()) == len(rows)
    assert collect_stored_rows(load.table) == rows[-1:]
    assert collect_stored_rows(load.table, 5) == rows[4:5]


@pytest.mark.parametrize("when_matched", ["replace", "keep"])
def test_catch_up_merges_pending_batches_in_one_commit(lake, when_matched):
    rows = random_rows(3)
    load = make_silver_load(lake, rows, when_matched=when_matched)
    load.merge([day(1)])
    assert [commit.version for commit in load.catch_up()] == [2]
    assert (
        collect_stored_rows(load.table),
        collect_stored_rows(load.conflicts),
    ) == reference_upsert(rows, when_matched)
    assert make_silver_load(lake, rows).catch_up() == []


def test_late_arriving_batch_replaces_only_older_rows(lake):
    rows = random_rows(4)
    make_silver_load(lake, [row for row in rows if row[-1] == day(3)]).load_each()
    load = make_silver_load(lake, rows)
    assert load.pending() == [day(1), day(2), day(4)]
    load.load_each()
    assert (
        collect_stored_rows(load.table),
        collect_stored_rows(load.conflicts),
    ) == reference_upsert(rows)


def test_merge_is_idempotent(lake):
    rows = [row for row in random_rows(5) if row[-1] == day(1)]
    rows += [(9, 1, value, day(1)) for value in (None, 1)]
    load = make_silver_load(lake, rows)
    load.merge([day(1)])
    load.merge([day(1)])
    assert (
        collect_stored_rows(load.table),
        collect_stored_rows(load.conflicts),
    ) == reference_upsert(rows)


def test_batch_with_new_rows_is_reprocessed(lake):
    rows = [
        (1, 1, 1, day(1)),
        (None, 1, 1, day(1)),
        (2, 1, 1, day(1)),
        (None, 2, 1, day(1)),
    ]
    make_silver_load(lake, rows[:2]).load_each()
    load = make_silver_load(lake, rows)
    load.load_newest()
    assert collect_stored_rows(load.table) == sorted_rows(rows)
    assert load.load_newest() == []


def test_pruning_large_target_by_source_keys_preserves_results(lake, monkeypatch):
    monkeypatch.setattr(merges, "LARGE_TABLE_ROWS", 1)
    rows = [(race, 1, 0, day(1)) for race in range(100)] + [
        (5, 1, 1, day(2)),
        (5, 2, 1, day(2)),
    ]
    load = make_silver_load(lake, rows)
    _, commit = load.merge([day(1)]) + load.merge([day(2)])
    assert (commit.rows_inserted, commit.rows_updated) == (1, 1)
    assert collect_stored_rows(load.table) == reference_upsert(rows)[0]


def test_bucketing_preserves_version_contents(lake, monkeypatch):
    monkeypatch.setattr(merges, "ROWS_PER_BUCKET", 12)
    monkeypatch.setattr(merges, "MIN_BUCKETS", 4)
    rows = random_rows(6)
    on_time_rows = [row for row in rows if row[-1] != day(2)]
    make_silver_load(lake, on_time_rows).load_each(before=day(4))
    make_silver_load(lake, on_time_rows).load_each()
    load = make_silver_load(lake, rows)
    with settings(lake.spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        load.load_each()
        assert all(commit.buckets for commit in load.table.ancestry())
        assert collect_stored_rows(load.table, 3) == reference_upsert(on_time_rows)[0]
        assert (
            collect_stored_rows(load.table),
            collect_stored_rows(load.conflicts),
        ) == reference_upsert(rows)


@pytest.mark.parametrize("repeat", [(1, 1, 2), (1, 1, 3), (2, 1, 2)])
def test_strict_load_fails_on_batch_with_duplicate_key(lake, repeat):
    first_batch = [(None, 1, 1, day(1)), (None, 1, 2, day(1)), (1, 1, 1, day(1))]
    later_rows = [
        (1, 1, 2, day(2)),
        (2, 1, 2, day(2)),
        (*repeat, day(2)),
        (3, 1, 3, day(3)),
    ]
    load = make_silver_load(lake, first_batch + later_rows, repeated_keys="refuse")
    with pytest.raises(
        AmbiguousMergeError, match=f"2021-01-02 .* 2 rows .*'race': {repeat[0]}"
    ):
        load.load_each()
    assert (load.table.head.version, collect_stored_rows(load.table)) == (
        1,
        first_batch,
    )
    assert not load.conflicts.exists()


def test_newest_mode_skips_older_batches(spark, lake):
    latest_batch = [
        (1, 1, 3),
        (1, 1, 3),
        (3, 1, 3),
        (None, 1, 3),
        (4, 1, 3),
        (4, 1, None),
    ]
    rows = [
        (1, 1, 1, day(1)),
        (2, 1, 2, day(2)),
        *((*row, day(3)) for row in latest_batch),
    ]
    make_silver_load(lake, rows[:1]).load_each()
    report_df = load_silver(
        lake, [STOPS], "newest", bronze={"stops": FakeBronzeSource(spark, rows)}
    )
    assert report_df.first().asDict() == {
        "table_name": "stops",
        "newest_stamp": day(3),
        "bronze_rows": 8,
        "batch_rows": 6,
        "inserted": 2,
        "updated": 1,
        "quarantined": 2,
        "silver_rows": 3,
    }
    assert collect_sorted(spark.table("silver.stops"), "race", "value") == [
        (None, 3),
        (1, 3),
        (3, 3),
    ]


def test_processed_timestamps_follow_ingestion_order(spark, odd_exports):
    drivers_df = silver_drivers_view(spark, odd_exports)
    pairs = sorted(
        set(collect_sorted(drivers_df, "ingestion_timestamp", "processed_timestamp"))
    )
    ingested, processed = map(list, zip(*pairs))
    assert len(set(ingested)) == len(ingested)
    assert None not in processed and processed == sorted(processed)
