"""Test that a load shuffles incoming rows once and deduplicates hot keys before the shuffle."""

import pytest

from lapstrata.operators import ordered
from lapstrata.plans import silver
from lapstrata.plans.queries.replay import FeedReplay
from lapstrata.tables import merges
from tests.support import day, executed_plan, collect_sorted, write_exports


@pytest.fixture
def merge_plans(monkeypatch):
    """Capture the physical plans that match incoming rows to a silver table, one per write."""
    plans, stage_merge = [], silver.stage_merge

    def stage_merge_spy(table, actions, *args, **kwargs):
        plans.append(executed_plan(actions))
        return stage_merge(table, actions, *args, **kwargs)

    monkeypatch.setattr(silver, "stage_merge", stage_merge_spy)
    return plans


def shuffles(plan):
    return plan.count("Exchange hashpartitioning")


def make_lap(lap, batch, lap_ms):
    base_row = {"race_id": 1, "driver_id": 1}
    return {**base_row, "lap": lap, "lap_ms": lap_ms, "delivered_at": day(batch)}


def make_silver_load(spark, folder, laps):
    (load,) = FeedReplay(
        spark, write_exports(folder, lap_times=laps), "lap_times"
    ).loads
    return load


def test_rollback_shuffles_later_batches_once(spark, tmp_path, merge_plans):
    laps = [
        make_lap(lap, batch, batch)
        for batch in (1, 2, 3, 4)
        for lap in (batch, batch + 1)
    ]
    load = make_silver_load(spark, tmp_path, laps)
    load.load_each()
    load.redo(without=[day(2)])
    assert collect_sorted(load.table.read(), "lap", "lap_ms") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert list(map(shuffles, merge_plans)) == [1, 1]


def test_only_hot_keys_are_deduplicated_before_shuffle(
    spark, tmp_path, monkeypatch, merge_plans
):
    monkeypatch.setattr(ordered, "CROWDED_ROWS", 100)
    duplicates = [make_lap(0, 2, 8)] * 200
    duplicates_with_null = [*[make_lap(1, 2, 8)] * 200, make_lap(1, 2, None)]
    conflicts = [make_lap(2, 2, lap_ms) for lap_ms in range(200)]
    unique_rows = [make_lap(lap, 1, 7) for lap in range(500)]
    load = make_silver_load(
        spark, tmp_path, [*unique_rows, *duplicates, *duplicates_with_null, *conflicts]
    )
    load.load_each()
    unchanged = [(lap, 7) for lap in range(1, 500)]
    assert collect_sorted(load.table.read(), "lap", "lap_ms") == [(0, 8), *unchanged]
    assert collect_sorted(load.conflicts.read().groupBy("lap").count()) == [
        (1, 2),
        (2, 200),
    ]
    pre_shuffle_plan = merge_plans[0].rpartition("Exchange")[2]
    assert "partial_min" in pre_shuffle_plan
    assert "xxhash64" in pre_shuffle_plan


@pytest.mark.parametrize("deliveries", [1, 3])
def test_bucketed_table_builds_all_versions_with_one_shuffle(
    spark, tmp_path, monkeypatch, merge_plans, deliveries
):
    monkeypatch.setattr(merges, "ROWS_PER_BUCKET", 20)
    monkeypatch.setattr(merges, "MIN_BUCKETS", 2)
    versions = range(1, deliveries + 1)
    laps = [
        make_lap(lap, batch, batch)
        for batch in versions
        for lap in range(10 * batch, 10 * batch + 20)
    ]
    load = make_silver_load(spark, tmp_path, laps * 2)
    load.load_each()
    load.table.publish()
    history_df = spark.sql("SELECT version, row_count FROM history.silver_lap_times")
    assert collect_sorted(history_df) == [
        (0, 0),
        *((version, 10 + 10 * version) for version in versions),
    ]
    assert load.table.head.buckets == 2 * deliveries
    assert list(map(shuffles, merge_plans)) == [1]
