"""Test that merges avoid redundant sorts, since each sort can spill all rows to disk."""

import pyarrow.parquet as pq
import pytest

from lapstrata.functions.stamps import INGESTED_AT
from lapstrata.operators.merge import prepare_merge_source
from lapstrata.plans.silver import SilverLoad
from lapstrata.sources.feeds import series_feeds
from lapstrata.tables import merges
from tests.support import day, executed_plan, collect_sorted, write_exports


@pytest.fixture(params=["plain", "bucketed"])
def load(request, lake, tmp_path, monkeypatch):
    """Return a silver load of three batches, each updating half of the previous batch's rows."""
    if request.param == "bucketed":
        monkeypatch.setattr(merges, "ROWS_PER_BUCKET", 40)
        monkeypatch.setattr(merges, "MIN_BUCKETS", 2)
    results = [
        {"result_id": result_id, "place": str(batch), "delivered_at": day(batch)}
        for batch in (1, 2, 3)
        for result_id in reversed(range(20 * batch, 20 * batch + 40))
    ]
    feed = series_feeds(
        lake.spark, write_exports(tmp_path / "exports", results=results)
    )["results"]
    return SilverLoad(lake, feed.spec, feed)


def test_merge_sorts_once_by_key_and_once_on_write(load, monkeypatch):
    plans, write_parts = [], merges.write_parts

    def write_parts_spy(df, *args):
        plans.append(executed_plan(df))
        return write_parts(df, *args)

    monkeypatch.setattr(merges, "write_parts", write_parts_spy)
    assert [commit.row_count for commit in load.load_each()] == [40, 60, 80]
    writer_sorts = 1 if load.table.head.buckets else 0
    assert [plan.count("Sort [") + writer_sorts for plan in plans] == [2]


def test_merged_files_and_snapshots_are_sorted_by_key(load, tmp_path, monkeypatch):
    monkeypatch.setattr(merges, "SNAPSHOT_AFTER_MERGES", 2)
    assert load.load_each()[-1].snapshot
    files = (tmp_path / "lake/silver/results/data").rglob("*.parquet")
    keys_per_file = [
        pq.ParquetFile(file).read()["result_id"].to_pylist() for file in files
    ]
    assert sum(map(len, keys_per_file)) == 120 + 80
    assert keys_per_file == list(map(sorted, keys_per_file))


@pytest.mark.parametrize(
    ("pick", "firsts"),
    [
        ("each", [(1, day(2)), (2, day(1)), (3, None), (4, None)]),
        ("earliest", [(1, day(2)), (2, day(1)), (3, None), (4, None)]),
        ("latest", [(1, day(3)), (2, day(4)), (3, day(1)), (4, None)]),
    ],
)
def test_flags_one_first_row_per_key_and_sorts_conflicts_last(spark, pick, firsts):
    conflicts = [
        (key, day(batch), value) for key in (1, 2) for batch in (1, 4) for value in "ab"
    ]
    non_conflicting = [
        (1, day(2), "a"),
        (1, day(3), "a"),
        (3, day(1), "a"),
        (3, None, "a"),
        (4, None, "a"),
    ]
    schema = f"key int, {INGESTED_AT} timestamp_ntz, value string"
    keyed_df = prepare_merge_source(
        spark.createDataFrame(conflicts + non_conflicting, schema), ["key"], pick
    ).keyed
    assert collect_sorted(keyed_df.filter("_first"), "key", INGESTED_AT) == firsts
