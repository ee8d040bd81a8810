"""Scalability tests: pruning, scan counts, write amplification and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from lapstrata.analytics import laps
from lapstrata.operators import ordered
from lapstrata.operators.joins import build_key_filter, lookup_join
from lapstrata.operators.merge import MergeSource, prepare_merge_source
from lapstrata.plans import gold
from lapstrata.plans.bronze import ingest_csv
from lapstrata.plans.marts import WINS
from lapstrata.plans.queries.replay import FeedReplay
from lapstrata.plans.silver import SilverLoad
from lapstrata.registry import QUERIES
from lapstrata.sources.control import club_control
from lapstrata.sources.csv_files import Uploads
from lapstrata.sources.csv_records import read_csv
from lapstrata.sources.feeds import read_current_rows, series_feeds
from lapstrata.tables import merges
from lapstrata.tables.merges import match_with_table, merge
from tests.support import (
    check_query,
    day,
    executed_plan,
    collect_sorted,
    count_rows_read,
    settings,
    write_exports,
)

# Disable auto-broadcast and lower AQE thresholds so Spark plans thousands of rows like billions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def max_partition_share(df):
    sizes = df.groupBy(spark_partition_id()).count().toPandas()["count"]
    return sizes.max() / sizes.sum()


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    return [
        {column.split(":")[0] for column in schema.split(",")} for schema in schemas
    ]


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = (
        spark.range(120_000)
        .groupBy(expr("id DIV 2 AS key"))
        .agg(F.max("id").alias("top"))
    )

    def filter_on_both_sides(joined_df):
        return joined_df.where("id + top >= 0")

    assert max_partition_share(filter_on_both_sides(df.join(lookup_df, "key"))) > 0.5
    assert (
        max_partition_share(filter_on_both_sides(lookup_join(df, lookup_df, ["key"])))
        < 0.2
    )


@pytest.mark.parametrize("partitions", [1, 200])
@pytest.mark.parametrize("table_bytes", [1 << 10, 1 << 40])
def test_single_large_upload_is_parsed_in_parallel(
    spark, tmp_path, monkeypatch, as_if_large, partitions, table_bytes
):
    monkeypatch.setattr(
        "lapstrata.sources.csv_files.estimated_bytes", lambda _: table_bytes
    )
    spec = club_control()["qualifying"]
    text = "\n".join(
        [",".join(spec.headers), *(f"{n},1,1,1,1,1,,," for n in range(60_000))]
    )
    upload = {"file_id": 1, "file_name": spec.file_name, "csv_text": text}
    uploads = Uploads.in_folder(spark, write_exports(tmp_path, source_files=[upload]))
    uploads = Uploads(uploads.files.repartition(partitions))
    assert max_partition_share(read_csv(uploads, spec)) < 0.3


@pytest.mark.parametrize(("declared", "scans"), [(True, 1), (False, 2)])
def test_csv_scans_are_shared_across_tables(
    lake, tmp_path, monkeypatch, declared, scans
):
    specs = club_control().values()
    files = [
        {"file_id": n, "file_name": spec.file_name, "csv_text": ",".join(spec.headers)}
        for n, spec in enumerate(specs)
    ]
    uploads = Uploads.in_folder(
        lake.spark, write_exports(tmp_path / "in", source_files=files)
    )
    captured_dfs, original_lines = [], uploads.lines

    def spy_lines(*args):
        captured_dfs.append(original_lines(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(uploads, "lines", spy_lines)
    ingest_csv(
        lake, (spec if declared else spec.without_columns() for spec in specs), uploads
    )
    assert [executed_plan(df).count("FileScan") for df in captured_dfs] == [1] * scans


def test_incremental_wins_refresh_skips_old_results(spark, tmp_path):
    results = [
        {"result_id": n, "driver_id": n % 7, "place": str(n % 50)}
        for n in range(10_000)
    ]
    results.append(
        {"result_id": 1, "driver_id": 2, "place": "1", "delivered_at": day(2)}
    )
    exports = write_exports(
        tmp_path, results=results, drivers=[{"driver_id": 1}, {"driver_id": 2}]
    )
    replay = FeedReplay(spark, exports, "drivers", "results")
    replay.for_each(lambda load: load.catch_up(before=day(2)))
    gold.refresh_wins(replay.lake)
    replay.for_each(SilverLoad.catch_up)
    assert count_rows_read(spark, lambda: gold.refresh_wins(replay.lake)) < 500
    refreshed_rows = collect_sorted(replay.lake.table(f"gold.{WINS}").read())
    assert count_rows_read(spark, lambda: gold.rebuild_mart(replay.lake, WINS)) > 10_000
    assert collect_sorted(replay.lake.table(f"gold.{WINS}").read()) == refreshed_rows


def test_key_filter_keeps_all_matching_rows(spark):
    df = spark.range(1_000).selectExpr(
        "id % 2 AS few", "id", "string(unhex('ff')) AS broken"
    )
    assert df.where(build_key_filter(df.where("id = 3"), ["few", "id"])).count() == 1
    for key_columns in (["few", "id"], ["id", "few"], ["broken"]):
        assert df.where(build_key_filter(df, key_columns)).count() == 1_000


@pytest.mark.parametrize("value", ["id", "string(id)"])
def test_hot_key_is_partially_aggregated_before_shuffle(spark, value):
    df = spark.range(1_000).selectExpr(
        "id DIV 900 AS key", f"{value} AS value", "id % 2 AS ingestion_timestamp"
    )
    plan = executed_plan(prepare_merge_source(df, ["key"], "each").keyed)
    assert "partial_min" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize("name", ["lap_gap_to_leader", "driver_elo", "driver_pagerank"])
@pytest.mark.parametrize("most", [1, 100])
def test_subpartitioning_skewed_races_preserves_results(
    spark, odd_exports, monkeypatch, name, most
):
    monkeypatch.setattr(ordered, "CROWDED_ROWS", 6)
    monkeypatch.setattr(ordered, "MAX_CROWDED_IDS", most)
    monkeypatch.setattr(ordered, "POSITIONS_PER_SLICE", 2)
    check_query(spark, QUERIES[name], odd_exports)


@pytest.mark.parametrize("name", ["lap_gap_to_leader", "race_stints", "race_overtakes"])
def test_subpartitioning_by_lap_range_preserves_results(
    spark, odd_exports, monkeypatch, name
):
    monkeypatch.setattr(laps, "LAPS_PER_SLICE", 2)
    check_query(spark, QUERIES[name], odd_exports)


def test_merge_reads_only_target_keys_and_writes_only_source_rows(spark, lake):
    df = spark.range(1_000).selectExpr("id", "string(id) AS name")
    table = lake.table("silver.teams").create_like(df, ["id"])
    merge(table, df.where("id < 998"))
    batch_df = df.where("id >= 995")
    matched_df = match_with_table(table, MergeSource.of_unique(batch_df), "replace")
    assert get_scanned_columns(executed_plan(matched_df)) == [{"id"}]

    old_files = set(table.read().inputFiles())
    merge(table, batch_df)
    new_files = set(table.read().inputFiles())
    assert new_files > old_files
    assert spark.read.parquet(*(new_files - old_files)).count() == 5


def test_growing_table_is_bucketed_and_avoids_shuffles(lake, as_if_large, monkeypatch):
    def make_batch(row_count, name):
        return lake.spark.range(row_count).selectExpr(
            "id * 3 AS id", f"'{name}' AS name"
        )

    monkeypatch.setattr(merges, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(merges, "MIN_BUCKETS", 4)
    table = lake.table("silver.teams").create("id bigint, name string", ["id"])
    for row_count, name in ((500, "a"), (10, "b"), (2_000, "c"), (20, "d"), (5, "e")):
        merge(table, make_batch(row_count, name))
    assert [commit.buckets for commit in table.commits[1:]] == [None, 5, 5, 20, 20]

    table.publish()
    for current_df in (table.read(), lake.spark.table("silver.teams")):
        assert "Exchange" not in executed_plan(current_df)
        assert collect_sorted(current_df.groupBy("name").count()) == [
            ("c", 1_980),
            ("d", 15),
            ("e", 5),
        ]
    assert collect_sorted(table.changed_since(1)) == collect_sorted(table.read())
    matched_df = match_with_table(
        table, MergeSource.of_unique(make_batch(9, "f")), "replace"
    )
    assert executed_plan(matched_df).count("Exchange") == 1

    table.restore(3)
    assert "Exchange" not in executed_plan(table.read())
    assert collect_sorted(table.read()) == collect_sorted(make_batch(2_000, "c"))


def test_null_keys_do_not_cause_bucket_skew(lake, tmp_path, as_if_large, monkeypatch):
    monkeypatch.setattr(merges, "ROWS_PER_BUCKET", 1_000)
    rows = [
        {"status_id": n if n % 2 else None, "status_text": str(n)}
        for n in range(20_000)
    ]
    feed = series_feeds(lake.spark, write_exports(tmp_path / "exports", statuses=rows))[
        "statuses"
    ]
    load = SilverLoad(lake, feed.spec, feed)
    (commit,) = load.load_each()
    assert (commit.buckets, commit.row_count) == (20, load.table.read().count())
    # Spark only uses a bucketed scan when the query references the bucket key.
    assert max_partition_share(load.table.read().where("nvl(status_id, 0) >= 0")) < 0.25


def test_latest_batch_filter_is_pushed_down(spark, odd_exports):
    plan = executed_plan(QUERIES["bronze_latest_batch"](spark, odd_exports))
    assert re.search(r"PushedFilters: \[.*EqualTo\(delivered_at,2024-02-29", plan)
    assert "Exchange" not in plan


def test_read_current_rows_prunes_unused_columns(spark, odd_exports):
    (results_df,) = read_current_rows(spark, odd_exports, "results")
    plan = executed_plan(results_df.select("points"))
    assert get_scanned_columns(plan) == [{"result_id", "points", "delivered_at"}]


@pytest.mark.parametrize(
    "name", ["csv_infer_types", "csv_dry_run", "csv_read_multiline"]
)
def test_csv_is_scanned_once_and_parsed_without_python_udfs(spark, odd_exports, name):
    plan = executed_plan(QUERIES[name](spark, odd_exports))
    assert plan.count("FileScan") == 1
    assert "Python" not in plan
