"""Tests for timestamp handling and partition pruning in exported Parquet feeds."""

from datetime import timezone

import pyarrow as pa
import pyarrow.parquet as pq

from lapstrata.frames import create_report_df
from lapstrata.sources.control import TableSpec
from lapstrata.sources.feeds import Feed
from tests.support import day, executed_plan, collect_sorted

TEAMS = TableSpec("teams", "teams.parquet", ("id",))


def test_reads_tz_aware_timestamps_as_utc_and_logs_nulls(spark, tmp_path, caplog):
    timestamps = [
        day(1).replace(tzinfo=timezone.utc),
        day(2).replace(tzinfo=timezone.utc),
        None,
    ]
    pq.write_table(
        pa.table({"delivered_at": timestamps, "id": [1, 2, 3]}),
        tmp_path / TEAMS.file_name,
    )
    feed = Feed(spark, str(tmp_path), TEAMS)
    assert feed.batch_sizes() == {day(1): 1, day(2): 1}
    assert collect_sorted(feed.read_batches([day(2)])) == [(2, day(2))]
    assert "1 rows of" in caplog.text


def test_read_batches_prunes_delivery_partitions(spark, tmp_path):
    df = create_report_df(
        spark, [(1, day(1)), (2, day(2))], "id int, delivered_at timestamp_ntz"
    )
    df.write.partitionBy("delivered_at").parquet(str(tmp_path / TEAMS.file_name))
    latest_df = Feed(spark, str(tmp_path), TEAMS).read_batches([day(2)])
    assert collect_sorted(latest_df) == [(2, day(2))]
    assert "PartitionFilters: [isnotnull(delivered_at" in executed_plan(latest_df)
