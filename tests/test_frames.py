"""Tests for checkpoints, row counts on partitioned writes and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lapstrata.frames import Scratch, part_folder, run_concurrently, write_parts
from lapstrata.storage import ScratchFolder
from tests.support import collect_sorted


def test_checkpoint_store_uses_shared_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_df = Scratch(spark, "example").keep(spark.range(1))
    with Scratch(spark, "example") as checkpoints:
        checkpointed_df, metrics = checkpoints.keep_counted(
            spark.range(4), total="sum(id)"
        )
        file = Path(urlparse(checkpointed_df.inputFiles()[0]).path)
        assert metrics == {"rows": 4, "total": 6}
        assert file.is_relative_to(checkpoint_dir)
    assert not file.exists()
    assert collect_sorted(other_df) == [(0,)]


def test_checkpoint_can_be_released_early_or_outlive_context(spark):
    with Scratch(spark, "example") as checkpoints:
        intermediate_df = checkpoints.keep(spark.range(2))
        file = Path(urlparse(intermediate_df.inputFiles()[0]).path)
        result_df = checkpoints.result(intermediate_df.filter("id = 1"))
        checkpoints.release(intermediate_df)
        assert not file.exists()
    assert collect_sorted(result_df) == [(1,)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=context), "example")


def test_write_parts_returns_row_count_per_partition(spark, tmp_path):
    folder = str(tmp_path / "parts")
    df = spark.range(5).selectExpr("id", "array(0, 0, 0, 2, NULL)[id] AS _part")
    assert write_parts(df, folder, 3) == [3, 0, 1]
    assert collect_sorted(spark.read.parquet(part_folder(folder, 2))) == [(3,)]
    assert spark.read.parquet(folder).count() == 4


def test_failed_job_does_not_cancel_other_jobs(spark):
    results = []

    def job(divisor):
        results.append(6 // divisor)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 1, 2])
    assert sorted(results) == [3, 6]
