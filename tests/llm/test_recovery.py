"""Test that multi-stage jobs return the same rows when shuffle output is lost and recomputed."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from lapstrata.llm import queries
from tests.support import collect_sorted, settings

# Use more tasks than cores, so shuffle output is lost while a stage is partially complete.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# The injected loss may come too late to trigger a stage retry, in which case the job is rerun.
MAX_RUNS = 5


@contextmanager
def losing_shuffles(spark, job_interval):
    """Simulate executor loss by dropping all shuffle output once every ``job_interval`` jobs.

    Yields a list that is populated with the retried stages when the block exits.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    done, jobs, retried = Event(), [], []

    def inject_shuffle_loss():
        while not done.wait(0.005):
            for job in set(tracker.getActiveJobsIds()).difference(jobs):
                jobs.append(job)
                if len(jobs) % job_interval == 0 and not done.wait(0.03):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    injector_thread = Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield retried
    finally:
        done.set()
        injector_thread.join()
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    retried += [
        info
        for info in map(tracker.getStageInfo, stages)
        if info and info.currentAttemptId
    ]


@pytest.mark.parametrize(
    ("query", "every"),
    [
        (queries.token_shards, 1),
        (queries.near_duplicates, 5),
        (queries.repeated_passages, 5),
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, sample_exports, query, every):
    expected = collect_sorted(query(spark, sample_exports))
    partition_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism + 3
    }
    for _ in range(MAX_RUNS):
        with settings(spark, MANY_TASKS_CONF | partition_conf), losing_shuffles(
            spark, every
        ) as retried:
            assert collect_sorted(query(spark, sample_exports)) == expected
        if retried:
            break
    assert retried
