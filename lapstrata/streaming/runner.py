"""Run streaming queries with exactly-once writes to versioned tables.

Spark's checkpoint tracks the files in each micro-batch and replays any that did not finish. Each
commit records the micro-batch's step ID, so a replay skips writes that are already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapstrata.functions.stamps import DELIVERED_AT, INGESTED_AT
from lapstrata.sources.feeds import Feed
from lapstrata.tables.lake import Lake


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming jobs on file sources, with checkpoints under the lake root.

    By default a job processes all available files and stops. If ``every`` is set to a trigger
    interval such as "1 minute", it keeps polling for new files. In both modes the next run resumes
    from the checkpoint.
    """

    lake: Lake
    every: str | None = None
    files_per_step: int = 1_000

    def read(self, path: str, ddl: str) -> DataFrame:
        """Read a Parquet file or a landing directory of Parquet files as a stream."""
        parent_dir, _, basename = path.rpartition("/")
        reader = self.lake.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_step
        )
        # Spark can stream a single file only if its path is a glob pattern.
        return reader.schema(ddl).parquet(f"{parent_dir}/{{{basename}}}")

    def read_feed(self, feed: Feed) -> DataFrame:
        """Read a feed as a stream, with the same ingestion timestamp column as bronze."""
        return self.read(feed.path, feed.ddl).withColumnRenamed(
            DELIVERED_AT, INGESTED_AT
        )

    def run(
        self,
        job_name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and a step ID that is stable on replay."""
        spark = self.lake.spark

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            process_batch(batch_df, f"{job_name}/{query_id}/{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
        query = writer.start(
            checkpointLocation=f"{self.lake.root}/_checkpoints/{job_name}"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
