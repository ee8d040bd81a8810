"""Replay the feeds in a directory into the silver layer of a temporary lake."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from lapstrata.frames import run_concurrently
from lapstrata.plans.silver import SilverLoad
from lapstrata.sources.feeds import series_feeds
from lapstrata.tables.lake import Lake


class FeedReplay:
    """A temporary lake with an empty silver table for each named feed."""

    def __init__(self, spark: SparkSession, data_dir: str, *names: str):
        self.lake = Lake.temporary(spark)
        feeds = map(series_feeds(spark, data_dir).get, names)
        self.loads = [SilverLoad(self.lake, feed.spec, feed) for feed in feeds]

    def for_each(self, func: Callable[[SilverLoad], object]) -> list:
        return run_concurrently(self.lake.spark, func, self.loads)

    def deliveries(self) -> list[datetime]:
        """Return the distinct batch timestamps across all feeds, oldest first."""
        return sorted(
            set().union(*self.for_each(lambda load: load.bronze.batch_sizes()))
        )


def replay_feed(spark: SparkSession, data_dir: str, feed_name: str) -> SilverLoad:
    """Replay a feed into silver and return the load. Table version n holds the first n batches."""
    (load,) = FeedReplay(spark, data_dir, feed_name).loads
    load.load_each()
    return load
