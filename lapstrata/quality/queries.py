"""Built-in data quality queries for the feeds and uploads in an export directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lapstrata.errors import AmbiguousMergeError
from lapstrata.frames import union_all
from lapstrata.functions.stamps import DELIVERED_AT
from lapstrata.plans.silver import SilverLoad
from lapstrata.quality import audits, files, sketches, timing
from lapstrata.sources.control import club_control
from lapstrata.sources.csv_files import Uploads
from lapstrata.sources.feeds import (
    Feed,
    read_current_rows,
    delivered_rows,
    series_feeds,
)
from lapstrata.tables.lake import Lake

log = logging.getLogger(__name__)


def csv_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded CSV file without loading it and return a report for its producer."""
    report_df = files.dry_run(
        Uploads.in_folder(spark, data_dir), list(club_control().values())
    )
    messages_expr = (
        "transform(findings, each -> concat_ws(' ', each.finding, each.column_name))"
    )
    findings_expr = f"array_join(array_sort({messages_expr}), ', ') AS findings"
    return report_df.selectExpr("* EXCEPT (file_path, findings)", findings_expr)


def csv_check_undeclared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded file would be accepted if only names and keys were declared."""
    specs = [spec.without_columns() for spec in club_control().values()]
    return files.dry_run(Uploads.in_folder(spark, data_dir), specs).selectExpr(
        "file_id",
        "file_name",
        "coalesce(reason, 'accepted') AS verdict",
        "sound_lines AS loadable_lines",
        "quoting_faults + cell_count_faults AS malformed_lines",
        "cell_type_faults AS misfit_lines",
        "int(first_bad_line) AS first_bad_line",
    )


def bronze_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every batch of every feed against the primary key in the control file."""
    feeds = series_feeds(spark, data_dir).values()
    return _run_check_per_feed(
        feeds, lambda feed: audits.audit_batches(feed.read(), feed.spec.primary_key)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, missing markers, cardinality and string lengths in the leaderboard feeds."""
    feeds = map(series_feeds(spark, data_dir).get, ("drivers", "results", "qualifying"))
    return _run_check_per_feed(
        feeds, lambda feed: audits.profile_columns(feed.read().drop(DELIVERED_AT))
    )


def silver_absent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that remain in silver but are missing from the latest full export."""
    feeds = map(
        series_feeds(spark, data_dir).get, ("circuits", "constructors", "drivers")
    )
    return _run_check_per_feed(
        feeds,
        lambda feed: audits.find_missing_keys(feed.read(), *feed.spec.primary_key),
    )


def upsert_conflict_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict upsert of pit stops into silver and list every key it would reject.

    The merge error itself reports only one key, and leaves the table and its history unchanged.
    """
    feed = series_feeds(spark, data_dir)["pit_stops"]
    strict_loader = SilverLoad(
        Lake.temporary(spark), replace(feed.spec, repeated_keys="refuse"), feed
    )
    try:
        strict_loader.catch_up()
    except AmbiguousMergeError as error:
        log.warning("%s", error)
    return audits.find_ambiguous_keys(feed.read(), feed.spec.primary_key)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the rows that an inner join would silently drop."""
    feeds = series_feeds(spark, data_dir)
    return audits.count_orphans({name: feed.read() for name, feed in feeds.items()})


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of laps, measured in missed deliveries."""
    return timing.count_late_laps(delivered_rows(spark, data_dir, "lap_times"))


def results_laps_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drivers and races whose official results don't match the lap timing data."""
    return timing.reconcile_results_with_laps(
        *read_current_rows(spark, data_dir, "results", "lap_times")
    )


def approx_batch_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-delivery and cumulative lap key cardinality from stored sketches."""
    feed = series_feeds(spark, data_dir)["lap_times"]
    sketch_table = sketches.summarise_deliveries(Lake.temporary(spark), feed)
    return sketches.estimate_cardinality_growth(sketch_table.read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the races and drivers that account for at least 1% of the lap feed."""
    return sketches.find_hot_keys(
        delivered_rows(spark, data_dir, "lap_times"), ["race_id", "driver_id"]
    )


def _run_check_per_feed(
    feeds: Iterable[Feed], check: Callable[[Feed], DataFrame]
) -> DataFrame:
    return union_all(
        check(feed).selectExpr(f"'{feed.spec.table_name}' AS table_name", "*")
        for feed in feeds
    )
